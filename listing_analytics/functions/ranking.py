"""Exact, gap-free ranks without funnelling rows through one task.

``Window.orderBy`` with no partition moves every row into a single task, and
``Window.partitionBy(key)`` puts a hot key (one listing holding a tenth of all
offers) into one task. ``global_rank`` instead sorts with a range-partitioned
``orderBy``, numbers rows inside each sorted partition, cuts the lineage with
a reliable checkpoint (so partition numbering is fixed) and adds the row count
of all earlier partitions, taken from a table with one row per partition.

``rank_within`` ranks inside groups with the same machinery: a global rank over
``(group keys, order keys)`` minus the group's first global rank. A hot group
is spread over as many range partitions as its size needs.

``latest_writes`` reuses the numbering for "value of the latest earlier
write per key" without a window over the key.

Order columns must form a total order (end them with a unique key) for ranks
to be deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LOCAL_BITS = 33  # monotonically_increasing_id packs (partition << 33) + row


def _ordered_index(df: DataFrame, order: list[Column]) -> DataFrame:
    indexed = df.orderBy(*order).withColumn("_mono", F.monotonically_increasing_id())
    # Pin the partitioning the numbering came from before it is used twice.
    return indexed.checkpoint(eager=True)


def global_rank(df: DataFrame, order: list[Column], rank_col: str = "rank", bounded: bool = False) -> DataFrame:
    """Add ``rank_col``: 1..row count in ``order`` (ascending by given columns).

    ``bounded=True`` is for inputs whose size has a fixed bound independent of
    the data volume (one row per listing type, say): they are ranked by a
    plain window in one task, with no sort or checkpoint.
    """
    if bounded:
        return df.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("bigint"))
    indexed = _ordered_index(df, order)
    part = F.shiftright(F.col("_mono"), _LOCAL_BITS)
    local = F.col("_mono") - F.shiftleft(part, _LOCAL_BITS)
    indexed = indexed.withColumn("_part", part).withColumn("_local", local)
    sizes = indexed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: its size is bounded by the partition count.
    offsets = sizes.select(
        "_part",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"))
    out = indexed.join(F.broadcast(offsets), "_part")
    return out.withColumn(rank_col, (F.col("_offset") + F.col("_local") + 1).cast("bigint")).drop(
        "_mono", "_part", "_local", "_offset")


def rank_within(df: DataFrame, keys: list[str], order: list[Column], rank_col: str = "rank") -> DataFrame:
    """Add ``rank_col``: 1..group size inside each ``keys`` group, in ``order``."""
    ranked = global_rank(df, [F.col(k).asc_nulls_last() for k in keys] + order, "_g")
    firsts = ranked.groupBy(*[F.col(k).alias(f"_k_{k}") for k in keys]).agg(F.min("_g").alias("_first"))
    cond = [F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in keys]
    out = ranked.join(firsts, cond)
    return out.select(*[F.col(c) for c in ranked.columns if c != "_g"],
                      (F.col("_g") - F.col("_first") + 1).cast("bigint").alias(rank_col))


def latest_writes(df: DataFrame, keys: list[str], order: str, fields: dict[str, tuple[Column, Column]],
                  inclusive: bool = True) -> DataFrame:
    """For each field, the value of the latest writing row at or before each row of the same keys.

    ``fields`` maps a name to ``(writes, value)``: a row writes the field when
    ``writes`` is true. Adds ``_last_<name>``, a struct with field ``v`` holding
    the value of the latest writing row with the same keys and an ``order``
    value at most this row's (strictly less when ``inclusive`` is false), or
    NULL when there is none.

    Rows are sorted by keys and ``order`` in range partitions, so a hot key spreads
    over many of them. The latest writer seen so far is carried down each
    partition together with its keys, and into the next ones by a table of one row
    per partition; where its keys differ from a row's, that row has no earlier writer.
    """
    latest = {name: F.when(writes, F.struct(value.alias("v"), F.struct(*keys).alias("k"))) for name, (writes, value) in fields.items()}
    staged = df.withColumns({f"_w_{n}": c for n, c in latest.items()})
    indexed = _ordered_index(staged, [F.col(k).asc_nulls_last() for k in keys] + [F.col(order).asc()])
    indexed = indexed.withColumn("_part", F.shiftright(F.col("_mono"), _LOCAL_BITS))
    end = Window.currentRow if inclusive else -1
    within = Window.partitionBy("_part").orderBy("_mono").rowsBetween(Window.unboundedPreceding, end)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carry = indexed.groupBy("_part").agg(*[
        F.max_by(f"_w_{n}", F.when(F.col(f"_w_{n}").isNotNull(), F.col("_mono"))).alias(f"_w_{n}") for n in fields])
    # One row per partition: the window over it is bounded by the partition count.
    carry = carry.select("_part", *[F.last(f"_w_{n}", ignorenulls=True).over(before).alias(f"_c_{n}") for n in fields])
    out = indexed.select("*", *[F.last(f"_w_{n}", ignorenulls=True).over(within).alias(f"_in_{n}") for n in fields])
    out = out.join(F.broadcast(carry), "_part", "left")
    found = {n: F.coalesce(f"_in_{n}", f"_c_{n}") for n in fields}
    return out.select(*df.columns, *[F.when(c["k"].eqNullSafe(F.struct(*keys)), F.struct(c["v"].alias("v"))).alias(f"_last_{n}")
                                     for n, c in found.items()])


def running_totals(df: DataFrame, order: list[Column], names: list[str]) -> DataFrame:
    """Replace each named column by its total over all rows up to and including this one, in ``order``.

    NULL counts as 0. Rows are sorted in range partitions; totals run within each and start
    from those of all earlier partitions, taken from a table of one row per partition.
    """
    indexed = _ordered_index(df, order).withColumn("_part", F.shiftright(F.col("_mono"), _LOCAL_BITS))
    zero = {n: F.lit(0).cast(indexed.schema[n].dataType) for n in names}
    within = Window.partitionBy("_part").orderBy("_mono").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sums = indexed.groupBy("_part").agg(*[F.sum(n).alias(n) for n in names])
    offsets = sums.select("_part", *[F.sum(n).over(before).alias(f"_before_{n}") for n in names])
    out = indexed.withColumns({n: F.sum(n).over(within) for n in names}).join(F.broadcast(offsets), "_part")
    return out.select(*[(F.coalesce(n, zero[n]) + F.coalesce(f"_before_{n}", zero[n])).alias(n) if n in names else n
                        for n in df.columns])


def exact_medians(df: DataFrame, keys: list[str], value: str, weight: str) -> DataFrame:
    """The exact ``median`` of ``value`` for each group of ``keys``; each row counts ``weight`` times.

    With an even number it is the mean of the middle two. Rows are sorted in range partitions and
    counted through, so a group's values needn't fit in one task.
    """
    counted = running_totals(df.select(*keys, value, weight, F.col(weight).alias("_upto")), [F.col(k) for k in (*keys, value)], ["_upto"]).checkpoint()
    groups = counted.groupBy(*[F.col(k).alias(f"_k_{k}") for k in keys]).agg(F.max("_upto").alias("_end"), F.sum(weight).alias("_size"))
    rows = counted.join(groups, [F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in keys])
    upto = F.col("_upto") - F.col("_end") + F.col("_size")

    def holds(place):
        return (upto >= place) & (upto - F.col(weight) < place)

    low, high = F.floor((F.col("_size") + 1) / 2), F.floor(F.col("_size") / 2) + 1
    return rows.groupBy(*keys).agg(((F.max(F.when(holds(low), F.col(value))) + F.max(F.when(holds(high), F.col(value)))) / 2).alias("median"))
