"""Joins that stay even when many rows have no key, or the same one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_known(df: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Left join on ``key`` in which only rows with a key move.

    An ordinary left join sends all rows without a key, which match nothing, to one task.
    """
    known = df.where(F.col(key).isNotNull()).join(other, key, "left")
    return known.unionByName(df.where(F.col(key).isNull()), allowMissingColumns=True)


def join_spread(df: DataFrame, other: DataFrame, keys: list[str], by: str, how: str = "inner", ways: int = 8) -> DataFrame:
    """Join the large ``df`` to the small ``other``; rows of one key are dealt over ``ways`` places by the column ``by``.

    ``other`` is repeated for each place. An ordinary join sends all rows of a busy key to one task.
    ``how`` is "inner" or "left".
    """
    places = F.explode(F.sequence(F.lit(0), F.lit(ways - 1)))
    return (df.withColumn("_place", F.pmod(F.hash(by), F.lit(ways)))
            .join(other.withColumn("_place", places), [*keys, "_place"], how).drop("_place"))
