"""Slices of the listing report and of the raw tables: pivots, trends, group-bys.

Each is a single ``groupBy`` (or one ``GROUPING SETS`` aggregate for the
pivot, so all six subtotal levels come from one shuffle). Summed measures skip
NULLs and show 0 when a group has only NULLs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listing_analytics.functions.dates import DEFAULT_TZ, month_key
from listing_analytics.functions.predicates import is_exact
from listing_analytics.functions.ranking import global_rank
from listing_analytics.functions.search import where

REPORT_MEASURES = ("expected_price", "selling_price", "best_offer", "offer_count", "days_to_sell")


def _sum0(name: str, cast: str | None = None) -> Column:
    total = F.coalesce(F.sum(name), F.lit(0))
    return (total.cast(cast) if cast else total).alias(name)


def _report_measures() -> list[Column]:
    return [F.count(F.lit(1)).cast("bigint").alias("rows"),
            _sum0("expected_price", "double"), _sum0("selling_price", "double"),
            _sum0("best_offer", "double"), _sum0("offer_count", "bigint"),
            _sum0("days_to_sell", "double")]


def _with_month(report: DataFrame, tz: str) -> DataFrame:
    return report.withColumn("month", month_key(F.col("create_date"), tz))


def report_pivot(report: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Type › state down, creation month across, with subtotals and totals.

    ``row_level`` is 'type_state', 'type' or 'total'; ``col_level`` is 'month'
    or 'total'. The six level pairs are one grouping-sets aggregate; a NULL type
    or state inside a grouped level is a real group, told apart by the level.
    """
    r = _with_month(report, tz).select("property_type_id", "state", "month", *REPORT_MEASURES)
    keys = ["property_type_id", "state", "month"]
    sets = [["property_type_id", "state", "month"], ["property_type_id", "state"],
            ["property_type_id", "month"], ["property_type_id"], ["month"], []]
    grouped = r.groupingSets([[F.col(c) for c in s] for s in sets], *keys).agg(
        *_report_measures(), F.grouping_id().alias("_gid"))
    # grouping_id bits, high to low: type, state, month (1 = rolled up).
    gid = F.col("_gid")
    row_level = (F.when((gid.bitwiseAND(6)) == 0, "type_state")
                 .when((gid.bitwiseAND(6)) == 2, "type").otherwise("total"))
    col_level = F.when(gid.bitwiseAND(1) == 0, "month").otherwise("total")
    return grouped.select(row_level.alias("row_level"), col_level.alias("col_level"), *keys,
                          "rows", *REPORT_MEASURES)


def report_pivot_wide(report: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """``report_pivot`` as shown on screen: one column per creation month and measure.

    Columns are named '<month> <measure>', oldest month first, then 'total <measure>'.
    A cell without listings is NULL.
    """
    long = report_pivot(report, tz).withColumn("_col", F.coalesce("month", F.col("col_level")))
    months = [r["month"] for r in _with_month(report, tz).select("month").distinct().orderBy("month").collect()]
    return long.groupBy("row_level", "property_type_id", "state").pivot("_col", [*[m for m in months if m], "total"]).agg(
        *[F.first(m).alias(m) for m in ("rows", *REPORT_MEASURES)]).withColumnsRenamed(
        {f"{c}_{m}": f"{c} {m}" for c in [*months, "total"] for m in ("rows", *REPORT_MEASURES)})


def report_trend(report: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Selling price and offer count totals by creation month."""
    return _with_month(report, tz).groupBy("month").agg(
        _sum0("selling_price", "double"), _sum0("offer_count", "bigint"))


def report_grouped(report: DataFrame, by=("property_type_id",), tz: str = DEFAULT_TZ) -> DataFrame:
    """Report rows grouped by any of type, state and month; columns not chosen are NULL."""
    by = list(by)
    keys = {"property_type_id": "bigint", "state": "string", "month": "string"}
    bad = [b for b in by if b not in keys]
    if bad:
        raise ValueError(f"cannot group the report by {bad}")
    grouped = _with_month(report, tz).groupBy(*by).agg(*_report_measures())
    return grouped.select(*[F.col(k) if k in by else F.lit(None).cast(t).alias(k) for k, t in keys.items()],
                          "rows", *REPORT_MEASURES)


def properties_grouped(property_df: DataFrame, by=("property_type_id", "state")) -> DataFrame:
    """Listings by type and/or state with row count and numeric sums."""
    by = list(by)
    keys = {"property_type_id": "bigint", "state": "string"}
    bad = [b for b in by if b not in keys]
    if bad or not by:
        raise ValueError(f"group listings by property_type_id and/or state, not {by}")
    grouped = property_df.groupBy(*by).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"), _sum0("expected_price", "double"),
        _sum0("selling_price", "double"), _sum0("bedrooms", "bigint"))
    return grouped.select(*[F.col(k) if k in by else F.lit(None).cast(t).alias(k) for k, t in keys.items()],
                          "rows", "expected_price", "selling_price", "bedrooms")


def read_group(df: DataFrame, conditions, keys, measures, order=None) -> DataFrame:
    """Filter, group by ``keys`` (possibly none), aggregate ``measures`` and rank.

    ``measures`` is a list of ``(function, column, alias)`` with function one of
    count (column ignored), sum, avg and max. Default order: count descending,
    then keys ascending with NULL last; ``rank`` follows it from 1.
    """
    funcs = {"count": lambda c: F.count(F.lit(1)).cast("bigint"), "sum": F.sum, "avg": F.avg, "max": F.max}
    aggs = [funcs[f](c).alias(a) for f, c, a in measures]
    filtered = df.where(where(conditions))
    grouped = filtered.groupBy(*keys).agg(*aggs) if keys else filtered.agg(*aggs)
    if order is None:
        count_alias = next((a for f, _, a in measures if f == "count"), None)
        order = ([F.col(count_alias).desc()] if count_alias else []) + [F.col(k).asc_nulls_last() for k in keys]
    if not order:
        return grouped.withColumn("rank", F.lit(1).cast("bigint"))
    return global_rank(grouped, order)


def offer_funnel(offer: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Offers created per local month and how many are now in each status."""
    status = F.col("status")
    decided = status.isin("accepted", "refused", "expired")
    return offer.groupBy(month_key(F.col("create_date"), tz).alias("month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("offers"),
        F.count_if(status.isNull()).cast("bigint").alias("pending"),
        F.count_if(is_exact(status, "accepted")).cast("bigint").alias("accepted"),
        F.count_if(is_exact(status, "refused")).cast("bigint").alias("refused"),
        F.count_if(is_exact(status, "expired")).cast("bigint").alias("expired"),
        F.count_if(status.isNotNull() & ~decided).cast("bigint").alias("other"),
    )


def buyer_summary(offer: DataFrame, invoice: DataFrame, partner: DataFrame) -> DataFrame:
    """Per buyer: offers, listings bid on, accepted offers, best price and net invoiced."""
    bids = offer.groupBy("partner_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("offers"),
        F.countDistinct("property_id").cast("bigint").alias("listings"),
        F.count_if(is_exact(F.col("status"), "accepted")).cast("bigint").alias("accepted"),
        F.max("price").alias("best_price"))
    counted = is_exact(F.col("state"), "posted") & F.col("move_type").isin("out_invoice", "out_refund")
    amount = F.coalesce(F.col("amount_total_signed"), F.col("amount_total"), F.lit(0.0))
    billed = invoice.where(F.col("partner_id").isNotNull()).groupBy("partner_id").agg(
        F.coalesce(F.sum(F.when(counted, amount)), F.lit(0.0)).alias("invoiced"))
    both = bids.join(billed, "partner_id", "full_outer").where(F.col("partner_id").isNotNull())
    names = partner.select(F.col("id").alias("partner_id"), F.col("name").alias("partner_name"))
    out = both.join(names, "partner_id", "left")
    return out.select(
        "partner_id", "partner_name",
        F.coalesce(F.col("offers"), F.lit(0)).cast("bigint").alias("offers"),
        F.coalesce(F.col("listings"), F.lit(0)).cast("bigint").alias("listings"),
        F.coalesce(F.col("accepted"), F.lit(0)).cast("bigint").alias("accepted"),
        "best_price",
        F.coalesce(F.col("invoiced"), F.lit(0.0)).alias("invoiced"))
