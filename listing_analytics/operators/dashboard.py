"""Dashboard figures: headline counts and means, offers by type, revenue series.

Each figure is one aggregate over its table. The five headline figures are
fused into a single ``agg`` pass with conditional aggregates. The revenue
series are built against a twelve-row month spine; both candidate series are
computed lazily and the choice between them is a flag over the twelve joined
rows, never a driver round trip.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listing_analytics.functions.dates import (DEFAULT_AS_OF, DEFAULT_TZ, as_timestamp,
                                               date_month_key, month_key, month_spine,
                                               month_start)
from listing_analytics.functions.predicates import is_exact
from listing_analytics.functions.ranking import global_rank
from listing_analytics.functions.search import where


def _rounded_mean(values: Column) -> Column:
    """Mean rounded half up to an integer; 0 when there is nothing to average."""
    return F.coalesce(F.round(F.avg(values), 0), F.lit(0.0)).cast("bigint")


def _priced_sale(p_state: Column, price: Column) -> Column:
    return is_exact(p_state, "sold") & (price > 0)


def search_count(df: DataFrame, conditions) -> DataFrame:
    """One row: ``count`` of rows matching the AND-ed ``conditions``."""
    return df.agg(F.count_if(where(conditions)).cast("bigint").alias("count"))


def sold_this_month_conditions(as_of=DEFAULT_AS_OF, tz: str = DEFAULT_TZ):
    return [("state", "=", "sold"), ("write_date", ">=", month_start(as_of, tz))]


def avg_selling_price(property_df: DataFrame, since=None) -> DataFrame:
    """One row: qualifying ``listings`` and their rounded mean selling price."""
    cond = _priced_sale(F.col("state"), F.col("selling_price"))
    if since is not None:
        cond = cond & F.coalesce(F.col("write_date") >= as_timestamp(since), F.lit(False))
    return property_df.agg(
        F.count_if(cond).cast("bigint").alias("listings"),
        _rounded_mean(F.when(cond, F.col("selling_price"))).alias("avg_selling_price"),
    )


def dashboard_kpis(property_df: DataFrame, as_of=DEFAULT_AS_OF, tz: str = DEFAULT_TZ) -> DataFrame:
    """The five headline figures in one row, from a single pass over listings."""
    start = month_start(as_of, tz)
    this_month = F.coalesce(F.col("write_date") >= start, F.lit(False))
    sold = is_exact(F.col("state"), "sold")
    priced = _priced_sale(F.col("state"), F.col("selling_price"))
    return property_df.agg(
        F.count(F.lit(1)).cast("bigint").alias("total_properties"),
        F.count_if(is_exact(F.col("state"), "new")).cast("bigint").alias("for_sale"),
        F.count_if(sold & this_month).cast("bigint").alias("sold_this_month"),
        _rounded_mean(F.when(priced, F.col("selling_price"))).alias("avg_selling_price_all"),
        _rounded_mean(F.when(priced & this_month, F.col("selling_price"))).alias("avg_selling_price_month"),
    )


def offers_per_property(offer: DataFrame) -> DataFrame:
    """Offer count per listing key found in offers, ranked largest first, ties by lower key."""
    counts = offer.groupBy("property_id").agg(F.count(F.lit(1)).alias("offer_count"))
    return global_rank(counts, [F.col("offer_count").desc(), F.col("property_id").asc_nulls_last()])


def offer_type_labels(offer: DataFrame, property_df: DataFrame, property_type: DataFrame) -> DataFrame:
    """Offer counts per listing-type label ('Unknown' for untyped or unknown listings).

    Offers are first counted per listing (partial aggregation absorbs the hot
    listing), then per type id, and only then labelled.
    """
    per_listing = offer.groupBy("property_id").agg(F.count(F.lit(1)).alias("n"))
    typed = per_listing.join(
        property_df.select(F.col("id").alias("property_id"), "property_type_id"), "property_id", "left")
    per_type = typed.groupBy("property_type_id").agg(F.sum("n").alias("n"))
    names = F.broadcast(property_type.select(F.col("id").alias("_tid"), F.col("name").alias("_name")))
    labelled = per_type.join(names, F.col("property_type_id") == F.col("_tid"), "left")
    label = F.when(F.col("_name").isNull() | (F.col("_name") == ""), F.lit("Unknown")).otherwise(F.col("_name"))
    return labelled.groupBy(label.alias("label")).agg(F.sum("n").cast("bigint").alias("offer_count"))


def offers_by_type(offer: DataFrame, property_df: DataFrame, property_type: DataFrame) -> DataFrame:
    """Offers per type name, ranked by count then label in binary order."""
    counts = offer_type_labels(offer, property_df, property_type)
    # Binary string order: compare the UTF-8 bytes, not collated text. There is
    # at most one label per type of the fixed catalogue, plus 'Unknown'.
    return global_rank(counts, [F.col("offer_count").desc(), F.encode(F.col("label"), "UTF-8").asc()],
                       bounded=True)


def sold_invoices(property_df: DataFrame, invoice: DataFrame) -> DataFrame:
    """Posted customer invoices and refunds that a sold listing points at, each once."""
    refs = property_df.where(is_exact(F.col("state"), "sold") & F.col("invoice_id").isNotNull()).select(
        F.col("invoice_id").alias("id"))
    inv = invoice.where(is_exact(F.col("state"), "posted") & F.col("move_type").isin("out_invoice", "out_refund"))
    return inv.join(refs, "id", "left_semi")


def invoice_revenue_by_month(property_df: DataFrame, invoice: DataFrame, as_of=DEFAULT_AS_OF,
                             tz: str = DEFAULT_TZ) -> DataFrame:
    """Signed sale-invoice revenue in each of the last twelve months (0 when none)."""
    return _invoice_revenue(property_df, invoice, as_of, tz).drop("is_zero")


def _invoice_revenue(property_df: DataFrame, invoice: DataFrame, as_of, tz: str) -> DataFrame:
    """The monthly invoice revenue, and whether its amounts add up to exactly 0.

    Sums of doubles depend on the order of rows, so amounts that cancel may leave a
    remainder; as decimals they don't.
    """
    spine = month_spine(property_df.sparkSession, as_of, tz)
    inv = sold_invoices(property_df, invoice)
    dated = inv.select(
        date_month_key(F.coalesce(F.col("invoice_date"), F.col("date"))).alias("month"),
        F.coalesce(F.col("amount_total_signed"), F.col("amount_total"), F.lit(0.0)).alias("amount"))
    exact = F.col("amount").try_cast("decimal(28,10)")  # NULL for NaN, infinities and amounts of 10^18 or more
    sums = dated.where(F.col("month").isNotNull()).groupBy("month").agg(
        F.sum("amount").alias("revenue"),
        (F.bool_and(exact.isNotNull()) & (F.coalesce(F.sum(exact), F.lit(0)) == 0)).alias("is_zero"))
    return _on_spine(spine, sums, F.coalesce(F.col("is_zero"), F.lit(True)).alias("is_zero"))


def _on_spine(spine: DataFrame, sums: DataFrame, *more: Column) -> DataFrame:
    # The spine has twelve rows: broadcast it against the grouped sums.
    out = sums.join(F.broadcast(spine), "month", "right")
    return out.select("month", F.coalesce(F.col("revenue"), F.lit(0.0)).alias("revenue"), "month_index", *more)


def selling_revenue_by_month(property_df: DataFrame, as_of=DEFAULT_AS_OF, tz: str = DEFAULT_TZ) -> DataFrame:
    """Selling prices of sold listings by local month of sale (write_date, else create_date)."""
    spark = property_df.sparkSession
    spine = month_spine(spark, as_of, tz)
    sales = property_df.where(_priced_sale(F.col("state"), F.col("selling_price"))).select(
        month_key(F.coalesce(F.col("write_date"), F.col("create_date")), tz).alias("month"),
        F.col("selling_price"))
    sums = sales.groupBy("month").agg(F.sum("selling_price").alias("revenue"))
    return _on_spine(spine, sums)


def monthly_revenue(property_df: DataFrame, invoice: DataFrame, as_of=DEFAULT_AS_OF,
                    tz: str = DEFAULT_TZ) -> DataFrame:
    """Invoice revenue series, or the listing series when all twelve invoice buckets are 0."""
    inv = _invoice_revenue(property_df, invoice, as_of, tz).select(
        "month", "month_index", F.col("revenue").alias("inv"), "is_zero")
    lst = selling_revenue_by_month(property_df, as_of, tz).select("month", F.col("revenue").alias("lst"))
    both = inv.join(lst, "month")
    # The test spans the twelve spine rows only, so an unpartitioned window is bounded.
    use_invoice = F.bool_or(~F.col("is_zero")).over(Window.partitionBy())
    chosen = both.withColumn("use_invoice", use_invoice)
    return chosen.select(
        "month",
        F.when(F.col("use_invoice"), F.col("inv")).otherwise(F.col("lst")).alias("revenue"),
        F.when(F.col("use_invoice"), F.lit("invoice")).otherwise(F.lit("listing")).alias("source"),
    )
