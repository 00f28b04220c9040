"""Approximate distinct counts and quantiles per listing type, built from mergeable sketches.

Offers are summarised per listing first: one HLL sketch of buyers, or one KLL
sketch of prices, per listing key. The partial aggregate runs map-side, so a
hot listing with a large share of all offers reaches the shuffle as a single
sketch. The per-listing sketches are then joined to the listing's type and
merged per type. Exact counts travel next to the sketches as plain sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Sketch sizes: HLL with 2^14 registers has about 0.8% relative standard
# error; KLL with k = 2000 keeps the rank error near 0.2%.
HLL_LG_K = 14
KLL_K = 2000


def _typed(per_listing: DataFrame, property_df: DataFrame) -> DataFrame:
    """Attach each listing's type (NULL when the listing is missing or untyped)."""
    types = property_df.select(F.col("id").alias("property_id"), "property_type_id")
    return per_listing.join(types, "property_id", "left")


def approx_distinct_bidders_by_type(offer: DataFrame, property_df: DataFrame) -> DataFrame:
    """Estimated distinct buyers per listing type (NULL type for missing or untyped listings)."""
    per_listing = offer.groupBy("property_id").agg(F.hll_sketch_agg("partner_id", HLL_LG_K).alias("_s"))
    merged = _typed(per_listing, property_df).groupBy("property_type_id").agg(
        F.hll_union_agg("_s", True).alias("_s"))
    return merged.select("property_type_id", F.hll_sketch_estimate("_s").cast("double").alias("distinct_bidders"))


def approx_price_quantiles_by_type(offer: DataFrame, property_df: DataFrame) -> DataFrame:
    """Offer count and approximate median and 90th-percentile offer price per listing type."""
    per_listing = offer.groupBy("property_id").agg(
        F.kll_sketch_agg_double(F.col("price"), F.lit(KLL_K)).alias("_s"), F.count(F.lit(1)).alias("_n"))
    merged = _typed(per_listing, property_df).groupBy("property_type_id").agg(
        F.kll_merge_agg_double("_s").alias("_s"), F.sum("_n").cast("bigint").alias("offers"))
    return merged.select("property_type_id", "offers",
                         F.kll_sketch_get_quantile_double("_s", F.lit(0.5)).alias("p50_price"),
                         F.kll_sketch_get_quantile_double("_s", F.lit(0.9)).alias("p90_price"))


def approx_days_to_sell_quantiles(report: DataFrame) -> DataFrame:
    """Sales count and approximate median and 90th-percentile days to sell per listing type.

    The report has one row per listing, so the sketch is built per type directly.
    """
    sold = report.where(F.col("days_to_sell").isNotNull())
    merged = sold.groupBy("property_type_id").agg(
        F.kll_sketch_agg_double(F.col("days_to_sell"), F.lit(KLL_K)).alias("_s"),
        F.count(F.lit(1)).cast("bigint").alias("sales"))
    return merged.select("property_type_id", "sales",
                         F.kll_sketch_get_quantile_double("_s", F.lit(0.5)).alias("p50_days"),
                         F.kll_sketch_get_quantile_double("_s", F.lit(0.9)).alias("p90_days"))
