"""Listings and offers stored by listing key, so that joining the two moves no rows.

Both tables are bucketed by the listing's id into the same number of buckets. A task reads one
bucket of each, so its size limits the task: take about a bucket per 200 MB of offers. A listing
with very many offers makes its bucket larger; it is written by several tasks, and readers that
don't join can set ``spark.sql.sources.bucketing.enabled`` to false to split it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_analytics.operators import report

BUCKETS = 64
WRITERS = 8  # tasks that write one bucket


def store_by_listing(spark: SparkSession, property_df: DataFrame, offer: DataFrame, root: str, prefix: str,
                     buckets: int = BUCKETS) -> dict[str, DataFrame]:
    """Write tables ``<prefix>_property`` and ``<prefix>_offer`` under ``root`` and return them by name.

    Existing tables of these names are left as they are and raise an error.
    """
    stored = {}
    for name, rows, key in (("property", property_df, "id"), ("offer", offer, "property_id")):
        dealt = rows.repartition(buckets, F.pmod(F.hash(key), F.lit(buckets)), F.pmod(F.hash("id"), F.lit(WRITERS)))
        (dealt.write.bucketBy(buckets, key).sortBy(key).option("path", f"{root}/{prefix}_{name}")
         .mode("errorifexists").saveAsTable(f"{prefix}_{name}"))
        stored[name] = spark.table(f"{prefix}_{name}")
    return stored


def stored_report(stored: dict[str, DataFrame]) -> DataFrame:
    """The per-listing report over stored tables; neither side of its join is shuffled."""
    return report.property_report(stored["property"].hint("merge"), stored["offer"])
