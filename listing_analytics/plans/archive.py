"""Listings closed long ago leave the live tables, with their offers, for a yearly archive.

Every run commits the live tables and what it archived together, so no row is lost or stored twice
when a run stops. The archive is what all committed runs moved; earlier parts are never rewritten.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from listing_analytics import schema as S
from listing_analytics.plans import publish as P

CUTOFF = dt.datetime(2025, 7, 1)
NAME = "closed_listings"
_SCHEMAS = {"property": S.PROPERTY, "offer": S.OFFER}


def closed_before(property_df: DataFrame, cutoff: dt.datetime = CUTOFF) -> DataFrame:
    """Sold and canceled listings last changed before ``cutoff`` (UTC), with the ``archive_year`` of that change."""
    closed = F.col("state").isin("sold", "canceled") & (F.col("write_date") < F.lit(cutoff).cast("timestamp_ntz"))
    return property_df.where(closed).withColumn("archive_year", F.year("write_date"))


def moved_offers(closed: DataFrame, offer: DataFrame) -> DataFrame:
    """All offers on archived listings, with the year of their listing."""
    years = closed.groupBy(F.col("id").alias("property_id")).agg(F.max("archive_year").alias("archive_year"))
    return offer.join(years, "property_id").select(*offer.columns, "archive_year")


def summary(closed: DataFrame, offers: DataFrame) -> DataFrame:
    """Each archived listing with its year and the number of offers that moved with it."""
    counts = offers.groupBy(F.col("property_id").alias("id")).agg(F.count(F.lit(1)).alias("offers"))
    return closed.join(counts, "id", "left").select("id", "archive_year", F.coalesce("offers", F.lit(0)).cast("bigint").alias("offers"))


def archive_closed_listings(spark: SparkSession, property_df: DataFrame, offer: DataFrame, root: str, version: str,
                            cutoff: dt.datetime = CUTOFF) -> DataFrame:
    """Publish the live tables and the newly archived rows as one run, and return a summary of what moved.

    A run whose ``version`` is committed isn't repeated. Give each new run the live tables of the one before.
    """
    closed = closed_before(property_df, cutoff)
    ids = closed.select("id").distinct()
    tables = {"property": property_df.join(ids, "id", "left_anti").select(*property_df.columns),
              "offer": offer.join(ids, offer["property_id"] == ids["id"], "left_anti"),
              "archived_property": property_df.join(closed.groupBy("id").agg(F.max("archive_year").alias("archive_year")), "id").select(*property_df.columns, "archive_year"),
              "archived_offer": moved_offers(closed, offer)}
    commit = P.publish(spark, root, NAME, version, tables, {"archived_property": "archive_year", "archived_offer": "archive_year"})
    moved = _archived(spark, root, [commit])
    return summary(moved["property"], moved["offer"])


def _archived(spark: SparkSession, root: str, runs: list[dict]) -> dict[str, DataFrame]:
    """What some runs archived. A run that moved nothing has no files, so the schemas are given."""
    def read(table: str, schema: T.StructType) -> DataFrame:
        stored = T.StructType([*schema, T.StructField("archive_year", T.IntegerType())])
        return reduce(DataFrame.unionByName, [spark.read.schema(stored).parquet(P.table_path(root, NAME, run, f"archived_{table}")) for run in runs])

    return {table: read(table, schema) for table, schema in _SCHEMAS.items()}


def read_archive(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """All archived listings and offers, of every committed run; there must be one."""
    return _archived(spark, root, P.commits(spark, root, NAME))


def read_live(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The live listings and offers after the last committed run."""
    last = P.read_latest(spark, root, NAME)
    return {t: last[t] for t in _SCHEMAS}
