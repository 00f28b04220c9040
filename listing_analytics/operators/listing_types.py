"""Upkeep of the listing types: types that differ only in how their name is written become one."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listing_analytics.operators.workflow import Batch


def name_key(name: str | None) -> str | None:
    """The name without differences of Unicode form, case and white space; None if nothing is left."""
    return " ".join(unicodedata.normalize("NFC", name or "").lower().split()) or None


def merge_property_types(property_type: DataFrame, property_df: DataFrame) -> Batch:
    """Merge types of the same name into the one with the smallest id and move their listings to it.

    Accents matter, and types without a name match nothing. ``outcomes`` has one row per type:
    ``merged_into``, its own id for those that stay, and ``listings_moved``. The new tables are
    the types that stay and the listings with their new type; other columns are unchanged.
    """
    @F.pandas_udf("string")
    def key(names: pd.Series) -> pd.Series:
        return names.map(name_key)

    named = property_type.select("id", "name", key("name").alias("_key"))
    survivors = named.where(F.col("_key").isNotNull()).groupBy("_key").agg(F.min("id").alias("_to"))
    merged = named.join(survivors, "_key", "left").select("id", "name", F.coalesce("_to", "id").alias("merged_into"))
    moves = merged.where(F.col("id") != F.col("merged_into")).select(F.col("id").alias("property_type_id"), "merged_into")
    listings = property_df.groupBy(F.col("property_type_id").alias("id")).agg(F.count(F.lit(1)).alias("_n"))
    moved = F.when(F.col("id") != F.col("merged_into"), F.col("_n"))
    outcomes = merged.join(listings, "id", "left").select(
        "id", "name", "merged_into", F.coalesce(moved, F.lit(0)).cast("bigint").alias("listings_moved"))
    new_type = F.coalesce("merged_into", "property_type_id").alias("property_type_id")
    return Batch(outcomes, {
        "property_type": property_type.join(moves.select(F.col("property_type_id").alias("id")), "id", "left_anti"),
        "property": property_df.join(moves, "property_type_id", "left").select(
            *[new_type if c == "property_type_id" else c for c in property_df.columns])})
