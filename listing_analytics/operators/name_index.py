"""A search index over listing names: which listings have each run of three characters.

A name that contains a text has all pieces of the text, so only listings that have them all are
looked at, and these are compared exactly. Characters are code points of the lower-cased name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listing_analytics.operators.lists import search_listings

PIECE = 3
LOOKED_UP = 1_000  # candidates that are read by their ids; more are joined


def pieces_of(text: str) -> list[str]:
    """The different pieces of a text; a shorter text is its own piece."""
    return sorted({text[i:i + PIECE] for i in range(max(len(text) - PIECE + 1, 1))} - {""})


def name_pieces(property_df: DataFrame) -> DataFrame:
    """``piece`` and ``id`` for each different piece of each listing's name. NULL and empty names have none."""
    name = F.lower("name")
    starts = F.sequence(F.lit(1), F.greatest(F.length(name) - PIECE + 1, F.lit(1)))
    pieces = F.array_distinct(F.transform(starts, lambda i: F.substring(name, i, F.lit(PIECE))))
    return property_df.where(F.length("name") > 0).select(F.explode(pieces).alias("piece"), "id")


def stored_order(pieces: DataFrame) -> DataFrame:
    """The index in files by piece, so that a search reads only those that hold its pieces."""
    return pieces.repartitionByRange("piece", "id").sortWithinPartitions("piece", "id")


def piece_counts(index: DataFrame) -> DataFrame:
    """``piece`` and ``listings``, the number of listings whose name has it."""
    return index.groupBy("piece").agg(F.count("*").alias("listings"))


def candidates(index: DataFrame, text: str) -> DataFrame:
    """Ids of all listings whose name may contain ``text`` (lower case, not empty)."""
    if len(text) < PIECE:
        return index.where(F.col("piece").contains(text)).select("id").distinct()
    wanted = pieces_of(text)
    return index.where(F.col("piece").isin(wanted)).groupBy("id").count().where(F.col("count") == len(wanted)).select("id")


def search_by_index(index: DataFrame, property_df: DataFrame, property_type: DataFrame, name_text: str | None = "villa",
                    type_text: str | None = None, state: str | None = None) -> DataFrame:
    """The rows of ``search_listings``, found through the index where there is a text for the name."""
    if name_text:
        ids = candidates(index, name_text.lower())
        few = [r["id"] for r in ids.limit(LOOKED_UP + 1).collect()]
        if len(few) <= LOOKED_UP:  # the ids reach the scan, which skips files and row groups without them
            property_df = property_df.where(F.col("id").isin(few))
        else:
            property_df = property_df.join(ids, "id", "left_semi")
    return search_listings(property_df, property_type, name_text, type_text, state)
