"""The user command log.

The log may deliver a command twice (exact copies sharing a ``seq``); every
operator works on distinct ``seq`` values. Filters on ``action`` are applied
before the de-duplication so they reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_commands(user_action: DataFrame) -> DataFrame:
    """One row per ``seq`` (copies of a command are identical)."""
    return user_action.dropDuplicates(["seq"])


def commands_of(user_action: DataFrame, action: str) -> DataFrame:
    """Distinct commands whose action is exactly ``action`` (case and blanks matter)."""
    return distinct_commands(user_action.where(F.col("action") == F.lit(action)))


def set_fields(cmds: DataFrame) -> DataFrame:
    """Add ``_fields``: the distinct names a patch sets (empty when NULL)."""
    return cmds.withColumn("_fields", F.array_distinct(F.coalesce(F.col("set_fields"), F.array().cast("array<string>"))))


def sets(field: str):
    """True when the patch lists ``field``."""
    return F.array_contains(F.col("_fields"), F.lit(field))
