"""Keyed state tables maintained by streaming micro-batches.

A streaming job keeps its tables (latest listing versions, offer counters,
snapshots) as published batches: micro-batch ``n`` reads the tables committed
by the previous batch, merges its rows and publishes version ``n``. Spark
replays an unfinished micro-batch after a restart with the same id; that
version is then either absent (and is written) or committed (and is skipped),
so every micro-batch takes effect exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_analytics.plans import publish as P


def batch_version(batch_id: int) -> str:
    return f"{batch_id:012d}"


def previous_tables(spark: SparkSession, root: str, name: str, batch_id: int) -> dict[str, DataFrame] | None:
    """Tables committed by the latest micro-batch before ``batch_id`` (None before the first)."""
    commits = [c for c in P.commits(spark, root, name) if c["version"] < batch_version(batch_id)]
    return P.read_commit(spark, root, name, commits[-1]) if commits else None


def keyed_table(spark: SparkSession, root: str, name: str, batch_id: int, table: str, start: DataFrame) -> DataFrame:
    """Rows of a table with key ``id`` before a micro-batch, from what ``keyed_changes`` published.

    They are ``start``, or the last full copy, under the latest change of each key since.
    """
    rows, changes = start, []
    for commit in P.commits(spark, root, name):
        if commit["version"] < batch_version(batch_id):
            if table in commit["tables"]:
                rows, changes = spark.read.parquet(P.table_path(root, name, commit, table)), []
            elif f"{table}_changes" in commit["tables"]:
                changes.append(P.table_path(root, name, commit, f"{table}_changes"))
    if not changes:
        return rows
    row = F.struct(*rows.columns, "deleted")
    latest = spark.read.parquet(*changes).groupBy("id").agg(F.max_by(row, "batch").alias("_v")).select("_v.*")
    return rows.join(latest.select("id"), "id", "left_anti").unionByName(latest.where(~F.col("deleted")).select(*rows.columns))


def keyed_changes(table: str, rows: DataFrame, batch_id: int, every: int = 50) -> dict[str, DataFrame]:
    """What a micro-batch publishes of ``rows`` (with flags ``deleted`` and ``changed``): the changed ones, or at first and now and then all.

    So the bytes written follow the changes, and reading merges at most ``every`` batches of them.
    """
    if batch_id % every == 0:
        return {table: rows.where(~F.col("deleted")).drop("deleted", "changed")}
    return {f"{table}_changes": rows.where("changed").drop("changed").withColumn("batch", F.lit(batch_id).cast("long"))}


def is_done(spark: SparkSession, root: str, name: str, batch_id: int) -> bool:
    return P.find_commit(spark, root, name, batch_version(batch_id)) is not None


def arrival_order(batch_id: int) -> Column:
    """Position of a row in the stream: micro-batch, then file, then row within the file."""
    return F.struct(F.lit(batch_id).cast("bigint").alias("batch"),
                    F.col("_metadata.file_modification_time").alias("file_time"),
                    F.col("_metadata.file_path").alias("file"),
                    F.col("_metadata.row_index").alias("row"))


def latest_versions(rows: DataFrame, key: str, cols: list[str], order: Column) -> DataFrame:
    """Per key, the row with the greatest ``order`` (ties impossible: order ends in the arrival)."""
    best = rows.groupBy(key).agg(F.max_by(F.struct(*cols, F.col("_order")), order).alias("_v"))
    return best.select("_v.*")


def merge_latest(state: DataFrame | None, updates: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """Keep, per key, the newer of the stored and the incoming version (by ``_order``)."""
    if state is None:
        return updates
    touched = state.join(updates.select(key), key, "left_semi")
    untouched = state.join(updates.select(key), key, "left_anti")
    merged = latest_versions(touched.unionByName(updates), key, cols, F.col("_order"))
    return untouched.unionByName(merged)


def run_to_completion(stream_writer) -> None:
    """Process everything available now, then stop."""
    query = stream_writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception():
        raise query.exception()
