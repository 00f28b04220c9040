"""Structured Streaming jobs over listing, offer and command files.

Each job reads Parquet files of one table as a stream (a path glob picks
the table's files in a shared folder), processes micro-batches with
``foreachBatch`` into keyed state tables (see ``streaming.state``) and keeps
its progress in a checkpoint folder, so a restarted job resumes where it
stopped and reaches the same tables as an uninterrupted run.

- ``dashboard_kpis``: latest listing versions, and the five figures over them.
- ``daily_new_offers``: offers per (UTC day, listing type), counted with a
  streaming aggregation without watermark, so late offers still count.
- ``report_update``: the per-listing report, merging only changed listings.
- ``command_apply``: the command log applied in seq order, copies dropped.
- ``offer_expiry``: the same, with offers expiring as the log's clock advances.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from listing_analytics import schema as S
from listing_analytics.functions.dates import DEFAULT_AS_OF, DEFAULT_TZ
from listing_analytics.operators import dashboard as dash
from listing_analytics.operators import replay, report
from listing_analytics.plans import publish as P
from listing_analytics.sources.tables import read_table_files, table_files
from listing_analytics.sources.commands import distinct_commands
from listing_analytics.streaming.state import (arrival_order, batch_version, is_done, keyed_changes, keyed_table, merge_latest,
                                               previous_tables, run_to_completion)

PROPERTY_COLS = [f.name for f in S.PROPERTY]


def table_stream(spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``table`` in ``folder`` with its schema.

    The table's files are ``<table>.parquet`` or ``<table>-<part>.parquet``, or lie in folders of these names.
    """
    reader = spark.readStream.schema(S.TABLES[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(table_files(folder, table))


def _listing_versions(df: DataFrame, batch_id: int) -> DataFrame:
    order = F.struct(F.col("write_date"), arrival_order(batch_id))
    return df.select(*PROPERTY_COLS, order.alias("_order"))


def _latest_in_batch(df: DataFrame) -> DataFrame:
    best = df.groupBy("id").agg(F.max_by(F.struct(*PROPERTY_COLS, "_order"), F.col("_order")).alias("_v"))
    return best.select("_v.*")


# --- dashboard figures --------------------------------------------------------

def dashboard_kpis(spark: SparkSession, folder: str, root: str, as_of=DEFAULT_AS_OF, tz: str = DEFAULT_TZ,
                   files_per_batch: int | None = None) -> DataFrame:
    """Stream listing versions; keep the latest per id and the five figures over them."""
    name = "stream_kpis"

    def on_batch(df: DataFrame, batch_id: int) -> None:
        if is_done(spark, root, name, batch_id):
            return
        prev = previous_tables(spark, root, name, batch_id)
        updates = _latest_in_batch(_listing_versions(df, batch_id))
        listings = merge_latest(prev["listings"] if prev else None, updates, "id", PROPERTY_COLS)
        listings = listings.checkpoint()
        P.publish(spark, root, name, batch_version(batch_id),
                  {"listings": listings, "kpis": dash.dashboard_kpis(listings, as_of, tz)})

    stream = table_stream(spark, folder, "property", files_per_batch).select("*", "_metadata")
    run_to_completion(stream.writeStream.foreachBatch(on_batch)
                      .option("checkpointLocation", f"{root}/{name}/_stream"))
    return P.read_latest(spark, root, name)["kpis"]


# --- new offers per day -------------------------------------------------------

def daily_new_offers(spark: SparkSession, folder: str, root: str, files_per_batch: int | None = None) -> DataFrame:
    """Offers per (UTC day of creation, listing type); late rows update their day's count."""
    name = "stream_new_offers"
    listings = read_table_files(spark, folder, "property").select(F.col("id").alias("property_id"), "property_type_id")
    offers = table_stream(spark, folder, "offer", files_per_batch)
    counts = (offers.join(listings, "property_id", "left")
              .groupBy(F.to_date("create_date").alias("day"), "property_type_id")
              .agg(F.count(F.lit(1)).alias("new_offers")))
    keys = ["day", "property_type_id"]

    def on_batch(df: DataFrame, batch_id: int) -> None:
        if is_done(spark, root, name, batch_id):
            return
        prev = previous_tables(spark, root, name, batch_id)
        updates = df.select(*keys, F.col("new_offers").cast("bigint"))
        if prev:
            old = prev["counts"]
            cond = [old[k].eqNullSafe(updates[k]) for k in keys]
            kept = old.join(updates, cond, "left_anti")
            updates = kept.unionByName(updates)
        P.publish(spark, root, name, batch_version(batch_id), {"counts": updates})

    run_to_completion(counts.writeStream.outputMode("update").foreachBatch(on_batch)
                      .option("checkpointLocation", f"{root}/{name}/_stream"))
    return P.read_latest(spark, root, name)["counts"]


# --- listing report -----------------------------------------------------------

def report_update(spark: SparkSession, folder: str, root: str, files_per_batch: int | None = None) -> DataFrame:
    """Keep the per-listing report current from a stream of offers and one of listing versions.

    Offer counters are kept per listing key whether or not the listing has
    arrived; a listing's report row is recomputed only when it or one of its
    offers arrives, so offers that precede their listing count once it does.
    """
    name = "stream_report"
    offers = table_stream(spark, folder, "offer", files_per_batch).select(
        F.lit("offer").alias("_kind"), "property_id", "price", "_metadata")
    props = table_stream(spark, folder, "property", files_per_batch).select(
        F.lit("property").alias("_kind"), F.col("id").alias("property_id"), F.lit(None).cast("double").alias("price"),
        "_metadata", *[F.col(c).alias(f"_p_{c}") for c in PROPERTY_COLS])
    both = offers.unionByName(props, allowMissingColumns=True)

    def on_batch(df: DataFrame, batch_id: int) -> None:
        if is_done(spark, root, name, batch_id):
            return
        prev = previous_tables(spark, root, name, batch_id)
        new_offers = df.where(F.col("_kind") == "offer").groupBy("property_id").agg(
            F.max("price").alias("best_offer"), F.count(F.lit(1)).alias("offer_count"))
        stats = new_offers
        if prev:
            stats = (prev["offer_stats"].unionByName(new_offers).groupBy("property_id")
                     .agg(F.max("best_offer").alias("best_offer"), F.sum("offer_count").alias("offer_count")))
        versions = df.where(F.col("_kind") == "property").select(
            *[F.col(f"_p_{c}").alias(c) for c in PROPERTY_COLS],
            F.struct(F.col("_p_write_date"), arrival_order(batch_id)).alias("_order"))
        listings = merge_latest(prev["listings"] if prev else None, _latest_in_batch(versions), "id", PROPERTY_COLS)
        stats, listings = stats.checkpoint(), listings.checkpoint()
        changed = df.select(F.col("property_id").alias("id")).distinct()
        fresh = report.report_from_stats(listings.join(changed, "id", "left_semi").select(*PROPERTY_COLS), stats)
        rep = fresh if prev is None else prev["report"].join(changed, "id", "left_anti").unionByName(fresh)
        P.publish(spark, root, name, batch_version(batch_id),
                  {"offer_stats": stats, "listings": listings, "report": rep})

    run_to_completion(both.writeStream.foreachBatch(on_batch)
                      .option("checkpointLocation", f"{root}/{name}/_stream"))
    return P.read_latest(spark, root, name)["report"]


# --- command log --------------------------------------------------------------

SNAPSHOT = ("property", "offer", "invoice", "invoice_line")


class OutOfOrderCommands(RuntimeError):
    """A new command arrived after a command with a higher seq was applied."""


def command_apply(spark: SparkSession, folder: str, root: str, files_per_batch: int | None = None) -> DataFrame:
    """Apply the command log as it arrives; returns every seq's outcome.

    The snapshot tables in ``folder`` are the starting state. Each micro-batch
    drops seqs already applied (copies arriving later), replays the rest in
    seq order against the previous batch's snapshots and publishes the new
    snapshots together with the cumulative outcomes. A new seq below one
    already applied cannot be put in order any more and stops the job.
    """
    name = "stream_commands"
    static = {t: read_table_files(spark, folder, t) for t in ("property_type", "partner", *SNAPSHOT)}

    def on_batch(df: DataFrame, batch_id: int) -> None:
        if is_done(spark, root, name, batch_id):
            return
        prev = previous_tables(spark, root, name, batch_id)
        state = prev or {t: static[t] for t in SNAPSHOT}
        cmds = df.drop("_metadata") if "_metadata" in df.columns else df
        if prev:
            cmds = cmds.join(prev["outcomes"].select("seq"), "seq", "left_anti")
            applied_up_to = prev["outcomes"].agg(F.max("seq")).first()[0]
            if applied_up_to is not None and not cmds.where(F.col("seq") < applied_up_to).isEmpty():
                raise OutOfOrderCommands(
                    f"micro-batch {batch_id} holds new commands below seq {applied_up_to}, already applied past")
        batch = replay.apply_command_log(state["property"], state["offer"], static["property_type"],
                                         static["partner"], state["invoice"], state["invoice_line"], cmds)
        outcomes = batch.outcomes if prev is None else prev["outcomes"].unionByName(batch.outcomes)
        P.publish(spark, root, name, batch_version(batch_id),
                  {**{t: batch.tables[t] for t in SNAPSHOT}, "outcomes": outcomes})

    stream = table_stream(spark, folder, "user_action", files_per_batch)
    run_to_completion(stream.writeStream.foreachBatch(on_batch)
                      .option("checkpointLocation", f"{root}/{name}/_stream"))
    return P.read_latest(spark, root, name)["outcomes"]


def new_commands(spark: SparkSession, root: str, name: str, batch_id: int, df: DataFrame) -> tuple[DataFrame | None, Row | None]:
    """A micro-batch's commands that no earlier one applied (None if there are none), and the last published row of ``progress``.

    Jobs that use it publish the applied ``seqs`` and a ``progress`` row with ``last_seq``. Copies of
    a command may arrive in a later micro-batch; a new one that belongs before an applied one stops the job.
    """
    done = [c for c in P.commits(spark, root, name) if c["version"] < batch_version(batch_id)]
    cmds, last = distinct_commands(df), None
    if done:
        cmds = cmds.join(spark.read.parquet(*[P.table_path(root, name, c, "seqs") for c in done]), "seq", "left_anti")
        last = spark.read.parquet(P.table_path(root, name, done[-1], "progress")).first()
    cmds = cmds.checkpoint()
    if last and not cmds.where(F.col("seq") < last["last_seq"]).isEmpty():
        raise OutOfOrderCommands(f"micro-batch {batch_id} holds new commands below seq {last['last_seq']}, already applied past")
    return (None if cmds.isEmpty() else cmds), last


def offer_expiry(spark: SparkSession, folder: str, root: str, files_per_batch: int | None = None) -> DataFrame:
    """Apply the command log as it arrives and expire pending offers once its clock has passed their deadline.

    The clock is the latest UTC day of a command so far; it never turns back. Listings and offers in
    ``folder`` are the starting state. A micro-batch publishes the rows it changed, the seqs it applied
    and the clock together. Returns every offer with ``expired_on``, the day on which this job expired it.
    """
    name = "stream_expiry"
    static = {t: read_table_files(spark, folder, t) for t in ("property_type", "partner", "property", "offer")}
    start = {"property": static["property"], "offer": static["offer"].withColumn("expired_on", F.lit(None).cast("date"))}

    def on_batch(df: DataFrame, batch_id: int) -> None:
        if is_done(spark, root, name, batch_id):
            return
        cmds, last = new_commands(spark, root, name, batch_id, df)
        if cmds is None:
            return
        clock = replay.clock_of(cmds.select("seq", "ts"), last and last["day"])
        prop, offer = (keyed_table(spark, root, name, batch_id, t, start[t]) for t in ("property", "offer"))
        folded = replay.fold(replay.route_commands(prop, offer, static["property_type"], static["partner"], cmds).rows, clock=clock)
        P.publish(spark, root, name, batch_version(batch_id), {
            **keyed_changes("property", replay.properties_after(folded, prop), batch_id),
            **keyed_changes("offer", replay.offers_after(folded, offer, clock), batch_id),
            "seqs": cmds.select("seq"), "progress": spark.createDataFrame([(clock.last_seq, clock.steps[-1][2])], "last_seq long, day int")})

    stream = table_stream(spark, folder, "user_action", files_per_batch)
    run_to_completion(stream.writeStream.foreachBatch(on_batch)
                      .option("checkpointLocation", f"{root}/{name}/_stream"))
    last = P.read_latest(spark, root, name)
    offers = keyed_table(spark, root, name, 10 ** 12 - 1, "offer", start["offer"])
    # Offers that the last command left past their deadline expire after it.
    day = F.date_from_unix_date(F.lit(last["progress"].first()["day"] if last else None).cast("int"))
    late = F.coalesce(F.col("status").isNull() & (F.col("deadline") < day), F.lit(False))
    return offers.select("id", "property_id", F.when(late, "expired").otherwise(F.col("status")).alias("status"), "deadline",
                         F.when(late, day).otherwise(F.col("expired_on")).alias("expired_on"))
