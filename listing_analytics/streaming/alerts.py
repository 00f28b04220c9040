"""Alerts to buyers whose offer another buyer has overtaken, from the stream of user commands."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_analytics.operators import outbid, replay
from listing_analytics.plans import publish as P
from listing_analytics.sources.tables import read_table_files
from listing_analytics.streaming.jobs import new_commands, table_stream
from listing_analytics.streaming.state import batch_version, is_done, keyed_changes, keyed_table, run_to_completion


def outbid_alerts(spark: SparkSession, folder: str, root: str, files_per_batch: int | None = None) -> DataFrame:
    """Apply the command log as it arrives and return a row per offer that lost its listing's lead to another buyer.

    Offers expire by the log's clock as in ``offer_expiry``. A micro-batch publishes its alerts together with
    the listings and offers it changed, so a restarted job neither repeats nor loses an alert.
    """
    name = "outbid_alerts"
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
        folded = replay.fold(replay.route_commands(prop, offer, static["property_type"], static["partner"], cmds).rows, clock=clock, versions=True)
        stretches = outbid.open_offers(folded, offer, clock).checkpoint()
        P.publish(spark, root, name, batch_version(batch_id), {
            "alerts": outbid.overtaken_offers(stretches, clock.steps[0][0], clock.last_seq),
            **keyed_changes("property", replay.properties_after(folded, prop), batch_id),
            **keyed_changes("offer", replay.offers_after(folded, offer, clock), batch_id),
            "seqs": cmds.select("seq"), "progress": spark.createDataFrame([(clock.last_seq, clock.steps[-1][2])], "last_seq long, day int")})

    stream = table_stream(spark, folder, "user_action", files_per_batch)
    run_to_completion(stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", f"{root}/{name}/_stream"))
    sent = [P.table_path(root, name, c, "alerts") for c in P.commits(spark, root, name)]
    return spark.read.schema(outbid.ALERT).parquet(*sent) if sent else spark.createDataFrame([], outbid.ALERT)
