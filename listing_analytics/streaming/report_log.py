"""The per-listing report, kept current from the stream of user commands.

Commands also delete and reprice offers, so a listing's best price can go down. Each listing
keeps its ``KEPT`` highest different prices with the number of offers at each. A micro-batch
adds and takes away the prices of the offers it changed. Only when all kept prices of a listing
are gone while it still has offers are its offers read again. A micro-batch writes only the
report rows, counts, listings and offers that it changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from listing_analytics.operators import replay, report
from listing_analytics.plans import publish as P
from listing_analytics.sources.tables import read_table_files
from listing_analytics.streaming.jobs import new_commands, table_stream
from listing_analytics.streaming.state import batch_version, is_done, keyed_changes, keyed_table, run_to_completion

KEPT = 8


def highest_prices(prices: DataFrame) -> DataFrame:
    """``id`` and ``highest``, the listing's ``KEPT`` highest prices (``id``, ``price``, ``n``) as structs, highest first."""
    order = Window.partitionBy("id").orderBy(F.desc("price"))
    top = prices.where(F.col("price").isNotNull()).withColumn("_at", F.row_number().over(order)).where(F.col("_at") <= KEPT)
    return top.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("price", "n")), False).alias("highest"))


def price_counts(offers: DataFrame) -> DataFrame:
    """Per listing ``id`` the number of ``offers``, of those with a price (``priced``), and its highest prices."""
    prices = offers.groupBy(F.col("property_id").alias("id"), "price").agg(F.count("*").alias("n"))
    totals = prices.groupBy("id").agg(F.sum("n").alias("offers"), F.coalesce(F.sum(F.when(F.col("price").isNotNull(), F.col("n"))), F.lit(0)).alias("priced"))
    return totals.join(highest_prices(prices), "id", "left").select("id", "offers", "priced", F.coalesce("highest", _none()).alias("highest"))


def _none():
    return F.array().cast("array<struct<price: double, n: long>>")


def changed_counts(counts: DataFrame, changes: DataFrame, offers: DataFrame) -> DataFrame:
    """New price counts of the listings in ``changes`` (``id``, ``price``, ``n`` offers more or fewer); ``offers`` are the current ones."""
    totals = changes.groupBy("id").agg(F.sum("n").alias("_more"), F.coalesce(F.sum(F.when(F.col("price").isNotNull(), F.col("n"))), F.lit(0)).alias("_more_priced"))
    old = totals.join(counts, "id", "left").select("id", (F.coalesce("offers", F.lit(0)) + F.col("_more")).alias("offers"), (F.coalesce("priced", F.lit(0)) + F.col("_more_priced")).alias("priced"),
                                                   F.coalesce("priced", F.lit(0)).alias("_before"), F.coalesce("highest", _none()).alias("_old"))
    known = F.aggregate("_old", F.lit(0).cast("long"), lambda total, p: total + p["n"]) == F.col("_before")
    lowest = F.when(~known, F.element_at("_old", -1)["price"])  # what is cheaper isn't known price by price
    merged = (old.select("id", F.explode("_old").alias("p")).select("id", "p.*").unionByName(changes)
              .groupBy("id", "price").agg(F.sum("n").alias("n")).where(F.col("n") > 0)
              .join(old.select("id", lowest.alias("_lowest")), "id").where(F.col("_lowest").isNull() | (F.col("price") >= F.col("_lowest"))))
    new = old.join(highest_prices(merged.select("id", "price", "n")), "id", "left").select("id", "offers", "priced", F.coalesce("highest", _none()).alias("highest")).checkpoint()
    spent = (F.size("highest") == 0) & (F.col("priced") > 0)
    if new.where(spent).isEmpty():
        return new
    again = offers.join(new.where(spent).select(F.col("id").alias("property_id")), "property_id", "left_semi")
    return new.where(~spent).unionByName(price_counts(again))


def _report(listings: DataFrame, counts: DataFrame) -> DataFrame:
    best = F.element_at("highest", 1)["price"]
    return report.report_from_stats(listings, counts.select(F.col("id").alias("property_id"), F.when(F.size("highest") > 0, best).alias("best_offer"), F.col("offers").alias("offer_count")))


def report_from_log(spark: SparkSession, folder: str, root: str, files_per_batch: int | None = None) -> DataFrame:
    """Apply the command log as it arrives and return the report over the listings and offers it leaves.

    The tables in ``folder`` are the starting state; copies of a command count once.
    """
    name = "stream_report_log"
    static = {t: read_table_files(spark, folder, t) for t in ("property_type", "partner", "property", "offer")}

    def on_batch(df: DataFrame, batch_id: int) -> None:
        if is_done(spark, root, name, batch_id):
            return
        cmds, _ = new_commands(spark, root, name, batch_id, df)
        if cmds is None:
            return
        listings, offers = (keyed_table(spark, root, name, batch_id, t, static[t]) for t in ("property", "offer"))
        counts = keyed_table(spark, root, name, batch_id, "counts", price_counts(static["offer"]))
        old_report = keyed_table(spark, root, name, batch_id, "report", report.property_report(static["property"], static["offer"]))
        folded = replay.fold(replay.route_commands(listings, offers, static["property_type"], static["partner"], cmds).rows)
        listings_now, offers_now = replay.properties_after(folded, listings).checkpoint(), replay.offers_after(folded, offers).checkpoint()

        before = offers.join(offers_now.where("changed").select("id"), "id", "left_semi").select(F.col("property_id").alias("id"), "price", F.lit(-1).alias("n"))
        after = offers_now.where("changed and not deleted").select(F.col("property_id").alias("id"), "price", F.lit(1).alias("n"))
        changes = before.unionByName(after).groupBy("id", "price").agg(F.sum("n").alias("n")).where("n != 0").checkpoint()
        new_counts = changed_counts(counts, changes, offers_now.where("not deleted")).checkpoint()
        counts_now = (counts.join(new_counts, "id", "left_anti").withColumn("changed", F.lit(False))
                      .unionByName(new_counts.withColumn("changed", F.lit(True))).withColumn("deleted", F.lit(False)))

        touched = new_counts.select("id").unionByName(listings_now.where("changed").select("id")).distinct().checkpoint()
        fresh = _report(listings_now.where("not deleted").join(touched, "id", "left_semi"), counts_now.join(touched, "id", "left_semi"))
        gone = listings_now.where("deleted").select("id")
        report_now = (old_report.join(touched, "id", "left_anti").withColumn("changed", F.lit(False)).unionByName(fresh.withColumn("changed", F.lit(True)))
                      .withColumn("deleted", F.lit(False)).unionByName(gone.withColumns({"changed": F.lit(True), "deleted": F.lit(True)}), allowMissingColumns=True))
        last_seq = cmds.agg(F.max("seq").alias("last_seq"))
        published = {"property": listings_now, "offer": offers_now, "counts": counts_now, "report": report_now}
        P.publish(spark, root, name, batch_version(batch_id), {
            "seqs": cmds.select("seq"), "progress": last_seq, **{k: v for t, rows in published.items() for k, v in keyed_changes(t, rows, batch_id).items()}})

    stream = table_stream(spark, folder, "user_action", files_per_batch)
    run_to_completion(stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", f"{root}/{name}/_stream"))
    return keyed_table(spark, root, name, 10 ** 12 - 1, "report", report.property_report(static["property"], static["offer"]))
