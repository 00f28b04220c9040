"""Buyers whose leading offer another buyer's offer has overtaken.

While a log is replayed, each offer is open over one or more stretches of commands. Whether
a new price leads, and over whom, depends on the offers open at that command. Stretches are
cut into blocks of seqs (see ``functions.intervals``) and summed up to the highest price per
listing and block. So a listing with very many offers and commands is spread over many tasks, and
only the overtaken offers themselves are looked up one by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listing_analytics.functions.intervals import blocks_of_interval, blocks_of_point, levels_up_to
from listing_analytics.operators.replay import Clock, expiry_step

ALERT = "seq long, offer_id long, partner_id long, property_id long, price double, new_price double"
_OFFER = ("id", "property_id", "partner_id", "price", "deadline")


def open_offers(folded: DataFrame, offer: DataFrame, clock: Clock) -> DataFrame:
    """Each stretch over which an offer was open with the same values, from a fold with ``versions``.

    ``since`` is the command that began it (NULL if it stood before the log). Commands from ``first`` to
    ``last`` found the offer so; there are none if ``last`` is smaller. ``offer`` are the offers before the log.
    """
    named = folded.where("_kind = 'offer'")
    changed = (folded.where("_kind = 'ended'").unionByName(named.where("not deleted and status is null"))
               .select(*_OFFER, F.when(F.col("since") >= 0, F.col("since")).alias("since"), F.when(F.col("_kind") == "ended", F.col("seq")).alias("until")))
    closed = folded.where("_kind = 'bulk'").select("property_id", F.least("accept_seq", "seq").alias("until"))
    others = (offer.where("status is null").join(named.select("id"), "id", "left_anti").join(closed, "property_id", "left")
              .select(*_OFFER, F.lit(None).cast("long").alias("since"), "until"))
    # The clock expires an offer before the first command past its deadline that follows the offer's last change.
    step = expiry_step(clock)["seq"]
    expired = F.when(step.isNotNull(), F.greatest(step - 1, F.coalesce("since", F.lit(-1))))
    return changed.unionByName(others).where("price is not null and property_id is not null").select(
        "id", "property_id", "partner_id", "price", "since", F.coalesce(F.col("since") + 1, F.lit(clock.steps[0][0])).alias("first"),
        F.least("until", expired, F.lit(clock.last_seq)).alias("last"))


def overtaken_offers(stretches: DataFrame, first_seq: int, last_seq: int) -> DataFrame:
    """One row per open offer that lost the lead of its listing to another buyer's new or changed offer.

    ``stretches`` come from ``open_offers`` for the commands from ``first_seq`` to ``last_seq``. An offer
    leads if its price is above every other open one. Only a command that gives an offer the lead by its own price
    counts, not one that removes the offers above it. All offers tied for the highest price before it are overtaken.
    """
    levels = levels_up_to(last_seq - first_seq)
    bids = stretches.where("since is not null").select(
        F.col("since").alias("seq"), F.col("id").alias("bid_id"), F.col("partner_id").alias("bidder"), "property_id", F.col("price").alias("new_price"))
    rivals = (stretches.join(bids.select("property_id").distinct(), "property_id", "left_semi")
              .withColumns({"first": F.col("first") - first_seq, "last": F.col("last") - first_seq}).where("first <= last")
              .select("property_id", "id", "partner_id", "price", F.explode(blocks_of_interval("first", "last", levels)).alias("block")))
    prices = rivals.groupBy("property_id", "block", "price").agg(F.count("*").alias("n"), F.min("id").alias("id"))
    highest = prices.groupBy("property_id", "block").agg(F.max(F.struct("price", "n", "id")).alias("top")).select("property_id", "block", "top.*")

    placed = bids.withColumn("at", F.col("seq") - first_seq).withColumn("block", F.explode(blocks_of_point("at", levels))).drop("at")
    bid = ["seq", "bid_id", "bidder", "property_id", "new_price"]
    found = placed.join(highest, ["property_id", "block"]).groupBy(*bid, "price").agg(F.sum("n").alias("n"), F.min("id").alias("id"))
    before = found.groupBy(*bid).agg(F.max(F.struct("price", "n", "id")).alias("top"))
    led_already = (F.col("top.n") == 1) & (F.col("top.id") == F.col("bid_id"))
    leads = before.where((F.col("new_price") > F.col("top.price")) & ~led_already).select(*bid, F.col("top.price").alias("price"))

    leads = leads.withColumn("at", F.col("seq") - first_seq).withColumn("block", F.explode(blocks_of_point("at", levels)))
    lost = leads.join(rivals, ["property_id", "block", "price"]).where((F.col("id") != F.col("bid_id")) & ~F.col("partner_id").eqNullSafe(F.col("bidder")))
    return lost.select("seq", F.col("id").alias("offer_id"), "partner_id", "property_id", "price", "new_price")
