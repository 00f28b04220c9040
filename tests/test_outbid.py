"""Overtaken offers, compared with a model that looks at every offer before and after each command."""

from __future__ import annotations

import os
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from listing_analytics.functions.intervals import blocks_of_interval, blocks_of_point, levels_up_to
from listing_analytics.streaming.alerts import outbid_alerts
from tests.fixture import commands, tables
from tests.sequential import Model, days, random_log


def test_a_point_shares_one_block_with_each_interval_around_it(spark):
    last, size = 12, levels_up_to(12)
    points = spark.range(last + 1).withColumn("block", blocks_of_point("id", size)).collect()
    intervals = (spark.range((last + 1) ** 2).selectExpr(f"id div {last + 1} as a", f"id % {last + 1} as b")
                 .withColumn("block", blocks_of_interval("a", "b", size)).collect())
    for i in intervals:
        for p in points:
            assert len(set(i["block"]) & set(p["block"])) == (i["a"] <= p["id"] <= i["b"]), (i, p)


def _leader(offers: dict, listing: int):
    """The open offers of a listing with the highest price."""
    there = [o for o in offers.values() if o["property_id"] == listing and o["status"] is None and o["price"] is not None]
    return [o for o in there if o["price"] == max(p["price"] for p in there)]


def _alerts_by_a_model(snap, cmds):
    model, clock, out = Model(snap), -10 ** 6, []
    offers = model.group.offers
    for c in sorted(cmds.collect(), key=lambda c: c["seq"]):
        clock = max(clock, days(c["ts"].date()))
        for key, o in offers.items():
            if o["status"] is None and o["deadline"] is not None and o["deadline"] < clock:
                offers[key] = {**o, "status": "expired"}
        before = dict(offers)
        if model.apply(c) != "applied" or c["action"] not in ("create_offer", "update_offer"):
            continue
        bid = offers[c["new_offer_id" if c["action"] == "create_offer" else "offer_id"]]
        if _leader(offers, bid["property_id"]) != [bid] or [o["id"] for o in _leader(before, bid["property_id"])] == [bid["id"]]:
            continue
        others = {k: o for k, o in offers.items() if k != bid["id"]}
        out += [(c["seq"], o["id"], o["partner_id"], o["property_id"], o["price"], bid["price"])
                for o in _leader(others, bid["property_id"]) if o["partner_id"] != bid["partner_id"]]
    return sorted(out)


@pytest.mark.parametrize("seed", range(2))
def test_alerts_equal_a_sequential_model_over_restarts(spark, scratch, seed):
    snap = tables(spark)
    snap["partner"] = snap["partner"].withColumn("id", F.explode(F.array(F.lit(1), F.lit(2), F.lit(3)).cast("array<long>")))
    snap["property"] = snap["property"].withColumn("state", F.lit("new"))
    rnd = random.Random(seed)
    # Made up for the test: few listings, many bids by three buyers, prices that often tie.
    log = [{**c, "role": "manager", "partner_id": rnd.choice([1, 2, 3]), "price": rnd.choice([100.0, 150.0, 200.0, 250.0, 300.0, 350.0]), "property_id": rnd.randint(1, 3),
            "new_offer_id": 7 + i, "offer_id": max(1, 7 + i - rnd.randint(0, 9)), "validity": rnd.choice([None, -1, 1, 3, 30]),
            "action": rnd.choice(["create_offer"] * 6 + ["update_offer"] * 5 + ["refuse_offer", "delete_offer"] * 2 + [c["action"]]),
            "set_fields": rnd.choice([["price"], ["price", "partner_id"], ["validity"]])} for i, c in enumerate(random_log(rnd, 200))]
    cmds = commands(spark, log)
    live = f"{scratch}/live"
    os.makedirs(live)
    for name in ("property_type", "partner", "property", "offer"):
        pq.write_table(snap[name].toArrow(), f"{live}/{name}.parquet")
    for i, part in enumerate([cmds.where("seq <= 60"), cmds.where("seq > 50 and seq <= 120"), cmds.where("seq > 120 or seq = 3")]):  # some commands come twice
        pq.write_table(part.toArrow(), f"{live}/user_action-{i}.parquet")
        got = outbid_alerts(spark, live, f"{scratch}/out", files_per_batch=1)
    want = _alerts_by_a_model(snap, cmds)
    assert sorted(tuple(r) for r in got.collect()) == want
    assert len(want) > 10
