"""Joins in which one key has most of the rows."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from listing_analytics import schema as S
from listing_analytics.functions.joins import join_spread
from listing_analytics.operators import replay, split_replay
from tests.compare import rows_of_spark
from tests.fixture import CMD_TS, commands, tables


@pytest.fixture()
def shuffled(spark):
    """Joins move both sides, as they do with large tables."""
    conf = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def _tasks(df) -> int:
    return df.select(F.spark_partition_id().alias("task")).distinct().count()


@pytest.mark.parametrize("how", ["inner", "left"])
def test_a_spread_join_has_the_rows_of_an_ordinary_one(spark, how):
    df = spark.range(200).selectExpr("id", "case when id < 150 then 1 when id < 190 then id % 7 end as k")
    other = spark.createDataFrame([(1, "a"), (1, "b"), (3, "c"), (None, "d"), (99, "e")], "k long, v string")
    got, want = join_spread(df, other, ["k"], "id", how), df.join(other, "k", how)
    assert got.columns == want.columns and rows_of_spark(got) == rows_of_spark(want)


@pytest.fixture()
def busy_log(spark):
    """A routed log with 100 commands on one listing, made up for the test."""
    snap = tables(spark)
    log = commands(spark, [{"action": "update_property", "property_id": 1, "set_fields": ["garden"], "garden": True}] * 100)
    return replay.route_commands(*(snap[t] for t in ("property", "offer", "property_type", "partner")), log).rows.checkpoint()


def test_the_commands_of_a_busy_listing_meet_their_listing_in_many_tasks(busy_log, shuffled):
    cmds = split_replay._spans(busy_log).withColumn("asked", F.col("life.expected_price")).checkpoint()
    assert cmds.count() == 100 and _tasks(cmds) > 3


@pytest.mark.parametrize("shared", [False, True])
def test_offers_find_their_group_without_meeting_by_listing(spark, shuffled, shared):
    snap = tables(spark)
    # Made up for the test: offer 1 is of listing 1, and may be of listing 2 as well.
    log = [{"action": "refuse_offer", "offer_id": i} for i in (1, 2, 3)] + [{"action": "create_offer", "property_id": 2, "new_offer_id": 1, "price": 1.0}] * shared
    routed = replay.route_commands(*(snap[t] for t in ("property", "offer", "property_type", "partner")), commands(spark, log))
    assert (routed.merged is not None) == shared
    assert {(r["id"], r["_g"]) for r in routed.rows.where("_kind = 'offer'").collect()} == {(1, 1), (2, 1), (3, 1)}
    plan = routed.rows._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"hashpartitioning\(_key#\d+L?, \d+\)", plan)


def test_the_rows_of_a_busy_merged_listing_find_their_group_in_many_tasks(spark, shuffled):
    labels = spark.createDataFrame([(1, 1), (2, 1)], "node long, label long")
    rows = spark.range(100).selectExpr("id", "case when id < 98 then 2 when id = 98 then 7 end as _key")
    got = replay.with_group(rows, labels, "id").checkpoint()
    assert {(r["_key"], r["_g"]) for r in got.collect()} == {(2, 1), (7, 7), (None, None)}
    assert got.count() == 100 and _tasks(got) > 3


def test_the_offers_of_a_busy_listing_meet_its_sale_in_many_tasks(spark, shuffled):
    offer = spark.range(100).select(*[(F.col("id") if f.name == "id" else F.lit(1 if f.name == "property_id" else None)).cast(f.dataType).alias(f.name) for f in S.OFFER])
    sale = {"_kind": "bulk", "property_id": 1, "deleted": False, "accept_ts": CMD_TS, "accept_seq": 5}
    folded = spark.createDataFrame([tuple(sale.get(n) for n in replay.FOLD_SCHEMA.names)], replay.FOLD_SCHEMA)
    after = replay.offers_after(folded, offer)
    assert after.where("status = 'refused' and changed and not deleted").count() == 100 and _tasks(after) > 3
