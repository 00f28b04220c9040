"""The ordered replay agrees with the set-based operator of each action, and with itself in chunks."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from listing_analytics.operators import replay, split_replay, workflow
from listing_analytics.plans import jobs
from listing_analytics.sources.tables import read_table
from tests import fixture
from tests.fixture import commands, tables
from tests.compare import rows_of_spark

NAMES = ("property", "offer", "property_type", "partner", "invoice", "invoice_line", "user_action")

SET_BASED = {
    "sell": lambda t, u: workflow.mark_sold(t["property"], u),
    "cancel": lambda t, u: workflow.cancel_properties(t["property"], u),
    "accept_offer": lambda t, u: workflow.accept_offers(t["property"], t["offer"], u),
    "refuse_offer": lambda t, u: workflow.refuse_offers(t["offer"], u),
    "delete_offer": lambda t, u: workflow.delete_offers(t["offer"], u),
    "delete_property": lambda t, u: workflow.delete_properties(t["property"], t["offer"], u),
    "create_property": lambda t, u: workflow.create_properties(t["property"], t["property_type"], u),
    "create_offer": lambda t, u: workflow.create_offers(t["offer"], t["property"], t["partner"], u),
    "update_offer": lambda t, u: workflow.update_offers(t["offer"], t["partner"], u),
    "update_property": lambda t, u: workflow.update_properties(t["property"], t["property_type"], u),
}


@pytest.fixture(scope="module")
def odd_tables(spark, odd_dir):
    return {n: read_table(spark, odd_dir, n) for n in NAMES}


def _replay(t, ua):
    return replay.apply_command_log(t["property"], t["offer"], t["property_type"], t["partner"], t["invoice"],
                                    t["invoice_line"], ua)


@pytest.mark.parametrize("action", sorted(SET_BASED))
def test_single_action_log_matches_set_based_operator(odd_tables, action):
    ua = odd_tables["user_action"].where(F.col("action") == action)
    folded = _replay(odd_tables, ua)
    direct = SET_BASED[action](odd_tables, ua)
    assert rows_of_spark(folded.outcomes.select("seq", "outcome")) == rows_of_spark(
        direct.outcomes.select("seq", "outcome"))
    for name, table in direct.tables.items():
        if name in folded.tables:
            cols = folded.tables[name].columns
            assert rows_of_spark(folded.tables[name]) == rows_of_spark(table.select(*cols)), name


def test_every_seq_once(odd_tables):
    out = _replay(odd_tables, odd_tables["user_action"]).outcomes
    distinct = odd_tables["user_action"].select("seq").distinct().count()
    assert out.count() == distinct == out.select("seq").distinct().count()


def test_chunked_and_resumed_replay_equals_one_pass(spark, odd_tables, scratch):
    ua = odd_tables["user_action"]
    one = _replay(odd_tables, ua)
    snap = {k: odd_tables[k] for k in ("property_type", "partner", "property", "offer", "invoice", "invoice_line")}
    outcomes, final = jobs.apply_command_log(spark, snap, ua, scratch, chunks=4)
    assert rows_of_spark(outcomes) == rows_of_spark(one.outcomes)
    for name in ("property", "offer", "invoice", "invoice_line"):
        assert rows_of_spark(final[name]) == rows_of_spark(one.tables[name].select(*final[name].columns)), name
    again, _ = jobs.apply_command_log(spark, snap, ua, scratch, chunks=4)
    assert rows_of_spark(again) == rows_of_spark(outcomes)


def test_deadlines_beyond_the_year_9999(spark):
    snap = fixture.tables(spark)
    log = [{"action": "create_offer", "property_id": 1, "new_offer_id": 50 + i, "price": 95.0, "validity": v}
           for i, v in enumerate([4_000_000, -4_000_000, 2_147_483_647])]
    cmds = fixture.commands(spark, log + [{"action": "update_offer", "offer_id": 1, "validity": 5_000_000, "set_fields": ["validity"]}])
    folded = _replay({**snap}, cmds)
    assert [r["outcome"] for r in folded.outcomes.collect()] == ["applied"] * 4
    direct = workflow.create_offers(snap["offer"], snap["property"], snap["partner"], cmds.where("action = 'create_offer'"))
    changed = workflow.update_offers(direct.tables["offer"], snap["partner"], cmds.where("action = 'update_offer'"))
    columns = ["id", F.unix_date("deadline").alias("day"), "validity", "status"]
    assert rows_of_spark(folded.tables["offer"].select(*columns)) == rows_of_spark(changed.tables["offer"].select(*columns))


@pytest.fixture()
def plain_shuffles(spark):
    """Joins move both sides, and small partitions stay apart."""
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    old = {k: spark.conf.get(k) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    yield
    for k, v in old.items():
        spark.conf.set(k, v)


def test_commands_that_name_no_offer_spread_over_tasks(spark, plain_shuffles):
    snap = tables(spark)
    log = [{"action": "update_property", "property_id": i % 5 + 1, "set_fields": ["bedrooms"]} for i in range(400)] + [{"action": "refuse_offer", "offer_id": 1}]
    routed = replay.route_commands(snap["property"], snap["offer"], snap["property_type"], snap["partner"], commands(spark, log)).commands
    by_task = [r["count"] for r in routed.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(by_task) == 401 and max(by_task) < 200
    assert {r["_g"] for r in routed.where("offer_id = 1").collect()} == {1}


def test_offers_of_one_buyer_spread_over_tasks(spark, plain_shuffles):
    snap = tables(spark)
    log = [{"action": "create_offer", "property_id": i % 5 + 1, "new_offer_id": 100 + i, "partner_id": 1, "price": 100.0} for i in range(400)]
    routed = replay.route_commands(snap["property"], snap["offer"], snap["property_type"], snap["partner"], commands(spark, log)).commands
    by_task = [r["count"] for r in routed.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(by_task) == 400 and max(by_task) < 200


def test_taking_back_a_sale_does_not_go_through_all_offers():
    ts = dt.datetime(2024, 3, 15)
    group = replay._Group(late=True)
    group.load({**dict.fromkeys(replay.FOLD_SCHEMA.names), "_kind": "property", "id": 1, "state": "new"})
    for i in range(1_000):
        group.load({**dict.fromkeys(replay.FOLD_SCHEMA.names), "_kind": "offer", "id": i, "property_id": 1, "price": 1.0})
    accept = {"action": "accept_offer", "outcome": None, "offer_id": 7, "seq": 1, "ts": ts}
    group.begin()
    assert group.apply(accept) == "applied" and len(group.journal) < 10
    group.undo()
    assert {r["status"] for r in group.final_rows() if r["_kind"] == "offer"} == {None}
    group.apply(accept)
    found = {r["id"]: (r["status"], r["write_date"]) for r in group.final_rows() if r["_kind"] == "offer"}
    assert found == {i: ("accepted" if i == 7 else "refused", ts) for i in range(1_000)}


def test_a_busy_listing_leaves_the_fold_in_small_batches():
    given = {"_g": 1, "role": "manager", "partner_ok": True, "action": "create_offer", "property_id": 1, "partner_id": 1, "price": 1.0, "ts": dt.datetime(2024, 3, 15)}
    rows = [{"_g": 1, "_kind": "property", "id": 1, "state": "new"}] + [{**given, "_kind": "cmd", "seq": i, "call": i, "new_offer_id": i} for i in range(25_000)]
    batches = [replay._batch(rows[i:i + 5_000]) for i in range(0, len(rows), 5_000)]
    sizes = [b.num_rows for b in replay._fold_partition(calls=True)(batches)]
    assert sum(sizes) == 50_001 and max(sizes) <= 15_000


def test_withdrawal_replays_the_log_with_the_user_only_where_the_user_acted(spark, monkeypatch):
    snap = tables(spark)
    log = [{"action": "cancel", "property_id": 1, "actor_partner_id": 2}, {"action": "sell", "property_id": 1}, *[{"action": "sell", "property_id": 4}] * 5]
    folded, fold_log = [], split_replay.fold_log
    monkeypatch.setattr(split_replay, "fold_log", lambda log, *more: folded.append(log.rows.where("_kind = 'cmd'").count()) or fold_log(log, *more))
    changed = replay.withdraw_user_commands(snap, commands(spark, log), 2).outcomes.collect()
    assert [tuple(r) for r in changed] == [(2, "sell", 1, "canceled_cannot_sell", "applied")]
    assert sorted(folded) == [2, 6]
