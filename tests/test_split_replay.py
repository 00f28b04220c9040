"""The log of a busy listing, spread over many tasks, against one command after the other."""

from __future__ import annotations

import random

import pytest

from listing_analytics.operators import replay
from tests.compare import rows_of_spark
from tests.fixture import commands, tables
from tests.sequential import Model, days, random_log

OWNERS = {1: 1, 2: 1, 3: 1, 4: 2, 5: 3, 6: 4}


def _log(seed: int, size: int) -> list[dict]:
    """A random log, made up for the tests, in which no two listings can own the same offer; some listings are made, deleted and made again."""
    rnd = random.Random(seed)
    log = random_log(rnd, size)
    for c in log:
        if c["action"] == "create_offer":
            c["new_offer_id"] = rnd.choice([*range(1, 15), None])
            c["property_id"] = OWNERS.get(c["new_offer_id"], (c["new_offer_id"] or 0) % 3 + 6)
        elif c["action"] == "create_property":
            c["new_property_id"] = rnd.randint(1, 9)
        elif c["action"] == "update_property":
            c["set_fields"] = rnd.choice([["expected_price"], ["expected_price", "garden"], ["bedrooms"], ["name"], ["property_type_id"], ["state"], None])
    return log


def _replay(snap, cmds, **how):
    return replay.apply_command_log(*(snap[t] for t in ("property", "offer", "property_type", "partner", "invoice", "invoice_line")), cmds, **how)


@pytest.mark.parametrize("seed", range(4))
def test_split_replay_equals_a_sequential_model(spark, seed):
    snap = tables(spark)
    stray = snap["offer"].where("id = 1").selectExpr("12L as id", "6L as property_id", *[c for c in snap["offer"].columns if c not in ("id", "property_id")])
    snap["offer"] = snap["offer"].unionByName(stray)  # an offer on a listing that only the log creates
    cmds = commands(spark, _log(seed, 250))
    model = Model(snap)
    expected = {c["seq"]: model.apply(c) for c in sorted(cmds.collect(), key=lambda c: c["seq"])}
    assert replay.route_commands(snap["property"], snap["offer"], snap["property_type"], snap["partner"], cmds).merged is None
    got = _replay(snap, cmds, split_above=0)
    assert {r["seq"]: r["outcome"] for r in got.outcomes.collect()} == expected
    for name, rows in (("property", model.group.props), ("offer", model.group.offers)):
        columns = snap[name].columns
        assert {tuple(days(r[c]) for c in columns) for r in got.tables[name].select(*columns).collect()} == {tuple(r[c] for c in columns) for r in rows.values()}, name
    whole = _replay(snap, cmds)
    for name in ("invoice", "invoice_line"):
        assert rows_of_spark(got.tables[name]) == rows_of_spark(whole.tables[name]), name
    assert rows_of_spark(got.price_history) == rows_of_spark(whole.price_history)
    assert {"applied", "already_sold", "offer_on_sold", "missing_reference"} <= set(expected.values())


def test_the_first_offer_that_the_asking_price_of_its_time_allows_wins(spark):
    # Made up for the test: listing 1 asks 100; its offers are 89, 90 and 120.
    log = [{"action": "accept_offer", "offer_id": 1}, {"action": "update_property", "property_id": 1, "set_fields": ["expected_price"], "expected_price": 130.0},
           {"action": "accept_offer", "offer_id": 2}, {"action": "update_property", "property_id": 1, "set_fields": ["expected_price"], "expected_price": 95.0},
           {"action": "accept_offer", "offer_id": 1}, {"action": "accept_offer", "offer_id": 3},
           {"action": "update_property", "property_id": 1, "set_fields": ["expected_price"], "expected_price": 99.0}]
    got = _replay(tables(spark), commands(spark, log), split_above=0)
    assert [r["outcome"] for r in got.outcomes.orderBy("seq").collect()] == [
        "price_below_floor", "applied", "price_below_floor", "applied", "applied", "already_sold", "price_below_floor"]
    assert {r["id"]: r["status"] for r in got.tables["offer"].where("property_id = 1").collect()} == {1: "accepted", 2: "refused", 3: "expired"}
