"""Calls that apply whole or not at all, against one command after the other with every failed call undone."""

from __future__ import annotations

import random

import pytest

from listing_analytics.operators import calls
from tests.fixture import commands, tables
from tests.sequential import Model, days, random_log


def _model(snap, cmds, key, stops: bool):
    """Rejections by seq for each call, in order, and the model's final state."""
    model, groups = Model(snap), {}
    for c in sorted(cmds.collect(), key=lambda c: c["seq"]):
        groups.setdefault(key(c), []).append(c)
    found = []
    for group in sorted(groups.values(), key=lambda g: g[-1]["seq"]):
        before, errors = model.saved(), {}
        for c in group:
            outcome = model.apply(c)
            if outcome != "applied":
                errors[c["seq"]] = outcome
                if stops:
                    break
        if errors:
            model.restore(before)
        found.append((group, errors))
    return found, model.group


def _same_tables(got, group, snap):
    for name, rows in (("property", group.props), ("offer", group.offers)):
        columns = snap[name].columns
        assert {tuple(days(r[c]) for c in columns) for r in got[name].select(*columns).collect()} == {tuple(r[c] for c in columns) for r in rows.values()}, name
    new = got["invoice"].where("id < 0").select("id", "partner_id", "amount_total").collect()
    assert sorted(map(tuple, new)) == sorted((-r["id"], r["partner_id"], r["price"]) for r in group.invoices.values())


@pytest.mark.parametrize("seed", range(3))
def test_atomic_calls_equal_a_sequential_model(spark, seed):
    snap = tables(spark)
    cmds = commands(spark, random_log(random.Random(seed), 70))
    found, group = _model(snap, cmds, lambda c: (c["actor_partner_id"], c["role"], c["action"], c["ts"].date()), True)
    expected = {}
    for members, errors in found:
        for c in members:
            expected[c["seq"]] = (members[-1]["seq"], c["action"], errors.get(c["seq"], "undone" if errors else "applied"))
    got = calls.apply_atomic_calls(snap, cmds.unionByName(cmds.where("seq % 5 = 0")))
    assert {r["seq"]: tuple(r)[1:] for r in got.outcomes.collect()} == expected and got.outcomes.count() == 70
    _same_tables(got.tables, group, snap)
    assert {"applied", "undone"} < {o for _, _, o in expected.values()}


@pytest.mark.parametrize("seed", range(2))
def test_strict_uploads_equal_a_sequential_model(spark, seed):
    snap = tables(spark)
    log = [{**c, "actor_partner_id": i % 11, "role": "manager"} for i, c in enumerate(random_log(random.Random(seed), 70))]
    cmds = commands(spark, log)
    found, group = _model(snap, cmds, lambda c: (c["actor_partner_id"], c["ts"].date()), False)
    expected = {(m[0]["actor_partner_id"], m[0]["ts"].date()): (len(m), len(errors), not errors) for m, errors in found}
    got = calls.apply_strict_uploads(snap, cmds)
    assert {tuple(r)[:2]: tuple(r)[2:] for r in got.outcomes.collect()} == expected
    assert dict(map(tuple, got.errors.collect())) == {seq: reason for _, errors in found for seq, reason in errors.items()}
    _same_tables(got.tables, group, snap)
    assert any(ok for _, _, ok in expected.values())


def test_later_calls_see_nothing_of_a_failed_one(spark):
    # Made up for the test: the first user can't cancel a sold listing, so the second may cancel what the first meant to sell.
    log = [{"action": "sell", "property_id": 1}, {"action": "cancel", "property_id": 2}, {"action": "cancel", "property_id": 1}, {"action": "sell", "property_id": 1}]
    cmds = commands(spark, [{**c, "actor_partner_id": user} for c, user in zip(log, (1, 1, 2, 3))])
    out = calls.apply_strict_uploads(tables(spark), cmds).outcomes.orderBy("actor_partner_id").collect()
    assert [(r["rejected"], r["published"]) for r in out] == [(1, False), (0, True), (1, False)]


def test_an_empty_log_changes_nothing(spark):
    snap = tables(spark)
    done = calls.apply_atomic_calls(snap, commands(spark, [{"action": "sell", "property_id": 1}]).where("seq < 0"))
    assert done.outcomes.count() == 0 and done.tables["property"].count() == snap["property"].count()
