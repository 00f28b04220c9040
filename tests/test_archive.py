"""The archive of closed listings, and tables rebuilt without one user's commands."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from listing_analytics.operators import replay
from listing_analytics.plans import archive
from tests.compare import rows_of_spark
from tests.fixture import commands, tables
from tests.sequential import Model, days, random_log

CUTOFF = dt.datetime(2024, 3, 3)


def test_runs_add_to_the_archive_and_lose_nothing(spark, scratch):
    snap = tables(spark)
    moved = archive.archive_closed_listings(spark, snap["property"], snap["offer"], scratch, "1", CUTOFF)
    assert {tuple(r) for r in moved.collect()} == {(2, 2024, 1), (3, 2024, 1)}
    live = archive.read_live(spark, scratch)
    again = archive.archive_closed_listings(spark, live["property"], live["offer"], scratch, "2", CUTOFF)
    assert again.count() == 0
    later = archive.archive_closed_listings(spark, live["property"], live["offer"], scratch, "3", dt.datetime(2024, 3, 4))
    assert [tuple(r) for r in later.collect()] == [(4, 2024, 1)]
    live, stored = archive.read_live(spark, scratch), archive.read_archive(spark, scratch)
    for name in ("property", "offer"):
        columns = snap[name].columns
        assert rows_of_spark(live[name].select(*columns).unionByName(stored[name].select(*columns))) == rows_of_spark(snap[name]), name
    rerun = archive.archive_closed_listings(spark, snap["property"], snap["offer"], scratch, "1", CUTOFF)
    assert rerun.count() == 2 and archive.read_archive(spark, scratch)["property"].count() == 3


@pytest.mark.parametrize("seed", range(2))
def test_withdrawn_commands_leave_no_trace(spark, seed):
    snap = tables(spark)
    cmds = commands(spark, random_log(random.Random(seed), 90))
    assert replay.busiest_user(cmds) == 1
    log, whole, without = sorted(cmds.collect(), key=lambda c: c["seq"]), Model(snap), Model(snap)
    before = {c["seq"]: whole.apply(c) for c in log}
    after = {c["seq"]: without.apply(c) for c in log if c["actor_partner_id"] != 1}
    got = replay.withdraw_user_commands(snap, cmds, 1)
    assert {(r["seq"], r["outcome_before"], r["outcome_after"]) for r in got.outcomes.collect()} == {
        (seq, before[seq], outcome) for seq, outcome in after.items() if outcome != before[seq]} != set()
    for name, rows in (("property", without.group.props), ("offer", without.group.offers)):
        columns = snap[name].columns
        assert {tuple(days(r[c]) for c in columns) for r in got.tables[name].select(*columns).collect()} == {tuple(r[c] for c in columns) for r in rows.values()}, name
