"""Streaming jobs reach the batch answers, also when fed in pieces with a restart between."""

from __future__ import annotations

import os
import random

import pyarrow.parquet as pq
import pytest

from listing_analytics import schema as S
from listing_analytics.operators import dashboard, replay, report
from listing_analytics.plans import queries
from listing_analytics.sources.tables import read_table, read_table_files
from listing_analytics.streaming import jobs as streams
from listing_analytics.streaming import report_log
from tests.compare import rows_of_spark
from tests.fixture import commands, tables
from tests.sequential import Model, days, random_log

TABLES = ("property_type", "partner", "property", "offer", "invoice", "invoice_line", "user_action")


def _split_copy(src: str, dst: str, pieces: int = 3) -> None:
    """Copy every table into ``pieces`` files (row order kept), as a stream would deliver it."""
    for t in TABLES:
        table = pq.read_table(f"{src}/{t}.parquet")
        step = -(-table.num_rows // pieces)
        for i in range(pieces):
            pq.write_table(table.slice(i * step, step), f"{dst}/{t}-{i:03d}.parquet")


def _feed(src: str, dst: str, upto: int, pieces: int = 3) -> None:
    """Expose the first ``upto`` pieces of each table to a stream reading ``dst``."""
    for t in TABLES:
        for i in range(upto):
            name = f"{t}-{i:03d}.parquet"
            if not os.path.exists(f"{dst}/{name}"):
                os.link(f"{src}/{name}", f"{dst}/{name}")


def _staged(spark, base, scratch, whole=()):
    """Split the tables into pieces; expose the first piece, and every piece of ``whole``."""
    pieces = f"{scratch}/pieces"
    live = f"{scratch}/live"
    os.makedirs(pieces)
    os.makedirs(live)
    _split_copy(base, pieces)
    _feed(pieces, live, 1)
    for f in os.listdir(pieces):
        if f.rsplit("-", 1)[0] in whole and not os.path.exists(f"{live}/{f}"):
            os.link(f"{pieces}/{f}", f"{live}/{f}")
    return pieces, live


def test_kpis_after_restart_equal_batch(spark, sf_small, scratch):
    pieces, live = _staged(spark, sf_small, scratch)
    root = f"{scratch}/out"
    streams.dashboard_kpis(spark, live, root, files_per_batch=1)
    _feed(pieces, live, 3)
    got = streams.dashboard_kpis(spark, live, root, files_per_batch=1)
    want = dashboard.dashboard_kpis(read_table(spark, sf_small, "property"))
    assert rows_of_spark(got.select(*want.columns)) == rows_of_spark(want)


def test_daily_new_offers_equal_batch_counts(spark, sf_small, scratch):
    pieces, live = _staged(spark, sf_small, scratch, whole=("property",))
    root = f"{scratch}/out"
    streams.daily_new_offers(spark, live, root, files_per_batch=1)
    _feed(pieces, live, 3)
    got = streams.daily_new_offers(spark, live, root, files_per_batch=1)
    offer = read_table(spark, sf_small, "offer")
    prop = read_table(spark, sf_small, "property").selectExpr("id as property_id", "property_type_id")
    want = (offer.join(prop, "property_id", "left").groupBy("property_type_id")
            .agg({"*": "count"}))
    assert got.count() > 0
    assert sum(r["new_offers"] for r in got.collect()) == offer.count()
    by_type = {r["property_type_id"]: r[1] for r in want.collect()}
    got_type = {}
    for r in got.collect():
        got_type[r["property_type_id"]] = got_type.get(r["property_type_id"], 0) + r["new_offers"]
    assert got_type == by_type


def test_report_update_equals_batch_report(spark, sf_small, scratch):
    pieces, live = _staged(spark, sf_small, scratch)
    root = f"{scratch}/out"
    streams.report_update(spark, live, root, files_per_batch=1)
    _feed(pieces, live, 3)
    got = streams.report_update(spark, live, root, files_per_batch=1)
    want = report.property_report(read_table(spark, sf_small, "property"), read_table(spark, sf_small, "offer"))
    assert rows_of_spark(got.select(*want.columns)) == rows_of_spark(want)


def test_command_apply_equals_replay(spark, sf_small, scratch):
    # The snapshot tables are the starting state, so they are there whole.
    pieces, live = _staged(spark, sf_small, scratch, whole=[t for t in TABLES if t != "user_action"])
    root = f"{scratch}/out"
    streams.command_apply(spark, live, root, files_per_batch=1)
    _feed(pieces, live, 3)
    got = streams.command_apply(spark, live, root, files_per_batch=1)
    want = queries.apply_command_log(spark, sf_small)
    assert rows_of_spark(got) == rows_of_spark(want)


def test_command_apply_refuses_commands_older_than_applied_ones(spark, sf_small, scratch):
    pieces, live = _staged(spark, sf_small, scratch, whole=[t for t in TABLES if t != "user_action"])
    # Deliver the log's second piece first, then its first piece: seqs go back in time.
    os.remove(f"{live}/user_action-000.parquet")
    os.link(f"{pieces}/user_action-001.parquet", f"{live}/user_action-001.parquet")
    root = f"{scratch}/out"
    streams.command_apply(spark, live, root, files_per_batch=1)
    os.link(f"{pieces}/user_action-000.parquet", f"{live}/user_action-000.parquet")
    with pytest.raises(Exception, match="already applied past"):
        streams.command_apply(spark, live, root, files_per_batch=1)


def test_streams_read_tables_stored_as_folders_of_files(spark, scratch):
    snap = {**tables(spark), "user_action": commands(spark, [{"action": "accept_offer", "offer_id": 2}, {"action": "sell", "property_id": 9}])}
    for name, rows in snap.items():
        rows.repartition(2).write.parquet(f"{scratch}/in/{name}.parquet")
    folder, root = f"{scratch}/in", f"{scratch}/out"
    assert rows_of_spark(streams.dashboard_kpis(spark, folder, root)) == rows_of_spark(dashboard.dashboard_kpis(snap["property"]))
    offers = {(r["property_type_id"], r["new_offers"]) for r in streams.daily_new_offers(spark, folder, root).collect()}
    assert offers == {(1, 4), (2, 1), (None, 1)}
    want = report.property_report(snap["property"], snap["offer"])
    assert rows_of_spark(streams.report_update(spark, folder, root).select(*want.columns)) == rows_of_spark(want)
    assert {(r["seq"], r["outcome"]) for r in streams.command_apply(spark, folder, root).collect()} == {(1, "applied"), (2, "missing_reference")}
    assert {r["id"]: r["status"] for r in streams.offer_expiry(spark, folder, root).collect()}[2] == "accepted"
    assert {r["id"]: r["best_offer"] for r in report_log.report_from_log(spark, folder, root).collect()}[1] == 120.0


def test_a_table_without_files_has_no_rows(spark, scratch):
    tables(spark)["offer"].write.parquet(f"{scratch}/offer.parquet")
    assert read_table_files(spark, scratch, "offer").count() == 6
    assert read_table_files(spark, scratch, "invoice").columns == S.INVOICE.names and read_table_files(spark, scratch, "invoice").isEmpty()


def _expired_by_a_model(snap, cmds):
    """Every offer's final status, deadline and day of expiry, with all offers checked before each command."""
    model, expired, clock = Model(snap), {}, -10 ** 6
    offers = model.group.offers

    def expire():
        for key, o in offers.items():
            if o["status"] is None and o["deadline"] is not None and o["deadline"] < clock:
                offers[key], expired[key] = {**o, "status": "expired"}, clock

    for c in sorted(cmds.collect(), key=lambda c: c["seq"]):
        clock = max(clock, days(c["ts"].date()))
        expire()
        before = set(offers)
        model.apply(c)
        for key in before - set(offers):
            expired.pop(key, None)
    expire()
    return {(o["id"], o["property_id"], o["status"], o["deadline"], expired.get(o["id"])) for o in offers.values()}


@pytest.mark.parametrize("seed", range(3))
def test_offers_expire_as_the_clock_of_the_log_advances(spark, scratch, seed):
    snap = tables(spark)
    rnd = random.Random(seed)
    log = random_log(rnd, 140)
    cmds = commands(spark, [c for c in log if c["action"] not in ("sell", "delete_property", "delete_offer", "accept_offer") or rnd.random() < 0.2])
    live = f"{scratch}/live"
    os.makedirs(live)
    for name in ("property_type", "partner", "property", "offer"):
        pq.write_table(snap[name].toArrow(), f"{live}/{name}.parquet")
    parts = [cmds.where("seq <= 25"), cmds.where("seq > 20 and seq <= 45"), cmds.where("seq > 45 or seq = 3")]  # some commands come twice
    for i, part in enumerate(parts):
        pq.write_table(part.toArrow(), f"{live}/user_action-{i}.parquet")
        got = streams.offer_expiry(spark, live, f"{scratch}/out", files_per_batch=1)
    rows = [tuple(days(v) for v in r) for r in got.collect()]
    assert set(rows) == _expired_by_a_model(snap, cmds) and len(rows) == len(set(rows))
    assert any(r[4] for r in rows)


@pytest.mark.parametrize("seed, kept", [(0, 1), (1, 2), (2, 8)])
def test_report_follows_the_log(spark, scratch, monkeypatch, seed, kept):
    monkeypatch.setattr(report_log, "KEPT", kept)
    snap = tables(spark)
    rnd = random.Random(seed)
    log = [c for c in random_log(rnd, 120) if c["action"] not in ("sell", "delete_property", "accept_offer") or rnd.random() < 0.3]
    cmds = commands(spark, [{**c, "role": "manager"} for c in log])
    live = f"{scratch}/live"
    os.makedirs(live)
    for name in ("property_type", "partner", "property", "offer"):
        pq.write_table(snap[name].toArrow(), f"{live}/{name}.parquet")
    for i, part in enumerate([cmds.where("seq <= 30"), cmds.where("seq > 25 and seq <= 60"), cmds.where("seq > 60 or seq = 3")]):
        pq.write_table(part.toArrow(), f"{live}/user_action-{i}.parquet")
        got = report_log.report_from_log(spark, live, f"{scratch}/out", files_per_batch=1)
    final = replay.apply_command_log(*[snap[t] for t in ("property", "offer", "property_type", "partner", "invoice", "invoice_line")], cmds).tables
    want = report.property_report(final["property"], final["offer"])
    assert got.columns == want.columns and rows_of_spark(got) == rows_of_spark(want)
