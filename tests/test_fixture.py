"""Expected results on the hand-sized snapshot, from both the set-based operators and the replay."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from listing_analytics.functions.dates import month_key
from listing_analytics.operators import dashboard, replay, report, validation, workflow
from tests.fixture import AS_OF, commands, d, tables


@pytest.fixture(scope="module")
def snap(spark):
    return tables(spark)


def _replay(snap, cmds):
    return replay.apply_command_log(snap["property"], snap["offer"], snap["property_type"], snap["partner"],
                                    snap["invoice"], snap["invoice_line"], cmds)


def _outcomes(batch):
    return [r["outcome"] for r in batch.outcomes.orderBy("seq").collect()]


def test_report(snap):
    rows = {r["id"]: (r["best_offer"], r["offer_count"], r["days_to_sell"])
            for r in report.property_report(snap["property"], snap["offer"]).collect()}
    assert rows == {1: (120.0, 3, None), 2: (190.0, 1, 10.5), 3: (80.0, 1, 0.25), 4: (100.0, 1, None),
                    5: (0.0, 0, 2.0)}


def test_kpis(snap):
    r = dashboard.dashboard_kpis(snap["property"], AS_OF).first().asDict()
    assert r == {"total_properties": 5, "for_sale": 1, "sold_this_month": 2, "avg_selling_price_all": 143,
                 "avg_selling_price_month": 95}


def test_offers_by_type(snap):
    rows = {r["label"]: (r["offer_count"], r["rank"])
            for r in dashboard.offers_by_type(snap["offer"], snap["property"], snap["property_type"]).collect()}
    assert rows == {"House": (5, 1), "Unknown": (1, 2)}


def test_monthly_revenue_uses_invoices(snap):
    rows = dashboard.monthly_revenue(snap["property"], snap["invoice"], AS_OF).orderBy("month").collect()
    assert [r["month"] for r in rows][0] == "2023-04" and rows[-1]["month"] == "2024-03" and len(rows) == 12
    assert {r["month"]: r["revenue"] for r in rows if r["revenue"]} == {"2024-02": 190.0}
    assert {r["source"] for r in rows} == {"invoice"}


def test_monthly_revenue_falls_back_without_posted_invoices(spark):
    snap = tables(spark, invoice_state="draft")
    rows = dashboard.monthly_revenue(snap["property"], snap["invoice"], AS_OF).collect()
    assert {r["month"]: r["revenue"] for r in rows if r["revenue"]} == {"2024-02": 190.0, "2024-03": 95.0}
    assert {r["source"] for r in rows} == {"listing"}


def test_month_key_time_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 2, 29, 18, 0),)], "t timestamp_ntz")
    r = df.select(month_key(F.col("t")).alias("utc"), month_key(F.col("t"), "Asia/Ho_Chi_Minh").alias("hcm")).first()
    assert (r["utc"], r["hcm"]) == ("2024-02", "2024-03")


def test_price_floor_has_no_violations(snap):
    assert validation.price_floor_violations(snap["property"]).count() == 0


def test_expiry_is_strict(snap):
    out = workflow.expire_offers(snap["offer"], dt.date(2024, 3, 15))
    assert [r["id"] for r in out.where("status = 'expired'").collect() if r["id"] != 3] == [1]
    again = workflow.expire_offers(out, dt.date(2024, 3, 15))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, out.collect()))


ACCEPT_123 = [{"action": "accept_offer", "offer_id": 1}, {"action": "accept_offer", "offer_id": 2},
              {"action": "accept_offer", "offer_id": 3}]


@pytest.mark.parametrize("engine", ["set", "replay"])
def test_accept_in_order(spark, snap, engine):
    cmds = commands(spark, ACCEPT_123)
    batch = (workflow.accept_offers(snap["property"], snap["offer"], cmds, snap["invoice"], snap["invoice_line"])
             if engine == "set" else _replay(snap, cmds))
    assert _outcomes(batch) == ["price_below_floor", "applied", "already_sold"]
    status = {r["id"]: r["status"] for r in batch.tables["offer"].collect()}
    assert (status[1], status[2], status[3]) == ("refused", "accepted", "expired")
    p1 = batch.tables["property"].where("id = 1").first()
    assert (p1["state"], p1["selling_price"], p1["invoice_id"]) == ("sold", 90.0, -2)
    new_inv = batch.tables["invoice"].where("id < 0").collect()
    assert [(r["id"], r["amount_total"], r["state"], r["move_type"]) for r in new_inv] == [
        (-2, 90.0, "posted", "out_invoice")]
    line = batch.tables["invoice_line"].where("invoice_id = -2").first()
    assert (line["name"], line["quantity"], line["price_unit"]) == ("Sale of P1", 1.0, 90.0)


@pytest.mark.parametrize("engine", ["set", "replay"])
def test_accept_sells_canceled_listing(spark, snap, engine):
    cmds = commands(spark, [{"action": "accept_offer", "offer_id": 6}])
    batch = (workflow.accept_offers(snap["property"], snap["offer"], cmds) if engine == "set"
             else _replay(snap, cmds))
    assert _outcomes(batch) == ["applied"]
    p4 = batch.tables["property"].where("id = 4").first()
    assert (p4["state"], p4["selling_price"]) == ("sold", 100.0)


def test_sell_and_cancel_guards(spark, snap):
    sell = workflow.mark_sold(snap["property"], commands(spark, [{"action": "sell", "property_id": 4}]))
    cancel = workflow.cancel_properties(snap["property"], commands(spark, [{"action": "cancel", "property_id": 2}]))
    assert _outcomes(sell) == ["canceled_cannot_sell"] and _outcomes(cancel) == ["sold_cannot_cancel"]
    mixed = _replay(snap, commands(spark, [{"action": "sell", "property_id": 4},
                                           {"action": "cancel", "property_id": 2}]))
    assert _outcomes(mixed) == ["canceled_cannot_sell", "sold_cannot_cancel"]


@pytest.mark.parametrize("engine", ["set", "replay"])
def test_create_offers(spark, snap, engine):
    cmds = commands(spark, [
        {"action": "create_offer", "property_id": 2, "new_offer_id": 10, "price": 150.0},
        {"action": "create_offer", "property_id": 4, "new_offer_id": 11, "price": 150.0, "role": "buyer"}])
    batch = (workflow.create_offers(snap["offer"], snap["property"], snap["partner"], cmds) if engine == "set"
             else _replay(snap, cmds))
    assert _outcomes(batch) == ["offer_on_sold", "applied"]
    new = batch.tables["offer"].where("id = 11").first()
    assert (new["deadline"], new["validity"], new["partner_id"], new["status"]) == (d("2024-03-22"), 7, 1, None)


def test_buyer_guards(spark, snap):
    edit = workflow.update_offers(snap["offer"], snap["partner"], commands(spark, [
        {"action": "update_offer", "offer_id": 3, "role": "buyer", "price": 1.0, "set_fields": ["price"]}]))
    accept = workflow.accept_offers(snap["property"], snap["offer"], commands(spark, [
        {"action": "accept_offer", "offer_id": 2, "role": "buyer"}]))
    assert _outcomes(edit) == ["offer_decided"] and _outcomes(accept) == ["not_authorized"]
    mixed = _replay(snap, commands(spark, [
        {"action": "update_offer", "offer_id": 3, "role": "buyer", "price": 1.0, "set_fields": ["price"]},
        {"action": "accept_offer", "offer_id": 2, "role": "buyer"}]))
    assert _outcomes(mixed) == ["offer_decided", "not_authorized"]


@pytest.mark.parametrize("engine", ["set", "replay"])
def test_delete_listing_cascades(spark, snap, engine):
    cmds = commands(spark, [{"action": "delete_property", "property_id": 1}])
    batch = (workflow.delete_properties(snap["property"], snap["offer"], cmds) if engine == "set"
             else _replay(snap, cmds))
    assert _outcomes(batch) == ["applied"]
    assert sorted(r["id"] for r in batch.tables["offer"].collect()) == [4, 5, 6]
    assert sorted(r["id"] for r in batch.tables["property"].collect()) == [2, 3, 4, 5]


def test_replay_sees_rows_created_earlier(spark, snap):
    """A listing created in the log takes an offer, is sold through it and then refuses new offers."""
    cmds = commands(spark, [
        {"action": "create_property", "new_property_id": 9, "name": "P9", "expected_price": 100.0},
        {"action": "create_offer", "property_id": 9, "new_offer_id": 90, "price": 95.0},
        {"action": "update_offer", "offer_id": 90, "price": 80.0, "set_fields": ["price"]},
        {"action": "accept_offer", "offer_id": 90},
        {"action": "update_offer", "offer_id": 90, "price": 99.0, "set_fields": ["price"]},
        {"action": "accept_offer", "offer_id": 90},
        {"action": "create_offer", "property_id": 9, "new_offer_id": 91, "price": 120.0},
        {"action": "sell", "property_id": 9},
        {"action": "delete_property", "property_id": 9},
        {"action": "update_offer", "offer_id": 90, "price": 1.0, "set_fields": ["price"]},
        {"action": "ACCEPT_OFFER", "offer_id": 90},
    ])
    batch = _replay(snap, cmds)
    assert _outcomes(batch) == ["applied", "applied", "applied", "price_below_floor", "applied", "applied",
                                "offer_on_sold", "applied", "applied", "missing_reference", "invalid_field"]
    assert batch.tables["property"].where("id = 9").count() == 0
    assert batch.tables["offer"].where("id = 90").count() == 0
    assert batch.tables["invoice"].where("id = -90").count() == 1


def test_replay_of_an_offer_id_that_two_listings_claim(spark, snap):
    """A rejected reuse of another listing's offer id leaves that offer acceptable."""
    batch = _replay(snap, commands(spark, [
        {"action": "create_offer", "property_id": 1, "new_offer_id": 6, "price": 95.0},
        {"action": "accept_offer", "offer_id": 6}]))
    assert _outcomes(batch) == ["invalid_field", "applied"]


def test_offers_in_lists(snap):
    nested = {r["property_id"]: [(o["id"], o["price"], o["status"]) for o in r["offers"]]
              for r in report.nest_offers(snap["property"], snap["offer"]).collect()}
    assert nested == {1: [(3, 120.0, "expired"), (2, 90.0, None), (1, 89.0, None)], 2: [(4, 190.0, "accepted")],
                      3: [(5, 80.0, None)], 4: [(6, 100.0, None)], 5: []}
    detail = {r["id"]: r for r in report.listing_detail(snap["property"], snap["offer"], snap["property_type"],
                                                        snap["partner"]).collect()}
    assert [(o["id"], o["partner_name"]) for o in detail[1]["offers"]] == [(n, "Buyer One") for n in (3, 2, 1)]
    assert [(r["type_name"], r["best_offer"], r["offer_count"]) for _, r in sorted(detail.items())] == [
        ("House", 120.0, 3), ("House", 190.0, 1), (None, 80.0, 1), ("House", 100.0, 1), ("Flat", 0.0, 0)]


def test_rejection_summary(spark):
    outcomes = spark.createDataFrame([(1, "sell", "applied"), (2, "sell", "applied"), (3, "sell", "missing_reference"),
                                      (4, "sell", "applied"), (5, None, "invalid_field")],
                                     "seq long, action string, outcome string")
    assert {tuple(r) for r in replay.rejection_summary(outcomes).collect()} == {
        ("sell", "applied", 3, 0.75), ("sell", "missing_reference", 1, 0.25), (None, "invalid_field", 1, 1.0)}


def test_blank_names_are_missing_values(snap):
    blank = snap["property_type"].withColumn("name", F.when(F.col("id") == 3, " ").otherwise(F.col("name")))
    assert [tuple(r) for r in validation.table_field_violations(blank, "property_type").collect()] == [
        ("property_type", 3, "name", "missing", None)]


def test_monthly_revenue_of_invoices_that_cancel(spark, snap):
    """0.1 + 0.2 - 0.3 is 0 for the choice of the series, whatever doubles leave over."""
    day = d("2024-02-11")
    invoices = spark.createDataFrame([(i, 1, "posted", "out_invoice", day, day, x, x)
                                      for i, x in ((2, 0.1), (3, 0.2), (5, -0.3))], snap["invoice"].schema)
    linked = snap["property"].withColumn("invoice_id", F.when(F.col("state") == "sold", F.col("id")))
    assert {r["source"] for r in dashboard.monthly_revenue(linked, invoices, AS_OF).collect()} == {"listing"}


def test_id_map_with_one_new_id_twice(spark, snap):
    ids = spark.createDataFrame([(1, 100), (2, 100)], "old_id long, new_id long")
    with pytest.raises(workflow.IdCollision):
        workflow.duplicate_properties(snap["property"], ids)
    with pytest.raises(workflow.IdCollision):
        workflow.duplicate_offers(snap["offer"], snap["property"], ids)
