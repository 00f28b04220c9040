"""Type upkeep, the change feed, the price history and the wide pivot on the hand-made snapshot."""

from __future__ import annotations

import unicodedata

from pyspark.sql import functions as F

from listing_analytics.operators import listing_types, market, replay, report, reporting
from tests.fixture import commands, tables


def test_merged_types_keep_listings_and_merge_once(spark):
    snap = tables(spark)
    once = listing_types.merge_property_types(snap["property_type"], snap["property"])
    assert {tuple(r) for r in once.outcomes.collect()} == {(1, "House", 1, 0), (2, "House", 1, 1), (3, "Flat", 3, 0)}
    assert {r["id"]: r["property_type_id"] for r in once.tables["property"].collect()} == {1: 1, 2: 1, 3: None, 4: 1, 5: 3}
    assert once.tables["property"].columns == snap["property"].columns
    again = listing_types.merge_property_types(once.tables["property_type"], once.tables["property"])
    assert all(r["id"] == r["merged_into"] and r["listings_moved"] == 0 for r in again.outcomes.collect())


def test_name_keys():
    assert listing_types.name_key(" Căn  Hộ\t") == listing_types.name_key(unicodedata.normalize("NFD", "CĂN hộ"))
    assert listing_types.name_key("Can") != listing_types.name_key("Căn")
    assert listing_types.name_key(" \t") is None and listing_types.name_key(None) is None


def test_change_feed_and_price_history(spark):
    snap = tables(spark)
    log = commands(spark, [
        {"action": "create_property", "new_property_id": 9, "name": "P9", "expected_price": 100.0},
        {"action": "create_offer", "property_id": 9, "new_offer_id": 90, "price": 95.0},
        {"action": "accept_offer", "offer_id": 90},
        {"action": "accept_offer", "offer_id": 90},
        {"action": "delete_offer", "offer_id": 90},
        {"action": "delete_property", "property_id": 5},
        {"action": "update_property", "property_id": 1, "expected_price": 80.0, "set_fields": ["expected_price"]},
        {"action": "update_property", "property_id": 2, "bedrooms": 2, "set_fields": ["bedrooms"]},
        {"action": "create_property", "new_property_id": 10, "name": "P10", "expected_price": 1.0},
        {"action": "delete_property", "property_id": 10}])
    done = replay.apply_command_log(*[snap[t] for t in ("property", "offer", "property_type", "partner", "invoice",
                                                       "invoice_line")], log)
    assert [tuple(r)[3:] for r in done.price_history.orderBy("seq").collect()] == [
        (9, 100.0, None), (9, 100.0, None), (9, 100.0, 95.0), (9, 100.0, 95.0), (5, None, None), (1, 80.0, None),
        (2, 200.0, 190.0), (10, 1.0, None), (10, None, None)]
    feed = replay.listing_changes(snap["property"], done.tables["property"]).orderBy("id").collect()
    assert [(r["id"], r["change"], r["changed_fields"], r["expected_price"], r["state"]) for r in feed] == [
        (1, "changed", ["expected_price"], 80.0, "new"), (5, "removed", [], None, None), (9, "added", [], 100.0, "sold")]


def test_wide_pivot_holds_every_cell_of_the_long_one(spark):
    snap = tables(spark)
    rep = report.property_report(snap["property"], snap["offer"])
    wide = {(r["row_level"], r["property_type_id"], r["state"]): r.asDict() for r in reporting.report_pivot_wide(rep).collect()}
    cells = reporting.report_pivot(rep).collect()
    for c in cells:
        row = wide[c["row_level"], c["property_type_id"], c["state"]]
        assert all(row[f"{c['month'] or 'total'} {m}"] == c[m] for m in ("rows", *reporting.REPORT_MEASURES))
    assert sum(v is not None for r in wide.values() for k, v in r.items() if k.endswith(" rows")) == len(cells)


def test_market_queries_on_empty_tables(spark):
    snap = {k: v.where(F.lit(False)) for k, v in tables(spark).items()}
    assert market.monthly_inventory(snap["property"]).count() == 0
    assert market.comparable_sales(snap["property"]).count() == 0
    assert market.offer_response_time(snap["offer"], snap["property"]).count() == 0
