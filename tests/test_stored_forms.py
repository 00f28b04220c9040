"""The name index and the tables stored by listing give the same answers as the plain tables, with less work."""

from __future__ import annotations

import uuid
from collections import Counter

import pytest

from listing_analytics.operators import name_index, report
from listing_analytics.operators.lists import search_listings
from listing_analytics.plans import listing_store
from listing_analytics.sources.tables import read_table
from tests.compare import rows_of_spark


def test_piece_counts(spark, odd_dir):
    prop = read_table(spark, odd_dir, "property")
    names = [r["name"] for r in prop.selectExpr("lower(name) as name").collect() if r["name"]]
    expected = Counter(piece for name in names for piece in name_index.pieces_of(name))
    got = name_index.piece_counts(name_index.name_pieces(prop)).collect()
    assert {r["piece"]: r["listings"] for r in got} == expected and len(got) == len(expected)


@pytest.mark.parametrize("text, looked_up", [("VILLA", 1_000), ("villa", 0), ("a", 0), ("ă", 1_000), ("n h", 0), ("", 0), (None, 0), ("no such name", 1_000)])
def test_index_search_equals_a_full_scan(spark, odd_dir, monkeypatch, text, looked_up):
    monkeypatch.setattr(name_index, "LOOKED_UP", looked_up)
    prop, types = (read_table(spark, odd_dir, t) for t in ("property", "property_type"))
    index = name_index.stored_order(name_index.name_pieces(prop))
    for more in ({}, {"state": "new", "type_text": "house"}):
        assert rows_of_spark(name_index.search_by_index(index, prop, types, text, **more)) == rows_of_spark(search_listings(prop, types, text, **more))


def test_stored_report_moves_no_rows(spark, sf_small, scratch):
    prop, offer = (read_table(spark, sf_small, t) for t in ("property", "offer"))
    prefix = f"test_{uuid.uuid4().hex}"
    stored = listing_store.stored_report(listing_store.store_by_listing(spark, prop, offer, scratch, prefix, buckets=4))
    assert "Exchange" not in stored._jdf.queryExecution().executedPlan().toString()
    assert rows_of_spark(stored) == rows_of_spark(report.property_report(prop, offer))
