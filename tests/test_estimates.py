"""Sketch-based estimates stay within their stated error of the exact answers."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from listing_analytics.plans import queries


def _exact_quantile(values, p):
    s = sorted(values)
    return s[max(math.ceil(p * len(s)), 1) - 1]


def _offers_by_type(spark, path):
    offer = spark.read.parquet(f"{path}/offer.parquet").select("property_id", "partner_id", "price").collect()
    prop = {r["id"]: r["property_type_id"] for r in
            spark.read.parquet(f"{path}/property.parquet").select("id", "property_type_id").collect()}
    groups = defaultdict(list)
    for r in offer:
        groups[prop.get(r["property_id"])].append(r)
    return groups


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_distinct_bidders_within_five_percent(spark, request, folder):
    path = request.getfixturevalue(folder)
    exact = {k: len({r["partner_id"] for r in v}) for k, v in _offers_by_type(spark, path).items()}
    got = {r["property_type_id"]: r["distinct_bidders"]
           for r in queries.approx_distinct_bidders_by_type(spark, path).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n, (k, got[k], n)


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_price_quantiles_within_two_percent(spark, request, folder):
    path = request.getfixturevalue(folder)
    groups = _offers_by_type(spark, path)
    rows = {r["property_type_id"]: r for r in queries.approx_price_quantiles_by_type(spark, path).collect()}
    assert set(rows) == set(groups)
    for k, v in groups.items():
        prices = [r["price"] for r in v]
        assert rows[k]["offers"] == len(prices)
        for p, col in ((0.5, "p50_price"), (0.9, "p90_price")):
            want = _exact_quantile(prices, p)
            assert abs(rows[k][col] - want) <= 0.02 * abs(want), (k, p, rows[k][col], want)


def test_days_to_sell_quantiles_within_two_percent(spark, sf_small):
    report = queries.property_report(spark, sf_small).where("days_to_sell is not null").collect()
    groups = defaultdict(list)
    for r in report:
        groups[r["property_type_id"]].append(r["days_to_sell"])
    rows = {r["property_type_id"]: r for r in queries.approx_days_to_sell_quantiles(spark, sf_small).collect()}
    assert set(rows) == set(groups)
    for k, v in groups.items():
        assert rows[k]["sales"] == len(v)
        for p, col in ((0.5, "p50_days"), (0.9, "p90_days")):
            want = _exact_quantile(v, p)
            assert abs(rows[k][col] - want) <= 0.02 * abs(want), (k, p, rows[k][col], want)
