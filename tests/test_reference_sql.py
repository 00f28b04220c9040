"""Each query equals its reference SQL on the small snapshot and on the odd-rows copy."""

from __future__ import annotations

import pytest

from listing_analytics.operators.reference_sql import all_reference_sql
from listing_analytics.plans import queries
from tests.compare import assert_same

REFERENCE = all_reference_sql()


@pytest.mark.parametrize("name", sorted(REFERENCE))
def test_small_snapshot(spark, sf_small, name):
    assert_same(getattr(queries, name)(spark, sf_small), sf_small, REFERENCE[name])


@pytest.mark.parametrize("name", sorted(REFERENCE))
def test_odd_rows(spark, odd_dir, name):
    assert_same(getattr(queries, name)(spark, odd_dir), odd_dir, REFERENCE[name])
