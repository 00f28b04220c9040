"""Plan shape: reporting plans stay in the JVM, avoid cartesian products and push filters to the scan."""

from __future__ import annotations

import pytest

from listing_analytics.plans import queries

REPORTING = ["property_report", "report_pivot", "dashboard_kpis", "monthly_revenue", "offers_by_type",
             "buyer_summary", "listing_detail", "validation_report", "accept_offers", "update_properties"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTING)
def test_no_python_udf_or_cartesian_product(spark, sf_small, name):
    plan = _plan(getattr(queries, name)(spark, sf_small))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} uses {bad}"


def test_exact_state_tests_are_pushed(spark, sf_small):
    plan = _plan(queries.filter_by_state(spark, sf_small))
    assert "In(state, [canceled,new])" in plan.split("PushedFilters: [", 1)[1]
    plan = _plan(queries.dashboard_kpis(spark, sf_small))
    assert "ReadSchema: struct<selling_price:double,state:string,write_date:timestamp_ntz>" in plan


def test_filters_and_columns_reach_the_scan(spark, sf_small):
    plan = _plan(queries.search_read(spark, sf_small))
    pushed = plan.split("PushedFilters: [", 1)[1].split("]", 1)[0]
    for f in ("IsNull(status)", "IsNotNull(deadline)", "LessThan(deadline,2026-06-20)"):
        assert f in pushed, pushed
    assert "ReadSchema: struct<id:bigint,property_id:bigint,status:string,deadline:date>" in plan


@pytest.mark.parametrize("name", ["apply_command_log", "update_offers", "update_properties", "default_order"])
def test_ordered_work_has_no_cartesian_product_or_row_udf(spark, sf_small, name):
    plan = _plan(getattr(queries, name)(spark, sf_small))
    for bad in ("BatchEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} uses {bad}"
