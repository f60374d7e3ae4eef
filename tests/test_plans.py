"""Physical plans: no Python UDFs, checked broadcasts, pruned scans, no full sort
under a top-k."""

from __future__ import annotations

import pytest

from ordermart.plans import analytics, marts
from ordermart.plans import operators as steps


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


BUILT_IN_ONLY = ["order_item_silver", "orders_by_date", "product_quantity_by_week",
                 "top_products_last_month"]


@pytest.mark.parametrize("name", BUILT_IN_ONLY)
def test_no_python_udf(spark, sf001, name):
    plan = _plan(getattr(marts, name)(spark, sf001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


@pytest.mark.parametrize("fn", [analytics.customer_order_summary, analytics.revenue_by_country,
                                analytics.payment_reconciliation, analytics.column_profile,
                                analytics.validate_order_items, steps.typed_order_view])
def test_analyses_have_no_python_udf(spark, sf001, fn):
    plan = _plan(fn(spark, sf001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_lookups_are_broadcast(spark, sf001):
    plan = marts.order_item_silver(spark, sf001, sort=False)._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("BroadcastHashJoin") >= 2


def test_top_k_has_no_full_sort(spark, sf001):
    df = marts.top_products_last_month(spark, sf001, as_of="2025-01-15")
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "TakeOrderedAndProject" in plan
    assert "Sort [" not in plan.split("TakeOrderedAndProject", 1)[1].split("\n", 1)[0]


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(marts.orders_by_date(spark, sf001))
    assert "ReadSchema: struct<status:string,order_date:string>" in plan


def test_latest_state_limits_before_shuffle(spark, sf001):
    plan = analytics.latest_order_state(spark, sf001)._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan
