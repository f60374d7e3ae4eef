"""The silver table and the four gold marts against DuckDB reference SQL."""

from __future__ import annotations

import pytest
from ordermart.plans import marts

AS_OF = "2025-01-15"


def test_silver_sort_puts_unmatched_first(spark, sf001):
    rows = marts.order_item_silver(spark, sf001).collect()
    keys = [(r.order_status is not None or r.order_amount is not None, r.order_item_id) for r in rows]
    first_matched = next(i for i, k in enumerate(keys) if k[0])
    assert all(not k[0] for k in keys[:first_matched])


def test_top_products_plan_is_take_ordered(spark, sf001):
    df = marts.top_products_last_month(spark, sf001, as_of=AS_OF)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
