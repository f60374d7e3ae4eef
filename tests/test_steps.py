"""Each building block alone against its DuckDB reference SQL."""

from __future__ import annotations

import pytest

from ordermart.operators import typed
from ordermart.plans import operators as steps
from tests.conftest import assert_same_rows, duck

NAMES = ["project_columns", "filter_by_status_code", "filter_by_status_label", "join_order_status",
         "join_item_order", "join_item_product", "join_item_status", "count_by_key", "sum_by_key",
         "sum_by_keys", "format_day", "extract_year", "extract_month", "extract_iso_week",
         "shift_months", "lenient_casts"]


@pytest.mark.parametrize("name", NAMES)
def test_step(spark, sf01, name):
    sql = getattr(steps, name.upper() + "_SQL")
    assert_same_rows(getattr(steps, name)(spark, sf01), duck(sf01).execute(sql).fetchall())


def test_filter_previous_month(spark, sf01):
    assert_same_rows(steps.filter_previous_month(spark, sf01),
                     duck(sf01).execute(steps.filter_previous_month_sql()).fetchall())


def test_sort_global_is_ordered(spark, sf01):
    assert_same_rows(steps.sort_global(spark, sf01), duck(sf01).execute(steps.SORT_GLOBAL_SQL).fetchall(),
                     ordered=True)


def test_top_k_is_ordered(spark, sf01):
    assert_same_rows(steps.top_k(spark, sf01), duck(sf01).execute(steps.TOP_K_SQL).fetchall(),
                     ordered=True)


def test_typed_order_view(spark, sf01):
    assert_same_rows(steps.typed_order_view(spark, sf01),
                     duck(sf01).execute(typed.TYPED_ORDER_VIEW_SQL).fetchall())


def test_typed_order_view_odd(spark, odd):
    assert_same_rows(steps.typed_order_view(spark, odd),
                     duck(odd).execute(typed.TYPED_ORDER_VIEW_SQL).fetchall())
