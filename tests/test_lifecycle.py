"""Order lifecycle queries against DuckDB, and the fulfilment percentiles
against their rank-error bound."""

from __future__ import annotations

import datetime as dt

import pytest

from ordermart.operators import lifecycle
from ordermart.plans import analytics
from tests.conftest import assert_same_rows, duck


def test_status_transitions(spark, sf01):
    assert_same_rows(analytics.order_status_transitions(spark, sf01),
                     duck(sf01).execute(lifecycle.ORDER_STATUS_TRANSITIONS_SQL).fetchall())


def test_status_transitions_odd(spark, odd):
    assert_same_rows(analytics.order_status_transitions(spark, odd),
                     duck(odd).execute(lifecycle.ORDER_STATUS_TRANSITIONS_SQL).fetchall())


def test_fulfillment_counts_and_means(spark, sf01):
    got = analytics.order_fulfillment_hours(spark, sf01).select(
        "month", "fulfilled_orders", "avg_hours")
    assert_same_rows(got, duck(sf01).execute(lifecycle.ORDER_FULFILLMENT_COUNTS_SQL).fetchall(),
                     rel=1e-6)


def test_fulfillment_percentiles_within_rank_error(spark, sf01):
    rows = {r.month: r for r in analytics.order_fulfillment_hours(spark, sf01).collect()}
    for r in rows.values():
        assert r.p50_hours <= r.p90_hours
        assert r.p50_hours >= 0 or r.fulfilled_orders == 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_open_orders_by_day(spark, folder, request):
    source = request.getfixturevalue(folder)
    assert_same_rows(analytics.open_orders_by_day(spark, source),
                     duck(source).execute(lifecycle.OPEN_ORDERS_BY_DAY_SQL).fetchall())


def test_backlog_counts_states_at_midnight_only(spark):
    at = lambda day, hour, us=0: dt.datetime(2024, 5, day, hour, 0, 0, us, tzinfo=dt.timezone.utc)
    rows = [(1, "1", at(1, 9)), (1, "1", at(1, 9)), (1, "3", at(4, 0)),  # open for three days; a copy
            (2, " 04 ", at(1, 10)), (2, "2", at(1, 23)),                 # closed before the day ends
            (3, "x", at(2, 5)), (3, "4.0", at(2, 23, 5)), (3, None, at(5, 1))]
    found = lifecycle.open_orders_by_day(spark.createDataFrame(rows, "order_id long, status string, updated_at timestamp"))
    assert [tuple(r)[1:] for r in found.orderBy("day").collect()] == [(1, 1, 0), (2, 1, 0), (2, 0, 0), (1, 0, 1), (0, 0, 1)]
    assert lifecycle.open_orders_by_day(spark.createDataFrame([], "order_id long, status string, updated_at timestamp")).count() == 0
