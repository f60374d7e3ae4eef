"""Stored cleaned, checked and current-state tables equal the in-memory results,
and storing twice leaves the same tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from ordermart.operators import current_state, quality
from ordermart.plans import maintenance
from ordermart.sources.tables import read_table, table_path
from tests.conftest import assert_same_rows, duck


@pytest.fixture
def out_root():
    return tempfile.mkdtemp(prefix="run-")


def test_deduplicated_tables(spark, sf001, out_root):
    for _ in range(2):
        report = maintenance.store_deduplicated(spark, sf001, out_root)
    assert_same_rows(report, duck(sf001).execute(current_state.DEDUPE_EXACT_ROWS_SQL).fetchall())
    stored = read_table(spark, table_path(out_root, "deduplicated", "order_header"))
    assert_same_rows(stored, duck(sf001).execute("SELECT DISTINCT * FROM order_header").fetchall())


@pytest.mark.parametrize("job,sql,entity", [
    (maintenance.store_checked_orders, quality.VALIDATE_ORDER_HEADER_SQL, "order_header"),
    (maintenance.store_checked_items, quality.VALIDATE_ORDER_ITEMS_SQL, "order_item"),
    (maintenance.store_checked_payments, quality.VALIDATE_PAYMENTS_SQL, "payment"),
])
def test_checked_and_quarantined(spark, sf001, out_root, job, sql, entity):
    verdict = job(spark, sf001, out_root)
    assert_same_rows(verdict, duck(sf001).execute(sql).fetchall())
    checked = read_table(spark, table_path(out_root, "checked", entity)).count()
    quarantined = read_table(spark, table_path(out_root, "quarantine", entity))
    total = duck(sf001).execute(f"SELECT count(*) FROM {entity}").fetchone()[0]
    assert checked + quarantined.count() == total
    assert quarantined.where("reason IS NULL").count() == 0


def test_current_state_tables(spark, sf001, out_root):
    assert_same_rows(maintenance.store_current_orders(spark, sf001, out_root),
                     duck(sf001).execute(current_state.LATEST_ORDER_STATE_SQL).fetchall())
    assert_same_rows(maintenance.store_current_items(spark, sf001, out_root),
                     duck(sf001).execute(current_state.LATEST_ORDER_ITEM_STATE_SQL).fetchall())


def test_customer_history_rerun_unchanged(spark, sf001, out_root):
    first = maintenance.store_customer_history(spark, sf001, out_root).collect()
    second = maintenance.store_customer_history(spark, sf001, out_root).collect()
    assert sorted(map(tuple, first), key=repr) == sorted(map(tuple, second), key=repr)
    assert_same_rows(maintenance.store_customer_history(spark, sf001, out_root),
                     duck(sf001).execute(current_state.CUSTOMER_SCD2_HISTORY_SQL).fetchall())
    assert os.path.isdir(table_path(out_root, "history", "customer"))
