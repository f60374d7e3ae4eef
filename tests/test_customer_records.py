"""Persons behind accounts, and erasing them, on made-up customers."""

from __future__ import annotations

import datetime as dt

import pytest
from ordermart.plans import erasure
from ordermart.sources.tables import overwrite_table, read_table, table_path

SCHEMA = "customer_id long, first_name string, last_name string, email string, phone string, created_at timestamp, updated_at timestamp"


def _at(day: int) -> dt.datetime:
    return dt.datetime(2024, 1, day, tzinfo=dt.timezone.utc)


def test_a_stopped_erasure_is_run_again_and_leaves_no_copy(spark, tmp_path, monkeypatch):
    root = str(tmp_path)
    accounts = [(1, "Gone", "G", "g@x.test", "1", _at(1), _at(2)), (1, "Gone2", "G", "g@x.test", "1", _at(1), _at(3)),
                (2, "Stays", "S", "s@x.test", "2", _at(1), _at(3)), (3, "New", "N", "n@x.test", "3", _at(1), _at(20))]
    tables = {"customer": (accounts, SCHEMA), "order": ([(10, 2, _at(15)), (11, None, _at(16)), (12, 1, _at(4))],
                                                        "order_id long, customer_id long, updated_at timestamp"),
              "address": ([(1, "a"), (2, "b"), (99, "c")], "customer_id long, street string"),
              "payment_method": ([(1, "card"), (None, "cash")], "customer_id long, payment_method string")}
    for name, (rows, schema) in tables.items():
        overwrite_table(spark.createDataFrame(rows, schema), table_path(root, "bronze", name))

    real, calls = erasure.files.delete, []
    with monkeypatch.context() as stopped:
        # The run stops just before the old version of the accounts would go.
        def delete(session, path):
            calls.append(path)
            if ".customer.previous" in path:
                raise KeyboardInterrupt
            real(session, path)
        stopped.setattr("ordermart.sources.files.delete", delete)
        with pytest.raises(KeyboardInterrupt):
            erasure.erase_inactive_customers(spark, root, _at(10))
    for _ in range(2):
        found = erasure.erase_inactive_customers(spark, root, _at(10)).collect()
        assert sorted((r.customer_id, r.first_name, r.erased) for r in found if r.first_name) == [(2, "Stays", False), (3, "New", False)]
        assert [r.email for r in found if r.customer_id == 1] == [None, None]
    assert {r.street for r in read_table(spark, table_path(root, "bronze", "address")).collect()} == {"b", "c"}
    assert [r.payment_method for r in read_table(spark, table_path(root, "bronze", "payment_method")).collect()] == ["cash"]
    for part in tmp_path.rglob("*.parquet"):
        if "customer" in str(part.parent.name):
            assert not spark.read.parquet(str(part)).where("first_name LIKE 'Gone%'").count()
