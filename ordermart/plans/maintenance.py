"""Jobs that store cleaned, checked and current-state tables from the raw ones.

Each job writes under an output root with the staged overwrite of
:mod:`ordermart.sources.tables`, so rerunning it on the same input leaves the
same tables, and returns a report read back from what it stored.  Without an
output root, the tables go to a new folder in the session's checkpoint folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.operators import current_state, customers, quality
from ordermart.operators.graph import checkpoint_folder
from ordermart.sources.tables import overwrite_table, read_source_table, read_table, table_path

DEDUPED_TABLES = ["order_header", "order_item", "product", "customer_account"]

_REPORT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("rows_in", T.LongType()),
    T.StructField("rows_out", T.LongType()),
    T.StructField("removed", T.LongType()),
])


def _t(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return read_source_table(spark, source_dir, name)


def _new_root(spark: SparkSession) -> str:
    return f"{checkpoint_folder(spark)}/tables-{uuid.uuid4()}"


def store_deduplicated(spark: SparkSession, source_dir: str, out_root: str | None = None,
                       tables: list[str] = DEDUPED_TABLES) -> DataFrame:
    """Write each table with exact repeated rows kept once, under
    ``<out_root>/deduplicated/<table>``; returns rows in, out and removed."""
    out_root = out_root or _new_root(spark)
    out = []
    for name in tables:
        df = _t(spark, source_dir, name)
        rows_out = overwrite_table(current_state.dedupe_exact(df),
                                   table_path(out_root, "deduplicated", name), overwrite_schema=True)
        rows_in = df.count()
        out.append((name, rows_in, rows_out, rows_in - rows_out))
    return spark.createDataFrame(out, _REPORT_SCHEMA)


def _store_checked(spark: SparkSession, checked: DataFrame, columns: list[str], entity: str,
                   out_root: str, report: list[str]) -> DataFrame:
    """Valid rows to ``checked/<entity>`` (original columns), failing rows to
    ``quarantine/<entity>`` (original columns and reason); returns the verdict
    of every row, read back from the two stored tables."""
    checked_path = table_path(out_root, "checked", entity)
    quarantine_path = table_path(out_root, "quarantine", entity)
    overwrite_table(checked.where(F.col("is_valid")).select(*columns), checked_path,
                    overwrite_schema=True)
    overwrite_table(checked.where(~F.col("is_valid")).select(*columns, "reason"),
                    quarantine_path, overwrite_schema=True)
    ok = read_table(spark, checked_path).select(
        *[c for c in report if c not in ("is_valid", "reason")],
        F.lit(True).alias("is_valid"), F.lit(None).cast("string").alias("reason"))
    bad = read_table(spark, quarantine_path).select(
        *[c for c in report if c not in ("is_valid", "reason")],
        F.lit(False).alias("is_valid"), "reason")
    return ok.unionByName(bad).select(*report)


def store_checked_orders(spark: SparkSession, source_dir: str, out_root: str | None = None) -> DataFrame:
    orders = _t(spark, source_dir, "order_header")
    checked = quality.check_order_header(orders, _t(spark, source_dir, "order_status_lookup"))
    return _store_checked(spark, checked, orders.columns, "order_header",
                          out_root or _new_root(spark),
                          ["order_id", "updated_at", "is_valid", "reason"])


def store_checked_items(spark: SparkSession, source_dir: str, out_root: str | None = None) -> DataFrame:
    items = _t(spark, source_dir, "order_item")
    checked = quality.check_order_items(items, _t(spark, source_dir, "order_header"),
                                        _t(spark, source_dir, "product"),
                                        _t(spark, source_dir, "order_item_status_lookup"))
    return _store_checked(spark, checked, items.columns, "order_item",
                          out_root or _new_root(spark),
                          ["order_item_id", "updated_at", "is_valid", "reason"])


def store_checked_payments(spark: SparkSession, source_dir: str, out_root: str | None = None) -> DataFrame:
    payments = _t(spark, source_dir, "payment")
    checked = quality.check_payments(payments, _t(spark, source_dir, "order_header"),
                                     _t(spark, source_dir, "payment_method"))
    return _store_checked(spark, checked, payments.columns, "payment",
                          out_root or _new_root(spark),
                          ["payment_id", "is_valid", "reason"])


def store_current_orders(spark: SparkSession, source_dir: str, out_root: str | None = None) -> DataFrame:
    """Write the current-state order table under ``current/order`` and read it back."""
    path = table_path(out_root or _new_root(spark), "current", "order")
    overwrite_table(current_state.latest_order_state(_t(spark, source_dir, "order_header")), path,
                    overwrite_schema=True)
    return read_table(spark, path)


def store_current_items(spark: SparkSession, source_dir: str, out_root: str | None = None) -> DataFrame:
    """Write the current-state item table under ``current/order_item`` and read it back."""
    path = table_path(out_root or _new_root(spark), "current", "order_item")
    overwrite_table(current_state.latest_order_item_state(_t(spark, source_dir, "order_item")),
                    path, overwrite_schema=True)
    return read_table(spark, path)


def store_customer_history(spark: SparkSession, source_dir: str, out_root: str | None = None) -> DataFrame:
    """Write the customer history table under ``history/customer`` and read it back."""
    path = table_path(out_root or _new_root(spark), "history", "customer")
    overwrite_table(current_state.customer_scd2_history(_t(spark, source_dir, "customer_account")),
                    path, overwrite_schema=True)
    return read_table(spark, path)


def store_customer_masters(spark: SparkSession, source_dir: str, out_root: str | None = None) -> DataFrame:
    """Write one record per person under ``master/customer``, and the master of every
    account under ``master/customer_map``; returns the records."""
    out_root = out_root or _new_root(spark)
    accounts = _t(spark, source_dir, "customer_account")
    map_path, path = (table_path(out_root, "master", n) for n in ("customer_map", "customer"))
    overwrite_table(customers.customer_persons(accounts), map_path, overwrite_schema=True)
    overwrite_table(customers.customer_masters(accounts, read_table(spark, map_path)), path, overwrite_schema=True)
    return read_table(spark, path)
