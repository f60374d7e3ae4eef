"""Typed views of the all-text raw rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ordermart.functions.parsing import (
    order_instant,
    order_instant_sql,
    parse_number,
    parse_number_sql,
    status_code,
    status_code_sql,
    written_date,
    written_date_sql,
)


def typed_order_view(order_header: DataFrame) -> DataFrame:
    """One typed row per order row: code, instant, day and amount parsed
    leniently, junk becoming NULL; nothing is dropped and nothing raises."""
    return order_header.select(
        "order_id", "customer_id",
        status_code("status").alias("status_code"),
        order_instant("order_date").alias("order_ts"),
        written_date("order_date").alias("order_day"),
        parse_number("order_amount").alias("amount"),
        "currency", "updated_at",
    )


# Reference SQL for DuckDB, used by the tests.

TYPED_ORDER_VIEW_SQL = f"""
SELECT order_id, customer_id, {status_code_sql('status')} AS status_code,
       {order_instant_sql('order_date')} AS order_ts, {written_date_sql('order_date')} AS order_day,
       {parse_number_sql('order_amount')} AS amount, currency, updated_at
FROM order_header
"""
