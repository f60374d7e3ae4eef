"""The marts as jobs over a folder of input tables (``<dir>/<table>.parquet``).

Each function reads only the tables it needs; Catalyst prunes the columns and
pushes filters into the Parquet scans.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ordermart.operators import gold, silver
from ordermart.sources.tables import read_source_table


def _t(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return read_source_table(spark, source_dir, name)


def silver_inputs(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    names = ["order_item", "order_header", "product", "order_status_lookup",
             "order_item_status_lookup"]
    return {n: _t(spark, source_dir, n) for n in names}


def order_item_silver(spark: SparkSession, source_dir: str, sort: bool = True) -> DataFrame:
    return silver.order_item_silver(**silver_inputs(spark, source_dir), sort=sort)


def orders_by_date(spark: SparkSession, source_dir: str) -> DataFrame:
    return gold.orders_by_date(_t(spark, source_dir, "order_header"))


def order_total_by_date(spark: SparkSession, source_dir: str) -> DataFrame:
    return gold.order_total_by_date(_t(spark, source_dir, "order_header"))


def order_total_by_date_currency(spark: SparkSession, source_dir: str) -> DataFrame:
    return gold.order_total_by_date_currency(_t(spark, source_dir, "order_header"))


def product_quantity_by_week(spark: SparkSession, source_dir: str) -> DataFrame:
    return gold.product_quantity_by_week(order_item_silver(spark, source_dir, sort=False))


def product_quantity_by_iso_year_week(spark: SparkSession, source_dir: str) -> DataFrame:
    return gold.product_quantity_by_iso_year_week(order_item_silver(spark, source_dir, sort=False))


def top_products_last_month(spark: SparkSession, source_dir: str,
                            as_of: dt.date | str | None = None) -> DataFrame:
    return gold.top_products_last_month(order_item_silver(spark, source_dir, sort=False), as_of)


def top_products_previous_calendar_month(spark: SparkSession, source_dir: str,
                                         as_of: dt.date | str | None = None) -> DataFrame:
    return gold.top_products_previous_calendar_month(
        order_item_silver(spark, source_dir, sort=False), as_of)
