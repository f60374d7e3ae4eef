"""Each building block of the marts applied alone to the input tables.

These jobs show one step at a time (a filter, a join, an aggregate, a sort or
a column function) over whole tables, so each step can be inspected, timed
and checked on its own.  Each comes with DuckDB reference SQL for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions import parsing as P
from ordermart.operators import common, gold, silver, typed
from ordermart.operators.gold import ORDER_ITEM_SILVER_SQL
from ordermart.sources.tables import read_source_table

AS_OF = "2025-01-15"


def _t(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return read_source_table(spark, source_dir, name)


def _silver(spark: SparkSession, source_dir: str) -> DataFrame:
    names = ["order_item", "order_header", "product", "order_status_lookup",
             "order_item_status_lookup"]
    return silver.order_item_silver(*(_t(spark, source_dir, n) for n in names), sort=False)


# Projections and filters ------------------------------------------------------

def project_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    return common.project_columns(_t(spark, source_dir, "order_item"), {
        "order_item_id": "order_item_id", "order_id": "order_id", "product_id": "product_id",
        "quantity": "quantity", "item_status": "status"})


PROJECT_COLUMNS_SQL = """
SELECT order_item_id, order_id, product_id, quantity, status AS item_status FROM order_item
"""


def filter_by_status_code(spark: SparkSession, source_dir: str) -> DataFrame:
    return gold.kept_orders(_t(spark, source_dir, "order_header"))


FILTER_BY_STATUS_CODE_SQL = f"SELECT * FROM order_header WHERE {P.kept_code_sql('status')}"


def filter_by_status_label(spark: SparkSession, source_dir: str) -> DataFrame:
    return gold.live_silver(_silver(spark, source_dir))


FILTER_BY_STATUS_LABEL_SQL = f"SELECT * FROM ({ORDER_ITEM_SILVER_SQL}) s WHERE order_status <> 'Canceled'"


def filter_previous_month(spark: SparkSession, source_dir: str,
                          as_of: dt.date | str = AS_OF) -> DataFrame:
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    target = F.month(P.shift_months(F.lit(as_of), -1))
    return gold.live_silver(_silver(spark, source_dir)).where(F.col("order_month") == target)


def filter_previous_month_sql(as_of: str = AS_OF) -> str:
    return (f"SELECT * FROM ({ORDER_ITEM_SILVER_SQL}) s WHERE order_status <> 'Canceled' "
            f"AND order_month = month(DATE '{as_of}' - INTERVAL 1 MONTH)")


# Joins ----------------------------------------------------------------------------

def join_order_status(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver.decode_order_status(_t(spark, source_dir, "order_header"),
                                      _t(spark, source_dir, "order_status_lookup"))


JOIN_ORDER_STATUS_SQL = """
SELECT o.*, l.order_status FROM order_header o
LEFT JOIN order_status_lookup l ON o.status = l.order_status_lookup_id
"""


def join_item_order(spark: SparkSession, source_dir: str) -> DataFrame:
    items = _t(spark, source_dir, "order_item").select(
        "order_item_id", "order_id", "product_id", "quantity", "status")
    decoded = join_order_status(spark, source_dir)
    return silver.attach_orders(items, decoded).select(
        "order_item_id", "order_id", "product_id", "quantity", "status",
        F.col("_order_key").alias("matched_order_id"), "order_status", "order_amount", "currency",
        "order_date")


JOIN_ITEM_ORDER_SQL = f"""
SELECT i.order_item_id, i.order_id, i.product_id, i.quantity, i.status,
       o.order_id AS matched_order_id, o.order_status, o.order_amount, o.currency, o.order_date
FROM order_item i LEFT JOIN ({JOIN_ORDER_STATUS_SQL}) o ON i.order_id = o.order_id
"""


def join_item_product(spark: SparkSession, source_dir: str) -> DataFrame:
    items = _t(spark, source_dir, "order_item").select(
        "order_item_id", "order_id", "product_id", "quantity", "status")
    return silver.attach_products(items, _t(spark, source_dir, "product"))


JOIN_ITEM_PRODUCT_SQL = """
SELECT i.order_item_id, i.order_id, i.product_id, i.quantity, i.status, p.product_name
FROM order_item i LEFT JOIN product p ON i.product_id = p.product_id
"""


def join_item_status(spark: SparkSession, source_dir: str) -> DataFrame:
    items = _t(spark, source_dir, "order_item").select(
        "order_item_id", "order_id", "product_id", "quantity", "status")
    return silver.decode_item_status(items, _t(spark, source_dir, "order_item_status_lookup"))


JOIN_ITEM_STATUS_SQL = """
SELECT i.order_item_id, i.order_id, i.product_id, i.quantity, i.status, l.order_item_status
FROM order_item i LEFT JOIN order_item_status_lookup l ON i.status = l.order_item_status_lookup_id
"""


# Aggregates ------------------------------------------------------------------------

def count_by_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order rows per UTC order day, all statuses."""
    return common.count_by_key(_t(spark, source_dir, "order_header"), P.format_day("order_date"),
                               "order_date", "order_count")


COUNT_BY_KEY_SQL = f"""
SELECT {P.utc_day_text_sql('order_date')} AS order_date, CAST(count(*) AS BIGINT) AS order_count
FROM order_header GROUP BY 1
"""


def sum_by_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order amounts per stored currency text, all statuses."""
    return common.sum_by_key(_t(spark, source_dir, "order_header"), F.col("currency"),
                             "order_amount", "currency", "order_total")


SUM_BY_KEY_SQL = f"""
SELECT currency, sum({P.parse_number_sql('order_amount')}) AS order_total
FROM order_header GROUP BY 1
"""


def sum_by_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver units per product, year and month."""
    return common.sum_by_keys(_silver(spark, source_dir),
                              ["product_id", "order_year", "order_month"], "quantity",
                              "total_quantity")


SUM_BY_KEYS_SQL = f"""
SELECT product_id, order_year, order_month, sum({P.parse_number_sql('quantity')}) AS total_quantity
FROM ({ORDER_ITEM_SILVER_SQL}) s GROUP BY 1, 2, 3
"""


# Sorts and limits --------------------------------------------------------------------

def sort_global(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order rows sorted by order_id, then updated_at."""
    return common.sort_global(_t(spark, source_dir, "order_header"),
                              [F.col("order_id").asc(), F.col("updated_at").asc()])


SORT_GLOBAL_SQL = "SELECT * FROM order_header ORDER BY order_id, updated_at"


def top_k(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The k days with the largest totals of kept orders."""
    return common.top_k(gold.order_total_by_date(_t(spark, source_dir, "order_header")),
                        "order_total", k, ["order_date"])


TOP_K_SQL = f"""
SELECT * FROM ({gold.ORDER_TOTAL_BY_DATE_SQL}) t
ORDER BY order_total DESC NULLS LAST, order_date ASC NULLS FIRST LIMIT 10
"""


# Column functions ----------------------------------------------------------------------

def _per_order(spark: SparkSession, source_dir: str, value, name: str) -> DataFrame:
    return _t(spark, source_dir, "order_header").select("order_id", "updated_at",
                                                        value.alias(name))


def format_day(spark: SparkSession, source_dir: str) -> DataFrame:
    return _per_order(spark, source_dir, P.format_day("order_date"), "order_day")


FORMAT_DAY_SQL = f"SELECT order_id, updated_at, {P.utc_day_text_sql('order_date')} AS order_day FROM order_header"


def extract_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return _per_order(spark, source_dir, P.extract_year("order_date"), "order_year")


EXTRACT_YEAR_SQL = (f"SELECT order_id, updated_at, CAST(year({P.written_date_sql('order_date')}) "
                    f"AS INTEGER) AS order_year FROM order_header")


def extract_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return _per_order(spark, source_dir, P.extract_month("order_date"), "order_month")


EXTRACT_MONTH_SQL = (f"SELECT order_id, updated_at, CAST(month({P.written_date_sql('order_date')}) "
                     f"AS INTEGER) AS order_month FROM order_header")


def extract_iso_week(spark: SparkSession, source_dir: str) -> DataFrame:
    return _per_order(spark, source_dir, P.extract_iso_week("order_date"), "order_week")


EXTRACT_ISO_WEEK_SQL = (f"SELECT order_id, updated_at, "
                        f"CAST(weekofyear({P.written_date_sql('order_date')}) AS INTEGER) "
                        f"AS order_week FROM order_header")


def shift_months(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each order's written date and the date one calendar month before."""
    df = _t(spark, source_dir, "order_header").select(
        "order_id", "updated_at", P.written_date("order_date").alias("order_day"))
    return df.withColumn("previous_month_day", P.shift_months("order_day", -1))


SHIFT_MONTHS_SQL = f"""
SELECT order_id, updated_at, {P.written_date_sql('order_date')} AS order_day,
       CAST({P.written_date_sql('order_date')} - INTERVAL 1 MONTH AS DATE) AS previous_month_day
FROM order_header
"""


def lenient_casts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Item rows with quantity and status read leniently."""
    return _t(spark, source_dir, "order_item").select(
        "order_item_id", "updated_at", P.parse_number("quantity").alias("quantity_value"),
        P.status_code("status").alias("status_code"))


LENIENT_CASTS_SQL = f"""
SELECT order_item_id, updated_at, {P.parse_number_sql('quantity')} AS quantity_value,
       {P.status_code_sql('status')} AS status_code
FROM order_item
"""


def typed_order_view(spark: SparkSession, source_dir: str) -> DataFrame:
    return typed.typed_order_view(_t(spark, source_dir, "order_header"))
