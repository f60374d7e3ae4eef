"""Product sales analytics over current sales: each item's latest row joined to
its order's latest row, kept when the order is not canceled and its instant
parses.

Per-product windows only run after units are summed per product and day or
week, so a best-selling product contributes one row per day, not one per item.
Top-k per group uses ``row_number() <= k``, which Spark plans as a window
group limit that keeps only k rows per group in each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions.parsing import (
    kept_code_sql,
    latest_sql,
    order_instant_sql,
    parse_number_sql,
    status_code_sql,
    iso_week,
    iso_week_year,
    parse_number,
    status_code,
    utc_date,
    utc_month_text,
    week_start,
)
from ordermart.operators.common import CANCELED_CODE, current_sales, latest_rows


def product_revenue_by_month(order_item: DataFrame, order_header: DataFrame,
                             product: DataFrame) -> DataFrame:
    """Monthly items, units and revenue at the current list price per product.

    Units are summed before prices are joined, so a best seller brings one row
    per month to the join.
    """
    monthly = (current_sales(order_item, order_header)
               .groupBy("product_id", utc_month_text("order_ts").alias("month"))
               .agg(F.count(F.lit(1)).alias("items"), F.sum("units").alias("units")))
    prices = latest_rows(product.select("product_id", "list_price", "updated_at"), "product_id") \
        .select(F.col("product_id").alias("_pid"), parse_number("list_price").alias("price"))
    return monthly.join(prices, monthly["product_id"] == prices["_pid"], "left").select(
        "product_id", "month", "items", "units", (F.col("units") * F.col("price")).alias("revenue"))


def _top_k(df: DataFrame, group: list[str], k: int) -> DataFrame:
    w = Window.partitionBy(*group).orderBy(F.col("units").desc_nulls_last(),
                                           F.col("product_id").asc())
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def top_products_per_week(order_item: DataFrame, order_header: DataFrame, k: int = 5) -> DataFrame:
    """The k best-selling products of every ISO week of the order's UTC date."""
    sales = current_sales(order_item, order_header).where(F.col("product_id").isNotNull())
    d = utc_date("order_ts")
    weekly = (sales.groupBy(iso_week_year(d).alias("iso_year"), iso_week(d).alias("iso_week"),
                            "product_id")
              .agg(F.sum("units").alias("units")))
    return _top_k(weekly, ["iso_year", "iso_week"], k).select(
        "iso_year", "iso_week", F.col("rank").cast("int").alias("rank"), "product_id", "units")


def top_products_per_category(order_item: DataFrame, order_header: DataFrame,
                              product: DataFrame, k: int = 3) -> DataFrame:
    """The k products with the most units in each current category, all time."""
    units = (current_sales(order_item, order_header).where(F.col("product_id").isNotNull())
             .groupBy("product_id").agg(F.sum("units").alias("units")))
    cats = (latest_rows(product.select("product_id", "category", "updated_at"), "product_id")
            .select("product_id", F.lower(F.trim("category")).alias("category"))
            .where(F.col("category").isNotNull()))
    ranked = _top_k(units.join(cats, "product_id"), ["category"], k)
    return ranked.select("category", F.col("rank").cast("int").alias("rank"), "product_id", "units")


def daily_product_units(order_item: DataFrame, order_header: DataFrame) -> DataFrame:
    """Units per product and UTC order day; unparseable quantities count 0."""
    return (current_sales(order_item, order_header).where(F.col("product_id").isNotNull())
            .groupBy("product_id", utc_date("order_ts").alias("order_day"))
            .agg(F.coalesce(F.sum("units"), F.lit(0.0)).alias("units")))


def product_running_units(order_item: DataFrame, order_header: DataFrame) -> DataFrame:
    """Per product and day: units that day and cumulative units to date."""
    daily = daily_product_units(order_item, order_header)
    w = (Window.partitionBy("product_id").orderBy("order_day")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.withColumn("cumulative_units", F.sum("units").over(w))


def product_week_over_week_change(order_item: DataFrame, order_header: DataFrame) -> DataFrame:
    """Weekly units per product next to the same product's units a week before.

    The previous week is found by an equi-join on (product, week_start - 7), so
    a week without sales gives NULL rather than an older week.
    """
    weekly = (current_sales(order_item, order_header).where(F.col("product_id").isNotNull())
              .groupBy("product_id", week_start(utc_date("order_ts")).alias("week_start"))
              .agg(F.coalesce(F.sum("units"), F.lit(0.0)).alias("units")))
    prev = weekly.select(F.col("product_id").alias("_pid"),
                         F.date_add("week_start", 7).alias("_next_week"),
                         F.col("units").alias("prev_week_units"))
    joined = weekly.join(prev, (weekly["product_id"] == prev["_pid"])
                         & (weekly["week_start"] == prev["_next_week"]), "left")
    return joined.select("product_id", "week_start", "units", "prev_week_units",
                         (F.col("units") - F.col("prev_week_units")).alias("change"))


def cancellation_rate_by_product(order_item: DataFrame, order_header: DataFrame) -> DataFrame:
    """Share of the distinct orders containing each product that ended canceled."""
    items = latest_rows(order_item.select("order_item_id", "order_id", "product_id", "updated_at"),
                        "order_item_id").where(F.col("product_id").isNotNull())
    orders = latest_rows(order_header.select("order_id", "status", "updated_at"), "order_id") \
        .select("order_id", (status_code("status") == CANCELED_CODE).alias("_canceled"))
    pairs = items.select("product_id", "order_id").distinct().join(orders, "order_id")
    return (pairs.groupBy("product_id")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count(F.when(F.col("_canceled"), 1)).alias("canceled_orders"))
            .withColumn("cancel_rate", F.col("canceled_orders") / F.col("orders")))


def basket_size_distribution(order_header: DataFrame, order_item: DataFrame) -> DataFrame:
    """How many orders have 0, 1, 2, ... distinct items; orphan items ignored."""
    orders = order_header.select("order_id").distinct()
    sizes = order_item.groupBy("order_id").agg(
        F.count_distinct("order_item_id").alias("item_count"))
    per_order = orders.join(sizes, "order_id", "left").select(
        F.coalesce("item_count", F.lit(0)).cast("bigint").alias("item_count"))
    return per_order.groupBy("item_count").agg(F.count(F.lit(1)).alias("orders"))


# Reference SQL for DuckDB, used by the tests.

CURRENT_SALES_SQL = f"""
SELECT i.order_item_id, i.order_id, i.product_id, {parse_number_sql('i.quantity')} AS units,
       {order_instant_sql('o.order_date')} AS ts, o.customer_id
FROM {latest_sql('order_item', 'order_item_id')} i
JOIN {latest_sql('order_header', 'order_id')} o ON o.order_id = i.order_id
WHERE {kept_code_sql('o.status')} AND {order_instant_sql('o.order_date')} IS NOT NULL
"""

PRODUCT_REVENUE_BY_MONTH_SQL = f"""
WITH s AS ({CURRENT_SALES_SQL}),
p AS (SELECT product_id, {parse_number_sql('list_price')} AS price
      FROM {latest_sql('product', 'product_id')} x)
SELECT s.product_id, strftime(ts, '%Y-%m') AS month, CAST(count(*) AS BIGINT) AS items,
       sum(units) AS units, sum(units * price) AS revenue
FROM s LEFT JOIN p ON p.product_id = s.product_id
GROUP BY 1, 2
"""

TOP_PRODUCTS_PER_WEEK_SQL = f"""
WITH s AS ({CURRENT_SALES_SQL}),
w AS (SELECT CAST(isoyear(CAST(ts AS DATE)) AS INTEGER) AS iso_year,
             CAST(weekofyear(CAST(ts AS DATE)) AS INTEGER) AS iso_week,
             product_id, sum(units) AS units
      FROM s WHERE product_id IS NOT NULL GROUP BY 1, 2, 3)
SELECT iso_year, iso_week, CAST(row_number() OVER (PARTITION BY iso_year, iso_week
       ORDER BY units DESC NULLS LAST, product_id) AS INTEGER) AS rank, product_id, units
FROM w QUALIFY rank <= 5
"""

TOP_PRODUCTS_PER_CATEGORY_SQL = f"""
WITH s AS ({CURRENT_SALES_SQL}),
u AS (SELECT product_id, sum(units) AS units FROM s WHERE product_id IS NOT NULL GROUP BY 1),
c AS (SELECT product_id, lower(trim(category)) AS category
      FROM {latest_sql('product', 'product_id')} x WHERE category IS NOT NULL)
SELECT category, CAST(row_number() OVER (PARTITION BY category
       ORDER BY units DESC NULLS LAST, product_id) AS INTEGER) AS rank, product_id, units
FROM u JOIN c USING (product_id) QUALIFY rank <= 3
"""

_DAILY_UNITS = f"""
SELECT product_id, CAST(ts AS DATE) AS order_day, coalesce(sum(units), 0.0) AS units
FROM ({CURRENT_SALES_SQL}) s WHERE product_id IS NOT NULL GROUP BY 1, 2
"""

PRODUCT_RUNNING_UNITS_SQL = f"""
SELECT product_id, order_day, units,
       sum(units) OVER (PARTITION BY product_id ORDER BY order_day
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_units
FROM ({_DAILY_UNITS}) d
"""

PRODUCT_WEEK_OVER_WEEK_CHANGE_SQL = f"""
WITH w AS (SELECT product_id, CAST(date_trunc('week', CAST(ts AS DATE)) AS DATE) AS week_start,
                  coalesce(sum(units), 0.0) AS units
           FROM ({CURRENT_SALES_SQL}) s WHERE product_id IS NOT NULL GROUP BY 1, 2)
SELECT a.product_id, a.week_start, a.units, b.units AS prev_week_units, a.units - b.units AS change
FROM w a LEFT JOIN w b ON b.product_id = a.product_id AND b.week_start = a.week_start - 7
"""

CANCELLATION_RATE_BY_PRODUCT_SQL = f"""
WITH p AS (SELECT DISTINCT i.product_id, i.order_id, {status_code_sql('o.status')} = 2 AS canceled
           FROM {latest_sql('order_item', 'order_item_id')} i
           JOIN {latest_sql('order_header', 'order_id')} o ON o.order_id = i.order_id
           WHERE i.product_id IS NOT NULL)
SELECT product_id, CAST(count(*) AS BIGINT) AS orders,
       CAST(count(*) FILTER (WHERE canceled) AS BIGINT) AS canceled_orders,
       count(*) FILTER (WHERE canceled) / count(*) AS cancel_rate
FROM p GROUP BY product_id
"""

BASKET_SIZE_DISTRIBUTION_SQL = """
WITH o AS (SELECT DISTINCT order_id FROM order_header),
n AS (SELECT o.order_id, count(DISTINCT i.order_item_id) AS item_count
      FROM o LEFT JOIN order_item i ON i.order_id = o.order_id GROUP BY 1)
SELECT CAST(item_count AS BIGINT) AS item_count, CAST(count(*) AS BIGINT) AS orders
FROM n GROUP BY 1
"""
