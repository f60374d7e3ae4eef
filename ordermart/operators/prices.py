"""List prices over time: what an item cost when it was ordered, how an order's
amount splits over its items, and how sales moved when a price changed.

A product's rows are its price versions, each in force from its ``updated_at`` on.
Times are compared by day first, so a product with very many sales or versions
is worked on day by day, in many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions.parsing import (
    kept_code_sql,
    latest_sql,
    order_instant,
    order_instant_sql,
    parse_number,
    parse_number_sql,
    utc_date,
)
from ordermart.operators.common import current_sales, latest_rows, left_join_dimension

DAYS_AROUND_CHANGE = 7


def _versions(product: DataFrame) -> DataFrame:
    """Each product's distinct versions, with the price as a number or NULL."""
    return product.where("product_id IS NOT NULL").select(
        "product_id", "updated_at", parse_number("list_price").alias("price")).dropDuplicates(["product_id", "updated_at"])


def with_price_at(df: DataFrame, product: DataFrame, at: str, salt_from: str) -> DataFrame:
    """Add ``unit_price``: the product's list price in force at the time ``at``.

    NULL before the first version, and while a version's text is no number.  Each
    row looks at the versions of its own day, then at the last one of each
    earlier day, so no row is paired with all versions of its product.
    """
    version = F.struct("updated_at", "price")
    by_day = _versions(product).groupBy("product_id", utc_date("updated_at").alias("_day")).agg(
        F.collect_list(version).alias("_same_day"), F.max(version).alias("last"))
    closing = by_day.groupBy(F.col("product_id").alias("_pk")).agg(F.collect_list("last").alias("_closing"))
    priced = left_join_dimension(df.withColumn("_day", utc_date(at)), closing, "product_id", "_pk", salt_from) \
        .join(by_day.drop("last"), ["product_id", "_day"], "left")
    now = F.array_max(F.filter("_same_day", lambda v: v["updated_at"] <= F.col(at)))
    before = F.array_max(F.filter("_closing", lambda v: utc_date(v["updated_at"]) < F.col("_day")))
    return priced.select(*df.columns, F.coalesce(now, before)["price"].alias("unit_price"))


def order_item_price_at_sale(order_item: DataFrame, order_header: DataFrame, product: DataFrame) -> DataFrame:
    """Every current item with its order's instant, the price then, and quantity times price.

    Canceled orders count too.  An item whose order is missing, or has no
    readable date, has no price.
    """
    items = latest_rows(order_item.select("order_item_id", "order_id", "product_id", "quantity", "updated_at"),
                        "order_item_id").withColumn("quantity", parse_number("quantity"))
    orders = latest_rows(order_header.select("order_id", "order_date", "updated_at"), "order_id") \
        .select("order_id", order_instant("order_date").alias("sold_at"))
    sold = items.drop("updated_at").join(orders, "order_id", "left")
    return with_price_at(sold, product, "sold_at", "order_item_id").select(
        "order_item_id", "order_id", "product_id", "sold_at", "quantity", "unit_price",
        (F.col("quantity") * F.col("unit_price")).alias("line_amount"))


def order_amount_by_item(order_item: DataFrame, order_header: DataFrame, product: DataFrame) -> DataFrame:
    """Each order's amount split over its items in proportion to their value at the sale.

    Items without a value get nothing beside items that have one; if no item has
    one, all get an equal share.  Items of unknown orders are left out.
    """
    value = F.greatest(F.coalesce("line_amount", F.lit(0.0)), F.lit(0.0))
    items = order_item_price_at_sale(order_item, order_header, product).select(
        "order_item_id", "order_id", "product_id", value.alias("value"))
    totals = items.groupBy("order_id").agg(F.sum("value").alias("total"), F.count("*").alias("items"))
    orders = latest_rows(order_header.select("order_id", "currency", "order_amount", "updated_at"), "order_id") \
        .select("order_id", "currency", parse_number("order_amount").alias("order_amount")).join(totals, "order_id")
    share = F.when(F.col("total") > 0, F.col("value") / F.col("total")).otherwise(1 / F.col("items"))
    return items.join(orders, "order_id").select(
        "order_item_id", "order_id", "product_id", "currency", (F.col("order_amount") * share).alias("item_amount"))


def _units_before(sales: DataFrame, points: DataFrame) -> DataFrame:
    """Add ``units_before``: what was sold of the product before each point's time ``at``.

    Whole days are summed first; only on the days of points do single sales count.
    """
    sales = sales.withColumn("day", utc_date("at"))
    points = points.withColumn("day", utc_date("at"))
    days = sales.groupBy("product_id", "day").agg(F.sum("units").alias("units")) \
        .unionByName(points.select("product_id", "day", F.lit(0.0).alias("units")).distinct()) \
        .groupBy("product_id", "day").agg(F.sum("units").alias("units"))
    earlier = Window.partitionBy("product_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("product_id", "day", F.coalesce(F.sum("units").over(earlier), F.lit(0.0)).alias("earlier_days"))
    same_days = sales.join(points.select("product_id", "day").distinct(), ["product_id", "day"], "left_semi")
    # At equal times a point comes before a sale.
    so_far = Window.partitionBy("product_id", "day").orderBy("at", F.col("units").isNotNull()) \
        .rowsBetween(Window.unboundedPreceding, 0)
    return points.unionByName(same_days, allowMissingColumns=True) \
        .withColumn("today", F.coalesce(F.sum("units").over(so_far), F.lit(0.0))).where("units IS NULL") \
        .join(days, ["product_id", "day"]) \
        .withColumn("units_before", F.col("earlier_days") + F.col("today")).drop("day", "units", "today", "earlier_days")


def product_price_changes(product: DataFrame, order_item: DataFrame, order_header: DataFrame) -> DataFrame:
    """Every change of a list price, with units sold in the week before and from then on.

    Versions whose price is no number are skipped.  Units are those of current,
    not canceled orders; quantities that are no number count as none.
    """
    before = Window.partitionBy("product_id").orderBy("updated_at")
    changes = _versions(product).where("price IS NOT NULL") \
        .withColumn("old_price", F.lag("price").over(before)).where("price != old_price") \
        .select("product_id", F.col("updated_at").alias("changed_at"), "old_price", F.col("price").alias("new_price"))
    sales = current_sales(order_item, order_header).where("product_id IS NOT NULL").select(
        "product_id", F.col("order_ts").alias("at"), F.coalesce("units", F.lit(0.0)).alias("units"))

    def moved(days: int) -> Column:
        return F.timestamp_micros(F.unix_micros("changed_at") + F.lit(days * 86_400_000_000))

    offsets = [-DAYS_AROUND_CHANGE, 0, DAYS_AROUND_CHANGE]
    points = changes.select("*", F.explode(F.array(*(F.struct(F.lit(d).alias("offset"), moved(d).alias("at"))
                                                     for d in offsets))).alias("point")).select("*", "point.*").drop("point")
    sold = _units_before(sales, points).groupBy(*changes.columns).agg(
        *(F.max(F.when(F.col("offset") == d, F.col("units_before"))).alias(n) for d, n in zip(offsets, ("a", "b", "c"))))
    return sold.select(*changes.columns, (F.col("b") - F.col("a")).alias("units_before"),
                       (F.col("c") - F.col("b")).alias("units_after"),
                       (F.col("c") - 2 * F.col("b") + F.col("a")).alias("unit_change"))


# Reference SQL for DuckDB, used by the tests.

ORDER_ITEM_PRICE_AT_SALE_SQL = f"""
WITH s AS (
  SELECT i.order_item_id, i.order_id, i.product_id, {order_instant_sql('o.order_date')} AS sold_at,
         {parse_number_sql('i.quantity')} AS quantity
  FROM {latest_sql('order_item', 'order_item_id')} i
  LEFT JOIN {latest_sql('order_header', 'order_id')} o ON o.order_id = i.order_id),
p AS (SELECT DISTINCT product_id, updated_at, {parse_number_sql('list_price')} AS price FROM product)
SELECT order_item_id, order_id, s.product_id, sold_at, quantity, price AS unit_price, quantity * price AS line_amount
FROM s ASOF LEFT JOIN p ON s.product_id = p.product_id AND s.sold_at >= CAST(p.updated_at AS TIMESTAMP)
"""

ORDER_AMOUNT_BY_ITEM_SQL = f"""
WITH w AS (SELECT *, greatest(coalesce(line_amount, 0), 0) AS w FROM ({ORDER_ITEM_PRICE_AT_SALE_SQL})),
t AS (SELECT *, sum(w) OVER (PARTITION BY order_id) AS total, count(*) OVER (PARTITION BY order_id) AS n FROM w)
SELECT t.order_item_id, t.order_id, t.product_id, o.currency,
       {parse_number_sql('o.order_amount')} * CASE WHEN total > 0 THEN w / total ELSE 1.0 / n END AS item_amount
FROM t JOIN {latest_sql('order_header', 'order_id')} o ON o.order_id = t.order_id
"""

PRODUCT_PRICE_CHANGES_SQL = f"""
WITH p AS (SELECT DISTINCT product_id, updated_at, {parse_number_sql('list_price')} AS price FROM product
           WHERE {parse_number_sql('list_price')} IS NOT NULL),
c AS (SELECT product_id, updated_at AS changed_at,
             lag(price) OVER (PARTITION BY product_id ORDER BY updated_at) AS old_price, price AS new_price FROM p),
s AS (SELECT i.product_id, {order_instant_sql('o.order_date')} AS ts, {parse_number_sql('i.quantity')} AS units
      FROM {latest_sql('order_item', 'order_item_id')} i
      JOIN {latest_sql('order_header', 'order_id')} o ON o.order_id = i.order_id WHERE {kept_code_sql('o.status')}),
u AS (SELECT c.product_id, changed_at, old_price, new_price,
        coalesce(sum(units) FILTER (ts >= CAST(changed_at AS TIMESTAMP) - INTERVAL 7 DAY AND ts < CAST(changed_at AS TIMESTAMP)), 0) AS units_before,
        coalesce(sum(units) FILTER (ts >= CAST(changed_at AS TIMESTAMP) AND ts < CAST(changed_at AS TIMESTAMP) + INTERVAL 7 DAY), 0) AS units_after
      FROM c LEFT JOIN s ON s.product_id = c.product_id WHERE old_price <> new_price GROUP BY ALL)
SELECT *, units_after - units_before AS unit_change FROM u
"""
