"""The silver layer: every order item enriched with its order, product, status
labels and calendar fields.

The joins are left outer equi-joins on the stored text or id, exactly as the
source data writes them: a missing match gives NULLs, a NULL key never matches
and repeated or versioned rows on the right multiply rows.  The two status
lookups are small enough for Spark to broadcast, and so is the product table at
first.  Once it is too large for that, best-selling products, and items
without a product, are salted in a shuffled join so one product's items never
land in a single task.  The order join is a shuffled join whose hot orders
adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.parsing import (
    iso_week,
    order_instant,
    utc_day_text,
    written_date,
)
from ordermart.operators.common import left_join_dimension, left_join_salted

SILVER_COLUMNS = [
    "order_id", "order_status", "order_amount", "currency", "order_item_id",
    "order_item_status", "product_id", "product_name", "quantity", "order_date",
    "order_utc_date", "order_year", "order_month", "order_week",
]


def decode_order_status(order_header: DataFrame, order_status_lookup: DataFrame) -> DataFrame:
    """Attach the order status label by exact text match of the code."""
    lk = order_status_lookup.select(
        F.col("order_status_lookup_id").alias("_osl_id"), "order_status"
    )
    return order_header.join(lk, F.col("status") == F.col("_osl_id"), "left").drop("_osl_id")


def decode_item_status(order_item: DataFrame, order_item_status_lookup: DataFrame) -> DataFrame:
    """Attach the item status label by exact text match of the code."""
    lk = order_item_status_lookup.select(
        F.col("order_item_status_lookup_id").alias("_oisl_id"), "order_item_status"
    )
    return order_item.join(lk, F.col("status") == F.col("_oisl_id"), "left").drop("_oisl_id")


def attach_orders(items: DataFrame, decoded_orders: DataFrame,
                  hot_orders: list | None = None) -> DataFrame:
    """Left-join each item to every row of its order; keeps the order side's id
    as ``_order_key`` for the silver sort.

    Both sides are shuffled on order_id; adaptive execution splits a hot order's
    partition.  Known ``hot_orders`` (such as a bulk order
    holding a large share of the items) can be salted instead.
    """
    o = decoded_orders.select(F.col("order_id").alias("_order_key"),
                              *[c for c in SILVER_COLUMNS if c in decoded_orders.columns and c != "order_id"])
    if hot_orders:
        return left_join_salted(items, o, "order_id", "_order_key", hot_orders,
                                salt_from="order_item_id")
    return items.join(o, items["order_id"] == o["_order_key"], "left")


def attach_products(items: DataFrame, product: DataFrame, hot_products: list | None = None,
                    keep_key: bool = False) -> DataFrame:
    """Left-join each item to every row of its product.

    A product table of bounded size is broadcast; a larger one is shuffled
    with best sellers (``hot_products``, or those found in the items) salted,
    so one product's items are spread over many tasks.  ``keep_key`` leaves the
    matched product's id as ``_product_key``.
    """
    p = product.select(F.col("product_id").alias("_product_key"), "product_name")
    joined = left_join_dimension(items, p, "product_id", "_product_key", salt_from="order_item_id",
                                 hot=hot_products)
    return joined if keep_key else joined.drop("_product_key")


def with_calendar_fields(df: DataFrame) -> DataFrame:
    """order_date as UTC day text, order_utc_date (the raw text), year, month, ISO week."""
    d = written_date("order_date")
    return df.select(
        *[c for c in df.columns if c != "order_date"],
        utc_day_text(order_instant("order_date")).alias("order_date"),
        F.col("order_date").alias("order_utc_date"),
        F.year(d).alias("order_year"),
        F.month(d).alias("order_month"),
        iso_week(d).alias("order_week"),
    )


def order_item_silver(
    order_item: DataFrame,
    order_header: DataFrame,
    product: DataFrame,
    order_status_lookup: DataFrame,
    order_item_status_lookup: DataFrame,
    sort: bool = True,
    hot_products: list | None = None,
    hot_orders: list | None = None,
    with_missing: bool = False,
) -> DataFrame:
    """Build the silver table.  Drops no item.

    With ``sort`` the rows are ordered by the matched order's order_id (items
    without an order first), then order_item_id, as the stored table is.  Marts
    built on silver should pass ``sort=False``: a sort below an aggregate is
    wasted work.  ``hot_products`` forces a salted product join for those
    best sellers (see :func:`ordermart.operators.common.left_join_dimension`),
    and ``hot_orders`` salts those orders in the order join.  ``with_missing``
    adds ``order_missing`` and ``product_missing``: the item names an order or
    product of which there is no row.
    """
    items = order_item.select("order_item_id", "order_id", "product_id", "quantity", "status")
    orders = decode_order_status(
        order_header.select("order_id", "status", "order_date", "order_amount", "currency"),
        order_status_lookup,
    )
    # Dates are parsed once per order row, not once per item.
    joined = attach_orders(items, with_calendar_fields(orders), hot_orders)
    joined = attach_products(joined, product.select("product_id", "product_name"), hot_products, keep_key=True)
    out = decode_item_status(joined, order_item_status_lookup)
    if sort:
        out = out.orderBy(F.col("_order_key").asc_nulls_first(), F.col("order_item_id").asc())
    missing = [(F.col(key).isNotNull() & F.col(found).isNull()).alias(name) for key, found, name in (
        ("order_id", "_order_key", "order_missing"), ("product_id", "_product_key", "product_missing"))]
    return out.select(*SILVER_COLUMNS, *(missing if with_missing else []))
