"""Incremental upkeep of current-state tables.

:func:`merge_order_updates` upserts a batch of order rows into the stored
current-state order table.  :func:`refresh_current_silver` keeps a silver table
with one row per order item (its latest row joined to the latest row of its
order and product) up to date, reading only source rows changed since the last
run.

State lives in stored tables under a state folder, all bucketed by their key
so a run rewrites only the buckets it touches:

- ``items``, ``orders``, ``products``: current rows of each source;
- ``silver``: the current silver rows, keyed by order_item_id;
- ``_progress``: the exclusive upper bound of updated_at already processed.

The progress marker is written last.  A run stopped before it is simply run
again: every merge is idempotent, so nothing is doubled or lost.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.operators import silver
from ordermart.operators.common import left_join_dimension
from ordermart.operators.current_state import merge_into_stored, read_current_state
from ordermart.operators.graph import written
from ordermart.sources import files

PROGRESS = "_progress"


ORDER_ID_BUCKET_WIDTH = 1_000_000
ITEM_ID_BUCKET_WIDTH = 4_000_000


def merge_order_updates(batch: DataFrame, state_path: str,
                        bucket_width: int = ORDER_ID_BUCKET_WIDTH) -> DataFrame:
    """Upsert order rows into the current-state order table and return it.

    Per order_id, the batch's newest row replaces the stored row if it is newer
    and is inserted if the order is new; other rows are unchanged.  Merging the
    same batch again changes nothing.  The table is bucketed by ranges of
    order_id, so changes to recent orders rewrite only recent buckets.
    """
    merge_into_stored(batch, state_path, "order_id", bucket_width=bucket_width)
    return read_current_state(batch.sparkSession, state_path)


def _progress_path(state_root: str) -> str:
    return files.join_path(state_root, PROGRESS)


def read_progress(spark: SparkSession, state_root: str) -> dt.datetime | None:
    text = files.read_text(spark, _progress_path(state_root))
    return dt.datetime.fromisoformat(text.strip()) if text else None


def _changed(df: DataFrame, after: dt.datetime | None, before: dt.datetime) -> DataFrame:
    cond = F.col("updated_at") < F.lit(before)
    if after is not None:
        cond = cond & (F.col("updated_at") >= F.lit(after))
    return df.where(cond)


def affected_items(items: DataFrame, orders: DataFrame, products: DataFrame, after: dt.datetime) -> DataFrame:
    """Current items that changed since ``after``, or whose current order or product did."""
    recent = F.col("updated_at") >= F.lit(after)
    found = items.join(orders.where(recent).select("order_id", F.lit(True).alias("_order")), "order_id", "left")
    found = left_join_dimension(found, products.where(recent).select(F.col("product_id").alias("_product")),
                                "product_id", "_product", salt_from="order_item_id")
    return found.where(recent | F.col("_order").isNotNull() | F.col("_product").isNotNull()).select(*items.columns)


def refresh_current_silver(
    spark: SparkSession,
    order_item: DataFrame,
    order_header: DataFrame,
    product: DataFrame,
    order_status_lookup: DataFrame,
    order_item_status_lookup: DataFrame,
    state_root: str,
    upto: dt.datetime | None = None,
    buckets: int = 64,
) -> DataFrame:
    """Bring the current silver table up to date with source rows changed since
    the last run and before ``upto`` (default: everything present).

    Only items that changed, or whose order or product changed, are
    recomputed.  Returns the current silver table.
    """
    after = read_progress(spark, state_root)
    if upto is None:
        latest = [d.agg(F.max("updated_at")).first()[0] for d in (order_item, order_header, product)]
        latest = [x for x in latest if x is not None]
        upto = (max(latest) + dt.timedelta(microseconds=1)) if latest else after
    if upto is not None and upto.tzinfo is None:
        upto = upto.replace(tzinfo=dt.timezone.utc)
    path = {n: files.join_path(state_root, n) for n in ("items", "orders", "products", "silver")}
    items_new = _changed(order_item, after, upto)
    orders_new = _changed(order_header, after, upto)
    products_new = _changed(product, after, upto)

    merge_into_stored(items_new, path["items"], "order_item_id",
                      bucket_width=ITEM_ID_BUCKET_WIDTH)
    merge_into_stored(orders_new, path["orders"], "order_id", bucket_width=ORDER_ID_BUCKET_WIDTH)
    merge_into_stored(products_new, path["products"], "product_id", buckets=buckets)

    items = read_current_state(spark, path["items"])
    orders = read_current_state(spark, path["orders"])
    products = read_current_state(spark, path["products"])
    if after is not None:
        items = affected_items(items, orders, products, after)
    # Stored, as the merge reads the rows more than once.
    rows = written(silver.order_item_silver(
        items, orders, products, order_status_lookup, order_item_status_lookup, sort=False))
    merge_into_stored(rows, path["silver"], "order_item_id", mode="replace",
                      bucket_width=ITEM_ID_BUCKET_WIDTH)
    if upto is not None:
        files.write_text(spark, _progress_path(state_root), upto.isoformat())
    return read_current_state(spark, path["silver"]).select(*silver.SILVER_COLUMNS)
