"""Which current items a refresh of silver recomputes."""

from __future__ import annotations

import datetime as dt

from ordermart.plans.incremental import affected_items

OLD, NEW = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)


def test_items_follow_their_order_and_product(spark):
    items = spark.createDataFrame(
        [(1, 1, 1, OLD), (2, 2, 1, OLD), (3, 1, 2, OLD), (4, 1, 1, NEW), (5, 9, None, OLD), (6, 9, None, NEW)],
        "order_item_id bigint, order_id bigint, product_id bigint, updated_at timestamp")
    orders = spark.createDataFrame([(1, OLD), (2, NEW)], "order_id bigint, updated_at timestamp")
    products = spark.createDataFrame([(1, OLD), (2, NEW)], "product_id bigint, updated_at timestamp")
    found = affected_items(items, orders, products, dt.datetime(2024, 1, 15))
    assert found.columns == items.columns
    assert sorted(r.order_item_id for r in found.collect()) == [2, 3, 4, 6]
