"""Prices over time on made-up products with many versions, several on one day."""

from __future__ import annotations

import datetime as dt
import random

from ordermart.operators import prices

UTC = dt.timezone.utc
DAY = dt.datetime(2024, 5, 10, tzinfo=UTC)


def _tables(spark, versions: list, sales: list):
    """``sales`` are (product, time, quantity); each is an order of its own."""
    product = spark.createDataFrame(versions, "product_id long, list_price string, updated_at timestamp")
    orders = [(i, 1, "1", t and t.strftime("%Y-%m-%d %H:%M:%S"), "30", "USD", DAY) for i, (_, t, _) in enumerate(sales)]
    items = [(i, i, p, q, DAY) for i, (p, _, q) in enumerate(sales)]
    return (spark.createDataFrame(items, "order_item_id long, order_id long, product_id long, quantity string, updated_at timestamp"),
            spark.createDataFrame(orders, "order_id long, customer_id long, status string, order_date string, "
                                          "order_amount string, currency string, updated_at timestamp"), product)


def _made_up() -> tuple[list, list]:
    rng = random.Random(4)
    times = [DAY + dt.timedelta(hours=rng.choice([0, 1, 5, 23, 24, 25, 60, 7 * 24, 8 * 24, 15 * 24])) for _ in range(80)]
    versions = {(rng.randint(1, 3), t): rng.choice(["1", "2.5", "3", "N/A", None]) for t in times[:40]}
    versions = [(p, price, t) for (p, t), price in versions.items()]
    return versions + versions[:5], [(rng.choice([1, 2, 3, 9, None]), rng.choice([t, t, t, None]), rng.choice(["1", "2", "x"]))
                                     for t in times]


def _number(text: str | None) -> float | None:
    return float(text) if text and text[0].isdigit() else None


def test_price_is_that_of_the_last_version_not_after_the_sale(spark):
    versions, sales = _made_up()
    found = {r.order_item_id: r.unit_price for r in prices.order_item_price_at_sale(*_tables(spark, versions, sales)).collect()}
    assert len(found) == len(sales)
    for i, (product, time, _) in enumerate(sales):
        before = [(t, p) for q, p, t in versions if time and q == product and t <= time]
        assert found[i] == (_number(max(before, key=lambda v: v[0])[1]) if before else None)


def test_units_around_price_changes(spark):
    versions, sales = _made_up()
    items, orders, product = _tables(spark, versions, sales)
    expected = set()
    for key in (1, 2, 3):
        known = sorted({(t, _number(p)) for q, p, t in versions if q == key and _number(p) is not None})
        for (_, old), (time, new) in zip(known, known[1:]):
            if old != new:
                week = dt.timedelta(days=7)
                own = [(t, _number(n) or 0.0) for p, t, n in sales if p == key and t]
                before = sum(n for t, n in own if time - week <= t < time)
                after = sum(n for t, n in own if time <= t < time + week)
                expected.add((key, time.replace(tzinfo=None), old, new, before, after, after - before))
    found = prices.product_price_changes(product, items, orders).collect()
    assert len(found) == len(expected) > 5 and set(map(tuple, found)) == expected


def test_order_amounts_add_up(spark):
    versions, sales = _made_up()
    items, orders, product = _tables(spark, versions, sales)
    items = items.selectExpr("order_item_id", "order_item_id div 4 AS order_id", "product_id", "quantity", "updated_at")
    rows = prices.order_amount_by_item(items, orders, product).collect()
    totals: dict[int, float] = {}
    for r in rows:
        totals[r.order_id] = totals.get(r.order_id, 0) + r.item_amount
    assert len(rows) == len(sales) and all(abs(t - 30) < 1e-9 for t in totals.values())
