"""The run by deliveries against a build over all rows delivered so far, on made-up orders."""

from __future__ import annotations

import random
import uuid

import pytest

from ordermart.operators import silver
from ordermart.plans import deliveries, pipeline
from tests.conftest import assert_same_rows, rows_of

AS_OF = "2025-01-15"
SCHEMAS = {
    "order": "order_id long, customer_id long, status string, order_date string, order_amount string, currency string",
    "order_item": "order_item_id long, order_id long, product_id long, quantity string, status string",
    "product": "product_id long, product_name string",
}


def _made_up(rng: random.Random) -> dict[str, list]:
    """Rows of few ids, so that orders, items and products arrive in any order and repeat."""
    ids = [None, *range(1, 9), 2_500_000]
    return {
        "order": [(rng.choice(ids[1:]), 1, rng.choice(["1", "2", "3", "x", None]),
                   rng.choice(["2024-12-30", "2024-12-05 10:00:00", "2023-12-31T23:30:00-05:00", "n/a", None]),
                   rng.choice(["10", "2.5", "abc", None]), "USD") for _ in range(rng.randint(0, 6))],
        "order_item": [(rng.randint(1, 30), rng.choice(ids), rng.choice(ids), rng.choice(["1", "2.0", "x", None]),
                        rng.choice(["1", "6", "8"])) for _ in range(rng.randint(0, 12))],
        "product": [(rng.choice(ids[1:]), rng.choice(["a", "b", None])) for _ in range(rng.randint(0, 4))],
    }


@pytest.fixture
def lookups(spark):
    return [spark.createDataFrame([("1", "Received"), ("2", "Canceled"), ("3", "Fulfilled")],
                                  "order_status_lookup_id string, order_status string"),
            spark.createDataFrame([("1", "Received"), ("6", "Delivered")],
                                  "order_item_status_lookup_id string, order_item_status string")]


def _tables(spark, rows: dict[str, list]) -> dict:
    return {name: spark.createDataFrame(rows[name], schema) for name, schema in SCHEMAS.items()}


def test_equals_a_full_build_after_each_delivery(spark, lookups, tmp_path, monkeypatch):
    rng, root, project = random.Random(1), str(tmp_path / "lake"), f"shop{uuid.uuid4().hex[:8]}"

    def take(number: int, rows: dict) -> None:
        deliveries.take_delivery(spark, root, f"day-{number}", _tables(spark, rows), lookups, project,
                                 AS_OF, str(tmp_path / "warehouse"))

    so_far: dict[str, list] = {name: [] for name in SCHEMAS}
    for number in range(4):
        rows = _made_up(rng)
        if number == 2:
            # This run stops before its marker is written; its rows must not count twice.
            with monkeypatch.context() as stopped:
                stopped.setattr(deliveries._Lake, "finish", lambda *_: 1 / 0)
                with pytest.raises(ZeroDivisionError):
                    take(number, rows)
            assert_same_rows(deliveries.delivered_silver(spark, root), before)
        take(number, rows)
        if number == 3:
            take(number, _made_up(rng))  # a name is taken once
        for name in SCHEMAS:
            so_far[name] += rows[name]
        every = _tables(spark, so_far)
        full = silver.order_item_silver(every["order_item"], every["order"], every["product"], *lookups, sort=False)
        before = rows_of(full)
        assert_same_rows(deliveries.delivered_silver(spark, root), before)
        for name, mart in pipeline.gold_marts(every["order"], full, AS_OF).items():
            found = spark.table(f"`{project}_gold`.`{name}`")
            assert found.columns == mart.columns
            assert_same_rows(found, rows_of(mart))
    published = deliveries.published_marts(spark, project)
    assert published.count() == sum(spark.table(f"`{project}_gold`.`{n}`").count() for n in pipeline.GOLD_TABLES)
