"""Merges into stored current-state tables: few folders at any size, and no row lost."""

from __future__ import annotations

import os

import pytest

from ordermart.operators import current_state
from ordermart.operators.current_state import MOST_RANGES, merge_into_stored, read_current_state
from ordermart.streaming import jobs


def _versions(spark, ids, day: int):
    return spark.createDataFrame([(i, f"v{day}", day) for i in ids], "id bigint, state string, updated_at int")


def _buckets(path: str) -> int:
    return sum(d.startswith("_bucket=") for _, found, _ in os.walk(path) for d in found)


@pytest.mark.parametrize("mode", ["latest", "replace"])
def test_ranges_widen_as_the_table_grows(spark, tmp_path, mode):
    path, width = str(tmp_path / "state"), 10
    merge_into_stored(_versions(spark, range(200), 1), path, "id", mode=mode, bucket_width=width)
    assert _buckets(path) == 20
    # One id far from the others does not throw those into one range.
    merge_into_stored(_versions(spark, [*range(100, 5000), -10**12], 2), path, "id", mode=mode, bucket_width=width)
    merge_into_stored(_versions(spark, [0, 4999], 3), path, "id", mode=mode, bucket_width=width)
    assert MOST_RANGES // 3 < _buckets(path) <= MOST_RANGES
    want = {i: 1 for i in range(100)} | {i: 2 for i in range(100, 4999)} | {-10**12: 2, 0: 3, 4999: 3}
    rows = read_current_state(spark, path).collect()
    assert len(rows) == len(want) and {r["id"]: r["updated_at"] for r in rows} == want


def test_merge_after_a_stop_between_two_renames(spark, tmp_path):
    path = str(tmp_path / "state")
    merge_into_stored(_versions(spark, range(50), 1), path, "id", bucket_width=10)
    os.rename(path, str(tmp_path / ".state.previous-00000000000000000001-a"))
    merge_into_stored(_versions(spark, [3], 2), path, "id", bucket_width=10)
    assert read_current_state(spark, path).count() == 50


def test_merge_after_a_stop_within_a_bucket(spark, tmp_path):
    path = str(tmp_path / "state")
    merge_into_stored(_versions(spark, range(50), 1), path, "id", bucket_width=10)
    os.rename(f"{path}/_width=10/_bucket=2", str(tmp_path / ".state.previous-00000000000000000001-a.10.2"))
    merge_into_stored(_versions(spark, [3], 2), path, "id", bucket_width=10)
    assert read_current_state(spark, path).count() == 50


def test_streamed_orders_stay_in_few_folders(spark, tmp_path):
    rows = spark.range(3000).selectExpr(
        "id AS order_id", "id AS customer_id", "'1' AS status", "'2024-01-01' AS order_date", "'5' AS order_amount",
        "'EUR' AS currency", "timestamp_seconds(id) AS updated_at")
    rows.write.parquet(str(tmp_path / "in"))
    jobs.start_latest_order_state(spark, str(tmp_path / "in"), str(tmp_path / "state"), str(tmp_path / "progress"),
                                  bucket_width=10).awaitTermination()
    assert _buckets(str(tmp_path / "state")) <= MOST_RANGES
    assert read_current_state(spark, str(tmp_path / "state")).count() == 3000


def test_daily_units_keep_items_and_orders_in_few_folders(spark, tmp_path):
    orders = spark.range(3000).selectExpr(
        "id AS order_id", "id AS customer_id", "'1' AS status", "'2024-01-01' AS order_date", "'5' AS order_amount",
        "'EUR' AS currency", "timestamp_seconds(id) AS updated_at")
    orders.write.parquet(str(tmp_path / "orders"))
    orders.selectExpr("order_id AS order_item_id", "order_id", "order_id % 2 AS product_id", "'2' AS quantity", "status",
                      "updated_at").write.parquet(str(tmp_path / "items"))
    path = {n: str(tmp_path / n) for n in ("items", "orders", "item_state", "order_state", "daily", "progress")}
    jobs.start_product_units_by_day(spark, *path.values(), bucket_width=10).awaitTermination()
    assert max(_buckets(path["item_state"]), _buckets(path["order_state"])) <= MOST_RANGES
    assert sorted((r["product_id"], r["units"], r["items"]) for r in spark.read.parquet(path["daily"]).collect()) \
        == [(0, 3000.0, 1500), (1, 3000.0, 1500)]


def test_finding_ranges_reads_the_batch_twice_at_most(spark, tmp_path):
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    # Ids in far-apart clusters need several widenings.
    ids = spark.range(2000).selectExpr("id % 40 * 1000000000 + id AS id").repartition(2)
    width, touched = current_state._ranges(ids.mapInArrow(count, "id bigint"), "id", 10, [])
    assert width > 10 * 64 and len(touched) <= MOST_RANGES
    assert read.value <= 2 * 2000
