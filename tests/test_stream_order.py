"""Streams give the same result whatever the order in which files arrive."""

from __future__ import annotations

import datetime as dt
import tempfile

from ordermart.sources.tables import read_table
from ordermart.streaming import jobs


def _order(order_id, day, updated, status="1", amount="10"):
    return (order_id, 7, status, day, amount, "USD", dt.datetime.fromisoformat(updated))


def _deliver(spark, rows, schema, path):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)


def test_late_files_and_future_dates_keep_every_day(spark):
    root = tempfile.mkdtemp(prefix="run-")
    deliveries = [
        [_order(1, "2024-05-20", "2024-05-20T10:00:00"), _order(2, "2034-01-01", "2024-05-20T10:00:00")],
        [_order(3, "2024-01-03", "2024-01-03T09:00:00"), _order(4, "2024-01-03", "2024-01-09T09:00:00")],
        [_order(5, "2024-05-20", "2024-05-21T10:00:00", amount="5")],
    ]
    for rows in deliveries:
        _deliver(spark, rows, jobs.ORDER_HEADER_SCHEMA, f"{root}/in")
        jobs.start_order_total_on_time(spark, f"{root}/in", f"{root}/out", f"{root}/progress").awaitTermination()
    got = {str(r.order_date): (r.order_count, r.order_total, r.is_final)
           for r in jobs.read_order_total_on_time(spark, f"{root}/out").collect()}
    assert got == {"2024-05-20": (2, 15.0, False), "2024-01-03": (1, 10.0, True), "2034-01-01": (1, 10.0, False)}


def test_a_later_order_change_corrects_product_days(spark):
    root = tempfile.mkdtemp(prefix="run-")
    item = (1, 1, 5, "3", "1", dt.datetime(2024, 1, 2))
    _deliver(spark, [item], jobs.ORDER_ITEM_SCHEMA, f"{root}/items")
    seen = []
    for order in (_order(1, "2024-01-01", "2024-01-01T00:00:00"), _order(1, "2024-01-04", "2024-01-05T00:00:00")):
        _deliver(spark, [order], jobs.ORDER_HEADER_SCHEMA, f"{root}/orders")
        jobs.start_product_units_by_day(spark, f"{root}/items", f"{root}/orders", f"{root}/item_state",
                                        f"{root}/order_state", f"{root}/daily", f"{root}/progress").awaitTermination()
        seen.append([(r.product_id, str(r.order_day), r.units) for r in read_table(spark, f"{root}/daily").collect()])
    assert seen == [[(5, "2024-01-01", 3.0)], [(5, "2024-01-04", 3.0)]]


def test_join_keeps_pairs_twelve_days_out_of_order(spark):
    root = tempfile.mkdtemp(prefix="run-")
    for day in (20, 8):
        at = f"2024-01-{day:02d}T00:00:00"
        _deliver(spark, [(day, day, 5, "3", "1", dt.datetime.fromisoformat(at))], jobs.ORDER_ITEM_SCHEMA, f"{root}/items")
        _deliver(spark, [_order(day, "2024-01-01", at)], jobs.ORDER_HEADER_SCHEMA, f"{root}/orders")
        jobs.start_item_order_join(spark, f"{root}/items", f"{root}/orders", f"{root}/out",
                                   f"{root}/progress").awaitTermination()
    assert sorted(r.order_id for r in spark.read.parquet(f"{root}/out").collect()) == [8, 20]
