"""Structured Streaming jobs over order and item files arriving in a folder.

Sources read Parquet files with a fixed schema (no inference).  Every job keeps
its progress in a checkpoint folder, so it can be stopped at any moment and
restarted: append jobs write through Spark's file sink, which records each
batch's files and never commits a batch twice; upsert jobs use
``foreachBatch`` with idempotent merges, so a batch replayed after a restart
changes nothing.

``start_*`` functions return the running query; pass ``trigger`` to choose
how it runs (``{"availableNow": True}`` processes what has arrived and stops).
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordermart.functions.parsing import (
    order_instant,
    parse_number,
    utc_date,
    utc_day_text,
    utc_hour_start,
)
from ordermart.operators.common import not_canceled_code, sales_of_current
from ordermart.operators.current_state import merge_into_stored, read_current_state
from ordermart.sources import files
from ordermart.sources.tables import overwrite_table, read_table

ORDER_HEADER_SCHEMA = (
    "order_id BIGINT, customer_id BIGINT, status STRING, order_date STRING, "
    "order_amount STRING, currency STRING, updated_at TIMESTAMP"
)
ORDER_ITEM_SCHEMA = (
    "order_item_id BIGINT, order_id BIGINT, product_id BIGINT, quantity STRING, "
    "status STRING, updated_at TIMESTAMP"
)

AVAILABLE_NOW = {"availableNow": True}


def read_stream(spark: SparkSession, path: str, schema: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _start(writer, trigger: dict | None):
    return writer.trigger(**(trigger or AVAILABLE_NOW)).start()


def upsert_by_key(batch: DataFrame, path: str, keys: list[str]) -> None:
    """Replace the stored rows of the batch's keys with the batch's rows.

    Used for aggregates in update mode, where each batch row carries the new
    total of its key, so replaying a batch writes the same values again.
    """
    spark = batch.sparkSession
    batch = batch.persist()  # both the keys and the rows are read
    if files.exists(spark, path):
        stored = read_table(spark, path)
        same = reduce(and_, [stored[k].eqNullSafe(batch[k]) for k in keys])
        overwrite_table(stored.join(batch.select(*keys), same, "left_anti").unionByName(batch), path)
    else:
        overwrite_table(batch, path)
    batch.unpersist()


# Append jobs --------------------------------------------------------------

def start_ingest_order_items(spark: SparkSession, incoming: str, bronze_path: str,
                             checkpoint: str, trigger: dict | None = None,
                             max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append every arriving item row to the bronze item table exactly once."""
    stream = read_stream(spark, incoming, ORDER_ITEM_SCHEMA, max_files_per_trigger)
    return _start(stream.writeStream.format("parquet").option("checkpointLocation", checkpoint)
                  .option("path", bronze_path).outputMode("append"), trigger)


def start_dedupe_order_items(spark: SparkSession, incoming: str, out_path: str, checkpoint: str,
                             trigger: dict | None = None,
                             max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the first row of each item version (order_item_id, updated_at).

    The set of versions seen lives in the query's state store, so a replayed
    copy is dropped however late it arrives; a RocksDB state store keeps that
    state on disk at scale.
    """
    stream = read_stream(spark, incoming, ORDER_ITEM_SCHEMA, max_files_per_trigger)
    deduped = stream.dropDuplicates(["order_item_id", "updated_at"])
    return _start(deduped.writeStream.format("parquet").option("checkpointLocation", checkpoint)
                  .option("path", out_path).outputMode("append"), trigger)


def start_item_order_join(spark: SparkSession, items_in: str, orders_in: str, out_path: str,
                          checkpoint: str, within_days: int = 60, lateness: str = "60 days",
                          trigger: dict | None = None,
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Join item and order change rows on order_id within ``within_days`` of
    each other's updated_at.

    Both sides carry a watermark on updated_at, and the time bound in the join
    condition lets Spark drop state older than the allowance.  Rows may arrive
    up to ``lateness`` out of updated_at order; the query's progress counts those
    beyond it as ``numRowsDroppedByWatermark``.
    """
    items = (read_stream(spark, items_in, ORDER_ITEM_SCHEMA, max_files_per_trigger)
             .withColumnRenamed("updated_at", "item_updated_at")
             .withWatermark("item_updated_at", lateness).alias("i"))
    orders = (read_stream(spark, orders_in, ORDER_HEADER_SCHEMA, max_files_per_trigger)
              .select(F.col("order_id").alias("o_order_id"),
                      F.col("status").alias("order_status_text"), "order_date",
                      F.col("updated_at").alias("order_updated_at"))
              .withWatermark("order_updated_at", lateness))
    bound = F.expr(f"INTERVAL {within_days} DAYS")
    joined = items.join(
        orders,
        (F.col("order_id") == F.col("o_order_id"))
        & (F.col("order_updated_at") >= F.col("item_updated_at") - bound)
        & (F.col("order_updated_at") <= F.col("item_updated_at") + bound),
        "inner",
    ).select("order_item_id", "order_id", "product_id", "quantity", "item_updated_at",
             "order_status_text", "order_date", "order_updated_at")
    return _start(joined.writeStream.format("parquet").option("checkpointLocation", checkpoint)
                  .option("path", out_path).outputMode("append"), trigger)


# Aggregates kept up to date -------------------------------------------------

def start_orders_by_date(spark: SparkSession, incoming: str, out_path: str, checkpoint: str,
                         trigger: dict | None = None,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Daily counts of kept order rows, updated after each batch.

    The state holds one count per day, so it stays small; late rows still
    count in their day, however late.
    """
    stream = read_stream(spark, incoming, ORDER_HEADER_SCHEMA, max_files_per_trigger)
    counts = (stream.where(not_canceled_code("status"))
              .groupBy(utc_day_text(order_instant("order_date")).alias("order_date"))
              .agg(F.count(F.lit(1)).alias("order_count")))
    return _start(counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
                  .foreachBatch(lambda b, _id: upsert_by_key(b, out_path, ["order_date"])),
                  trigger)


def start_order_total_on_time(spark: SparkSession, incoming: str, out_path: str,
                              checkpoint: str, allowance_hours: int = 72,
                              trigger: dict | None = None,
                              max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Daily revenue from rows that arrive within ``allowance_hours`` of the
    order instant; read it with :func:`read_order_total_on_time`.

    The state is one small row per day and is kept, so the order in which rows
    are delivered does not matter: a late delivery corrects its day.
    """
    stream = read_stream(spark, incoming, ORDER_HEADER_SCHEMA, max_files_per_trigger)
    ts = order_instant("order_date")
    on_time = F.coalesce(not_canceled_code("status") & (
        F.col("updated_at") <= ts + F.expr(f"INTERVAL {allowance_hours} HOURS")), F.lit(False))
    daily = (stream.groupBy(utc_date(ts).alias("order_date"))
             .agg(F.count(F.when(on_time, 1)).alias("order_count"),
                  F.sum(F.when(on_time, parse_number("order_amount"))).alias("order_total"),
                  F.max("updated_at").alias("seen_until")))
    return _start(daily.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
                  .foreachBatch(lambda b, _id: upsert_by_key(b, out_path, ["order_date"])),
                  trigger)


def read_order_total_on_time(spark: SparkSession, path: str, allowance_hours: int = 72) -> DataFrame:
    """order_date, order_count, order_total and is_final of each day with rows on time.

    A day is final once some row's updated_at has passed its end by the allowance.
    """
    days = read_table(spark, path)
    seen = days.agg(F.max("seen_until").alias("_seen"))
    end = F.date_add("order_date", 1).cast("timestamp") + F.expr(f"INTERVAL {allowance_hours} HOURS")
    return days.crossJoin(F.broadcast(seen)).where("order_count > 0").select(
        "order_date", "order_count", "order_total", (F.col("_seen") > end).alias("is_final"))


def start_hourly_revenue(spark: SparkSession, incoming: str, out_path: str, checkpoint: str,
                         trigger: dict | None = None,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Order counts and revenue per UTC hour and currency, late rows included."""
    stream = read_stream(spark, incoming, ORDER_HEADER_SCHEMA, max_files_per_trigger)
    ts = order_instant("order_date")
    hourly = (stream.where(not_canceled_code("status") & ts.isNotNull())
              .groupBy(utc_hour_start(ts).alias("window_start"),
                       F.upper(F.trim("currency")).alias("currency"))
              .agg(F.count(F.lit(1)).alias("order_count"),
                   F.sum(parse_number("order_amount")).alias("revenue")))
    return _start(hourly.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
                  .foreachBatch(lambda b, _id: upsert_by_key(b, out_path,
                                                             ["window_start", "currency"])),
                  trigger)


# Current state --------------------------------------------------------------

def start_latest_order_state(spark: SparkSession, incoming: str, state_path: str,
                             checkpoint: str, bucket_width: int = 1_000_000,
                             trigger: dict | None = None,
                             max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Upsert each batch into the current-state order table, bucketed by
    order_id ranges so changes to recent orders rewrite only recent buckets."""
    stream = read_stream(spark, incoming, ORDER_HEADER_SCHEMA, max_files_per_trigger)
    return _start(stream.writeStream.option("checkpointLocation", checkpoint)
                  .foreachBatch(lambda b, _id: merge_into_stored(b, state_path, "order_id",
                                                                 bucket_width=bucket_width)),
                  trigger)


def product_units_by_day(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Units and item count per product and UTC order day of the current state of
    items and orders, canceled orders left out."""
    sales = sales_of_current(items, orders)
    return sales.groupBy("product_id", utc_date("order_ts").alias("order_day")).agg(
        F.sum("units").alias("units"), F.count(F.lit(1)).alias("items"))


def start_product_units_by_day(spark: SparkSession, incoming_items: str, incoming_orders: str,
                               item_state_path: str, order_state_path: str, out_path: str,
                               checkpoint: str, bucket_width: int = 4_000_000,
                               trigger: dict | None = None,
                               max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Units per product and order day from the item and order streams.

    Each batch is merged into the bucketed current state of items and orders; the
    daily table is then rebuilt from both, so a change of either corrects the
    days it moved from and to.
    """
    items = read_stream(spark, incoming_items, ORDER_ITEM_SCHEMA, max_files_per_trigger)
    orders = read_stream(spark, incoming_orders, ORDER_HEADER_SCHEMA, max_files_per_trigger)
    item_columns, order_columns = items.columns, orders.columns

    def on_batch(batch: DataFrame, _id: int) -> None:
        batch = batch.persist()
        for source, columns, key, path in (("item", item_columns, "order_item_id", item_state_path),
                                           ("order", order_columns, "order_id", order_state_path)):
            rows = batch.where(F.col("source") == source).select(*columns)
            if not rows.isEmpty():
                merge_into_stored(rows, path, key, bucket_width=bucket_width)
        batch.unpersist()
        if files.exists(spark, item_state_path) and files.exists(spark, order_state_path):
            overwrite_table(product_units_by_day(read_current_state(spark, item_state_path),
                                                 read_current_state(spark, order_state_path)), out_path)

    changes = items.withColumn("source", F.lit("item")).unionByName(
        orders.withColumn("source", F.lit("order")), allowMissingColumns=True)
    return _start(changes.writeStream.option("checkpointLocation", checkpoint)
                  .foreachBatch(on_batch), trigger)
