"""The daily run without a rebuild: each delivery of raw rows changes only what it must.

:func:`take_delivery` appends a delivery to bronze, works out which silver rows it
adds, adds those to stored totals, and replaces and publishes the four gold marts.
Silver and the marts then hold what a full refresh over all rows delivered so far
would build.  History is read only where new rows touch it: items whose order or
product got a new row.

Every run writes its rows to folders of its own, ``<table>/<run>``, and names them in
a marker under ``_deliveries`` as its last step before publishing.  Only runs with a
marker count.  So a delivery stopped midway leaves no trace in any table and is
simply taken again, and one that was already taken is only published again.

An item may arrive before its order or product.  Its silver row is then kept apart
as waiting, until the missing row arrives and a complete row replaces it.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.parsing import parse_number
from ordermart.operators import gold, silver
from ordermart.plans.pipeline import GOLD_TABLES, publish_layer
from ordermart.sources import files
from ordermart.sources.tables import overwrite_table, table_path
from ordermart.sources.warehouse import qualified_name, warehouse_scan

MARKERS = "_deliveries"
DELIVERED_TABLES = {"order": "order_id", "order_item": "order_id", "product": "product_id"}

# Stored rows are looked up by blocks of this many order ids.
ORDER_ID_BLOCK = 1_000_000

_SALES = ["product_id", "product_name", "order_week", "order_month"]


class _Lake:
    """The tables of all deliveries taken so far, and of the one being taken."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        # Marker names sort in the order in which deliveries were taken.
        names = [n for n, _ in files.list_children(spark, files.join_path(root, MARKERS)) if not n.startswith(".")]
        self.taken = {n.split("-", 1)[1]: files.read_text(spark, files.join_path(root, MARKERS, n)) for n in names}
        self.run = uuid.uuid4().hex

    def write(self, df: DataFrame, layer: str, table: str) -> DataFrame:
        path = files.join_path(self.root, layer, table, self.run)
        df.write.parquet(path)
        return self.spark.read.parquet(path)

    def read(self, layer: str, table: str, runs: list[str] | None = None) -> DataFrame | None:
        """A table's rows from all deliveries taken, or from the given runs."""
        runs = list(self.taken.values()) if runs is None else runs
        paths = [files.join_path(self.root, layer, table, r) for r in runs]
        return self.spark.read.parquet(*paths) if paths else None

    def finish(self, delivery: str) -> None:
        files.write_text(self.spark, files.join_path(self.root, MARKERS, f"{len(self.taken):08d}-{delivery}"), self.run)
        self.taken[delivery] = self.run


def _all(old: DataFrame | None, new: DataFrame) -> DataFrame:
    return new if old is None else old.unionByName(new)


def _near(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """``rows`` in the blocks of order ids that ``ids`` fall in.

    Stored rows are sorted by order id, so other blocks are skipped when reading.
    """
    block = F.floor(F.col("order_id") / ORDER_ID_BLOCK)
    found = sorted(r[0] for r in ids.where("order_id IS NOT NULL").select(block).distinct().collect())
    ranges: list[list[int]] = []
    for b in found:
        if ranges and ranges[-1][1] == b:
            ranges[-1][1] = b + 1
        else:
            ranges.append([b, b + 1])
    wanted = F.lit(False)
    for first, last in ranges:
        wanted |= (F.col("order_id") >= first * ORDER_ID_BLOCK) & (F.col("order_id") < last * ORDER_ID_BLOCK)
    return rows.where(wanted)


def _waiting(lake: _Lake) -> DataFrame | None:
    """Silver rows whose order or product has not arrived yet."""
    rows, arrived = lake.read("silver", "waiting"), lake.read("silver", "arrived")
    if rows is None:
        return None
    for key, missing in (("order_id", "order_missing"), ("product_id", "product_missing")):
        gone = arrived.where(F.col("key") == key).select(F.col("id").alias(key), F.lit(True).alias(missing)).distinct()
        rows = rows.join(gone, [key, missing], "left_anti")
    return rows


def delivered_silver(spark: SparkSession, lake_root: str) -> DataFrame:
    """The silver table over all deliveries taken so far."""
    lake = _Lake(spark, lake_root)
    return lake.read("silver", "order_item_silver").where("NOT order_missing AND NOT product_missing") \
        .unionByName(_waiting(lake)).select(*silver.SILVER_COLUMNS)


def _new_silver(lake: _Lake, new: Mapping[str, DataFrame], lookups: list[DataFrame]) -> DataFrame:
    """The silver rows that a delivery adds."""
    old = {name: lake.read("bronze", name) for name in DELIVERED_TABLES}
    every = {name: _all(old[name], new[name]) for name in DELIVERED_TABLES}

    def build(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
        return silver.order_item_silver(items, orders, products, *lookups, sort=False, with_missing=True)

    added = build(new["order_item"], _near(every["order"], new["order_item"]), every["product"])
    if old["order_item"] is None:
        return added
    order_ids, product_ids = (new[n].select(k).distinct() for n, k in (("order", "order_id"), ("product", "product_id")))
    reordered = _near(old["order_item"], new["order"]).join(order_ids, "order_id", "left_semi")
    added = added.unionByName(build(reordered, new["order"], every["product"]))
    if not new["product"].isEmpty():
        renamed = old["order_item"].join(product_ids, "product_id", "left_semi")
        rows = build(renamed, old["order"], new["product"])
        # Items whose first order row arrives now already got their rows above.
        first = order_ids.withColumn("order_missing", F.lit(True))
        added = added.unionByName(rows.join(first, ["order_id", "order_missing"], "left_anti").select(*rows.columns))
    return added


def _summed(rows: DataFrame, keys: list[str], sums: Mapping[str, Column]) -> DataFrame:
    return rows.groupBy(*keys).agg(*(F.sum(c).alias(name) for name, c in sums.items()))


def _sales(rows: DataFrame, sign: int) -> DataFrame:
    """Rows, readable quantities and units of kept silver rows, to add or to take away."""
    units = parse_number("quantity")
    return _summed(gold.live_silver(rows), _SALES, {
        "n_rows": F.lit(sign), "n_units": F.when(units.isNotNull(), sign).otherwise(0),
        "units": F.coalesce(units * sign, F.lit(0.0))})


def _days(orders: DataFrame) -> DataFrame:
    amount = parse_number("order_amount")
    return _summed(gold.kept_orders(orders).withColumn("order_date", gold.order_day()), ["order_date"], {
        "n_rows": F.lit(1), "n_amounts": F.when(amount.isNotNull(), 1).otherwise(0), "amount": F.coalesce(amount, F.lit(0.0))})


def _add_up(lake: _Lake, table: str, keys: list[str], changes: DataFrame) -> None:
    """Store the totals of the delivery before, with the changes added."""
    before = lake.read("totals", table, list(lake.taken.values())[-1:])
    rows = _all(before, changes)
    lake.write(_summed(rows, keys, {c: F.col(c) for c in rows.columns if c not in keys}).where("n_rows > 0"), "totals", table)


def _marts(lake: _Lake, as_of: dt.date | str | None) -> dict[str, DataFrame]:
    """The four gold marts from the newest totals, with the columns of the full refresh."""
    last = list(lake.taken.values())[-1:]
    days, sales = lake.read("totals", "days", last), lake.read("totals", "sales", last)
    units = F.when(F.sum("n_units") > 0, F.sum("units")).alias("total_quantity")
    newest = F.col("order_date").desc_nulls_last()
    return {
        "orderByDate": days.select("order_date", F.col("n_rows").alias("order_count")).orderBy(newest),
        "orderTotalByDate": days.select(
            "order_date", F.when(F.col("n_amounts") > 0, F.col("amount")).alias("order_total")).orderBy(newest),
        "ordersByProductPerWeek": sales.groupBy("product_id", "product_name", "order_week").agg(units)
        .orderBy(F.col("product_id").asc_nulls_first(), F.col("order_week").asc_nulls_first()),
        "mostSoldProductLastMonth": gold.best_sellers(
            sales.where(F.col("order_month") == gold.last_month(as_of)).groupBy("product_id", "product_name").agg(units)),
    }


def take_delivery(spark: SparkSession, lake_root: str, delivery: str, rows: Mapping[str, DataFrame],
                  lookups: list[DataFrame], project: str, as_of: dt.date | str | None = None,
                  location_root: str | None = None) -> DataFrame:
    """Take one delivery of raw rows into all layers and publish the marts.

    ``delivery`` names it, such as ``2025-01-15``; a name is taken once.  ``rows``
    holds its ``order``, ``order_item`` and ``product`` rows with bigint ids,
    repeats included; none may be left out, but each may be empty.  ``lookups``
    are the order and the item status lookup.  Deliveries must not run at the
    same time.  Returns one summary row per published table.
    """
    lake = _Lake(spark, lake_root)
    if delivery not in lake.taken:
        new = {name: lake.write(rows[name].repartitionByRange(key).sortWithinPartitions(key), "bronze", name)
               for name, key in DELIVERED_TABLES.items()}
        waiting = _waiting(lake)
        added = lake.write(_new_silver(lake, new, lookups), "silver", "order_item_silver")
        lake.write(added.where("order_missing OR product_missing"), "silver", "waiting")
        sales, arrived = _sales(added, 1), spark.createDataFrame([], "key string, id bigint")
        if waiting is not None:
            late = {key: waiting.where(missing).join(new[name].select(key).distinct(), key, "left_semi")
                    for name, key, missing in (("order", "order_id", "order_missing"),
                                               ("product", "product_id", "product_missing"))}
            for key, found in late.items():
                arrived = arrived.union(found.select(F.lit(key), key).distinct())
            # Rows without an order have no status and are in no total yet.
            sales = sales.unionByName(_sales(late["product_id"], -1))
        lake.write(arrived, "silver", "arrived")
        _add_up(lake, "sales", _SALES, sales)
        _add_up(lake, "days", ["order_date"], _days(new["order"]))
        lake.finish(delivery)
    for name, df in _marts(lake, as_of).items():
        overwrite_table(df, table_path(lake_root, "gold", name), overwrite_schema=True)
    return publish_layer(spark, lake_root, "gold", project, location_root=location_root, tables=GOLD_TABLES)


def published_marts(spark: SparkSession, project: str) -> DataFrame:
    """All rows of the four published marts: mart, its key columns, and its count, total or quantity."""
    keys = {"order_date": "string", "product_id": "bigint", "product_name": "string", "order_week": "int"}
    found = None
    for name in GOLD_TABLES:
        mart = warehouse_scan(spark, qualified_name(project, "gold", name))
        rows = mart.select(F.lit(name).alias("mart"),
                           *((F.col(k) if k in mart.columns else F.lit(None)).cast(t).alias(k) for k, t in keys.items()),
                           F.col(mart.columns[-1]).cast("double").alias("value"))
        found = _all(found, rows)
    return found
