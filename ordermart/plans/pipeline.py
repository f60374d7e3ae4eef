"""The daily pipeline: raw CSV -> setup and bronze -> silver -> gold -> warehouse.

Each stage is a function that can run alone; :func:`full_refresh` runs them in
order on one session and raises at the first failure, so later stages never
run on a half-built layer.  Every table is written with the staged overwrite of
:mod:`ordermart.sources.tables`, so rerunning a stage replaces its tables
whole, and :func:`full_refresh` given a ``run_id`` records finished stages so a
restarted run can skip them.

Each stage returns a small DataFrame with one summary row per stored table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ordermart.operators import gold, silver
from ordermart.sources import files
from ordermart.sources.csv import read_csv, write_csv
from ordermart.sources.tables import (
    list_layer_tables,
    overwrite_table,
    read_table,
    table_path,
)
from ordermart.sources.warehouse import qualified_name, warehouse_overwrite

LOOKUP_TABLES = ["order_status_lookup", "order_item_status_lookup"]
BRONZE_TABLES = ["order", "order_item", "product", "payment", "payment_method", "customer",
                 "address"]
GOLD_TABLES = ["orderByDate", "orderTotalByDate", "ordersByProductPerWeek",
               "mostSoldProductLastMonth"]

_LOAD_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("column_count", T.IntegerType()),
])
_COUNT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("row_count", T.LongType()),
])
_LAYER_SCHEMA = T.StructType([
    T.StructField("layer", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("row_count", T.LongType()),
])
_PUBLISH_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("target_name", T.StringType()),
    T.StructField("row_count", T.LongType()),
])


def _raw_path(raw_dir: str, name: str) -> str:
    return files.join_path(raw_dir, f"{name}.csv")


def _copy_raw(spark: SparkSession, raw_dir: str, lake_root: str, layer: str, names: list[str],
              fmt: str) -> list[tuple[str, int, int]]:
    out = []
    for name in names:
        df = read_csv(spark, _raw_path(raw_dir, name))
        rows = overwrite_table(df, table_path(lake_root, layer, name), fmt, overwrite_schema=True)
        out.append((name, rows, len(df.columns)))
    return out


def load_lookups(spark: SparkSession, raw_dir: str, lake_root: str,
                 fmt: str = "parquet") -> DataFrame:
    """Copy the two status lookup CSV files unchanged into ``setup/``."""
    return spark.createDataFrame(
        _copy_raw(spark, raw_dir, lake_root, "setup", LOOKUP_TABLES, fmt), _LOAD_SCHEMA)


def load_bronze(spark: SparkSession, raw_dir: str, lake_root: str,
                fmt: str = "parquet") -> DataFrame:
    """Copy the seven raw entity CSV files unchanged into ``bronze/``.

    Tables are stored one after another; a missing raw file raises, naming it,
    and the tables stored before it remain.
    """
    return spark.createDataFrame(
        _copy_raw(spark, raw_dir, lake_root, "bronze", BRONZE_TABLES, fmt), _LOAD_SCHEMA)


def _lake(spark: SparkSession, lake_root: str, layer: str, name: str, fmt: str) -> DataFrame:
    return read_table(spark, table_path(lake_root, layer, name), fmt)


def _typed_ids(df: DataFrame) -> DataFrame:
    """Ids that raw files hold as text, as numbers."""
    return df.withColumns({c: df[c].try_cast("bigint") for c in ("order_item_id", "order_id", "product_id") if c in df.columns})


def build_silver(spark: SparkSession, lake_root: str, fmt: str = "parquet") -> DataFrame:
    """Build and store ``silver/order_item_silver`` from bronze and setup."""
    df = silver.order_item_silver(
        *(_typed_ids(_lake(spark, lake_root, "bronze", name, fmt)) for name in ("order_item", "order", "product")),
        _lake(spark, lake_root, "setup", "order_status_lookup", fmt),
        _lake(spark, lake_root, "setup", "order_item_status_lookup", fmt),
        sort=True,
    )
    rows = overwrite_table(df, table_path(lake_root, "silver", "order_item_silver"), fmt,
                           overwrite_schema=True)
    return spark.createDataFrame([("order_item_silver", rows)], _COUNT_SCHEMA)


def gold_marts(order: DataFrame, order_item_silver: DataFrame,
               as_of: dt.date | str | None = None) -> dict[str, DataFrame]:
    """The four gold marts from bronze orders and the silver table."""
    return {
        "orderByDate": gold.orders_by_date(order),
        "orderTotalByDate": gold.order_total_by_date(order),
        "ordersByProductPerWeek": gold.product_quantity_by_week(order_item_silver),
        "mostSoldProductLastMonth": gold.top_products_last_month(order_item_silver, as_of),
    }


def build_gold_layer(spark: SparkSession, lake_root: str, as_of: dt.date | str | None = None,
                     fmt: str = "parquet") -> DataFrame:
    """Build and store the four gold marts; daily counts and totals come from
    bronze orders, never from silver."""
    order = _lake(spark, lake_root, "bronze", "order", fmt)
    silver_df = _lake(spark, lake_root, "silver", "order_item_silver", fmt)
    out = []
    for name, df in gold_marts(order, silver_df, as_of).items():
        out.append((name, overwrite_table(df, table_path(lake_root, "gold", name), fmt,
                                          overwrite_schema=True)))
    return spark.createDataFrame(out, _COUNT_SCHEMA)


def publish_layer(spark: SparkSession, lake_root: str, layer: str, project: str,
                  fmt: str = "parquet", warehouse_format: str | None = None,
                  warehouse_options: dict | None = None, location_root: str | None = None,
                  tables: list[str] | None = None) -> DataFrame:
    """Copy every stored table of a layer to ``<project>.<layer>.<table>``.

    Table folders directly under ``<lake_root>/<layer>`` are published (or the
    given ``tables``); plain files and names starting with '_' or '.' are
    skipped, and an empty layer is an error.
    """
    names = tables if tables is not None else list_layer_tables(spark, lake_root, layer)
    if not names:
        raise ValueError(f"no tables to publish under {files.join_path(lake_root, layer)}")
    out = []
    for name in names:
        df = read_table(spark, table_path(lake_root, layer, name), fmt)
        target = qualified_name(project, layer, name)
        rows = warehouse_overwrite(df, target, warehouse_format, warehouse_options, location_root)
        out.append((name, target, rows))
    return spark.createDataFrame(out, _PUBLISH_SCHEMA)


def _marker(lake_root: str, run_id: str, stage: str) -> str:
    return files.join_path(lake_root, "_runs", run_id, f"{stage}.done")


def full_refresh(spark: SparkSession, raw_dir: str, lake_root: str, project: str,
                 as_of: dt.date | str | None = None, fmt: str = "parquet",
                 warehouse_format: str | None = None, warehouse_options: dict | None = None,
                 location_root: str | None = None, run_id: str | None = None,
                 stop_after: str | None = None) -> DataFrame:
    """Rebuild setup, bronze, silver and gold from raw CSV and publish gold.

    Stages run in order and the first failure raises, so later stages do not
    run.  With ``run_id``, each finished stage leaves a marker under
    ``<lake_root>/_runs/<run_id>/`` and a rerun with the same id skips it; a
    stage stopped midway is redone whole, because its tables are only swapped
    in after a complete write.  ``stop_after`` ends the run after the named
    stage.  Returns one row per stored lake table.
    """
    stages = [
        ("setup", lambda: load_lookups(spark, raw_dir, lake_root, fmt)),
        ("bronze", lambda: load_bronze(spark, raw_dir, lake_root, fmt)),
        ("silver", lambda: build_silver(spark, lake_root, fmt)),
        ("gold", lambda: build_gold_layer(spark, lake_root, as_of, fmt)),
        ("publish", lambda: publish_layer(spark, lake_root, "gold", project, fmt,
                                          warehouse_format, warehouse_options, location_root,
                                          tables=GOLD_TABLES)),
    ]
    for stage, run in stages:
        if run_id and files.exists(spark, _marker(lake_root, run_id, stage)):
            continue
        run().collect()
        if run_id:
            files.write_text(spark, _marker(lake_root, run_id, stage),
                             dt.datetime.now(dt.timezone.utc).isoformat())
        if stage == stop_after:
            break
    return lake_summary(spark, lake_root, fmt)


def lake_summary(spark: SparkSession, lake_root: str, fmt: str = "parquet") -> DataFrame:
    """layer, table_name and stored row count of every table the pipeline owns."""
    expected = ([("setup", t) for t in LOOKUP_TABLES] + [("bronze", t) for t in BRONZE_TABLES]
                + [("silver", "order_item_silver")] + [("gold", t) for t in GOLD_TABLES])
    out = []
    for layer, name in expected:
        path = table_path(lake_root, layer, name)
        if files.exists(spark, path):
            out.append((layer, name, read_table(spark, path, fmt).count()))
    return spark.createDataFrame(out, _LAYER_SCHEMA)


def export_layer_csv(spark: SparkSession, lake_root: str, layer: str, tables: list[str],
                     target: str, fmt: str = "parquet") -> DataFrame:
    """Write stored tables as headerless CSV folders under ``<target>/<table>``.

    Fails before writing anything if the target exists.  Returns the rows
    written per table, read back from the written files.
    """
    if files.exists(spark, target):
        raise FileExistsError(f"export target already exists: {target}")
    out = []
    for name in tables:
        df = read_table(spark, table_path(lake_root, layer, name), fmt)
        dest = files.join_path(target, name)
        write_csv(df, dest, header=False)
        written = (spark.read.option("header", False).option("multiLine", True)
                   .option("escape", '"').csv(dest).count())
        out.append((name, written))
    return spark.createDataFrame(out, _COUNT_SCHEMA)
