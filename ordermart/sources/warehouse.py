"""Warehouse tables addressed as ``<project>.<dataset>.<table>``.

By default the warehouse is the Spark session's own catalog: the name maps to
database ``<project>_<dataset>`` and table ``<table>``, optionally with the
databases placed under ``location_root``.  Passing ``fmt`` (for example a
warehouse connector's format name) with its ``options`` writes through that
connector instead, with the qualified name as its ``table`` option.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermart.sources import files


def qualified_name(project: str, dataset: str, table: str) -> str:
    return f"{project}.{dataset}.{table}"


def catalog_identifier(name: str) -> tuple[str, str]:
    """(database, table) of the session catalog for a qualified name."""
    parts = name.split(".")
    if len(parts) != 3 or not all(parts):
        raise ValueError(f"expected <project>.<dataset>.<table>, got {name!r}")
    project, dataset, table = parts
    return f"{project}_{dataset}", table


def warehouse_overwrite(df: DataFrame, name: str, fmt: str | None = None,
                        options: dict | None = None, location_root: str | None = None) -> int:
    """Replace a warehouse table's contents with ``df``; returns the rows written."""
    spark = df.sparkSession
    if fmt:
        df.write.format(fmt).mode("overwrite").options(table=name, **(options or {})).save()
        return warehouse_scan(spark, name, fmt, options).count()
    database, table = catalog_identifier(name)
    location = f" LOCATION '{files.join_path(location_root, database)}'" if location_root else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{location}")
    df.write.mode("overwrite").saveAsTable(f"`{database}`.`{table}`")
    return spark.table(f"`{database}`.`{table}`").count()


def warehouse_scan(spark: SparkSession, name: str, fmt: str | None = None,
                   options: dict | None = None) -> DataFrame:
    """Read a warehouse table by qualified name; a missing table is an error."""
    if fmt:
        return spark.read.format(fmt).options(table=name, **(options or {})).load()
    database, table = catalog_identifier(name)
    return spark.table(f"`{database}`.`{table}`")
