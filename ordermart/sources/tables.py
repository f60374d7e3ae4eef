"""Stored lake tables: ``<root>/<layer>/<table>/``.

Tables are replaced whole on each run.  Without a transactional format, a
plain Parquet overwrite deletes the old files before the new ones exist, so a
failed job would leave no table at all.  :func:`overwrite_table` therefore
writes the new contents to a hidden sibling folder first and swaps folders only
after the write succeeded; :func:`recover_table` undoes a swap that stopped
halfway.  With ``fmt='delta'`` the format's own atomic overwrite is used instead.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from ordermart.sources import files

LAYERS = ("setup", "bronze", "silver", "gold")


def read_source_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one table of a folder holding ``<name>.parquet`` files or folders."""
    return spark.read.parquet(files.join_path(source_dir, f"{name}.parquet"))


def table_path(root: str, layer: str, table: str) -> str:
    return files.join_path(root, layer, table)


def _siblings(spark: SparkSession, path: str, tag: str) -> list[str]:
    parent, name = path.rstrip("/").rsplit("/", 1)
    prefix = f".{name}.{tag}-"
    return sorted(files.join_path(parent, n) for n, is_dir in files.list_children(spark, parent)
                  if is_dir and n.startswith(prefix))


def swap_token() -> str:
    """A name part that sorts by time, so the newest of several old copies is known."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"


def recover_table(spark: SparkSession, path: str) -> None:
    """Undo an interrupted swap so that ``path`` holds a whole table.

    If a run stopped after moving the old table aside but before moving the new
    one in, the newest old copy is moved back.  Only writers call this; copies
    that earlier stops left behind are older and are never chosen.  A half-written staging folder never
    becomes visible under the table's name; it is left for the operator to
    inspect rather than deleted by a later run.
    """
    if files.exists(spark, path):
        return
    previous = _siblings(spark, path, "previous")
    if previous:
        files.rename(spark, previous[-1], path)


def read_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read the current contents of a stored table."""
    if fmt == "parquet" and not files.exists(spark, path):
        # A swap is under way or was stopped: its old copy is still whole.
        path = next(reversed(_siblings(spark, path, "previous")), path)
    if not files.exists(spark, path):
        raise FileNotFoundError(f"table not found: {path}")
    return spark.read.format(fmt).load(path)


def _schema_fields(schema):
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def overwrite_table(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    overwrite_schema: bool = False,
    partition_by: list[str] | None = None,
) -> int:
    """Create a stored table or replace all its rows; returns the rows stored.

    A changed schema is refused unless ``overwrite_schema`` is set.  If the
    write fails, the previous table stays readable.
    """
    spark = df.sparkSession
    if fmt == "parquet":
        recover_table(spark, path)
    if files.exists(spark, path) and not overwrite_schema:
        old = spark.read.format(fmt).load(path).schema
        if _schema_fields(old) != _schema_fields(df.schema):
            raise ValueError(
                f"schema of {path} would change from {old.simpleString()} to "
                f"{df.schema.simpleString()}; pass overwrite_schema=True to allow it"
            )

    def writer_of(d: DataFrame):
        return d.write.format(fmt).partitionBy(*(partition_by or []))

    if fmt != "parquet":
        w = writer_of(df).mode("overwrite")
        if overwrite_schema:
            w = w.option("overwriteSchema", "true")
        w.save(path)
        return spark.read.format(fmt).load(path).count()

    parent, name = path.rstrip("/").rsplit("/", 1)
    token = swap_token()
    staging = files.join_path(parent, f".{name}.staging-{token}")
    previous = files.join_path(parent, f".{name}.previous-{token}")
    try:
        writer_of(df).mode("errorifexists").save(staging)
    except Exception:
        files.delete(spark, staging)
        raise
    if files.exists(spark, path):
        files.rename(spark, path, previous)
    files.rename(spark, staging, path)
    files.delete(spark, previous)
    return spark.read.format(fmt).load(path).count()


def list_layer_tables(spark: SparkSession, root: str, layer: str) -> list[str]:
    """Table folders directly under ``<root>/<layer>``; plain files and names
    starting with '_' or '.' are skipped."""
    return [n for n, is_dir in files.list_children(spark, files.join_path(root, layer))
            if is_dir and not n.startswith(("_", "."))]


def expose_layers(spark: SparkSession, root: str, layers=LAYERS, fmt: str = "parquet") -> list[str]:
    """Register every stored table of the given layers as a temporary view
    named after the table; returns the view names."""
    names = []
    for layer in layers:
        for table in list_layer_tables(spark, root, layer):
            read_table(spark, table_path(root, layer, table), fmt).createOrReplaceTempView(table)
            names.append(table)
    return names


def sql_over_layers(spark: SparkSession, root: str, query: str, layers=LAYERS,
                    fmt: str = "parquet") -> DataFrame:
    """Run caller-supplied SQL over the stored tables, visible under their names."""
    expose_layers(spark, root, layers, fmt)
    return spark.sql(query)
