"""Erasing the personal data of inactive customers from stored tables.

Ids and times of accounts stay, so orders and sales figures do not change and a
repeated run finds the same customers.  Each table is replaced as a whole; a run
stopped midway is run again.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.operators.customers import PERSON_FIELDS
from ordermart.operators.graph import stored
from ordermart.sources import files
from ordermart.sources.tables import overwrite_table, read_table, recover_table, table_path


def inactive_customers(customer_account: DataFrame, order_header: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """customer_id of accounts of which no row, and no row of any order, was written since ``cutoff``."""
    seen = customer_account.select("customer_id", "updated_at", F.lit(True).alias("account")).union(
        order_header.where("customer_id IS NOT NULL").select("customer_id", "updated_at", F.lit(False)))
    return seen.groupBy("customer_id").agg(F.max("updated_at").alias("last"), F.max("account").alias("account")) \
        .where(F.col("account") & (F.col("last") < F.lit(cutoff))).select("customer_id")


def _old_copies(spark: SparkSession, path: str) -> list[str]:
    """Whole old versions of a table that stopped replacements left beside it."""
    parent, name = path.rstrip("/").rsplit("/", 1)
    return [files.join_path(parent, n) for n, is_dir in files.list_children(spark, parent)
            if is_dir and re.match(rf"\.+{re.escape(name)}\.previous-", n)]


def _rewrite(spark: SparkSession, path: str, change: Callable[[DataFrame], DataFrame]) -> None:
    for copy in [path, *_old_copies(spark, path)]:
        overwrite_table(change(read_table(spark, copy)), copy)


def erase_inactive_customers(spark: SparkSession, lake_root: str, cutoff: dt.datetime, layer: str = "bronze",
                             accounts: str = "customer", orders: str = "order",
                             details: tuple[str, ...] = ("address", "payment_method")) -> DataFrame:
    """Blank the names, emails and phones of inactive customers, and drop their rows in ``details``.

    All versions of an account are blanked.  Old copies of a table that a
    stopped run left behind are treated like the table, so no copy keeps what
    was erased.  Returns the stored accounts with ``erased``.
    """
    path = table_path(lake_root, layer, accounts)
    recover_table(spark, path)
    gone = stored(inactive_customers(read_table(spark, path), read_table(spark, table_path(lake_root, layer, orders)), cutoff))

    def marked(df: DataFrame) -> DataFrame:
        return df.join(gone.withColumn("erased", F.lit(True)), "customer_id", "left") \
            .select(*df.columns, F.coalesce("erased", F.lit(False)).alias("erased"))

    for name in details:
        recover_table(spark, table_path(lake_root, layer, name))
        _rewrite(spark, table_path(lake_root, layer, name),
                 lambda df: df.join(gone, "customer_id", "left_anti").select(*df.columns))
    _rewrite(spark, path, lambda df: marked(df).select(
        *(F.when(~F.col("erased"), F.col(c)).alias(c) if c in PERSON_FIELDS else c for c in df.columns)))
    return marked(read_table(spark, path))
