"""Current state of versioned source rows.

The source writes a new row whenever an order, item, product or customer
changes, and sometimes sends exact copies.  The current state of a key is its
row with the greatest ``updated_at``; rows equal in key and ``updated_at`` are
copies, so the choice is unique.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions.parsing import latest_sql
from ordermart.operators.common import latest_rows
from ordermart.sources import files
from ordermart.sources.tables import overwrite_table, read_table, recover_table, swap_token

# A current-state table keeps its rows in at most this many ranges of keys.
MOST_RANGES = 32
MOST_LISTED = 10_000
# Each bucket is merged by up to this many tasks.
TASKS_PER_BUCKET = 4


def latest_order_state(order_header: DataFrame) -> DataFrame:
    """One row per order_id: its latest row, columns unchanged."""
    return latest_rows(order_header, "order_id")


def latest_order_item_state(order_item: DataFrame) -> DataFrame:
    """One row per order_item_id: its latest row; orphan items are kept."""
    return latest_rows(order_item, "order_item_id")


def latest_product_state(product: DataFrame) -> DataFrame:
    return latest_rows(product, "product_id")


def latest_customer_state(customer_account: DataFrame) -> DataFrame:
    return latest_rows(customer_account, "customer_id")


def merge_latest(target: DataFrame, batch: DataFrame, key: str,
                 order_col: str = "updated_at") -> DataFrame:
    """Upsert ``batch`` into a current-state ``target``.

    A batch row replaces the target row of its key only if it is newer, and is
    inserted if the key is new; other target rows are unchanged.  Merging the
    same batch twice gives the same table, so a rerun after a stop is safe.
    """
    return latest_rows(target.unionByName(batch.select(*target.columns)), key, order_col)


def merge_into_stored(batch: DataFrame, path: str, key: str, fmt: str = "parquet",
                      buckets: int = 64, mode: str = "latest",
                      bucket_width: int | None = None) -> int:
    """Merge a batch into the stored current-state table at ``path``.

    ``mode='latest'`` keeps, per key, the row with the greatest updated_at of
    the stored row and the batch rows; ``mode='replace'`` replaces the stored
    rows of every key in the batch by the batch's rows.

    The table is partitioned by ``_bucket = pmod(xxhash64(key), buckets)``, or,
    with ``bucket_width``, by ranges of the key (``key div _width``),
    which suits ids that grow over time: most changes then touch only the
    newest buckets.  Ranges start ``bucket_width`` wide.  When the table would
    fill more than ``MOST_RANGES`` of them, it is rewritten with wider ones, so
    a merge handles a bounded number of folders however large the table gets.
    A batch rewrites only the buckets its keys fall in;
    Parquet partition pruning reads just those.  Each touched bucket is written to a staging folder and
    swapped in after the write succeeded, so a stop leaves every bucket whole,
    and replaying the batch gives the same table.  Returns the rows written.
    """
    spark = batch.sparkSession
    if fmt == "parquet":
        recover_table(spark, path)
    _recover_buckets(spark, path)
    exists = files.exists(spark, path)
    before, held = _stored_buckets(spark, path) if exists else (None, [])
    if bucket_width:
        width, touched = _ranges(batch, key, before or bucket_width, held)
        bucket = _range(key, width)
    else:
        bucket = F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("long")
        width, touched = 0, _distinct(batch, bucket)

    def placed(df: DataFrame) -> DataFrame:
        return df.withColumn("_width", F.lit(width).cast("long")).withColumn("_bucket", bucket)

    def merged_with(target: DataFrame | None) -> DataFrame:
        """One shuffle deals each bucket to a few tasks, both for the merge and for its files."""
        rows = placed(batch).withColumn("_new", F.lit(True))
        if target is not None:
            rows = target.withColumn("_new", F.lit(False)).unionByName(rows.select(*target.columns, "_new"))
        rows = rows.withColumn("_task", F.pmod(F.xxhash64(F.col(key)), F.lit(TASKS_PER_BUCKET))) \
            .repartition("_bucket", "_task")
        if mode == "latest":
            return latest_rows(rows, ["_bucket", "_task", key]).drop("_new", "_task")
        replaced = F.max("_new").over(Window.partitionBy("_bucket", "_task", key))
        return rows.withColumn("_replaced", replaced).where("_new = _replaced").drop("_new", "_task", "_replaced")

    if not exists or width != before:
        target = placed(read_current_state(spark, path, fmt)) if exists else None
        return overwrite_table(merged_with(target), path, fmt, overwrite_schema=exists,
                               partition_by=["_width", "_bucket"])
    if not touched:
        return 0
    merged = merged_with(read_table(spark, path, fmt).where(F.col("_bucket").isin(touched)))
    parent, name = path.rstrip("/").rsplit("/", 1)
    token = swap_token()
    staging = files.join_path(parent, f".{name}.staging-{token}")
    merged.write.format(fmt).partitionBy("_width", "_bucket").mode("errorifexists").save(staging)
    for b in touched:
        part = _bucket_folder(width, b)
        new = files.join_path(staging, part)
        if not files.exists(spark, new):
            continue
        dest = files.join_path(path, part)
        old = files.join_path(parent, f".{name}.previous-{token}.{width}.{b}")
        if files.exists(spark, dest):
            files.rename(spark, dest, old)
        files.rename(spark, new, dest)
        files.delete(spark, old)
    files.delete(spark, staging)
    return merged.sparkSession.read.format(fmt).load(path).where(
        F.col("_bucket").isin(touched)).count()


def _bucket_folder(width: int, bucket: int) -> str:
    return f"_width={width}/_bucket={bucket}"


def _range(key: str, width: int) -> Column:
    """The number of the range a key falls in; rows without a key are in range 0."""
    return F.coalesce(F.floor(F.col(key) / F.lit(width)), F.lit(0)).cast("long")


def _distinct(batch: DataFrame, bucket: Column) -> list[int]:
    """The buckets of a batch: one number for each reaches the driver."""
    return sorted(r[0] for r in batch.select(bucket).distinct().collect())


def _ranges(batch: DataFrame, key: str, width: int, held: list[int]) -> tuple[int, list[int]]:
    """A width with which batch and table fill few ranges, and the ranges of the batch.

    Once there are at most ``MOST_LISTED`` ranges, they are widened without
    reading the batch again.
    """
    def factor(number: int) -> int:
        return 1 << (-(-number // MOST_RANGES) - 1).bit_length()

    while (number := batch.select(_range(key, width)).distinct().count()) > MOST_LISTED:
        held = [b // factor(number) for b in held]
        width *= factor(number)
    touched = _distinct(batch, _range(key, width))
    while (number := max(len(touched), len({*held, *touched}))) > MOST_RANGES:
        by = factor(number)
        width, held, touched = width * by, [b // by for b in held], sorted({b // by for b in touched})
    return width, touched


def _stored_buckets(spark, path: str) -> tuple[int | None, list[int]]:
    """The width of a stored table's ranges (0 for hashed buckets) and its bucket numbers."""
    def numbers(folder: str, column: str) -> list[int]:
        return [int(n.split("=", 1)[1]) for n, is_dir in files.list_children(spark, folder)
                if is_dir and n.startswith(f"{column}=")]

    for width in numbers(path, "_width"):
        return width, numbers(files.join_path(path, f"_width={width}"), "_bucket")
    return None, []


def _recover_buckets(spark, path: str) -> None:
    """Move back any bucket that a stopped merge had moved aside but not replaced."""
    parent, name = path.rstrip("/").rsplit("/", 1)
    prefix = f".{name}.previous-"
    # Newest first: older copies of a bucket come from earlier stops.
    for entry, is_dir in sorted(files.list_children(spark, parent), reverse=True):
        if is_dir and entry.startswith(prefix) and entry.removeprefix(prefix).count(".") == 2:
            _, width, bucket = entry.removeprefix(prefix).split(".")
            # Buckets from before the ranges were widened are in the table already.
            if not files.exists(spark, files.join_path(path, f"_width={width}")):
                continue
            dest = files.join_path(path, _bucket_folder(int(width), int(bucket)))
            if not files.exists(spark, dest):
                files.rename(spark, files.join_path(parent, entry), dest)


def read_current_state(spark, path: str, fmt: str = "parquet") -> DataFrame:
    """A stored current-state table without its bucket column."""
    return read_table(spark, path, fmt).drop("_width", "_bucket")


def customer_scd2_history(customer_account: DataFrame) -> DataFrame:
    """A customer dimension with one row per version and its validity period.

    valid_to is the next version's updated_at, NULL for the current version, so
    periods of one customer chain without gaps or overlaps.  The window only
    orders the few versions of each customer.
    """
    versions = customer_account.dropDuplicates(["customer_id", "updated_at"])
    w = Window.partitionBy("customer_id").orderBy("updated_at")
    nxt = F.lead("updated_at").over(w)
    return versions.select(
        "customer_id", "first_name", "last_name", "email", "phone", "created_at",
        F.col("updated_at").alias("valid_from"),
        nxt.alias("valid_to"),
        nxt.isNull().alias("is_current"),
    )


def dedupe_exact(df: DataFrame) -> DataFrame:
    """Keep one copy of each distinct row; NULL equals NULL, text compared exactly."""
    return df.dropDuplicates()


def dedupe_report(tables: dict[str, DataFrame]) -> DataFrame:
    """rows_in, rows_out and removed per table, in one job over all tables."""
    parts = []
    for name, df in tables.items():
        parts.append(df.groupBy().agg(
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).alias("rows_in"),
            F.count_distinct(F.struct(*df.columns)).alias("rows_out"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("removed", F.col("rows_in") - F.col("rows_out"))


# Reference SQL for DuckDB, used by the tests.

LATEST_ORDER_STATE_SQL = latest_sql("order_header", "order_id")
LATEST_ORDER_ITEM_STATE_SQL = latest_sql("order_item", "order_item_id")

CUSTOMER_SCD2_HISTORY_SQL = """
WITH v AS (SELECT * FROM customer_account QUALIFY row_number() OVER
           (PARTITION BY customer_id, updated_at ORDER BY updated_at) = 1)
SELECT customer_id, first_name, last_name, email, phone, created_at, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY customer_id ORDER BY updated_at) AS valid_to,
       lead(updated_at) OVER (PARTITION BY customer_id ORDER BY updated_at) IS NULL AS is_current
FROM v
"""

DEDUPE_EXACT_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS rows_in, "
    f"CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS BIGINT) AS rows_out, "
    f"CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS BIGINT) AS removed "
    f"FROM {t}"
    for t in ("order_header", "order_item", "product", "customer_account")
)
