"""Reusable relational steps shared by the marts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions.parsing import order_instant, parse_number, status_code

CANCELED_CODE = 2
CANCELED_LABEL = "Canceled"


def frequent_keys(df: DataFrame, key: str, share: float = 0.01) -> list:
    """Non-NULL keys holding at least ``share`` of the rows.

    One grouped count with map-side combine; at most 1 / share keys can pass
    the threshold, so the list that reaches the driver is bounded whatever the
    data size.
    """
    n = df.count()
    if n == 0:
        return []
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return [r[0] for r in counts.where(F.col("_n") >= F.lit(share * n)).select(key).collect()]


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark's size estimate in bytes lets it broadcast ``df`` by itself."""
    limit = df.sparkSession._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())) <= limit


def left_join_dimension(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str,
                        salt_from: str | None, hot_share: float = 0.01, hot: list | None = None) -> DataFrame:
    """Left-join a dimension that may be small or large, with skew handled.

    A dimension that Spark broadcasts is joined as it is, since no key can be
    skewed then.  A larger one is joined by shuffle, with the keys holding at
    least ``hot_share`` of the fact rows (or the given ``hot`` keys) salted by
    :func:`left_join_salted`.
    """
    if hot is None:
        hot = [] if fits_broadcast(dim) else frequent_keys(fact.select(fact_key), fact_key, hot_share)
    return left_join_salted(fact, dim, fact_key, dim_key, hot, salt_from)


def left_join_salted(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str,
                     hot: list, salt_from: str | None, salts: int = 32) -> DataFrame:
    """Left equi-join ``fact`` to ``dim`` with hot and NULL keys spread out.

    Rows whose key is hot (see :func:`frequent_keys`) or NULL get a salt from
    a hash of ``salt_from`` (a per-row id, so a retried task salts the same
    way; by default a hash of the whole row), and the dimension rows of hot keys
    are repeated once per salt.  The
    join on (key, salt) then spreads a key holding a third of the rows over
    ``salts`` tasks instead of one; the result is exactly the plain left join.
    Catalyst still picks the strategy, so a small dimension is broadcast.
    """
    if not hot:
        return fact.join(dim, fact[fact_key] == dim[dim_key], "left")
    spread = F.col(fact_key).isNull() | F.col(fact_key).isin(hot)
    source = [F.col(salt_from)] if salt_from else [F.col(c) for c in fact.columns]
    salted_fact = fact.withColumn(
        "_salt", F.when(spread, F.pmod(F.xxhash64(*source), F.lit(salts)))
        .otherwise(F.lit(0)).cast("int"))
    copies = F.when(F.col(dim_key).isin(hot), F.sequence(F.lit(0), F.lit(salts - 1))) \
        .otherwise(F.array(F.lit(0)))
    salted_dim = dim.select("*", F.explode(copies).alias("_dim_salt"))
    cond = (salted_fact[fact_key] == salted_dim[dim_key]) & \
        (salted_fact["_salt"] == salted_dim["_dim_salt"])
    return salted_fact.join(salted_dim, cond, "left").drop("_salt", "_dim_salt")


def latest_rows(df: DataFrame, key: str | list[str], order_col: str = "updated_at") -> DataFrame:
    """Each key's row with the greatest ``order_col``.

    Rows equal in key and ``order_col`` are copies, so the pick is unique.
    ``row_number() == 1`` is planned as a window group limit, which keeps one row
    per key in each task before the shuffle, so a key with many versions or
    copies does not pile up in one task.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(F.col(order_col).desc())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def not_canceled_code(status: Column | str = "status") -> Column:
    """The status code exists and is not the canceled code; NULL codes fail."""
    return F.coalesce(status_code(status) != F.lit(CANCELED_CODE), F.lit(False))


def current_sales(order_item: DataFrame, order_header: DataFrame) -> DataFrame:
    """Current items of current, not canceled orders with a parseable instant.

    Each order_item_id's latest row is joined to the latest row of its order
    (items without an order drop).  Columns: order_item_id, order_id, product_id,
    quantity, units (quantity as a number), order_ts, customer_id.
    """
    return sales_of_current(
        latest_rows(order_item.select("order_item_id", "order_id", "product_id", "quantity", "updated_at"), "order_item_id"),
        latest_rows(order_header.select("order_id", "customer_id", "status", "order_date", "updated_at"), "order_id"))


def sales_of_current(items: DataFrame, orders: DataFrame) -> DataFrame:
    """:func:`current_sales` of tables that hold one row, the latest, per item and order."""
    orders = (
        orders.where(not_canceled_code("status"))
        .select("order_id", "customer_id", order_instant("order_date").alias("order_ts"))
        .where(F.col("order_ts").isNotNull())
    )
    return items.join(orders, "order_id", "inner").select(
        "order_item_id", "order_id", "product_id", "quantity",
        parse_number("quantity").alias("units"), "order_ts", "customer_id",
    )


def rank_lowest_ties(df: DataFrame, value: str, out: str, ascending: bool = True,
                     buckets: int | None = None) -> DataFrame:
    """Add ``out``: 1 + the number of rows whose ``value`` is strictly smaller
    (or larger, when descending), so ties share the lowest rank.

    Computed without a global window.  Rows are first counted per distinct
    value, so a hot value collapses to one row.  The distinct values are cut
    into value ranges at approximate quantiles (fewer than ``buckets`` numbers
    reach the driver), ranked inside their range, and shifted by the total
    count of the ranges below, a table with one row per range.
    """
    spark = df.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    key = F.col(value) if ascending else -F.col(value)
    counts = df.groupBy(key.alias("_v")).agg(F.count(F.lit(1)).alias("_cnt"))
    probs = [i / n for i in range(1, n)]
    bounds = sorted(set(b for b in counts.approxQuantile("_v", probs, 0.001) if b is not None))
    if bounds:
        edges = F.array(*[F.lit(float(b)) for b in bounds])
        bucket = F.size(F.filter(edges, lambda e: e < F.col("_v").cast("double")))
    else:
        bucket = F.lit(0)
    counts = counts.withColumn("_bucket", bucket)
    local = Window.partitionBy("_bucket").orderBy("_v").rowsBetween(Window.unboundedPreceding, -1)
    ranked = counts.withColumn("_before", F.coalesce(F.sum("_cnt").over(local), F.lit(0)))
    totals = counts.groupBy("_bucket").agg(F.sum("_cnt").alias("_btot"))
    # One row per value range, so this window's single task is bounded.
    offsets = totals.withColumn(
        "_offset",
        F.coalesce(F.sum("_btot").over(Window.orderBy("_bucket").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("_bucket", "_offset")
    ranks = ranked.join(F.broadcast(offsets), "_bucket").select(
        "_v", (F.lit(1) + F.col("_offset") + F.col("_before")).alias(out))
    # Many rows may share one value (a third of customers with one order).  The
    # ranks are few then, and adaptive execution broadcasts them or splits the value.
    keyed = df.withColumn("_k", key)
    return keyed.join(ranks, keyed["_k"] == ranks["_v"], "left").drop("_k", "_v")


# Generic steps of the marts, usable on any DataFrame ---------------------------

def project_columns(df: DataFrame, columns: dict[str, Column | str] | list[str]) -> DataFrame:
    """Select columns, renaming with a mapping of output name to column."""
    if isinstance(columns, dict):
        return df.select(*[(F.col(c) if isinstance(c, str) else c).alias(name)
                           for name, c in columns.items()])
    return df.select(*columns)


def count_by_key(df: DataFrame, key: Column, name: str = "key",
                 out: str = "count") -> DataFrame:
    """Rows per computed key (not distinct ids); NULL is a group."""
    return df.groupBy(key.alias(name)).agg(F.count(F.lit(1)).alias(out))


def sum_by_key(df: DataFrame, key: Column, measure: str, name: str = "key",
               out: str = "total") -> DataFrame:
    """Sum of a text measure read as a number, per computed key."""
    return df.groupBy(key.alias(name)).agg(F.sum(parse_number(measure)).alias(out))


def sum_by_keys(df: DataFrame, keys: list[str], measure: str, out: str = "total") -> DataFrame:
    """Sum of a text measure read as a number, per composite key."""
    return df.groupBy(*keys).agg(F.sum(parse_number(measure)).alias(out))


def sort_global(df: DataFrame, keys: list[Column | str]) -> DataFrame:
    """Total order over all partitions (a range-partitioned sort)."""
    return df.orderBy(*keys)


def top_k(df: DataFrame, measure: str, k: int, tiebreak: list[str]) -> DataFrame:
    """The k rows with the largest ``measure`` (NULL last), ties by ``tiebreak``.

    ``orderBy`` directly followed by ``limit`` is planned as a single
    TakeOrderedAndProject: each task keeps its k best rows, no full sort.
    """
    return df.orderBy(F.col(measure).desc_nulls_last(),
                      *[F.col(c).asc_nulls_first() for c in tiebreak]).limit(k)
