"""Order lifecycle from the source's versioned order rows: how orders move
between statuses, how long fulfilment takes, and how many orders wait each day.

Each order's versions are ordered by updated_at inside a window partitioned by
order_id; an order has few versions, so every window group is small.  Copies
of a version (equal order_id and updated_at) collapse first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions.parsing import (
    order_instant,
    order_instant_sql,
    status_code,
    status_code_sql,
    utc_date,
    utc_month_text,
)

# percentile_approx accuracy: rank error at most 1 / accuracy.
PERCENTILE_ACCURACY = 10_000

# Status codes of orders that wait: Received and On hold.
OPEN_CODES = (1, 4)


def labeled_versions(order_header: DataFrame, order_status_lookup: DataFrame) -> DataFrame:
    """One row per order version with its status label ('unknown' when the
    code is missing or not a lookup id)."""
    versions = order_header.select("order_id", "updated_at", "status", "order_date") \
        .dropDuplicates(["order_id", "updated_at"])
    labels = order_status_lookup.select(status_code("order_status_lookup_id").alias("_lk"),
                                        "order_status").where(F.col("_lk").isNotNull())
    coded = versions.withColumn("_code", status_code("status"))
    j = coded.join(labels, F.col("_code") == F.col("_lk"), "left")
    return j.select("order_id", "updated_at", "order_date", "_code",
                    F.coalesce("order_status", F.lit("unknown")).alias("status_label"))


def order_status_transitions(order_header: DataFrame, order_status_lookup: DataFrame) -> DataFrame:
    """Counts of status changes between consecutive versions of an order.

    One row per (from_status, to_status) that occurs: transitions (version
    pairs) and orders (distinct orders making that change).
    """
    v = labeled_versions(order_header, order_status_lookup)
    w = Window.partitionBy("order_id").orderBy("updated_at")
    steps = v.select("order_id", F.lag("status_label").over(w).alias("from_status"),
                     F.col("status_label").alias("to_status"))
    changes = steps.where(F.col("from_status").isNotNull()
                          & (F.col("from_status") != F.col("to_status")))
    return changes.groupBy("from_status", "to_status").agg(
        F.count(F.lit(1)).alias("transitions"),
        F.count_distinct("order_id").alias("orders"))


def order_fulfillment_hours(order_header: DataFrame, order_status_lookup: DataFrame,
                            start_label: str = "Received",
                            end_label: str = "Fulfilled") -> DataFrame:
    """Hours from an order's first ``start_label`` version to its first later
    ``end_label`` version, summarized per UTC month of the order instant on the
    order's current (latest) row; a NULL month is a group.

    One row per month with fulfilled orders: fulfilled_orders, avg_hours and
    approximate p50_hours and p90_hours.
    """
    first_start = F.min(F.when(F.col("status_label") == start_label, F.col("updated_at")))
    v = labeled_versions(order_header, order_status_lookup).withColumn(
        "_first_start", first_start.over(Window.partitionBy("order_id")))
    later_end = (F.col("status_label") == end_label) & (F.col("updated_at") >= F.col("_first_start"))
    per_order = v.groupBy("order_id").agg(
        F.min("_first_start").alias("_start"),
        F.min(F.when(later_end, F.col("updated_at"))).alias("_end"),
        F.max_by("order_date", "updated_at").alias("_current_date"),
    )
    hours = (F.unix_micros("_end") - F.unix_micros("_start")) / F.lit(3600e6)
    done = per_order.where(F.col("_start").isNotNull() & F.col("_end").isNotNull()
                           & (F.col("_end") >= F.col("_start"))) \
        .select(utc_month_text(order_instant("_current_date")).alias("month"),
                hours.alias("hours"))
    q = F.percentile_approx("hours", [0.5, 0.9], PERCENTILE_ACCURACY)
    return done.groupBy("month").agg(
        F.count(F.lit(1)).alias("fulfilled_orders"), F.avg("hours").alias("avg_hours"),
        q.alias("_q")).select("month", "fulfilled_orders", "avg_hours",
                              F.col("_q")[0].alias("p50_hours"), F.col("_q")[1].alias("p90_hours"))


def open_orders_by_day(order_header: DataFrame, open_codes: tuple[int, ...] = OPEN_CODES) -> DataFrame:
    """The backlog at the end of each UTC day: day, open_orders, newly_open, no_longer_open.

    An order is open at a day's end if its latest version by then has one of
    ``open_codes``.  Every day from the first version to the last has a row.
    Only changes of state are counted per day, and the backlog is their running
    total, so no order is repeated for the days it stays open.  Rows without
    ``updated_at`` are left out; repeated rows change nothing.
    """
    versions = order_header.where("updated_at IS NOT NULL").select(
        "order_id", "updated_at", utc_date("updated_at").alias("day"),
        F.coalesce(status_code("status").isin(*open_codes), F.lit(False)).alias("open"))
    in_order = Window.partitionBy("order_id").orderBy("updated_at")
    day_ends = versions.withColumn("next_day", F.lead("day").over(in_order)).where("next_day IS NULL OR next_day > day")
    changes = day_ends.withColumn("was_open", F.lag("open", 1, False).over(in_order)).where("open != was_open")
    per_day = changes.groupBy("day").agg(F.count_if("open").alias("newly_open"),
                                         F.count_if("was_open").alias("no_longer_open"))
    calendar = versions.agg(F.min("day").alias("first"), F.max("day").alias("last")) \
        .select(F.explode(F.sequence("first", "last")).alias("day"))
    # One row a day is left here, so a single window over all of them is small.
    backlog = F.sum(F.col("newly_open") - F.col("no_longer_open")).over(Window.orderBy("day"))
    return calendar.join(per_day, "day", "left").fillna(0).select(
        "day", backlog.alias("open_orders"), "newly_open", "no_longer_open")


# Reference SQL for DuckDB, used by the tests.

_LABELED_VERSIONS_SQL = f"""
SELECT v.order_id, v.updated_at, v.order_date, coalesce(l.order_status, 'unknown') AS status_label
FROM (SELECT DISTINCT ON (order_id, updated_at) order_id, updated_at, status, order_date
      FROM order_header) v
LEFT JOIN (SELECT {status_code_sql('order_status_lookup_id')} AS code, order_status
           FROM order_status_lookup) l ON l.code = {status_code_sql('v.status')}
"""

ORDER_STATUS_TRANSITIONS_SQL = f"""
WITH s AS (SELECT order_id, lag(status_label) OVER (PARTITION BY order_id ORDER BY updated_at)
                  AS from_status, status_label AS to_status
           FROM ({_LABELED_VERSIONS_SQL}) v)
SELECT from_status, to_status, CAST(count(*) AS BIGINT) AS transitions,
       CAST(count(DISTINCT order_id) AS BIGINT) AS orders
FROM s WHERE from_status IS NOT NULL AND from_status <> to_status
GROUP BY 1, 2
"""

ORDER_FULFILLMENT_COUNTS_SQL = f"""
WITH p AS (SELECT order_id,
                  min(updated_at) FILTER (WHERE status_label = 'Received') AS s,
                  min(updated_at) FILTER (WHERE status_label = 'Fulfilled') AS e,
                  arg_max_null(order_date, updated_at) AS d
           FROM ({_LABELED_VERSIONS_SQL}) v GROUP BY 1)
SELECT strftime({order_instant_sql('d')}, '%Y-%m') AS month, CAST(count(*) AS BIGINT) AS fulfilled_orders,
       avg((epoch_us(e) - epoch_us(s)) / 3600e6) AS avg_hours
FROM p WHERE s IS NOT NULL AND e IS NOT NULL AND e >= s
GROUP BY 1
"""

OPEN_ORDERS_BY_DAY_SQL = f"""
WITH v AS (SELECT DISTINCT order_id, updated_at, CAST(updated_at AS DATE) AS day,
                  coalesce({status_code_sql('status')} IN (1, 4), false) AS is_open
           FROM order_header),
s AS (SELECT order_id, day, is_open, lead(day) OVER (PARTITION BY order_id ORDER BY updated_at) AS until FROM v),
d AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM v),
held AS (SELECT d.day, s.order_id FROM d JOIN s ON s.is_open AND d.day >= s.day AND d.day < coalesce(s.until, DATE '9999-01-01')),
came AS (SELECT h.day, count(*) AS n FROM held h ANTI JOIN held p ON p.order_id = h.order_id AND p.day = h.day - 1 GROUP BY 1),
went AS (SELECT h.day + 1 AS day, count(*) AS n FROM held h ANTI JOIN held p ON p.order_id = h.order_id AND p.day = h.day + 1 GROUP BY 1)
SELECT d.day, (SELECT count(*) FROM held WHERE held.day = d.day) AS open_orders,
       coalesce(came.n, 0) AS newly_open, coalesce(went.n, 0) AS no_longer_open
FROM d LEFT JOIN came USING (day) LEFT JOIN went USING (day)
"""
