"""Daily and monthly order time series: trailing totals, anomalies, outliers,
status funnels, currency mix and late arrivals.

Trailing windows over calendar days are computed without a global window:
each day's total is copied to the days whose window it falls in (7 or 28 rows
per day) and summed per target day, which is an ordinary distributed
aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.parsing import (
    kept_code_sql,
    latest_sql,
    order_instant_sql,
    parse_number_sql,
    status_code_sql,
    order_instant,
    parse_number,
    status_code,
    utc_date,
    utc_month_text,
)
from ordermart.operators.common import latest_rows, not_canceled_code

HOURS = 3600.0


def daily_revenue(order_header: DataFrame) -> DataFrame:
    """order_date (UTC date) and day_total for days with kept rows; every row
    counts, unparseable amounts add nothing, a day with none sums to 0."""
    kept = (order_header.select("status", "order_date", "order_amount")
            .where(not_canceled_code("status"))
            .select(utc_date(order_instant("order_date")).alias("order_date"),
                    parse_number("order_amount").alias("amount"))
            .where(F.col("order_date").isNotNull()))
    return kept.groupBy("order_date").agg(
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("day_total"))


def _spread(days: DataFrame, offsets: range) -> DataFrame:
    """Copy each day's row to day + o for every o in ``offsets`` as target_day."""
    return days.select("*", F.explode(F.array(*[F.lit(o) for o in offsets])).alias("_o")) \
        .withColumn("target_day", F.date_add("order_date", F.col("_o"))).drop("_o")


def rolling_7day_revenue(order_header: DataFrame) -> DataFrame:
    """Daily revenue with the sum over the seven calendar days ending each day."""
    daily = daily_revenue(order_header)
    spread = _spread(daily, range(0, 7))
    rolled = spread.groupBy("target_day").agg(
        F.sum("day_total").alias("rolling_7day_total"),
        F.count(F.lit(1)).cast("int").alias("days_with_orders"))
    return daily.join(rolled, daily["order_date"] == rolled["target_day"]).select(
        "order_date", "day_total", "rolling_7day_total", "days_with_orders")


def daily_revenue_anomalies(order_header: DataFrame, window_days: int = 28,
                            threshold: float = 3.0) -> DataFrame:
    """Days whose revenue is more than ``threshold`` population standard
    deviations from the mean of the previous ``window_days`` days (days without
    kept rows count as 0).  Needs ``window_days`` days of history."""
    daily = daily_revenue(order_header)
    first = daily.agg(F.min("order_date")).first()[0]
    if first is None:
        first = "9999-12-31"
    spread = _spread(daily, range(1, window_days + 1))
    mean = spread.groupBy("target_day").agg(
        (F.sum("day_total") / window_days).alias("trailing_mean"),
        F.count(F.lit(1)).alias("_present"))
    # Second pass for the variance around the trailing mean, for accuracy.
    dev = (spread.join(mean, "target_day")
           .groupBy("target_day", "trailing_mean", "_present")
           .agg(F.sum((F.col("day_total") - F.col("trailing_mean")) ** 2).alias("_ss")))
    var = (F.col("_ss") + (F.lit(window_days) - F.col("_present")) * F.col("trailing_mean") ** 2) \
        / window_days
    stats = dev.select("target_day", "trailing_mean", F.sqrt(var).alias("trailing_std"))
    out = (daily.join(stats, daily["order_date"] == stats["target_day"], "left")
           .where(F.col("order_date") >= F.date_add(F.lit(first).cast("date"), window_days)))
    out = out.select(
        "order_date", "day_total",
        F.coalesce("trailing_mean", F.lit(0.0)).alias("trailing_mean"),
        F.coalesce("trailing_std", F.lit(0.0)).alias("trailing_std"),
    ).withColumn("z_score", (F.col("day_total") - F.col("trailing_mean")) / F.col("trailing_std"))
    return out.where((F.col("trailing_std") > 0) & (F.abs("z_score") > threshold))


def order_amount_outliers(order_header: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Current orders whose amount is more than ``threshold`` population
    standard deviations from their currency's mean."""
    cur = latest_rows(order_header.select("order_id", "order_amount", "currency", "updated_at"),
                      "order_id").select(
        "order_id", F.upper(F.trim("currency")).alias("currency"),
        parse_number("order_amount").alias("amount"),
    ).where(F.col("amount").isNotNull() & F.col("currency").isNotNull())
    stats = cur.groupBy("currency").agg(F.avg("amount").alias("_mean"),
                                        F.stddev_pop("amount").alias("_std"))
    j = cur.join(stats, "currency")
    return (j.where(F.col("_std") > 0)
            .withColumn("z_score", (F.col("amount") - F.col("_mean")) / F.col("_std"))
            .where(F.abs("z_score") > threshold)
            .select("order_id", "currency", "amount", "z_score"))


def order_status_daily_funnel(order_header: DataFrame, order_status_lookup: DataFrame) -> DataFrame:
    """Current orders per UTC order day and status label ('unknown' if none)."""
    cur = latest_rows(order_header.select("order_id", "status", "order_date", "updated_at"),
                      "order_id")
    per = cur.groupBy(utc_date(order_instant("order_date")).alias("order_date"),
                      status_code("status").alias("_code")).agg(F.count(F.lit(1)).alias("orders"))
    labels = order_status_lookup.select(status_code("order_status_lookup_id").alias("_lk"),
                                        "order_status").where(F.col("_lk").isNotNull())
    j = per.join(labels, F.col("_code") == F.col("_lk"), "left")
    return (j.select("order_date", F.coalesce("order_status", F.lit("unknown")).alias("order_status"),
                     "orders")
            .groupBy("order_date", "order_status").agg(F.sum("orders").alias("orders")))


def currency_mix_by_month(order_header: DataFrame) -> DataFrame:
    """Monthly orders, amount and order share per currency of current live orders."""
    cur = (latest_rows(order_header.select("order_id", "status", "order_date", "order_amount",
                                           "currency", "updated_at"), "order_id")
           .where(not_canceled_code("status"))
           .withColumn("_ts", order_instant("order_date")).where(F.col("_ts").isNotNull()))
    per = cur.groupBy(utc_month_text("_ts").alias("month"),
                      F.upper(F.trim("currency")).alias("currency")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum(parse_number("order_amount")).alias("amount"))
    totals = per.groupBy("month").agg(F.sum("orders").alias("_month_orders"))
    return (per.join(totals, "month")
            .withColumn("order_share", F.col("orders") / F.col("_month_orders"))
            .drop("_month_orders"))


def late_arrival_report(order_header: DataFrame, late_after_hours: float = 24.0) -> DataFrame:
    """Per UTC arrival day: rows, rows more than a day late, unparsed rows and
    the largest delay in hours."""
    ts = order_instant("order_date")
    delay = (F.unix_micros("updated_at") - F.unix_micros(ts)) / F.lit(HOURS * 1e6)
    df = order_header.select(utc_date("updated_at").alias("arrival_day"),
                             ts.isNull().alias("_unparsed"), delay.alias("_delay"))
    return df.groupBy("arrival_day").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count(F.when(F.col("_delay") > late_after_hours, 1)).alias("late_rows"),
        F.count(F.when(F.col("_unparsed"), 1)).alias("unparsed_rows"),
        F.max("_delay").alias("max_delay_hours"),
    )


# Reference SQL for DuckDB, used by the tests.

_DAILY_REVENUE = f"""
SELECT CAST({order_instant_sql('order_date')} AS DATE) AS order_date,
       coalesce(sum({parse_number_sql('order_amount')}), 0.0) AS day_total
FROM order_header
WHERE {kept_code_sql('status')} AND {order_instant_sql('order_date')} IS NOT NULL
GROUP BY 1
"""

ROLLING_7DAY_REVENUE_SQL = f"""
SELECT order_date, day_total,
       sum(day_total) OVER (ORDER BY order_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING
                            AND CURRENT ROW) AS rolling_7day_total,
       CAST(count(*) OVER (ORDER BY order_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING
                           AND CURRENT ROW) AS INTEGER) AS days_with_orders
FROM ({_DAILY_REVENUE}) d
"""

DAILY_REVENUE_ANOMALIES_SQL = f"""
WITH d AS ({_DAILY_REVENUE}),
d0 AS (SELECT min(order_date) AS lo, max(order_date) AS hi FROM d),
cal AS (SELECT CAST(g AS DATE) AS order_date
        FROM d0, generate_series(CAST(d0.lo AS TIMESTAMP), CAST(d0.hi AS TIMESTAMP), INTERVAL 1 DAY) t(g)),
full_days AS (SELECT cal.order_date, coalesce(d.day_total, 0.0) AS day_total, d.order_date IS NOT NULL AS present
              FROM cal LEFT JOIN d USING (order_date)),
s AS (SELECT order_date, day_total, present,
             avg(day_total) OVER w AS trailing_mean, stddev_pop(day_total) OVER w AS trailing_std,
             count(*) OVER w AS n
      FROM full_days WINDOW w AS (ORDER BY order_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT order_date, day_total, trailing_mean, trailing_std,
       (day_total - trailing_mean) / trailing_std AS z_score
FROM s WHERE present AND n = 28 AND trailing_std > 0
  AND abs((day_total - trailing_mean) / trailing_std) > 3
"""

ORDER_AMOUNT_OUTLIERS_SQL = f"""
WITH c AS (SELECT order_id, upper(trim(currency)) AS currency,
                  {parse_number_sql('order_amount')} AS amount
           FROM {latest_sql('order_header', 'order_id')} x),
k AS (SELECT * FROM c WHERE amount IS NOT NULL AND currency IS NOT NULL),
s AS (SELECT currency, avg(amount) AS m, stddev_pop(amount) AS sd FROM k GROUP BY 1)
SELECT order_id, currency, amount, (amount - m) / sd AS z_score
FROM k JOIN s USING (currency) WHERE sd > 0 AND abs(amount - m) > 4 * sd
"""

ORDER_STATUS_DAILY_FUNNEL_SQL = f"""
WITH l AS (SELECT {status_code_sql('order_status_lookup_id')} AS code, order_status
           FROM order_status_lookup)
SELECT CAST({order_instant_sql('o.order_date')} AS DATE) AS order_date,
       coalesce(l.order_status, 'unknown') AS order_status, CAST(count(*) AS BIGINT) AS orders
FROM {latest_sql('order_header', 'order_id')} o
LEFT JOIN l ON l.code = {status_code_sql('o.status')}
GROUP BY 1, 2
"""

CURRENCY_MIX_BY_MONTH_SQL = f"""
WITH c AS (SELECT strftime({order_instant_sql('order_date')}, '%Y-%m') AS month,
                  upper(trim(currency)) AS currency, {parse_number_sql('order_amount')} AS amount
           FROM {latest_sql('order_header', 'order_id')} x
           WHERE {kept_code_sql('status')} AND {order_instant_sql('order_date')} IS NOT NULL)
SELECT month, currency, CAST(count(*) AS BIGINT) AS orders, sum(amount) AS amount,
       count(*) / sum(count(*)) OVER (PARTITION BY month) AS order_share
FROM c GROUP BY 1, 2
"""

LATE_ARRIVAL_REPORT_SQL = f"""
WITH r AS (SELECT CAST(updated_at AS DATE) AS arrival_day,
                  (epoch_us(CAST(updated_at AS TIMESTAMP)) - epoch_us({order_instant_sql('order_date')}))
                      / 3600e6 AS delay,
                  {order_instant_sql('order_date')} IS NULL AS unparsed
           FROM order_header)
SELECT arrival_day, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) FILTER (WHERE delay > 24) AS BIGINT) AS late_rows,
       CAST(count(*) FILTER (WHERE unparsed) AS BIGINT) AS unparsed_rows,
       max(delay) AS max_delay_hours
FROM r GROUP BY 1
"""
