"""Payments: reconciliation with order amounts and usage per method type."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.parsing import (
    is_true,
    is_true_sql,
    latest_sql,
    parse_number,
    parse_number_sql,
    utc_month_text,
)
from ordermart.operators.common import latest_rows

PAID_TOLERANCE = 0.005


def payment_reconciliation(order_header: DataFrame, payment: DataFrame) -> DataFrame:
    """Classify each order as paid, underpaid, overpaid, unpaid or unknown.

    Successful payments are summed per order before joining, so the join sees
    one row per paid order.
    """
    orders = latest_rows(order_header.select("order_id", "order_amount", "updated_at"),
                         "order_id").select("order_id",
                                            parse_number("order_amount").alias("order_amount"))
    paid = (payment.where(is_true("success"))
            .groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("payment_count"),
                 F.sum(parse_number("amount")).alias("paid_amount")))
    j = orders.join(paid, "order_id", "left").select(
        "order_id", "order_amount",
        F.coalesce("paid_amount", F.lit(0.0)).alias("paid_amount"),
        F.coalesce("payment_count", F.lit(0)).cast("bigint").alias("payment_count"),
    )
    diff = F.col("paid_amount") - F.col("order_amount")
    state = (F.when(F.col("order_amount").isNull(), "unknown")
             .when(F.col("payment_count") == 0, "unpaid")
             .when(F.abs(diff) <= PAID_TOLERANCE, "paid")
             .when(diff < 0, "underpaid")
             .otherwise("overpaid"))
    return j.withColumn("state", state)


def payment_method_usage(payment: DataFrame, payment_method: DataFrame) -> DataFrame:
    """Payments, successful payments and successful amount per method type.

    Payments are counted per payment_method_id first; the join to the method
    table then sees one row per method id.
    """
    per_id = payment.groupBy("payment_method_id").agg(
        F.count(F.lit(1)).alias("payments"),
        F.count(F.when(is_true("success"), 1)).alias("successful"),
        F.sum(F.when(is_true("success"), parse_number("amount"))).alias("successful_amount"),
    )
    methods = payment_method.select("payment_method_id",
                                    F.lower(F.trim("payment_method")).alias("method"))
    return (per_id.join(methods, "payment_method_id", "left")
            .groupBy("method")
            .agg(F.sum("payments").alias("payments"), F.sum("successful").alias("successful"),
                 F.sum("successful_amount").alias("successful_amount")))


def payment_failure_rate_by_method(payment: DataFrame, payment_attempt: DataFrame,
                                   payment_method: DataFrame) -> DataFrame:
    """Per method type and UTC month of the attempt: how many failed before the order was paid.

    A failure counts if any later attempt of its order succeeded, so each
    order's last success is all that has to be known.  Payments without an
    attempt time are left out.
    """
    times = payment_attempt.select("payment_id", "attempted_at").dropDuplicates(["payment_id"])
    methods = payment_method.select("payment_method_id", F.lower(F.trim("payment_method")).alias("method"))
    tried = payment.join(times, "payment_id").select(
        "order_id", "payment_method_id", "attempted_at", F.lower(F.trim("success")).alias("success"))
    paid = tried.where("success = 'true'").groupBy("order_id").agg(F.max("attempted_at").alias("paid_at"))
    failed = (F.col("success") == "false") & (F.col("paid_at") > F.col("attempted_at"))
    return (tried.join(paid, "order_id", "left")
            .groupBy("payment_method_id", utc_month_text("attempted_at").alias("month"))
            .agg(F.count("*").alias("attempts"), F.count_if(failed).alias("failed"))
            .join(methods, "payment_method_id", "left")
            .groupBy("method", "month")
            .agg(F.sum("attempts").alias("attempts"), F.sum("failed").alias("failed_before_success"))
            .withColumn("failure_rate", F.col("failed_before_success") / F.col("attempts")))


# Reference SQL for DuckDB, used by the tests.

PAYMENT_FAILURE_RATE_BY_METHOD_SQL = """
WITH a AS (SELECT p.order_id, t.attempted_at, lower(trim(p.success)) AS success, lower(trim(m.payment_method)) AS method
           FROM payment p JOIN (SELECT DISTINCT * FROM payment_attempt) t USING (payment_id)
           LEFT JOIN payment_method m USING (payment_method_id))
SELECT method, strftime(CAST(attempted_at AS TIMESTAMP), '%Y-%m') AS month, CAST(count(*) AS BIGINT) AS attempts,
       CAST(count(*) FILTER (f) AS BIGINT) AS failed_before_success, count(*) FILTER (f) / count(*) AS failure_rate
FROM (SELECT *, success = 'false' AND EXISTS (SELECT 1 FROM a b WHERE b.order_id = a.order_id AND b.success = 'true'
                                              AND b.attempted_at > a.attempted_at) AS f FROM a)
GROUP BY 1, 2
"""

PAYMENT_RECONCILIATION_SQL = f"""
WITH o AS (SELECT order_id, {parse_number_sql('order_amount')} AS order_amount
           FROM {latest_sql('order_header', 'order_id')} x),
p AS (SELECT order_id, count(*) AS n, sum({parse_number_sql('amount')}) AS paid
      FROM payment WHERE {is_true_sql('success')} GROUP BY 1)
SELECT o.order_id, o.order_amount, coalesce(p.paid, 0.0) AS paid_amount,
       CAST(coalesce(p.n, 0) AS BIGINT) AS payment_count,
       CASE WHEN o.order_amount IS NULL THEN 'unknown'
            WHEN coalesce(p.n, 0) = 0 THEN 'unpaid'
            WHEN abs(coalesce(p.paid, 0.0) - o.order_amount) <= 0.005 THEN 'paid'
            WHEN coalesce(p.paid, 0.0) < o.order_amount THEN 'underpaid'
            ELSE 'overpaid' END AS state
FROM o LEFT JOIN p USING (order_id)
"""

PAYMENT_METHOD_USAGE_SQL = f"""
SELECT lower(trim(m.payment_method)) AS method, CAST(count(*) AS BIGINT) AS payments,
       CAST(count(*) FILTER (WHERE {is_true_sql('p.success')}) AS BIGINT) AS successful,
       sum(CASE WHEN {is_true_sql('p.success')} THEN {parse_number_sql('p.amount')} END)
           AS successful_amount
FROM payment p LEFT JOIN payment_method m ON m.payment_method_id = p.payment_method_id
GROUP BY 1
"""
