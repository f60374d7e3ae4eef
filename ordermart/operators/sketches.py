"""Approximate answers in bounded memory: distinct customers per day
(HyperLogLog), amount quantiles (Greenwald-Khanna style summaries behind
``percentile_approx``) and heavy-hitter products (Misra-Gries summaries)."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.parsing import order_instant, parse_number, utc_date
from ordermart.operators.common import latest_rows

# Binary logarithm of the distinct-count sketch's registers.  The standard error
# is about 0.7%, and small counts are kept exactly.
DISTINCT_LOG_REGISTERS = 14
# Accuracy of percentile_approx: the rank error is at most 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_customers_by_day(order_header: DataFrame) -> DataFrame:
    """Estimated distinct customers per UTC order day, any status.

    One pass: every task keeps a HyperLogLog sketch of bounded size per day, and
    the sketches of a day are merged.
    """
    rows = order_header.select("customer_id", utc_date(order_instant("order_date"))
                               .alias("order_date")).where(
        F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    sketch = F.hll_sketch_agg("customer_id", F.lit(DISTINCT_LOG_REGISTERS))
    return rows.groupBy("order_date").agg(
        F.hll_sketch_estimate(sketch).cast("double").alias("est_customers"))


def approx_order_amount_quantiles(order_header: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile of current order amounts per currency."""
    cur = latest_rows(order_header.select("order_id", "order_amount", "currency", "updated_at"),
                      "order_id")
    rows = cur.select(F.upper(F.trim("currency")).alias("currency"),
                      parse_number("order_amount").alias("amount")).where(
        F.col("currency").isNotNull() & F.col("amount").isNotNull())
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return rows.groupBy("currency").agg(q.alias("_q")).select(
        "currency", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"))


def _misra_gries(counters: int, key: str = "product_id"):
    """Per-partition Misra-Gries summary of column ``key`` with ``counters`` counters.

    Each batch is counted with pandas and folded into the summary; when more
    than ``counters`` keys are held, the (counters+1)-th largest count is
    subtracted from all and non-positive keys are dropped.  Every estimate is
    below the true count by at most (partition rows) / (counters + 1).
    """
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        rows = 0
        for pdf in batches:
            ids = pdf[key].dropna()
            rows += len(ids)
            summary = summary.add(ids.value_counts(), fill_value=0)
            if len(summary) > counters:
                cut = summary.nlargest(counters + 1).iloc[-1]
                summary = summary[summary > cut] - cut
        yield pd.DataFrame({key: summary.index,
                            "est_rows": summary.values.astype("float64"),
                            "partition_rows": rows})
    return summarize


def approx_heavy_hitter_products(order_item: DataFrame, support: float = 0.01,
                                 error: float = 0.0005) -> DataFrame:
    """Products in at least ``support`` of all item rows, with estimated counts.

    Each task keeps a Misra-Gries summary of at most 1/error counters, so
    memory per task is bounded whatever the number of products; summaries are
    merged by summing counters per product.  The summed undercount is at most
    error * n, so every product at or above the support is reported and none
    below half of it.
    """
    counters = int(1 / error)
    n = order_item.count()
    summaries = order_item.select("product_id").mapInPandas(
        _misra_gries(counters), "product_id long, est_rows double, partition_rows long")
    merged = summaries.where(F.col("est_rows") > 0).groupBy("product_id").agg(
        F.sum("est_rows").alias("est_rows"))
    threshold = (support - error) * n
    return merged.where(F.col("est_rows") >= threshold).select("product_id", "est_rows")

