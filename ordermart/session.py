"""Session factory for running the jobs outside a managed cluster.

Jobs never change the settings of a session they are given; this factory only
builds a new one with sensible defaults: UTC, adaptive execution with skew-join
splitting and partition coalescing, 256 MB scan splits, and Arrow for pandas
exchange.  On a cluster, set ``shuffle_partitions`` to about the total input
size divided by 256 MB and let adaptive execution coalesce from there, and
name a shared ``spark.checkpoint.dir`` for the iterative jobs.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def build_session(app_name: str = "ordermart", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        # Large inputs: bigger scan splits and shuffle partitions, so a 100 TB
        # scan is a few hundred thousand tasks rather than a million, while
        # adaptive execution coalesces small shuffle partitions.
        "spark.sql.files.maxPartitionBytes": "256m",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()
