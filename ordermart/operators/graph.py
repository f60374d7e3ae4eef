"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder (``spark.checkpoint.dir``, shared storage on a cluster).

    A local session without one gets a new temporary folder; on a cluster, where
    executors do not share such a folder, that is an error.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        if not context.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="checkpoints-"))
    return context.getCheckpointDir()


@contextmanager
def shuffles_deleted(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete the shuffle files of each query started here as soon as it ends.

    Otherwise they fill the executors' disks until the driver's garbage
    collector finds them unused.  Only for queries whose result is written out.
    """
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)


def stored(df: DataFrame) -> DataFrame:
    """Write an intermediate result to the checkpoint folder and cut its lineage."""
    checkpoint_folder(df.sparkSession)
    with shuffles_deleted(df.sparkSession):
        return df.select("*").checkpoint()  # the setting counts for new queries only


def written(df: DataFrame) -> DataFrame:
    """Like :func:`stored`, for wide rows such as texts: a compressed table in the same folder.

    The table stays there; clear the checkpoint folder as its other contents.
    """
    path = f"{checkpoint_folder(df.sparkSession)}/written-{uuid.uuid4()}"
    with shuffles_deleted(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Each node on an edge with the smallest node it can reach.

    Returns ``node`` and ``component``.  Edges may repeat and run either way; an
    edge with a NULL end or from a node to itself is ignored.  Every round
    links all neighbours of a node to its smallest neighbour, first the larger
    ones, then the smaller ones, until nothing changes.  The number of rounds
    grows with the logarithm of the longest path.  A round holds at most the
    edges it started with, and only joins and grouped minima touch them, so a
    node with very many neighbours is no burden to one task.
    """
    links = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")) \
        .where((F.col(a) != F.col(b))).distinct()
    before = None
    while True:
        links = stored(links)
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                links.select("v", "v").distinct())
        before = state
        both = links.union(links.select("v", "u"))
        low = both.groupBy("u").agg(F.min("v").alias("m"))
        large = both.where("v > u").join(low, "u") \
            .select(F.col("v").alias("u"), F.least("m", "u").alias("v")).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        links = large.join(low, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v")) \
            .union(low.select("u", "m")).distinct()
