"""Groups of rows inside Spark tasks, and links between numbered rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def unused(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name += "_"
    return name


def together(df: DataFrame, *keys: str) -> DataFrame:
    """Rows of equal keys next to each other in one partition, for :func:`grouped`."""
    return df.repartition(*keys).sortWithinPartitions(*keys)


def grouped(batches: Iterator[pa.RecordBatch], *keys: str) -> Iterator[pa.Table]:
    """The rows of each group, from batches in which equal keys are adjacent.

    Only one group and one batch are held at a time.  Keys are non-null integers.
    """
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        values = np.stack([batch.column(k).to_numpy() for k in keys])
        cuts = np.flatnonzero((values[:, 1:] != values[:, :-1]).any(0)) + 1
        edges = [0, *cuts.tolist(), batch.num_rows]
        if held and last != tuple(values[:, 0]):
            yield pa.Table.from_batches(held)
            held = []
        for start, end in zip(edges, edges[1:]):
            held.append(batch.slice(start, end - start))
            if end < batch.num_rows:
                yield pa.Table.from_batches(held)
                held = []
        last = tuple(values[:, -1])
    if held:
        yield pa.Table.from_batches(held)


def smallest_linked(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For rows 0 to n - 1 linked in pairs: the smallest row each can reach."""
    label = np.arange(n)
    while True:
        before = label.copy()
        low = np.minimum(label[a], label[b])
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        label = label[label]
        if (label == before).all():
            return label
