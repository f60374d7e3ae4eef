"""Ordered grades from text: a cumulative-link regression on hashed features.

One weight per hashed feature is shared by all grades; ordered thresholds cut
the score into grades: P(grade > k) = sigmoid(score - threshold[k]).  From these
follow the expected grade and the probability of reaching any grade.  The same
model serves quality ratings and toxicity severities.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StructField, StructType

from ordermart.llm import text_arrays as ta

BITS = 18

# Classes of bytes that make up a word's shape.
_UPPER, _DIGIT, _MARK = (np.zeros(256, np.int32) for _ in range(3))
_UPPER[65:91] = 1
_DIGIT[48:58] = 1
_MARK[[b for b in range(33, 127) if not chr(b).isalnum()]] = 1


class Model(NamedTuple):
    weights: np.ndarray
    thresholds: np.ndarray


def _distinct(rows: np.ndarray, buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys = np.unique((rows.astype(np.int64) << BITS) | buckets.astype(np.int64))
    return keys >> BITS, keys & ((1 << BITS) - 1)


def text_features(block: ta.Block, useful: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash bucket of each distinct feature of a block's texts.

    Features are the text's words with A to Z lower-cased and a trailing mark
    cut off, their first four bytes (which inflected forms share), and how
    common each word shape (capitals, digits, marks) and repeated words are in
    it, in steps of two.  ``useful`` drops buckets whose
    weight is zero early.
    """
    n = len(block.offsets) - 1
    hasher = ta.Hasher(block.data, fold_case=True)
    words = ta.words(block, hasher=hasher)
    if not len(words.row):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    sums = [np.concatenate([[0], np.cumsum(t[block.data], dtype=np.int32)])
            for t in (_UPPER, _DIGIT, _MARK)]
    upper, digit, mark = (s[words.end] - s[words.start] for s in sums)
    last = words.end - 1
    cut = (_MARK[block.data[last]] == 1) & (last > words.start)
    end = np.where(cut, last, words.end)
    bucket = (hasher(words.start, end) >> np.uint64(64 - BITS)).astype(np.int64)
    stem = hasher(words.start, np.minimum(end, words.start + 4)) * np.uint64(3)
    stem = (stem >> np.uint64(64 - BITS)).astype(np.int64)
    total = np.bincount(words.row, minlength=n)

    def shares(rows: np.ndarray, kinds: np.ndarray, offset: int) -> tuple[np.ndarray, np.ndarray]:
        keys, counts = np.unique(rows * 64 + kinds, return_counts=True)
        steps = np.minimum(np.log2(total[keys // 64] / counts).astype(np.int64), 7)
        names = ta.mix(((keys % 64 + offset) * 8 + steps + 1).astype(np.uint64))
        return keys // 64, (names >> np.uint64(64 - BITS)).astype(np.int64)

    shape = (np.minimum(upper, 2) * 3 + np.minimum(digit, 2)) * 4 + np.minimum(mark, 3)
    order = np.lexsort((bucket, words.row))
    repeat = np.zeros(len(order), np.int64)
    repeat[1:] = (bucket[order][1:] == bucket[order][:-1]) & (words.row[order][1:] == words.row[order][:-1])
    size = np.minimum(np.log2(total[words.row[order]]).astype(np.int64), 15)
    found = [shares(words.row, shape, 0), shares(words.row[order], repeat * 16 + size, 64)]
    for name in (bucket, stem):
        keep = slice(None) if useful is None else useful[name]
        found.append((words.row[keep], name[keep]))
    return _distinct(np.concatenate([r for r, _ in found]), np.concatenate([b for _, b in found]))


def fit(rows: np.ndarray, buckets: np.ndarray, grades: np.ndarray, steps: int = 150,
        penalty: float = 3e-4, rate: float = 0.1, least: int = 20) -> Model:
    """Fit the shared weights and ordered thresholds to sparse rows sorted by text.

    Features of fewer than ``least`` texts are left out.  Full-batch Adam on
    the negative log-likelihood, averaged within and then over the grades so that
    a rare grade counts, with an absolute penalty that leaves few weights non-zero.
    """
    levels = int(grades.max()) if len(grades) else 0
    counts = np.bincount(buckets, minlength=1 << BITS)
    used = np.flatnonzero(counts >= least)
    column = np.full(1 << BITS, -1)
    column[used] = np.arange(len(used))
    keep = column[buckets] >= 0
    rows, cols = rows[keep], column[buckets[keep]]
    n = len(grades)
    if levels == 0 or not n:
        return Model(np.zeros(1 << BITS), np.full(max(levels, 1), 0.0))
    tally = np.bincount(grades)
    share = 1 / tally[grades] / (tally > 0).sum()  # every grade weighs the same in all
    above = np.array([share[grades > k].sum() for k in range(levels)]).clip(1e-3, 1 - 1e-3)
    start = -np.log(above / (1 - above))
    theta = np.concatenate([start[:1], np.log(np.expm1(np.maximum(np.diff(start), 1e-2)))])
    weights = np.zeros(len(used))
    params = np.concatenate([weights, theta])
    m, v = np.zeros_like(params), np.zeros_like(params)
    sigmoid = lambda z: 1 / (1 + np.exp(-np.clip(z, -35, 35)))
    for t in range(1, steps + 1):
        weights, theta = params[: len(used)], params[len(used):]
        cuts = np.cumsum(np.concatenate([theta[:1], np.log1p(np.exp(theta[1:]))]))
        score = np.bincount(rows, weights[cols], minlength=n)
        edge = np.concatenate([np.ones((n, 1)), sigmoid(score[:, None] - cuts), np.zeros((n, 1))], 1)
        at = np.arange(n)
        top, low = edge[at, grades], edge[at, grades + 1]
        chance = np.maximum(top - low, 1e-9)
        d_top, d_low = top * (1 - top) / chance, low * (1 - low) / chance
        g_score = -(d_top - d_low) * share
        g_cuts = np.zeros(levels + 2)
        np.add.at(g_cuts, grades, d_top * share)
        np.add.at(g_cuts, grades + 1, -d_low * share)
        g_cuts = g_cuts[1:-1]
        tail = np.cumsum(g_cuts[::-1])[::-1]
        g_theta = np.concatenate([tail[:1], tail[1:] * sigmoid(theta[1:])])
        grad = np.concatenate([np.bincount(cols, g_score[rows], minlength=len(used)), g_theta])
        m, v = 0.9 * m + 0.1 * grad, 0.999 * v + 0.001 * grad**2
        pace = rate / (np.sqrt(v / (1 - 0.999**t)) + 1e-8)
        params = params - pace * m / (1 - 0.9**t)
        weights = params[: len(used)]
        weights[:] = np.sign(weights) * np.maximum(np.abs(weights) - pace[: len(used)] * penalty, 0)
    full = np.zeros(1 << BITS)
    full[used] = params[: len(used)]
    theta = params[len(used):]
    return Model(full, np.cumsum(np.concatenate([theta[:1], np.log1p(np.exp(theta[1:]))])))


def tail_probabilities(model: Model, block: ta.Block) -> np.ndarray:
    """P(grade > k) for every text of a block (rows) and threshold k (columns)."""
    rows, buckets = text_features(block, model.weights != 0)
    score = np.bincount(rows, model.weights[buckets], minlength=len(block.offsets) - 1)
    return 1 / (1 + np.exp(-np.clip(score[:, None] - model.thresholds, -35, 35)))


def train(docs: DataFrame, labels: DataFrame, grade: str, max_labelled: int = 10_000) -> Model:
    """Fit to at most ``max_labelled`` labelled documents, those with the smallest id hashes.

    Only these documents' feature numbers reach the driver.  Grades are whole
    numbers from 0; rows with a null or negative grade are left out, and a
    document with several grades counts with the highest.
    """
    chosen = labels.where(F.col(grade) >= 0).groupBy("doc_id").agg(F.max(grade).cast("int").alias("grade")) \
        .where("doc_id IS NOT NULL").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)

    @ta.frees_memory
    def sparse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in ta.blocks(batch.column("text")):
                rows, buckets = text_features(block)
                ends = np.searchsorted(rows, np.arange(block.last - block.first + 1))
                packed = [buckets[a:b].astype(np.int32).tobytes() for a, b in zip(ends, ends[1:])]
                grades = batch.column("grade").slice(block.first, len(packed))
                yield pa.RecordBatch.from_arrays([pa.array(packed, pa.binary()), grades], ["x", "grade"])

    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id") \
        .select("text", "grade").mapInArrow(sparse, "x binary, grade int").collect()
    parts = [np.frombuffer(r[0], np.int32) for r in rows]
    index = np.repeat(np.arange(len(parts)), [len(p) for p in parts])
    return fit(index, np.concatenate([np.zeros(0, np.int32), *parts]).astype(np.int64),
               np.array([r[1] for r in rows], np.int64))


def grade_documents(docs: DataFrame, model: Model, reach: int = 1, cutoff: float = 0.5) -> DataFrame:
    """The documents with ``expected_grade``, ``tail_probability`` and ``reached``.

    ``tail_probability`` is the chance that the grade is at least ``reach``, and
    ``reached`` whether that is at least ``cutoff``.  Every row is graded by its
    whole text; null and empty texts have no features and get the model's base
    rates.  The input's columns of those names are replaced.
    """
    names = ["expected_grade", "tail_probability", "reached"]
    docs = docs.drop(*names)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @ta.frees_memory
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in ta.blocks(batch.column("text")):
                tails = tail_probabilities(shared.value, block)
                tail = tails[:, min(reach, tails.shape[1]) - 1]
                part = batch.slice(block.first, block.last - block.first)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(tails.sum(1)), pa.array(tail), pa.array(tail >= cutoff)],
                    [*part.schema.names, *names])

    schema = StructType([*docs.schema, StructField(names[0], DoubleType()), StructField(names[1], DoubleType()),
                         StructField(names[2], BooleanType())])
    return docs.mapInArrow(score, schema)
