"""Rule statistics of documents and an isolation forest that judges them.

Cheap statistics (words, symbols, repeated lines and phrases) describe each
text.  Random splits on them isolate an unusual document after few steps, so
its mean path through many random trees is short.  The cut-off score comes from
labelled documents: the forest may reject only a small share of good ones.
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
from ordermart.operators.graph import stored

STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
              "n_lines", "n_upper", "n_digits", "n_marks", "n_distinct_words"]

_SYMBOL, _UPPER, _DIGIT, _MARK = (np.zeros(256, np.int64) for _ in range(4))
_SYMBOL[list(b"#*$%&|<>")] = 1
_UPPER[65:91] = 1
_DIGIT[48:58] = 1
_MARK[[b for b in range(33, 127) if not chr(b).isalnum()]] = 1
_CODE_POINT = np.ones(256, np.int64)
_CODE_POINT[128:192] = 0  # continuation bytes
_CODE_POINT[ta.SPACE] = 0


def _repeats(row: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For values in order: seen earlier in the same text, and seen twice or more there."""
    key = ta.mix(value ^ ta.mix(row.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(key, kind="stable")
    same = key[order[1:]] == key[order[:-1]]
    later, multiple = np.zeros(len(key), bool), np.zeros(len(key), bool)
    later[order[1:]] = same
    multiple[order[1:]] = same
    multiple[order[:-1]] |= same
    return later, multiple


def block_statistics(block: ta.Block) -> dict[str, np.ndarray]:
    """The statistics of every text of a block."""
    n = len(block.offsets) - 1
    hasher = ta.Hasher(block.data)
    words, lines = ta.words(block, hasher=hasher), ta.lines(block, hasher)

    def per_text(values: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(values[block.data])])
        return sums[block.offsets[1:]] - sums[block.offsets[:-1]]

    def count(rows: np.ndarray) -> np.ndarray:
        return np.bincount(rows, minlength=n)

    filled = np.searchsorted(words.start, lines.end) > np.searchsorted(words.start, lines.start)
    row, value = lines.row[filled], lines.hash[filled]
    dup_lines = count(row[_repeats(row, value)[0]])

    inside = words.row[:-2] == words.row[2:]
    at = np.flatnonzero(inside)
    h = words.hash
    windows = (h[at] * np.uint64(3) + h[at + 1]) * np.uint64(5) + h[at + 2] if len(at) else h[:0]
    again = at[_repeats(words.row[at], ta.mix(windows))[1]]
    repeated = np.zeros(len(h), bool)
    for k in range(3):
        repeated[again + k] = True
    new_words = ~_repeats(words.row, h)[0]
    return {
        "n_words": count(words.row), "word_chars": per_text(_CODE_POINT),
        "n_symbols": per_text(_SYMBOL), "n_dup_lines": dup_lines,
        "n_repeat_words": count(words.row[repeated]), "n_lines": count(row),
        "n_upper": per_text(_UPPER), "n_digits": per_text(_DIGIT), "n_marks": per_text(_MARK),
        "n_distinct_words": count(words.row[new_words]),
    }


def rule_statistics(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key`` and the statistics of each document's whole text, one row per input row.

    Words are runs of characters other than ASCII white space.  ``word_chars``
    counts the code points in words, ``n_symbols`` characters of ``#*$%&|<>``,
    ``n_dup_lines`` lines with a word that equal an earlier line, and
    ``n_repeat_words`` words in three-word windows found twice or more in the
    text.  A null or empty text has zeros.
    """
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in ta.blocks(batch.column(1)):
                stats = block_statistics(block)
                ids = batch.column(0).slice(block.first, block.last - block.first)
                yield pa.RecordBatch.from_arrays(
                    [ids, *(pa.array(stats[c], pa.int64()) for c in STATISTICS)], [key, *STATISTICS])

    kind = docs.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, " + ", ".join(f"{c} bigint" for c in STATISTICS)
    return docs.select(key, text).mapInArrow(measure, schema)


def features(columns: dict[str, np.ndarray]) -> np.ndarray:
    """Shares and lengths that do not grow with the text, one row per document."""
    c = {k: np.asarray(v, float) for k, v in columns.items()}
    words, chars = np.maximum(c["n_words"], 1), np.maximum(c["word_chars"], 1)
    return np.stack([
        np.log(chars / words), np.log1p(c["n_symbols"] / words), np.log1p(c["n_marks"] / words),
        c["n_upper"] / chars, c["n_digits"] / chars,
        c["n_dup_lines"] / np.maximum(c["n_lines"], 1), c["n_repeat_words"] / words,
        np.log1p(words) * (1 - c["n_distinct_words"] / words),
    ], 1)


class Forest(NamedTuple):
    """Trees as arrays: node ``i`` splits on ``feature[i]`` at ``split[i]``, and its
    children are ``child[i]`` and ``child[i] + 1``; a leaf points to itself."""

    feature: np.ndarray
    split: np.ndarray
    child: np.ndarray
    path: np.ndarray
    roots: np.ndarray
    depth: int
    scale: float


def _mean_path(n: float) -> float:
    """Mean search path in a random binary tree of ``n`` rows."""
    return 0.0 if n < 2 else 2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n if n > 2 else 1.0


def grow_forest(rows: np.ndarray, space: np.ndarray, trees: int = 100, sample: int = 256,
                depth: int = 12, seed: int = 7) -> Forest:
    """Random isolation trees, each over ``sample`` of the normal ``rows``.

    Splits fall anywhere in the box that ``space`` (rows of any kind) spans, so
    a region without normal rows is cut off early and scores as anomalous.
    """
    rng = np.random.default_rng(seed)
    size = min(sample, len(rows))
    feature, split, child, path, roots = [], [], [], [], []

    def leaf(rows_here: int, level: int) -> None:
        feature.append(0)
        split.append(np.inf)
        child.append(-1)
        path.append(level + _mean_path(rows_here))

    for _ in range(trees):
        roots.append(len(feature))
        leaf(size, 0)
        if not size:
            continue
        todo = [(roots[-1], rows[rng.choice(len(rows), size, replace=False)], 0,
                 space.min(0), space.max(0))]
        while todo:
            node, here, level, low, high = todo.pop()
            wide = np.flatnonzero(high > low)
            if level == depth or len(here) < 2 or not len(wide):
                continue
            f = int(rng.choice(wide))
            at = rng.uniform(low[f], high[f])
            feature[node], split[node], child[node] = f, at, len(feature)
            left = here[:, f] <= at
            below, above = high.copy(), low.copy()
            below[f] = above[f] = at
            todo.append((len(feature), here[left], level + 1, low, below))
            leaf(int(left.sum()), level + 1)
            todo.append((len(feature), here[~left], level + 1, above, high))
            leaf(int((~left).sum()), level + 1)
    child = np.array(child)
    own = child < 0
    child[own] = np.flatnonzero(own)
    return Forest(np.array(feature), np.array(split), child, np.array(path), np.array(roots),
                  depth, max(_mean_path(size), 1e-9))


def anomaly(forest: Forest, rows: np.ndarray) -> np.ndarray:
    """Scores from 0 to 1; an anomalous row, isolated early, scores high."""
    total = np.zeros(len(rows))
    at = np.arange(len(rows))
    for root in forest.roots:
        node = np.full(len(rows), root)
        for _ in range(forest.depth):
            node = forest.child[node] + (rows[at, forest.feature[node]] > forest.split[node])
        total += forest.path[node]
    return 2.0 ** (-total / max(len(forest.roots), 1) / forest.scale)


def _columns(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
    return {c: batch.column(c).to_numpy() for c in STATISTICS}


def _box(rows: DataFrame) -> np.ndarray | None:
    """The least and the greatest value of each feature over all ``rows``."""
    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                values = features(_columns(batch))
                at = np.arange(values.shape[1])
                yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(values.min(0)), pa.array(values.max(0))], ["at", "low", "high"])

    found = rows.select(*STATISTICS).mapInArrow(ends, "at bigint, low double, high double") \
        .groupBy("at").agg(F.min("low"), F.max("high")).orderBy("at").collect()
    return np.array([[r[1] for r in found], [r[2] for r in found]]) if found else None


def _cutoff(rows: DataFrame, forest: Forest, loss: float) -> float:
    """The score that a share ``loss`` of all ``rows`` exceeds."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(anomaly(forest, features(_columns(batch))))], ["score"])

    scores = stored(rows.select(*STATISTICS).mapInArrow(score, "score double"))
    place = (scores.count() - 1) * loss
    found = [r[0] for r in scores.orderBy(F.desc("score")).offset(int(place)).limit(2).collect()]
    return found[0] + (found[-1] - found[0]) * (place - int(place))


def flag_anomalies(docs: DataFrame, labels: DataFrame, good: str = "quality", good_loss: float = 0.002,
                   default_cutoff: float = 0.6, trees: int = 100, tree_rows: int = 256) -> DataFrame:
    """Statistics, ``base_failed``, ``score`` and ``kept`` of every document.

    ``base_failed`` marks texts of fewer than 50 words, or with more than half
    of their words in repeated three-word windows; they are not kept.  Others
    are kept while their anomaly score is at most the cut-off.  The forest
    learns what is normal from the labelled documents whose ``good`` column is 1
    and which pass the base rules, and the cut-off lies where it loses
    ``good_loss`` of all of them.  Without such labels it learns from all
    documents and takes ``default_cutoff``.  An isolation forest grows each of
    its trees from few rows: those are drawn by id hash from all rows it learns
    from, while its splits span the values of all documents.  Null texts count as
    empty; rows with a null or repeated id are judged each by its own text.
    """
    stats = stored(rule_statistics(docs)).withColumn(
        "base_failed", F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words"))
    normal = labels.where(F.col(good) == 1).select("doc_id").distinct()
    known = stored(stats.where("NOT base_failed").join(normal, "doc_id", "left_semi"))
    labelled = not known.isEmpty()
    drawn = (known if labelled else stats).orderBy(F.xxhash64("doc_id"), *STATISTICS).limit(trees * tree_rows).toPandas()
    rows, space = features({c: drawn[c].to_numpy() for c in STATISTICS}), _box(stats)
    forest = grow_forest(rows, rows if space is None else space, trees, tree_rows)
    cutoff = _cutoff(known, forest, good_loss) if labelled else default_cutoff

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = anomaly(forest, features(_columns(batch)))
            failed = batch.column("base_failed").to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(score), pa.array(~failed & (score <= cutoff))],
                [*batch.schema.names, "score", "kept"])

    schema = StructType([*stats.schema, StructField("score", DoubleType()), StructField("kept", BooleanType())])
    return stats.mapInArrow(judge, schema)
