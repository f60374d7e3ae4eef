"""The documents that match each query text best, by weighted terms.

Terms are runs of ASCII letters and digits and of all other characters beyond
ASCII, with A to Z lower-cased.  A document's score adds, for each term of the
query, repeats included, the term's weight (rare terms weigh more) times how
saturated the document is with it (long documents less).

Each task folds a document's saturations into a sketch of hashed coordinates that
keep their maxima.  Looking up all queries at once in the sketches gives scores
that no document exceeds.  For each query, documents are scored exactly in
descending order of that bound, until it falls below the best scores found.
Terms are told apart by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.llm import text_arrays as ta

# Queries answered in one pass over the documents, which bounds a task's memory.
QUERIES_AT_ONCE = 4096

COORDINATES = 1024
_DOCS_AT_ONCE = 512
_SCORED_AT_ONCE = 16


class Queries(NamedTuple):
    """Distinct terms of all queries, sorted by hash, and each query's terms with repeats."""

    ids: list
    terms: np.ndarray
    places: list[np.ndarray]
    times: list[np.ndarray]


def _terms(block: ta.Block) -> ta.Spans:
    return ta.words(block, fold_case=True, apart=ta.SIGNS)


def _read_queries(rows: list) -> Queries:
    held = [np.unique(np.concatenate([_terms(b).hash for b in ta.blocks(pa.array([text]))]), return_counts=True)
            for _, text in rows]
    terms = np.unique(np.concatenate([h for h, _ in held])) if held else np.zeros(0, np.uint64)
    return Queries([i for i, _ in rows], terms, [np.searchsorted(terms, h) for h, _ in held], [n for _, n in held])


def _counted_terms(block: ta.Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text number, hash and occurrences of each text's distinct terms, and all texts' lengths in terms."""
    spans = _terms(block)
    order = np.lexsort((spans.hash, spans.row))
    row, value = spans.row[order], spans.hash[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (value[1:] != value[:-1])
    start = np.flatnonzero(new)
    return row[start], value[start], np.diff(np.append(start, len(row))), \
        np.bincount(spans.row, minlength=len(block.offsets) - 1)


def _known(terms: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which hashes are query terms, and the places of those."""
    at = np.minimum(np.searchsorted(terms, value), max(len(terms) - 1, 0))
    known = np.flatnonzero(terms[at] == value) if len(terms) else np.zeros(0, np.int64)
    return known, at[known]


def _statistics(docs: DataFrame, terms: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Documents with a term, all their terms, and in how many documents each query term occurs."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(len(shared.value) + 2, np.int64)
        for batch in batches:
            for block in ta.blocks(batch.column(0)):
                _, value, _, length = _counted_terms(block)
                held[:-2] += np.bincount(_known(shared.value, value)[1], minlength=len(held) - 2)
                held[-2:] += (length > 0).sum(), length.sum()
        at = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(held[at])], ["place", "n"])

    total = np.zeros(len(terms) + 2, np.int64)
    for place, n in docs.select("text").mapInArrow(count, "place bigint, n bigint") \
            .groupBy("place").agg(F.sum("n")).collect():
        total[place] = n
    return int(total[-2]), int(total[-1]), total[:-2]


class _Best:
    """The highest scores met for each query, and the least that can still change them."""

    def __init__(self, queries: int, k: int):
        self.score = np.zeros((queries, k), np.int64)
        self.doc = np.full((queries, k), np.iinfo(np.int64).max)

    def may_enter(self, query: int, bounds: np.ndarray, docs: np.ndarray) -> np.ndarray:
        least, last = self.score[query, -1], self.doc[query, -1]
        return (bounds > least) | ((bounds == least) & (docs < last) & (bounds > 0))

    def add(self, query: int, scores: np.ndarray, docs: np.ndarray) -> None:
        keep = scores > 0
        scores = np.concatenate([self.score[query], scores[keep]])
        docs = np.concatenate([self.doc[query], docs[keep]])
        first = np.lexsort((docs, -scores))[: self.score.shape[1]]
        self.score[query], self.doc[query] = scores[first], docs[first]


def _search_block(ids: np.ndarray, block: ta.Block, queries: Queries, weights: np.ndarray, folded: np.ndarray,
                  n_docs: int, n_terms: int, best: _Best) -> None:
    """Take the documents of one block into the best of each query."""
    row, value, times, length = _counted_terms(block)
    spread = 100 - 75 + 75 * length.astype(np.int64) * n_docs // max(n_terms, 1)
    filled = 1_000_000_000 * times // (1000 * times + 8 * spread[row])
    for first in range(0, len(length), _DOCS_AT_ONCE):
        own = slice(*np.searchsorted(row, [first, first + _DOCS_AT_ONCE]))
        if own.start < own.stop:
            _search_docs(ids[first: first + _DOCS_AT_ONCE], row[own] - first, value[own], filled[own],
                         queries, weights, folded, best)


def _search_docs(ids: np.ndarray, row: np.ndarray, value: np.ndarray, filled: np.ndarray,
                 queries: Queries, weights: np.ndarray, folded: np.ndarray, best: _Best) -> None:
    sketch = np.zeros((len(ids), COORDINATES))
    np.maximum.at(sketch.reshape(-1), row * COORDINATES + (value % np.uint64(COORDINATES)).astype(np.int64),
                  filled.astype(np.float64))
    bounds = (sketch @ folded).astype(np.int64)  # exact: all sums stay below 2**53

    known, place = _known(queries.terms, value)
    row, filled = row[known], np.append(filled[known], 0)
    start = np.searchsorted(row, np.arange(len(ids) + 1)).tolist()

    def score(doc: int, places: np.ndarray, weight: np.ndarray) -> int:
        held = place[start[doc]: start[doc + 1]]
        if not len(held):
            return 0
        at = np.minimum(np.searchsorted(held, places), len(held) - 1)
        return int(np.where(held[at] == places, filled[start[doc] + at], 0) @ weight)

    top = bounds.max(0)
    for query in np.flatnonzero((top >= best.score[:, -1]) & (top > 0)).tolist():
        bound = bounds[:, query]
        left = np.flatnonzero(best.may_enter(query, bound, ids))
        left = left[np.lexsort((ids[left], -bound[left]))]
        places = queries.places[query]
        weight = weights[places] * queries.times[query]
        while len(left):
            now, left = left[:_SCORED_AT_ONCE], left[_SCORED_AT_ONCE:]
            best.add(query, np.array([score(d, places, weight) for d in now.tolist()], np.int64), ids[now])
            left = left[best.may_enter(query, bound[left], ids[left])]


def _answers(docs: DataFrame, rows: list, item_type: str, k: int) -> DataFrame:
    queries = _read_queries(rows)
    n_docs, n_terms, counts = _statistics(docs, queries.terms)
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in counts.tolist()], np.int64)
    shared = docs.sparkSession.sparkContext.broadcast((queries, weights))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weights = shared.value
        folded = np.zeros((COORDINATES, len(queries.ids)))
        coordinate = (queries.terms % np.uint64(COORDINATES)).astype(np.int64)
        for query, (places, times) in enumerate(zip(queries.places, queries.times)):
            np.add.at(folded[:, query], coordinate[places], weights[places] * times)
        best = _Best(len(queries.ids), k)
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for block in ta.blocks(batch.column("text")):
                _search_block(ids[block.first: block.last], block, queries, weights, folded, n_docs, n_terms, best)
        query, place = np.nonzero(best.score)
        yield pa.RecordBatch.from_arrays(
            [pa.array(query), pa.array(best.doc[query, place]), pa.array(best.score[query, place])],
            ["query", "doc_id", "score"])

    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    names = docs.sparkSession.createDataFrame(list(enumerate(queries.ids)), f"query bigint, item_id {item_type}")
    return docs.select("doc_id", "text").where("doc_id IS NOT NULL") \
        .mapInArrow(search, "query bigint, doc_id bigint, score bigint") \
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """item_id, rank, doc_id and score of the ``k`` best documents for each row of ``items``.

    Both tables hold ``text``; ``docs`` holds ``doc_id``, ``items`` holds
    ``item_id``.  Only scores above 0 count, and equal scores rank by doc_id.
    Null and empty texts have no terms: such items have no rows here, and such
    documents never match.  Documents without id count in the statistics, but
    are not returned.  Repeated documents rank one after the other; each
    repeated item is answered on its own.  Items are taken in blocks, each in
    two passes over the documents.
    """
    items = items.select("item_id", "text").where("text IS NOT NULL")
    kind = items.schema["item_id"].dataType.simpleString()
    parts = -(-items.count() // QUERIES_AT_ONCE)
    found = docs.sparkSession.createDataFrame([], f"item_id {kind}, rank int, doc_id bigint, score bigint")
    for part in range(parts):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part)
        found = found.union(_answers(docs, [tuple(r) for r in block.collect()], kind, k))
    return found
