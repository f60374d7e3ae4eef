"""Text columns as numpy arrays: words, lines and their hashes.

Spark tasks hand over Arrow batches of whole texts.  These helpers look at the
UTF-8 bytes of many texts at once, so no step loops over words in Python.
Words are runs of bytes other than the ASCII white space characters space and
``\\t`` to ``\\r``; a null text has no words.  Texts are taken in blocks of about
half a megabyte, which bounds memory whatever the batch holds; a text is never cut.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import wraps
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 19
TEXTS_AT_ONCE = 500

Task = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def release_unused() -> None:
    """Return memory that Arrow and the C library hold without need to the system."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # not every C library has it
    if trim:
        trim(0)


def frees_memory(task: Task) -> Task:
    """``task``, which at its end returns unused memory to the system.

    Spark keeps Python workers for later tasks, and Arrow and the C library keep
    what they once held, so memory of finished stages would add up beside that of
    running ones.
    """
    @wraps(task)
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            yield from task(batches)
        finally:
            release_unused()

    return run

def slices(batches: Iterator[pa.RecordBatch], rows: int = TEXTS_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """The batches in parts of few rows, so that few texts are held as Python strings at once."""
    for batch in batches:
        for first in range(0, batch.num_rows, rows):
            yield batch.slice(first, rows)


SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

# Every ASCII character but letters and digits.
SIGNS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers (the splitmix64 finalizer)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_FOLDED = _BYTE.copy()
_FOLDED[65:91] = _BYTE[97:123]


class Block(NamedTuple):
    """Some rows of a batch: their numbers, and their texts' bytes end to end."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


class Spans(NamedTuple):
    """Words or lines of a block: text number in the block, byte range, hash."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def blocks(texts: pa.Array | pa.ChunkedArray, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """The texts of an Arrow column in blocks of about ``limit`` bytes."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    n = len(texts)
    if n == 0:
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset: texts.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), n)
        yield Block(first, last, data[offsets[first]: offsets[last]],
                    offsets[first: last + 1] - offsets[first])
        first = last


_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        size = max(n, BLOCK_BYTES + 1)
        for k, base in enumerate((_BASE, _INVERSE)):
            table = np.full(size, np.uint64(base), np.uint64)
            table[0] = 1
            _powers[k] = np.cumprod(table, dtype=np.uint64)
    return _powers[0], _powers[1]


class Hasher:
    """Hashes of any byte ranges of a block, from one running sum."""

    def __init__(self, data: np.ndarray, fold_case: bool = False):
        up, self.down = _power_tables(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        values = (_FOLDED if fold_case else _BYTE)[data]
        values *= up[: len(data)]
        np.cumsum(values, out=self.sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.down[start]
                   + (end - start).astype(np.uint64))


def words(block: Block, fold_case: bool = False, hasher: Hasher | None = None, apart: np.ndarray = SPACE) -> Spans:
    """All words of a block in order; ``fold_case`` lower-cases A to Z, ``apart`` marks the bytes between words."""
    inside = ~apart[block.data]
    edge = np.zeros(len(inside) + 1, bool)
    edge[block.offsets] = True
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1] | edge[1:-1]
    ends[:-1] &= ~inside[1:] | edge[1:-1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    row = np.searchsorted(block.offsets, start, side="right") - 1
    return Spans(row, start, end, (hasher or Hasher(block.data, fold_case))(start, end))


def lines(block: Block, hasher: Hasher) -> Spans:
    """All ``\\n``-separated lines of a block, empty ones included."""
    breaks = np.flatnonzero(block.data == 10)
    start = np.sort(np.concatenate([block.offsets[:-1], breaks + 1]))
    # A text that ends in a line break has an empty last line.
    count = np.diff(np.searchsorted(breaks, block.offsets)) + 1
    row = np.repeat(np.arange(len(block.offsets) - 1), count)
    stop = np.sort(np.concatenate([breaks, block.offsets[1:]]))
    return Spans(row, start, stop, hasher(start, stop))


def shingles(spans: Spans, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of each run of ``size`` words.

    A text of fewer words gives its whole word sequence as one shingle; one
    without words gives none.  Repeats are kept.
    """
    h, row = spans.hash, spans.row
    n = len(h)
    if n == 0:
        return row, h
    total = np.zeros(max(n - size + 1, 0), np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + h[k: n - size + 1 + k] if len(total) else total
    whole = row[: len(total)] == row[size - 1:] if len(total) else np.zeros(0, bool)
    counts = np.bincount(row)
    first = np.concatenate([[0], np.cumsum(counts)[:-1]])
    short = np.flatnonzero((counts > 0) & (counts < size))
    tail = np.full(len(short), np.uint64(size), np.uint64)
    for k in range(size - 1):
        more = counts[short] > k
        tail[more] = tail[more] * np.uint64(_INVERSE) + h[first[short[more]] + k]
    rows = np.concatenate([row[: len(total)][whole], short])
    values = mix(np.concatenate([total[whole], tail]))
    order = np.argsort(rows, kind="stable")
    return rows[order], values[order]
