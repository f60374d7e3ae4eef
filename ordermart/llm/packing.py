"""Packing documents into fixed-length training sequences of even cost.

A document's attention cost is estimated as linear plus quadratic in its
length.  Documents go, longest first, to the cheapest sequence with room.  Each
window of documents is packed on its own inside its task: nothing is shuffled,
and a lost task packs the same window again.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from ordermart.llm import text_arrays as ta
from ordermart.llm.bpe import WordBpe, encoder, read_definition

WINDOW_TOKENS = 1 << 21


def pack(lengths: np.ndarray, capacity: int = 4096, linear: float = 1.0,
         quadratic: float = 1 / 4096) -> np.ndarray:
    """Cut documents of these lengths into pieces and place them.

    Returns rows of (document, start, length, sequence, offset).  The tokens
    fill whole sequences of ``capacity``, and the rest fills sequences whose
    lengths are powers of two, so nothing is padded.  A document longer than a
    sequence fills whole ones first.  A document that fits nowhere is cut at the
    roomiest sequence's end.  Empty documents take no part.
    """
    total = int(lengths.sum())
    whole = lengths // capacity
    pieces = [np.stack([np.repeat(np.arange(len(lengths)), whole),
                        (np.arange(whole.sum()) - np.repeat(np.cumsum(whole) - whole, whole)) * capacity,
                        np.full(whole.sum(), capacity), np.arange(whole.sum()),
                        np.zeros(whole.sum(), np.int64)], 1)]
    first = int(whole.sum())
    rest = lengths % capacity
    tail = total % capacity
    sizes = [capacity] * (total // capacity - first) + \
        [1 << b for b in range(capacity.bit_length(), -1, -1) if tail >> b & 1]
    size = np.array(sizes, np.int64)
    room, cost = size.copy(), np.zeros(len(size))
    placed = []
    for doc in np.argsort(-rest, kind="stable"):
        left = int(rest[doc])
        start = int(lengths[doc]) - left
        while left:
            fits = np.where(room >= left, cost, np.inf)
            at = int(fits.argmin())
            if room[at] < left:
                at = int(room.argmax())
            n = min(left, int(room[at]))
            placed.append((doc, start, n, first + at, size[at] - room[at]))
            room[at] -= n
            cost[at] += linear * n + quadratic * n * n
            start, left = start + n, left - n
    return np.concatenate([*pieces, np.array(placed, np.int64).reshape(-1, 5)])


def _as_bytes(bpe: WordBpe, ids: bytes) -> bytes:
    return ids


def pack_documents(docs: DataFrame, tokenizer_path: str, end_token: int = 2, capacity: int = 4096,
                   with_ids: bool = True, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The pieces of every document with their place in the packed sequences.

    Columns: ``key``, start, length, ids_crc32 (of the piece's ids as
    little-endian unsigned 32-bit numbers), doc_tokens, sequence_id, offset and,
    if ``with_ids``, the ids as bytes.  A document is its tokens and
    ``end_token``, so a null or empty text is that token alone.  Sequences are
    full, except that those whose length is a lower power of two hold the rest
    of a window.
    """
    definition = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer_path))
    names = [key, "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]

    @ta.frees_memory
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = encoder(definition.value, _as_bytes)
        end = np.array([end_token], "<u4").tobytes()
        next_sequence = TaskContext.get().partitionId() << 40
        keys, held, size = [], [], 0

        def flush() -> pa.RecordBatch:
            nonlocal next_sequence
            lengths = np.array([len(h) // 4 for h in held], np.int64)
            rows = pack(lengths, capacity)
            parts = [held[d][4 * s: 4 * (s + n)] for d, s, n in rows[:, :3].tolist()]
            sequence = rows[:, 3] + next_sequence
            next_sequence = int(sequence.max()) + 1
            columns = [pa.concat_arrays(keys).take(pa.array(rows[:, 0])), pa.array(rows[:, 1]), pa.array(rows[:, 2]),
                       pa.array([zlib.crc32(p) for p in parts], pa.int64()),
                       pa.array(lengths[rows[:, 0]]), pa.array(sequence), pa.array(rows[:, 4])]
            if with_ids:
                columns.append(pa.array(parts, pa.binary()))
            return pa.RecordBatch.from_arrays(columns, names + ["ids"] * with_ids)

        for batch in ta.slices(batches):
            held += [b"".join(ids) + end for ids in encoded([t or "" for t in batch.column(1).to_pylist()])]
            keys.append(batch.column(0))
            size += sum(map(len, held[-batch.num_rows:])) // 4
            if size >= WINDOW_TOKENS:
                yield flush()
                keys, held, size = [], [], 0
        if held:
            yield flush()

    kind = docs.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, " + ", ".join(f"`{n}` bigint" for n in names[1:]) + ", ids binary" * with_ids
    return docs.select(key, text).mapInArrow(place, schema)
