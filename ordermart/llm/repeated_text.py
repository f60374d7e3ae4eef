"""Long byte strings that occur more than once in a corpus, found and removed.

Every window of ``length`` bytes is tied to an anchor: the position, among its
first bytes, whose next 16 bytes have the smallest hash.  Equal windows have
equal anchors, and neighbouring windows share one, so about one position in a
hundred stands for all.  Anchors followed by text that occurs nowhere else are
done.  Where all copies agree around an anchor, its windows all repeat.

For the rest, the edges of repeated passages, a merge sort of suffixes decides.
Tasks sort the suffixes that start at their anchors and exchange them as runs in
which each suffix drops the prefix it shares with the one before.  Loser trees
merge the runs and never compare a known common prefix again.  The common
prefixes of neighbours in the merged order, with the text before each anchor,
tell exactly which windows repeat.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm import text_arrays as ta
from ordermart.llm.groups import grouped, together, unused
from ordermart.operators.graph import stored, written

SEED_BYTES = 16
RUN_ROWS = 50_000

# A suffix with its rank among the contenders: (common prefix with the last winner, text, row).
_DONE = (-1, b"", -1)


def _anchors(block: ta.Block, length: int) -> tuple[np.ndarray, ...]:
    """Text number, anchor, first and last window start, core and frame hash.

    Positions are within the block.  The core is the text that all windows of an
    anchor surely hold from the anchor on; the frame is all their text.
    """
    reach = length // 2
    n = len(block.data)
    none = (np.zeros(0, np.int64),) * 4 + (np.zeros(0, np.uint64),) * 2
    if n < length:
        return none
    hasher = ta.Hasher(block.data)
    at = np.arange(n - SEED_BYTES + 1)
    seeds = (hasher.sums[at + SEED_BYTES] - hasher.sums[at]) * hasher.down[: len(at)]
    seeds ^= seeds >> np.uint64(29)
    seeds *= np.uint64(0xBF58476D1CE4E5B9)
    low = (seeds & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
    span = 1
    while span * 2 <= reach + 1:  # smallest of each 2, 4, 8 ... positions
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    more = reach + 1 - span
    low = np.minimum(low[: len(low) - more], low[more:]) if more else low
    sizes = np.diff(block.offsets)
    windows = np.maximum(sizes - length + 1, 0)
    if not windows.any():
        return none
    row = np.repeat(np.arange(len(sizes)), windows)
    start = np.arange(len(row)) + np.repeat(block.offsets[:-1] - (np.cumsum(windows) - windows), windows)
    anchor = (low[start] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.ones(len(row), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(row)) - 1
    row, anchor, lo, hi = row[first], anchor[first], start[first], start[last]
    core = hasher(anchor, anchor + length - reach)
    frame = ta.mix(hasher(lo, hi + length) + (anchor - lo).astype(np.uint64))
    return row, anchor, lo, hi, core, frame


def _read_anchors(docs: DataFrame, length: int) -> DataFrame:
    """(core, frame, key, place): ``place`` packs the anchor and its windows' distances."""
    @ta.frees_memory
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("key").to_numpy()
            for block in ta.blocks(batch.column("text")):
                row, anchor, lo, hi, core, frame = _anchors(block, length)
                place = (anchor - block.offsets[row]) << 24 | (anchor - lo) << 12 | (anchor - hi)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(core.view(np.int64)), pa.array(frame.view(np.int64)),
                     pa.array(keys[block.first + row]), pa.array(place)], ["core", "frame", "key", "place"])

    return docs.select("key", "text").mapInArrow(read, "core bigint, frame bigint, key bigint, place bigint")


def common_prefix(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix, of which ``known`` bytes need no look."""
    most = min(len(a), len(b))
    while known < most:
        x, y = a[known: known + 64], b[known: known + 64]
        if x != y:
            size = min(len(x), len(y))
            apart = int.from_bytes(x[:size], "big") ^ int.from_bytes(y[:size], "big")
            return known + size - (apart.bit_length() + 7) // 8
        known += 64
    return most


def merge_runs(runs: list[Iterator[tuple[int, bytes, int]]]) -> Iterator[tuple[int, bytes, int]]:
    """Merge sorted runs of (prefix shared with the one before, text, row) into one.

    A loser tree: every inner node keeps the loser of its match and how much the
    loser shares with the winner that passed.  Of two contenders, the one that
    shares more with the last winner is smaller; only equal shares look at text,
    and then only beyond the shared part.
    """
    size = 1 << max(len(runs) - 1, 0).bit_length()
    runs = [*runs, *[iter(())] * (size - len(runs))]

    def play(x: tuple, y: tuple) -> tuple[tuple, tuple]:
        """(winner, loser), the loser's share now being with the winner."""
        (share_x, text_x, _, _), (share_y, text_y, _, _) = x, y
        if share_x != share_y:
            return (x, y) if share_x > share_y else (y, x)
        if share_x < 0:
            return x, y
        share = common_prefix(text_x, text_y, share_x)
        if text_x[share:share + 1] <= text_y[share:share + 1]:
            return x, (share, *y[1:])
        return y, (share, *x[1:])

    def draw(run: int) -> tuple:
        return (*next(runs[run], _DONE), run)

    losers: list[tuple] = [()] * size

    def build(node: int) -> tuple:
        if node >= size:
            return draw(node - size)
        winner, losers[node] = play(build(2 * node), build(2 * node + 1))
        return winner

    winner = build(1)
    while winner[0] >= 0:
        yield winner[:3]
        run = winner[3]
        winner, node = draw(run), (run + size) // 2
        while node:
            winner, losers[node] = play(winner, losers[node])
            node //= 2


def front_code(texts: list[bytes]) -> tuple[np.ndarray, bytes]:
    """For sorted texts: what each shares with the one before, and the rest of each."""
    shared = np.zeros(len(texts), np.int32)
    for i in range(1, len(texts)):
        shared[i] = common_prefix(texts[i - 1], texts[i], 0)
    return shared, b"".join([t[s:] for t, s in zip(texts, shared.tolist())])


def read_run(shared: np.ndarray, sizes: np.ndarray, rest: bytes, first: int) -> Iterator[tuple[int, bytes, int]]:
    """The texts of a front-coded run, numbered from ``first``."""
    text, at = b"", 0
    for i, (share, size) in enumerate(zip(shared.tolist(), sizes.tolist())):
        text = text[:share] + rest[at: at + size - share]
        at += size - share
        yield share, text, first + i


def repeated_starts(shared: np.ndarray, before: list[bytes], near: np.ndarray, far: np.ndarray,
                    several: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Which windows repeat, as (suffix, distance from window start to anchor).

    Suffixes are in sorted order with what each shares with the one before.
    Windows that start ``d`` bytes ahead of two anchors are equal if the suffixes
    share ``length - d`` bytes and the ``d`` bytes before the anchors are equal.
    ``several`` marks suffixes that stand for equal copies.
    """
    n = len(before)
    reach = int(far.max(initial=0))
    left = np.zeros((n, reach), np.uint8)
    for i, text in enumerate(before):
        tail = np.frombuffer(text, np.uint8)[::-1]
        left[i, : len(tail)] = tail
    value = ta.mix(np.full(n, length, np.uint64))
    rows, distances = [], []
    for d in range(reach + 1):
        if d:
            value = ta.mix(value + left[:, d - 1] + np.uint64(1))
        here = np.flatnonzero((near <= d) & (d <= far))
        same_right = np.cumsum(shared < length - d).astype(np.uint64)[here]
        _, kind, count = np.unique(ta.mix(value[here] * np.uint64(3) + same_right), return_inverse=True,
                                   return_counts=True)
        hits = here[(count[kind] > 1) | several[here]]
        rows.append(hits)
        distances.append(np.full(len(hits), d))
    return np.concatenate(rows), np.concatenate(distances)


def _sorted_runs(affected: DataFrame, length: int, parts: int) -> DataFrame:
    """Sorted, front-coded runs of suffixes, cut by the hash of their cores."""
    names = ["shared", "sizes", "rest", "before", "facts"]

    @ta.frees_memory
    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []

        def flush() -> pa.RecordBatch:
            rows.sort()
            cuts = np.searchsorted([r[0] for r in rows], np.arange(parts + 1))
            out = []
            for part, (a, b) in enumerate(zip(cuts, cuts[1:])):
                if a < b:
                    shared, rest = front_code([r[1] for r in rows[a:b]])
                    facts = np.array([(*r[3:], len(r[2])) for r in rows[a:b]], np.int64)
                    out.append((part, shared.tobytes(), np.array([len(r[1]) for r in rows[a:b]], np.int32).tobytes(),
                                zlib.compress(rest, 1), zlib.compress(b"".join([r[2] for r in rows[a:b]]), 1),
                                facts.tobytes()))
            return pa.RecordBatch.from_arrays(
                [pa.array([o[0] for o in out], pa.int64()),
                 *(pa.array([o[k] for o in out], pa.binary()) for k in range(1, 6))], ["part", *names])

        for batch in batches:
            for key, text, asked in zip(batch.column("key").to_pylist(), batch.column("text"),
                                        batch.column("asked").to_pylist()):
                if asked:
                    data = text.as_py().encode()
                    for a in asked:
                        at, far, near = a["place"] >> 24, a["place"] >> 12 & 4095, a["place"] & 4095
                        rows.append((a["core"] % parts, data[at: at + length], data[at - far: at],
                                     key, at, near, far, a["several"]))
                if len(rows) >= RUN_ROWS:
                    yield flush()
                    rows = []
        if rows:
            yield flush()

    return affected.select("key", "text", "asked").mapInArrow(
        sort, "part bigint, " + ", ".join(f"{n} binary" for n in names))


def _edge_windows(runs: DataFrame, length: int) -> DataFrame:
    """(key, first, last): repeated windows at the edges of passages, by start."""
    @ta.frees_memory
    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in grouped(batches, "part"):
            readers, before, facts = [], [], []
            first = 0
            for run in part.to_pylist():
                own = np.frombuffer(run["facts"], np.int64).reshape(-1, 6)
                readers.append(read_run(np.frombuffer(run["shared"], np.int32), np.frombuffer(run["sizes"], np.int32),
                                        zlib.decompress(run["rest"]), first))
                ends = np.cumsum(own[:, 5])
                joined = zlib.decompress(run["before"])
                before += [joined[e - n: e] for e, n in zip(ends.tolist(), own[:, 5].tolist())]
                facts.append(own)
                first += len(own)
            shared, order = np.array([(share, row) for share, _, row in merge_runs(readers)], np.int64).T
            key, at, near, far, several, _ = np.concatenate(facts)[order].T
            row, distance = repeated_starts(shared, [before[i] for i in order], near, far, several > 0, length)
            alone = several[row] == 0
            starts = np.stack([key[row[alone]], at[row[alone]] - distance[alone]], 1)
            starts = starts[np.lexsort((starts[:, 1], starts[:, 0]))]
            new = np.ones(len(starts), bool)
            new[1:] = (starts[1:, 0] != starts[:-1, 0]) | (starts[1:, 1] > starts[:-1, 1] + 1)
            begin = np.flatnonzero(new)
            end = np.append(begin[1:], len(starts)) - 1 if len(starts) else begin
            yield pa.RecordBatch.from_arrays([pa.array(starts[begin, 0]), pa.array(starts[begin, 1]),
                                              pa.array(starts[end, 1])], ["key", "first", "last"])

    return together(runs, "part").mapInArrow(decide, "key bigint, first bigint, last bigint")


def with_key(docs: DataFrame) -> DataFrame:
    """``docs`` with ``key``, which tells texts of rows with null or repeated ids apart."""
    return docs.withColumn("key", F.xxhash64("doc_id", "text"))


def _joined(ranges: list[tuple[int, int]]) -> list[dict]:
    """Ranges that touch or overlap as one, by start."""
    joined: list[list[int]] = []
    for start, end in sorted(ranges):
        if joined and start <= joined[-1][1]:
            joined[-1][1] = max(joined[-1][1], end)
        else:
            joined.append([start, end])
    return [{"start": a, "end": b} for a, b in joined]


def repeated_spans(docs: DataFrame, length: int = 400) -> DataFrame:
    """Documents that hold a string of ``length`` bytes occurring elsewhere.

    ``docs`` has a ``key`` and ``text``.  Returns key, text, and ``spans``:
    the maximal byte ranges covered by ``length``-byte strings that also start
    at another place, in the same or another row, as (start, end) by start.
    Rows with equal key and text count as places of their own and come once.
    """
    anchors = stored(_read_anchors(docs, length))
    cores = anchors.groupBy("core").agg(F.count("*").alias("n"), F.min("frame").alias("low"), F.max("frame").alias("high"))
    hits = stored(anchors.join(cores.where("n > 1").selectExpr("core", "low = high AS alike"), "core"))
    frames = stored(hits.where("NOT alike").groupBy("core", "frame").agg(
        F.count("*").alias("copies"), F.min(F.struct("key", "place")).alias("one")))
    edges = frames.where("copies = 1").select("core").distinct()
    asked = stored(frames.join(edges, "core").select(
        "one.key", "one.place", "core", F.expr("if(copies > 1, 1L, 0L)").alias("several")))
    same = hits.where("alike").select("key", "place").union(
        hits.where("NOT alike").join(frames.where("copies > 1").select("core", "frame"), ["core", "frame"])
        .select("key", "place"))
    sure = same.groupBy("key").agg(F.collect_set("place").alias("sure"))
    asked_of = asked.groupBy("key").agg(F.collect_list(F.struct("place", "core", "several")).alias("asked"))
    affected = written(docs.select("key", "text").join(sure.join(asked_of, "key", "full"), "key").dropDuplicates(["key"]))
    parts = max(1, asked.count() // (2 * RUN_ROWS))
    edge = _edge_windows(_sorted_runs(affected, length, parts), length) \
        .groupBy("key").agg(F.collect_list(F.struct("first", "last")).alias("edge"))

    def unite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = []
            for sure_places, edges_found in zip(batch.column("sure").to_pylist(), batch.column("edge").to_pylist()):
                ranges = [((p >> 24) - (p >> 12 & 4095), (p >> 24) - (p & 4095) + length) for p in sure_places or ()]
                ranges += [(e["first"], e["last"] + length) for e in edges_found or ()]
                spans.append(_joined(ranges))
            kept = pa.array([bool(x) for x in spans])
            out = pa.RecordBatch.from_arrays(
                [batch.column("key"), batch.column("text"),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                ["key", "text", "spans"])
            yield out.filter(kept)

    return affected.drop("asked").join(edge, "key", "left").mapInArrow(
        unite, "key bigint, text string, spans array<struct<start: bigint, end: bigint>>")


def repeated_passages(docs: DataFrame, words: int, length: int = 400) -> DataFrame:
    """Like :func:`repeated_spans`, with repeated runs of more than ``words`` words as well.

    Such a run takes at least ``2 * words + 1`` bytes, so all lie in repeated
    strings of that length; there, every run of ``words + 1`` words is counted.
    """
    found = written(repeated_spans(docs, 2 * words + 1))

    @ta.frees_memory
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, spans = batch.column("key").to_numpy(), batch.column("spans").to_pylist()
            for block in ta.blocks(batch.column("text")):
                hasher = ta.Hasher(block.data)
                all_words = ta.words(block, hasher=hasher)
                ranges = np.array([(r, block.offsets[r] + s["start"], block.offsets[r] + s["end"])
                                   for r in range(block.last - block.first) for s in spans[block.first + r]], np.int64)
                first = np.searchsorted(all_words.start, ranges[:, 1])
                count = np.maximum(np.searchsorted(all_words.end, ranges[:, 2], side="right") - first - words, 0)
                row = np.repeat(ranges[:, 0], count)
                at = np.arange(len(row)) + np.repeat(first - (np.cumsum(count) - count), count)
                start, end = all_words.start[at], all_words.end[at + words]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[block.first + row]), pa.array(hasher(start, end).view(np.int64)),
                     pa.array(start - block.offsets[row]), pa.array(end - block.offsets[row])],
                    ["key", "run", "start", "end"])

    # Rows with equal key and text came once, but each is a place of its own.
    copies = docs.groupBy("key").agg(F.count("*").alias("copies")).where("copies > 1")
    places = stored(found.mapInArrow(runs, "key bigint, run bigint, start bigint, end bigint"))
    repeated = places.join(copies, "key", "left").groupBy("run").agg(F.sum(F.expr("coalesce(copies, 1L)")).alias("n")) \
        .where("n > 1").select("run")
    passages = places.join(repeated, "run").groupBy("key").agg(F.collect_list(F.struct("start", "end")).alias("passages"))
    lengthy = found.where(f"exists(spans, s -> s.end - s.start >= {length})").select("key")
    strings = repeated_spans(docs.join(lengthy, "key", "left_semi"), length).select("key", F.col("spans").alias("strings"))

    def unite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [_joined([(s["start"], s["end"]) for s in [*(a or ()), *(b or ())]])
                     for a, b in zip(batch.column("passages").to_pylist(), batch.column("strings").to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), batch.column("text"),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                ["key", "text", "spans"])

    return found.select("key", "text").join(passages.join(strings, "key", "full"), "key").mapInArrow(
        unite, "key bigint, text string, spans array<struct<start: bigint, end: bigint>>")


def without_spans(text: str, spans: list[dict]) -> bytes:
    """The text's UTF-8 bytes outside the given byte ranges."""
    data, parts, at = text.encode(), [], 0
    for span in spans:
        parts.append(data[at: span["start"]])
        at = span["end"]
    return b"".join([*parts, data[at:]])


def removal_digests(docs: DataFrame, length: int = 400) -> DataFrame:
    """What removing repeated strings leaves of each document.

    One row per input row: doc_id, n_bytes, n_removed, n_spans and kept_sha256
    (of the remaining bytes, in lowercase hexadecimal).  Null texts count as
    empty.  A row without id, and rows that repeat an id, are documents too.
    """
    docs = with_key(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = batch.column("spans").to_pylist()
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array([sum(s["end"] - s["start"] for s in x) for x in spans], pa.int64()),
                 pa.array([len(x) for x in spans], pa.int64()),
                 pa.array([hashlib.sha256(without_spans(t.as_py(), x)).hexdigest()
                           for t, x in zip(batch.column("text"), spans)])],
                ["key", "removed", "spans", "rest"])

    changed = repeated_spans(docs, length).mapInArrow(
        measure, "key bigint, removed bigint, spans bigint, rest string")
    whole = docs.select("doc_id", "key", F.octet_length("text").cast("bigint").alias("n_bytes"),
                        F.sha2(F.encode("text", "UTF-8"), 256).alias("all"))
    return whole.join(changed, "key", "left").select(
        "doc_id", "n_bytes", F.expr("coalesce(removed, 0L)").alias("n_removed"),
        F.expr("coalesce(spans, 0L)").alias("n_spans"), F.coalesce("rest", "all").alias("kept_sha256"))


def remove_repeats(docs: DataFrame, length: int = 400, words: int | None = None) -> DataFrame:
    """``docs`` with repeated strings of ``length`` bytes cut from ``text``.

    With ``words``, repeated runs of more than so many words go too, however short.
    Every copy goes, the first included.  A character of which a cut leaves only
    some bytes goes too.  Other columns and the number of rows stay.
    """
    columns, own, left = docs.columns, unused(docs, "text_key"), unused(docs, "text_left")
    keyed = docs.withColumn(own, F.xxhash64("doc_id", "text"))

    @ta.frees_memory
    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rest = [without_spans(t.as_py(), s).decode("utf-8", "ignore")
                    for t, s in zip(batch.column("text"), batch.column("spans").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(rest, pa.string())], [own, left])

    source = keyed.where("text IS NOT NULL").select(F.col(own).alias("key"), "text")
    spans = repeated_spans(source, length) if words is None else repeated_passages(source, words, length)
    rest = spans.mapInArrow(shorten, f"{own} bigint, {left} string")
    return keyed.join(rest, own, "left").withColumn("text", F.coalesce(left, "text")).select(columns)
