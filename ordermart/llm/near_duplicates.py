"""Documents that share most of their word shingles, grouped.

A SetSketch summarises a document's shingle set: each register holds, on an
exponential scale and within a fixed range, the smallest of the set's hash
values under its own hash function.  Sketches of parts merge by taking the larger register, and
similar sets agree in many registers.  Runs of registers (bands) find candidate
groups, a likelihood estimate from two sketches and the set sizes drops chance
meetings, and the full shingle sets decide every link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.llm import text_arrays as ta
from ordermart.llm.groups import grouped, smallest_linked, together, unused
from ordermart.operators.graph import connected_components, stored, written

BANDS, WIDTH = 20, 6
REGISTERS = BANDS * WIDTH
BASE, RATE = 1.12, 20.0

# A pair of the same cluster is compared if its estimated similarity to the
# cluster's other members does not fall below this.
LOOSE = 0.5

# Sets compared at once: documents, and shingles of them all.
PART_DOCS, PART_SHINGLES = 2048, 1 << 22

_rng = np.random.default_rng(20)
_FLIP = _rng.integers(0, 1 << 32, REGISTERS, dtype=np.uint32)
_TIMES = _rng.integers(0, 1 << 32, REGISTERS, dtype=np.uint32) | np.uint32(1)


def shingle_sets(block: ta.Block, size: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of every text of a block."""
    rows, values = ta.shingles(ta.words(block, fold_case=True), size)
    ends = np.searchsorted(rows, np.arange(len(block.offsets)))
    return [np.unique(values[a:b]) for a, b in zip(ends, ends[1:])]


def digest(values: np.ndarray) -> int:
    """One 64-bit number for a set of hashes, as a signed integer."""
    return int(ta.mix(ta.mix(values).sum(dtype=np.uint64, keepdims=True)).view(np.int64)[0])


def minima(values: np.ndarray) -> np.ndarray:
    """The smallest hash of a set under each register's hash function."""
    low = np.full(REGISTERS, np.uint32(0xFFFFFFFF))
    parts = values.astype(np.uint32)
    for first in range(0, len(parts), 4096):
        hashed = (parts[first: first + 4096, None] ^ _FLIP) * _TIMES
        np.minimum(low, hashed.min(0), out=low)
    return low


def registers(low: np.ndarray) -> np.ndarray:
    """Minima as SetSketch registers: exponential variates on a log scale, cut to a byte."""
    variate = -np.log1p(-(low.astype(float) + 0.5) / 2.0**32) / RATE
    return np.clip(np.floor(1 - np.log(variate) / np.log(BASE)), 0, 255).astype(np.uint8)


def estimate_similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Most likely Jaccard similarity of pairs, given registers (one row each) and sizes."""
    more, less = (a > b).sum(1), (a < b).sum(1)
    same = a.shape[1] - more - less
    u = size_a / (size_a + size_b)
    v = 1 - u
    top = np.minimum(u / v, v / u)
    chance = lambda x: np.clip(-np.log(1 - np.clip(x, 0, 1) * (BASE - 1) / BASE) / np.log(BASE), 1e-9, 1)
    best, found = np.full(len(a), -np.inf), np.zeros(len(a))
    for share in np.linspace(0, 1, 51):
        j = share * top
        p_more, p_less = chance(u - v * j), chance(v - u * j)
        score = more * np.log(p_more) + less * np.log(p_less) \
            + same * np.log(np.maximum(1 - p_more - p_less, 1e-9))
        better = score > best
        best[better], found[better] = score[better], j[better]
    return found


def links(sets: list[np.ndarray], percent: int, asked: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of sets with 100 * intersection >= percent * union, counted exactly.

    With ``asked``, only pairs with at least one asked set.  Intersections come
    from products of membership matrices over shingles that sets share, taken
    in blocks of sets of similar size.
    """
    size = np.array([len(s) for s in sets])
    order = np.argsort(size, kind="stable")
    size = size[order]
    values = np.concatenate([sets[i] for i in order])
    rows = np.repeat(np.arange(len(sets)), size)
    _, column, count = np.unique(values, return_inverse=True, return_counts=True)
    shared = count > 1
    number = np.cumsum(shared) - 1
    keep = shared[column]
    rows, column = rows[keep], number[column[keep]]
    by_column = np.argsort(column, kind="stable")
    rows, column = rows[by_column], column[by_column]
    step, width = 1024, 4096
    blocks = range(0, len(sets), step)
    counts = {(i, j): np.zeros((min(step, len(sets) - i), min(step, len(sets) - j)), np.float32)
              for i in blocks for j in blocks
              if i <= j and percent * size[j] <= 100 * size[min(i + step, len(sets)) - 1]}
    columns = int(shared.sum())
    for first in range(0, columns, width):
        a, b = np.searchsorted(column, [first, first + width])
        part = np.zeros((len(sets), min(width, columns - first)), np.float32)
        part[rows[a:b], column[a:b] - first] = 1
        for i, j in counts:
            counts[i, j] += part[i: i + step] @ part[j: j + step].T
    found = []
    for (i, j), both in counts.items():
        union = size[i: i + step, None] + size[None, j: j + step] - both
        x, y = np.nonzero(100 * both >= percent * union)
        found.append(np.stack([order[x[x + i < y + j] + i], order[y[x + i < y + j] + j]]))
    x, y = np.concatenate(found, 1)
    if asked is not None:
        x, y = x[asked[x] | asked[y]], y[asked[x] | asked[y]]
    return x, y


def _sketches(docs: DataFrame, size: int) -> DataFrame:
    @ta.frees_memory
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in ta.blocks(batch.column("text")):
                sets = shingle_sets(block, size)
                packed = registers(np.stack([minima(s) for s in sets]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(block.first, len(sets)),
                     pa.array([len(s) for s in sets], pa.int64()), pa.array([digest(s) for s in sets], pa.int64()),
                     pa.array([r.tobytes() for r in packed], pa.binary())],
                    ["doc_id", "n_shingles", "node", "sketch"])

    return docs.select("doc_id", "text").mapInArrow(
        sketch, "doc_id bigint, n_shingles bigint, node bigint, sketch binary")


def _meetings(rest: DataFrame, side: DataFrame, close: float) -> DataFrame:
    """Likely pairs among the sets of each band in ``rest``, which are unlike the band's hub.

    Bands of many sets are compared in pairs of parts of bounded size.  A set
    that is ``close`` to another needs no more comparisons: what is linked with
    it is also likely with the other.
    """
    parts = rest.groupBy("band").agg(F.count("*").alias("n")).where("n > 1") \
        .selectExpr("band", f"ceil(n / {PART_DOCS}) AS parts")
    rows = rest.join(parts, "band").withColumn("part", F.expr("pmod(xxhash64(node), parts)")) \
        .withColumn("with", F.explode(F.expr("sequence(0L, parts - 1)"))) \
        .select("node", "band", F.least("part", "with").alias("low"), F.greatest("part", "with").alias("high")).join(side, "node")

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in grouped(batches, "band", "low", "high"):
            node, size = group.column("node").to_numpy(), group.column("n_shingles").to_numpy()
            sketch = np.frombuffer(b"".join(group.column("sketch").to_pylist()), np.uint8).reshape(-1, REGISTERS)
            left, found = np.arange(len(node)), []
            while len(left) > 1:
                hub, left = left[0], left[1:]
                # Likely pairs agree in about half of the registers or more.
                at = np.flatnonzero((sketch[left] == sketch[hub]).sum(1) >= 0.4 * REGISTERS)
                if len(at):
                    near = estimate_similarity(sketch[left[at]], np.repeat(sketch[hub][None], len(at), 0),
                                               size[left[at]], np.full(len(at), size[hub]))
                    likely = left[at[near >= LOOSE]]
                    found.append(np.stack([likely, np.full(len(likely), hub)]))
                    left = np.delete(left, at[near >= close])
            if found:
                # As many pairs as keep likely sets connected, however many are alike.
                low = smallest_linked(len(node), *np.concatenate(found, 1))
                moved = low != np.arange(len(node))
                yield pa.RecordBatch.from_arrays([pa.array(node[moved]), pa.array(node[low[moved]])], ["a", "b"])

    return together(rows, "band", "low", "high").mapInArrow(meet, "a bigint, b bigint")


def _clusters(nodes: DataFrame, percent: int) -> DataFrame:
    """Distinct sets that may be linked, by cluster: (node, component).

    All sets of a band are compared with its smallest, the hub, and those not
    close to it with each other.
    """
    # Distances of sets obey the triangle inequality; a tenth is for the estimates' error.
    close = LOOSE + 1 - percent / 100 + 0.1
    keys = F.array(*[F.xxhash64(F.lit(i), F.substring("sketch", i * WIDTH + 1, WIDTH)) for i in range(BANDS)])
    banded = nodes.select("node", F.explode(keys).alias("band"))
    shared = banded.groupBy("band").agg(F.min("node").alias("hub"), F.max("node").alias("other")) \
        .where("hub != other").select("band", "hub")
    stars = stored(banded.join(shared, "band").where("node != hub").select("node", "hub", "band"))
    side = nodes.select("node", "sketch", "n_shingles")
    pairs = stars.select("node", "hub").distinct().join(side, "node").join(side.toDF("hub", "hub_sketch", "hub_size"), "hub")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, REGISTERS)
                        for c in ("sketch", "hub_sketch"))
                size_a, size_b = (batch.column(c).to_numpy() for c in ("n_shingles", "hub_size"))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("node"), batch.column("hub"), pa.array(estimate_similarity(a, b, size_a, size_b))],
                    ["node", "hub", "near"])

    judged = stored(pairs.mapInArrow(judge, "node bigint, hub bigint, near double"))
    rest = stored(stars.join(judged.where(F.col("near") < close).select("node", "hub"), ["node", "hub"]).select("band", "node"))
    likely = judged.where(F.col("near") >= LOOSE).select(F.col("node").alias("a"), F.col("hub").alias("b"))
    return connected_components(likely.union(_meetings(rest, side, close)))


def _compare(rows: DataFrame, percent: int) -> DataFrame:
    """Links within each (component, part, turn): one edge from a set to the smallest it reaches."""
    @ta.frees_memory
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in grouped(batches, "component", "part", "turn"):
            if group.num_rows > 1:
                sets = [np.frombuffer(s, np.uint64) for s in group.column("shingles").to_pylist()]
                node, asked = group.column("node").to_numpy(), group.column("asked").to_numpy()
                x, y = links(sets, percent, asked)
                low = smallest_linked(len(sets), x, y)
                moved = low != np.arange(len(sets))
                yield pa.RecordBatch.from_arrays([pa.array(node[moved]), pa.array(node[low[moved]])], ["a", "b"])

    return together(rows, "component", "part", "turn").mapInArrow(compare, "a bigint, b bigint")


def _exact_edges(sets: DataFrame, percent: int) -> DataFrame:
    """Edges that connect all linked sets of each cluster.

    A cluster is compared in parts of bounded size.  If a cluster has several
    parts, most of its sets join one group within their parts and through the
    parts' best connected sets; only the others are then compared with every
    part.  No link between two sets of different groups is left out.
    """
    sizes = sets.groupBy("component").agg(F.expr(
        f"greatest(ceil(count(*) / {PART_DOCS}), ceil(sum(length(shingles)) / {8 * PART_SHINGLES}))").alias("parts"))
    rows = stored(sets.join(sizes, "component").withColumn("part", F.expr("pmod(xxhash64(node), parts)"))
                  .withColumn("turn", F.lit(0).cast("bigint")).withColumn("asked", F.lit(True)))
    edges = stored(_compare(rows, percent))
    large = rows.where("parts > 1")
    if large.isEmpty():
        return edges
    degree = edges.groupBy(F.col("b").alias("node")).agg(F.count("*").alias("degree"))
    hubs = large.join(degree, "node").groupBy("component", "part").agg(F.max_by("node", "degree").alias("node"))
    hub_rows = large.join(hubs.select("node"), "node").withColumn("part", F.lit(-1).cast("bigint"))
    edges = stored(edges.union(_compare(hub_rows.select(rows.columns), percent)))
    group = connected_components(edges)
    labelled = large.join(group.toDF("node", "group"), "node", "left") \
        .withColumn("group", F.coalesce("group", "node"))
    main = labelled.groupBy("component", "group").agg(F.count("*").alias("n")) \
        .groupBy("component").agg(F.max_by("group", "n").alias("main"))
    labelled = stored(labelled.join(main, "component"))
    rest = labelled.where("group != main")
    turns = rest.groupBy("component").agg(F.expr(f"ceil(count(*) / {PART_DOCS})").alias("turns"))
    asked = rest.join(turns, "component").withColumn("turn", F.expr("pmod(xxhash64(node, 1), turns)")) \
        .withColumn("part", F.explode(F.expr("sequence(0L, parts - 1)")))
    others = labelled.join(turns, "component").withColumn("turn", F.explode(F.expr("sequence(0L, turns - 1)"))) \
        .withColumn("asked", F.lit(False))
    return edges.union(_compare(asked.select(rows.columns).union(others.select(rows.columns)), percent))


def keep_one_of_each(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of :func:`near_duplicates`, that of the smallest id.

    Rows that share an id are told apart by their texts: different shingle sets
    all stay, and of rows equal in id and set one does.  Rows without words or
    without id all stay.
    """
    groups = near_duplicates(docs, size, percent).where("n_shingles > 0 AND doc_id IS NOT NULL")
    found = written(groups.groupBy("doc_id").agg(F.count("*").alias("rows"), F.every("kept").alias("kept"))
                    .where("rows > 1 OR NOT kept"))
    several = found.where("rows > 1").select("doc_id")
    worded = F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]") & F.col("doc_id").isNotNull(), F.lit(False))
    once = docs.where(worded).join(found.select("doc_id"), "doc_id", "left_anti").select(docs.columns)
    columns, name = docs.columns, unused(docs, "set_digest")

    def add_digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in ta.blocks(batch.column("text")):
                sets = shingle_sets(block, size)
                rows = batch.slice(block.first, len(sets))
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.array([digest(s) for s in sets], pa.int64())], [*columns, name])

    schema = T.StructType([*docs.schema.fields, T.StructField(name, T.LongType())])
    repeated = docs.where(worded).join(several, "doc_id", "left_semi").select(docs.columns).mapInArrow(add_digest, schema)
    kept = groups.join(several, "doc_id", "left_semi").where("kept").select("doc_id", F.col("set_digest").alias(name)).distinct()
    return docs.where(~worded).union(once).union(repeated.join(kept, ["doc_id", name], "left_semi").dropDuplicates(["doc_id", name]).select(docs.columns))


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The group of near-duplicates each document belongs to.

    Words are runs of characters other than ASCII white space, with A to Z
    lower-cased; a document's set holds its distinct shingles of ``size`` words,
    or its whole word sequence if it is shorter.  Two documents are linked if
    their sets' intersection is at least ``percent`` of the union.  Returns
    one row per input row: doc_id, n_shingles, component_id (smallest doc_id
    reachable over links, itself included), kept (doc_id = component_id) and
    set_digest (equal for equal sets).  Documents without words, with null text
    or with null id are linked with nothing.  Rows that repeat an id are taken
    as documents of their own texts.
    """
    sketches = stored(_sketches(docs, size))
    nodes = stored(sketches.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("node").agg(
        F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch")))
    members = _clusters(nodes, percent).join(nodes.select("node", "first_id"), "node")

    @ta.frees_memory
    def read_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in ta.blocks(batch.column("text")):
                sets = shingle_sets(block, size)
                rows = batch.slice(block.first, len(sets))
                # A repeated id may bring another text than the one wanted.
                own = pa.array([len(s) > 0 and digest(s) == n for s, n in zip(sets, rows.column("node").to_pylist())])
                yield pa.RecordBatch.from_arrays(
                    [rows.column("component").filter(own), rows.column("node").filter(own),
                     pa.array([s.tobytes() for s in sets], pa.binary()).filter(own)],
                    ["component", "node", "shingles"])

    wanted = docs.select(F.col("doc_id").alias("first_id"), "text").join(members, "first_id") \
        .select("component", "node", "text").mapInArrow(read_sets, "component bigint, node bigint, shingles binary")
    edges = _exact_edges(wanted.dropDuplicates(["node"]), percent)
    groups = stored(connected_components(edges).join(nodes.select("node", "first_id"), "node"))
    smallest = groups.groupBy("component").agg(F.min("first_id").alias("component_id"))
    ids = groups.join(smallest, "component").select("node", "component_id") \
        .union(nodes.join(groups, "node", "left_anti").select("node", "first_id"))
    linked = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL").join(ids, "node")
    alone = sketches.where("n_shingles = 0 OR doc_id IS NULL").withColumn("component_id", F.col("doc_id"))
    result = ["doc_id", "n_shingles", "component_id", F.expr("doc_id <=> component_id").alias("kept"),
              F.col("node").alias("set_digest")]
    return linked.select(result).union(alone.select(result))
