"""Embeddings that point almost the same way, grouped.

A forest of random-projection trees proposes neighbours: each tree halves the
vectors again and again by their projection on a random direction, and a vector
close to a cut goes both ways.  Vectors that meet in a leaf of any tree are
compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.groups import grouped, smallest_linked, together
from ordermart.operators.graph import connected_components, stored

PART_ROWS = 4096


class Tree(NamedTuple):
    """Node ``i`` sends a vector to node ``2 i + 1`` (low side), ``2 i + 2``, or both."""

    directions: np.ndarray
    cuts: np.ndarray
    depth: int


def grow_tree(sample: np.ndarray, depth: int, seed: int) -> Tree:
    """Cut unit vectors at the median of random directions, ``depth`` times."""
    rng = np.random.default_rng(seed)
    nodes = (1 << depth) - 1
    directions = rng.standard_normal((nodes, sample.shape[1])).astype(np.float32)
    directions /= np.linalg.norm(directions, axis=1, keepdims=True)
    cuts = np.zeros(nodes)
    held = {0: sample}
    for node in range(nodes):
        here = held.pop(node)
        along = here @ directions[node]
        cuts[node] = np.median(along) if len(here) else 0
        if 2 * node + 2 < nodes:
            held[2 * node + 1], held[2 * node + 2] = here[along <= cuts[node]], here[along > cuts[node]]
    return Tree(directions, cuts, depth)


def leaves(tree: Tree, units: np.ndarray, spill: float) -> tuple[np.ndarray, np.ndarray]:
    """(vector, leaf) pairs; a vector within ``spill`` of a cut is on both sides."""
    rows, nodes = np.arange(len(units)), np.zeros(len(units), np.int64)
    for _ in range(tree.depth):
        along = np.einsum("ij,ij->i", units[rows], tree.directions[nodes]) - tree.cuts[nodes]
        low, high = along <= spill, along > -spill
        rows, nodes = np.concatenate([rows[low], rows[high]]), \
            np.concatenate([2 * nodes[low] + 1, 2 * nodes[high] + 2])
    return rows, nodes


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Rows of length one in double precision, safe for very large and small numbers."""
    vectors = vectors.astype(float)
    vectors /= np.abs(vectors).max(1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def linked_pairs(units: np.ndarray, least: float, leaf: int, memberships: list[np.ndarray],
                 side: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows with cosine ``least`` or more, each in one leaf of the forest only.

    A pair counts in the smallest leaf that both rows are in; ``memberships`` has
    each row's leaves.  With ``side``, only pairs of different sides.
    """
    row = np.repeat(np.arange(len(units)), [len(m) for m in memberships])
    other = np.concatenate(memberships)
    row, other = row[other < leaf], other[other < leaf]
    names, column = np.unique(other, return_inverse=True)
    earlier = np.zeros((len(units), len(names)), np.float32)
    earlier[row, column] = 1
    for first in range(0, len(units), 512):
        near = units[first: first + 512] @ units[first:].T >= least
        near &= earlier[first: first + 512] @ earlier[first:].T == 0
        x, y = np.nonzero(near)
        x, y = x + first, y + first
        keep = x < y if side is None else (x < y) & (side[x] != side[y])
        yield x[keep], y[keep]


def near_vectors(table: DataFrame, least: float = 0.9, trees: int = 10, leaf_rows: int = 500,
                 spill: float = 0.03, max_sample: int = 20_000) -> DataFrame:
    """Links and groups of embeddings by cosine similarity.

    Returns one row per input row: vec_id, n_links (other rows with cosine
    ``least`` or more), component_id (smallest vec_id reachable over links, itself
    included) and kept (vec_id = component_id).  A vector that is null or zero,
    holds a null or non-finite component, or has no id links with nothing.
    Vectors are compared with those of their own length.  Equal vectors are compared once and all count.
    The cuts come from at most ``max_sample`` vectors, those with the smallest
    hashes; every vector is indexed.
    """
    element = table.schema["embedding"].dataType.elementType.simpleString()
    number = {"float": np.float32}.get(element, np.float64)
    sound = "embedding IS NOT NULL AND vec_id IS NOT NULL AND size(embedding) > 0 AND forall(embedding, " \
            "x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity')) AND exists(embedding, x -> x != 0)"
    rows = table.select("vec_id", F.when(F.expr(sound), F.xxhash64("embedding")).alias("node"), "embedding")
    compared = rows.where("node IS NOT NULL")
    found = rows.where("node IS NULL").select(
        "vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"))
    # One row per length, of which there are as many as embedding models.
    for size, in compared.select(F.size("embedding")).distinct().collect():
        found = found.union(_of_one_length(
            compared.where(F.size("embedding") == size), number, least, trees, leaf_rows, spill, max_sample))
    return found.withColumn("kept", F.expr("vec_id <=> component_id"))


def _of_one_length(rows: DataFrame, number: type, least: float, trees: int, leaf_rows: int, spill: float,
                   max_sample: int) -> DataFrame:
    nodes = rows.groupBy("node").agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("first_id"), F.first("embedding").alias("embedding"))
    nodes = stored(nodes)
    total = nodes.count()
    sample = np.array([r[0] for r in nodes.orderBy("node").limit(max_sample).select("embedding").collect()], float)
    # Leaves of the sample keep a few rows, so that medians mean something.
    depth = max(0, int(np.ceil(np.log2(max(min(total / leaf_rows, len(sample) / 16), 1)))))
    forest = [grow_tree(_unit(sample), depth, seed) for seed in range(trees)] if total else []
    shared = rows.sparkSession.sparkContext.broadcast(forest)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 2000):
                part = batch.slice(start, 2000)
                vectors = np.array(part.column("embedding").to_pylist(), number)
                units = _unit(vectors)
                found = [leaves(tree, units, spill) for tree in shared.value]
                row = np.concatenate([r for r, _ in found])
                leaf = np.concatenate([(k << 40) + n for k, (_, n) in enumerate(found)])
                order = np.lexsort((leaf, row))
                row, leaf = row[order], leaf[order]
                ends = np.searchsorted(row, np.arange(len(units) + 1))
                member = [leaf[a:b].tobytes() for a, b in zip(ends, ends[1:])]
                data = [v.tobytes() for v in vectors]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(leaf), part.column("node").take(pa.array(row)), part.column("copies").take(pa.array(row)),
                     pa.array([member[i] for i in row], pa.binary()), pa.array([data[i] for i in row], pa.binary())],
                    ["leaf", "node", "copies", "leaves", "vector"])

    indexed = stored(nodes.mapInArrow(index, "leaf bigint, node bigint, copies bigint, leaves binary, vector binary"))
    # A leaf of many rows is compared in pairs of parts.
    parts = indexed.groupBy("leaf").agg(F.expr(f"ceil(count(*) / {PART_ROWS})").alias("parts"))
    placed = indexed.join(parts, "leaf").withColumn("part", F.expr("pmod(xxhash64(node), parts)")) \
        .withColumn("other", F.explode(F.expr("sequence(0L, parts - 1)"))) \
        .withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in grouped(batches, "leaf", "low", "high"):
            n = group.num_rows
            if n < 2:
                continue
            units = _unit(np.frombuffer(b"".join(group.column("vector").to_pylist()), number).reshape(n, -1))
            own = [np.frombuffer(m, np.int64) for m in group.column("leaves").to_pylist()]
            low, high, part = (group.column(c).to_numpy() for c in ("low", "high", "part"))
            side = part if low[0] != high[0] else None
            copies, node = group.column("copies").to_numpy(), group.column("node").to_numpy()
            count, label = np.zeros(n, np.int64), np.arange(n)
            for x, y in linked_pairs(units, least, int(group.column("leaf")[0].as_py()), own, side):
                count += np.bincount(x, copies[y], n).astype(np.int64) + np.bincount(y, copies[x], n).astype(np.int64)
                label = smallest_linked(n, np.concatenate([x, np.arange(n)]), np.concatenate([y, label]))
            some = count > 0
            yield pa.RecordBatch.from_arrays(
                [pa.array(node[some]), pa.array(node[label[some]]), pa.array(count[some])], ["a", "b", "links"])

    found = stored(together(placed, "leaf", "low", "high").mapInArrow(compare, "a bigint, b bigint, links bigint"))
    links = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    groups = stored(connected_components(found).join(nodes.select("node", "first_id"), "node"))
    smallest = groups.groupBy("component").agg(F.min("first_id").alias("component_id"))
    facts = nodes.select("node", "copies", "first_id").join(links, "node", "left") \
        .join(groups.join(smallest, "component").select("node", "component_id"), "node", "left") \
        .select("node", F.expr("coalesce(links, 0L) + copies - 1").alias("n_links"),
                F.coalesce("component_id", "first_id").alias("component_id"))
    return rows.select("vec_id", "node").join(facts, "node").select("vec_id", "n_links", "component_id")
