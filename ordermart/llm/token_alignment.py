"""Which tokens of two tokenizers cover the same text.

Both tokenizers cut a text into byte ranges.  Where tokens of both end, the text
is cut into groups; inside a group, tokens are linked if their ranges overlap.
The ends of each side are kept in a dictionary from end to token number; the ends
both have in common, in order, slice the two id lists into groups.

Neither tokenizer has a token that reaches from a word over the space after it,
so texts are aligned piece by piece, and a task remembers a bounded number of
pieces.  How often each pair of ids is linked is counted over all texts.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.llm import text_arrays as ta
from ordermart.llm.bpe import _byte_characters, read_definition
from ordermart.operators.graph import written

REMEMBERED = 250_000
TEXTS_AT_ONCE = 200

# Counts of this many id pairs are handed to every task; rarer pairs are joined by shuffle.
FREQUENT_PAIRS = 1 << 18

# How byte-level vocabularies cut text into words before merging.
_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

_SPACE_AFTER_SPACE = re.compile(r"\A |\s ").search
_CUT = re.compile(r"(?<=\S) ").split

_LINK = pa.struct([("a", pa.int32()), ("b", pa.int32()), ("times", pa.int64())])
_FACTS = "n_a bigint, n_b bigint, n_groups bigint, groups string, links array<struct<a int, b int, times bigint>>"


class Aligner:
    """Aligns a byte-level BPE of a ``tokenizers`` JSON file (a) with a ``sentencepiece`` model (b)."""

    def __init__(self, definition: str, model: bytes):
        parts = json.loads(definition)
        step = parts["pre_tokenizer"]
        if parts["model"]["type"] != "BPE" or parts["normalizer"] or step["type"] != "ByteLevel" or not step["use_regex"]:
            raise ValueError("not a byte-level BPE file")
        byte_of = {c: b for b, c in enumerate(_byte_characters())}
        special = {t["content"] for t in parts["added_tokens"]}
        ranks = {bytes(map(byte_of.__getitem__, name)): i for name, i in parts["model"]["vocab"].items() if name not in special}
        self.encode_a = tiktoken.Encoding("a", pat_str=_WORDS, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.bytes_a = {i: name for name, i in ranks.items()}
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.vocab_size())]
        if any("▁" in p.lstrip("▁") for p in pieces):
            raise ValueError("the model has pieces that reach over a space")
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(pieces)]
        self.space = self.model.piece_to_id("▁")
        self.known: dict[str, tuple | None] = {}

    def _align(self, piece: str, b: list[int]) -> tuple | None:
        """Tokens of both sides, groups, groups as text, and linked ids of a space and ``piece``.

        None if the tokens of either side do not spell the text.
        """
        piece = " " + piece
        a = self.encode_a(piece)
        spelled_a, spelled_b = [self.bytes_a[i] for i in a], [self.bytes_b[i] for i in b]
        if not b"".join(spelled_a) == b"".join(spelled_b) == piece.encode():
            return None
        ends_a = {end: i for i, end in enumerate(accumulate(map(len, spelled_a)), 1)}
        ends_b = {end: i for i, end in enumerate(accumulate(map(len, spelled_b)), 1)}
        common = sorted(ends_a.keys() & ends_b.keys())
        groups, links, i, j = [], [], 0, 0
        for end in common:
            own_a, own_b = a[i: ends_a[end]], b[j: ends_b[end]]
            groups.append(",".join(map(str, own_a)) + "|" + ",".join(map(str, own_b)))
            if len(own_a) == 1 or len(own_b) == 1:
                links += [(x, y) for x in own_a for y in own_b]
            else:
                # No inner end is common, so each end on either side starts one more link.
                inner = sorted([(e, 0) for e in accumulate(map(len, spelled_a[i: ends_a[end] - 1]))]
                               + [(e, 1) for e in accumulate(map(len, spelled_b[j: ends_b[end] - 1]))])
                at = [0, 0]
                links.append((own_a[0], own_b[0]))
                for _, side in inner:
                    at[side] += 1
                    links.append((own_a[at[0]], own_b[at[1]]))
            i, j = ends_a[end], ends_b[end]
        return len(a), len(b), len(common), ";".join(groups), np.array(links, np.int64).tobytes()

    def __call__(self, texts: list[str | None]) -> Iterator[tuple[int, int, int, str, np.ndarray]]:
        """For each text its numbers of tokens and groups, its groups, and all linked id pairs."""
        cut = [(_CUT(t) if _SPACE_AFTER_SPACE(t) else t.split(" ")) if t else [] for t in texts]
        needed = set().union(*cut)
        new = needed - self.known.keys()
        if len(self.known) + len(new) > REMEMBERED:
            self.known, new = {}, needed
        new = list(new)
        for piece, b in zip(new, self.model.encode(new, num_threads=1)):
            self.known[piece] = self._align(piece, b if piece else [self.space])
        for pieces in cut:
            found = list(map(self.known.__getitem__, pieces))
            if not found or None in found:
                found = []
            yield (sum([f[0] for f in found]), sum([f[1] for f in found]), sum([f[2] for f in found]),
                   ";".join([f[3] for f in found]), np.frombuffer(b"".join([f[4] for f in found]), np.int64).reshape(-1, 2))


_loaded: dict[int, Aligner] = {}


def aligned_tokens(docs: DataFrame, byte_level_path: str, pieces_path: str) -> DataFrame:
    """doc_id with the aligned tokens of every whole text, a space put before it.

    Returns ``n_a``, ``n_b``, ``n_groups``; ``groups``, such as ``a1,a2|b1;a3|b2,b3``;
    and ``links``, the distinct linked ids with how often they are linked.
    Special tokens count as plain text.  Null and empty texts, and texts that
    the tokens of one side do not spell byte for byte, have no tokens.  One row
    per input row, whatever repeats; other columns are left out.
    """
    with open(pieces_path, "rb") as f:
        shared = docs.sparkSession.sparkContext.broadcast((read_definition(byte_level_path), f.read()))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(shared.value)
        if key not in _loaded:
            _loaded[key] = Aligner(*shared.value)
        aligner = _loaded[key]
        for batch in ta.slices(batches, TEXTS_AT_ONCE):
            facts, links, times = [], [], []
            for *counts, pairs in aligner(batch.column(1).to_pylist()):
                pair, n = np.unique(pairs[:, 0] << 32 | pairs[:, 1], return_counts=True)
                facts.append(counts)
                links.append(pair)
                times.append(n)
            ends = np.cumsum([0, *map(len, links)], dtype=np.int32)
            pair = np.concatenate(links)
            linked = pa.StructArray.from_arrays(
                [pa.array((pair >> 32).astype(np.int32)), pa.array((pair & 0xFFFFFFFF).astype(np.int32)),
                 pa.array(np.concatenate(times))], fields=list(_LINK))
            columns = list(zip(*facts))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.string()),
                 pa.ListArray.from_arrays(pa.array(ends), linked)],
                ["doc_id", "n_a", "n_b", "n_groups", "groups", "links"])
        aligner.known = {}

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(align, f"doc_id {kind}, {_FACTS}")


def link_counts(links: DataFrame) -> DataFrame:
    """How often ids ``a`` and ``b`` are linked (``n``), and whether no other ``a`` is linked with ``b`` more."""
    most = F.max("n").over(Window.partitionBy("b"))
    return links.groupBy("a", "b").agg(F.sum("times").alias("n")).select("a", "b", "n", (F.col("n") == most).alias("best"))


def _frequent(counts: DataFrame) -> int:
    """The least count, a power of two, that at most FREQUENT_PAIRS pairs reach."""
    level, total = F.length(F.bin("n")) - 1, 0
    for row in sorted(counts.groupBy(level.alias("level")).count().collect(), reverse=True):
        total += row["count"]
        if total > FREQUENT_PAIRS:
            return 2 << row.level
    return 1


def alignment_strength(docs: DataFrame, byte_level_path: str, pieces_path: str) -> DataFrame:
    """How firmly the two tokenizers agree on each text, measured over all texts.

    Returns doc_id, n_a, n_b, n_groups, n_links; ``n_best``, the links whose
    pair of ids is the most frequent one of its ``b``; ``count_sum``, the sum of
    pair counts over all links; and ``groups_sha256``, empty without tokens.
    """
    facts = ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256"]
    # One stored row per link, of which a text's first carries what is known of the text.
    stored = written(aligned_tokens(docs, byte_level_path, pieces_path)
                     .withColumn("groups_sha256", F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise(""))
                     .withColumn("row", F.monotonically_increasing_id())
                     .select("row", *facts, F.posexplode_outer("links"))
                     .withColumn("first", F.coalesce("pos", F.lit(0)) == 0)
                     .select("row", "first", *(F.when(F.col("first"), F.col(c)).alias(c) for c in facts), "col.*"))
    texts = stored.where("first").select("row", *facts)
    links = stored.where("a IS NOT NULL").select("row", "a", "b", "times")
    counts = written(link_counts(links))
    least = _frequent(counts)
    frequent = F.broadcast(counts.where(F.col("n") >= least))
    rare = links.join(frequent, ["a", "b"], "left_anti").join(counts.where(F.col("n") < least), ["a", "b"])
    summed = [F.sum("times").alias("n_links"), F.sum(F.when(F.col("best"), F.col("times"))).alias("n_best"),
              F.sum(F.col("times") * F.col("n")).alias("count_sum")]
    totals = links.join(frequent, ["a", "b"]).groupBy("row").agg(*summed) \
        .union(rare.groupBy("row").agg(*summed)) \
        .groupBy("row").agg(*(F.sum(c).alias(c) for c in ("n_links", "n_best", "count_sum")))
    return texts.join(totals, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups",
        *(F.coalesce(c, F.lit(0)).alias(c) for c in ("n_links", "n_best", "count_sum")), "groups_sha256")
