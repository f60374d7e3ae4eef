"""Byte-pair encoding and decoding with a published vocabulary file.

Short words are encoded many at a time.  Each word holds its parts and the ranks
of adjacent pairs in contiguous rows: the smallest rank is found by scanning the
row, its boundary deleted, and the two neighbouring ranks refreshed, until no
pair has a rank.  A long word uses a heap of ranks instead, as repeated scans
would grow with the square of its length.  Words repeat, so a task remembers a
bounded number of them.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import re
import string
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from ordermart.llm import text_arrays as ta

LONG_WORD = 48
REMEMBERED = 125_000

_NO_PAIR = np.int64(1 << 62)
_ID_BITS = 20

# Western letters and ASCII, on whose classes all Unicode versions agree.
_WESTERN = re.compile("[!-~\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u017f]*").fullmatch
_SEPARATORS = re.compile("[\x1c-\x1f]").search


def _byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class WordBpe:
    """Encoder and decoder for a ``tokenizers`` JSON file of lower-cased words.

    Covers files whose normalizer is NFC, one space for white space and lower
    case, whose pre-tokenizer keeps the matches of one pattern as byte-level
    words, and whose model is BPE with a suffix at the word's end.
    """

    def __init__(self, definition: str):
        parts = json.loads(definition)
        model = parts["model"]
        steps = [s["type"] for s in parts["normalizer"]["normalizers"]]
        split = parts["pre_tokenizer"]["pretokenizers"][0]
        if model["type"] != "BPE" or steps != ["NFC", "Replace", "Lowercase"] or not split["invert"]:
            raise ValueError("not a lower-casing word BPE file")
        vocab = model["vocab"]
        self.names = {i: w for w, i in vocab.items()}
        self.special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.names.update({i: w for w, i in self.special.items()})
        self.ranks = {}
        for rank, (a, b) in enumerate(model["merges"]):
            self.ranks.setdefault(vocab[a] << _ID_BITS | vocab[b], rank << _ID_BITS | vocab[a + b])
        self.pairs = np.array(sorted(self.ranks), np.int64)
        self.codes = np.array([self.ranks[p] for p in self.pairs.tolist()] + [_NO_PAIR], np.int64)
        self.pairs = np.append(self.pairs, _NO_PAIR)
        end = model["end_of_word_suffix"] or ""
        letters = _byte_characters()
        self.inner = np.array([vocab[c] for c in letters], np.int64)
        self.final = np.array([vocab[c + end] for c in letters], np.int64)
        # Codes of every pair of bytes: inside a word, and at its end.
        self.inner_codes = self._codes(self.inner[:, None], self.inner)
        self.final_codes = self._codes(self.inner[:, None], self.final)
        self.byte_of = {c: b for b, c in enumerate(letters)}
        self.western_words = regex.compile(r"\n|" + split["pattern"]["Regex"]).findall
        # Whether the pattern takes a run of letters as one word.
        self.letters_whole = self.western_words(string.ascii_lowercase) == [string.ascii_lowercase]
        self.other = Tokenizer.from_str(definition)
        self.find_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") \
            if self.special else None

    def _codes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank and merged id of pairs; where ``right`` is negative there is no pair."""
        wanted = left << _ID_BITS | right
        at = np.searchsorted(self.pairs, wanted)
        return np.where((right >= 0) & (self.pairs[at] == wanted), self.codes[at], _NO_PAIR)

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """Ids of each word of the split pattern, given as UTF-8; four bytes an id, lowest first."""
        out = [b""] * len(words)
        lengths = np.array([len(w) for w in words], np.int64)
        order = np.argsort(lengths, kind="stable")
        short = int((lengths <= LONG_WORD).sum())
        for first in range(0, short, 8192):
            chosen = order[first: min(first + 8192, short)]
            width = int(lengths[chosen[-1]]) + 1
            raw = np.frombuffer(b"".join([words[i].ljust(width, b"\0") for i in chosen]), np.uint8)
            raw = raw.reshape(-1, width)
            row, last = np.arange(len(chosen)), lengths[chosen] - 1
            ids = np.where(np.arange(width) <= last[:, None], self.inner[raw], -1)
            ids[row, last] = self.final[raw[row, last]]
            ranks = np.full(ids.shape, _NO_PAIR)
            ranks[:, :-1] = np.where(np.arange(1, width) < last[:, None], self.inner_codes[raw[:, :-1], raw[:, 1:]], _NO_PAIR)
            pair = np.flatnonzero(last)
            ranks[pair, last[pair] - 1] = self.final_codes[raw[pair, last[pair] - 1], raw[pair, last[pair]]]
            while True:
                at = ranks.argmin(1)
                best = ranks[np.arange(len(row)), at]
                going = best < _NO_PAIR
                if not going.all():
                    done = ids[~going]
                    parts = done >= 0
                    packed, end = done[parts].astype("<u4").tobytes(), (4 * np.cumsum(parts.sum(1))).tolist()
                    for i, a, b in zip(chosen[row[~going]].tolist(), [0, *end], end):
                        out[i] = packed[a:b]
                    row, ids, ranks, at, best = (x[going] for x in (row, ids, ranks, at, best))
                if not len(row):
                    break
                here, columns = np.arange(len(row)), np.arange(ids.shape[1] - 1)
                ids[here, at] = best & ((1 << _ID_BITS) - 1)
                # Delete the boundary after ``at``: later parts and ranks move up.
                ids[:, :-1] = np.where(columns > at[:, None], ids[:, 1:], ids[:, :-1])
                ranks[:, :-1] = np.where(columns >= at[:, None], ranks[:, 1:], ranks[:, :-1])
                ranks[here, at] = self._codes(ids[here, at], ids[here, at + 1])
                before = np.flatnonzero(at)
                at = at[before]
                ranks[before, at - 1] = self._codes(ids[before, at - 1], ids[before, at])
        for i in order[short:]:
            out[i] = self._encode_long(words[i])
        return out

    def _encode_long(self, word: bytes) -> bytes:
        raw = np.frombuffer(word, np.uint8)
        ids = self.inner[raw].tolist()
        ids[-1] = int(self.final[raw[-1]])
        n = len(ids)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = []

        def offer(at: int) -> None:
            if at >= 0 and after[at] < n:
                pair = ids[at] << _ID_BITS | ids[after[at]]
                if pair in self.ranks:
                    heapq.heappush(heap, (self.ranks[pair], at, pair))

        for at in range(n - 1):
            offer(at)
        while heap:
            code, at, pair = heapq.heappop(heap)
            right = after[at]
            if ids[at] < 0 or right >= n or ids[at] << _ID_BITS | ids[right] != pair:
                continue
            ids[at], ids[right] = code & ((1 << _ID_BITS) - 1), -1
            after[at] = after[right]
            if after[at] < n:
                before[after[at]] = at
            offer(before[at])
            offer(at)
        return np.array([i for i in ids if i >= 0], "<u4").tobytes()

    def split_chunks(self, chunks: list[str]) -> list[list[bytes]]:
        """The words of pieces of text that have no white space or special token inside."""
        words: list[list[bytes]] = []
        western = []
        for i, chunk in enumerate(chunks):
            found: list[bytes] = []
            words.append(found)
            if self.letters_whole and chunk.isascii() and chunk.isalpha():
                found.append(chunk.lower().encode())
            elif _WESTERN(chunk):
                western.append(i)
            else:
                plain = self.other.normalizer.normalize_str(chunk)
                found += [bytes(map(self.byte_of.__getitem__, w))
                          for w, _ in self.other.pre_tokenizer.pre_tokenize_str(plain)]
        at = iter(western)
        for word in self.western_words("\n".join(["", *[chunks[i] for i in western]]).lower()):
            if word == "\n":
                found = words[next(at)]
            else:
                found.append(word.encode())
        return words

    def chunks(self, text: str) -> list[str]:
        """The text cut at white space, with special tokens on their own."""
        cut = str.split if not _SEPARATORS(text) else lambda t: regex.split(r"\p{White_Space}+", t)
        if self.find_special and "<|" in text:
            return [c for part in self.find_special.split(text) for c in
                    ([part] if part in self.special else cut(part))]
        return cut(text)

    def decode(self, ids: list[int]) -> str:
        """Token texts joined by single spaces, special tokens included."""
        return " ".join([self.names[i] for i in ids])


class Encoder:
    """What ``make`` returns for the ids of each chunk of text, for many texts at once.

    Ids come as :meth:`WordBpe.encode_words` gives them.  Beyond ``limit`` chunks
    a new memory is begun, and chunks still in use are taken over from the last.
    """

    def __init__(self, bpe: WordBpe, make: Callable[[bytes], object], limit: int = REMEMBERED):
        self.bpe, self.make, self.limit = bpe, make, limit
        self.known: dict[str, object] = {}
        self.before: dict[str, object] = {}

    def __call__(self, texts: list[str]) -> list[list[object]]:
        bpe, cut = self.bpe, [self.bpe.chunks(t) for t in texts]
        needed = set().union(*cut)
        new = needed.difference(self.known)
        if len(self.known) + len(new) > self.limit:
            self.known, self.before, new = {}, self.known, needed
        for chunk in new.intersection(self.before):
            self.known[chunk] = self.before[chunk]
        for chunk in new.intersection(bpe.special):
            self.known[chunk] = self.make(np.array([bpe.special[chunk]], "<u4").tobytes())
        new = list(new.difference(self.known))
        words = bpe.split_chunks(new)
        distinct = list(set().union(*words))
        ids = dict(zip(distinct, bpe.encode_words(distinct)))
        for chunk, parts in zip(new, words):
            self.known[chunk] = self.make(ids[parts[0]] if len(parts) == 1 else b"".join([ids[w] for w in parts]))
        return [list(map(self.known.__getitem__, c)) for c in cut]


def read_definition(path: str) -> str:
    """The tokenizer file's text, read where the job starts."""
    with open(path, encoding="utf-8") as f:
        return f.read()


_loaded: dict[int, WordBpe] = {}


def encoder(definition: str, make: Callable[[WordBpe, bytes], object]) -> Encoder:
    """A task's encoder; the worker keeps the vocabulary, not the words, which need memory."""
    key = hash(definition)
    if key not in _loaded:
        _loaded[key] = WordBpe(definition)
    bpe = _loaded[key]
    return Encoder(bpe, lambda ids: make(bpe, ids))


def _written(bpe: WordBpe, packed: bytes) -> tuple[int, str, str]:
    ids = np.frombuffer(packed, "<u4").tolist()
    return len(ids), " ".join(map(str, ids)), bpe.decode(ids)


def round_trips(docs: DataFrame, tokenizer_path: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key``, ``n_tokens``, ``ids`` and ``decoded`` of every whole text, digested.

    Returns n_tokens, ids_sha256 (of the decimal ids joined by single spaces)
    and decoded_sha256 (of the decoded text).  Null and empty texts have no
    tokens and decode to the empty text.  One row per input row.
    """
    definition = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer_path))

    @ta.frees_memory
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = encoder(definition.value, _written)
        sha = lambda parts: hashlib.sha256(" ".join([p for p in parts if p]).encode()).hexdigest()
        for batch in ta.slices(batches):
            counts, ids, decoded = [], [], []
            for found in encoded([t or "" for t in batch.column(1).to_pylist()]):
                counts.append(sum([f[0] for f in found]))
                ids.append(sha([f[1] for f in found]))
                decoded.append(sha([f[2] for f in found]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(ids, pa.string()),
                 pa.array(decoded, pa.string())],
                [key, "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(
        encode, f"`{key}` {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string")
