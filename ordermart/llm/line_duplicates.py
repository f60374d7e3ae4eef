"""Lines that nearly repeat an earlier line anywhere in the corpus.

An exact set-similarity join over the distinct words of each line.  Words are put
in order of rarity.  Two lines that share enough words then share one among
their first few, so only those are exchanged.  Lines that meet at a word pass
filters on length, on the word's position, and on a 128-bit parity of their words
that bounds how many words differ; the word sets decide.  Lines of so few words
that one more or less is too much match only lines of the same words, and a
grouped minimum finds those.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.llm import text_arrays as ta
from ordermart.llm.groups import unused
from ordermart.llm.near_duplicates import digest
from ordermart.operators.graph import stored, written

COUNTERS = 1 << 16
POSTINGS_AT_ONCE = 1 << 18
PAIRS_AT_ONCE = 1 << 18
FILTER_BITS = 1 << 27

# So many candidates of a line are kept at each word.
CLOSEST = 256
_HALF = np.int64(0xFFFFFFFF)

# Lines of more words also carry a parity of 512 bits, as 128 no longer tell them apart.
LONG_LINE = 150


def _line_words(block: ta.Block, least_words: int) -> tuple[np.ndarray, ...]:
    """Text, line number in the text, and hash of the distinct words of each line.

    Sorted by line; lines of fewer than ``least_words`` distinct words are left out.
    """
    words = ta.words(block, fold_case=True)
    breaks = np.flatnonzero(block.data == 10)
    line = words.row + np.searchsorted(breaks, words.start)  # numbers all lines of the block
    order = np.lexsort((words.hash, line))
    line, value, row = line[order], words.hash[order], words.row[order]
    new = np.ones(len(line), bool)
    new[1:] = (line[1:] != line[:-1]) | (value[1:] != value[:-1])
    line, value, row = line[new], value[new], row[new]
    size = np.bincount(line)[line] if len(line) else line
    keep = size >= least_words
    line, value, row, size = line[keep], value[keep], row[keep], size[keep]
    number = line - row - np.searchsorted(breaks, block.offsets)[row]
    return row, number, value, size


def _least_loose(percent: int) -> int:
    """The fewest distinct words with which a line can match a line of other words."""
    return max(1, -(-percent // (100 - percent))) if percent < 100 else 1 << 62


def _new_lines(row: np.ndarray, number: np.ndarray) -> np.ndarray:
    """Where the words of each line start."""
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (number[1:] != number[:-1])
    return np.flatnonzero(new)


def _digests(value: np.ndarray, start: np.ndarray) -> np.ndarray:
    """One number for the word set of each line, as :func:`digest` gives it."""
    return ta.mix(np.add.reduceat(ta.mix(value), start)).view(np.int64) if len(start) else np.zeros(0, np.int64)


def _bucket(value: np.ndarray) -> np.ndarray:
    return (value % np.uint64(COUNTERS)).astype(np.int64)


def _line_facts(docs: DataFrame) -> DataFrame:
    """(doc_id, line, digest) of every line with words, and (NULL, bucket, lines with such a word)."""
    @ta.frees_memory
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, total = ["doc_id", "line", "digest"], np.zeros(COUNTERS, np.int64)
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for block in ta.blocks(batch.column("text")):
                row, number, value, _ = _line_words(block, 1)
                np.add.at(total, _bucket(value), 1)
                start = _new_lines(row, number)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[block.first + row[start]]), pa.array(number[start]), pa.array(_digests(value, start))], names)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.nulls(len(at), pa.int64()), pa.array(at), pa.array(total[at])], names)

    return docs.mapInArrow(read, "doc_id bigint, line bigint, digest bigint")


def _word_counts(facts: DataFrame) -> np.ndarray:
    """In how many lines words of each hash bucket occur: a fixed number of counters."""
    counts = np.zeros(COUNTERS, np.int64)
    found = facts.where("doc_id IS NULL").groupBy("line").agg(F.sum("digest").alias("n")).toArrow()
    counts[found.column("line").to_numpy()] = found.column("n").to_numpy()
    return counts


def _equal_repeats(facts: DataFrame) -> DataFrame:
    """(doc_id, line, digest) of lines whose very words an earlier line has."""
    lines = facts.where("doc_id IS NOT NULL")
    first = lines.groupBy("digest").agg(F.min(F.struct("doc_id", "line")).alias("first"), F.count("*").alias("n")) \
        .where("n > 1").select("digest", "first")
    return lines.join(first, "digest").where("doc_id != first.doc_id OR line != first.line").select("doc_id", "line", "digest")


def _prefixes(line: np.ndarray, value: np.ndarray, size: np.ndarray, start: np.ndarray, counts: np.ndarray,
              percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The rare words of each line, of which two matching lines share one, and their places by rarity.

    Words of no other line are left out, as they are never shared.
    """
    rarity = counts[_bucket(value)]
    order = np.lexsort((value, rarity, line))
    place = np.arange(len(line)) - start[line]
    keep = (place < size - (percent * size + 99) // 100 + 1) & (rarity[order] > 1)
    return order[keep], place[keep]


def _postings(docs: DataFrame, counts: np.ndarray, percent: int, least_words: int,
              wanted: np.ndarray | None = None) -> DataFrame:
    """One row for each rare word of a line: word and position, line and half its digest, and parity of all its words.

    Of lines with equal words in one block of texts, the earliest stands for all.
    With ``wanted``, only words of those hash buckets count.
    """
    shared = docs.sparkSession.sparkContext.broadcast((counts, wanted))

    @ta.frees_memory
    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, wanted = shared.value
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for block in ta.blocks(batch.column("text")):
                row, number, value, size = _line_words(block, least_words)
                if not len(row):
                    continue
                start = _new_lines(row, number)
                length = np.diff(np.append(start, len(row)))
                line = np.repeat(np.arange(len(start)), length)
                whole, doc, at = _digests(value, start), ids[block.first + row[start]], number[start]
                halves = []
                for half in (0, 1):
                    bit = ((value >> np.uint64(50)) & np.uint64(127)).astype(np.int64) - 64 * half
                    own = np.where((bit >= 0) & (bit < 64), np.uint64(1) << (bit & 63).astype(np.uint64), np.uint64(0))
                    halves.append(np.bitwise_xor.reduceat(own, start).view(np.int64))
                # The wide parities of long lines, eight numbers each.
                lengthy = size > LONG_LINE
                slot = np.cumsum(lengthy[start]) - 1
                wide = np.zeros((int(lengthy[start].sum()), 8), np.uint64)
                bit = (value[lengthy] >> np.uint64(40)) & np.uint64(511)
                np.bitwise_xor.at(wide, (slot[line[lengthy]], (bit >> np.uint64(6)).astype(np.int64)),
                                  np.uint64(1) << (bit & np.uint64(63)))
                packed = [w.tobytes() for w in wide]
                chosen, place = _prefixes(line, value, size, start, counts, percent)
                earliest = np.lexsort((at, doc, whole))
                stands = np.zeros(len(start), bool)
                stands[earliest[np.concatenate([[True], whole[earliest[1:]] != whole[earliest[:-1]]])]] = True
                keep = stands[line[chosen]]
                if wanted is not None:
                    keep &= wanted[_bucket(value[chosen])]
                chosen, place = chosen[keep], place[keep]
                own = line[chosen]
                word = (value[chosen] >> np.uint64(32) << np.uint64(32)).view(np.int64)
                facts = np.minimum(size[chosen], 65535) << 16 | np.minimum(place, 65535)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(word | facts), pa.array(doc[own]), pa.array((at << 32 | whole & _HALF)[own]),
                     pa.array(halves[0][own]), pa.array(halves[1][own]),
                     pa.array([packed[k] if more else None for k, more in
                               zip(slot[own].tolist(), lengthy[chosen].tolist())], pa.binary())],
                    ["word", "doc_id", "line", "low", "high", "wide"])

    return docs.mapInArrow(
        post, "word bigint, doc_id bigint, line bigint, low bigint, high bigint, wide binary")


def _filter_bits(doc: np.ndarray, line: np.ndarray | int) -> np.ndarray:
    """The bit that stands for a line, or with line -1 for its whole document, in a bitmap of ``FILTER_BITS``."""
    key = doc.astype(np.int64) * np.int64(0x9E3779B97F4A7C1) + line
    return (ta.mix(key.view(np.uint64)) % np.uint64(FILTER_BITS)).astype(np.int64)


def _has_bit(bitmap: np.ndarray, bit: np.ndarray) -> np.ndarray:
    return bitmap[bit >> 6] >> (bit & 63).astype(np.uint64) & np.uint64(1) == 1


def _line_filter(lines: DataFrame) -> np.ndarray:
    """A bitmap of fixed size with the bits of all ``lines`` (doc_id, line), and of their documents."""
    @ta.frees_memory
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, line = (c.to_numpy() for c in batch.columns)
            bit = np.unique(np.concatenate([_filter_bits(doc, line), _filter_bits(doc, -1)]))
            slot, first = np.unique(bit >> 6, return_index=True)
            bits = np.uint64(1) << (bit & 63).astype(np.uint64)
            bits = np.bitwise_or.reduceat(bits, first) if len(bit) else bits
            yield pa.RecordBatch.from_arrays([pa.array(slot), pa.array(bits.view(np.int64))], ["slot", "bits"])

    found = lines.select("doc_id", "line").mapInArrow(mark, "slot bigint, bits bigint") \
        .groupBy("slot").agg(F.bit_or("bits").alias("bits")).toArrow()
    bitmap = np.zeros(FILTER_BITS >> 6, np.uint64)
    bitmap[found.column("slot").to_numpy()] = found.column("bits").to_numpy().view(np.uint64)
    return bitmap


def _whole_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by word, some hundred thousand at once, never parting those of one word."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows:
            held.append(batch)
        if sum(b.num_rows for b in held) >= POSTINGS_AT_ONCE:
            table = pa.Table.from_batches(held)
            name = table.column("word").to_numpy() >> 32
            last = int(np.searchsorted(name, name[-1]))
            if last:
                yield table.slice(0, last)
            held = table.slice(last).combine_chunks().to_batches()
    if held:
        yield pa.Table.from_batches(held)


def _closest(pairs: np.ndarray, most: int) -> np.ndarray:
    """At most ``most`` pairs for each later line, closest first, and which lines have more.

    Rows hold later doc and line, earlier doc and line, how far the words that
    seem to differ exceed six tenths of those allowed, and a mark.
    """
    order = np.lexsort((pairs[:, 3], pairs[:, 2], pairs[:, 4], pairs[:, 1], pairs[:, 0]))
    pairs = pairs[order]
    new = np.ones(len(pairs), bool)
    new[1:] = (pairs[1:, :5] != pairs[:-1, :5]).any(1)
    pairs = pairs[new]
    head = np.ones(len(pairs), bool)
    head[1:] = (pairs[1:, :2] != pairs[:-1, :2]).any(1)
    start = np.flatnonzero(head)
    group = np.cumsum(head) - 1
    keep = np.arange(len(pairs)) - start[group] < most
    more = np.bincount(group, weights=~keep, minlength=len(start)) + np.bincount(group, weights=pairs[:, 5]) > 0
    pairs[:, 5] = more[group]
    return pairs[keep]


def _candidates(postings: DataFrame, percent: int, most: int, asked: np.ndarray | None = None) -> DataFrame:
    """Pairs of lines that may match: the closest earlier lines of each later line.

    With ``asked``, a bitmap of :func:`_line_filter`, only its lines count as later ones.
    """
    shared = postings.sparkSession.sparkContext.broadcast(asked)
    names = ["doc_id", "line", "earlier_id", "earlier_line", "excess", "more"]

    @ta.frees_memory
    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_words(batches):
            pairs = _meet(table, percent, most, shared.value)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, k]) for k in range(6)], names)

    word = F.expr("shiftright(word, 32)")
    return postings.repartition(word).sortWithinPartitions("word").mapInArrow(meet, ", ".join(f"{n} bigint" for n in names))


def _meet(table: pa.Table, percent: int, most: int, asked: np.ndarray | None = None) -> np.ndarray:
    """The closest pairs of lines that share a word, as :func:`_closest` gives them."""
    word, doc, line, low, high = (table.column(c).to_numpy() for c in ("word", "doc_id", "line", "low", "high"))
    line, words = line >> 32, line & _HALF
    low, high = low.view(np.uint64), high.view(np.uint64)
    column = table.column("wide")
    lengthy = column.is_valid().to_numpy()
    slot = np.cumsum(lengthy) - 1
    wide = np.frombuffer(b"".join(column.drop_null().to_pylist()), np.uint64).reshape(-1, 8)
    # Of lines with equal words, the earliest stands for all.
    same = (high, low, words, word >> 32)
    order = np.lexsort((line, doc, *same))
    new = np.ones(len(order), bool)
    new[1:] = np.any([x[order[1:]] != x[order[:-1]] for x in same], 0)
    order, found = order[new], [np.zeros((0, 6), np.int64)]
    order = order[np.lexsort((line[order], doc[order], word[order] >> 32))]
    word, doc, line, low, high, lengthy, slot = (
        x[order] for x in (word, doc, line, low, high, lengthy, slot))
    size, place, name = word >> 16 & 65535, word & 65535, word >> 32
    end, waiting, kept = np.searchsorted(name, name, side="right"), 0, 0
    later = None if asked is None else _has_bit(asked, _filter_bits(doc, line))
    at, step = np.arange(len(name)), 1
    while True:
        at = at[at + step < end[at]]
        if not len(at):
            break
        i, j = at, at + step
        step += 1
        if later is not None:
            i, j = i[later[j]], j[later[j]]
        x, y = size[i], size[j]
        need = (percent * (x + y) + 99 + percent) // (100 + percent)
        # Sizes and positions of very long lines are cut off at 65535: no filter there.
        fits = (np.minimum(x - place[i], y - place[j]) >= need) \
            & (100 * np.minimum(x, y) >= percent * np.maximum(x, y))
        fits |= (x == 65535) | (y == 65535)
        fits &= x + y > 2 * need  # the words do differ
        i, j, room = i[fits], j[fits], (x + y - 2 * need)[fits]
        apart = np.bitwise_count(low[i] ^ low[j]).astype(np.int64) + np.bitwise_count(high[i] ^ high[j])
        both = np.flatnonzero(lengthy[i] & lengthy[j] & (apart <= room))
        apart[both] = np.maximum(apart[both], np.bitwise_count(wide[slot[i[both]]] ^ wide[slot[j[both]]]).sum(1))
        fits = (apart <= room) | (size[i] == 65535) | (size[j] == 65535)
        fits &= (doc[i] != doc[j]) | (line[i] != line[j])
        i, j = i[fits], j[fits]
        if len(i):
            found.append(np.stack([doc[j], line[j], doc[i], line[i], (10 * apart - 6 * room)[fits], np.zeros(len(i), np.int64)], 1))
            waiting += len(i)
            if waiting > max(PAIRS_AT_ONCE, kept):
                found, waiting = [_closest(np.concatenate(found), most)], 0
                kept = len(found[0])
    return _closest(np.concatenate(found), most)


def _word_sets(docs: DataFrame, bitmap: np.ndarray, least_words: int) -> DataFrame:
    """(doc_id, line, digest, words) of every line whose bit is set: the words' hashes in order, as bytes.

    Only these leave the tasks that read the texts.  A few other lines may share a bit.
    """
    shared = docs.sparkSession.sparkContext.broadcast(bitmap)

    @ta.frees_memory
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap = shared.value
        for batch in batches:
            batch = batch.filter(pa.array(_has_bit(bitmap, _filter_bits(batch.column("doc_id").to_numpy(), -1))))
            ids = batch.column("doc_id").to_numpy()
            for block in ta.blocks(batch.column("text")):
                row, number, value, _ = _line_words(block, least_words)
                start = _new_lines(row, number)
                end = np.append(start[1:], len(row))
                doc, line = ids[block.first + row[start]], number[start]
                keep = np.flatnonzero(_has_bit(bitmap, _filter_bits(doc, line)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc[keep]), pa.array(line[keep]), pa.array(_digests(value, start)[keep]),
                     pa.array([value[a:b].tobytes() for a, b in zip(start[keep], end[keep])], pa.binary())],
                    ["doc_id", "line", "digest", "words"])

    return docs.mapInArrow(read, "doc_id bigint, line bigint, digest bigint, words binary")


def repeated_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """(doc_id, line, digest) of every line that matches an earlier one.

    Lines match if their distinct words, A to Z lower-cased, have an
    intersection of at least ``percent`` of their union.  Earlier means a smaller
    doc_id, or a line further up in the same text, whether or not that line is
    itself repeated.  Lines count from 0; those without words, and those of
    documents with null text or id, never match.
    ``digest`` names the line's word set, as rows may repeat an id with other
    texts.
    """
    docs = docs.select("doc_id", "text").where("doc_id IS NOT NULL AND text IS NOT NULL")
    facts = stored(_line_facts(docs))
    counts, least_words = _word_counts(facts), _least_loose(percent)

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            match = []
            for a, b in zip(batch.column("words").to_pylist(), batch.column("earlier_words").to_pylist()):
                both = len(np.intersect1d(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64), assume_unique=True))
                match.append(100 * both >= percent * (len(a) // 8 + len(b) // 8 - both))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "line", "digest")), pa.array(match, pa.bool_())],
                ["doc_id", "line", "digest", "match"])

    def rare_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = [np.frombuffer(w, np.uint64) for w in batch.column(0).to_pylist()]
            if held:
                length = np.array([len(w) for w in held])
                line, start = np.repeat(np.arange(len(held)), length), np.cumsum(length) - length
                value = np.concatenate(held)
                chosen, _ = _prefixes(line, value, length[line], start, counts, percent)
                yield pa.RecordBatch.from_arrays([pa.array(np.unique(_bucket(value[chosen])))], ["bucket"])

    found, most, wanted, asked = _equal_repeats(facts), CLOSEST, None, None
    while True:
        by_line = Window.partitionBy("doc_id", "line")
        pairs = stored(
            _candidates(_postings(docs, counts, percent, least_words, wanted), percent, most, asked).repartition("doc_id", "line")
            .groupBy("doc_id", "line", "earlier_id", "earlier_line").agg(F.min("excess").alias("excess"), F.max("more").alias("more"))
            .select("doc_id", "line", "earlier_id", "earlier_line", F.max("more").over(by_line).alias("more"),
                    F.row_number().over(by_line.orderBy("excess", "earlier_id", "earlier_line")).alias("turn")))
        either = pairs.select("doc_id", "line").union(pairs.select("earlier_id", "earlier_line")).distinct()
        sets = stored(_word_sets(docs, _line_filter(either), least_words).dropDuplicates(["doc_id", "line", "digest"]))
        earlier = sets.select(F.col("doc_id").alias("earlier_id"), F.col("line").alias("earlier_line"),
                              F.col("words").alias("earlier_words"))

        # These small results may be empty.  Spark then ends a query while parts of it
        # still run, so their shuffle files must stay: checkpoint, not stored.
        def judge(pairs: DataFrame) -> DataFrame:
            return pairs.join(earlier, ["earlier_id", "earlier_line"]) \
                .mapInArrow(verify, "doc_id bigint, line bigint, digest bigint, match boolean") \
                .groupBy(name).agg(F.max("match").alias("match")).checkpoint()

        # One match is enough: the other candidates count only where the closest one fails.
        name = ["doc_id", "line", "digest"]
        closest = judge(pairs.where("turn = 1").join(sets, ["doc_id", "line"]))
        unmatched = closest.where("NOT match").select(name)
        others = judge(pairs.where("turn > 1").join(unmatched, ["doc_id", "line"]).join(sets, name))
        matched = others.where("match").select(name)
        found = found.union(closest.where("match").select(name)).union(matched)
        # A line whose closest candidates all fail, and which has more, needs them
        # too: look again for such lines only, at their rare words.
        left = unmatched.join(matched, name, "left_anti").join(
            pairs.where("turn = 1 AND more > 0").select("doc_id", "line"), ["doc_id", "line"]).checkpoint()
        if left.isEmpty():
            return found.distinct()
        buckets = sets.join(left, name).select("words").mapInArrow(rare_words, "bucket bigint").distinct() \
            .toArrow().column("bucket").to_numpy()
        wanted = np.zeros(COUNTERS, bool)
        wanted[buckets] = True
        asked = _line_filter(left)
        most *= 16


def remove_repeated_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``docs`` without the lines that :func:`repeated_lines` finds in ``text``.

    Rows and other columns stay; a text of which every line repeats is empty.
    """
    columns, kind, name = docs.columns, docs.schema, unused(docs, "gone")
    gone = written(repeated_lines(docs, percent).groupBy("doc_id").agg(
        F.collect_list(F.struct("line", "digest")).alias(name)))

    @ta.frees_memory
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = columns.index("text")
        for batch in ta.slices(batches):
            texts = batch.column("text").to_pylist()
            for i, gone in enumerate(batch.column(name).to_pylist()):
                if gone:
                    lines = texts[i].split("\n")
                    out = set()
                    for g in gone:
                        if g["line"] < len(lines):
                            words = next(ta.blocks(pa.array([lines[g["line"]]])))
                            if digest(np.unique(ta.words(words, fold_case=True).hash)) == g["digest"]:
                                out.add(g["line"])
                    texts[i] = "\n".join([t for k, t in enumerate(lines) if k not in out])
            arrays = [batch.column(c) for c in columns]
            arrays[at] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(arrays, columns)

    return docs.join(gone, "doc_id", "left").select(*columns, name).mapInArrow(cut, kind)
