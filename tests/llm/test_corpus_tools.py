"""The corpus tools against brute force, round trips and held-out rows, on small invented texts."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from importlib import resources
from itertools import combinations

import numpy as np
import pytest
from tokenizers import Tokenizer

from ordermart.llm import (
    bpe,
    licences,
    line_duplicates,
    near_duplicates,
    near_vectors,
    ordinal,
    packing,
    quality_rules,
    repeated_text,
)
from ordermart.llm import text_arrays as ta

RNG = random.Random(5)
WORDS = ["".join(RNG.choice("abcdefgh") for _ in range(RNG.randint(2, 8))) for _ in range(800)]


def _text(n: int) -> str:
    return " ".join(RNG.choice(WORDS) for _ in range(n))


def _odd_texts() -> list[str | None]:
    long = _text(400)
    near = long.split()
    near[200] = "changed"
    return [None, "", " \n\t", "one", "one", "Two words", "\n", long, long, " ".join(near), _text(9000),
            _text(60) + "\n" + long[:700], "é ß 日本語\n" * 60, "x" * 3000, *[_text(30) for _ in range(10)]]


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with a null and a repeated id, and extra columns that tools use inside."""
    rows = [(i, t, "key", i) for i, t in enumerate(_odd_texts())]
    rows += [(None, "no id at all", "node", 1), (3, "same id, other text", "part", 2), rows[7]]
    return spark.createDataFrame(rows, "doc_id long, text string, key string, component long")


def _words(text: str | None) -> list[bytes]:
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def _components(items: list, linked) -> dict:
    label = {i: i for i in items}
    for _ in items:
        for a, b in combinations(items, 2):
            if linked(a, b):
                label[a] = label[b] = min(label[a], label[b])
    return label


@pytest.mark.parametrize("parts", [2048, 3])
def test_near_duplicates_match_brute_force(spark, monkeypatch, parts):
    monkeypatch.setattr(near_duplicates, "PART_DOCS", parts)
    base = [_text(80).split() for _ in range(4)]
    texts = {}
    for i in range(60):
        words = list(base[i % 4])
        for _ in range(RNG.randint(0, 5)):
            words[RNG.randrange(len(words))] = RNG.choice(WORDS)
        texts[i] = " ".join(words)
    sets = {i: {tuple(w[k:k + 3]) for k in range(len(w) - 2)} for i, w in ((i, _words(t)) for i, t in texts.items())}
    expected = _components(list(texts), lambda a, b: 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]))
    found = near_duplicates.near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), 3, 85)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == \
        {i: (len(sets[i]), expected[i]) for i in texts}


@pytest.mark.parametrize("parts", [2048, 2])
def test_near_sets_meet_beside_an_unlike_one(spark, monkeypatch, parts):
    """Sets 2 and 3 share one band only, and there with set 1, which is unlike both."""
    monkeypatch.setattr(near_duplicates, "PART_DOCS", parts)
    rng, width = np.random.default_rng(1), near_duplicates.WIDTH
    sketches = rng.integers(20, 60, (6, near_duplicates.REGISTERS), dtype=np.uint8)
    sketches[2] = sketches[1]
    sketches[2, width::width] += 1
    sketches[:, :width] = 7
    nodes = spark.createDataFrame([(i + 1, 500, bytes(s)) for i, s in enumerate(sketches)],
                                  "node long, n_shingles long, sketch binary")
    assert {tuple(r) for r in near_duplicates._clusters(nodes, 80).collect()} == {(2, 2), (3, 2)}


def test_near_duplicates_of_odd_rows(docs):
    found = near_duplicates.near_duplicates(docs).collect()
    assert len(found) == docs.count()
    by_id = {r.doc_id: r for r in found if r.doc_id != 3}
    assert (by_id[1].n_shingles, by_id[1].kept, by_id[4].component_id) == (0, True, 3)
    assert by_id[8].component_id == by_id[9].component_id == 7 and by_id[None].kept
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def _repeats(texts: list[str], length: int) -> list[tuple]:
    data = [(t or "").encode() for t in texts]
    seen: dict[bytes, int] = {}
    for t in data:
        for k in range(len(t) - length + 1):
            seen[t[k:k + length]] = seen.get(t[k:k + length], 0) + 1
    out = []
    for t in data:
        gone = np.zeros(len(t) + 2, bool)
        for k in range(len(t) - length + 1):
            if seen[t[k:k + length]] > 1:
                gone[k + 1: k + 1 + length] = True
        rest = bytes(np.frombuffer(t, np.uint8)[~gone[1:-1]]) if t else b""
        out.append((len(t), int(gone.sum()), int((gone[1:] & ~gone[:-1]).sum()), hashlib.sha256(rest).hexdigest()))
    return out


def test_repeated_text_matches_brute_force(docs):
    rows = docs.collect()
    expected = _repeats([r.text for r in rows], 60)
    found = repeated_text.removal_digests(docs, 60).collect()
    assert sorted(tuple(r)[1:] for r in found) == sorted(expected)
    cut = repeated_text.remove_repeats(docs, 60)
    assert cut.columns == docs.columns and cut.count() == len(rows)
    assert repeated_text.removal_digests(docs.limit(0), 60).count() == 0


def test_repeated_passages_of_many_short_words_go(spark):
    passage, brief, string = " ".join(["ab", "cd", "e"] * 17), " ".join(["fg", "h", "ij"] * 16), "x y" + "z" * 500
    twice = " ".join(f"k{i}" for i in range(60))
    parts = [_text(30) for _ in range(8)]
    texts = [f"{parts[0]}\n{passage}\n{parts[1]}", f"{parts[2]}\n{passage}\n{parts[3]}", f"{parts[4]}\n{brief}",
             f"{brief}\n{parts[5]}", f"{parts[6]}\n{string}", f"{parts[7]}\n{string}"]
    rows = [*enumerate(texts), (9, twice), (9, twice)]
    assert len(passage.split()) == 51 and len(passage) < 400
    found = repeated_text.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), words=50).collect()
    assert sorted(tuple(r) for r in found) == [
        (0, f"{parts[0]}\n\n{parts[1]}"), (1, f"{parts[2]}\n\n{parts[3]}"), (2, texts[2]), (3, texts[3]),
        (4, parts[6]), (5, parts[7]), (9, ""), (9, "")]


def test_merged_runs_know_their_common_prefixes():
    texts = [bytes(RNG.choice(b"ab") for _ in range(RNG.randint(0, 20))) for _ in range(300)]
    runs, first = [], 0
    for k in range(5):
        run = sorted(texts[k::5])
        shared, rest = repeated_text.front_code(run)
        runs.append(repeated_text.read_run(shared, np.array([len(t) for t in run]), rest, first))
        first += len(run)
    merged = list(repeated_text.merge_runs(runs))
    assert [t for _, t, _ in merged] == sorted(texts)
    assert all(len(os.path.commonprefix([a[1], b[1]])) == b[0] for a, b in zip(merged, merged[1:]))


def test_repeated_lines_match_brute_force(spark):
    base = [_text(12) for _ in range(15)]
    texts = []
    for i in range(40):
        lines = [_text(2), "", _text(10), RNG.choice(["Read more", "more READ", "Home", "a b c", "a b"])]
        for _ in range(3):
            words = RNG.choice(base).split()
            words[RNG.randrange(12)] = RNG.choice(WORDS)
            lines.append(" ".join(words))
        texts.append((i, "\n".join(lines)))
    lines = [(i, k, set(_words(line))) for i, t in texts for k, line in enumerate(t.split("\n"))]
    lines = [line for line in lines if line[2]]
    expected = {b[:2] for a, b in combinations(lines, 2) if 100 * len(a[2] & b[2]) >= 80 * len(a[2] | b[2])}
    source = spark.createDataFrame(texts, "doc_id long, text string")
    assert {(r.doc_id, r.line) for r in line_duplicates.repeated_lines(source).collect()} == expected
    rest = {r.doc_id: r.text for r in line_duplicates.remove_repeated_lines(source).collect()}
    assert rest == {i: "\n".join([x for k, x in enumerate(t.split("\n")) if (i, k) not in expected]) for i, t in texts}


def test_a_line_keeps_a_bounded_number_of_candidates():
    # One later line and 300 earlier ones, all of which differ from it by more than most.
    pairs = np.array([[9, 0, k // 10, k % 10, 1 + k % 7, 0] for k in range(300)])
    kept = line_duplicates._closest(pairs, 64)
    assert len(kept) == 64 and kept[:, 5].all() and kept[:, 4].max() <= 2


def test_lines_whose_closest_candidate_fails_still_match(spark, monkeypatch):
    words = [f"w{k}" for k in range(40)]
    texts = []
    for i in range(60):
        lines = []
        for size in (9, 12, 30):
            line = words[:size]
            for k in range(1 + i % 3):
                line[RNG.randrange(size)] = RNG.choice(words)
            lines.append(" ".join(line))
        texts.append((i, "\n".join(lines)))
    lines = [(i, k, set(_words(line))) for i, t in texts for k, line in enumerate(t.split("\n"))]
    expected = {b[:2] for a, b in combinations(lines, 2) if 100 * len(a[2] & b[2]) >= 80 * len(a[2] | b[2])}
    monkeypatch.setattr(line_duplicates, "CLOSEST", 1)
    source = spark.createDataFrame(texts, "doc_id long, text string")
    assert {(r.doc_id, r.line) for r in line_duplicates.repeated_lines(source).collect()} == expected


def test_repeated_lines_of_odd_rows(docs):
    assert line_duplicates.remove_repeated_lines(docs).count() == docs.count()
    assert line_duplicates.remove_repeated_lines(docs.limit(0)).count() == 0


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_bpe_equals_the_tokenizers_library(spark, docs, vocabulary):
    library = Tokenizer.from_file(vocabulary)
    texts = [*(r.text for r in docs.collect()), "It's I'LL 12a ½Ⅷ", "ΣΑΣ ΟΔΟΣ İ", "a<|endoftext|>b", "x\x1cy\x85z",
             "é ́a", "ab" * 900 + "!!!", "😀👍🏽 don't'S"]
    source = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in bpe.round_trips(source, vocabulary).collect():
        ids = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (
            len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(),
            hashlib.sha256(decoded.encode()).hexdigest()), texts[r.doc_id]


def test_packing_places_every_token_once(docs, vocabulary):
    library = Tokenizer.from_file(vocabulary)
    source = docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    expected = {r.doc_id: [*library.encode(r.text or "", add_special_tokens=False).ids, 2] for r in source.collect()}
    pieces = packing.pack_documents(source, vocabulary, capacity=256).collect()
    got, sequences = {}, {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert p.start == len(got.setdefault(p.doc_id, [])) and zlib.crc32(p.ids) == p.ids_crc32
        got[p.doc_id] += np.frombuffer(p.ids, "<u4").tolist()
        assert p.doc_tokens == len(expected[p.doc_id])
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert got == expected
    for spans in sequences.values():
        ends = np.cumsum([n for _, n in sorted(spans)])
        assert [a for a, _ in sorted(spans)] == [0, *ends[:-1]] and ends[-1] <= 256 and ends[-1] & (ends[-1] - 1) == 0


def test_ordinal_grades_held_out_texts(spark):
    """Three grades, made up here: texts hold no, one or two kinds of marker words."""
    rows = [(i, _text(40) + " good" * (i % 3 > 0) + " great" * (i % 3 > 1), i % 3) for i in range(2300)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows if r[0] < 2000] + [(None, 1), (5, None)],
                                   "doc_id long, grade int")
    found = ordinal.grade_documents(docs, ordinal.train(docs, labels, "grade"), reach=2).where("doc_id >= 2000").collect()
    assert np.mean([round(r.expected_grade) == r.doc_id % 3 for r in found]) > 0.95
    assert np.mean([r.reached == (r.doc_id % 3 == 2) for r in found]) > 0.95
    untrained = ordinal.train(docs, labels.limit(0), "grade")
    assert ordinal.grade_documents(docs, untrained).count() == 2300


def test_rules_and_forest(spark, docs):
    good = [(i, _text(RNG.randint(60, 200)).capitalize() + ".") for i in range(600)]
    junk = [(i, " ".join(w + "###" for w in _text(100).split())) for i in range(600, 640)]
    source = spark.createDataFrame(good + junk, "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1) for i in range(300)], "doc_id long, quality int")
    found = quality_rules.flag_anomalies(source, labels).collect()
    assert sum(r.kept for r in found if r.doc_id < 600) > 585 and not any(r.kept for r in found if r.doc_id >= 600)
    stats = quality_rules.rule_statistics(spark.createDataFrame(
        [(1, "a b c a b c d #1\n\nx é\nx é\n \n"), (2, None)], "doc_id long, text string")).orderBy("doc_id").collect()
    assert tuple(stats[0])[:6] == (1, 12, 13, 1, 1, 6) and set(tuple(stats[1])[1:]) == {0}
    assert quality_rules.flag_anomalies(docs, labels.limit(0)).count() == docs.count()


def test_anomaly_cutoff_comes_from_all_labelled_documents(spark):
    docs = spark.createDataFrame([(i, _text(60 + i % 90)) for i in range(400)], "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "1 AS quality")
    found = quality_rules.flag_anomalies(docs, labels, good_loss=0.1, trees=3, tree_rows=8).collect()
    scores = np.array([r.score for r in found if not r.base_failed])
    assert len(scores) == 400
    assert [r.kept for r in found] == [bool(r.score <= np.quantile(scores, 0.9) + 1e-12) for r in found]


def test_near_vectors_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "PART_ROWS", 40)
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((12, 16))
    vectors = [(centres[i % 12] + rng.standard_normal(16) * 0.12).tolist() for i in range(150)]
    vectors += [vectors[0], None, [0.0] * 16, [float("nan")] * 16, [1.0, None] * 8, [1.0]]
    rows = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    x = np.array(vectors[:151])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T >= 0.9
    label = _components(list(range(151)), lambda a, b: near[a, b])
    found = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors.near_vectors(rows, leaf_rows=30).collect()}
    assert {i: found[i] for i in range(151)} == {i: (int(near[i].sum()) - 1, label[i]) for i in range(151)}
    assert all(found[i] == (0, i) for i in range(151, 156))
    assert near_vectors.near_vectors(rows.limit(0)).count() == 0


def test_licences_come_from_the_text_or_the_nearest_folder(spark):
    files = [(1, "a/LICENSE", "Released under the MIT License."), (2, "a/b/x.py", _text(30)),
             (3, "a/b/c/LICENSE.txt", "Licensed under the Apache License, Version 2.0."), (4, "a/b/c/d/y.py", _text(20)),
             (5, "a/z.py", _text(9) + "\nThis work is licensed under the GNU General Public License, version 3."),
             (6, "other/x", None), (7, None, "")]
    found = licences.scan(spark.createDataFrame(files, "id long, path string, text string"), "id").collect()
    assert {r.id: (r.licence, r.licence_folder) for r in found} == {
        1: ("MIT", None), 2: ("MIT", "a"), 3: ("Apache-2.0", None), 4: ("Apache-2.0", "a/b/c"), 5: ("GPL-3.0", None),
        6: (None, None), 7: (None, None)}


def test_licences_of_headers_and_whole_licence_files(spark):
    """Usual headers, with comment marks, and full licence files; the names of holders are made up."""
    texts = resources.files("ordermart.llm") / "licence_texts"
    apache = """# Copyright 2020 Some Holder
#
# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
import os
"""
    expected = {"a.py": (apache, "Apache-2.0"), "b.c": ("// SPDX-License-Identifier: MIT\nint x;", "MIT"),
                "c/LICENSE": ("MIT License\n\nCopyright (c) 2020 Some Holder. All rights reserved.\n\n"
                              + (texts / "MIT.txt").read_text(), "MIT"),
                "c/d.py": (_text(40), "MIT"), "e.txt": ("Copyright 2020 Some Holder. All rights reserved.", "proprietary"),
                "f.txt": ("MIT\n" + _text(20), None)}
    for name in ("GPL-2.0", "GPL-3.0", "LGPL-3.0", "MPL-2.0", "Apache-2.0", "BSD-3-Clause", "BSD-2-Clause"):
        expected[f"{name}/COPYING"] = (_text(5) + "\n" + (texts / f"{name}.txt").read_text(), name)
        expected[f"{name}/src/x.py"] = (_text(30), name)
    files = spark.createDataFrame([(k, p, t) for k, (p, (t, _)) in enumerate(expected.items())], "id long, path string, text string")
    others = spark.range(100, 400).selectExpr("id", "concat('other/', id) AS path", "concat('the text of ', id) AS text")
    found = licences.scan(files.union(others), "id").collect()
    assert {r.path: r.licence for r in found if r.id < 100} == {p: licence for p, (_, licence) in expected.items()}
    assert not any(r.licence for r in found if r.id >= 100)


def test_moderately_similar_sets_meet_in_few_pairs(spark):
    """Sets that share 60% with each other, all in one band, bring no more pairs than sets."""
    common = np.arange(300, dtype=np.uint64) * np.uint64(977)
    rows = []
    for i in range(400):
        values = ta.mix(np.concatenate([common, np.arange(100, dtype=np.uint64) + np.uint64(10**6 + 1000 * i)]))
        rows.append((i, 1, 400, bytearray(near_duplicates.registers(near_duplicates.minima(values)).tobytes())))
    sets = spark.createDataFrame(rows, "node long, band long, n_shingles long, sketch binary")
    found = near_duplicates._meetings(sets.select("node", "band"), sets.drop("band"), 0.75).collect()
    label = {i: i for i in range(400)}
    for a, b in sorted(found, key=lambda r: r.b):
        label[a] = min(label[a], label[b])
    assert len(found) < 400 and sum(label[i] == 0 for i in label) > 390


def test_vectors_of_every_length_are_compared(spark):
    rows = [(1, [1.0, 0.0, 0.0]), (2, [0.0, 1.0, 0.0]), (3, [0.0, 2.0, 0.1]), (4, [1.0, 1.0]), (5, [2.0, 2.0]), (6, None), (7, [0.0])]
    found = near_vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found.collect()} == {
        1: (0, 1, True), 2: (1, 2, True), 3: (1, 2, False), 4: (1, 4, True), 5: (1, 4, False), 6: (0, 6, True), 7: (0, 7, True)}
