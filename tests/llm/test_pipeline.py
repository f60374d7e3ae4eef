"""The corpus pipeline and its stages on made-up documents with clashing ids and columns."""

from __future__ import annotations

import random

import pytest

from ordermart.llm import line_duplicates, near_duplicates, repeated_text

corpus_pipeline = pytest.importorskip("corpus_pipeline")

RNG = random.Random(8)
WORDS = ["".join([RNG.choice("abcdefghij") for _ in range(RNG.randint(3, 9))]) for _ in range(3000)]


def _text(n: int) -> str:
    return " ".join([RNG.choice(WORDS) for _ in range(n)])


def test_texts_under_one_id_both_stay(spark):
    first, second = _text(80), _text(80)
    rows = [(1, first), (1, second), (1, second), (2, first), (3, _text(50)), (4, None), (4, " "), (3, ""), (None, first)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, set_digest string")
    kept = near_duplicates.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(map(repr, map(tuple, kept.collect()))) == sorted(repr((*r, "x")) for r in
        [(1, first), (1, second), rows[4], (4, None), (4, " "), (3, ""), (None, first)])


@pytest.mark.parametrize("tool", [line_duplicates.remove_repeated_lines, repeated_text.remove_repeats])
def test_columns_of_any_name_come_back_unchanged(spark, tool):
    rows = [(i, _text(20), "a", "b", "c", "d", i) for i in range(5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _key string, _rest string, gone string, text_left string, key long")
    assert sorted(map(tuple, tool(docs).collect())) == rows


def test_all_stages_run_and_keep_clean_documents(spark, tmp_path):
    good = {i: _text(120) for i in range(60)}
    poor = {100 + i: "buy now " * 40 + str(i) for i in range(60)}
    rows = [*good.items(), *poor.items(), (200, good[7]), (7, _text(90))]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(i, int(i < 100), 0) for i in [*good, *poor]]
    spark.createDataFrame(labels, "doc_id long, quality long, toxic long").write.parquet(str(tmp_path / "labels.parquet"))
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    # The copy loses its only line and is packed as an empty text.
    assert {r.doc_id for r in pieces} == {*good, 200} and [r.doc_tokens for r in pieces if r.doc_id == 200] == [1]
    assert sum(r.start == 0 for r in pieces) == len(good) + 2
