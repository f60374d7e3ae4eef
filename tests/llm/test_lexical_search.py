"""Ranked search against scores worked out one document at a time, on made-up texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from ordermart.llm import lexical_search

RNG = random.Random(11)
WORDS = ["".join(RNG.choice("abcdeé") for _ in range(RNG.randint(1, 4))) for _ in range(300)]


def _text(n: int) -> str:
    return " ".join([RNG.choice(WORDS[: RNG.choice([20, 300])]) for _ in range(n)])


def _terms(text: str | None) -> list[str]:
    found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return ["".join([c.lower() if c.isascii() else c for c in t]) for t in found]


def _expected(docs: list, items: list, k: int) -> list:
    held = [(i, Counter(_terms(t))) for i, t in docs]
    n_docs, total = sum(1 for _, c in held if c), sum(c.total() for _, c in held)
    found = []
    for item, text in items:
        terms = _terms(text)
        weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(t in c for _, c in held) + 1)))
                  for t in set(terms)}
        scores = []
        for doc, counts in held:
            m = 25 + 75 * counts.total() * n_docs // max(total, 1)
            score = sum(weight[t] * (10**9 * counts[t] // (1000 * counts[t] + 8 * m)) for t in terms)
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        found += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return found


@pytest.mark.parametrize("together", [4096, 7])
def test_ranks_equal_brute_force(spark, monkeypatch, together):
    monkeypatch.setattr(lexical_search, "QUERIES_AT_ONCE", together)
    monkeypatch.setattr(lexical_search, "_DOCS_AT_ONCE", 50)
    docs = [(i, _text(RNG.randint(1, 120))) for i in range(400)]
    docs += [(400 + i, docs[3][1]) for i in range(40)]  # many ties
    docs += [(500, None), (501, ""), (502, " .,;\n"), (503, "É é_E"), (504, _text(30_000)), (505, "x" * 50_000),
             (None, "no id ab"), docs[5]]
    items = [(i, _text(RNG.randint(1, 30))) for i in range(20)]
    items += [(20, None), (21, ""), (22, "unheardof"), (23, docs[3][1]), (24, "é É e ab ab"), items[0], (None, _text(4))]
    table = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, score long, query string")
    asked = spark.createDataFrame([(*i, 2) for i in items], "item_id long, text string, rank int")
    found = lexical_search.search(table.repartition(5), asked)
    key = lambda r: (r[0] is None, r[0] or 0, r[1])
    assert sorted(map(tuple, found.collect()), key=key) == sorted(_expected(docs, items, 10), key=key)


@pytest.mark.parametrize("docs, items", [([], []), ([], [(1, "a")]), ([(1, "a")], []), ([(1, None)], [(1, None)])])
def test_empty_tables(spark, docs, items):
    assert lexical_search.search(spark.createDataFrame(docs, "doc_id long, text string"),
                                 spark.createDataFrame(items, "item_id long, text string")).count() == 0
