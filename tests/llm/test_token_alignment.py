"""Aligned tokens against byte ranges compared pair by pair, on made-up texts."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from ordermart.llm import token_alignment
from ordermart.llm.bpe import _byte_characters

RNG = random.Random(2)
ODD = [None, "", " ", "  ", "a", " a", "a ", "a  b", "a \n b", "\n\n x\t y ", "tab\tand\r\nbreak", "don't  we'll", "日本語 のテキスト",
       "é é ﬁ ①", "under▁score here", "<s> </s> <unk> <|endoftext|> <0x41>", "x y  z\u0085 w", "\x1c a\x1d b",
       "🙂🙂 ok🙂", "123 4567 8.9e10", "word" * 400, " " * 70 + "x" + " " * 9, "\u0000 nul", "same text here", "same text here"]


def _files() -> tuple[str, str]:
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def _texts() -> list[str | None]:
    letters = "abcdefghiklmnoprstu  \n.,-é'1" + "语"
    return ODD + ["".join([RNG.choice(letters) for _ in range(RNG.randint(1, 300))]) for _ in range(60)]


def _ranges(texts: list[str | None]) -> list[tuple[list, list]]:
    """Both sides' tokens as (id, start, end), by whole texts through the tokenizers' own libraries."""
    first, second = Tokenizer.from_file(_files()[0]), sentencepiece.SentencePieceProcessor(model_file=_files()[1])
    first.encode_special_tokens = True
    byte_of = {c: b for b, c in enumerate(_byte_characters())}
    found = []
    for text in texts:
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = second.encode(text or "")
        spelled = [[bytes([byte_of[c] for c in first.id_to_token(i)]) for i in a],
                   [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()
                    for i, p in ((i, second.id_to_piece(i)) for i in b)]]
        sides = []
        for ids, parts in zip((a, b), spelled):
            ends = [sum(map(len, parts[:k])) for k in range(len(parts) + 1)]
            sides.append(list(zip(ids, ends, ends[1:])))
        same = all(b"".join(parts) == (" " + (text or "")).encode() for parts in spelled)
        found.append(tuple(sides) if text and same else ([], []))
    return found


def _expected(texts: list[str | None]) -> list[tuple]:
    ranges = _ranges(texts)
    links = [[(x, y) for x, s, e in a for y, t, f in b if s < f and t < e] for a, b in ranges]
    counts = Counter(pair for found in links for pair in found)
    best: dict[int, int] = {}
    for (_, y), n in counts.items():
        best[y] = max(best.get(y, 0), n)
    rows = []
    for (a, b), found in zip(ranges, links):
        groups, i, j = [], 0, 0
        for end in sorted({e for *_, e in a} & {e for *_, e in b}):
            own = [[], []]
            while i < len(a) and a[i][2] <= end:
                own[0].append(str(a[i][0]))
                i += 1
            while j < len(b) and b[j][2] <= end:
                own[1].append(str(b[j][0]))
                j += 1
            groups.append("|".join(map(",".join, own)))
        rows.append((len(a), len(b), len(groups), len(found), sum(counts[p] == best[p[1]] for p in found),
                     sum(counts[p] for p in found), hashlib.sha256(";".join(groups).encode()).hexdigest() if a else ""))
    return rows


@pytest.mark.parametrize("frequent, remembered", [(1 << 18, 250_000), (40, 30), (0, 250_000)])
def test_agreement_equals_brute_force(spark, monkeypatch, frequent, remembered):
    monkeypatch.setattr(token_alignment, "FREQUENT_PAIRS", frequent)
    monkeypatch.setattr(token_alignment, "REMEMBERED", remembered)
    texts = _texts()
    ids = [i if i % 9 else None for i in range(len(texts))]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in zip(ids, texts)], "doc_id long, text string, row long, a string")
    found = token_alignment.alignment_strength(docs.repartition(3), *_files())
    assert sorted(map(repr, map(tuple, found.collect()))) == \
        sorted([repr((i, *r)) for i, r in zip(ids, _expected(texts))])
    assert any(r[0] for r in _expected(texts[13:16])) and not _expected(["under▁score here"])[0][0]


def test_no_documents(spark):
    assert token_alignment.alignment_strength(spark.createDataFrame([], "doc_id long, text string"), *_files()).count() == 0
