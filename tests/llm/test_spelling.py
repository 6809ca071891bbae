"""Spelling variants against all pairs of words, compared letter by letter."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from tidewater.llm.spelling import near_words, one_edit, spelling_variants


def edits(word: str, letters: str) -> set[str]:
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return (
        {a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters} | {a + c + b[1:] for a, b in cuts if b for c in letters}
    ) - {word}


def plain_variants(texts: list[str | None], shortest: int, least: int, times: int) -> list[tuple]:
    lower = lambda w: "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in w)
    seen = Counter(lower(w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in seen.items() if len(w) >= shortest and n >= least}
    letters = "".join({c for w in words for c in w})
    near = {w: [v for v in edits(w, letters) if v in words] for w in words}
    best = {w: min(near[w], key=lambda v: (-words[v], v), default=None) for w in words}
    form = {w: v if v and words[v] >= times * words[w] else None for w, v in best.items()}

    def root(w: str) -> str:
        return root(form[w]) if form[w] else w

    return sorted(((w, form[w], root(w), words[w], len(near[w]), words.get(form[w])) for w in words), key=repr)


def made_up_texts() -> list[str | None]:
    rng = random.Random(3)
    base = ["".join(rng.choice("abcdéÉß") for _ in range(rng.randrange(3, 7))) for _ in range(60)]
    texts: list[str | None] = [None, "", " ", "abcd" * 900, "abcd" * 900 + "a", "ABCD,abcd;Abcd×abcd÷abcd abc"]
    for w in base:
        texts += [f"{w} {w.upper() if w.isascii() else w}\n" * rng.choice((1, 3, 30))]
        texts += [" ".join(sorted(edits(w, "abcdé"))[rng.randrange(5) :: 9])] * rng.choice((1, 2, 6))
    return texts


@pytest.mark.parametrize("block", [2000, 7])
def test_equals_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr("tidewater.llm.spelling.BLOCK", block)
    texts = made_up_texts()
    docs = spark.createDataFrame([(t, "x", 1) for t in texts], "text string, word string, n int").repartition(3)
    found = spelling_variants(docs, shortest=4, least=2, times=3)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    rows = sorted(map(tuple, found.collect()), key=repr)
    assert rows == plain_variants(texts, 4, 2, 3)
    # some word reaches its root over another one
    assert any(form and form != root for _, form, root, *_ in rows)


def test_no_words(spark):
    docs = spark.createDataFrame([(None,), ("",), ("short",)], "text string")
    assert spelling_variants(docs).collect() == []
    assert spelling_variants(docs.limit(0)).collect() == []
    with pytest.raises(ValueError, match="circle"):
        spelling_variants(docs, times=1)


def test_a_replaced_letter_of_the_same_group_and_of_another(spark):
    words = spark.createDataFrame([("aaaaaa", 5), ("aaaaaf", 6), ("aaaaab", 7), ("aaaaa", 8), ("bbaaaa", 9)], "word string, n long")
    pairs = {(r.word, r.near, r.near_n) for r in near_words(words).collect()}
    assert pairs >= {("aaaaaa", "aaaaaf", 6), ("aaaaaf", "aaaaab", 7), ("aaaaa", "aaaaab", 7)} and len(pairs) == 12


def test_one_edit():
    letters = lambda *words: np.array([list(map(ord, w)) for w in words])
    assert one_edit(letters("abc", "abc", "aaa"), letters("ab", "bc", "aa")).all()
    assert not one_edit(letters("abc", "abb"), letters("ba", "ba")).any()
    assert one_edit(letters("abc", "abc", "abc"), letters("abd", "abc", "acb")).tolist() == [True, False, False]
