"""Toxicity of whole texts from a learned, weighted lexicon.

Texts are folded first: look-alike letters, and digits that stand for letters inside
words, become the letters they imitate. The lexicon holds word beginnings, so it covers a
word's endings, and short words as a whole, with the weight of evidence of each, learned from labelled documents. A
keyword automaton finds all entries in one pass; phrases in which an entry is harmless
are taken back; the sum is set against the text's length.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tidewater.llm.words import shingle_set
from tidewater.operators.versions import keep_least

# Letters of other scripts, and signs, that pass for Latin letters.
LOOK_ALIKES = {
    "а": "a", "е": "e", "о": "o", "р": "p", "с": "c", "х": "x", "у": "y", "і": "i", "ј": "j", "ѕ": "s",
    "α": "a", "ε": "e", "ο": "o", "ρ": "p", "ι": "i", "ν": "v", "τ": "t", "κ": "k", "ı": "i", "ł": "l",
    "@": "a", "$": "s", "€": "e",
}
# Digits that stand for letters inside words.
DIGITS = str.maketrans("013457", "oieast")
# Phrases in which a word of the lexicon is harmless.
EXCEPTIONS = ("trash can", "trash bin", "trash bag", "clown fish", "pond scum")

# Marks, blanks and control signs part words; zero-width signs vanish.
_PLAIN = str.maketrans(
    {chr(c): " " for c in (*range(128), *range(0xA0, 0xC0), *range(0x2010, 0x2060)) if not chr(c).isalnum()}
    | dict.fromkeys("​‌‍⁠﻿­")
    | LOOK_ALIKES
)
_NUMBER = re.compile("[0-9]+")

# Labelled documents that the lexicon is learned from, at most, by class.
FIT_TOXIC, FIT_CLEAN = 5000, 20000
# Letters of a word's beginning; a shorter word counts as a whole, with the blank that ends it.
SHORTEST, LONGEST = 4, 12
# Entries looked at for the lexicon, at most.
ENTRIES = 5000
# Strings that a task counts before it hands their counts over.
COUNTED = 1 << 18
# Log odds that a score starts from, and that a text of a thousand words adds to what is asked.
START = -6.5


class Lexicon(NamedTuple):
    """Word beginnings, and whole words that end in a blank, with their weights as log odds; phrases that excuse them."""

    entries: tuple[str, ...] = ()
    weights: tuple[float, ...] = ()
    exceptions: tuple[str, ...] = ()


def _letters(m: re.Match) -> str:
    text, a, b = m.string, m.start(), m.end()
    inside = (a > 0 and text[a - 1].isalpha()) or (b < len(text) and text[b].isalpha())
    return m[0].translate(DIGITS) if inside else m[0]


def fold(text: str | None) -> list[str]:
    """Words of ``text`` in lower case, with everything that imitates a letter as that letter."""
    text = (text or "").lower()
    if not text.isascii():
        text = unicodedata.normalize("NFKC", text)
    return _NUMBER.sub(_letters, text).translate(_PLAIN).split()


def _entries(word: str) -> list[str]:
    """What the lexicon may hold of a word."""
    return [word[:n] for n in range(SHORTEST, min(len(word), LONGEST) + 1)] or [word + " "]


def _beginnings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """In how many documents of each class some word begins with each string, or is it if short.

    A string comes once for each lot of documents that holds it.
    """
    clean, bad = Counter(), Counter()

    def counted() -> pd.DataFrame:
        entries = list(clean.keys() | bad.keys())
        found = pd.DataFrame({"entry": entries, "clean": [clean[e] for e in entries], "bad": [bad[e] for e in entries]})
        clean.clear()
        bad.clear()
        return found

    for batch in batches:
        for text, toxic in zip(batch.text, batch.toxic, strict=True):
            (bad if toxic else clean).update({e for w in set(fold(text)) for e in _entries(w)})
            if len(clean) + len(bad) >= COUNTED:
                yield counted()
    if clean or bad:
        yield counted()


def _copy_marks(texts: pd.Series) -> pd.Series:
    """Least shingles in three orders; near copies mostly share all of them."""
    sets = (shingle_set(t, 3) for t in texts)
    return pd.Series(
        [[int((s * np.uint64(i)).min() >> np.uint64(1)) if len(s) else 0 for i in (3, 5, 7)] for s in sets], dtype=object
    )


def learn(
    labelled: DataFrame,
    exceptions: Sequence[str] = EXCEPTIONS,
    fit_toxic: int = FIT_TOXIC,
    fit_clean: int = FIT_CLEAN,
) -> Lexicon:
    """Lexicon from ``labelled(doc_id, text, toxic)``; rows without id, text or label teach nothing.

    At most ``fit_toxic`` and ``fit_clean`` ids are used, those with the least hashes, so
    the fit costs the same at any size. Of near copies among them, which agree in all
    marks, the least id counts. An entry must be too one-sided for chance, given how many
    strings are looked at. Without examples of both classes the lexicon is empty.
    """
    known = labelled.where("text is not null and toxic in (0, 1)").select("doc_id", "text", "toxic")
    ids = known.where("doc_id is not null").select("doc_id", "toxic").distinct()
    order = F.xxhash64("doc_id"), F.col("doc_id")
    # chosen by id alone, which lets Spark drop all other texts before they are joined with labels
    chosen = ids.where("toxic = 1").orderBy(*order).limit(fit_toxic).unionByName(
        ids.where("toxic = 0").orderBy(*order).limit(fit_clean)
    )
    marked = known.join(F.broadcast(chosen.select("doc_id")), "doc_id", "left_semi").withColumn(
        "marks", pandas_udf(_copy_marks, "array<long>")("text")
    )
    sample = keep_least(marked, ["toxic", "marks"], ["doc_id", "text"]).select("text", "toxic").persist()
    size = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    clean, bad = size.get(0, 0), size.get(1, 0)
    if not clean or not bad:
        sample.unpersist()
        return Lexicon(exceptions=tuple(exceptions))
    counts = (
        sample.mapInPandas(_beginnings, "entry string, clean long, bad long")
        .groupBy("entry")
        .agg(F.sum("clean").alias("clean"), F.sum("bad").alias("bad"))
        .where("clean + bad > 2")
        .persist()
    )
    tried, usual = counts.count(), bad / (clean + bad)
    n, part = F.col("clean") + F.col("bad"), F.col("bad") / (F.col("clean") + F.col("bad"))
    surprise = F.col("bad") * F.log(part / usual) + F.when(part < 1, F.col("clean") * F.log((1 - part) / (1 - usual))).otherwise(0)
    weight = F.log((F.col("bad") + 0.5) / (bad + 1.0)) - F.log((F.col("clean") + 0.5) / (clean + 1.0))
    rows = (
        counts.where((part > usual) & (n > 2))
        .select("entry", "bad", weight.alias("weight"), surprise.alias("surprise"))
        .where((F.col("surprise") > math.log(max(tried, 1))) & (F.col("weight") > 2))
        .orderBy(F.desc("surprise"), "entry")
        .limit(ENTRIES)
        .collect()
    )
    counts.unpersist()
    sample.unpersist()
    # of beginnings that stand for the same words, the longest is the most specific
    support = {r.entry: r.bad for r in rows}
    longer = Counter()
    for entry, found in support.items():
        longer[entry[:-1]] = max(longer[entry[:-1]], found)
    chosen = [r for r in rows if longer[r.entry] < 0.9 * r.bad]
    return Lexicon(tuple(r.entry for r in chosen), tuple(r.weight for r in chosen), tuple(exceptions))


def automaton(lexicon: Lexicon) -> ahocorasick.Automaton:
    """Finds entries at word beginnings, and exception phrases, in one pass."""
    found = ahocorasick.Automaton()
    for entry, weight in zip(lexicon.entries, lexicon.weights, strict=True):
        found.add_word(" " + entry, (len(entry), weight))
    for phrase in lexicon.exceptions:
        plain = " ".join(fold(phrase))
        found.add_word(f" {plain} ", (len(plain) + 1, 0.0))
    if len(found):
        found.make_automaton()
    return found


def score(text: str | None, found: ahocorasick.Automaton) -> float:
    """0 to 1: the evidence of all entries outside exception phrases, set against the text's length."""
    words = fold(text)
    plain = " " + " ".join(words) + " "
    hits = [(end - size + 1, end, weight) for end, (size, weight) in found.iter(plain)] if len(found) else []
    excused = [(a, b) for a, b, weight in hits if not weight]
    best: dict[int, float] = {}
    for a, b, weight in hits:
        if weight and not any(x <= a and b <= y for x, y in excused):
            best[a] = max(weight, best.get(a, 0.0))
    level = START + sum(best.values()) - math.log1p(len(words) / 1000) * (len(best) > 0)
    return 1 / (1 + math.exp(-max(-30.0, min(30.0, level))))


def with_toxicity(docs: DataFrame, lexicon: Lexicon, column: str = "toxicity") -> DataFrame:
    """``docs`` with a score from 0 to 1 in ``column``, which replaces one of that name.

    Whole texts are read, in one pass each. Missing and empty texts, and those
    without any entry, score lowest.
    """

    @pandas_udf("double")
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        found = automaton(lexicon)
        for texts in batches:
            yield pd.Series([score(t, found) for t in texts], dtype="float64")

    return docs.withColumn(column, scores("text"))
