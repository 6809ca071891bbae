"""Spelling variants: which words of a corpus are one letter away from a much more frequent one.

Words one letter apart have letter counts whose squared distance is at most two. The
distances of whole blocks of words come from one matrix product; only pairs within that
distance are compared letter by letter.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.components import settled

LETTERS = "A-Za-zÀ-ÿ"
# Distinct words that a task counts before it passes them on.
WORDS_HELD = 1 << 20
# Characters of a text that is read word by word.
LONG = 1 << 20
# Letters of pairs that are compared at a time.
PAIR_LETTERS = 1 << 22
# Groups that letters are dealt to: words meet only if their counts per group differ as one edit allows.
GROUPS = 5
# Words on one side of a block at most, on average.
BLOCK = 2000
_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def count_words(docs: DataFrame, shortest: int = 6, least: int = 5) -> DataFrame:
    """``(word, n)``: the words of ``docs(text)`` that occur at least ``least`` times.

    A word is a longest run of Latin letters up to U+00FF, of at least ``shortest``; only A-Z
    count as a-z. Missing texts have none.
    """
    pattern = re.compile(f"[{LETTERS}]{{{shortest},}}")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter[str] = Counter()
        for batch in batches:
            for text in batch.text.dropna():
                # all words of a long text at once would take much memory
                found.update(pattern.findall(text) if len(text) < LONG else (m[0] for m in pattern.finditer(text)))
                if len(found) > WORDS_HELD:
                    yield _counted(found)
                    found.clear()
        if found:
            yield _counted(found)

    counts = docs.select("text").mapInPandas(run, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _counted(found: Counter[str]) -> pd.DataFrame:
    return pd.DataFrame({"word": [w.translate(_LOWER) for w in found], "n": list(found.values())})


def letter_counts(words: Sequence[str]) -> np.ndarray:
    """How often each letter, one per column, stands in each word: a-z, then the letters from U+00C0 on."""
    codes = np.frombuffer("".join(words).encode("utf-16-le"), np.uint16).astype(np.int64)
    column = np.where(codes < 0xC0, codes - ord("a"), codes - 0xC0 + 26)
    home = np.repeat(np.arange(len(words)), list(map(len, words)))
    return np.bincount(home * 90 + column, minlength=90 * len(words)).reshape(-1, 90)


def one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether one edit turns each row of letters of ``a`` into that of ``b``, which has as many letters or one less."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(axis=1) == 1
    before = np.logical_and.accumulate(a[:, :-1] == b, axis=1).sum(axis=1)
    behind = np.logical_and.accumulate((a[:, 1:] == b)[:, ::-1], axis=1).sum(axis=1)
    return before + behind >= b.shape[1]


def _visits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The block that each word is at home in, and those whose words may be one edit away.

    A block is named by the counts per letter group. A word visits the blocks with one
    letter more, and of the two ways to replace a letter by one of another group only
    that which raises the earlier group, so that two words meet in one block.
    """
    groups = np.arange(90)[:, None] % GROUPS == np.arange(GROUPS)
    one = np.eye(GROUPS, dtype=np.int64)
    steps = np.array([0 * one[0], *one, *(one[i] - one[j] for j in range(GROUPS) for i in range(j))])
    for batch in batches:
        homes = letter_counts(batch.word) @ groups
        around = homes[:, None] + steps
        word, step = np.nonzero((around >= 0).all(axis=2))
        names = around[word, step].astype("<i4").view(f"V{4 * GROUPS}").ravel().tolist()
        yield pd.DataFrame({"block": names, "guest": step > 0, "word": batch.word.to_numpy()[word], "n": batch.n.to_numpy()[word]})


def _near(ours: np.ndarray, theirs: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places in ``ours`` and ``theirs`` of words one edit apart; all of either have one length, ours the greater."""
    # products of longer words would not be exact in single precision
    kind = np.float32 if len(ours[0]) < 2000 else np.float64
    a, b = letter_counts(ours).astype(kind), letter_counts(theirs).astype(kind)
    distance = (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * (a @ b.T)
    i, j = np.nonzero(distance <= 2)
    a, b = (np.frombuffer("".join(w).encode("utf-16-le"), np.uint16).reshape(len(w), -1) for w in (ours, theirs))
    step = max(1, PAIR_LETTERS // len(ours[0]))
    for lo in range(0, len(i), step):
        p, q = i[lo : lo + step], j[lo : lo + step]
        good = one_edit(a[p], b[q])
        yield p[good], q[good]


def _compare(rows: pd.DataFrame) -> pd.DataFrame:
    """Near words of some blocks, each pair in both directions."""
    word, n, home, guest = (rows[c].to_numpy() for c in ("word", "n", "home", "guest"))
    word = word.astype(object)
    size = np.array([len(w) for w in word])
    cell = rows.groupby(["block", "i", "j"], sort=False).ngroup().to_numpy()
    order = np.lexsort((size, ~home, cell))
    marks = np.stack([cell, home, size])[:, order]
    pieces = np.split(order, np.flatnonzero((marks[:, 1:] != marks[:, :-1]).any(axis=0)) + 1)
    left, right, ours = [order[:0]], [order[:0]], order[:0]
    for piece in pieces:
        if home[piece[0]]:
            ours = piece
        elif len(ours) and cell[ours[0]] == cell[piece[0]]:
            for p, q in _near(word[ours], word[piece]):
                p, q = ours[p], piece[q]
                # two words at home in the block stand on both sides
                once = guest[q] | (word[p] < word[q]).astype(bool)
                left.append(p[once])
                right.append(q[once])
    a, b = np.concatenate(left + right), np.concatenate(right + left)
    return pd.DataFrame({"word": word[a], "near": word[b], "near_n": n[b]})


def near_words(words: DataFrame) -> DataFrame:
    """``(word, near, near_n)``: for each of ``words(word, n)`` every other one that is one edit away, with its count.

    Words are distinct and in lower case. A block with many words is cut into a grid of
    pieces on different tasks.
    """
    visits = settled(words.mapInPandas(_visits, "block binary, guest boolean, word string, n long"), "letter-blocks")
    widths = (
        visits.groupBy("block")
        .agg(F.count_if(~F.col("guest")).alias("homes"), F.count("*").alias("all"))
        .where("homes > 0 and all > 1")
        .select("block", F.ceil(F.col("homes") / BLOCK).alias("rows"), F.ceil(F.col("all") / BLOCK).alias("columns"), "all")
    )
    placed = visits.join(widths, "block")
    slice_ = lambda width: F.pmod(F.xxhash64("word"), F.col(width)).cast("int")
    every = lambda width: F.explode(F.sequence(F.lit(0), F.col(width).cast("int") - 1))
    homes = placed.where(~F.col("guest")).withColumn("i", slice_("rows")).withColumn("j", every("columns"))
    others = placed.withColumn("j", slice_("columns")).withColumn("i", every("rows"))
    cells = homes.withColumn("home", F.lit(True)).unionByName(others.withColumn("home", F.lit(False)))
    # small blocks share a group of about a full one; each piece of a large one is a group
    spread = max(1, (widths.agg(F.sum("all")).first()[0] or 0) // BLOCK)
    group = F.when(F.col("columns") > 1, F.xxhash64("block", "i", "j")).otherwise(F.pmod(F.xxhash64("block"), F.lit(spread)))
    return (
        cells.select(group.alias("group"), "block", "i", "j", "home", "guest", "word", "n")
        .groupBy("group")
        .applyInPandas(_compare, "word string, near string, near_n long")
    )


def spelling_variants(docs: DataFrame, shortest: int = 6, least: int = 5, times: int = 5) -> DataFrame:
    """Words of ``docs(text)`` grouped by spelling: ``(word, form, root, n, n_near, form_n)``.

    Words are those of ``count_words``, with ``n`` occurrences each. ``n_near`` counts the
    words one inserted, deleted or replaced letter away. The most frequent of them, the
    first in code-point order if several are, is the word's ``form`` if it occurs at least
    ``times`` as often (above 1); else ``form`` and ``form_n`` are null. ``root`` is reached
    by following forms to the last one, and is the word itself where it has none.
    Missing and empty texts add nothing; repeated rows count each time; other columns are
    not read.
    """
    if times <= 1:
        raise ValueError("times must be above 1, or forms could lead in a circle")
    words = settled(count_words(docs, shortest, least), "words")
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word"))).alias("best")
    )
    frequent = -F.col("best.n") >= times * F.col("n")
    known = settled(
        words.join(best, "word", "left").select(
            "word",
            F.when(frequent, F.col("best.word")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(frequent, -F.col("best.n")).alias("form_n"),
        ),
        "forms",
    )
    # each step doubles how far a word looks ahead; counts grow along the way, so it ends
    roots = known.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = settled(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "roots")
        if roots.where("next is not null").isEmpty():
            break
        roots = roots.drop("next")
    return known.join(roots.drop("next"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
