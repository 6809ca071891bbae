"""Passages that repeat across documents, by the runs of words that they are made of.

A run is a fixed number of words. Each is known by its anchor, the words in it whose hash is
the least, so equal runs have equal anchors wherever they stand. Only runs whose anchor other
texts have too are looked at; those that really are in several texts make up the passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.words import gram_hashes, joined_hashes, set_key, word_hashes
from tidewater.operators.components import settled

# Words that make an anchor.
GRAM = 10
# Runs handed over at a time.
BATCH = 1 << 18


def anchors(grams: np.ndarray, window: int) -> np.ndarray:
    """For every ``window`` neighbouring grams, the position of the least, the leftmost if equal."""
    if len(grams) < window:
        return np.empty(0, np.int64)
    # least value and place by doubling the width looked at
    least, place, width = grams, np.arange(len(grams)), 1
    while width < window:
        step = min(width, window - width)
        a, b = least[:-step], least[step:]
        place = np.where(b < a, place[step:], place[:-step])
        least, width = np.minimum(a, b), width + step
    return place


def _marks(words: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            text = [word_hashes(t) for t in batch.pop("text")]
            grams = [gram_hashes(w, GRAM) for w in text]
            at = [np.unique(anchors(g, words - GRAM + 1)) for g in grams]
            yield batch.assign(
                n_words=[len(w) for w in text],
                text_key=[set_key(w) for w in text],
                keys=[g[a].view(np.int64) for g, a in zip(grams, at, strict=True)],
            )

    return run


def _runs(words: int):
    """Runs of words whose anchor other texts have too."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts, held = [], 0
            for r in batch.itertuples():
                hashes = word_hashes(r.text)
                if set_key(hashes) != bytes(r.text_key):
                    continue  # another row of the same id
                grams = gram_hashes(hashes, GRAM)
                keys = grams[anchors(grams, words - GRAM + 1)].view(np.int64)
                at = np.flatnonzero(np.isin(keys, r.shared))
                run = joined_hashes(grams, GRAM, words)[at].view(np.int64)
                parts.append(pd.DataFrame({"key": keys[at], "run": run, "node": r.node, "first_doc": r.first_doc, "at": at}))
                held += len(at)
                if held >= BATCH:
                    yield pd.concat(parts)
                    parts, held = [], 0
            if parts:
                yield pd.concat(parts)

    return run


def stretches(found: DataFrame, words: int) -> DataFrame:
    """``found(node, at, other_doc, goes)`` with the words ``start`` to ``stop`` that each run stands for.

    Runs that an earlier document has go as a whole; of the others, the words in between are left.
    """
    # both windows look back, one of them in reverse order: a row then costs the same however long its text is
    near = Window.partitionBy("node")
    before, after = (near.orderBy(at).rowsBetween(Window.unboundedPreceding, -1) for at in (F.asc("at"), F.desc("at")))
    gone_at = F.when(F.col("goes"), F.col("at"))
    gone_before = F.last(gone_at, ignorenulls=True).over(before) + words
    gone_after = F.last(gone_at, ignorenulls=True).over(after)
    end = F.col("at") + words
    return found.withColumns(
        {
            "start": F.when(F.col("goes"), F.col("at")).otherwise(F.greatest("at", gone_before)),
            "stop": F.when(F.col("goes"), end).otherwise(F.least(end, gone_after)),
        }
    ).where("start < stop")


def repeated_passages(docs: DataFrame, words: int = 50) -> DataFrame:
    """``(doc_id, start_word, n_words, first_doc_id)``: every stretch that another document has too.

    A passage has at least ``words`` words; case of A-Z and kind of white space do not count.
    Rows where ``first_doc_id`` differs from ``doc_id`` are the ones to cut: each of their words
    lies in a passage that an earlier document has, ``first_doc_id`` being the least of these.
    Other rows have what stays, and can be shorter than ``words`` where a part of the passage
    is cut. So every word that is cut is left in another document that shares it. Equal texts
    are compared once.
    """
    source = docs.select("doc_id", "text").where("doc_id is not null")
    marks = settled(
        source.mapInPandas(_marks(words), "doc_id long, n_words long, text_key binary, keys array<long>"), "marks"
    ).where(F.col("n_words") >= words)
    nodes = settled(
        marks.groupBy("text_key").agg(
            F.min("doc_id").alias("first_doc"), F.count("*").alias("copies"), F.first("n_words").alias("n_words"),
            F.first("keys").alias("keys"),
        ).withColumn("node", F.monotonically_increasing_id()),
        "texts",
    )
    keys = nodes.select("node", F.explode(F.array_distinct("keys")).alias("key"))
    common = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    shared = (
        keys.join(common, "key").groupBy("node").agg(F.collect_list("key").alias("shared"))
        .join(nodes.select("node", "first_doc", "text_key"), "node")
    )
    runs = settled(
        source.join(shared, F.col("doc_id") == F.col("first_doc"))
        .select("node", "first_doc", "text_key", "text", "shared")
        .mapInPandas(_runs(words), "key long, run long, node long, first_doc long, at long"),
        "runs",
    )
    # written out, so that the join below deals both sides anew and a run very many have can be split
    repeated = settled(
        runs.groupBy("key", "run")
        .agg(F.min("first_doc").alias("other_doc"), F.min("node").alias("a"), F.max("node").alias("b"))
        .where("a < b")
        .select("key", "run", "other_doc"),
        "repeated",
    )
    parted = stretches(
        runs.join(repeated, ["key", "run"])
        .select("node", "at", "other_doc", (F.col("other_doc") < F.col("first_doc")).alias("goes")),
        words,
    )
    by_start = Window.partitionBy("node", "goes").orderBy("at")
    islands = (
        parted.withColumn("apart", F.coalesce(F.col("start") > F.lag("stop").over(by_start), F.lit(True)).cast("int"))
        .withColumn("island", F.sum("apart").over(by_start))
        .groupBy("node", "goes", "island")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"), F.min("other_doc").alias("other_doc"))
    )
    named = nodes.select("node", "text_key", "first_doc", "copies", "n_words")
    found = settled(
        islands.join(named, "node").select(
            "node", "first_doc", "start", (F.col("stop") - F.col("start")).alias("n"), "other_doc",
            ((F.col("copies") > 1) & (F.col("stop") - F.col("start") == F.col("n_words"))).alias("whole"),
        ),
        "passages",
    )
    parts = found.where("not whole").select("first_doc", "start", "n", "other_doc")
    # a text with copies may also lie as a whole in others
    wholes = (
        named.where("copies > 1").join(found.where("whole").select("node", "other_doc"), "node", "left")
        .select("text_key", "n_words", F.least("first_doc", "other_doc").alias("first_doc_id"))
    )
    copies = marks.select("doc_id", "text_key").join(wholes, "text_key").select(
        "doc_id", F.lit(0).cast("long").alias("start_word"), "n_words", "first_doc_id"
    )
    return parts.toDF("doc_id", "start_word", "n_words", "first_doc_id").unionByName(copies)
