"""Near-duplicate documents by bottom-k sketches.

Every document's set of word shingles is hashed with one function; the ``k``
least values are its sketch. Documents that share rare sketch values become
candidates, the sketch of their union estimates how similar they are, and the
whole texts decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, comb

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.words import set_key, shingle_set
from tidewater.operators.components import components, settled

SKETCH = 64
# Of documents that may have a near copy, this many values are looked at again.
FINE = 4
# Chance that a pair just at the threshold is missed by its sketches.
MISS = 1e-6
# Members of one leader that a task compares with it.
GROUP = 1000


def least_shared(size: int, share: float, miss: float = MISS) -> int:
    """Fewest of ``size`` union values that a pair of similarity ``share`` has in common, but for ``miss``."""
    below = 0.0
    for x in range(size + 1):
        below += comb(size, x) * share**x * (1 - share) ** (size - x)
        if below > miss:
            return x
    return size


def _signatures(shingle: int, k: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_set(t, shingle) for t in batch.pop("text")]
            batch["n_shingles"] = np.array([len(s) for s in sets], dtype=np.int64)
            batch["set_key"] = [set_key(s) for s in sets]
            batch["sketch"] = [s[:k].view(np.int64) for s in sets]
            yield batch

    return run


def _own_text(shingle: int, k: int):
    """Of rows that share an id, keeps the text whose set is the node's, with a longer sketch."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_set(t, shingle) for t in batch.text]
            batch["n"] = np.array([len(s) for s in sets], dtype=np.int64)
            batch["sketch"] = [s[:k].view(np.int64) for s in sets]
            same = [set_key(s) == bytes(key) for s, key in zip(sets, batch.pop("set_key"), strict=True)]
            yield batch[same]

    return run


def _verified(shingle: int, percent: int):
    """Keeps candidate pairs whose whole sets overlap enough."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, held = None, None
        for batch in batches:
            keep = []
            for x, y in zip(batch.text_a, batch.text_b, strict=True):
                if x is not last:
                    last, held = x, shingle_set(x, shingle)
                other = shingle_set(y, shingle)
                shared = len(np.intersect1d(held, other, assume_unique=True))
                keep.append(100 * shared >= percent * (len(held) + len(other) - shared))
            yield batch.loc[keep, ["a", "b"]]

    return run


def _changes(shingle: int):
    """How each text differs from its leader's: the shingles that only one of them has."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            last, held = None, None
            n, changes = [], []
            for x, y in zip(batch.pop("text_lead"), batch.pop("text_node"), strict=True):
                if x is not last:
                    last, held = x, shingle_set(x, shingle)
                own = shingle_set(y, shingle)
                n.append(len(own))
                changes.append(np.setxor1d(own, held, assume_unique=True).view(np.int64))
            yield batch.assign(n=n, changes=changes)

    return run


def _rare_first(sets: DataFrame, values: str, keys: list[str], among: list[str]) -> DataFrame:
    """Per set the array ``found`` of its ``(df, value)``, rarest first; values of one set only are left out.

    ``df`` counts the sets with equal ``among`` that hold the value. Sets without a shared value have no row.
    """
    each = sets.select(*keys, F.explode(values).alias("value"))
    common = each.groupBy(*among, "value").agg(F.count("*").alias("df")).where("df > 1")
    return (
        each.join(common, [*among, "value"])
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list(F.struct("df", "value"))).alias("found"))
    )


def _postings(nodes: DataFrame, k: int, percent: int) -> DataFrame:
    """``(value, node, weight)``: the sketch values by which a document is looked up.

    Two similar documents share at least ``m`` of their ``s`` sketch values, so
    in any common order their first ``s - m + 1`` values meet. Rare values come
    first in that order: a line or passage that very many documents hold
    then brings only those together that consist of little else.
    Values held by one document count but are not kept. ``weight`` says how much of
    a document others have too: of a text and its changed copies, the text has most.
    """
    least = least_shared(k, percent / 100)
    whole = int(k * percent / 100)
    size = F.least("n", F.lit(k))
    # up to `whole` shingles, both partners' sketches are their whole sets
    needed = F.least(F.ceil(F.col("n") * percent / 100), F.when(F.col("n") > whole, F.lit(least)))
    ranked = _rare_first(nodes, "sketch", ["node", "n"], [])
    alone = size - F.size("found")
    room = size - needed + 1 - alone
    weight = F.aggregate("found", F.lit(0.0), lambda total, f: total + f["df"]) / size
    return ranked.where(room > 0).select(
        F.explode(F.slice("found", F.lit(1), room.cast("int"))).alias("f"), "node", weight.alias("weight")
    ).select("f.value", "node", "weight")


def _unsettled(led: DataFrame, roots: DataFrame, texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Pairs ``(a, b)`` of different components under one leader that may still be similar.

    Many texts may each be a changed copy of one text, and yet no two of them similar. What they
    have in common tells nothing then, so they are looked up by what they changed: two sets differ
    from each other exactly where only one of them differs from the leader. If they share no
    change and are similar, both are similar to the leader and so in its component.
    """
    member = led.join(roots, "node", "left").select("lead", "node", F.coalesce("component", "node").alias("root"))
    home = (
        member.groupBy("lead", "root")
        .count()
        .groupBy("lead")
        .agg(F.max(F.struct("count", "root")).alias("top"), F.count("*").alias("roots"), F.sum("count").alias("size"))
        .where("roots > 1")
        .select("lead", F.col("top.root").alias("home"), F.ceil(F.col("size") / GROUP).cast("int").alias("parts"))
    )
    # a leader of very many meets them in parts
    lead = (
        home.join(texts.select(F.col("node").alias("lead"), F.col("text").alias("text_lead")), "lead")
        .select("lead", "text_lead", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    )
    own = (
        member.join(home, "lead")
        .withColumn("part", F.pmod(F.xxhash64("node"), "parts").cast("int"))
        .withColumn("outside", F.col("root") != F.col("home"))
        .join(texts.select("node", F.col("text").alias("text_node")), "node")
    )
    changes = settled(
        own.join(lead, ["lead", "part"])
        .select("lead", "node", "root", "outside", "text_lead", "text_node")
        .mapInPandas(
            _changes(shingle),
            "lead long, node long, root long, outside boolean, n long, changes array<long>",
        )
        .withColumn("size", F.size("changes")),
        "changes",
    )
    # as many as similar sets may differ in, and the first change that they share
    alone = F.col("size") - F.size("found")
    room = F.floor((100 - percent) * F.col("n") / percent) + 1 - alone
    keys = ["lead", "node", "root", "outside", "n", "size"]
    changed = settled(
        _rare_first(changes, "changes", keys, ["lead"])
        .where(room > 0)
        .select(*keys, alone.alias("alone"), F.posexplode(F.slice("found", F.lit(1), room.cast("int"))).alias("pos", "f"))
        .select(*keys, (F.col("alone") + F.col("pos")).alias("pos"), "f.value"),
        "changed",
    )
    # the partner that has it earlier finds the other; two members of the largest component need not meet
    one = changed.where(2 * percent * F.col("pos") <= (100 - percent) * F.col("n"))
    other = changed.select(
        "lead", "value", *[F.col(c).alias(f"{c}_b") for c in ("node", "root", "outside", "n", "size", "pos")]
    )
    # before their first shared change all differ, and after it at least by the number of changes left
    apart = F.col("pos") + F.col("pos_b") + F.abs(F.col("size") - F.col("pos") - F.col("size_b") + F.col("pos_b"))
    close = F.col("root") != F.col("root_b")
    close &= (F.col("pos") < F.col("pos_b")) | ((F.col("pos") == F.col("pos_b")) & (F.col("node") < F.col("node_b")))
    close &= (100 + percent) * apart <= (100 - percent) * (F.col("n") + F.col("n_b"))
    return (
        one.where("outside").join(other, ["lead", "value"]).where(close)
        .unionByName(one.where("not outside").join(other.where("outside_b"), ["lead", "value"]).where(close))
        .select(F.least("node", "node_b").alias("a"), F.greatest("node", "node_b").alias("b"))
        .distinct()
    )


def _links(pairs: DataFrame, nodes: DataFrame, texts: DataFrame, shingle: int, k: int, percent: int) -> DataFrame:
    """Candidate pairs that are similar: estimated on the sketch of the union, then counted on whole texts."""
    side = lambda s: nodes.select(F.col("node").alias(s), F.col("sketch").alias(f"s{s}"))
    union = F.slice(F.array_sort(F.array_union("sa", "sb")), 1, k)
    seen = pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "sa", "sb", union.alias("u"))
    bounds = F.array(*[F.lit(least_shared(i, percent / 100)) for i in range(k + 1)])
    shared = F.size(F.array_intersect("u", F.array_intersect("sa", "sb")))
    likely = seen.where(shared >= F.element_at(bounds, F.size("u") + 1)).select("a", "b")
    text = lambda s: texts.select(F.col("node").alias(s), F.col("text").alias(f"text_{s}"))
    return likely.join(text("b"), "b").join(text("a"), "a").mapInPandas(_verified(shingle, percent), "a long, b long")


def near_copies(docs: DataFrame, shingle: int = 5, percent: int = 80, k: int = SKETCH) -> DataFrame:
    """Per document ``(doc_id, n_shingles, component_id, text_hash, kept)``.

    Documents are linked when the shingle sets of their whole texts have
    ``100 * intersection >= percent * union``; ``component_id`` is the least
    ``doc_id`` reachable and ``kept`` marks that document. A text of fewer than
    ``shingle`` words is one shingle. Missing, empty and blank texts have none and
    are linked with nothing. A row without ``doc_id`` is linked with nothing,
    has no component and is kept. Repeated rows and ids give a row each.
    Only ``doc_id`` and ``text`` are read; other columns are ignored.

    Documents that their sketches make suspect are sketched again at ``FINE`` times the
    length. Groups may be of any size. Equal sets are one node from the start. In
    every list of documents that share a value, all are first compared with one
    leader. Those that this leaves in different components are then looked up by how
    they differ from their leader. So a group of copies costs about one comparison
    per member, and still no link between components is lost.
    """
    source = docs.select("doc_id", "text")
    hashed = source.withColumn("text_hash", F.xxhash64("text"))
    signed = settled(
        hashed.mapInPandas(
            _signatures(shingle, k),
            "doc_id long, text_hash long, n_shingles long, set_key binary, sketch array<long>",
        ),
        "signatures",
    )
    nodes = settled(
        signed.where("n_shingles > 0 and doc_id is not null")
        .groupBy("set_key")
        .agg(
            F.min("doc_id").alias("first_doc"),
            F.first("n_shingles").alias("n"),
            F.first("sketch").alias("sketch"),
        )
        .withColumn("node", F.monotonically_increasing_id()),
        "nodes",
    )
    suspects = _postings(nodes, k, percent).select("node").distinct()
    texts = settled(
        source.join(suspects.join(nodes.drop("sketch", "n"), "node"), F.col("doc_id") == F.col("first_doc"))
        .select("node", "set_key", "text")
        .mapInPandas(_own_text(shingle, FINE * k), "node long, text string, n long, sketch array<long>")
        .dropDuplicates(["node"]),
        "texts",
    )
    # what no other suspect holds rules most of them out once more of it is seen
    lists = settled(_postings(texts, FINE * k, percent), "postings")

    leaders = lists.groupBy("value").agg(F.max(F.struct("weight", F.xxhash64("node").alias("h"), "node")).alias("lead"))
    led = settled(lists.join(leaders, "value").select("node", F.col("lead.node").alias("lead")).distinct(), "led")
    stars = (
        led.where("node != lead")
        .select(F.least("node", "lead").alias("a"), F.greatest("node", "lead").alias("b"))
        .distinct()
    )
    links = settled(_links(stars, nodes, texts, shingle, k, percent), "stars")

    roots = components(links)
    more = _links(_unsettled(led, roots, texts, shingle, percent), nodes, texts, shingle, k, percent)
    groups = settled(components(links.unionByName(more)), "groups")

    named = nodes.join(groups, "node", "left").select(
        "set_key", "first_doc", F.coalesce("component", "node").alias("component")
    )
    least = named.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    by_set = named.join(least, "component").select("set_key", "component_id")
    return (
        signed.drop("sketch")
        .join(by_set, "set_key", "left")
        .select(
            "doc_id",
            "n_shingles",
            F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
            "text_hash",
        )
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def drop_near_copies(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` that ``near_copies`` keeps, with all their columns."""
    gone = near_copies(docs, shingle, percent).where("not kept").select(
        F.col("doc_id").alias("gone_id"), F.col("text_hash").alias("gone_text")
    )
    same = (docs["doc_id"] == gone["gone_id"]) & (F.xxhash64(docs["text"]) == gone["gone_text"])
    return docs.join(gone, same, "left_anti")
