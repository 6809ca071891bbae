"""Near-duplicate vectors within a class, by signs of random projections.

In each of several tables a vector's bucket is the pattern of sides it lies on of a
few random hyperplanes. Vectors of one bucket are compared exactly, in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import acos, ceil, log, log2, pi

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.components import components, settled

# Vectors that a bucket holds on average, and that one side of a block holds at most on average.
BUCKET, BLOCK = 32, 2000
# Share of pairs right at the threshold that some table brings together.
FOUND = 0.999


def tables_needed(cosine: float, bits: int, found: float = FOUND) -> int:
    """Tables of ``bits`` hyperplanes that bring a pair at ``cosine`` together with chance ``found``."""
    agree = (1 - acos(cosine) / pi) ** bits
    return max(1, ceil(log(1 - found) / log(1 - agree)))


def _unit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Vectors as packed doubles of length one; missing, zero and non-finite ones as null."""
    for batch in batches:
        out = []
        for v in batch.pop("embedding"):
            x = np.array([] if v is None else v, dtype=np.float64)
            top = np.abs(x).max() if len(x) else 0.0
            out.append((x / top / np.linalg.norm(x / top)).tobytes() if 0 < top < np.inf else None)
        yield batch.assign(unit=out)


def _codes(bits: int, tables: int, seed: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        planes: dict[int, np.ndarray] = {}
        for batch in batches:
            units = [np.frombuffer(u) for u in batch.unit]
            codes = []
            for u in units:
                if len(u) not in planes:
                    planes[len(u)] = np.random.default_rng([seed, len(u)]).standard_normal((tables, bits, len(u)))
                # the length is part of the code: vectors of different lengths never meet
                codes.append((planes[len(u)] @ u > 0) @ (1 << np.arange(bits, dtype=np.int64)) + (len(u) << 40))
            yield batch.assign(codes=codes)

    return run


def _compare(cosine: float):
    """Links of one block: how many each vector has here, and a spanning forest of them.

    A pair that several tables bring together counts in the first of them only.
    """

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["label", "table", "code", "i", "j", "side", "node"], ignore_index=True)
        cell = rows[["label", "table", "code", "i", "j"]].to_numpy()
        starts = np.flatnonzero(np.concatenate(([True], (cell[1:] != cell[:-1]).any(axis=1))))
        node, copies, side = (rows[c].to_numpy() for c in ("node", "copies", "side"))
        codes = np.stack(rows.codes.to_numpy())
        ones, others, weights = [], [], []
        for lo, hi in zip(starts, [*starts[1:], len(rows)], strict=True):
            units = np.frombuffer(b"".join(rows.unit[lo:hi])).reshape(hi - lo, -1)
            if cell[lo, 3] == cell[lo, 4]:
                a, b = np.nonzero(np.triu(units @ units.T >= cosine, 1))
            else:
                cut = int((side[lo:hi] == 0).sum())
                a, b = np.nonzero(units[:cut] @ units[cut:].T >= cosine)
                b = b + cut
            a, b = a + lo, b + lo
            fresh = ~(codes[a, : cell[lo, 1]] == codes[b, : cell[lo, 1]]).any(axis=1)
            a, b = a[fresh], b[fresh]
            ones += [node[a], node[b]]
            weights += [copies[b], copies[a]]
            others.append(_forest(node[a], node[b]))
        linked, place = np.unique(np.concatenate(ones), return_inverse=True)
        total = np.bincount(place, np.concatenate(weights), len(linked)).astype(np.int64)
        counts = pd.DataFrame({"node": linked, "other": linked, "links": total})
        return pd.concat([counts, *others])

    return run


def _forest(a: np.ndarray, b: np.ndarray) -> pd.DataFrame:
    """Of the links ``a``-``b``, as few as join the same nodes, with zero in ``links``."""
    root: dict[int, int] = {}

    def find(x: int) -> int:
        while root.setdefault(x, x) != x:
            root[x] = x = root[root[x]]
        return x

    kept = []
    for p, q in zip(a.tolist(), b.tolist(), strict=True):
        r, s = find(p), find(q)
        if r != s:
            root[r] = s
            kept.append((p, q, 0))
    return pd.DataFrame(kept, columns=["node", "other", "links"], dtype="int64")


def near_vectors(
    vectors: DataFrame, cosine: float = 0.93, found: float = FOUND, block: int = BLOCK, seed: int = 7
) -> DataFrame:
    """Per row of ``vectors(vec_id, embedding, label)``: ``(vec_id, n_links, component_id, kept)``.

    Vectors of equal, known labels are linked when their cosine in double precision
    is at least ``cosine``; none below it are. ``n_links`` counts the other vectors
    linked directly, copies included; ``component_id`` is the least id reachable.
    Missing, zero and non-finite vectors, and those without label or id, are
    linked with nothing. A pair exactly at the threshold is found with chance
    ``found``, a closer one with a greater.

    Equal vectors are one node with a count. The planes per table follow the size of
    the largest label, so buckets stay small as the data grow; a bucket that is large
    all the same is cut into a grid of blocks on different tasks. A block
    returns counts and a spanning forest, never all its pairs.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("id"), "embedding", F.col("label").cast("long").alias("label"))
    units = settled(rows.mapInPandas(_unit, "id long, label long, unit binary"), "units")
    usable = F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("unit").isNotNull()
    nodes = settled(
        units.where(usable).groupBy("label", "unit")
        .agg(F.count("*").alias("copies"), F.min("id").alias("first"))
        .withColumn("node", F.monotonically_increasing_id()),
        "nodes",
    )
    largest = nodes.groupBy("label").count().agg(F.max("count")).first()[0] or 1
    bits = max(4, ceil(log2(max(largest / BUCKET, 1))))
    tables = tables_needed(cosine, bits, found)

    coded = settled(
        nodes.drop("first").mapInPandas(
            _codes(bits, tables, seed), "label long, unit binary, copies long, node long, codes array<long>"
        ),
        "codes",
    )
    placed = coded.select("label", "node", F.posexplode("codes").alias("table", "code"))
    buckets = (
        placed.groupBy("label", "table", "code").count().where("count > 1")
        .withColumn("width", F.ceil(F.col("count") / block).cast("int"))
    )
    # a vector of slice s meets slices j >= s from the left and i < s from the right
    slice_ = F.pmod(F.xxhash64("node"), F.col("width")).cast("int")
    cells = (
        placed.join(buckets, ["label", "table", "code"])
        .withColumn("s", slice_)
        .withColumn("t", F.explode(F.sequence(F.lit(0), F.col("width") - 1)))
        .select(
            "label", "table", "code", "node", "width",
            F.least("s", "t").alias("i"), F.greatest("s", "t").alias("j"),
            (F.col("s") > F.col("t")).cast("int").alias("side"),
        )
    )
    # small buckets share a group of about a block; each block of a large one is a group
    spread = max(1, (buckets.agg(F.sum("count")).first()[0] or 0) // block)
    group = F.when(F.col("width") > 1, F.xxhash64("label", "table", "code", "i", "j")).otherwise(
        F.pmod(F.xxhash64("label", "table", "code"), F.lit(spread))
    )
    links = settled(
        cells.join(coded.select("node", "unit", "copies", "codes"), "node")
        .withColumn("group", group)
        .groupBy("group")
        .applyInPandas(_compare(cosine), "node long, other long, links long"),
        "links",
    )
    counts = links.where("links > 0").groupBy("node").agg(F.sum("links").alias("links"))
    joined = components(links.where("links = 0").select(F.col("node").alias("a"), F.col("other").alias("b")))
    known = nodes.join(counts, "node", "left").join(joined, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    least = known.groupBy("component").agg(F.min("first").alias("component_id"))
    named = known.join(least, "component").select("label", "unit", "copies", "links", "component_id")
    result = units.where(usable).join(named, ["label", "unit"]).select(
        F.col("id").alias("vec_id"), (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "component_id"
    )
    alone = units.where(~usable).select(
        F.col("id").alias("vec_id"), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id")
    )
    return result.unionByName(alone).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
