"""Clusters of vectors around centroids, in whole numbers, so that every run gives the same.

Components are scaled and rounded down to integers. For every dimension the squared
differences between the integers that occur there and all centroids are tabulated;
distances are then looked up and added.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.components import settled

# Vectors that share a table.
BLOCK = 4096


def whole_numbers(components: np.ndarray, dims: int, scale: int) -> np.ndarray:
    """Vectors, given one after another, as rows of integers."""
    # a squared distance must fit 64 bits
    most = int(np.sqrt(2**63 / dims) / 2)
    whole = np.floor(components.astype(np.float64) * scale)
    if len(whole) and np.abs(whole).max() >= most:
        raise OverflowError(f"a component is too large: at a scale of {scale}, it must stay below {most // scale}")
    return whole.astype(np.int64).reshape(-1, dims)


def _blocks(batch: pa.RecordBatch, dims: int, scale: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Pieces of ``batch(id, embedding)``: the ids and their vectors."""
    for lo in range(0, len(batch), BLOCK):
        part = batch.slice(lo, BLOCK)
        yield part.column(0), whole_numbers(part.column(1).flatten().to_numpy(zero_copy_only=False), dims, scale)


def nearest(rows: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of every row the nearest centroid, the first of equally near ones, and its squared distance."""
    total = np.zeros((len(rows), len(centroids)), np.int64)
    for column, middles in zip(rows.T, centroids.T, strict=True):
        values, place = np.unique(column, return_inverse=True)
        total += ((values[:, None] - middles) ** 2)[place]
    cluster = total.argmin(axis=1)
    return cluster, total[np.arange(len(rows)), cluster]


def cluster_vectors(
    vectors: DataFrame, clusters: int = 40, rounds: int = 5, dims: int = 64, scale: int = 256, seed: int = 2
) -> DataFrame:
    """Per usable row of ``vectors(vec_id, embedding)``: ``(vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256)``.

    Usable are vectors of ``dims`` components, none of them missing or not finite; the
    others have no row. A component x counts as ``floor(scale * x)``. The first centroids
    are the ``clusters`` usable vectors whose ids, behind ``seed`` and a colon, have the
    smallest SHA-256; of rows with one id, the smaller vector comes first. With fewer usable
    vectors that have an id there are fewer centroids, and with none no rows. Each round
    assigns every vector to its nearest centroid, the smaller number if several are as near,
    and moves every centroid that has vectors to their mean, rounded down. ``distance`` is
    the squared distance after the last round, ``cluster_inertia`` and ``inertia`` are its
    sums over the cluster and over all. Components so large that a squared distance could
    exceed 64 bits are an error.

    What passes through the driver are the centroids and the sums of each cluster, never
    vectors beyond the first centroids.
    """
    spark = vectors.sparkSession
    known = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = vectors.select(F.col("vec_id").cast("long").alias("id"), "embedding").where(
        (F.size("embedding") == dims) & F.forall("embedding", known)
    )
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = usable.where(F.col("id").isNotNull()).orderBy(digest, "embedding").limit(clusters).select("embedding").collect()
    centroids = whole_numbers(np.array([r.embedding for r in first]).ravel(), dims, scale)
    if not len(centroids):
        usable = usable.limit(0)

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((len(centroids), dims), np.int64), np.zeros(len(centroids), np.int64)
        for batch in batches:
            for _, rows in _blocks(batch, dims, scale):
                cluster, _ = nearest(rows, centroids)
                order = np.argsort(cluster, kind="stable")
                found, starts = np.unique(cluster[order], return_index=True)
                sums[found] += np.add.reduceat(rows[order], starts)
                counts += np.bincount(cluster, minlength=len(centroids))
        used = np.flatnonzero(counts)
        if len(used):
            columns = [np.repeat(used, dims), np.tile(np.arange(dims), len(used)), sums[used].ravel(), np.repeat(counts[used], dims)]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["cluster", "dim", "total", "n"])

    for _ in range(rounds if len(centroids) else 0):
        sums = (
            usable.mapInArrow(summed, "cluster long, dim long, total long, n long")
            .groupBy("cluster", "dim")
            .agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n"))
        )
        moved = centroids.copy()
        for r in sums.collect():
            moved[r.cluster, r.dim] = int(r.total) // r.n
        centroids = moved

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, rows in _blocks(batch, dims, scale):
                cluster, distance = nearest(rows, centroids)
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(cluster, pa.int32()), pa.array(distance, pa.int64())],
                    ["vec_id", "cluster", "distance"],
                )

    placed = settled(usable.mapInArrow(assigned, "vec_id long, cluster int, distance long"), "clusters")
    inertia = {r.cluster: r.inertia for r in placed.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    facts = [(c, total, sum(inertia.values()), names[c]) for c, total in inertia.items()]
    # one row per centroid
    facts = spark.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return placed.join(F.broadcast(facts), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
