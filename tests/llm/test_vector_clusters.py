"""Clusters against the same rules in plain Python."""

from __future__ import annotations

import hashlib
import math
import random

import pytest

from tidewater.llm.queries import clustered_vectors
from tidewater.llm.vector_clusters import cluster_vectors

VECTORS = "vec_id long, embedding array<float>, label int"


def plain_clusters(rows, k, rounds, dims, scale, seed):
    kept = [
        (i, [math.floor(x * scale) for x in v])
        for i, v in rows
        if v is not None and len(v) == dims and all(x is not None and math.isfinite(x) for x in v)
    ]
    named = sorted((hashlib.sha256(f"{seed}:{i}".encode()).hexdigest(), v) for i, v in kept if i is not None)
    centroids = [v for _, v in named[:k]]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    place = lambda v: min((apart(v, c), n) for n, c in enumerate(centroids))
    for _ in range(rounds):
        members = [[] for _ in centroids]
        for _, v in kept:
            members[place(v)[1]].append(v)
        centroids = [[sum(x) // len(m) for x in zip(*m)] if m else c for m, c in zip(members, centroids, strict=True)]
    found = [(i, place(v)) for i, v in kept]
    total = lambda c: sum(d for _, (d, n) in found if c in (None, n))
    name = lambda c: hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest()
    return sorted(((i, n, d, total(n), total(None), name(n)) for i, (d, n) in found), key=repr)


def made_up_vectors(count: int, dims: int) -> list[tuple]:
    rng = random.Random(1)
    rows = [(i, [rng.choice((-1, 1)) * rng.randrange(64) / 64 for _ in range(dims)]) for i in range(count)]
    # ties, repeated rows and ids, and vectors that can't be used
    rows += [rows[3], rows[3], (3, rows[4][1]), (None, rows[5][1]), (900, [0.0] * dims), (901, None), (902, [])]
    return rows + [(903, [None] * dims), (904, [math.nan] * dims), (905, [math.inf] * dims), (906, [0.5] * (dims + 1))]


def test_equals_the_plain_version(spark):
    rows = made_up_vectors(300, 4)
    vectors = spark.createDataFrame([(*r, None) for r in rows], VECTORS.replace("label", "cluster")).repartition(5)
    found = cluster_vectors(vectors, clusters=7, rounds=3, dims=4, scale=16)
    assert sorted(map(tuple, found.collect()), key=repr) == plain_clusters(rows, 7, 3, 4, 16, 2)


def test_fewer_vectors_than_clusters_and_none(spark):
    vectors = spark.createDataFrame([(1, [0.5, 1.0], 0), (2, [0.5, 1.0], 0)], VECTORS)
    found = cluster_vectors(vectors, dims=2)
    assert [(r.cluster, r.distance) for r in found.collect()] == [(0, 0), (0, 0)]
    assert cluster_vectors(vectors.limit(0), dims=2).collect() == []
    assert cluster_vectors(vectors, dims=3).collect() == []


def test_too_large_components_are_an_error(spark):
    with pytest.raises(Exception, match="a component is too large"):
        cluster_vectors(spark.createDataFrame([(1, [1e30, 0.0], 0)], VECTORS), dims=2, rounds=0).collect()


def test_the_query_uses_64_components(spark, scratch):
    rows = made_up_vectors(60, 64)
    spark.createDataFrame([(*r, 0) for r in rows], VECTORS).write.parquet(f"{scratch}/embeddings.parquet")
    found = clustered_vectors(spark, scratch)
    assert [t for _, t in found.dtypes] == ["bigint", "int", "bigint", "bigint", "bigint", "string"]
    assert sorted(map(tuple, found.collect()), key=repr) == plain_clusters(rows, 40, 5, 64, 256, 2)
