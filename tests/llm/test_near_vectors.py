"""Near-duplicate vectors against the cosines of all pairs."""

from __future__ import annotations

import numpy as np

from tidewater.llm.near_vectors import near_vectors

COLUMNS = "vec_id long, embedding array<float>, label int"


def expected(rows: list[tuple], least: float) -> list[tuple]:
    def unit(v):
        x = np.array([np.nan if c is None else c for c in v or [0.0]], np.float64)
        return x / np.linalg.norm(x) if np.isfinite(x).all() and x.any() else None

    units = [None if i is None or label is None else unit(v) for i, v, label in rows]
    links = [[] for _ in rows]
    for a in range(len(rows)):
        for b in range(a):
            x, y = units[a], units[b]
            if x is not None and y is not None and rows[a][2] == rows[b][2] and len(x) == len(y) and x @ y >= least:
                links[a].append(b)
                links[b].append(a)
    root = [i for i, *_ in rows]
    todo = [a for a in range(len(rows)) if links[a]]
    while todo:
        changed = [a for a in todo if (low := min(root[b] for b in links[a])) < root[a] and not root.__setitem__(a, low)]
        todo = [b for a in changed for b in links[a]]
    return sorted(((i, len(links[k]), root[k], i == root[k] or i is None) for k, (i, *_) in enumerate(rows)), key=str)


def test_links_equal_those_of_all_pairs(spark):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((30, 32))
    rows = []
    for i in range(900):
        v = centres[i % 30] + rng.standard_normal(32) * rng.choice([0.05, 0.2, 0.28])
        rows.append((2000 - i, v.tolist(), int(i % 30 % 3)))
    rows += [(3000 + i, rows[5][1], 2) for i in range(200)]  # copies of one vector
    found = near_vectors(spark.createDataFrame(rows, COLUMNS), 0.93, found=0.9999, block=100).collect()
    rows = [(i, np.array(v, np.float32).tolist(), label) for i, v, label in rows]
    right = dict((r[0], r) for r in expected(rows, 0.93))
    missed = sum(right[r.vec_id] != tuple(r) for r in found)
    assert len(found) == len(rows) and missed <= 0.01 * len(rows)
    assert all(r.n_links <= right[r.vec_id][1] for r in found)


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [
        (1, [1.0, 0.0], 1), (2, [2.0, 0.0], 1), (3, [1.0, 0.0], 2), (4, [1.0, 0.0], None), (5, None, 1), (6, [], 1),
        (7, [0.0, 0.0], 1), (8, [nan, 1.0], 1), (9, [inf, 1.0], 1), (10, [None, 1.0], 1), (None, [1.0, 0.0], 1),
        (11, [1.0, 0.0, 0.0], 1), (2, [2.0, 0.0], 1), (12, [1e-30, 1e-32], 1), (13, [-1.0, 0.0], 1),
    ]
    docs = spark.createDataFrame(rows, COLUMNS).selectExpr("*", "1 as node", "2 as unit", "3 as code")
    assert sorted(map(tuple, near_vectors(docs).collect()), key=str) == expected(rows, 0.93)
    assert near_vectors(docs.where("false")).collect() == []
