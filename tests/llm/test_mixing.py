"""Targets, quotas and the mixed documents."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np

from tests.llm.rows import DOCUMENTS, odd_documents, prose
from tidewater.llm.mixing import mix, mix_plan, split_quotas, targets

WEIGH = lambda i: (5, 2, 1)[i % 3]


def test_excess_goes_to_the_others():
    assert targets([10, 100, 890], [5, 2, 1]) == [30.0, 300.0, 670.0]
    assert targets([100, 100], [1, 1]) == [100.0, 100.0]
    assert targets([], []) == [] and targets([0, 5], [5, 1]) == [0.0, 5.0]


def test_quotas_are_split_whole():
    quotas = np.array([4000, 3, 0, 977])
    parts = split_quotas(quotas, 13, np.random.default_rng(3))
    assert parts.shape == (4, 13) and (parts.sum(axis=1) == quotas).all() and np.ptp(parts.sum(axis=0)) <= 1


def test_sources_come_near_their_targets(spark):
    rows = [(i, prose(i, 1 + i * 7 % 60), None, ("a", "b", "c", None)[min(i % 9, 3)], 0) for i in range(3000)]
    docs = spark.createDataFrame(rows, DOCUMENTS).repartition(5)
    plan = mix_plan(docs, WEIGH, shards=8).selectExpr("doc.source", "size", "target", "source_size", "size(homes) as n").collect()
    taken, aim = defaultdict(int), {}
    for r in plan:
        taken[r.source] += r["size"] * r.n
        aim[r.source] = r.target
        assert 0 <= r.n <= 3 and r.target <= 3 * r.source_size
    assert len(plan) == len(rows) and abs(sum(aim.values()) - sum(r["size"] for r in plan)) < 1e-3
    assert all(aim[s] - 60 <= taken[s] <= aim[s] for s in aim)
    once, again = (sorted(map(tuple, mix(d, WEIGH, shards=8).collect()), key=str) for d in (docs, docs.repartition(3)))
    assert once == again
    shards = Counter(r[-2] for r in once)
    assert set(shards) == set(range(8)) and max(shards.values()) < 1.3 * min(shards.values())


def test_odd_rows(spark):
    docs = spark.createDataFrame(odd_documents(), DOCUMENTS).selectExpr("*", "1 as at", "2 as i", "3 as mix_order", "4 as block")
    assert mix_plan(docs, WEIGH).count() == docs.count()
    assert set(mix(docs, WEIGH).columns) == {*docs.columns, "mix_shard"}
    assert mix(docs.where("false"), WEIGH).collect() == []
