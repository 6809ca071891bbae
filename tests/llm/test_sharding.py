"""Shards of nearly equal bytes."""

from __future__ import annotations

import os
import random
from collections import defaultdict

from pyspark.sql import functions as F

from tests.llm.rows import DOCUMENTS, odd_documents
from tidewater.llm.sharding import find_cuts, shard_by_bytes


def spread(docs, shards: int) -> dict[int, list]:
    size = F.octet_length(F.coalesce("text", F.lit(""))) + 1
    found = defaultdict(list)
    rows = shard_by_bytes(docs, shards, size, F.col("text")).collect()
    for r in sorted(rows, key=lambda r: (r.shard, r.slot)):
        found[r.shard].append(r)
    assert len(rows) == docs.count()
    assert all([r.slot for r in part] == list(range(len(part))) for part in found.values())
    return found


def test_cuts_lie_at_the_bytes_wanted(spark):
    keys = spark.range(5000).select(F.xxhash64("id").alias("key"), (F.col("id") % 17 + 1).alias("size"))
    rows = sorted((r.key, r["size"]) for r in keys.collect())
    total = sum(s for _, s in rows)
    wanted = [total // 4, total // 2, total - 100]
    for cut, goal in zip(find_cuts(keys, wanted, 17), wanted, strict=True):
        assert abs(sum(s for k, s in rows if k < cut) - goal) <= 17


def test_bytes_are_near_equal_and_copies_stay_together(spark):
    texts = [f"{i} " * (i % 50 + 1) for i in range(4000)] + ["copy of a text"] * 300 + ["a third of all " * 20] * 900
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = spread(docs, 8)
    bytes_ = [sum(len(r.text) + 1 for r in found[s]) for s in range(8)]
    assert max(bytes_) < 1.02 * min(bytes_)
    assert sum(any(r.text == "copy of a text" for r in part) for part in found.values()) == 1


def test_documents_are_not_written_on_the_way(spark):
    def held() -> int:
        kept = spark.conf.get("spark.checkpoint.dir").removeprefix("file:")
        return sum(os.path.getsize(os.path.join(at, f)) for at, _, files in os.walk(kept) for f in files)

    rng = random.Random(5)
    docs = spark.createDataFrame([(i, rng.randbytes(2000).hex()) for i in range(500)], "doc_id long, text string")
    before = held()
    spread(docs, 4)
    assert held() - before < 500 * 4000 / 10


def test_odd_rows(spark):
    docs = spark.createDataFrame(odd_documents(), DOCUMENTS).selectExpr("*", "1 as shard", "2 as key", "3 as own", "4 as home")
    assert set(spread(docs, 4)) <= {0, 1, 2, 3}
    assert not spread(docs.where("false"), 4)
