"""Exact duplicates against grouping by the normalised text."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

from tests.llm.rows import DOCUMENTS, odd_documents
from tidewater.llm.exact_text import drop_exact_copies, exact_copies, remember
from tidewater.sources.sinks import fresh_dir


def plain(text: str | None) -> str:
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def check(rows, given) -> None:
    groups = defaultdict(list)
    for i, t, *_ in given:
        groups[hashlib.sha256(plain(t).encode()).hexdigest()].append(i)
    assert len(rows) == len(given)
    kept = defaultdict(list)
    for r in rows:
        ids = groups[r.text_sha256]
        assert r.doc_id in ids and r.group_size == len(ids)
        assert r.keep_id == min((i for i in ids if i is not None), default=None)
        if r.kept:
            kept[r.text_sha256].append(r.doc_id)
    assert all(kept[k] == [min((i for i in ids if i is not None), default=None)] for k, ids in groups.items())


def test_equal_texts_have_one_survivor(spark):
    given = odd_documents() + [(50 + i, "the same text", "en", "s", 1) for i in range(60)] + [(40, "the same\ntext", None, None, 1)]
    docs = spark.createDataFrame(given, DOCUMENTS).selectExpr("*", "'x' as key", "7 as place")
    check(exact_copies(docs).collect(), given)
    kept = drop_exact_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len({plain(t) for _, t, *_ in given})


def test_bytes_decide_where_digests_clash(spark):
    given = [(i, f"text {i % 7}", None, None, None) for i in range(60)]
    check(exact_copies(spark.createDataFrame(given, DOCUMENTS), key_digits=1).collect(), given)


def test_state_outlives_the_stream(spark):
    root = fresh_dir(spark, "test")
    for ids in ([5, 9], [3], [7]):
        spark.createDataFrame([(i, "k") for i in ids], "doc_id long, key string").write.mode("append").parquet(f"{root}/in")
        remember(spark, f"{root}/in", f"{root}/state", f"{root}/log")
    seen = spark.read.parquet(f"{root}/log").select("size", "keeper.doc_id").orderBy("size").collect()
    assert [tuple(r) for r in seen] == [(2, 5), (3, 3), (4, 3)]


def test_empty_table(spark):
    assert exact_copies(spark.createDataFrame([], DOCUMENTS)).collect() == []


def test_state_leaves_memory_once_it_is_written(spark):
    stores = spark._jvm.java.lang.Class.forName("org.apache.spark.sql.execution.streaming.state.StateStore$")
    loaded = next(f for f in stores.getDeclaredFields() if f.getName().endswith("loadedProviders"))
    loaded.setAccessible(True)
    held = loaded.get(stores.getField("MODULE$").get(None))
    before, root = held.size(), fresh_dir(spark, "unloaded")
    spark.createDataFrame([(i, str(i % 7)) for i in range(50)], "doc_id long, key string").write.parquet(f"{root}/in")
    remember(spark, f"{root}/in", f"{root}/state", f"{root}/log")
    assert held.size() <= before
