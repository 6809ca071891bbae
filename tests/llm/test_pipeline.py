"""The pipeline's stages one after another, on made-up documents and labels."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.rows import DOCUMENTS, changed, odd_documents, prose
from tidewater.sources.sinks import fresh_dir


def test_stages_keep_what_they_should(spark):
    base = fresh_dir(spark, "test")
    rows = [(1000 + i, prose(5000 + i, 60) + (" vileword" if i % 4 == 0 else ""), None, "s", 0) for i in range(400)]
    rows += odd_documents() + [(20, prose(1000, 200), None, "s", 0), (21, changed(prose(1000, 200), 4), None, "t", 0)]
    docs = spark.createDataFrame(rows, DOCUMENTS)
    docs.write.parquet(f"{base}/documents.parquet")
    labels = [(i, 1, int(i % 4 == 0)) for i in range(1000, 1400)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{base}/labels.parquet")
    ids = lambda df: {r.doc_id for r in df.select("doc_id").collect()}
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, kept, base)
        assert kept.columns == docs.columns, name
    clean = {i for i in range(1000, 1400) if i % 4}
    assert ids(kept) == clean | {1, 3, 5, 6, 8, 10, 12, -5, 13, 14, 20}
    mixed = corpus_pipeline.STAGES[3][1](spark, kept, base)
    assert mixed.columns == docs.columns and ids(mixed) <= ids(kept)
    out = corpus_pipeline.run(spark, base)
    assert "ids" in out.columns and out.where("not round_trip").isEmpty() and ids(out) <= ids(kept)
