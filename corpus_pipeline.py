"""From raw documents to training segments: filter, deduplicate, mix and segment.

Each stage is a function of ``(spark, docs, base_dir)``. Its result is written as Parquet
and read back as the next stage's documents, so a stage can be repeated alone and a lost
executor never reaches back beyond it. All stages but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.llm.exact_text import drop_exact_copies
from tidewater.llm.mixing import mix
from tidewater.llm.near_text import drop_near_copies
from tidewater.llm.queries import TOXIC_FROM, source_weight, tokenizer_file
from tidewater.llm.segmentation import encode_pieces
from tidewater.llm.toxicity import learn, with_toxicity
from tidewater.sources.sinks import fresh_dir, write_new_table
from tidewater.sources.tables import table_path

MIX_SHARDS = 64


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents below the toxicity threshold; the lexicon is learned from the labelled ones."""
    labels = spark.read.parquet(table_path(base_dir, "labels")).select("doc_id", "toxic")
    lexicon = learn(docs.select("doc_id", "text").join(labels, "doc_id"))
    return with_toxicity(docs, lexicon, "_score").where(f"_score < {TOXIC_FROM}").select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each text."""
    return drop_exact_copies(docs)


def drop_similar(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group that shares 80% of its five-word shingles."""
    return drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents as often as their source's weight asks, shuffled over and within shards."""
    mixed = mix(docs, source_weight, shards=MIX_SHARDS)
    return mixed.repartition(MIX_SHARDS, "mix_shard").sortWithinPartitions("mix_shard", "mix_order").select(*docs.columns)


def segment(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Piece ids of the three best segmentations of every document."""
    return encode_pieces(docs, tokenizer_file("piece_bpe_32k.model"), best=3)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_similar),
    ("mixing", mix_sources),
    ("segmentation", segment),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of ``base_dir``; returns the segments."""
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    for name, stage in STAGES:
        docs = write_new_table(stage(spark, docs, base_dir), fresh_dir(spark, name.replace(" ", "-")))
    return docs
