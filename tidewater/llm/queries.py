"""Each operator of this package applied to its whole table in a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.exact_text import exact_copies
from tidewater.llm.mixing import deal, in_shard_order, mix_plan, word_count
from tidewater.llm.near_text import near_copies
from tidewater.llm.near_vectors import near_vectors
from tidewater.llm.page_text import page_texts
from tidewater.llm.passages import repeated_passages
from tidewater.llm.segmentation import encode_pieces
from tidewater.llm.sharding import shard_by_bytes, write_shards
from tidewater.llm.token_counts import count_tokens
from tidewater.llm.token_files import token_index, write_token_files
from tidewater.llm.toxicity import learn, with_toxicity
from tidewater.llm.vector_clusters import cluster_vectors
from tidewater.sources.sinks import fresh_dir, write_new_table
from tidewater.sources.tables import table_path

SOURCE_WEIGHTS = (5, 2, 1)
SHARDS = 16
TOXIC_FROM = 0.3


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def source_weight(i: int) -> float:
    """Weights 5, 2, 1 in turn over the sources in order."""
    return SOURCE_WEIGHTS[i % len(SOURCE_WEIGHTS)]


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents grouped where 85% of their three-word shingles agree."""
    return near_copies(_table(spark, base_dir, "documents"), shingle=3, percent=85)


def document_token_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each document's token ids lie in grammar-compressed files, with a checksum of the ids read back."""
    blocks = write_token_files(
        _table(spark, base_dir, "documents"), tokenizer_file("word_bpe_49k.json"), fresh_dir(spark, "token-files")
    )
    return token_index(blocks)


def repeated_document_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passages of fifty words or more that several documents share."""
    return repeated_passages(_table(spark, base_dir, "documents"))


def exact_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents whose whole texts are equal but for white space, and which of them stays."""
    return exact_copies(_table(spark, base_dir, "documents"))


def toxic_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of every document; a quarter of the ids is held out from learning."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    labels = _table(spark, base_dir, "labels").select("doc_id", "toxic").where(~held_out)
    lexicon = learn(docs.join(labels, "doc_id"))
    return with_toxicity(docs, lexicon, "score").select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
    )


def near_duplicate_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vectors of one label linked at a cosine of 0.93 or more."""
    return near_vectors(_table(spark, base_dir, "embeddings"), cosine=0.93)


def page_articles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Article text of every web page."""
    return page_texts(_table(spark, base_dir, "pages"))


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document lie in the written shards of a mix of all sources by weight."""
    plan = mix_plan(_table(spark, base_dir, "documents"), source_weight)
    shards = write_new_table(in_shard_order(deal(plan)), fresh_dir(spark, "mixed-documents"))
    taken = shards.groupBy("doc_id").agg(F.sum(word_count(F.col("text"))).alias("taken"))
    return plan.select("doc.doc_id", "size", "source_size", "target", "doc.source").join(taken, "doc_id", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), "source"
    )


def segmented_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three best segmentations of every document into pieces."""
    return encode_pieces(_table(spark, base_dir, "documents"), tokenizer_file("piece_bpe_32k.model"), best=3)


def sharded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Place of every document in sixteen written shards of nearly equal bytes, read back from them."""
    text = F.coalesce("text", F.lit(""))
    size = (F.octet_length(text) + 1).cast("long")
    placed = shard_by_bytes(_table(spark, base_dir, "documents"), SHARDS, size, text)
    shards = write_shards(placed, fresh_dir(spark, "sharded-documents"))
    return shards.select(
        "doc_id", size.alias("size"), F.crc32(text).alias("text_crc32"), F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of byte-level BPE tokens of every document, and whether it exceeds 1024."""
    return count_tokens(_table(spark, base_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), limit=1024)


def clustered_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vectors of 64 components in 40 clusters, after five rounds."""
    return cluster_vectors(_table(spark, base_dir, "embeddings"))
