"""Exact duplicates of whole texts, found by a stream that keeps its state on disk.

The stream remembers every text it has ever seen, without expiry: for each digest the
least document id, where that document's content lies, and how many rows arrived.
What shares a digest is then compared byte by byte with the content kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.components import settled
from tidewater.sources.sinks import fresh_dir

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
PLACE = "struct(_metadata.file_name as file, _metadata.row_index as row)"

# Order among equal texts: the least id, a missing one last, then the place.
FIRST = "struct(doc_id is null as unnamed, doc_id, place)"
KEEPER = "struct<unnamed: boolean, doc_id: long, place: struct<file: string, row: long>>"


def plain_spaces(text: Column) -> Column:
    """``text`` with every run of white space as one blank; a missing text is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def remember(spark: SparkSession, contents: str, state: str, log: str, files_per_batch: int | None = None) -> None:
    """Run the files of ``contents`` that ``state`` has not seen yet through the keyed state.

    Each batch writes the keys it touched below ``log`` as ``(key, size, keeper)``; a
    key's row with the largest size is its newest. A batch that is repeated after a
    failure writes the same rows again, and the state itself is restored from ``state``.
    """
    own = spark.newSession()
    own.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    own.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
    # files as large as what they hold, instead of megabytes set aside for each part of the state
    own.conf.set("spark.sql.streaming.stateStore.rocksdb.allowFAllocate", "false")
    # a part of the state leaves its executor's memory once it is written, not when the whole stream has ended
    own.conf.set("spark.sql.streaming.stateStore.unloadOnCommit", "true")
    own.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    reader = own.readStream.schema("doc_id long, key string")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    arrivals = reader.parquet(contents).withColumn("place", F.expr(PLACE))
    seen = arrivals.groupBy("key").agg(F.count("*").alias("size"), F.min(F.expr(FIRST)).alias("keeper"))
    query = (
        seen.writeStream.outputMode("update")
        .foreachBatch(lambda batch, number: batch.write.mode("overwrite").parquet(f"{log}/batch={number}"))
        .option("checkpointLocation", state)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _judged(docs: DataFrame, key_digits: int) -> DataFrame:
    """Rows of ``docs`` as ``doc``, with their digest, the row kept for their text and the group's size."""
    spark = docs.sparkSession
    root = fresh_dir(spark, "exact")
    docs.select(
        F.struct(*docs.columns).alias("doc"),
        F.col("doc_id").cast("long").alias("doc_id"),
        F.sha2(plain_spaces(F.col("text")), 256).alias("text_sha256"),
    ).withColumn("key", F.substring("text_sha256", 1, key_digits)).write.parquet(f"{root}/contents")
    remember(spark, f"{root}/contents", f"{root}/state", f"{root}/log")

    # written, so that the join with it may split the copies of one text over many tasks
    groups = settled(
        spark.read.schema(f"key string, size long, keeper {KEEPER}").parquet(f"{root}/log")
        .groupBy("key")
        .agg(F.max("size").alias("size"), F.max_by("keeper", "size").alias("keeper")),
        "groups",
    )
    contents = spark.read.parquet(f"{root}/contents").withColumn("place", F.expr(PLACE))

    # Full bytes on every hit: texts of a key are compared where they meet, first within the tasks that read them.
    plain = contents.select("key", plain_spaces(F.col("doc.text")).alias("plain")).distinct()
    clashes = settled(plain.groupBy("key").count().where("count > 1").select("key"), "clashes")
    found = contents.join(groups, "key")
    if clashes.isEmpty():
        return found
    mixed = contents.join(clashes, "key").withColumn("plain", plain_spaces(F.col("doc.text")))
    apart = mixed.groupBy("plain").agg(F.count("*").alias("size"), F.min(F.expr(FIRST)).alias("keeper"))
    return found.join(clashes, "key", "left_anti").unionByName(mixed.join(apart, "plain").drop("plain"))


def exact_copies(docs: DataFrame, key_digits: int = 64) -> DataFrame:
    """Per row of ``docs``: ``(doc_id, keep_id, group_size, kept, text_sha256)``.

    Texts are equal when they are identical after each run of white space became
    one blank; a missing text is an empty one, and all empty texts are equal. Of
    equal texts the row with the least ``doc_id`` is kept, of repeated ids one
    row, a missing id only where no other is known. ``key_digits`` shortens the
    digest that keys the state; texts that then share a key by chance are told apart
    by their bytes. Only ``doc_id`` and ``text`` are read.
    """
    return _judged(docs.select("doc_id", "text"), key_digits).select(
        "doc_id",
        F.col("keeper.doc_id").alias("keep_id"),
        F.col("size").alias("group_size"),
        (F.col("place") == F.col("keeper.place")).alias("kept"),
        "text_sha256",
    )


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``exact_copies`` keeps, with all their columns."""
    return _judged(docs, 64).where(F.col("place") == F.col("keeper.place")).select("doc.*")
