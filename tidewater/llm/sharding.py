"""Shards of nearly equal bytes by histogram sort.

Documents are ordered by a hash of their text. To find where to cut that order, bytes below
candidate keys are counted exactly over all partitions, and candidates close in on
each cut until it is near enough. Only then do rows move, once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.components import settled

# Candidate keys per open cut and pass.
PROBES = 64
# A cut is good within this part of a shard; larger groups of equal texts are placed whole.
TOLERANCE = 0.002
# Rows of a shard are numbered in about this many slices, each by one task.
SLICES = 64


def _histogram(probes: np.ndarray):
    """Bytes between neighbouring probes, summed within each batch."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(len(probes) + 1, np.int64)
        for batch in batches:
            place = np.searchsorted(probes, batch.key.to_numpy(), "right")
            np.add.at(total, place, batch["size"].to_numpy())
        used = np.flatnonzero(total)
        yield pd.DataFrame({"cell": used, "size": total[used]})

    return run


def find_cuts(keys: DataFrame, wanted: list[int], near: int) -> list[int]:
    """Keys below which lie ``wanted`` bytes of ``keys(key, size)``, each within ``near`` if any key allows it."""
    low, high = -(1 << 63), (1 << 63) - 1
    spans = [[low, high] for _ in wanted]
    best: list[tuple[int, int]] = [(abs(w), low) for w in wanted]
    while any(miss > near and b - a > 1 for (miss, _), (a, b) in zip(best, spans, strict=True)):
        probes = sorted(
            {a + (b - a) * i // (PROBES + 1) for (m, _), (a, b) in zip(best, spans, strict=True) if m > near for i in range(1, PROBES + 1)}
            - {low}
        )
        counted = keys.mapInPandas(_histogram(np.array(probes, np.int64)), "cell long, size long")
        cells = {r.cell: r.n for r in counted.groupBy("cell").agg(F.sum("size").alias("n")).collect()}
        below, sums = 0, []
        for i in range(len(probes)):
            below += cells.get(i, 0)
            sums.append(below)  # bytes of keys less than the probe
        for w, goal in enumerate(wanted):
            for probe, bytes_ in zip(probes, sums, strict=True):
                best[w] = min(best[w], (abs(bytes_ - goal), probe))
                a, b = spans[w]
                spans[w] = [max(a, probe), b] if bytes_ <= goal else [a, min(b, probe)]
    return [key for _, key in best]


def with_slots(rows: DataFrame, small: DataFrame, shards: int) -> DataFrame:
    """``rows`` with ``slot``: 0, 1, ... within each ``shard`` in order of ``key`` and ``own``.

    ``small`` has these three columns of the same rows. A random part of it, of bounded size, cuts
    every shard into slices, whose rows are then counted exactly. So the slots before a slice
    are known before ``rows`` move, which they do once.
    """
    picked = small.orderBy(F.xxhash64("own", F.lit("slice")), "own").limit(SLICES * shards)
    edges = picked.groupBy("shard").agg(F.collect_set(F.struct("key", "own")).alias("edges")).collect()
    known = rows.sparkSession.createDataFrame(edges, "shard int, edges array<struct<key: long, own: long>>")

    def sliced(table: DataFrame) -> DataFrame:
        reached = lambda e: (e.key < F.col("key")) | ((e.key == F.col("key")) & (e.own <= F.col("own")))
        cut = table.join(F.broadcast(known), "shard", "left")
        return cut.withColumn("slice", F.coalesce(F.size(F.filter("edges", reached)), F.lit(0))).drop("edges")

    counts = {(r.shard, r.slice): r["count"] for r in sliced(small).groupBy("shard", "slice").count().collect()}
    before, total = [], {}
    for shard, part in sorted(counts):
        before.append((shard, part, total.get(shard, 0)))
        total[shard] = total.get(shard, 0) + counts[shard, part]
    offsets = rows.sparkSession.createDataFrame(before, "shard int, slice int, before long")
    placed = sliced(rows).join(F.broadcast(offsets), ["shard", "slice"]).repartitionByRange("shard", "slice")
    place = F.row_number().over(Window.partitionBy("shard", "slice").orderBy("key", "own"))
    return placed.withColumn("slot", F.col("before") + place - 1)


def shard_by_bytes(docs: DataFrame, shards: int, size: Column, group: Column, tolerance: float = TOLERANCE) -> DataFrame:
    """``docs`` with ``shard`` (0 to ``shards - 1``) and ``slot`` (0, 1, ... within the shard).

    Shards hold nearly equal sums of ``size``, a positive number of bytes. Rows whose
    ``group`` is equal stay together. Groups above ``tolerance`` of a shard are placed first,
    the largest where most room is; there are at most ``shards / tolerance`` of them. One
    for which no shard has room, such as a group of copies that holds a third of all
    bytes, is spread by row. The rest fills the room left, in order of the group's
    hash. Rows of a shard are numbered in that order, then by their own hash.
    Columns ``shard`` and ``slot`` that ``docs`` has are replaced; an empty table stays empty.
    """
    kept = [c for c in docs.columns if c not in ("shard", "slot")]
    rows = docs.select(F.struct(*kept).alias("doc"), F.xxhash64(group).alias("key"), size.cast("long").alias("size"))
    own = F.xxhash64("key", "doc")
    rows = rows.withColumn("own", own)
    # what is counted again and again is written once, without the documents
    sizes = settled(rows.select("key", "own", "size"), "sizes")
    total = sizes.agg(F.sum("size")).first()[0] or 0
    room = total / shards
    large = (
        sizes.groupBy("key").agg(F.sum("size").alias("n")).where(F.col("n") > max(1, tolerance * room)).orderBy(F.desc("n"), "key").collect()
    )
    taken, placed = [0] * shards, []
    for r in large:
        least = min(range(shards), key=lambda s: (taken[s], s))
        fits = taken[least] + r.n <= room
        placed.append((r.key, least if fits else -1))
        taken[least] += r.n * fits
    known = docs.sparkSession.createDataFrame(placed, "key long, home int")
    placing = lambda table: table.join(F.broadcast(known), "key", "left").withColumn(
        "key", F.when(F.col("home") == -1, F.col("own")).otherwise(F.col("key"))
    )
    loose = F.col("home").isNull() | (F.col("home") == -1)
    wanted = np.cumsum([room - t for t in taken])[:-1]
    cuts = find_cuts(placing(sizes).where(loose).select("key", "size"), [round(w) for w in wanted], int(tolerance * room))
    by_key = sum((F.when(F.col("key") >= c, 1).otherwise(0) for c in cuts), F.lit(0))
    sharded = lambda table: placing(table).withColumn("shard", F.when(loose, by_key).otherwise(F.col("home")).cast("int"))
    small = sharded(sizes).select("shard", "key", "own")
    return with_slots(sharded(rows).select("shard", "key", "own", "doc"), small, shards).select("doc.*", "shard", "slot")


def write_shards(sharded: DataFrame, target: str) -> DataFrame:
    """Write the result of ``shard_by_bytes`` to the new folder ``target``, a subfolder per shard, and read it back."""
    sharded.write.mode("errorifexists").partitionBy("shard").parquet(target)
    return sharded.sparkSession.read.schema(sharded.schema).parquet(target)
