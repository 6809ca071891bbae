"""Mixing sources to target weights, as whole documents dealt over output shards.

Each source is cut into blocks by a random order of its documents. How many blocks of
each source every output shard gets is drawn by halving the shards again and again,
each time splitting all sources' blocks as one would split an urn. The blocks are then
dealt in a random order, none twice in a pass, and rows are shuffled within their shard.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.components import settled

# A source is taken this often at most.
MOST = 3
# Blocks of a source; all sources' blocks over all passes stay below DEALT rows.
BLOCKS, DEALT = 4096, 1 << 18
FILLS = 3


def targets(sizes: Sequence[int], weights: Sequence[float], most: float = MOST) -> list[float]:
    """Shares of ``sum(sizes)`` by weight; none above ``most`` times its size, the excess going to the others."""
    total, open_, out = float(sum(sizes)), set(range(len(sizes))), [0.0] * len(sizes)
    while open_:
        left = total - sum(out[i] for i in range(len(sizes)) if i not in open_)
        weight = sum(weights[i] for i in open_)
        for i in open_:
            out[i] = left * weights[i] / weight if weight else 0.0
        above = {i for i in open_ if out[i] > most * sizes[i]}
        for i in above:
            out[i] = float(most * sizes[i])
        if not above:
            break
        open_ -= above
    return out


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """``(sources, shards)``: blocks of each source for each shard; rows add up to ``quotas``, columns are near equal."""
    if shards == 1:
        return quotas[:, None]
    left = shards // 2
    total = int(quotas.sum())
    drawn = rng.multivariate_hypergeometric(quotas, total * left // shards, method="marginals") if total else quotas * 0
    return np.hstack([split_quotas(drawn, left, rng), split_quotas(quotas - drawn, shards - left, rng)])


def _plan(rows: DataFrame, weights: Callable[[int], float], most: int) -> list[dict]:
    """Per source: its size and target, how often all of it is taken, and the words still missing then."""
    per_source = sorted(
        rows.groupBy("source").agg(F.sum("size").alias("size")).collect(),
        key=lambda r: (r.source is None, (r.source or "").encode()),
    )
    sizes = [r["size"] for r in per_source]
    plan = []
    for i, (r, goal) in enumerate(zip(per_source, targets(sizes, [weights(i) for i in range(len(sizes))], most), strict=True)):
        full = min(most, int(goal // r["size"])) if r["size"] else 0
        plan.append({"i": i, "source": r.source, "size": r["size"], "target": goal, "full": full, "rest": goal - full * r["size"]})
    return plan


def mix_plan(
    docs: DataFrame,
    weights: Callable[[int], float],
    shards: int = 64,
    most: int = MOST,
    seed: int = 11,
) -> DataFrame:
    """``(doc, size, source_size, target, order, homes)`` for every row of ``docs``, held in ``doc``.

    ``weights(i)`` weighs the ``i``-th source by code point, an unknown source coming last.
    ``size`` is a document's number of words, ``source_size`` that of its source and
    ``target`` what the mix should take from the source: together the sources give as many
    words as ``docs`` has, and none more than ``most`` times its own. ``homes`` has the shard of
    each time the document is taken. After full passes over a source, its
    documents follow in the random ``order`` until the next would exceed the target; up to
    ``FILLS`` others fill the gap. Reruns over the same rows give the same mix.
    """
    spark = docs.sparkSession
    # a random order by content, as a signed number; its upper half names the block
    at = F.xxhash64(F.lit(seed), "doc_id", "text")
    rows = settled(docs.select("source", word_count(F.col("text")).alias("size"), at.alias("at")), "sizes")
    plan = _plan(rows, weights, most)
    blocks = max(1, min(BLOCKS, DEALT // (most + 1) // max(1, len(plan))))
    block = F.floor((F.shiftright("at", 32) + F.lit(1 << 31)) * blocks / float(1 << 32)).cast("int")

    known = spark.createDataFrame(
        [(p["i"], p["source"], p["rest"]) for p in plan], "i int, known_source string, rest double"
    )
    placed = rows.join(F.broadcast(known), F.col("source").eqNullSafe(F.col("known_source"))).select(
        "i", "size", "rest", block.alias("block"), "at"
    )
    earlier = Window.partitionBy("i").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    border = (
        placed.groupBy("i", "rest", "block").agg(F.sum("size").alias("n"), F.max("at").alias("last"))
        .withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
        .withColumn("edge", F.max("last").over(earlier))
        .where("before <= rest")
        .groupBy("i").agg(F.max(F.struct("block", "before", "edge")).alias("b"))
        .select("i", "b.*")
    )
    border = settled(border, "border")
    inside = F.sum("size").over(Window.partitionBy("i").orderBy("at")) + F.col("before")
    fits = (
        placed.join(F.broadcast(border), ["i", "block"]).withColumn("n", inside)
        .where("n <= rest").groupBy("i").agg(F.max("at").alias("at"), F.max("n").alias("n"))
    )
    for p, r in zip(plan, border.join(fits, "i", "left").orderBy("i").collect(), strict=True):
        cut, done = (r.edge, r.before) if r.at is None else (r.at, r.n)
        p |= {"cut": cut, "gap": p["rest"] - done, "extra": [], "border": r.block}
    for _ in range(FILLS):
        state = spark.createDataFrame(
            [(p["i"], p["cut"], p["gap"], p["extra"]) for p in plan], "i int, cut long, gap double, extra array<long>"
        )
        fills = (
            placed.join(F.broadcast(state), "i")
            .where((F.col("cut").isNull() | (F.col("at") > F.col("cut"))) & (F.col("size") > 0) & (F.col("size") <= F.col("gap")) & ~F.array_contains("extra", F.col("at")))
            .groupBy("i").agg(F.max(F.struct("size", "at")).alias("f")).collect()
        )
        for r in fills:
            plan[r.i]["extra"].append(r.f["at"])
            plan[r.i]["gap"] -= r.f["size"]

    rng = np.random.default_rng(seed)
    # blocks taken in full passes, then those up to the border
    quotas = np.array([p["full"] * blocks + p["border"] + 1 for p in plan], dtype=np.int64)
    dealt = []
    for p, counts in zip(plan, split_quotas(quotas, shards, rng) if plan else [], strict=True):
        homes = rng.permutation(np.repeat(np.arange(shards), counts))
        dealt += [(p["i"], b, homes[b::blocks].tolist()) for b in range(min(blocks, len(homes)))]
    deals = spark.createDataFrame(dealt, "i int, block int, deal array<int>")
    rule = spark.createDataFrame(
        [(p["i"], p["source"], p["size"], p["target"], p["full"], p["cut"], p["extra"]) for p in plan],
        "i int, known_source string, source_size long, target double, full int, cut long, extra array<long>",
    )
    once_more = F.coalesce(F.col("at") <= F.col("cut"), F.lit(False)) | F.array_contains("extra", F.col("at"))
    # a document that fills a gap may lie beyond the blocks dealt
    home = lambda turn: F.coalesce(F.get("deal", turn), F.pmod("at", F.lit(shards)).cast("int"))
    return (
        docs.select(F.struct(*docs.columns).alias("doc"), word_count(F.col("text")).alias("size"), at.alias("at"))
        .join(F.broadcast(rule), F.col("doc.source").eqNullSafe(F.col("known_source")))
        .withColumn("block", block)
        .withColumn("times", F.least(F.col("full") + once_more.cast("int"), F.lit(most)))
        .join(F.broadcast(deals), ["i", "block"], "left")
        .withColumn("turns", F.slice(F.array(*map(F.lit, range(most))), F.lit(1), F.col("times")))
        .select("doc", "size", "source_size", "target", F.col("at").alias("order"), F.transform("turns", home).alias("homes"))
    )


def deal(plan: DataFrame) -> DataFrame:
    """The documents of a ``mix_plan``, a row for each time one is taken, with ``mix_shard`` and ``mix_order``."""
    names = plan.schema["doc"].dataType.names
    columns = [F.col("doc")[c].alias(c) for c in names if c not in ("mix_shard", "mix_order")]
    return plan.select("doc", "order", F.posexplode("homes").alias("turn", "mix_shard")).select(
        *columns, "mix_shard", F.xxhash64("order", "turn").alias("mix_order")
    )


def in_shard_order(mixed: DataFrame, shards: int = 64) -> DataFrame:
    """``mixed`` with the rows of each shard together, shuffled, ready to be written."""
    return mixed.repartition(shards, "mix_shard").sortWithinPartitions("mix_shard", "mix_order")


def mix(docs: DataFrame, weights: Callable[[int], float], shards: int = 64, most: int = MOST, seed: int = 11) -> DataFrame:
    """The mix that ``mix_plan`` describes: the columns of ``docs``, a row for each time a document is taken.

    Rows have their shard in ``mix_shard`` and their place there in ``mix_order``; sort by both
    to write the shuffled shards. Columns of ``docs`` with these names are replaced. An
    empty table stays empty.
    """
    return deal(mix_plan(docs, weights, shards, most, seed))


def word_count(text: Column) -> Column:
    """Runs of anything but white space in ``text``; 0 if it is missing."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
