"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.sources.sinks import fresh_dir, write_new_table


def settled(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    The work behind it is not repeated by later uses, and a lost executor
    costs a read instead of the whole lineage.
    """
    return write_new_table(df, fresh_dir(df.sparkSession, label))


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node hangs on one smaller node that hangs on none."""
    ends = edges.select(F.col("hi").alias("x"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionAll(
        edges.select(F.col("lo").alias("x"), F.lit(0).alias("up"), F.lit(1).alias("down"))
    )
    known = ends.groupBy("x").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return known.where("up > 1 or (up = 1 and down = 1)").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node in ``links(a, b)``; component is the least node reachable.

    Alternates two local steps until nothing changes: every node passes the
    least node it knows to its larger neighbours, then to its smaller ones.
    The number of links never grows and ends as one star around each least
    node, in a number of rounds that grows with the logarithm of the longest
    path. A node with very many links is only ever an aggregation key with
    partial sums, or a join key that adaptive execution splits.
    """
    edges = settled(
        links.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
        .distinct(),
        "links",
    )
    while not _are_stars(edges):
        both = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionAll(
            edges.select(F.col("lo").alias("u"), F.col("hi").alias("v"))
        )
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = (
            both.where("v > u").join(least, "u").select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct()
        )
        lowest = large.groupBy("hi").agg(F.min("lo").alias("m"))
        small = (
            large.join(lowest, "hi")
            .where("lo != m")
            .select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
            .unionAll(lowest.select("hi", F.col("m").alias("lo")))
            .distinct()
        )
        edges = settled(small, "links")
    return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component")).unionAll(
        edges.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    )
