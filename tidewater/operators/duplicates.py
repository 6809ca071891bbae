"""Finding, counting and removing duplicate records on a business key.

Keys compare exactly and NULLs are equal to each other, as in Spark's grouping
and window partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.relational import number_rows
from tidewater.operators.versions import keep_least

# Narrow business key of a sale record.
NARROW_KEY = ("parcel_id", "property_address", "sale_price", "sale_date", "legal_reference")
# Wide business key: the narrow key plus the owner and assessment columns.
WIDE_KEY = NARROW_KEY + ("owner_name", "owner_address", "acreage", "tax_district", "land_value")
# Within a key group, records are ranked by id, then by load time.
RECORD_ORDER = ("unique_id", "loaded_at")

_KEY_HASH = "_key_hash"
_TIE = "_tie"
_SLICE = "_slice"
_LOCAL = "_local"
_OFFSET = "_offset"


def number_within_groups(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], out: str = "row_num", small_groups: bool = False
) -> DataFrame:
    """Number rows 1..n within each group of equal ``keys``, ascending by ``order``.

    Rows tied on ``order`` get consecutive numbers in an arbitrary order. The
    numbering is exact and never sends a whole group to one task:

    1. rows are range-partitioned on (keys, order, tie-breaker), so a group
       holding a third of the data is spread over many contiguous slices;
    2. rows are numbered locally within (slice, group), and this is
       checkpointed to the shared checkpoint folder so every later use (and any
       task retried after an executor loss) sees the same slices;
    3. only a group that spans slices needs an offset, and such a group is the
       first or last group of each slice it touches. So the offsets come from a
       table of at most two rows per slice, bounded by the number of partitions
       and not by the data, which is broadcast back to the rows.

    With ``small_groups`` the caller vouches that no group grows with the data; each is
    then numbered in one task, which takes a single shuffle.
    """
    keys, order = list(keys), list(order)
    if small_groups:
        return df.withColumn(out, F.row_number().over(Window.partitionBy(*keys).orderBy(*order)).cast("long"))
    tagged = number_rows(df, _TIE)
    sliced = tagged.repartitionByRange(*keys, *order, _TIE).withColumn(_SLICE, F.spark_partition_id())
    local = sliced.withColumn(
        _LOCAL, F.row_number().over(Window.partitionBy(_SLICE, *keys).orderBy(*order, _TIE))
    ).checkpoint()

    group = F.struct(*keys)
    # first and last group of each slice, with how many rows of it the slice holds
    edges = local.groupBy(_SLICE).agg(
        F.min(F.struct(group.alias("g"), (-F.col(_LOCAL)).alias("n"))).alias("first"),
        F.max(F.struct(group.alias("g"), F.col(_LOCAL).alias("n"))).alias("last"),
    )
    edge_rows = edges.select(_SLICE, F.col("first.g").alias("g"), (-F.col("first.n")).alias("n")).unionByName(
        edges.select(_SLICE, F.col("last.g").alias("g"), F.col("last.n").alias("n"))
    ).distinct()
    before = Window.partitionBy("g").orderBy(_SLICE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = edge_rows.select(
        _SLICE, *[F.col(f"g.{k}").alias(k) for k in keys], F.coalesce(F.sum("n").over(before), F.lit(0)).alias(_OFFSET)
    ).where(F.col(_OFFSET) > 0)

    on = [local[_SLICE] == offsets[_SLICE]] + [local[k].eqNullSafe(offsets[k]) for k in keys]
    numbered = local.join(F.broadcast(offsets), on, "left")
    return numbered.select(
        *[local[c] for c in df.columns],
        (F.coalesce(offsets[_OFFSET], F.lit(0)) + local[_LOCAL]).cast("long").alias(out),
    )


def number_duplicates(
    df: DataFrame, keys: Sequence[str] = NARROW_KEY, order: Sequence[str] = RECORD_ORDER
) -> DataFrame:
    """Every record with ``row_num``: its position within its key group."""
    return number_within_groups(df, keys, order)


def list_duplicates(
    df: DataFrame, keys: Sequence[str] = WIDE_KEY, order: Sequence[str] = RECORD_ORDER
) -> DataFrame:
    """Every record after the first within its key group, with its ``row_num``.

    Only records whose key occurs again are numbered, which are few; they are found by a
    hash of the key, so a chance match only adds a record to be numbered.
    """
    hashed = df.withColumn(_KEY_HASH, F.xxhash64(*keys))
    repeated = hashed.groupBy(_KEY_HASH).count().where("count > 1")
    candidates = hashed.join(repeated, _KEY_HASH, "left_semi").drop(_KEY_HASH)
    return number_within_groups(candidates, keys, order).where(F.col("row_num") > 1)


def count_duplicates(df: DataFrame, keys: Sequence[str] = WIDE_KEY) -> DataFrame:
    """One row: how many records removing duplicates on ``keys`` would delete.

    Computed as the surplus per group (size - 1) from a partially aggregated
    count, without numbering rows.
    """
    sizes = df.groupBy(*keys).count()
    return sizes.agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).cast("long").alias("number_of_duplicates"))


def delete_duplicates(
    df: DataFrame, keys: Sequence[str] = WIDE_KEY, order: Sequence[str] = RECORD_ORDER
) -> DataFrame:
    """Keep one record per key group: the least by ``order`` (lowest id, then earliest load)."""
    return keep_least(df, list(keys), list(order))
