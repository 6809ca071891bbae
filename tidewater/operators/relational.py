"""Scans, projections, filters, joins, sorts and column changes."""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.text import equals_loosely


def scan_table(spark: SparkSession, source: str) -> DataFrame:
    """Every row and column of a catalog table/view, or of a Parquet path."""
    if "/" in source or source.endswith(".parquet"):
        return spark.read.parquet(source)
    return spark.table(source)


def project_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.select(*cols)


def leaf_rows(df: DataFrame, parent: str = "continent") -> DataFrame:
    """Drop published summary rows (parent NULL), which would otherwise be counted twice."""
    return df.where(F.col(parent).isNotNull())


def missing_rows(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` is NULL; empty or blank text is present, not missing."""
    return df.where(F.col(col).isNull())


def filter_like(df: DataFrame, col: str, fragment: str, ignore_case: bool = True) -> DataFrame:
    """Rows whose ``col`` contains ``fragment``, by default in any letter case.

    A ``fragment`` with ``%`` (any text) or ``_`` (any character) is a pattern for the
    whole value. With ``ignore_case=False`` a plain substring match can be evaluated
    by Parquet during the scan.
    """
    if "%" in fragment or "_" in fragment:
        return df.where(F.col(col).ilike(fragment) if ignore_case else F.col(col).like(fragment))
    if ignore_case:
        return df.where(F.lower(F.col(col)).contains(fragment.lower()))
    return df.where(F.col(col).contains(fragment))


def filter_equals(df: DataFrame, col: str, value: str, ignore_case: bool = True) -> DataFrame:
    """Rows whose ``col`` equals ``value``, by default ignoring case and trailing spaces."""
    if ignore_case:
        return df.where(equals_loosely(col, value))
    return df.where(F.col(col) == F.lit(value))


# Pairs that one cell of a split key builds, about.
CELL_PAIRS = 4_000_000
# Keys that are split at most, and cells of one key; both bound the table of split keys and the copies of a row.
MAX_SPLIT_KEYS = 10_000

_CELL = "_cell"
_ROW = "_row"
_LEFT_SLICES = "_left_slices"
_RIGHT_SLICES = "_right_slices"


def number_rows(df: DataFrame, out: str) -> DataFrame:
    """Add distinct numbers that survive the loss of an executor.

    Rows come out of a shuffle in any order, so a repeated task would number them
    differently. Each partition is therefore put in order of its rows' contents first:
    only equal rows can then change places, which changes nothing.
    """
    return df.sortWithinPartitions(F.xxhash64(*df.columns)).withColumn(out, F.monotonically_increasing_id())


def keys_to_split(
    counts: DataFrame, keys: Sequence[str], cell_pairs: int = CELL_PAIRS, max_split_keys: int = MAX_SPLIT_KEYS
) -> DataFrame | None:
    """Keys with more pairs, or rows of one side, than a task should build, and the grid each is cut into.

    ``counts`` holds ``_left_rows`` and ``_right_rows`` per key. It is evaluated once, here:
    most data have no such key, and None then says that a plain join will do. Only the
    ``max_split_keys`` largest keys are split, so the table is small; any other key has
    less than that part of all work.
    """
    ln = F.coalesce(F.col("_left_rows"), F.lit(0)).cast("double")
    rn = F.coalesce(F.col("_right_rows"), F.lit(0)).cast("double")
    known = reduce(operator.and_, [F.col(k).isNotNull() for k in keys])
    large = (
        counts.select(*keys, ln.alias("ln"), rn.alias("rn"), F.greatest(ln * rn, ln, rn).alias("work"))
        .where(known & (F.col("work") > cell_pairs))
        .orderBy(F.desc("work"))
        .limit(max_split_keys)
    )
    rows = large.collect()
    if not rows:
        return None
    ln, rn = F.greatest("ln", F.lit(1.0)), F.greatest("rn", F.lit(1.0))
    cells = F.least(F.ceil(F.col("work") / cell_pairs), F.lit(MAX_SPLIT_KEYS)).cast("double")
    # cells as near square as the sides allow keep the copies of rows few
    gr = F.greatest(F.least(rn, cells, F.ceil(F.sqrt(cells * rn / ln))), F.lit(1.0))
    gl = F.least(ln, F.ceil(cells / gr))
    return counts.sparkSession.createDataFrame(rows, large.schema).select(
        *keys, gl.cast("long").alias(_LEFT_SLICES), gr.cast("long").alias(_RIGHT_SLICES)
    )


def pair_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    cell_pairs: int = CELL_PAIRS,
    max_split_keys: int = MAX_SPLIT_KEYS,
    counts: DataFrame | None = None,
) -> DataFrame:
    """``left.join(right, keys, "inner")``: every matching pair, keys once, with hot keys spread.

    A key held m times on the left and n times on the right yields m*n rows; a plain
    equi-join builds all of them in the one task that owns the key. Here the rows of each
    key are counted per side first, in a job of its own (partially aggregated, one row per
    key). A key whose pairs exceed ``cell_pairs``, or that is as heavy on one side alone,
    is cut into a grid: each row takes a slice of its side and is copied to the cells of
    that slice, so every pair meets in exactly one cell (see ``keys_to_split``). Without
    such a key this is the plain join.

    A caller that already holds the rows per key of both sides passes them as ``counts``
    (``keys``, ``_left_rows``, ``_right_rows``) so neither side is counted again.
    """
    keys = list(keys)
    if counts is None:
        left_counts = left.groupBy(*keys).agg(F.count(F.lit(1)).alias("_left_rows"))
        right_counts = right.groupBy(*keys).agg(F.count(F.lit(1)).alias("_right_rows"))
        counts = left_counts.join(right_counts, keys, "full_outer")
    return grid_join(left, right, keys, keys_to_split(counts, keys, cell_pairs, max_split_keys))


def grid_join(left: DataFrame, right: DataFrame, keys: Sequence[str], grid: DataFrame | None) -> DataFrame:
    """``pair_join`` for keys to split that are known already; None stands for none."""
    keys = list(keys)
    if grid is None:
        return left.join(right, keys)

    def cells(df: DataFrame, own: str, first: Callable[[Column, Column, Column], tuple[Column, Column, Column]]) -> DataFrame:
        sliced = number_rows(df, _ROW).join(F.broadcast(grid), keys, "left")
        one = F.lit(1).cast("long")
        gl, gr = F.coalesce(F.col(_LEFT_SLICES), one), F.coalesce(F.col(_RIGHT_SLICES), one)
        slice_ = F.pmod(F.xxhash64(_ROW), gl if own == _LEFT_SLICES else gr)
        return sliced.withColumn(_CELL, F.explode(F.sequence(*first(slice_, gl, gr)))).drop(_ROW, _LEFT_SLICES, _RIGHT_SLICES)

    # left slice i covers cells i*gr .. i*gr + gr - 1; right slice j covers cells j, j + gr, ..., j + (gl - 1) * gr
    left_cells = cells(left, _LEFT_SLICES, lambda i, gl, gr: (i * gr, i * gr + gr - 1, F.lit(1).cast("long")))
    right_cells = cells(right, _RIGHT_SLICES, lambda j, gl, gr: (j, j + gr * (gl - 1), gr))
    return left_cells.join(right_cells, [*keys, _CELL]).drop(_CELL)


def sort_spread(df: DataFrame, *cols: str | Column) -> DataFrame:
    """``df`` in the order of ``cols``; rows that tie, however many, are spread over tasks."""
    return number_rows(df, "_tie").orderBy(*cols, "_tie").drop("_tie")


def join_series(
    left: DataFrame, right: DataFrame, keys: Sequence[str] = ("location", "date")
) -> DataFrame:
    """Inner equi-join of two daily series; the keys appear once.

    Every matching pair is returned, so a key repeated m times on one side and
    n times on the other yields m*n rows; a hot key is spread over many tasks
    (see ``pair_join``).
    """
    return pair_join(left, right, keys)


def attach_measures(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    cols: Sequence[str],
    measures: Sequence[str],
) -> DataFrame:
    """Join ``right``'s measures onto ``left``, pruning both sides before the shuffle."""
    joined = pair_join(left.select(*dict.fromkeys([*cols, *keys])), right.select(*keys, *measures), keys)
    return joined.select(*cols, *measures)


def sort_rows(df: DataFrame, *by: str | int | Column) -> DataFrame:
    """Total order on the given keys; an int is a 1-based column position."""
    resolved = [df.columns[b - 1] if isinstance(b, int) else b for b in by]
    return df.orderBy(*resolved)


def alter_column_type(df: DataFrame, col: str, dtype: str) -> DataFrame:
    """Replace ``col`` by its value converted to ``dtype``, keeping name and position."""
    return df.withColumn(col, F.col(col).cast(dtype))


def add_columns(df: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Append typed, all-NULL columns."""
    return df.withColumns({name: F.lit(None).cast(dtype) for name, dtype in fields.items()})


def update_columns(
    df: DataFrame, assignments: Mapping[str, Column], where: Column | None = None
) -> DataFrame:
    """Assign several columns at once from each row's old values (simultaneous update)."""
    if where is None:
        return df.withColumns(dict(assignments))
    return df.withColumns(
        {name: F.when(where, value).otherwise(F.col(name)) for name, value in assignments.items()}
    )


def drop_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Remove columns; unknown names are an error rather than silently ignored."""
    unknown = [c for c in cols if c not in df.columns]
    if unknown:
        raise ValueError(f"cannot drop unknown columns: {unknown}")
    return df.drop(*cols)
