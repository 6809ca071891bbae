"""Cleaning operators for record tables: dates, peer filling, splitting, recoding."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.text import parse_sale_day, recode_flag, split_at_first, split_from_right
from tidewater.operators.relational import pair_join


def standardize_date(df: DataFrame, col: str = "sale_date", out: str | None = None) -> DataFrame:
    """Convert a date written as text to a DATE; unreadable text gives NULL.

    With ``out`` the converted value is added beside the original, otherwise it
    replaces ``col`` in place.
    """
    return df.withColumn(out or col, parse_sale_day(col))


def unreadable_dates(df: DataFrame, col: str = "sale_date") -> DataFrame:
    """Rows whose date text cannot be read: to be quarantined, not to fail the job."""
    return df.where(parse_sale_day(col).isNull())


# Rows that one step of a task writes of a pair that occurs very often.
PAIR_RUN = 100_000


def peer_candidates(
    df: DataFrame, key: str = "parcel_id", row_id: str = "unique_id", col: str = "property_address"
) -> DataFrame:
    """Pair every record missing ``col`` with every other record of its ``key``.

    A preview of filling: one row per (a, b) pair with equal key and different
    row id, b possibly missing the value too. Its size is quadratic in a key's
    size by definition, but the work before the rows are written is not: all a of a
    key look alike, so pairs are counted per value of b, as the records missing
    ``col`` less those with b's own id. Each pair is then written as often as it
    occurs, in runs that are spread over all tasks.
    """
    missing = F.col("_value").isNull()
    records = (
        df.select(F.col(key).alias("_key"), F.col(row_id).alias("_id"), F.col(col).alias("_value"))
        .where(F.col("_key").isNotNull() & F.col("_id").isNotNull())
        .groupBy("_key", "_id", "_value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    own = F.sum(F.when(missing, F.col("n")).otherwise(0)).over(Window.partitionBy("_key", "_id"))
    values = records.withColumn("own", own).groupBy("_key", "_value").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("own")).alias("own")
    )
    lacking = records.where(missing).groupBy("_key").agg(F.sum("n").alias("lacking"))
    counted = values.join(lacking, "_key").withColumn("pairs", F.col("n") * F.col("lacking") - F.col("own"))
    # a fixed number of tasks: these few rows would be put together for their size, not for what they become
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    runs = (
        counted.where("pairs > 0")
        .withColumn("run", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("pairs") - 1) / PAIR_RUN))))
        .repartition(tasks, "_key", "_value", "run")
    )
    length = F.least(F.lit(PAIR_RUN), F.col("pairs") - F.col("run") * PAIR_RUN).cast("int")
    pairs = runs.select("_key", "_value", F.explode(F.sequence(F.lit(1), length)))
    return pairs.select(
        F.col("_key").alias(f"a_{key}"),
        F.lit(None).cast(df.schema[col].dataType).alias(f"a_{col}"),
        F.col("_key").alias(f"b_{key}"),
        F.col("_value").alias(f"b_{col}"),
        F.col("_value").alias("proposed_address"),
    )


def fill_from_peers(
    df: DataFrame, key: str = "parcel_id", row_id: str = "unique_id", col: str = "property_address"
) -> DataFrame:
    """Fill a NULL ``col`` with the smallest value held by another record of the same key.

    "Another record" means a different ``row_id``; rows with a NULL key are never
    filled and empty text counts as present. Every row is kept, in count and in
    its other columns.

    Plan: donors are pre-aggregated to their smallest value per (key, row id),
    then cut to the two best (value, row id) pairs per key with a top-2 window
    that Spark limits on the map side before shuffling, so a hot key never
    reaches one task whole. A target takes the best donor, or the runner-up when
    the best donor is its own row id. Only the rows to fill are joined; all other
    rows pass straight through.
    """
    donors = donor_summary(best_donors(donor_values(df, key, row_id, col), key, row_id), key, row_id)
    return fill_from_donors(df, donors, key, row_id, col)


def donor_values(
    df: DataFrame, key: str = "parcel_id", row_id: str = "unique_id", col: str = "property_address"
) -> DataFrame:
    """Each (key, row id)'s smallest present ``col``, as ``_value``: what it can give to others."""
    return (
        df.where(F.col(col).isNotNull() & F.col(key).isNotNull())
        .groupBy(key, row_id)
        .agg(F.min(col).alias("_value"))
    )


def best_donors(values: DataFrame, key: str = "parcel_id", row_id: str = "unique_id") -> DataFrame:
    """The two best (smallest value, then row id) donors per key, from rows of (key, row id, _value).

    The rows may repeat a (key, row id); its smallest value counts. Combining
    two donor tables and taking the best two again gives the best two of the
    union, so a stream can keep this small table instead of every record.
    """
    per_id = values.groupBy(key, row_id).agg(F.min("_value").alias("_value"))
    return per_id.withColumn(
        "_rank", F.row_number().over(Window.partitionBy(key).orderBy("_value", row_id))
    ).where(F.col("_rank") <= 2).drop("_rank")


def donor_summary(best: DataFrame, key: str = "parcel_id", row_id: str = "unique_id") -> DataFrame:
    """One row per key from its two best donors: best value, its row id, and the runner-up's value."""
    ranked = best.withColumn("_rank", F.row_number().over(Window.partitionBy(key).orderBy("_value", row_id)))
    return ranked.groupBy(key).agg(
        F.max(F.when(F.col("_rank") == 1, F.col("_value"))).alias("_best_value"),
        F.max(F.when(F.col("_rank") == 1, F.col(row_id))).alias("_best_id"),
        F.max(F.when(F.col("_rank") == 2, F.col("_value"))).alias("_second_value"),
    )


def fill_from_donors(
    df: DataFrame,
    donors: DataFrame,
    key: str = "parcel_id",
    row_id: str = "unique_id",
    col: str = "property_address",
) -> DataFrame:
    """Fill a NULL ``col`` from a ``donor_summary`` table: the best donor, or the runner-up for its own id.

    The rows to fill are counted per key, and each key gets exactly one donor
    row (NULL values when it has no donor), so the match is a many-to-one
    ``pair_join`` that spreads a key holding many rows to fill over many tasks.
    """
    missing = F.col(col).isNull() & F.col(key).isNotNull()
    targets = df.where(missing)
    keep = df.where(~missing)
    per_key = targets.groupBy(key).agg(F.count(F.lit(1)).alias("_left_rows"))
    one_donor = per_key.join(donors, key, "left")
    counts = per_key.select(key, "_left_rows", F.lit(1).cast("long").alias("_right_rows"))
    filled = pair_join(targets, one_donor.drop("_left_rows"), [key], counts=counts).withColumn(
        col,
        F.when(F.col(row_id) == F.col("_best_id"), F.col("_second_value")).otherwise(F.col("_best_value")),
    )
    return keep.unionByName(filled.select(*df.columns))


def split_property_address(
    df: DataFrame, col: str = "property_address", into: Sequence[str] = ("address", "city"), position: str | None = None
) -> DataFrame:
    """Split ``col`` at its first comma into street and city; optionally show the comma's position."""
    pos, before, after = split_at_first(col, ",")
    cols = {into[0]: before, into[1]: after}
    if position:
        cols = {position: pos, **cols}
    return df.withColumns(cols)


def split_owner_address(
    df: DataFrame,
    col: str = "owner_address",
    into: Sequence[str] = ("owner_split_address", "owner_split_city", "owner_split_state"),
) -> DataFrame:
    """Split ``col`` into street, city and state, counting comma/dot parts from the right."""
    parts = split_from_right(col, count=len(into))
    return df.withColumns(dict(zip(into, parts)))


def recode_values(
    df: DataFrame, col: str = "sold_as_vacant", mapping: Mapping[str, str] | None = None, out: str | None = None
) -> DataFrame:
    """Recode short flags (Y -> Yes, N -> No by default); anything else passes through."""
    return df.withColumn(out or col, recode_flag(col, dict(mapping) if mapping else None))


def value_counts(df: DataFrame, col: str, out: str = "value_count") -> DataFrame:
    """How often each distinct value of ``col`` occurs, counting values (so NULL reports 0)."""
    return df.groupBy(col).agg(F.count(col).alias(out))
