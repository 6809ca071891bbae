"""Operators on series that should have a row for every calendar day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def fill_missing_days(
    df: DataFrame, entity: str = "location", date: str = "date", daily: Sequence[str] = (), filled: str = "filled"
) -> DataFrame:
    """One row per entity and calendar day from its first to its last row in ``df``.

    ``df`` has at most one row per entity and day. A day without a row repeats the row
    before it, with NULL in the ``daily`` columns, whose values belong to one day only;
    ``filled`` says which rows these are. Each row produces the days up to the next one,
    so no calendar has to be joined.
    """
    following = F.lead(date).over(Window.partitionBy(entity).orderBy(date))
    last = F.coalesce(F.date_sub(following, 1), F.col(date))
    days = df.withColumn("_last", last).withColumn("_day", F.explode(F.sequence(F.col(date), F.col("_last"))))
    own = F.col("_day") == F.col(date)
    return days.select(
        *[
            F.col("_day").alias(c) if c == date else F.when(own, F.col(c)).alias(c) if c in daily else F.col(c)
            for c in df.columns
        ],
        (~own).alias(filled),
    )


def sum_of_last_days(col: str, days: int, entity: str = "location", date: str = "date"):
    """Sum of ``col`` over a day and those before it, ``days`` in all, on a series without missing days."""
    return F.sum(col).over(Window.partitionBy(entity).orderBy(date).rowsBetween(1 - days, 0))
