"""Keep one row per key: the greatest or least by an ordering.

Written as ``row_number() == 1`` over a window partitioned by the key. Spark
plans this with a partial ``WindowGroupLimit`` before the shuffle: every map task
first cuts each key down to its single best row, so a key holding a third of all
rows reaches the shuffle as one row per map task and no task receives the whole
hot group. Ties on the ordering must be identical rows (any of them is kept).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_RANK = "_rank"


def _keep_first(df: DataFrame, keys: Sequence[str], order: list) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RANK, F.row_number().over(w)).where(F.col(_RANK) == 1).drop(_RANK)


def keep_greatest(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per distinct ``keys``: the row with the greatest ``order`` tuple (NULL lowest)."""
    return _keep_first(df, keys, [F.col(c).desc_nulls_last() for c in order])


def keep_least(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per distinct ``keys``: the row with the least ``order`` tuple (NULL lowest)."""
    return _keep_first(df, keys, [F.col(c).asc_nulls_first() for c in order])
