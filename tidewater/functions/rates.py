"""Percentages with a zero guard.

All rates are doubles. A zero or NULL denominator gives NULL instead of an error
or infinity, independent of the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """numerator * 100 / denominator, multiplying first, as a double."""
    den = _col(denominator)
    return _col(numerator).cast("double") * F.lit(100.0) / F.nullif(den, F.lit(0)).cast("double")


def fractional_share(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """numerator / denominator * 100, dividing first but never truncating, as a double."""
    den = _col(denominator)
    return _col(numerator).cast("double") / F.nullif(den, F.lit(0)).cast("double") * F.lit(100.0)
