"""Comparison helpers for tests."""

from __future__ import annotations

import math
from datetime import datetime


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def as_bag(rows) -> list[tuple]:
    """Rows as a sorted list of normalized tuples: an order-insensitive multiset."""
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)
