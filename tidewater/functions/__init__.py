"""Column expressions shared by the operators; all are built-in Spark expressions."""

from tidewater.functions.rates import fractional_share, percent
from tidewater.functions.text import (
    equals_loosely,
    is_invalid_integer_text,
    parse_int64,
    parse_sale_day,
    recode_flag,
    split_at_first,
    split_from_right,
    strip_white_space,
)

__all__ = [
    "equals_loosely",
    "fractional_share",
    "is_invalid_integer_text",
    "parse_int64",
    "parse_sale_day",
    "percent",
    "recode_flag",
    "split_at_first",
    "split_from_right",
    "strip_white_space",
]
