"""Text parsing and recoding used by the cleaning and validation jobs."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewater.functions.rates import ColumnOrName, _col

# Leading/trailing white space in the Unicode sense (spaces, tabs, no-break spaces...).
_EDGE_SPACE = r"(?U)^\s+|\s+$"
# An optional sign followed by decimal digits only.
_PLAIN_INTEGER = r"^[+-]?[0-9]+$"

# Readable sale-date forms: ISO day, ISO day with a time of day, and "Month D, YYYY".
_ISO_DAY = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})$"
_ISO_DAY_TIME = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?$"
_MONTH_DAY_YEAR = r"^([A-Za-z]+) ([0-9]{1,2}), ([0-9]{4})$"
# English month names in calendar order; their position is the month number.
MONTH_NAMES = [
    "january",
    "february",
    "march",
    "april",
    "may",
    "june",
    "july",
    "august",
    "september",
    "october",
    "november",
    "december",
]


def strip_white_space(c: ColumnOrName) -> Column:
    """Remove leading and trailing white space."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def parse_int64(c: ColumnOrName) -> Column:
    """The 64-bit integer written in ``c``, or NULL when it is not a plain integer.

    Plain means: after trimming white space, an optional sign and decimal digits
    that fit 64 bits. Thousands separators, decimals, exponents and words are not
    numbers here; they give NULL rather than an error, so one bad value never
    stops a job.
    """
    t = strip_white_space(c)
    return F.when(t.rlike(_PLAIN_INTEGER), t.try_cast("bigint"))


def is_invalid_integer_text(c: ColumnOrName) -> Column:
    """True when ``c`` is present but is not a plain 64-bit integer; NULL text is valid."""
    return _col(c).isNotNull() & parse_int64(c).isNull()


def parse_sale_day(c: ColumnOrName) -> Column:
    """The calendar day written in ``c``, or NULL when it cannot be read.

    Readable, after trimming white space: ``YYYY-MM-DD``, ``YYYY-MM-DD hh:mm:ss``
    with an optional fraction (the time is dropped, never rounded), and
    ``Month D, YYYY`` with an English month name in any letter case. Impossible
    days such as 2016-02-30 give NULL.
    """
    t = strip_white_space(c)
    iso = t.rlike(_ISO_DAY) | t.rlike(_ISO_DAY_TIME)
    month_number = F.array_position(
        F.array(*[F.lit(m) for m in MONTH_NAMES]), F.lower(F.regexp_extract(t, _MONTH_DAY_YEAR, 1))
    )
    spelled = F.format_string(
        "%s-%02d-%02d",
        F.regexp_extract(t, _MONTH_DAY_YEAR, 3),
        month_number.cast("int"),
        F.regexp_extract(t, _MONTH_DAY_YEAR, 2).cast("int"),
    )
    return (
        F.when(iso, F.try_to_date(F.substring(t, 1, 10), "yyyy-MM-dd"))
        .when(
            t.rlike(_MONTH_DAY_YEAR) & (month_number > 0),
            F.try_to_date(spelled, "yyyy-MM-dd"),
        )
    )


def split_at_first(c: ColumnOrName, sep: str = ",") -> tuple[Column, Column, Column]:
    """(position, before, after) of the first ``sep`` in ``c``.

    The position is 1-based, 0 when ``sep`` is absent and NULL for NULL text.
    Nothing is trimmed: the part after keeps its leading space and any later
    separators. Without a separator both parts are NULL.
    """
    col = _col(c)
    pos = F.instr(col, sep)
    found = pos > 0
    before = F.when(found, F.substr(col, F.lit(1), pos - 1))
    after = F.when(found, F.substr(col, pos + len(sep)))
    return pos, before, after


def split_from_right(c: ColumnOrName, count: int = 3, max_parts: int = 4) -> list[Column]:
    """Parts of ``c`` split at commas and dots, counted from the right.

    Returns ``count`` columns, leftmost first: with count=3 these are the third
    last, second last and last part. A missing or empty part is NULL; text with
    more than ``max_parts`` parts gives NULL for all. Nothing is trimmed.
    """
    parts = F.split(_col(c), "[,.]", -1)
    fits = F.size(parts) <= max_parts
    return [
        F.when(fits, F.nullif(F.try_element_at(parts, F.lit(-k)), F.lit("")))
        for k in range(count, 0, -1)
    ]


def equals_loosely(c: ColumnOrName, value: str) -> Column:
    """Equality ignoring letter case and trailing spaces (leading spaces count)."""
    return F.lower(F.rtrim(_col(c))) == F.lit(value.rstrip(" ").lower())


# One element of a name pattern: a set of characters, a wildcard, or any other character.
_PATTERN_PART = re.compile(r"\[(\^?)([^\]]+)\]|(%)|(_)|(.)", re.DOTALL)


def matches_pattern(c: ColumnOrName, pattern: str) -> Column:
    """Whether the whole of ``c`` matches ``pattern``, ignoring letter case.

    ``%`` stands for any text, even none, ``_`` for one character, ``[abc]`` or ``[a-c]`` for
    one of these, ``[^abc]`` for one other character; everything else stands for itself.
    """
    regex = ""
    for m in _PATTERN_PART.finditer(pattern.lower()):
        negated, members, any_text, any_one, sign = m.groups()
        if members:
            # a dash between two characters makes a range; all else in a set stands for itself
            inside = "".join(x if x == "-" and 0 < i < len(members) - 1 else _quoted(x) for i, x in enumerate(members))
            regex += f"[{negated}{inside}]"
        else:
            regex += ".*" if any_text else "." if any_one else _quoted(sign)
    return F.lower(_col(c)).rlike(f"(?s)\\A{regex}\\z")


def _quoted(sign: str) -> str:
    """``sign`` as itself in a regular expression, inside a set or outside."""
    return sign if sign.isalnum() or not sign.isascii() else f"\\x{ord(sign):02x}"


def recode_flag(c: ColumnOrName, mapping: dict[str, str] | None = None) -> Column:
    """Map short flags to full words, compared loosely; anything else passes through."""
    mapping = mapping if mapping is not None else {"Y": "Yes", "N": "No"}
    col = _col(c)
    out = None
    for short, full in mapping.items():
        cond = equals_loosely(col, short)
        out = F.when(cond, F.lit(full)) if out is None else out.when(cond, F.lit(full))
    return col if out is None else out.otherwise(col)
