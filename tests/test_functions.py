"""Hand-written cases for the column functions, including odd inputs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tidewater.functions import (
    fractional_share,
    is_invalid_integer_text,
    parse_int64,
    parse_sale_day,
    percent,
    recode_flag,
    split_at_first,
    split_from_right,
)


def values(spark, rows, schema, expr):
    df = spark.createDataFrame(rows, schema)
    return [r[0] for r in df.select(expr.alias("v")).collect()]


def test_parse_int64_accepts_only_plain_integers(spark):
    texts = [" 9", "100", "N/A", "-", "", "   ", None, "1,234", "12.0", "1.2e+03", "+7", "-3",
             "99999999999999999999", "\t42\n", "0042"]
    got = values(spark, [(t,) for t in texts], "t string", parse_int64("t"))
    assert got == [9, 100, None, None, None, None, None, None, None, None, 7, -3, None, 42, 42]


def test_numeric_not_lexical_maximum(spark):
    df = spark.createDataFrame([(" 9",), ("100",), ("N/A",)], "t string")
    assert df.agg(F.max(parse_int64("t"))).first()[0] == 100


def test_invalid_integer_text_treats_null_as_valid(spark):
    texts = [None, "", " ", "5", "5.0", "x"]
    got = values(spark, [(t,) for t in texts], "t string", is_invalid_integer_text("t"))
    assert got == [False, True, True, False, True, True]


def test_sale_day_forms(spark):
    texts = ["2016-02-29", "2016-02-29 00:00:00.000", "February 29, 2016", "FEBRUARY 29, 2016",
             "  2016-02-29 13:45:59.999  ", "2016-02-30", "2015-02-29", "00/00/0000", "unknown", "",
             None, "Smarch 3, 2016", "2016-2-29", "April 9, 2013"]
    got = values(spark, [(t,) for t in texts], "t string", parse_sale_day("t"))
    leap = dt.date(2016, 2, 29)
    assert got == [leap, leap, leap, leap, leap, None, None, None, None, None, None, None, None,
                   dt.date(2013, 4, 9)]


def test_split_at_first_keeps_text_untrimmed(spark):
    rows = [("12 OAK ST,  TOWN",), ("NO COMMA",), (None,), ("A, B, C",), (",X",)]
    df = spark.createDataFrame(rows, "a string")
    pos, before, after = split_at_first("a")
    got = [tuple(r) for r in df.select(pos, before, after).collect()]
    assert got == [(10, "12 OAK ST", "  TOWN"), (0, None, None), (None, None, None),
                   (2, "A", " B, C"), (1, "", "X")]


def test_split_from_right_examples(spark):
    rows = [("9 ELM RD, TOWN, TS",), ("9 ELM RD. N, TOWN, TS",), ("TOWN, TS",), (None,),
            ("C/O X, PO BOX 1, A, B, C",), ("A,,B",)]
    df = spark.createDataFrame(rows, "a string")
    got = [tuple(r) for r in df.select(*split_from_right("a")).collect()]
    assert got == [("9 ELM RD", " TOWN", " TS"), (" N", " TOWN", " TS"), (None, "TOWN", " TS"),
                   (None, None, None), (None, None, None), ("A", None, "B")]


def test_recode_is_idempotent_and_leaves_others(spark):
    flags = ["Y", "y", "N", "n ", "Yes", "No", "no", " Yes", None, "Maybe"]
    df = spark.createDataFrame([(f,) for f in flags], "f string")
    once = df.select(recode_flag("f").alias("f"))
    twice = once.select(recode_flag("f").alias("f"))
    got = [r.f for r in once.collect()]
    assert got == ["Yes", "Yes", "No", "No", "Yes", "No", "no", " Yes", None, "Maybe"]
    assert [r.f for r in twice.collect()] == got


def test_percent_and_share_guard_zero_and_null(spark):
    rows = [(7, 2), (1, 4), (5, 0), (None, 3), (3, None)]
    df = spark.createDataFrame(rows, "a long, b long")
    got = [tuple(r) for r in df.select(percent("a", "b"), fractional_share("a", "b")).collect()]
    assert got == [(350.0, 350.0), (25.0, 25.0), (None, None), (None, None), (None, None)]
