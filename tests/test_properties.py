"""Property tests: parsers against plain-Python readings, and laws of the cleaning operators."""

from __future__ import annotations

import calendar
import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.helpers import as_bag
from tidewater.functions import parse_int64, parse_sale_day, recode_flag, split_from_right
from tidewater.operators import cleaning as cl
from tidewater.operators import duplicates as dup

SETTINGS = settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def python_int64(text):
    if text is None:
        return None
    t = text.strip()
    if not re.fullmatch(r"[+-]?[0-9]+", t):
        return None
    value = int(t)
    return value if -(2**63) <= value < 2**63 else None


int_texts = st.one_of(
    st.none(),
    st.integers(min_value=-(2**64), max_value=2**64).map(str),
    st.integers(min_value=0, max_value=10**7).map(lambda n: f"{n:,}"),
    st.floats(allow_nan=False, allow_infinity=False).map(str),
    st.text(alphabet=" \t+-0123456789.,eN/A", max_size=8),
    st.tuples(st.sampled_from(["", " ", "  ", "\t"]), st.integers(-999, 999), st.sampled_from(["", " ", "\n"])).map(
        lambda p: f"{p[0]}{p[1]}{p[2]}"
    ),
)


@SETTINGS
@given(st.lists(int_texts, min_size=1, max_size=30))
def test_parse_int64_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_int64("t")).collect()]
    assert got == [python_int64(t) for t in texts]


days = st.dates(min_value=dt.date(2013, 1, 1), max_value=dt.date(2019, 12, 31))


@SETTINGS
@given(st.lists(days, min_size=1, max_size=20), st.sampled_from([str.lower, str.upper, str.title]))
def test_three_forms_of_a_day_give_that_day(spark, dates, case):
    rows = []
    for d in dates:
        spelled = case(f"{calendar.month_name[d.month]} {d.day}, {d.year}")
        rows += [(d.isoformat(),), (f"{d.isoformat()} 00:00:00.000",), (spelled,), (f" {d.isoformat()} 23:59:59 ",)]
    df = spark.createDataFrame(rows, "t string")
    got = [r[0] for r in df.select(parse_sale_day("t")).collect()]
    assert got == [d for d in dates for _ in range(4)]


@SETTINGS
@given(st.lists(st.tuples(st.integers(2013, 2019), st.integers(1, 12), st.integers(29, 31)), min_size=1, max_size=20))
def test_impossible_days_are_unreadable(spark, triples):
    rows = [(f"{y:04d}-{m:02d}-{d:02d}",) for y, m, d in triples]
    df = spark.createDataFrame(rows, "t string")
    got = [r[0] for r in df.select(parse_sale_day("t")).collect()]
    for (y, m, d), value in zip(triples, got):
        valid = d <= calendar.monthrange(y, m)[1]
        assert (value == dt.date(y, m, d)) if valid else value is None


flags = st.one_of(st.none(), st.sampled_from(["Y", "y", "N", "n", "Yes", "No", " Yes", "no", "Y  ", "n ", "x"]))


@SETTINGS
@given(st.lists(flags, min_size=1, max_size=30))
def test_recode_leaves_no_short_flag_and_is_idempotent(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "f string")
    once = df.select(recode_flag("f").alias("f"))
    got = [r.f for r in once.collect()]
    assert not any(v is not None and v.rstrip(" ").lower() in ("y", "n") for v in got)
    assert [r.f for r in once.select(recode_flag("f").alias("f")).collect()] == got


address_parts = st.text(alphabet="AB .,", max_size=12)


@SETTINGS
@given(st.lists(st.one_of(st.none(), address_parts), min_size=1, max_size=30))
def test_split_from_right_matches_python(spark, addresses):
    def python_split(a):
        if a is None:
            return (None, None, None)
        parts = re.split(r"[,.]", a)
        if len(parts) > 4:
            return (None, None, None)
        pick = [parts[-k] if k <= len(parts) else None for k in (3, 2, 1)]
        return tuple(p if p else None for p in pick)

    df = spark.createDataFrame([(a,) for a in addresses], "a string")
    got = [tuple(r) for r in df.select(*split_from_right("a")).collect()]
    assert got == [python_split(a) for a in addresses]


records = st.lists(
    st.tuples(
        st.integers(1, 40),
        st.sampled_from(["P1", "P2", "HOT", None]),
        st.one_of(st.none(), st.sampled_from(["A", "B", "", "C D"])),
    ),
    min_size=1,
    max_size=60,
)


@SETTINGS
@given(records)
def test_fill_is_idempotent_and_keeps_rows(spark, rows):
    # The law needs every record id to agree on whether its address is missing:
    # otherwise a second pass may fill from a row of that id filled by the first.
    missing = {}
    for uid, _, address in rows:
        missing.setdefault(uid, address is None)
    rows = [(uid, parcel, None if missing[uid] else (address or "A")) for uid, parcel, address in rows]
    df = spark.createDataFrame(rows, "unique_id long, parcel_id string, property_address string")
    once = cl.fill_from_peers(df)
    assert once.count() == len(rows)
    assert as_bag(cl.fill_from_peers(once).collect()) == as_bag(once.collect())


@SETTINGS
@given(records, st.integers(1, 12))
def test_dedup_plus_duplicate_list_is_the_input(spark, rows, partitions):
    df = spark.createDataFrame(rows, "unique_id long, parcel_id string, property_address string").repartition(partitions)
    df = df.withColumn("loaded_at", df.unique_id * 0)
    keys = ["parcel_id", "property_address"]
    kept = dup.delete_duplicates(df, keys)
    listed = dup.list_duplicates(df, keys).drop("row_num")
    assert as_bag(kept.unionByName(listed).collect()) == as_bag(df.collect())
    assert dup.count_duplicates(df, keys).first()[0] == listed.count()


keyed_rows = st.lists(
    st.tuples(st.one_of(st.none(), st.sampled_from(["a", "b", "c"])), st.integers(0, 3)), max_size=40
)


@SETTINGS
@given(keyed_rows, keyed_rows, st.integers(1, 30), st.integers(1, 3))
def test_pair_join_is_the_plain_inner_join(spark, left, right, cell_pairs, max_split_keys):
    from tidewater.operators.relational import pair_join

    ldf = spark.createDataFrame(left, "k string, l int")
    rdf = spark.createDataFrame(right, "k string, r int")
    got = pair_join(ldf, rdf, ["k"], cell_pairs=cell_pairs, max_split_keys=max_split_keys).collect()
    expected = [(k, lv, rv) for k, lv in left for k2, rv in right if k is not None and k == k2]
    assert as_bag(got) == as_bag(expected)
