"""Operator semantics on small hand-built tables, checked against brute-force Python."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from tests.helpers import as_bag
from tidewater.operators import cleaning as cl
from tidewater.operators import duplicates as dup
from tidewater.operators import series as ser
from tidewater.operators.versions import keep_greatest, keep_least

D = dt.date


def test_running_total_range_frame_semantics(spark):
    rows = [
        ("A", D(2021, 1, 1), None),
        ("A", D(2021, 1, 2), 10),
        ("A", D(2021, 1, 2), 5),  # same date: both rows share one total
        ("A", D(2021, 1, 3), None),  # a later NULL repeats the total
        ("A", D(2021, 1, 4), -4),  # a negative correction lowers it
        ("B", D(2021, 1, 1), 1),
    ]
    df = spark.createDataFrame(rows, "location string, date date, new_vaccinations long")
    got = as_bag(ser.running_total(df).collect())
    assert got == as_bag([
        ("A", D(2021, 1, 1), None, None),
        ("A", D(2021, 1, 2), 10, 15),
        ("A", D(2021, 1, 2), 5, 15),
        ("A", D(2021, 1, 3), None, 15),
        ("A", D(2021, 1, 4), -4, 11),
        ("B", D(2021, 1, 1), 1, 1),
    ])


def test_final_coverage_is_running_maximum(spark):
    rows = [("C", "A", D(2021, 1, 1), 5, 10), ("C", "A", D(2021, 1, 2), 5, -4)]
    df = spark.createDataFrame(rows, "continent string, location string, date date, population long, new_vaccinations long")
    got = ser.final_coverage(ser.running_total(df)).collect()
    assert [tuple(r) for r in got] == [("C", "A", 5, 10, 200.0)]


def test_latest_per_entity_takes_newest_row_even_if_null(spark):
    t = dt.datetime(2021, 1, 1)
    rows = [("A", D(2021, 1, 1), t, 5, 1), ("A", D(2021, 1, 2), t, None, None), ("B", D(2021, 1, 1), t, 3, 0)]
    df = spark.createDataFrame(rows, "location string, date date, reported_at timestamp, total_cases long, total_deaths long")
    got = as_bag(ser.latest_per_entity(df).collect())
    assert got == as_bag([("A", D(2021, 1, 2), None, None), ("B", D(2021, 1, 1), 3, 0)])


def test_keep_greatest_and_least_put_null_lowest(spark):
    rows = [(1, None, "a"), (1, 2, "b"), (1, 1, "c"), (2, None, "d")]
    df = spark.createDataFrame(rows, "k int, o int, v string")
    assert as_bag(keep_greatest(df, ["k"], ["o"]).collect()) == as_bag([(1, 2, "b"), (2, None, "d")])
    assert as_bag(keep_least(df, ["k"], ["o"]).collect()) == as_bag([(1, None, "a"), (2, None, "d")])


def brute_fill(rows):
    """Filling by brute force: the smallest non-NULL address of another id in the same parcel."""
    out = []
    for uid, parcel, addr in rows:
        if addr is None and parcel is not None:
            donors = [a for u, p, a in rows if p == parcel and u != uid and a is not None]
            addr = min(donors) if donors else None
        out.append((uid, parcel, addr))
    return out


def test_fill_from_peers_matches_brute_force(spark):
    rows = [
        (1, "P1", None), (2, "P1", "B ST"), (3, "P1", "A ST"), (3, "P1", "A ST"),
        (4, "P2", None), (5, "P2", None),  # no donor: stays NULL
        (6, None, None), (7, None, "X"),  # NULL parcels never match
        (8, "P3", None), (8, "P3", "SELF"), (9, "P3", "Z"),  # own id cannot donate
        (10, "P4", None), (10, "P4", "ONLY SELF"),
        (11, "P5", ""), (12, "P5", None),  # empty text is present and donates
    ]
    df = spark.createDataFrame(rows, "unique_id long, parcel_id string, property_address string")
    got = as_bag(cl.fill_from_peers(df).collect())
    assert got == as_bag(brute_fill(rows))
    again = as_bag(cl.fill_from_peers(cl.fill_from_peers(df)).collect())
    assert again == got


def test_fill_from_peers_random_hot_parcel(spark):
    rnd = random.Random(7)
    rows = []
    for uid in range(600):
        parcel = "HOT" if uid % 3 == 0 else rnd.choice(["P1", "P2", "P3", None])
        addr = None if rnd.random() < 0.3 else rnd.choice(["A", "B", "C", ""])
        rows.append((uid % 500, parcel, addr))
    df = spark.createDataFrame(rows, "unique_id long, parcel_id string, property_address string")
    assert as_bag(cl.fill_from_peers(df).collect()) == as_bag(brute_fill(rows))


def test_filled_value_is_among_candidates(spark):
    rows = [(1, "P1", None), (2, "P1", "B"), (3, "P1", "A"), (4, "P2", None)]
    df = spark.createDataFrame(rows, "unique_id long, parcel_id string, property_address string")
    pairs = cl.peer_candidates(df).collect()
    proposals = {(r.a_parcel_id, r.proposed_address) for r in pairs}
    for r in cl.fill_from_peers(df).where("unique_id in (1, 4)").collect():
        if r.property_address is not None:
            assert (r.parcel_id, r.property_address) in proposals


def test_value_counts_count_values_not_rows(spark):
    df = spark.createDataFrame([("Y",), ("Y",), (None,), (None,), ("N",)], "f string")
    got = {r.f: r.value_count for r in cl.value_counts(df, "f").collect()}
    assert got == {"Y": 2, None: 0, "N": 1}


def brute_numbers(rows, key_idx, order_idx):
    groups = defaultdict(list)
    for r in rows:
        groups[tuple(r[i] for i in key_idx)].append(r)
    out = []
    for members in groups.values():
        members.sort(key=lambda r: tuple(r[i] for i in order_idx))
        out.extend(r + (n,) for n, r in enumerate(members, start=1))
    return out


def test_numbering_splits_a_hot_group_and_stays_exact(spark):
    rnd = random.Random(11)
    rows = []
    for i in range(3000):
        if i % 3 == 0:
            key = ("HOT", None)  # a third of all rows, with a NULL key field
        else:
            key = (rnd.choice(["a", "b", None]), rnd.choice([1, 2, None]))
        uid = rnd.randrange(1000)
        rows.append((*key, uid, uid % 7))
    df = spark.createDataFrame(rows, "k1 string, k2 int, unique_id long, loaded_at int")
    got = dup.number_within_groups(df.repartition(16), ["k1", "k2"], ["unique_id", "loaded_at"])
    # rows tied on (unique_id, loaded_at) are identical here, so numbers are interchangeable
    assert as_bag(got.collect()) == as_bag(brute_numbers(rows, [0, 1], [2, 3]))


def test_duplicate_laws(spark):
    rows = [(1, "P", 5), (2, "P", 5), (3, "P", 5), (4, "Q", None), (5, "Q", None), (6, None, 1)]
    df = spark.createDataFrame(rows, "unique_id long, parcel_id string, sale_price long").withColumn(
        "loaded_at", __import__("pyspark.sql.functions", fromlist=["lit"]).lit(0)
    )
    keys = ["parcel_id", "sale_price"]
    listed = dup.list_duplicates(df, keys)
    kept = dup.delete_duplicates(df, keys)
    assert sorted(r.unique_id for r in kept.collect()) == [1, 4, 6]
    assert sorted(r.unique_id for r in listed.collect()) == [2, 3, 5]
    assert dup.count_duplicates(df, keys).first()[0] == 3
    assert kept.count() + listed.count() == df.count()


def test_peak_from_text_strict_mode_raises_on_junk(spark):
    import pytest

    df = spark.createDataFrame([("A", " 9"), ("A", "N/A")], "location string, total_deaths string")
    assert ser.peak_from_text(df).first().total_death_count == 9
    with pytest.raises(Exception):
        ser.peak_from_text(df, on_error="raise").collect()


def brute_previous(rows):
    """(k, order, value) rows -> each row with its position and the previous row's value within k."""
    groups = defaultdict(list)
    out = []
    for r in rows:
        if r[0] is None:
            out.append(r + (None, None))
        else:
            groups[r[0]].append(r)
    for members in groups.values():
        members.sort(key=lambda r: r[1])
        prev = None
        for n, r in enumerate(members, start=1):
            out.append(r + (n, prev))
            prev = r[2]
    return out


def test_previous_row_is_exact_for_a_hot_group_and_null_keys(spark):
    from tidewater.operators.history import with_previous

    rnd = random.Random(5)
    order = list(range(3000))
    rnd.shuffle(order)
    rows = []
    for i, o in enumerate(order):
        if i % 3 == 0:
            key = "HOT"  # a third of all rows in one group
        else:
            key = rnd.choice(["a", "b", "c", None])  # NULL keys belong to no group
        rows.append((key, o, rnd.randrange(-50, 50)))
    df = spark.createDataFrame(rows, "k string, o long, v long").repartition(16)
    got = with_previous(df, ["k"], ["o"], ["v"])
    assert got.columns == ["k", "o", "v", "position", "previous_v"]
    assert as_bag(got.collect()) == as_bag(brute_previous(rows))


def test_previous_row_of_a_single_row_group_is_null(spark):
    from tidewater.operators.history import with_previous

    df = spark.createDataFrame([("x", 1, 10), ("y", 1, 20), ("y", 2, 25)], "k string, o int, v int")
    got = {(r.k, r.o): (r.position, r.previous_v) for r in with_previous(df, ["k"], ["o"], ["v"]).collect()}
    assert got == {("x", 1): (1, None), ("y", 1): (1, None), ("y", 2): (2, 20)}


def test_small_groups_give_the_same_previous_and_next_rows(spark):
    from tidewater.operators.history import with_previous

    rows = [(k, o, None if o == 2 else o) for k in ("a", "b", None) for o in (3, None, 1, 2)] + [("c", 1, 1)]
    df = spark.createDataFrame(rows, "k string, o long, v long")
    usual, small = (with_previous(df, ["k"], ["o"], ["v"], following=["o"], small_groups=s) for s in (False, True))
    assert small.dtypes == usual.dtypes
    assert as_bag(small.collect()) == as_bag(usual.collect())
