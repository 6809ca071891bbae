"""Column changes, filters and sorts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.helpers import as_bag
from tidewater.operators import relational as rel
from tidewater.sources.sinks import create_view, insert_select, recreate_table


def test_update_columns_is_simultaneous(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    out = rel.update_columns(df, {"a": F.col("b"), "b": F.col("a")})
    assert tuple(out.first()) == (2, 1)


def test_update_columns_with_condition(spark):
    df = spark.createDataFrame([(1, "x"), (2, "y")], "a int, s string")
    out = rel.update_columns(df, {"s": F.lit("z")}, where=F.col("a") == 2)
    assert [r.s for r in out.orderBy("a").collect()] == ["x", "z"]


def test_add_alter_and_drop_columns(spark):
    df = spark.createDataFrame([("2016-02-29", 5)], "d string, v int")
    out = rel.add_columns(rel.alter_column_type(df, "d", "date"), {"address": "string", "city": "string"})
    assert out.columns == ["d", "v", "address", "city"]
    assert out.schema["d"].dataType.typeName() == "date"
    assert rel.drop_columns(out, ["v"]).columns == ["d", "address", "city"]
    with pytest.raises(ValueError):
        rel.drop_columns(out, ["nope"])


def test_filters_ignore_case_and_trailing_spaces(spark):
    rows = [("United States",), ("Korbia STATES",), ("Statesville ",), ("world ",), (" World",), ("WORLD",)]
    df = spark.createDataFrame(rows, "location string")
    assert rel.filter_like(df, "location", "states").count() == 3
    assert sorted(r.location for r in rel.filter_equals(df, "location", "World").collect()) == ["WORLD", "world "]
    assert rel.filter_equals(df, "location", "World", ignore_case=False).count() == 0


def test_sort_rows_by_position(spark):
    df = spark.createDataFrame([("b", 2), ("a", 3), ("a", 1)], "k string, v int")
    assert [tuple(r) for r in rel.sort_rows(df, 1, 2).collect()] == [("a", 1), ("a", 3), ("b", 2)]


def test_join_series_emits_keys_once_and_multiplies_repeats(spark):
    left = spark.createDataFrame([("A", 1, "x"), ("A", 1, "y")], "location string, date int, l string")
    right = spark.createDataFrame([("A", 1, 10), ("A", 1, 20), ("B", 1, 5)], "location string, date int, r int")
    out = rel.join_series(left, right)
    assert out.columns == ["location", "date", "l", "r"]
    assert out.count() == 4


def test_insert_select_converts_by_position(spark, scratch):
    recreate_table(spark, "insert_test", "name VARCHAR(255), day TIMESTAMP_NTZ, amount DECIMAL(18,0)", scratch)
    df = spark.createDataFrame([("a", "2021-01-02", 7)], "x string, y string, z long").withColumn("y", F.col("y").cast("date"))
    insert_select(df, "insert_test")
    row = spark.table("insert_test").first()
    assert row.name == "a" and row.day.isoformat() == "2021-01-02T00:00:00" and int(row.amount) == 7
    recreate_table(spark, "insert_test", "name VARCHAR(255), day TIMESTAMP_NTZ, amount DECIMAL(18,0)", scratch + "-2")
    assert spark.table("insert_test").count() == 0


def test_create_view_replaces(spark):
    create_view(spark.createDataFrame([(1,)], "x int"), "replace_me")
    create_view(spark.createDataFrame([(1,), (2,)], "x int"), "replace_me")
    assert spark.table("replace_me").count() == 2


def _pair_inputs(spark):
    # a hot key on both sides, a key on one side only, NULL keys, exact repeats
    left = [("hot", 1, f"l{i % 7}") for i in range(60)] + [("A", 1, "x"), ("A", 1, "x"), (None, 1, "n"), ("L", 2, "o")]
    right = [("hot", 1, i % 5) for i in range(45)] + [("A", 1, 10), ("A", 1, 20), (None, 1, 0), ("R", 3, 1)]
    return (
        spark.createDataFrame(left, "location string, date int, l string"),
        spark.createDataFrame(right, "location string, date int, r int"),
    )


@pytest.mark.parametrize("cell_pairs", [1, 7, 100, 10_000_000])
def test_pair_join_equals_plain_join_when_keys_are_split(spark, cell_pairs):
    left, right = _pair_inputs(spark)
    out = rel.pair_join(left, right, ["location", "date"], cell_pairs=cell_pairs)
    plain = left.join(right, ["location", "date"], "inner")
    assert out.columns == plain.columns
    assert as_bag(out.collect()) == as_bag(plain.collect())
    assert out.count() == 60 * 45 + 4


def test_pair_join_splits_only_the_keys_with_most_pairs(spark):
    left, right = _pair_inputs(spark)
    out = rel.pair_join(left, right, ["location", "date"], cell_pairs=1, max_split_keys=1)
    assert as_bag(out.collect()) == as_bag(left.join(right, ["location", "date"]).collect())


def test_pair_join_spreads_a_hot_key_over_tasks(spark):
    left, right = _pair_inputs(spark)
    hot_left, hot_right = left.where("location = 'hot'"), right.where("location = 'hot'")
    saved = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        def largest_task_share(out):
            sizes = [r["count"] for r in out.groupBy(F.spark_partition_id().alias("task")).count().collect()]
            return max(sizes) / sum(sizes)

        plain = largest_task_share(hot_left.join(hot_right, ["location", "date"]))
        split = largest_task_share(rel.pair_join(hot_left, hot_right, ["location", "date"], cell_pairs=100))
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    assert plain == 1.0
    assert split < 0.5


def test_pair_join_splits_a_key_heavy_on_one_side(spark):
    left = spark.createDataFrame([("k", i) for i in range(50)] + [("j", 0)], "k string, l int")
    right = spark.createDataFrame([("j", 1), ("j", 2), (None, 3)], "k string, r int")
    out = rel.pair_join(left, right, ["k"], cell_pairs=5)
    assert as_bag(out.collect()) == [("j", 0, 1), ("j", 0, 2)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_pair_join_on_the_daily_series_with_every_key_split(spark, scale):
    from tests.conftest import data_dir

    cases = spark.read.parquet(f"{data_dir(scale)}/case_daily.parquet")
    doses = spark.read.parquet(f"{data_dir(scale)}/vaccine_daily.parquet").select(
        "location", "date", "new_vaccinations", F.col("reported_at").alias("vaccine_reported_at")
    )
    keys = ["location", "date"]
    split = rel.pair_join(cases, doses, keys, cell_pairs=1)
    assert as_bag(split.collect()) == as_bag(cases.join(doses, keys).collect())
