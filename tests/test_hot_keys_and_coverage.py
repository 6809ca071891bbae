"""Equal rows of a hot key spread over tasks; coverage of a continent whose locations skip days."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import functions as F

from tests.helpers import as_bag
from tidewater.operators import cleaning as cl
from tidewater.operators import relational as rel
from tidewater.plans import series
from tidewater.sources.tables import SCHEMAS


def test_equal_rows_of_one_partition_take_different_tasks(spark):
    left = spark.range(4000, numPartitions=1).select(F.lit("hot").alias("k"), F.lit(1).alias("l"))
    right = spark.range(300, numPartitions=1).select(F.lit("hot").alias("k"), F.lit(2).alias("r"))
    saved = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        out = rel.pair_join(left, right, ["k"], cell_pairs=20_000)
        sizes = [r["count"] for r in out.groupBy(F.spark_partition_id().alias("task")).count().collect()]
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    assert sum(sizes) == 4000 * 300 and max(sizes) < 0.35 * sum(sizes)


def test_address_candidates_of_one_parcel_take_different_tasks(spark):
    df = spark.range(3000, numPartitions=1).select(
        F.col("id").alias("unique_id"), F.lit("hot").alias("parcel_id"), F.when(F.col("id") % 3 == 0, F.lit("A")).alias("property_address")
    )
    saved = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        pairs = cl.peer_candidates(df)
        sizes = [r["count"] for r in pairs.groupBy(F.spark_partition_id().alias("task")).count().collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", saved)
    assert sum(sizes) == 2000 * 2999 and max(sizes) < 0.35 * sum(sizes)


def test_address_candidates_equal_all_pairs(spark):
    rows = [
        (1, "P", None), (1, "P", None), (1, "P", "A"), (2, "P", "A"), (2, "P", "A"), (3, "P", None), (None, "P", None),
        (None, "P", "B"), (4, None, None), (5, None, "A"), (6, "Q", None), (7, "R", "A"), (8, "S", None), (8, "S", "C"),
    ]
    df = spark.createDataFrame(rows, "unique_id long, parcel_id string, property_address string")
    pairs = [
        (p, None, p, value, value)
        for i, p, missing in rows
        for j, q, value in rows
        if missing is None and p is not None and p == q and None not in (i, j) and i != j
    ]
    assert as_bag(cl.peer_candidates(df).collect()) == as_bag(pairs)


def test_sort_spreads_ties(spark):
    df = spark.range(8000, numPartitions=4).select((F.col("id") % 10 == 0).alias("flag"))
    saved = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        out = rel.sort_spread(df, "flag")
        sizes = [r["count"] for r in out.groupBy(F.spark_partition_id().alias("task")).count().collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", saved)
    flags = [r.flag for r in out.collect()]
    assert flags == sorted(flags) and max(sizes) < 2000


def test_patterns(spark):
    df = spark.createDataFrame([("United States",), ("Statesboro",), ("Spain",)], "location string")
    found = lambda *args: [r.location for r in rel.filter_like(df, "location", *args).collect()]
    assert found("%states") == ["United States"] and found("states") == ["United States", "Statesboro"]
    assert found("S_a%", False) == ["Statesboro", "Spain"] and found("%states", False) == []


def test_a_silent_location_still_counts_as_people(spark, scratch):
    at = datetime(2021, 2, 1)
    case = lambda place, continent, day, people: (place, continent, date(2021, 1, day), people, 1, 1, 0, 0, at)
    cases = [case("Big", "Land", 1, 100), case("Small", "Land", 1, 10), case("Small", "Land", 2, 10), case("Big", "Land", 3, 100)]
    doses = [("Big", date(2021, 1, 1), 50, 50, at), ("Small", date(2021, 1, 1), 5, 5, at)]
    spark.createDataFrame(cases, SCHEMAS["case_daily"]).write.parquet(f"{scratch}/case_daily.parquet")
    spark.createDataFrame(doses, SCHEMAS["vaccine_daily"]).write.parquet(f"{scratch}/vaccine_daily.parquet")
    rows = series.continent_running_coverage(spark, scratch).orderBy("date").collect()
    assert [(r.leaf_population, r.leaf_running_vaccinations, r.leaf_coverage_rate) for r in rows] == [(110, 55, 50.0)] * 3
