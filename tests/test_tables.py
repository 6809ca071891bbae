"""Curated, staged and published tables: reruns, batch order and never writing over data."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.helpers import as_bag
from tidewater.plans import publish, series
from tidewater.sources.sinks import SnapshotTable, write_new_table
from tidewater.sources.tables import CASE_DAILY, read_table


def test_curated_table_is_independent_of_batch_order_and_reruns(spark, small_dir, scratch):
    raw = read_table(spark, small_dir, CASE_DAILY)
    late = raw.where(F.col("reported_at") > F.lit("2021-06-30").cast("timestamp"))
    early = raw.where(~(F.col("reported_at") > F.lit("2021-06-30").cast("timestamp")))
    one_go = publish.current_case_table(spark, scratch + "/a").merge(raw)
    table = publish.current_case_table(spark, scratch + "/b")
    table.merge(late)
    table.merge(early)
    in_parts = table.merge(late)  # loading a batch again changes nothing
    assert as_bag(in_parts.collect()) == as_bag(one_go.collect())


def test_replayed_sequence_recomputes_the_same_version(spark, scratch):
    table = SnapshotTable(spark, scratch, lambda df: df.groupBy("k").agg(F.sum("v").alias("v")), ["k", "v"])
    table.merge(spark.createDataFrame([("a", 1)], "k string, v long"), 0)
    table.merge(spark.createDataFrame([("a", 2)], "k string, v long"), 1)
    replay = table.merge(spark.createDataFrame([("a", 2)], "k string, v long"), 1)
    assert [tuple(r) for r in replay.collect()] == [("a", 3)]


def test_write_new_table_never_overwrites(spark, scratch):
    df = spark.createDataFrame([(1,)], "x int")
    write_new_table(df, scratch)
    with pytest.raises(Exception):
        write_new_table(df, scratch)


def test_staged_coverage_rerun_gives_same_rows_and_agrees_with_direct(spark, small_dir):
    first = publish.staged_vaccination_coverage(spark, small_dir)
    second = publish.staged_vaccination_coverage(spark, small_dir)
    assert first.schema["date"].dataType.typeName() == "timestamp_ntz"
    assert as_bag(first.collect()) == as_bag(second.collect())
    direct = series.running_vaccination_coverage(spark, small_dir)
    assert first.count() == direct.count()


def test_view_is_published_by_name(spark, small_dir):
    publish.vaccination_coverage_view(spark, small_dir, name="coverage_test_view")
    assert spark.table("coverage_test_view").count() == series.running_vaccinations(spark, small_dir).count()


def test_clean_job_reports_and_quarantines(spark, small_dir):
    from tidewater.plans.sales import run_cleaning_job, sale_date_quarantine

    cleaned, report = run_cleaning_job(spark, small_dir)
    assert report["output_rows"] == report["input_rows"]
    assert report["quarantined_rows"] == sale_date_quarantine(spark, small_dir).count()
    deduped, report2 = run_cleaning_job(spark, small_dir, deduplicate=True)
    assert report2["duplicates_removed"] == report2["input_rows"] - deduped.count()


def test_append_log_keeps_one_attempt_per_sequence_and_reads_parts(spark, scratch):
    from tidewater.sources.sinks import AppendLog

    log = AppendLog(spark, scratch, partition=F.col("k") % 3)
    log.append(spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string"), 0)
    log.append(spark.createDataFrame([(4, "first try")], "k long, v string"), 1)
    log.append(spark.createDataFrame([(4, "retry")], "k long, v string"), 1)  # replayed sequence
    log.append(spark.createDataFrame([], "k long, v string"), 2)  # empty micro-batch
    rows = sorted(tuple(r) for r in log.read("k long, v string").collect())
    assert rows == [(1, "a"), (2, "b"), (4, "retry")]
    assert sorted(tuple(r) for r in log.read("k long, v string", up_to=0).collect()) == [(1, "a"), (2, "b")]
    assert sorted(tuple(r) for r in log.read("k long, v string", parts=[1]).collect()) == [(1, "a"), (4, "retry")]


def test_append_log_evaluates_rows_once(spark, scratch):
    from tidewater.sources.sinks import AppendLog

    seen = spark.sparkContext.accumulator(0)

    def count(rows):
        for batch in rows:
            seen.add(len(batch))
            yield batch

    log = AppendLog(spark, scratch)
    log.append(spark.range(3).repartition(1).mapInPandas(count, "id long"), 0)
    log.append(spark.range(3).repartition(1).mapInPandas(count, "id long").where("id > 5"), 1)
    assert seen.value == 6
    assert sorted(r.id for r in log.read("id long").collect()) == [0, 1, 2]
    assert len(log.attempts()) == 1


def test_full_analytics_run_agrees_with_each_job(spark):
    from tests.conftest import data_dir

    base = data_dir("sf0.001")
    listing = {r.output: (r.row_count, r.path) for r in publish.series_analytics_run(spark, base).collect()}
    for name in ["running_vaccination_coverage", "daily_vaccination_share", "final_vaccination_coverage",
                 "death_rate_reconciliation", "peak_deaths_from_text"]:
        direct = getattr(series, name)(spark, base)
        written = spark.read.parquet(listing[name][1])
        assert as_bag(written.collect()) == as_bag(direct.collect())
        assert listing[name][0] == direct.count()
