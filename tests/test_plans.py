"""Physical-plan properties that matter at scale: pushdown, pre-aggregation, no Python, no cartesian products."""

from __future__ import annotations

import contextlib
import io

import pytest

from tidewater.plans import publish, sales, series


def plan_text(df) -> str:
    """The physical plan as printed by ``DataFrame.explain``."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


LAZY_JOBS = [
    series.running_vaccination_coverage,
    series.current_running_coverage,
    series.death_rate_reconciliation_by_continent,
    series.location_summary,
    series.summary_row_check,
    series.counter_drift_by_location,
    series.peak_deaths_from_text,
    sales.sales_address_filled,
    sales.sales_dedup,
    sales.sales_duplicate_count,
    sales.sale_date_standardized,
    sales.owner_address_split,
]


@pytest.mark.parametrize("job", LAZY_JOBS, ids=[j.__name__ for j in LAZY_JOBS])
def test_no_python_evaluation_or_cartesian_product(spark, small_dir, job):
    text = plan_text(job(spark, small_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in text


def test_leaf_filter_reaches_the_scan(spark, small_dir):
    text = plan_text(series.peak_deaths_by_location(spark, small_dir))
    assert "PushedFilters: [IsNotNull(continent)" in text


def test_projection_is_pruned_at_the_scan(spark, small_dir):
    text = plan_text(series.daily_death_rate_by_date(spark, small_dir))
    assert "ReadSchema: struct<continent:string,date:date,new_cases:bigint,new_deaths:bigint>" in text


def test_keep_one_per_key_is_limited_before_the_shuffle(spark, small_dir):
    text = plan_text(sales.sales_dedup(spark, small_dir))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_sums_are_partially_aggregated(spark, small_dir):
    text = plan_text(series.daily_death_rate_by_date(spark, small_dir))
    assert "partial_sum" in text


def test_running_window_runs_over_daily_rows(spark, small_dir):
    df = series.running_vaccinations(spark, small_dir)
    text = plan_text(df)
    # the running sum is taken over the per-(location, date) pre-aggregate
    assert "partial_sum(new_vaccinations" in text
    assert "sum(_day_total" in text


def test_view_definition_is_sql_text(spark, small_dir):
    publish.vaccination_coverage_view(spark, small_dir, name="plan_test_view")
    assert spark.sql("SHOW VIEWS").where("viewName = 'plan_test_view'").count() == 1
