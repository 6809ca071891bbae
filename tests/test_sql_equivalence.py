"""Every job whose result is also stated in SQL is compared with that statement run on DuckDB."""

from __future__ import annotations

import os

import duckdb
import pytest

from tests.conftest import data_dir
from tests.helpers import as_bag
from tidewater.plans import publish, revisions, sales, sales_reports, series, series_insights, series_reports
from tidewater.streaming import jobs as streams

RAW_TABLES = ["case_daily", "death_count_text", "vaccine_daily", "parcel_sale"]

CASES = [
    (series.series_selection, series.SERIES_SELECTION_SQL),
    (series.leaf_case_rows, series.LEAF_CASE_ROWS_SQL),
    (series.states_death_rate, series.STATES_DEATH_RATE_SQL),
    (series.location_death_rate, series.LOCATION_DEATH_RATE_SQL),
    (series.infection_rate_by_day, series.INFECTION_RATE_BY_DAY_SQL),
    (series.peak_infection_rate, series.PEAK_INFECTION_RATE_SQL),
    (series.peak_deaths_by_location, series.PEAK_DEATHS_BY_LOCATION_SQL),
    (series.peak_deaths_by_continent, series.PEAK_DEATHS_BY_CONTINENT_SQL),
    (series.peak_deaths_from_text, series.PEAK_DEATHS_FROM_TEXT_SQL),
    (series.death_text_invalid, series.DEATH_TEXT_INVALID_SQL),
    (series.cumulative_death_rate_by_date, series.CUMULATIVE_DEATH_RATE_BY_DATE_SQL),
    (series.daily_death_rate_by_date, series.DAILY_DEATH_RATE_BY_DATE_SQL),
    (series.global_death_rate, series.GLOBAL_DEATH_RATE_SQL),
    (series.latest_row_per_location, series.LATEST_ROW_PER_LOCATION_SQL),
    (series.latest_death_rate, series.LATEST_DEATH_RATE_SQL),
    (series.death_rate_reconciliation, series.DEATH_RATE_RECONCILIATION_SQL),
    (series.death_rate_reconciliation_by_continent, series.DEATH_RATE_RECONCILIATION_BY_CONTINENT_SQL),
    (series.case_series_as_of, series.CASE_SERIES_AS_OF_SQL),
    (series.summary_row_check, series.SUMMARY_ROW_CHECK_SQL),
    (series.counter_drift_by_location, series.COUNTER_DRIFT_BY_LOCATION_SQL),
    (series.location_summary, series.LOCATION_SUMMARY_SQL),
    (series.case_dose_join, series.CASE_DOSE_JOIN_SQL),
    (series.vaccine_rows_unmatched, series.VACCINE_ROWS_UNMATCHED_SQL),
    (series.leaf_population_doses, series.LEAF_POPULATION_DOSES_SQL),
    (series.running_vaccinations, series.RUNNING_VACCINATIONS_SQL),
    (series.running_vaccination_coverage, series.RUNNING_VACCINATION_COVERAGE_SQL),
    (series.daily_vaccination_share, series.DAILY_VACCINATION_SHARE_SQL),
    (series.final_vaccination_coverage, series.FINAL_VACCINATION_COVERAGE_SQL),
    (series.current_running_coverage, series.CURRENT_RUNNING_COVERAGE_SQL),
    (series.running_coverage_as_of, series.RUNNING_COVERAGE_AS_OF_SQL),
    (publish.case_series_current, publish.CASE_SERIES_CURRENT_SQL),
    (publish.vaccine_series_current, publish.VACCINE_SERIES_CURRENT_SQL),
    (publish.sales_current_records, sales.SALES_CURRENT_RECORDS_SQL),
    (publish.staged_vaccination_coverage, publish.STAGED_VACCINATION_COVERAGE_SQL),
    (publish.vaccination_coverage_view, publish.VACCINATION_COVERAGE_VIEW_SQL),
    (sales.sales_missing_address, sales.SALES_MISSING_ADDRESS_SQL),
    (sales.sales_by_parcel, sales.SALES_BY_PARCEL_SQL),
    (sales.address_fill_candidates, sales.ADDRESS_FILL_CANDIDATES_SQL),
    (sales.sales_address_filled, sales.SALES_ADDRESS_FILLED_SQL),
    (sales.sales_address_fill_audit, sales.SALES_ADDRESS_FILL_AUDIT_SQL),
    (sales.sale_date_standardized, sales.SALE_DATE_STANDARDIZED_SQL),
    (sales.sale_date_quarantine, sales.SALE_DATE_QUARANTINE_SQL),
    (sales.property_address_split, sales.PROPERTY_ADDRESS_SPLIT_SQL),
    (sales.owner_address_split, sales.OWNER_ADDRESS_SPLIT_SQL),
    (sales.vacancy_flag_counts, sales.VACANCY_FLAG_COUNTS_SQL),
    (sales.vacancy_flag_recode, sales.VACANCY_FLAG_RECODE_SQL),
    (sales.sales_duplicate_numbers, sales.SALES_DUPLICATE_NUMBERS_SQL),
    (sales.sales_duplicate_list, sales.SALES_DUPLICATE_LIST_SQL),
    (sales.sales_duplicate_count, sales.SALES_DUPLICATE_COUNT_SQL),
    (sales.sales_dedup, sales.SALES_DEDUP_SQL),
    (sales.sales_duplicate_count_cleaned, sales.SALES_DUPLICATE_COUNT_CLEANED_SQL),
    (sales.clean_sales, sales.CLEAN_SALES_SQL),
    (sales.clean_sales_dedup, sales.CLEAN_SALES_DEDUP_SQL),
    (series.vaccine_counter_drift_by_location, series.VACCINE_COUNTER_DRIFT_BY_LOCATION_SQL),
    (sales.sales_unfillable_addresses, sales.SALES_UNFILLABLE_ADDRESSES_SQL),
    (series.continent_running_coverage, series.CONTINENT_RUNNING_COVERAGE_SQL),
    (sales.parcel_sale_history, sales.PARCEL_SALE_HISTORY_SQL),
    (sales.sales_clean_quarantine_report, sales.SALES_CLEAN_QUARANTINE_REPORT_SQL),
    (series_reports.location_chart_series, series_reports.LOCATION_CHART_SERIES_SQL),
    (series_reports.death_rate_by_coverage, series_reports.DEATH_RATE_BY_COVERAGE_SQL),
    (series_reports.continent_month_report, series_reports.CONTINENT_MONTH_REPORT_SQL),
    (series_reports.coverage_milestones, series_reports.COVERAGE_MILESTONES_SQL),
    (series_reports.series_problem_days, series_reports.SERIES_PROBLEM_DAYS_SQL),
    (series_reports.location_group_rates, series_reports.LOCATION_GROUP_RATES_SQL),
    (revisions.case_revision_history, revisions.CASE_REVISION_HISTORY_SQL),
    (sales_reports.sale_prices_by_city_quarter, sales_reports.SALE_PRICES_BY_CITY_QUARTER_SQL),
    (sales_reports.parcel_register, sales_reports.PARCEL_REGISTER_SQL),
    (sales_reports.sales_conflicting_entries, sales_reports.SALES_CONFLICTING_ENTRIES_SQL),
    (sales_reports.sale_price_outliers, sales_reports.SALE_PRICE_OUTLIERS_SQL),
    (series_insights.vaccination_gaps_filled, series_insights.VACCINATION_GAPS_FILLED_SQL),
    (series_insights.reporting_completeness, series_insights.REPORTING_COMPLETENESS_SQL),
    (series_insights.infection_waves, series_insights.INFECTION_WAVES_SQL),
    (streams.case_stream_current, publish.CASE_SERIES_CURRENT_SQL),
    (streams.vaccine_stream_current, publish.VACCINE_SERIES_CURRENT_SQL),
    (streams.sales_stream_current, sales.SALES_CURRENT_RECORDS_SQL),
    (streams.sales_stream_dedup, sales.SALES_DEDUP_SQL),
    (streams.daily_totals_stream, series.DAILY_DEATH_RATE_BY_DATE_SQL),
    (streams.vacancy_flag_counts_stream, sales.VACANCY_FLAG_COUNTS_SQL),
    (streams.death_text_stream_peak, series.PEAK_DEATHS_FROM_TEXT_SQL),
    (streams.running_coverage_stream, series.RUNNING_VACCINATION_COVERAGE_SQL),
    (streams.sales_stream_clean, sales.CLEAN_SALES_SQL),
]


def duck_rows(base_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    result = con.execute(sql)
    return [d[0] for d in result.description], result.fetchall()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_matches_sql_statement(spark, job, sql, scale):
    base_dir = data_dir(scale)
    if not os.path.isdir(base_dir):
        pytest.skip(f"no {scale} tables")
    df = job(spark, base_dir)
    columns, expected = duck_rows(base_dir, sql)
    assert df.columns == columns
    assert as_bag(df.collect()) == as_bag(expected)
