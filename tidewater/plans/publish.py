"""Jobs that publish results: curated current tables, a staging table, a view, a full run.

Curated tables are ``SnapshotTable``s: loading the same input again, or later
batches in any order, reduces to the same table, because each version is the
reduction of the previous version together with the new rows under a rule that
does not depend on arrival order.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.rates import percent
from tidewater.operators import relational as rel
from tidewater.operators import series as ser
from tidewater.plans import series as sp
from tidewater.plans.sales import SALE_COLUMNS, sales, sales_current_records_frame
from tidewater.sources.sinks import (
    SnapshotTable,
    fresh_dir,
    insert_select,
    publish_sql_view,
    recreate_table,
)
from tidewater.sources.tables import CASE_DAILY, VACCINE_DAILY, read_table, table_path


def month_of(col: str) -> Column:
    """Partition number of a daily series: the month of its date (late rows touch few months)."""
    return F.year(col) * 100 + F.month(col)


# Record ids per partition of the curated sale records; new loads mostly touch the newest range.
ID_RANGE = 1 << 20


def id_range_of(col: str, width: int = ID_RANGE) -> Column:
    """Partition number of a record id: its range of ``width`` consecutive ids."""
    return F.floor(F.col(col) / F.lit(width))


def current_case_table(spark: SparkSession, root: str) -> SnapshotTable:
    """Curated case table keyed by (location, date); the greatest reported_at wins."""
    return SnapshotTable(
        spark,
        root,
        lambda df: ser.current_versions(df, ["location", "date"], ["reported_at"]),
        sp.CASE_VERSION_COLUMNS,
        partition=month_of("date"),
    )


def current_vaccine_table(spark: SparkSession, root: str) -> SnapshotTable:
    """Curated vaccination table keyed by (location, date); newest report, then larger figures win."""
    return SnapshotTable(
        spark,
        root,
        lambda df: ser.current_versions(df, ["location", "date"], sp.VACCINE_VERSION_ORDER),
        sp.VACCINE_COLUMNS,
        partition=month_of("date"),
    )


def current_sales_table(spark: SparkSession, root: str) -> SnapshotTable:
    """Curated sale records keyed by unique_id; the latest load wins."""
    return SnapshotTable(spark, root, sales_current_records_frame, SALE_COLUMNS, partition=id_range_of("unique_id"))


def case_series_current(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Load the case series into a curated table, keeping the newest version per (location, date)."""
    table = current_case_table(spark, target or fresh_dir(spark, "case_series_current"))
    return table.merge(read_table(spark, base_dir, CASE_DAILY))


def vaccine_series_current(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Load the vaccination series into a curated table, one newest row per (location, date)."""
    table = current_vaccine_table(spark, target or fresh_dir(spark, "vaccine_series_current"))
    return table.merge(read_table(spark, base_dir, VACCINE_DAILY))


def sales_current_records(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Load sale records as an upsert by record id: the latest load of each id wins."""
    table = current_sales_table(spark, target or fresh_dir(spark, "sales_current_records"))
    return table.merge(sales(spark, base_dir))


# Typed staging table of matched rows with their running vaccination totals.
STAGE_TABLE = "percent_population_vaccinated_stage"
STAGE_COLUMNS_DDL = (
    "continent VARCHAR(255), location VARCHAR(255), date TIMESTAMP_NTZ, "
    "population DECIMAL(18,0), new_vaccinations DECIMAL(18,0), rolling_people_vaccinated DECIMAL(18,0)"
)


def staged_vaccination_coverage(
    spark: SparkSession, base_dir: str, table: str = STAGE_TABLE, location: str | None = None
) -> DataFrame:
    """Stage every matched row with its running total, then read location rows back with a rate.

    The staging table is dropped and recreated empty at a fresh location on every
    run, so reruns start clean. All matched rows are staged, summary rows
    included, so the running total is taken over them too; the location filter is
    applied when reading back.
    """
    matched = ser.running_total_of_matches(sp.cases(spark, base_dir), sp.vaccines(spark, base_dir))
    staged = matched.select(
        "continent",
        "location",
        F.col("date").cast("timestamp_ntz").alias("date"),
        F.col("population").cast("decimal(18,0)").alias("population"),
        F.col("new_vaccinations").cast("decimal(18,0)").alias("new_vaccinations"),
        F.col("rolling_people_vaccinated").cast("decimal(18,0)").alias("rolling_people_vaccinated"),
    )
    recreate_table(spark, table, STAGE_COLUMNS_DDL, location or fresh_dir(spark, table))
    insert_select(staged, table)
    return rel.sort_spread(staged_coverage(spark, table), "location", "date")


def staged_coverage(
    spark: SparkSession,
    table: str = STAGE_TABLE,
    parent: str = "continent",
    running: str = "rolling_people_vaccinated",
    base: str = "population",
) -> DataFrame:
    """Read the staging table back: location rows only, with the running total's share of ``base``.

    The location filter comes after the running total was taken, so totals
    include summary rows of the same name if any were staged.
    """
    back = rel.leaf_rows(spark.table(table), parent)
    return back.withColumn(f"{running}_rate", percent(running, base))


STAGED_VACCINATION_COVERAGE_SQL = """
WITH m AS (
  SELECT c.continent, c.location, c.date, c.population, v.new_vaccinations
  FROM case_daily c JOIN vaccine_daily v ON c.location = v.location AND c.date = v.date),
s AS (
  SELECT continent, location, CAST(date AS TIMESTAMP) AS date, CAST(population AS DECIMAL(18,0)) AS population,
         CAST(new_vaccinations AS DECIMAL(18,0)) AS new_vaccinations,
         CAST(SUM(new_vaccinations) OVER (PARTITION BY location ORDER BY date) AS DECIMAL(18,0)) AS rolling_people_vaccinated
  FROM m)
SELECT *, CAST(rolling_people_vaccinated AS DOUBLE) * 100.0 / CAST(NULLIF(population, 0) AS DOUBLE)
    AS rolling_people_vaccinated_rate
FROM s WHERE continent IS NOT NULL
"""


# Name of the published coverage view.
COVERAGE_VIEW = "percent_population_vaccinated"

# The view's definition. It is SQL text, so every read re-resolves the input
# tables. Day totals over matched rows come from per-key pre-aggregates of each
# side (matching rows multiply: case row count times summed doses), so the
# row-level match runs once; the running sum then spans one row per location
# and day and is joined back to the matched rows.
_COVERAGE_VIEW_SQL = """
WITH leaf AS (
  SELECT continent, location, date, population FROM parquet.`{cases}` WHERE continent IS NOT NULL),
doses AS (
  SELECT location, date, new_vaccinations FROM parquet.`{vaccines}`),
matched AS (
  SELECT c.continent, c.location, c.date, c.population, v.new_vaccinations
  FROM leaf c JOIN doses v ON c.location = v.location AND c.date = v.date),
daily AS (
  SELECT c.location, c.date, c.case_rows * v.dose_sum AS day_total
  FROM (SELECT location, date, COUNT(*) AS case_rows FROM leaf GROUP BY location, date) c
  JOIN (SELECT location, date, SUM(new_vaccinations) AS dose_sum FROM doses GROUP BY location, date) v
    ON c.location = v.location AND c.date = v.date),
running AS (
  SELECT location, date,
         CAST(SUM(day_total) OVER (PARTITION BY location ORDER BY date) AS BIGINT) AS rolling_people_vaccinated
  FROM daily)
SELECT m.continent, m.location, m.date, m.population, m.new_vaccinations, r.rolling_people_vaccinated
FROM matched m JOIN running r ON m.location = r.location AND m.date = r.date
"""


def vaccination_coverage_view(spark: SparkSession, base_dir: str, name: str = COVERAGE_VIEW) -> DataFrame:
    """Publish the location-level running vaccination totals as a named view and read it."""
    sql = _COVERAGE_VIEW_SQL.format(
        cases=table_path(base_dir, CASE_DAILY), vaccines=table_path(base_dir, VACCINE_DAILY)
    )
    return publish_sql_view(spark, name, sql)


VACCINATION_COVERAGE_VIEW_SQL = sp.RUNNING_VACCINATIONS_SQL


# Outputs of the series analytics job computed straight from the raw tables, by name.
SERIES_OUTPUTS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "series_selection": sp.series_selection,
    "leaf_case_rows": sp.leaf_case_rows,
    "infection_rate_by_day": sp.infection_rate_by_day,
    "states_death_rate": sp.states_death_rate,
    "location_death_rate": sp.location_death_rate,
    "peak_infection_rate": sp.peak_infection_rate,
    "peak_deaths_by_location": sp.peak_deaths_by_location,
    "peak_deaths_by_continent": sp.peak_deaths_by_continent,
    "peak_deaths_from_text": sp.peak_deaths_from_text,
    "death_text_invalid": sp.death_text_invalid,
    "cumulative_death_rate_by_date": sp.cumulative_death_rate_by_date,
    "daily_death_rate_by_date": sp.daily_death_rate_by_date,
    "global_death_rate": sp.global_death_rate,
    "latest_row_per_location": sp.latest_row_per_location,
    "latest_death_rate": sp.latest_death_rate,
    "death_rate_reconciliation": sp.death_rate_reconciliation,
    "death_rate_reconciliation_by_continent": sp.death_rate_reconciliation_by_continent,
    "case_dose_join": sp.case_dose_join,
    "leaf_population_doses": sp.leaf_population_doses,
}

# Outputs derived from the written running vaccination totals, by name.
COVERAGE_OUTPUTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "running_vaccination_coverage": lambda running: rel.sort_spread(
        running.withColumn("rolling_people_vaccinated_rate", percent("rolling_people_vaccinated", "population")),
        "location",
        "date",
    ),
    "daily_vaccination_share": lambda running: rel.sort_spread(ser.daily_share(running), "location", "date"),
    "final_vaccination_coverage": lambda running: ser.final_coverage(running).orderBy("continent", "location"),
}


def series_analytics_run(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Run every series analytics output, write each as a table, and list what was written.

    The running vaccination totals are computed once and written; the coverage,
    daily share and final coverage outputs are then derived from that table
    instead of recomputing the join and window three more times. The typed
    staging table and the coverage view are published too. Returns one row per
    output: its name, row count (read back from the written table) and location.
    """
    target = target or fresh_dir(spark, "series_analytics_run")
    written: list[tuple[str, str]] = []

    def write(name: str, df: DataFrame) -> DataFrame:
        path = f"{target}/{name}"
        df.write.mode("errorifexists").parquet(path)
        written.append((name, path))
        return spark.read.parquet(path)

    for name, job in SERIES_OUTPUTS.items():
        write(name, job(spark, base_dir))
    running = write("running_vaccinations", sp.running_vaccinations(spark, base_dir))
    for name, derive in COVERAGE_OUTPUTS.items():
        write(name, derive(running))
    write("staged_vaccination_coverage", staged_vaccination_coverage(spark, base_dir))
    write("vaccination_coverage_view", vaccination_coverage_view(spark, base_dir))
    counts = [
        spark.read.parquet(path).agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
            F.lit(name).alias("output"), "row_count", F.lit(path).alias("path")
        )
        for name, path in written
    ]
    result = counts[0]
    for more in counts[1:]:
        result = result.unionByName(more)
    return result


CASE_SERIES_CURRENT_SQL = """
SELECT location, date, continent, population, total_cases, new_cases, total_deaths, new_deaths, reported_at FROM (
  SELECT *, row_number() OVER (PARTITION BY location, date ORDER BY reported_at DESC) AS rn FROM case_daily)
WHERE rn = 1
"""

VACCINE_SERIES_CURRENT_SQL = """
SELECT location, date, new_vaccinations, total_vaccinations, reported_at FROM (
  SELECT *, row_number() OVER (PARTITION BY location, date ORDER BY reported_at DESC,
      new_vaccinations DESC NULLS LAST, total_vaccinations DESC NULLS LAST) AS rn FROM vaccine_daily)
WHERE rn = 1
"""
