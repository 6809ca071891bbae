"""Series analytics: rates, peaks, totals, reconciliation and running coverage.

Each job reads the raw tables from ``base_dir`` with their declared schemas. A
``*_SQL`` constant after a job states the same result in portable SQL over
views named after the raw tables; the test suite runs it on DuckDB and compares.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.rates import percent
from tidewater.functions.text import is_invalid_integer_text
from tidewater.operators import relational as rel
from tidewater.operators import series as ser
from tidewater.sources.tables import CASE_DAILY, DEATH_COUNT_TEXT, VACCINE_DAILY, read_table

CASE_COLUMNS = [
    "location",
    "continent",
    "date",
    "population",
    "total_cases",
    "new_cases",
    "total_deaths",
    "new_deaths",
    "reported_at",
]
# A version of the series leads with its key.
CASE_VERSION_COLUMNS = ["location", "date", *[c for c in CASE_COLUMNS if c not in ("location", "date")]]
VACCINE_COLUMNS = ["location", "date", "new_vaccinations", "total_vaccinations", "reported_at"]
# Past moment at which "as of" views of the series are taken by default (UTC).
DEFAULT_CUTOFF = datetime(2021, 6, 30, 0, 0, 0, tzinfo=timezone.utc)
# Among vaccine rows reported at the same moment, the larger figures win.
VACCINE_VERSION_ORDER = ["reported_at", "new_vaccinations", "total_vaccinations"]


def cases(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, CASE_DAILY)


def vaccines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, VACCINE_DAILY)


def _desc_nulls_last(col: str):
    return F.col(col).desc_nulls_last()


# --- listings and per-row rates -------------------------------------------------


def series_selection(spark: SparkSession, base_dir: str) -> DataFrame:
    """The working columns of every case row, summary rows included, by location and date."""
    df = rel.project_columns(
        cases(spark, base_dir), ["location", "date", "total_cases", "new_cases", "total_deaths", "population"]
    )
    return rel.sort_rows(df, 1, 2)


SERIES_SELECTION_SQL = """
SELECT location, date, total_cases, new_cases, total_deaths, population FROM case_daily
"""


def leaf_case_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """All columns of location rows, summary rows dropped, by location and date."""
    return rel.leaf_rows(cases(spark, base_dir)).select(*CASE_COLUMNS).orderBy("location", "date")


LEAF_CASE_ROWS_SQL = """
SELECT location, continent, date, population, total_cases, new_cases, total_deaths, new_deaths, reported_at
FROM case_daily WHERE continent IS NOT NULL
"""


def states_death_rate(spark: SparkSession, base_dir: str, fragment: str = "states") -> DataFrame:
    """Death rate per row for every location whose name contains ``fragment`` in any case."""
    df = rel.filter_like(cases(spark, base_dir), "location", fragment)
    df = ser.outcome_rate(df.select("location", "date", "total_cases", "total_deaths"))
    return df.orderBy("location", "date")


STATES_DEATH_RATE_SQL = """
SELECT location, date, total_cases, total_deaths,
       CAST(total_deaths AS DOUBLE) * 100.0 / CAST(NULLIF(total_cases, 0) AS DOUBLE) AS death_percentage
FROM case_daily WHERE contains(lower(location), 'states')
"""


def location_death_rate(spark: SparkSession, base_dir: str, name: str = "World") -> DataFrame:
    """Death rate per row for one location, matched ignoring case and trailing spaces."""
    df = rel.filter_equals(cases(spark, base_dir), "location", name)
    df = ser.outcome_rate(df.select("location", "date", "total_cases", "total_deaths"))
    return df.orderBy("location", "date")


LOCATION_DEATH_RATE_SQL = """
SELECT location, date, total_cases, total_deaths,
       CAST(total_deaths AS DOUBLE) * 100.0 / CAST(NULLIF(total_cases, 0) AS DOUBLE) AS death_percentage
FROM case_daily WHERE lower(rtrim(location, ' ')) = 'world'
"""


def infection_rate_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cases as a percentage of population on every row, summary rows included."""
    df = cases(spark, base_dir).select("location", "date", "population", "total_cases")
    return ser.per_capita_rate(df).orderBy("location", "date")


INFECTION_RATE_BY_DAY_SQL = """
SELECT location, date, population, total_cases,
       CAST(total_cases AS DOUBLE) * 100.0 / CAST(NULLIF(population, 0) AS DOUBLE) AS infection_rate
FROM case_daily
"""


# --- peaks ------------------------------------------------------------------------


def peak_infection_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per (location, population): highest case count and highest infection rate, ranked."""
    return ser.peak_rate(cases(spark, base_dir)).orderBy(_desc_nulls_last("infection_rate"))


PEAK_INFECTION_RATE_SQL = """
SELECT location, population, MAX(total_cases) AS highest_infection_count,
       MAX(CAST(total_cases AS DOUBLE) * 100.0 / CAST(NULLIF(population, 0) AS DOUBLE)) AS infection_rate
FROM case_daily GROUP BY location, population
"""


def peak_deaths_by_location(spark: SparkSession, base_dir: str) -> DataFrame:
    """Peak cumulative deaths per location, summary rows excluded, largest first."""
    df = ser.peak_by_entity(rel.leaf_rows(cases(spark, base_dir)))
    return df.orderBy(_desc_nulls_last("total_death_count"))


PEAK_DEATHS_BY_LOCATION_SQL = """
SELECT location, MAX(total_deaths) AS total_death_count
FROM case_daily WHERE continent IS NOT NULL GROUP BY location
"""


def peak_deaths_by_continent(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per continent, the worst single location's peak deaths (a maximum, not a sum)."""
    df = ser.peak_by_parent(rel.leaf_rows(cases(spark, base_dir)))
    return df.orderBy(_desc_nulls_last("total_death_count"))


PEAK_DEATHS_BY_CONTINENT_SQL = """
SELECT continent, MAX(total_deaths) AS total_death_count
FROM case_daily WHERE continent IS NOT NULL GROUP BY continent
"""


def peak_deaths_from_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numeric peak of the text death counter per location; unreadable text is missing."""
    df = ser.peak_from_text(read_table(spark, base_dir, DEATH_COUNT_TEXT))
    return df.orderBy(_desc_nulls_last("total_death_count"))


# A plain integer: optional sign and digits after trimming white space, fitting 64 bits.
_PLAIN_INT64_SQL = """CASE WHEN regexp_full_match(regexp_replace(total_deaths, '^\\s+|\\s+$', '', 'g'), '[+-]?[0-9]+')
     THEN TRY_CAST(regexp_replace(total_deaths, '^\\s+|\\s+$', '', 'g') AS BIGINT) END"""

PEAK_DEATHS_FROM_TEXT_SQL = f"""
SELECT location, MAX({_PLAIN_INT64_SQL}) AS total_death_count
FROM death_count_text GROUP BY location
"""


def death_text_invalid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Death counter texts that are present but not plain integers, for quarantine or repair."""
    df = read_table(spark, base_dir, DEATH_COUNT_TEXT)
    return df.where(is_invalid_integer_text("total_deaths")).select("location", "continent", "date", "total_deaths")


DEATH_TEXT_INVALID_SQL = f"""
SELECT location, continent, date, total_deaths FROM death_count_text
WHERE total_deaths IS NOT NULL AND ({_PLAIN_INT64_SQL}) IS NULL
"""


# --- totals by date and overall -----------------------------------------------------


def cumulative_death_rate_by_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per date, summed counters over locations reporting that day, and their death rate."""
    return ser.cumulative_by_date(rel.leaf_rows(cases(spark, base_dir))).orderBy("date")


CUMULATIVE_DEATH_RATE_BY_DATE_SQL = """
SELECT date, CAST(SUM(total_cases) AS BIGINT) AS cumulative_cases, CAST(SUM(total_deaths) AS BIGINT) AS cumulative_deaths,
       CAST(SUM(total_deaths) AS DOUBLE) * 100.0 / CAST(NULLIF(SUM(total_cases), 0) AS DOUBLE) AS death_percentage
FROM case_daily WHERE continent IS NOT NULL GROUP BY date
"""


def daily_death_rate_by_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per date, summed new cases and deaths and the day's death rate."""
    return ser.daily_by_date(rel.leaf_rows(cases(spark, base_dir))).orderBy("date")


DAILY_DEATH_RATE_BY_DATE_SQL = """
SELECT date, CAST(SUM(new_cases) AS BIGINT) AS daily_cases, CAST(SUM(new_deaths) AS BIGINT) AS daily_deaths,
       CAST(SUM(new_deaths) AS DOUBLE) * 100.0 / CAST(NULLIF(SUM(new_cases), 0) AS DOUBLE) AS death_percentage_daily
FROM case_daily WHERE continent IS NOT NULL GROUP BY date
"""


def global_death_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row: all new cases and deaths and the overall death rate."""
    return ser.grand_totals(rel.leaf_rows(cases(spark, base_dir)))


GLOBAL_DEATH_RATE_SQL = """
SELECT CAST(SUM(new_cases) AS BIGINT) AS cumulative_new_cases, CAST(SUM(new_deaths) AS BIGINT) AS cumulative_new_deaths,
       CAST(SUM(new_deaths) AS DOUBLE) * 100.0 / CAST(NULLIF(SUM(new_cases), 0) AS DOUBLE) AS death_percentage
FROM case_daily WHERE continent IS NOT NULL
"""


def latest_row_per_location(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each location's newest row (latest date, then latest report) with its counters."""
    return ser.latest_per_entity(rel.leaf_rows(cases(spark, base_dir)))


_LATEST_ROWS_SQL = """
SELECT location, continent, date, total_cases, total_deaths FROM (
  SELECT *, row_number() OVER (PARTITION BY location ORDER BY date DESC, reported_at DESC) AS rn
  FROM case_daily WHERE continent IS NOT NULL) WHERE rn = 1
"""

LATEST_ROW_PER_LOCATION_SQL = f"""
SELECT location, date, total_cases, total_deaths FROM ({_LATEST_ROWS_SQL})
"""


def latest_death_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row: newest counters summed over locations, and their death rate."""
    return ser.latest_totals(rel.leaf_rows(cases(spark, base_dir)))


LATEST_DEATH_RATE_SQL = f"""
SELECT CAST(SUM(total_cases) AS BIGINT) AS total_cases, CAST(SUM(total_deaths) AS BIGINT) AS total_deaths,
       CAST(SUM(total_deaths) AS DOUBLE) * 100.0 / CAST(NULLIF(SUM(total_cases), 0) AS DOUBLE) AS death_percentage
FROM ({_LATEST_ROWS_SQL})
"""


def death_rate_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """The global death rate from newest counters beside the one from summed increments."""
    return ser.reconcile_totals(rel.leaf_rows(cases(spark, base_dir)))


DEATH_RATE_RECONCILIATION_SQL = f"""
SELECT 'By Location (Latest Records)' AS metric_type, * FROM ({LATEST_DEATH_RATE_SQL})
UNION ALL
SELECT 'By Day (Sum of Daily Cases)' AS metric_type, CAST(SUM(new_cases) AS BIGINT), CAST(SUM(new_deaths) AS BIGINT),
       CAST(SUM(new_deaths) AS DOUBLE) * 100.0 / CAST(NULLIF(SUM(new_cases), 0) AS DOUBLE)
FROM case_daily WHERE continent IS NOT NULL
"""


def death_rate_reconciliation_by_continent(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per continent: totals from newest counters against totals from summed increments.

    A location counts toward the continent of its newest row.
    """
    leaf = rel.leaf_rows(cases(spark, base_dir))
    latest = ser.latest_per_entity(leaf, cols=("continent", "total_cases", "total_deaths"))
    by_latest = ser.sums_with_rate(
        latest, ["continent"], "total_cases", "total_deaths", "latest_cases", "latest_deaths", "latest_percentage"
    )
    by_day = ser.sums_with_rate(
        leaf, ["continent"], "new_cases", "new_deaths", "summed_new_cases", "summed_new_deaths", "summed_percentage"
    )
    return by_latest.join(by_day, "continent", "full_outer").select(
        "continent",
        "latest_cases",
        "latest_deaths",
        "latest_percentage",
        "summed_new_cases",
        "summed_new_deaths",
        "summed_percentage",
    )


DEATH_RATE_RECONCILIATION_BY_CONTINENT_SQL = f"""
WITH l AS (
  SELECT continent, CAST(SUM(total_cases) AS BIGINT) AS latest_cases, CAST(SUM(total_deaths) AS BIGINT) AS latest_deaths
  FROM ({_LATEST_ROWS_SQL}) GROUP BY continent),
d AS (
  SELECT continent, CAST(SUM(new_cases) AS BIGINT) AS summed_new_cases, CAST(SUM(new_deaths) AS BIGINT) AS summed_new_deaths
  FROM case_daily WHERE continent IS NOT NULL GROUP BY continent)
SELECT COALESCE(l.continent, d.continent) AS continent, latest_cases, latest_deaths,
       CAST(latest_deaths AS DOUBLE) * 100.0 / CAST(NULLIF(latest_cases, 0) AS DOUBLE) AS latest_percentage,
       summed_new_cases, summed_new_deaths,
       CAST(summed_new_deaths AS DOUBLE) * 100.0 / CAST(NULLIF(summed_new_cases, 0) AS DOUBLE) AS summed_percentage
FROM l FULL OUTER JOIN d ON l.continent = d.continent
"""


# --- current and past versions of the series -----------------------------------------


def current_cases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Newest reported version of each (location, date) of the case series."""
    return ser.current_versions(cases(spark, base_dir))


def current_vaccines(spark: SparkSession, base_dir: str) -> DataFrame:
    """One vaccination row per (location, date): newest report, then larger figures."""
    return ser.current_versions(vaccines(spark, base_dir), order=VACCINE_VERSION_ORDER)


CURRENT_CASES_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY location, date ORDER BY reported_at DESC) AS rn FROM case_daily)
WHERE rn = 1
"""

CURRENT_VACCINES_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY location, date ORDER BY reported_at DESC,
      new_vaccinations DESC NULLS LAST, total_vaccinations DESC NULLS LAST) AS rn FROM vaccine_daily)
WHERE rn = 1
"""


def case_series_as_of(spark: SparkSession, base_dir: str, cutoff: datetime = DEFAULT_CUTOFF) -> DataFrame:
    """The case series as known at ``cutoff``: newest version reported by then, per key."""
    return ser.current_versions(ser.reported_by(cases(spark, base_dir), cutoff)).select(*CASE_VERSION_COLUMNS)


CASE_SERIES_AS_OF_SQL = """
SELECT location, date, continent, population, total_cases, new_cases, total_deaths, new_deaths, reported_at FROM (
  SELECT *, row_number() OVER (PARTITION BY location, date ORDER BY reported_at DESC) AS rn
  FROM case_daily WHERE reported_at <= TIMESTAMPTZ '2021-06-30 00:00:00+00')
WHERE rn = 1
"""


def summary_row_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Published continent summary rows beside the sums of their locations, per day."""
    current = current_cases(spark, base_dir)
    leaf = rel.leaf_rows(current)
    leaf_sums = leaf.groupBy(F.col("continent").alias("location"), "date").agg(
        F.sum("total_cases").cast("long").alias("leaf_cases"), F.sum("total_deaths").cast("long").alias("leaf_deaths")
    )
    continents = leaf.select(F.col("continent").alias("location")).distinct()
    summaries = current.where(F.col("continent").isNull()).join(continents, "location", "left_semi")
    return summaries.join(leaf_sums, ["location", "date"], "left").select(
        "location",
        "date",
        F.col("total_cases").alias("published_cases"),
        "leaf_cases",
        F.col("total_deaths").alias("published_deaths"),
        "leaf_deaths",
    )


SUMMARY_ROW_CHECK_SQL = f"""
WITH cur AS ({CURRENT_CASES_SQL}),
leaf AS (SELECT continent AS location, date, CAST(SUM(total_cases) AS BIGINT) AS leaf_cases,
                CAST(SUM(total_deaths) AS BIGINT) AS leaf_deaths
         FROM cur WHERE continent IS NOT NULL GROUP BY continent, date)
SELECT s.location, s.date, s.total_cases AS published_cases, leaf.leaf_cases,
       s.total_deaths AS published_deaths, leaf.leaf_deaths
FROM cur s LEFT JOIN leaf ON s.location = leaf.location AND s.date = leaf.date
WHERE s.continent IS NULL AND s.location IN (SELECT continent FROM cur WHERE continent IS NOT NULL)
"""


def counter_drift_by_location(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per location: newest case counter against the sum of daily increments."""
    leaf = rel.leaf_rows(current_cases(spark, base_dir))
    latest = ser.latest_per_entity(leaf, tiebreak=(), cols=("total_cases",))
    summed = leaf.groupBy("location").agg(F.sum("new_cases").cast("long").alias("summed_new_cases"))
    return latest.join(summed, "location").select(
        "location",
        F.col("date").alias("latest_date"),
        F.col("total_cases").alias("latest_total_cases"),
        "summed_new_cases",
        (F.col("total_cases") - F.col("summed_new_cases")).alias("drift"),
    )


COUNTER_DRIFT_BY_LOCATION_SQL = f"""
WITH leaf AS (SELECT * FROM ({CURRENT_CASES_SQL}) WHERE continent IS NOT NULL),
latest AS (SELECT location, date, total_cases FROM (
  SELECT *, row_number() OVER (PARTITION BY location ORDER BY date DESC) AS rn FROM leaf) WHERE rn = 1),
summed AS (SELECT location, CAST(SUM(new_cases) AS BIGINT) AS summed_new_cases FROM leaf GROUP BY location)
SELECT latest.location, date AS latest_date, total_cases AS latest_total_cases, summed_new_cases,
       total_cases - summed_new_cases AS drift
FROM latest JOIN summed ON latest.location = summed.location
"""


def location_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One profile row per location: peaks, newest counters and newest death rate."""
    leaf = rel.leaf_rows(current_cases(spark, base_dir))
    newest = F.max(F.struct("date", "continent", "population", "total_cases", "total_deaths"))
    profile = leaf.groupBy("location").agg(
        newest.alias("_latest"),
        F.max("total_cases").alias("peak_total_cases"),
        F.max("total_deaths").alias("peak_total_deaths"),
        F.max(percent("total_cases", "population")).alias("peak_infection_rate"),
    )
    return profile.select(
        "location",
        F.col("_latest.continent").alias("continent"),
        F.col("_latest.population").alias("population"),
        "peak_total_cases",
        "peak_total_deaths",
        "peak_infection_rate",
        F.col("_latest.date").alias("latest_date"),
        F.col("_latest.total_cases").alias("latest_total_cases"),
        F.col("_latest.total_deaths").alias("latest_total_deaths"),
        percent("_latest.total_deaths", "_latest.total_cases").alias("latest_death_percentage"),
    )


LOCATION_SUMMARY_SQL = f"""
WITH leaf AS (SELECT * FROM ({CURRENT_CASES_SQL}) WHERE continent IS NOT NULL),
latest AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY location ORDER BY date DESC) AS rn FROM leaf) WHERE rn = 1),
peaks AS (SELECT location, MAX(total_cases) AS peak_total_cases, MAX(total_deaths) AS peak_total_deaths,
                 MAX(CAST(total_cases AS DOUBLE) * 100.0 / CAST(NULLIF(population, 0) AS DOUBLE)) AS peak_infection_rate
          FROM leaf GROUP BY location)
SELECT p.location, l.continent, l.population, p.peak_total_cases, p.peak_total_deaths, p.peak_infection_rate,
       l.date AS latest_date, l.total_cases AS latest_total_cases, l.total_deaths AS latest_total_deaths,
       CAST(l.total_deaths AS DOUBLE) * 100.0 / CAST(NULLIF(l.total_cases, 0) AS DOUBLE) AS latest_death_percentage
FROM peaks p JOIN latest l ON p.location = l.location
"""


# --- the two series together ------------------------------------------------------------


def case_dose_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every case row paired with every vaccination row of the same location and day."""
    c = cases(spark, base_dir).withColumnRenamed("reported_at", "case_reported_at")
    v = vaccines(spark, base_dir).withColumnRenamed("reported_at", "vaccine_reported_at")
    return rel.join_series(c, v)


CASE_DOSE_JOIN_SQL = """
SELECT c.location, c.date, c.continent, c.population, c.total_cases, c.new_cases, c.total_deaths, c.new_deaths,
       c.reported_at AS case_reported_at, v.new_vaccinations, v.total_vaccinations, v.reported_at AS vaccine_reported_at
FROM case_daily c JOIN vaccine_daily v ON c.location = v.location AND c.date = v.date
"""


def vaccine_rows_unmatched(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vaccination rows with no case row of the same location and day (lost by the match)."""
    # distinct keys: repeated case rows are collapsed map-side before the shuffle
    keys = cases(spark, base_dir).select("location", "date").distinct()
    return vaccines(spark, base_dir).join(keys, ["location", "date"], "left_anti")


VACCINE_ROWS_UNMATCHED_SQL = """
SELECT * FROM vaccine_daily v
WHERE NOT EXISTS (SELECT 1 FROM case_daily c WHERE c.location = v.location AND c.date = v.date)
"""


def _leaf_doses(spark: SparkSession, base_dir: str) -> DataFrame:
    keys = ["location", "date"]
    return rel.attach_measures(
        rel.leaf_rows(cases(spark, base_dir)),
        vaccines(spark, base_dir),
        keys,
        ["continent", "location", "date", "population"],
        ["new_vaccinations"],
    )


def leaf_population_doses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Population and the day's new vaccinations for each matched location row."""
    return rel.sort_spread(_leaf_doses(spark, base_dir), "location", "date")


_LEAF_DOSES_SQL = """
SELECT c.continent, c.location, c.date, c.population, v.new_vaccinations
FROM case_daily c JOIN vaccine_daily v ON c.location = v.location AND c.date = v.date
WHERE c.continent IS NOT NULL
"""
LEAF_POPULATION_DOSES_SQL = _LEAF_DOSES_SQL


def running_vaccinations_unordered(spark: SparkSession, base_dir: str) -> DataFrame:
    """Matched location rows with each location's running total of new vaccinations."""
    return ser.running_total_of_matches(rel.leaf_rows(cases(spark, base_dir)), vaccines(spark, base_dir))


def running_vaccinations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Matched location rows with the running vaccination total, by location and date."""
    return rel.sort_spread(running_vaccinations_unordered(spark, base_dir), "location", "date")


RUNNING_VACCINATIONS_SQL = f"""
SELECT *, CAST(SUM(new_vaccinations) OVER (PARTITION BY location ORDER BY date
    RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS rolling_people_vaccinated
FROM ({_LEAF_DOSES_SQL})
"""


def running_vaccination_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running vaccinations and that total as a percentage of population, per matched day."""
    df = running_vaccinations_unordered(spark, base_dir)
    rated = df.withColumn("rolling_people_vaccinated_rate", percent("rolling_people_vaccinated", "population"))
    return rel.sort_spread(rated, "location", "date")


RUNNING_VACCINATION_COVERAGE_SQL = f"""
SELECT *, CAST(rolling_people_vaccinated AS DOUBLE) * 100.0 / CAST(NULLIF(population, 0) AS DOUBLE)
    AS rolling_people_vaccinated_rate
FROM ({RUNNING_VACCINATIONS_SQL})
"""


def daily_vaccination_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each coverage row with that day's own vaccinations as a percentage of population."""
    return rel.sort_spread(ser.daily_share(running_vaccinations_unordered(spark, base_dir)), "location", "date")


DAILY_VACCINATION_SHARE_SQL = f"""
SELECT *, CAST(new_vaccinations AS DOUBLE) / CAST(NULLIF(population, 0) AS DOUBLE) * 100.0 AS daily_share
FROM ({RUNNING_VACCINATIONS_SQL})
"""


def final_vaccination_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per location: highest running vaccination total reached and its share of population."""
    return ser.final_coverage(running_vaccinations_unordered(spark, base_dir)).orderBy("continent", "location")


FINAL_VACCINATION_COVERAGE_SQL = f"""
SELECT continent, location, population, MAX(rolling_people_vaccinated) AS total_vac,
       CAST(MAX(rolling_people_vaccinated) AS DOUBLE) * 100.0 / CAST(NULLIF(population, 0) AS DOUBLE) AS vac_rate
FROM ({RUNNING_VACCINATIONS_SQL}) GROUP BY continent, location, population
"""


def _coverage_of(case_rows: DataFrame, vaccine_rows: DataFrame) -> DataFrame:
    """Running coverage of current versions; a plain join, as both sides have one row per location and date."""
    matched = (
        rel.leaf_rows(case_rows)
        .select("location", "date", "continent", "population")
        .join(vaccine_rows.select("location", "date", "new_vaccinations"), ["location", "date"])
    )
    return ser.running_coverage(matched, one_row_per_date=True)


def current_running_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running coverage on the current versions of both series (revisions count once)."""
    return _coverage_of(current_cases(spark, base_dir), current_vaccines(spark, base_dir))


_COVERAGE_OF_SQL = """
SELECT c.location, c.date, c.continent, c.population, v.new_vaccinations,
       CAST(SUM(v.new_vaccinations) OVER (PARTITION BY c.location ORDER BY c.date) AS BIGINT) AS rolling_people_vaccinated
FROM ({cases}) c JOIN ({vaccines}) v ON c.location = v.location AND c.date = v.date
WHERE c.continent IS NOT NULL
"""


def _coverage_sql(cases_sql: str, vaccines_sql: str) -> str:
    inner = _COVERAGE_OF_SQL.format(cases=cases_sql, vaccines=vaccines_sql)
    return f"""
SELECT *, CAST(rolling_people_vaccinated AS DOUBLE) * 100.0 / CAST(NULLIF(population, 0) AS DOUBLE)
    AS rolling_people_vaccinated_rate
FROM ({inner})
"""


CURRENT_RUNNING_COVERAGE_SQL = _coverage_sql(CURRENT_CASES_SQL, CURRENT_VACCINES_SQL)


def running_coverage_as_of(spark: SparkSession, base_dir: str, cutoff: datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Running coverage as it could have been computed at ``cutoff`` from rows reported by then."""
    c = ser.current_versions(ser.reported_by(cases(spark, base_dir), cutoff))
    v = ser.current_versions(ser.reported_by(vaccines(spark, base_dir), cutoff), order=VACCINE_VERSION_ORDER)
    return _coverage_of(c, v)


_CUTOFF_SQL = "TIMESTAMPTZ '2021-06-30 00:00:00+00'"
RUNNING_COVERAGE_AS_OF_SQL = _coverage_sql(
    CURRENT_CASES_SQL.replace("FROM case_daily)", f"FROM case_daily WHERE reported_at <= {_CUTOFF_SQL})"),
    CURRENT_VACCINES_SQL.replace("FROM vaccine_daily)", f"FROM vaccine_daily WHERE reported_at <= {_CUTOFF_SQL})"),
)


def vaccine_counter_drift_by_location(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per location: newest cumulative vaccination counter against the sum of daily doses.

    Runs on the current vaccination series (one row per location and day). A
    large drift flags a series whose increments and counter disagree, for
    example after corrections or missing days.
    """
    current = current_vaccines(spark, base_dir)
    latest = ser.latest_per_entity(current, tiebreak=(), cols=("total_vaccinations",))
    summed = current.groupBy("location").agg(F.sum("new_vaccinations").cast("long").alias("summed_new_vaccinations"))
    return latest.join(summed, "location").select(
        "location",
        F.col("date").alias("latest_date"),
        F.col("total_vaccinations").alias("latest_total_vaccinations"),
        "summed_new_vaccinations",
        (F.col("total_vaccinations") - F.col("summed_new_vaccinations")).alias("drift"),
    )


VACCINE_COUNTER_DRIFT_BY_LOCATION_SQL = f"""
WITH cur AS ({CURRENT_VACCINES_SQL}),
latest AS (SELECT location, date, total_vaccinations FROM (
  SELECT *, row_number() OVER (PARTITION BY location ORDER BY date DESC) AS rn FROM cur) WHERE rn = 1),
summed AS (SELECT location, CAST(SUM(new_vaccinations) AS BIGINT) AS summed_new_vaccinations FROM cur GROUP BY location)
SELECT latest.location, date AS latest_date, total_vaccinations AS latest_total_vaccinations, summed_new_vaccinations,
       total_vaccinations - summed_new_vaccinations AS drift
FROM latest JOIN summed ON latest.location = summed.location
"""


def continent_running_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per continent and day: running vaccination coverage built from its locations, beside the published summary row.

    Runs on the current versions of both series. The leaf side sums, per
    (continent, date), the last known population of the continent's locations
    that the case series has shown so far and the day's new vaccinations (a
    location without a vaccination row that day adds none, but its people still
    count). Its running total over dates equals the sum of every location's own
    running total. The published side is the summary
    row named after the continent with its own running total. Both sides are
    reduced to one row per continent and day by partially aggregated group-bys
    before any window runs, so the windows sort only (continents x days) rows no
    matter how many locations or rows a continent holds. A full outer join keeps
    days present on one side only.
    """
    current = current_cases(spark, base_dir)
    doses = current_vaccines(spark, base_dir).select("location", "date", "new_vaccinations")
    leaf = rel.leaf_rows(current).select("continent", "location", "date", "population")
    by_date = Window.partitionBy("location").orderBy("date")
    known = F.last("population", ignorenulls=True).over(by_date)
    leaf_days = (
        leaf.withColumn("known", known)
        .withColumn("joined", F.col("known") - F.coalesce(F.lag("known").over(by_date), F.lit(0)))
        .join(doses, ["location", "date"], "left")
        .groupBy("continent", "date")
        .agg(
            F.sum("joined").cast("long").alias("joined"),
            F.sum("new_vaccinations").cast("long").alias("leaf_new_vaccinations"),
        )
    )
    for change, total in (("joined", "leaf_population"), ("leaf_new_vaccinations", "leaf_running_vaccinations")):
        leaf_days = ser.running_total(leaf_days, "continent", "date", change, total, one_row_per_date=True)
    continents = leaf.select(F.col("continent").alias("location")).distinct()
    published = (
        current.where(F.col("continent").isNull())
        .join(continents, "location", "left_semi")
        .select("location", "date", "population")
        .join(doses, ["location", "date"], "left")
    )
    published = ser.running_total(
        published, "location", "date", "new_vaccinations", "published_running_vaccinations", one_row_per_date=True
    ).select(
        F.col("location").alias("continent"),
        "date",
        F.col("population").alias("published_population"),
        F.col("new_vaccinations").alias("published_new_vaccinations"),
        "published_running_vaccinations",
    )
    both = leaf_days.join(published, ["continent", "date"], "full_outer")
    return both.select(
        "continent",
        "date",
        "leaf_population",
        "leaf_new_vaccinations",
        "leaf_running_vaccinations",
        percent("leaf_running_vaccinations", "leaf_population").alias("leaf_coverage_rate"),
        "published_population",
        "published_new_vaccinations",
        "published_running_vaccinations",
        percent("published_running_vaccinations", "published_population").alias("published_coverage_rate"),
    )


CONTINENT_RUNNING_COVERAGE_SQL = f"""
WITH cur AS ({CURRENT_CASES_SQL}),
doses AS (SELECT location, date, new_vaccinations FROM ({CURRENT_VACCINES_SQL})),
leaf AS (
  SELECT c.continent, c.date, CAST(SUM(d.new_vaccinations) AS BIGINT) AS leaf_new_vaccinations
  FROM cur c LEFT JOIN doses d ON c.location = d.location AND c.date = d.date
  WHERE c.continent IS NOT NULL GROUP BY c.continent, c.date),
newest AS (
  SELECT l.continent, l.date, c.population, row_number() OVER (
      PARTITION BY l.continent, l.date, c.location ORDER BY c.date DESC) AS rn
  FROM leaf l JOIN cur c ON c.continent = l.continent AND c.date <= l.date AND c.population IS NOT NULL),
people AS (SELECT continent, date, CAST(SUM(population) AS BIGINT) AS leaf_population FROM newest WHERE rn = 1 GROUP BY ALL),
leaf_run AS (
  SELECT l.*, p.leaf_population, CAST(SUM(leaf_new_vaccinations) OVER (PARTITION BY l.continent ORDER BY l.date) AS BIGINT)
      AS leaf_running_vaccinations
  FROM leaf l LEFT JOIN people p ON l.continent = p.continent AND l.date = p.date),
pub AS (
  SELECT c.location AS continent, c.date, c.population AS published_population,
         d.new_vaccinations AS published_new_vaccinations,
         CAST(SUM(d.new_vaccinations) OVER (PARTITION BY c.location ORDER BY c.date) AS BIGINT)
             AS published_running_vaccinations
  FROM cur c LEFT JOIN doses d ON c.location = d.location AND c.date = d.date
  WHERE c.continent IS NULL AND c.location IN (SELECT continent FROM cur WHERE continent IS NOT NULL))
SELECT COALESCE(l.continent, p.continent) AS continent, COALESCE(l.date, p.date) AS date,
       l.leaf_population, l.leaf_new_vaccinations, l.leaf_running_vaccinations,
       CAST(l.leaf_running_vaccinations AS DOUBLE) * 100.0 / CAST(NULLIF(l.leaf_population, 0) AS DOUBLE)
           AS leaf_coverage_rate,
       p.published_population, p.published_new_vaccinations, p.published_running_vaccinations,
       CAST(p.published_running_vaccinations AS DOUBLE) * 100.0 / CAST(NULLIF(p.published_population, 0) AS DOUBLE)
           AS published_coverage_rate
FROM leaf_run l FULL OUTER JOIN pub p ON l.continent = p.continent AND l.date = p.date
"""
