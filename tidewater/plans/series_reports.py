"""Reports and checks on the current versions of the case and vaccination series.

Both series have one row per location and day here, so windows over a location hold at
most one row per day. A ``*_SQL`` constant after a job states its result in SQL over
views named after the raw tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tidewater.functions.rates import percent
from tidewater.functions.text import matches_pattern
from tidewater.operators import relational as rel
from tidewater.operators.calendar import fill_missing_days, sum_of_last_days
from tidewater.plans import series as sp
from tidewater.sources.sinks import publish_rows

_CASES_SQL = sp.CURRENT_CASES_SQL
_VACCINES_SQL = sp.CURRENT_VACCINES_SQL
_LEAF_SQL = f"SELECT * FROM ({_CASES_SQL}) WHERE continent IS NOT NULL"


def _by_day() -> WindowSpec:
    return Window.partitionBy("location").orderBy("date")


def location_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current rows of locations with that day's doses; ``has_doses`` marks days that the vaccination series has too."""
    doses = sp.current_vaccines(spark, base_dir).select("location", "date", "new_vaccinations", F.lit(True).alias("has_doses"))
    return rel.leaf_rows(sp.current_cases(spark, base_dir)).join(doses, ["location", "date"], "left")


# --- chart series -------------------------------------------------------------------------

CHART_SERIES = "location_chart_series"


def chart_series(days: DataFrame) -> DataFrame:
    """Seven-day cases and deaths beside vaccination coverage, for every calendar day of each location.

    ``days`` are rows of ``location_days``. A day without a row takes population and coverage
    from the latest day before it and adds no cases or deaths.
    """
    running = F.sum("new_vaccinations").over(_by_day()).cast("long")
    at_dose_days = F.when(F.col("has_doses"), F.struct("running", percent("running", "population").alias("rate")))
    known = days.withColumn("running", running).withColumn("coverage", F.last(at_dose_days, ignorenulls=True).over(_by_day()))
    filled = fill_missing_days(
        known.select("location", "date", "continent", "population", "new_cases", "new_deaths", "coverage"),
        daily=["new_cases", "new_deaths"],
    )
    return filled.select(
        "location",
        "date",
        "continent",
        "population",
        sum_of_last_days("new_cases", 7).cast("long").alias("cases_7_days"),
        sum_of_last_days("new_deaths", 7).cast("long").alias("deaths_7_days"),
        "coverage",
    ).select(
        "location",
        "date",
        "continent",
        "population",
        "cases_7_days",
        "deaths_7_days",
        percent("cases_7_days", "population").alias("infection_rate_7_days"),
        F.col("coverage.running").alias("rolling_people_vaccinated"),
        F.col("coverage.rate").alias("rolling_people_vaccinated_rate"),
    )


def location_chart_series(
    spark: SparkSession, base_dir: str, name: str = CHART_SERIES, root: str | None = None
) -> DataFrame:
    """Publish the chart series under ``name`` for later sessions and charting tools, replacing all its rows."""
    return publish_rows(chart_series(location_days(spark, base_dir)), name, root)


LOCATION_CHART_SERIES_SQL = f"""
WITH leaf AS ({_LEAF_SQL}),
coverage AS ({sp.CURRENT_RUNNING_COVERAGE_SQL}),
days AS (
  SELECT location, CAST(unnest(generate_series(MIN(date)::TIMESTAMP, MAX(date)::TIMESTAMP, INTERVAL 1 DAY)) AS DATE) AS date
  FROM leaf GROUP BY location),
weeks AS (
  SELECT d.location, d.date,
         CAST(SUM(l.new_cases) OVER week AS BIGINT) AS cases_7_days, CAST(SUM(l.new_deaths) OVER week AS BIGINT) AS deaths_7_days
  FROM days d LEFT JOIN leaf l ON d.location = l.location AND d.date = l.date
  WINDOW week AS (PARTITION BY d.location ORDER BY d.date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW))
SELECT w.location, w.date, l.continent, l.population, w.cases_7_days, w.deaths_7_days,
       CAST(w.cases_7_days AS DOUBLE) * 100.0 / CAST(NULLIF(l.population, 0) AS DOUBLE) AS infection_rate_7_days,
       c.rolling_people_vaccinated, c.rolling_people_vaccinated_rate
FROM weeks w
ASOF JOIN leaf l ON w.location = l.location AND w.date >= l.date
ASOF LEFT JOIN coverage c ON w.location = c.location AND w.date >= c.date
"""


# --- coverage beside deaths ------------------------------------------------------------------


def death_rate_by_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deaths as a percentage of cases per ten-point band of vaccination coverage, over all locations and days.

    Days before a location's first vaccinations count as no coverage. The band is found in
    whole numbers, so a coverage of exactly 30 never falls into the band below.
    """
    doses = F.coalesce(F.sum("new_vaccinations").over(_by_day()), F.lit(0)).cast("decimal(38,0)")
    tens = F.call_function("div", doses * 10, F.nullif(F.col("population"), F.lit(0)))
    band = F.when(tens.isNotNull(), F.greatest(F.least(tens, F.lit(10)), F.lit(0)) * 10).cast("int")
    sums = (
        location_days(spark, base_dir)
        .withColumn("coverage_band", band)
        .groupBy("coverage_band")
        .agg(
            F.count("*").alias("location_days"),
            F.sum("new_cases").cast("long").alias("new_cases"),
            F.sum("new_deaths").cast("long").alias("new_deaths"),
        )
    )
    return sums.withColumn("death_percentage", percent("new_deaths", "new_cases"))


DEATH_RATE_BY_COVERAGE_SQL = f"""
WITH leaf AS ({_LEAF_SQL}),
coverage AS ({sp.CURRENT_RUNNING_COVERAGE_SQL}),
shares AS (
  SELECT l.*, CAST(COALESCE(c.rolling_people_vaccinated, 0) AS HUGEINT) * 10 // NULLIF(l.population, 0) AS tens
  FROM leaf l ASOF LEFT JOIN coverage c ON l.location = c.location AND l.date >= c.date)
SELECT CAST(CASE WHEN tens IS NOT NULL THEN GREATEST(LEAST(tens, 10), 0) * 10 END AS INTEGER) AS coverage_band,
       COUNT(*) AS location_days, CAST(SUM(new_cases) AS BIGINT) AS new_cases, CAST(SUM(new_deaths) AS BIGINT) AS new_deaths,
       CAST(SUM(new_deaths) AS DOUBLE) * 100.0 / CAST(NULLIF(SUM(new_cases), 0) AS DOUBLE) AS death_percentage
FROM shares GROUP BY 1
"""


def continent_month_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """New cases, deaths and vaccinations per continent and month, with subtotals.

    A NULL month stands for all months and a NULL continent for all continents. Rows are
    summed per continent and month first; the subtotals add up those sums.
    """
    measures = ("new_cases", "new_deaths", "new_vaccinations")
    parts = (
        location_days(spark, base_dir)
        .groupBy("continent", F.trunc("date", "month").alias("month"))
        .agg(*[F.sum(m).alias(m) for m in measures])
    )
    report = parts.cube("continent", "month").agg(*[F.sum(m).cast("long").alias(m) for m in measures])
    return report.withColumn("death_percentage", percent("new_deaths", "new_cases"))


CONTINENT_MONTH_REPORT_SQL = f"""
SELECT continent, CAST(date_trunc('month', l.date) AS DATE) AS month, CAST(SUM(new_cases) AS BIGINT) AS new_cases,
       CAST(SUM(new_deaths) AS BIGINT) AS new_deaths, CAST(SUM(new_vaccinations) AS BIGINT) AS new_vaccinations,
       CAST(SUM(new_deaths) AS DOUBLE) * 100.0 / CAST(NULLIF(SUM(new_cases), 0) AS DOUBLE) AS death_percentage
FROM ({_LEAF_SQL}) l LEFT JOIN ({_VACCINES_SQL}) v ON l.location = v.location AND l.date = v.date
GROUP BY CUBE (continent, month)
"""


# Levels of vaccination coverage, in percent, whose dates are reported.
COVERAGE_LEVELS = (25, 50, 75, 100)


def coverage_milestones(spark: SparkSession, base_dir: str, levels: Sequence[int] = COVERAGE_LEVELS) -> DataFrame:
    """When each location first reached given levels of coverage, and days since its first vaccinations.

    All levels are found in one aggregation; a level never reached has NULL dates. Later
    corrections that lower the coverage do not undo a level.
    """
    coverage = sp.current_running_coverage(spark, base_dir)
    first = coverage.groupBy("location").agg(
        F.min(F.when(F.col("rolling_people_vaccinated") > 0, F.col("date"))).alias("first_dose_on"),
        F.array(
            *[
                F.struct(
                    F.lit(level).cast("int").alias("coverage_level"),
                    F.min(F.when(F.col("rolling_people_vaccinated_rate") >= level, F.col("date"))).alias("reached_on"),
                )
                for level in sorted(set(levels))
            ]
        ).alias("levels"),
    )
    return first.select("location", "first_dose_on", F.inline("levels")).select(
        "location", "coverage_level", "first_dose_on", "reached_on", F.datediff("reached_on", "first_dose_on").alias("days_taken")
    )


COVERAGE_MILESTONES_SQL = f"""
WITH coverage AS ({sp.CURRENT_RUNNING_COVERAGE_SQL}),
dates AS (
  SELECT location, CAST(level AS INTEGER) AS coverage_level, MIN(date) FILTER (rolling_people_vaccinated > 0) AS first_dose_on,
         MIN(date) FILTER (rolling_people_vaccinated_rate >= level) AS reached_on
  FROM coverage, (SELECT unnest({list(COVERAGE_LEVELS)}) AS level) GROUP BY location, level)
SELECT *, CAST(reached_on - first_dose_on AS INTEGER) AS days_taken FROM dates
"""


# --- checks before analysis --------------------------------------------------------------------


def _series_problems(rows: DataFrame, missing: str, counters: Sequence[str], increments: Sequence[str], *more) -> DataFrame:
    """Problems of one series: missing days, negative increments, falling counters and ``more`` (condition, name)."""
    before = _by_day().rowsBetween(Window.unboundedPreceding, -1)
    known = lambda c: F.last(c, ignorenulls=True).over(before)
    checks = [
        (F.greatest(*[F.coalesce(F.col(c) < 0, F.lit(False)) for c in increments], F.lit(False)), "negative increment"),
        (F.greatest(*[F.coalesce(F.col(c) < known(c), F.lit(False)) for c in counters], F.lit(False)), "falling counter"),
        *more,
    ]
    problems = F.array_compact(F.array(*[F.when(c, F.lit(n)) for c, n in checks]))
    found = rows.select("location", "date", problems.alias("problems")).select("location", "date", F.explode("problems").alias("problem"))
    gaps = fill_missing_days(rows.select("location", "date")).where("filled")
    return found.unionAll(gaps.select("location", "date", F.lit(missing)))


def series_problem_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days of either series to look at before analysis, one row per location, date and kind of problem.

    A missing day lies between a location's first and last row without a row of its own; a
    falling counter is below its latest earlier value. Versions replaced later are not checked.
    """
    unknown = F.coalesce(F.col("population") == 0, F.lit(True))
    cases = _series_problems(
        sp.current_cases(spark, base_dir), "missing case day", ["total_cases", "total_deaths"], ["new_cases", "new_deaths"],
        (unknown, "unknown population"),
    )
    doses = _series_problems(
        sp.current_vaccines(spark, base_dir), "missing vaccination day", ["total_vaccinations"], ["new_vaccinations"]
    )
    return cases.unionAll(doses).distinct()


def _problems_sql(source: str, missing: str, counters: Sequence[str], increments: Sequence[str]) -> str:
    negative = " OR ".join(f"{c} < 0" for c in increments)
    falling = " UNION ALL ".join(
        f"""SELECT location, date FROM (SELECT *, LAG({c}) OVER (PARTITION BY location ORDER BY date) AS known
            FROM ({source}) WHERE {c} IS NOT NULL) WHERE {c} < known"""
        for c in counters
    )
    return f"""
SELECT location, date, 'negative increment' AS problem FROM ({source}) WHERE {negative}
UNION SELECT location, date, 'falling counter' FROM ({falling})
UNION SELECT location, date, '{missing}' FROM (
  SELECT location, CAST(unnest(generate_series(MIN(date)::TIMESTAMP, MAX(date)::TIMESTAMP, INTERVAL 1 DAY)) AS DATE) AS date
  FROM ({source}) GROUP BY location
  EXCEPT SELECT location, date FROM ({source}))
"""


SERIES_PROBLEM_DAYS_SQL = f"""
{_problems_sql(_CASES_SQL, "missing case day", ["total_cases", "total_deaths"], ["new_cases", "new_deaths"])}
UNION {_problems_sql(_VACCINES_SQL, "missing vaccination day", ["total_vaccinations"], ["new_vaccinations"])}
UNION SELECT location, date, 'unknown population' FROM ({_CASES_SQL}) WHERE COALESCE(population, 0) = 0
"""


# --- groups of locations -------------------------------------------------------------------------

# Groups of locations compared by default: by a word, by an ending, and by first letter.
NAME_PATTERNS = ("%states%", "%islands", "[a-m]%")


def location_group_rates(spark: SparkSession, base_dir: str, patterns: Sequence[str] = NAME_PATTERNS) -> DataFrame:
    """New cases, new deaths and their percentage per group of locations and day.

    A group is given by a pattern for the whole name (see ``matches_pattern``); a location
    counts in every group that it matches. Each row is read once and copied only to its groups.
    """
    groups = F.array_compact(
        F.array(*[F.when(matches_pattern("location", p), F.lit(p)) for p in dict.fromkeys(patterns)])
    )
    sums = (
        rel.leaf_rows(sp.current_cases(spark, base_dir))
        .select(F.explode(groups).alias("name_pattern"), "date", "new_cases", "new_deaths")
        .groupBy("name_pattern", "date")
        .agg(
            F.count("*").alias("number_of_locations"),
            F.sum("new_cases").cast("long").alias("daily_cases"),
            F.sum("new_deaths").cast("long").alias("daily_deaths"),
        )
    )
    return sums.withColumn("death_percentage_daily", percent("daily_deaths", "daily_cases"))


LOCATION_GROUP_RATES_SQL = f"""
SELECT name_pattern, date, COUNT(*) AS number_of_locations, CAST(SUM(new_cases) AS BIGINT) AS daily_cases,
       CAST(SUM(new_deaths) AS BIGINT) AS daily_deaths,
       CAST(SUM(new_deaths) AS DOUBLE) * 100.0 / CAST(NULLIF(SUM(new_cases), 0) AS DOUBLE) AS death_percentage_daily
FROM ({_LEAF_SQL}) JOIN (VALUES ('%states%', '.*states.*'), ('%islands', '.*islands'), ('[a-m]%', '[a-m].*')) p(name_pattern, regex)
  ON regexp_full_match(lower(location), regex, 's')
GROUP BY name_pattern, date
"""
