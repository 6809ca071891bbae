"""Comparisons of epidemics on the current versions of the case and vaccination series.

A ``*_SQL`` constant after a job states its result in SQL over views named after the raw
tables.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.rates import percent
from tidewater.operators import relational as rel
from tidewater.operators.calendar import fill_missing_days, sum_of_last_days
from tidewater.plans import series as sp
from tidewater.plans.series_reports import LOCATION_CHART_SERIES_SQL
from tidewater.sources.sinks import fresh_dir, write_new_table

_LEAF_SQL = f"SELECT * FROM ({sp.CURRENT_CASES_SQL}) WHERE continent IS NOT NULL"


def leaf_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current case rows of locations, without published summary rows."""
    return rel.leaf_rows(sp.current_cases(spark, base_dir))


# --- doses between known counters -------------------------------------------------------------


def doses_between_counters(known: DataFrame) -> DataFrame:
    """Doses of every calendar day from ``known(location, date, total, ...)``, which has one row per known counter.

    The rise between two neighbouring counters is spread evenly over the days after the
    first up to the second. Each known day produces the days that lead up to it, so no
    calendar has to be joined. The first known day has no daily doses.
    """
    by_day = Window.partitionBy("location").orderBy("date")
    steps = known.withColumns({"from_day": F.lag("date").over(by_day), "from_total": F.lag("total").over(by_day)})
    first = F.coalesce(F.date_add("from_day", 1), F.col("date"))
    length = F.datediff("date", "from_day")
    rise = (F.col("total") - F.col("from_total")).cast("double")
    between = F.col("from_total") + rise * F.datediff("day", "from_day") / length
    return steps.withColumn("day", F.explode(F.sequence(first, F.col("date")))).withColumns(
        {
            "daily_doses": rise / length,
            "total_doses": F.when(F.col("day") == F.col("date"), F.col("total").cast("double")).otherwise(between),
        }
    )


def vaccination_gaps_filled(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily doses and coverage of each location, missing days filled from the cumulative counter on both sides.

    A location's daily doses add up to its last counter minus its first, which sums of the
    reported increments do not where days are missing.
    """
    newest = leaf_days(spark, base_dir).groupBy("location").agg(F.max(F.struct("date", "population")).alias("newest"))
    known = (
        sp.current_vaccines(spark, base_dir)
        .where("total_vaccinations is not null")
        .join(newest, "location")
        .select("location", "date", F.col("total_vaccinations").alias("total"), F.col("newest.population").alias("population"))
    )
    return doses_between_counters(known).select(
        "location",
        F.col("day").alias("date"),
        "daily_doses",
        "total_doses",
        "population",
        percent("total_doses", "population").alias("coverage_percentage"),
    )


VACCINATION_GAPS_FILLED_SQL = f"""
WITH leaf AS ({_LEAF_SQL}),
people AS (SELECT location, first(population ORDER BY date DESC) AS population FROM leaf GROUP BY location),
known AS (SELECT location, date, total_vaccinations AS total FROM ({sp.CURRENT_VACCINES_SQL}) WHERE total_vaccinations IS NOT NULL),
days AS (
  SELECT location, CAST(unnest(generate_series(MIN(date)::TIMESTAMP, MAX(date)::TIMESTAMP, INTERVAL 1 DAY)) AS DATE) AS date
  FROM known GROUP BY location),
sides AS (
  SELECT d.location, d.date, n.date AS next_day, n.total AS next_total, p.date AS last_day, p.total AS last_total
  FROM days d ASOF JOIN known n ON d.location = n.location AND d.date <= n.date
  ASOF LEFT JOIN known p ON d.location = p.location AND d.date > p.date)
SELECT location, date, CAST(next_total - last_total AS DOUBLE) / (next_day - last_day) AS daily_doses,
       CASE WHEN date = next_day THEN CAST(next_total AS DOUBLE)
            ELSE last_total + CAST(next_total - last_total AS DOUBLE) * (date - last_day) / (next_day - last_day) END AS total_doses,
       population, total_doses * 100.0 / CAST(NULLIF(population, 0) AS DOUBLE) AS coverage_percentage
FROM sides JOIN people USING (location)
"""


# --- late reports -------------------------------------------------------------------------------

# Days after a date at which its reports are compared with the final ones.
DAYS_AFTER = (1, 2, 3, 7, 14, 30, 90)


def start_of_day(day: Column) -> Column:
    """00:00 UTC of a date, whatever the session's time zone."""
    return F.timestamp_seconds(F.unix_date(day) * F.lit(86400).cast("long"))


def reporting_completeness(spark: SparkSession, base_dir: str, days: Sequence[int] = DAYS_AFTER) -> DataFrame:
    """Share of a day's final cases that is known some days later, per location.

    A day counts only once enough time has passed since. The versions known at all the
    cutoffs and the final one are found in one partially aggregated pass, so a day that was
    revised very often sends one row per task.
    """
    days = sorted(set(days))
    reported = sp.cases(spark, base_dir)
    cutoff = lambda n: start_of_day(F.date_add("date", n))
    version = F.struct("reported_at", "new_cases", "continent")
    known = [F.max(F.when(F.col("reported_at") <= cutoff(n), version)).alias(f"after_{n}") for n in days]
    dates = reported.groupBy("location", "date").agg(F.max(version).alias("final"), *known).where("final.continent is not null")
    compared = dates.select(
        "location",
        F.col("final.new_cases").alias("final_new"),
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(n).cast("int").alias("days_after"), cutoff(n).alias("cutoff"), F.col(f"after_{n}").alias("known"))
                    for n in days
                ]
            )
        ),
    ).where(F.col("cutoff") <= reported.agg(F.max("reported_at")).scalar())
    sums = compared.groupBy("location", "days_after").agg(
        F.count("*").alias("number_of_dates"),
        F.count("known").alias("dates_known"),
        F.sum("known.new_cases").cast("long").alias("known_cases"),
        F.sum("final_new").cast("long").alias("final_cases"),
    )
    return sums.withColumn("known_percentage", percent("known_cases", "final_cases"))


REPORTING_COMPLETENESS_SQL = f"""
WITH final AS ({_LEAF_SQL}),
compared AS (
  SELECT f.location, f.date, CAST(n AS INTEGER) AS days_after, f.new_cases AS final_new,
         CAST(f.date + CAST(n AS INTEGER) AS TIMESTAMP) AT TIME ZONE 'UTC' AS cutoff
  FROM final f, (SELECT unnest({list(DAYS_AFTER)}) AS n)),
known AS (
  SELECT DISTINCT ON (c.location, c.date, days_after) c.location, c.date, days_after, r.new_cases AS known_new, TRUE AS is_known
  FROM compared c JOIN case_daily r ON c.location = r.location AND c.date = r.date AND r.reported_at <= c.cutoff
  ORDER BY r.reported_at DESC)
SELECT location, days_after, COUNT(*) AS number_of_dates, COUNT(is_known) AS dates_known,
       CAST(SUM(known_new) AS BIGINT) AS known_cases, CAST(SUM(final_new) AS BIGINT) AS final_cases,
       CAST(SUM(known_new) AS DOUBLE) * 100.0 / CAST(NULLIF(SUM(final_new), 0) AS DOUBLE) AS known_percentage
FROM compared LEFT JOIN known USING (location, date, days_after)
WHERE cutoff <= (SELECT MAX(reported_at) FROM case_daily)
GROUP BY location, days_after
"""


# --- waves ----------------------------------------------------------------------------------------


def infection_waves(spark: SparkSession, base_dir: str, threshold: float = 0.05, pause: int = 14) -> DataFrame:
    """Waves of infection of each location with start, end, peak, cases and deaths.

    A wave is made of days whose infections over seven days reach ``threshold`` percent of the
    population, none more than ``pause`` days after the one before; calmer days between them belong to it.
    """
    days = fill_missing_days(
        leaf_days(spark, base_dir).select("location", "date", "population", "new_cases", "new_deaths"),
        daily=["new_cases", "new_deaths"],
    ).withColumn("rate", percent(sum_of_last_days("new_cases", 7), "population"))
    by_day = Window.partitionBy("location").orderBy("date")
    high_day = F.when(F.col("rate") >= threshold, F.col("date"))
    near = days.withColumns(
        {
            "high_day": high_day,
            "before": F.last(high_day, ignorenulls=True).over(by_day.rowsBetween(Window.unboundedPreceding, -1)),
            "after": F.first(high_day, ignorenulls=True).over(by_day.rowsBetween(0, Window.unboundedFollowing)),
        }
    )
    begins = F.col("high_day").isNotNull() & F.coalesce(F.datediff("high_day", "before") > pause, F.lit(True))
    waves = (
        near.withColumn("wave_number", F.sum(begins.cast("int")).over(by_day).cast("int"))
        .where(F.col("high_day").isNotNull() | (F.datediff("after", "before") <= pause))
        .groupBy("location", "wave_number")
        .agg(
            F.min("high_day").alias("started_on"),
            F.max("high_day").alias("ended_on"),
            # of equal rates the earliest day is the greatest when counted backwards
            F.max(F.when(F.col("high_day").isNotNull(), F.struct("rate", (-F.unix_date("date")).alias("back")))).alias("peak"),
            F.sum("new_cases").cast("long").alias("new_cases"),
            F.sum("new_deaths").cast("long").alias("new_deaths"),
        )
    )
    return waves.select(
        "location",
        "wave_number",
        "started_on",
        "ended_on",
        F.date_from_unix_date(-F.col("peak.back")).alias("peak_on"),
        F.col("peak.rate").alias("peak_rate"),
        "new_cases",
        "new_deaths",
        percent("new_deaths", "new_cases").alias("death_percentage"),
    )


INFECTION_WAVES_SQL = f"""
WITH high AS (
  SELECT location, date, infection_rate_7_days AS rate,
         COALESCE(date - LAG(date) OVER (PARTITION BY location ORDER BY date) > 14, TRUE) AS begins
  FROM ({LOCATION_CHART_SERIES_SQL}) WHERE infection_rate_7_days >= 0.05),
numbered AS (SELECT *, CAST(SUM(CAST(begins AS INTEGER)) OVER (PARTITION BY location ORDER BY date) AS INTEGER) AS wave_number FROM high),
waves AS (
  SELECT location, wave_number, MIN(date) AS started_on, MAX(date) AS ended_on,
         first(date ORDER BY rate DESC, date) AS peak_on, MAX(rate) AS peak_rate
  FROM numbered GROUP BY location, wave_number)
SELECT w.*, CAST(SUM(new_cases) AS BIGINT) AS new_cases, CAST(SUM(new_deaths) AS BIGINT) AS new_deaths,
       CAST(SUM(new_deaths) AS DOUBLE) * 100.0 / CAST(NULLIF(SUM(new_cases), 0) AS DOUBLE) AS death_percentage
FROM waves w LEFT JOIN ({_LEAF_SQL}) l ON w.location = l.location AND l.date BETWEEN started_on AND ended_on
GROUP BY ALL
"""


# --- similar epidemics ------------------------------------------------------------------------------

# Locations whose curves are compared in one matrix product.
BLOCK = 1000


def weekly_curves(days: DataFrame) -> tuple[DataFrame, int]:
    """``(location, curve)`` with the new cases of each week that has any, as ``(week, cases)``, and the number of weeks.

    Weeks run from Monday to Sunday and are counted from 0, the earliest week of any
    location. Locations whose weeks are all equal are left out.
    """
    monday = F.date_trunc("week", F.col("date")).cast("date")
    sums = days.groupBy("location", monday.alias("monday")).agg(F.coalesce(F.sum("new_cases"), F.lit(0)).alias("cases"))
    sums = write_new_table(sums, fresh_dir(days.sparkSession, "weeks"))
    span = sums.agg(F.min("monday").alias("first"), (F.datediff(F.max("monday"), F.min("monday")) / 7 + 1).alias("weeks")).first()
    weeks = int(span["weeks"] or 0)
    week = (F.datediff("monday", F.lit(span["first"]).cast("date")) / 7).cast("int").alias("week")
    flat = (F.col("least") == F.col("most")) & ((F.col("known") == weeks) | (F.col("least") == 0))
    curves = (
        sums.groupBy("location")
        .agg(
            F.collect_list(F.struct(week, F.col("cases").cast("double").alias("cases"))).alias("curve"),
            F.min("cases").alias("least"),
            F.max("cases").alias("most"),
            F.count("*").alias("known"),
        )
        .where(~flat)
    )
    return curves.select("location", F.col("curve.week").alias("week"), F.col("curve.cases").alias("cases")), weeks


def _scaled(curves: pd.DataFrame, weeks: int) -> np.ndarray:
    """A row per curve with mean 0 and length 1, so that products of rows are correlations."""
    out = np.zeros((len(curves), weeks))
    for row, week, cases in zip(out, curves.week, curves.cases, strict=True):
        row[week] = cases
    out -= out.mean(axis=1, keepdims=True)
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def similar_locations(spark: SparkSession, base_dir: str, k: int = 5, block: int = BLOCK) -> DataFrame:
    """The ``k`` other locations whose weekly cases rose and fell most like each location's.

    Similarity is the correlation of the weekly new cases. Locations are compared block by
    block in matrix products; each gives at most ``k`` rows per location, of which the best stay.
    """
    curves, weeks = weekly_curves(leaf_days(spark, base_dir))
    curves = write_new_table(curves, fresh_dir(spark, "curves"))
    blocks = max(1, -(-curves.count() // block))
    own = F.pmod(F.xxhash64("location"), F.lit(blocks)).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    def nearest(mine: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        others = others.sort_values("location")  # equal similarities stay in order of names
        names = others.location.to_numpy()
        alike = np.clip(_scaled(mine, weeks) @ _scaled(others, weeks).T, -1.0, 1.0)
        alike[mine.location.to_numpy()[:, None] == names] = -np.inf
        best = np.argsort(-alike, axis=1, kind="stable")[:, :k]
        found = pd.DataFrame(
            {
                "location": np.repeat(mine.location.to_numpy(), best.shape[1]),
                "similar_location": names[best].ravel(),
                "similarity": np.take_along_axis(alike, best, axis=1).ravel(),
            }
        )
        return found[found.similarity > -np.inf]

    pairs = (
        curves.select("*", own.alias("a"), every.alias("b")).groupBy("a", "b")
        .cogroup(curves.select("*", own.alias("b"), every.alias("a")).groupBy("a", "b"))
        .applyInPandas(nearest, "location string, similar_location string, similarity double")
    )
    rank = F.row_number().over(Window.partitionBy("location").orderBy(F.desc("similarity"), "similar_location"))
    return (
        pairs.withColumn("similarity_rank", rank).where(F.col("similarity_rank") <= k)
        .select("location", "similarity_rank", "similar_location", "similarity")
    )
