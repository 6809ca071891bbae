"""Forecasts of cases from what was known at a given day, beside what happened afterwards."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.plans import series as sp
from tidewater.plans.revisions import revisions
from tidewater.plans.series_insights import leaf_days, start_of_day

# Days forecast, and days before a forecast that it looks at.
AHEAD, HISTORY = 14, 210
# The first of each month from July 2020 to December 2023.
STARTS = tuple(date(2020 + m // 12, m % 12 + 1, 1) for m in range(6, 48))
# Growth from one week to the next is not trusted beyond this factor.
MOST_GROWTH = 3.0
# Errors, as logarithms, that every forecast is taken to have made before: few known days say little.
USUAL_ERRORS = (-1.0, 1.0)
# Quantiles of a location's own past errors that bound its range.
OUTER = (0.03, 0.97)


def _mean(days: np.ndarray) -> np.ndarray:
    """Mean of the known values of each row, 0 if there are none."""
    known = ~np.isnan(days)
    return np.where(known, days, 0.0).sum(axis=1) / np.maximum(known.sum(axis=1), 1)


def expected_cases(days: np.ndarray) -> np.ndarray:
    """Cases of the next ``AHEAD`` days: those of the last week, growing as they did over the last two.

    Where most days of the last four weeks have no cases and others have many, reports come
    bundled; a single week then says little, and the last four weeks count instead.
    """
    week, fortnight, month = (_mean(days[:, -n:]) for n in (7, 14, 28))
    growth = np.clip((week + 0.1) / np.maximum(fortnight + 0.1, 0.1), 1 / MOST_GROWTH, MOST_GROWTH)
    bundled = _mean(np.where(np.isnan(days), np.nan, days == 0)[:, -28:]) > 0.5
    return np.maximum(AHEAD * np.where(bundled, (fortnight + month) / 2, week * growth), 0.0)


def forecast(days: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expected, low and high cases after each row of ``days``, whose last column is the newest day.

    The range comes from the errors that the same forecast would have made each week
    before, on the same known days. Neighbouring errors resemble each other, so the
    outer ones are taken: 3% instead of 10% on either side.
    """
    errors = [np.full(len(days), e) for e in USUAL_ERRORS]
    for end in range(days.shape[1] - AHEAD, AHEAD, -7):
        after = days[:, end : end + AHEAD]
        error = np.log1p(np.maximum(AHEAD * _mean(after), 0.0)) - np.log1p(expected_cases(days[:, :end]))
        tested = ~np.isnan(after).all(axis=1) & ~np.isnan(days[:, end - AHEAD : end]).all(axis=1)
        errors.append(np.where(tested, error, np.nan))
    expected = expected_cases(days)
    low, high = np.nanquantile(np.array(errors), OUTER, axis=0)
    bound = lambda error: np.maximum(np.expm1(np.log1p(expected) + error), 0.0)
    return expected, np.minimum(bound(low), expected), np.maximum(bound(high), expected)


def _forecasts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        days = np.full((len(batch), HISTORY), np.nan)
        for row, age, cases in zip(days, batch.pop("age"), batch.pop("cases"), strict=True):
            row[HISTORY - np.asarray(age, dtype=int)] = cases
        expected, low, high = forecast(days)
        yield batch.assign(expected_cases=expected, low_cases=low, high_cases=high)


def case_forecast(spark: SparkSession, base_dir: str, starts: Sequence[date] = STARTS) -> DataFrame:
    """Cases expected in each location over the 14 days from each start, with an 80% range, beside the actual ones.

    A forecast uses only versions dated and reported before its start, so past ones show how
    good it would have been. Each location's known days before a start, at most ``HISTORY``,
    are gathered in one row; forecasts are made for many rows at once.
    """
    start_dates = F.array(*[F.lit(s) for s in sorted(set(starts))])
    versions = revisions(sp.cases(spark, base_dir)).where("continent is not null")
    newest_at = lambda s: (
        (s > F.col("date"))
        & (F.col("reported_at") < start_of_day(s))
        & (F.col("valid_to").isNull() | (F.col("valid_to") >= start_of_day(s)))
    )
    known = versions.select(
        "location", F.explode(F.filter(start_dates, newest_at)).alias("forecast_from"), "date", "new_cases"
    ).withColumn("age", F.datediff("forecast_from", "date"))
    used = (F.col("age") <= HISTORY) & F.col("new_cases").isNotNull()
    histories = (
        known.groupBy("location", "forecast_from")
        .agg(
            F.sum(F.when(F.col("age") <= AHEAD, F.col("new_cases"))).cast("long").alias("recent_cases"),
            F.collect_list(F.when(used, F.struct("age", F.col("new_cases").cast("double").alias("cases")))).alias("days"),
        )
        .select("location", "forecast_from", "recent_cases", F.col("days.age").alias("age"), F.col("days.cases").alias("cases"))
    )
    forecasts = histories.mapInPandas(
        _forecasts,
        "location string, forecast_from date, recent_cases long, expected_cases double, low_cases double, high_cases double",
    )
    within = lambda s: (F.col("date") >= s) & (F.col("date") < F.date_add(s, AHEAD))
    actual = (
        leaf_days(spark, base_dir)
        .select("location", F.explode(F.filter(start_dates, within)).alias("forecast_from"), "new_cases")
        .groupBy("location", "forecast_from")
        .agg(F.sum("new_cases").cast("long").alias("actual_cases"))
    )
    return forecasts.join(actual, ["location", "forecast_from"], "left")
