"""Waves, filled gaps, late reports, similar locations and forecasts on rows written out by hand."""

from __future__ import annotations

from datetime import datetime, timedelta

import numpy as np
import pytest

from tests.conftest import data_dir
from tests.helpers import as_bag
from tests.tables import day, write_series
from tidewater.plans import forecast
from tidewater.plans import series_insights as insights


def reported(n: int, hour: int = 0) -> datetime:
    return datetime.combine(day(n), datetime.min.time()) + timedelta(hours=hour)


def test_doses_between_counters(spark, scratch):
    write_series(
        spark,
        scratch,
        [{"location": "A", "date": day(1), "population": 50}, {"location": "A", "date": day(2), "population": 200},
         {"location": "World", "date": day(1), "continent": None}],
        [
            {"location": "A", "date": day(1), "total_vaccinations": 10, "new_vaccinations": 10},
            {"location": "A", "date": day(2), "total_vaccinations": None, "new_vaccinations": 1},
            {"location": "A", "date": day(5), "total_vaccinations": 50},
            {"location": "A", "date": day(6), "total_vaccinations": 40},
            {"location": "World", "date": day(1), "total_vaccinations": 7},
            {"location": "a", "date": day(1), "total_vaccinations": 7},
        ],
    )
    rows = insights.vaccination_gaps_filled(spark, scratch).collect()
    assert as_bag(rows) == as_bag(
        [
            ("A", day(1), None, 10.0, 200, 5.0),
            ("A", day(2), 10.0, 20.0, 200, 10.0),
            ("A", day(3), 10.0, 30.0, 200, 15.0),
            ("A", day(4), 10.0, 40.0, 200, 20.0),
            ("A", day(5), 10.0, 50.0, 200, 25.0),
            ("A", day(6), -10.0, 40.0, 200, 20.0),
        ]
    )
    assert sum(r.daily_doses or 0 for r in rows) == 40 - 10


def test_reporting_completeness_counts_only_days_old_enough(spark, scratch):
    row = lambda d, cases, at, **more: {"location": "A", "date": day(d), "new_cases": cases, "reported_at": at} | more
    write_series(
        spark,
        scratch,
        [
            row(1, 4, reported(2)),  # at the cutoff itself, so known after one day
            row(1, 4, reported(2)),
            row(1, 10, reported(3, 1)),
            row(2, 6, reported(3, 1)),
            row(3, 5, reported(4), continent=None),
            row(3, 20, reported(4, 5)),
        ],
    )
    found = insights.reporting_completeness(spark, scratch, days=[2, 1, 9]).collect()
    assert as_bag(found) == as_bag([("A", 1, 3, 2, 9, 36, 25.0), ("A", 2, 2, 2, 10, 16, 62.5)])


def test_waves_join_over_short_pauses(spark, scratch):
    case = lambda d, cases, deaths=None: {"location": "A", "date": day(d), "new_cases": cases, "new_deaths": deaths, "population": 1000}
    # ten cases keep the seven-day rate at 1% for a week
    write_series(spark, scratch, [case(1, 10, 1), case(10, 10, 2), case(30, 20), case(60, 0), case(61, 5, 9)])
    found = insights.infection_waves(spark, scratch, threshold=1.0, pause=3)
    assert as_bag(found.collect()) == as_bag(
        [("A", 1, day(1), day(16), day(1), 1.0, 20, 3, 15.0), ("A", 2, day(30), day(36), day(30), 2.0, 20, None, None)]
    )
    assert [r.wave_number for r in insights.infection_waves(spark, scratch, threshold=1.0, pause=2).orderBy("started_on").collect()] == [1, 2, 3]


@pytest.mark.parametrize("block", [1000, 3])
def test_similar_locations_equal_plain_correlations(spark, scratch, block):
    rng = np.random.default_rng(3)
    curves = {name: rng.integers(0, 50, 12) for name in "ABCDEFG"} | {"H": np.full(12, 4), "I": np.zeros(12, int)}
    curves["C"] = curves["A"] * 3
    rows = [
        # 2021-01-04 is a Monday
        {"location": name, "date": day(4 + 7 * w + w % 7), "new_cases": int(n)}
        for name, curve in curves.items() for w, n in enumerate(curve) if n or w in (0, 11)
    ]
    write_series(spark, scratch, rows)
    found = {(r.location, r.similarity_rank): (r.similar_location, r.similarity) for r in insights.similar_locations(spark, scratch, 3, block).collect()}
    assert len(found) == 7 * 3
    for a in "ABCDEFG":
        right = sorted(((-np.corrcoef(curves[a], curves[b])[0, 1], b) for b in "ABCDEFG" if b != a))[:3]
        for rank, (alike, b) in enumerate(right, 1):
            assert found[a, rank][1] == pytest.approx(-alike)
            assert found[a, rank][0] == b or {found[a, rank][0], b} == {"A", "C"}


def test_no_cases_at_all(spark, scratch):
    write_series(spark, scratch, [])
    for job in (insights.similar_locations, insights.infection_waves, insights.reporting_completeness, forecast.case_forecast):
        assert job(spark, scratch).collect() == []


def test_forecasts_use_only_what_was_known(spark, scratch):
    start = day(60)
    known = [{"location": "A", "date": day(d), "new_cases": 10, "reported_at": reported(d, 20)} for d in range(1, 60)]
    late = [
        {"location": "A", "date": day(50), "new_cases": 900, "reported_at": reported(60)},
        *[{"location": "A", "date": day(d), "new_cases": 12, "reported_at": reported(d, 20)} for d in range(60, 90)],
        {"location": "B", "date": day(60), "new_cases": 1, "reported_at": reported(60)},
    ]
    write_series(spark, f"{scratch}/then", known)
    write_series(spark, f"{scratch}/later", known + late)
    (then,) = forecast.case_forecast(spark, f"{scratch}/then", [start]).collect()
    (later,) = forecast.case_forecast(spark, f"{scratch}/later", [start]).collect()
    assert then[:-1] == later[:-1] and (then.recent_cases, then.actual_cases, later.actual_cases) == (140, None, 14 * 12)
    assert then.expected_cases == pytest.approx(140) and then.low_cases <= then.expected_cases <= then.high_cases


def test_forecasts_beat_repeating_the_last_two_weeks(spark):
    rows = [r for r in forecast.case_forecast(spark, data_dir("sf0.01")).collect() if r.actual_cases is not None]
    error = sum(abs(r.actual_cases - r.expected_cases) for r in rows)
    assert error < sum(abs(r.actual_cases - (r.recent_cases or 0)) for r in rows)
    tested = [r for r in rows if (r.recent_cases or 0) > 0]
    assert 0.7 <= sum(r.low_cases <= r.actual_cases <= r.high_cases for r in tested) / len(tested) <= 0.95
