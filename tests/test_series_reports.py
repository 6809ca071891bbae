"""Series reports on rows written out by hand."""

from __future__ import annotations

import random
from datetime import datetime

import pytest

from tests.helpers import as_bag
from tests.tables import day, write_series
from tidewater.functions.text import matches_pattern
from tidewater.plans import publish, revisions, series
from tidewater.plans import series_reports as reports
from tidewater.sources.sinks import published_rows
from tidewater.sources.tables import SCHEMAS

LATER = datetime(2021, 5, 1)


def test_chart_series_fills_days_and_looks_seven_days_back(spark, scratch):
    write_series(
        spark,
        scratch,
        [
            {"location": "A", "date": day(1), "new_cases": 5, "new_deaths": 1},
            {"location": "A", "date": day(3), "new_cases": None, "population": 200},
            {"location": "A", "date": day(9), "new_cases": -2, "new_deaths": None},
            {"location": "Group", "date": day(2), "new_cases": 9, "continent": None},
        ],
        [
            {"location": "A", "date": day(1), "new_vaccinations": 10},
            {"location": "A", "date": day(2), "new_vaccinations": 70},
            {"location": "A", "date": day(3), "new_vaccinations": 30},
        ],
    )
    rows = reports.location_chart_series(spark, scratch, "chart_test", scratch).orderBy("date").collect()
    assert [(r.location, r.date) for r in rows] == [("A", day(n)) for n in range(1, 10)]
    assert [r.population for r in rows] == [100, 100, *[200] * 6, 100]
    # on day 8 only the missing value of day 3 is in reach
    assert [r.cases_7_days for r in rows] == [5] * 7 + [None, -2]
    assert [r.deaths_7_days for r in rows] == [1] * 7 + [None, None]
    assert rows[2].infection_rate_7_days == 2.5
    # doses of a day without cases are in no total
    assert [r.rolling_people_vaccinated for r in rows] == [10, 10, *[40] * 7]
    # the rate of the latest day with doses stays, whatever the population is later
    assert [r.rolling_people_vaccinated_rate for r in rows] == [10.0, 10.0, *[20.0] * 7]


def test_published_rows_outlive_their_session_and_are_replaced_as_a_whole(spark, scratch):
    for n, base in ((3, f"{scratch}/one"), (2, f"{scratch}/two")):
        write_series(spark, base, [{"location": "A", "date": day(d)} for d in range(1, n + 1)])
        reports.location_chart_series(spark, base, "chart_of_two_runs", scratch)
        assert spark.newSession().table("chart_of_two_runs").count() == n
    spark.sql("DROP VIEW chart_of_two_runs")
    # a catalog that ended with its session learns the name again from the published folder
    assert published_rows(spark, "chart_of_two_runs", scratch).count() == 2
    assert spark.newSession().table("chart_of_two_runs").count() == 2
    with pytest.raises(LookupError):
        published_rows(spark, "never_published", scratch)


def test_coverage_view_can_be_read_by_other_sessions(spark, scratch):
    write_series(spark, scratch, [{"location": "A", "date": day(1)}], [{"location": "A", "date": day(1), "new_vaccinations": 4}])
    publish.vaccination_coverage_view(spark, scratch, "coverage_for_all")
    assert [r.rolling_people_vaccinated for r in spark.newSession().table("coverage_for_all").collect()] == [4]


def test_death_rate_by_coverage_bands(spark, scratch):
    cases = [{"location": "A", "date": day(n), "new_cases": 10, "new_deaths": n} for n in range(1, 6)]
    cases += [{"location": "B", "date": day(1), "population": 0, "new_cases": 0, "new_deaths": 3}]
    doses = [(1, -5), (2, 14), (4, 21), (5, 900)]
    write_series(spark, scratch, cases, [{"location": "A", "date": day(n), "new_vaccinations": v} for n, v in doses])
    rows = {r.coverage_band: tuple(r)[1:] for r in reports.death_rate_by_coverage(spark, scratch).collect()}
    assert rows == {
        None: (1, 0, 3, None),
        0: (3, 30, 6, 20.0),
        30: (1, 10, 4, 40.0),
        100: (1, 10, 5, 50.0),
    }


def test_month_report_subtotals_add_up(spark, scratch):
    write_series(
        spark,
        scratch,
        [
            {"location": "A", "date": day(31), "new_cases": 1, "new_deaths": 1},
            {"location": "A", "date": day(32), "new_cases": 2},
            {"location": "B", "date": day(32), "new_cases": 4, "new_deaths": 2, "continent": "Sea"},
            {"location": "Land", "date": day(32), "new_cases": 99, "continent": None},
        ],
        [{"location": "A", "date": day(d), "new_vaccinations": 7} for d in (31, 33)],
    )
    january, february = day(1), day(32)
    assert as_bag(reports.continent_month_report(spark, scratch).collect()) == as_bag(
        [
            ("Land", january, 1, 1, 7, 100.0),
            ("Land", february, 2, None, None, None),
            ("Sea", february, 4, 2, None, 50.0),
            ("Land", None, 3, 1, 7, 100 / 3),
            ("Sea", None, 4, 2, None, 50.0),
            (None, january, 1, 1, 7, 100.0),
            (None, february, 6, 2, None, 100 / 3),
            (None, None, 7, 3, 7, 300 / 7),
        ]
    )
    write_series(spark, f"{scratch}/empty", [])
    assert reports.continent_month_report(spark, f"{scratch}/empty").collect() == []


def test_milestones_stay_reached_after_corrections(spark, scratch):
    doses = [(1, 0), (2, 30), (3, 30), (4, -50), (9, 80)]
    write_series(
        spark,
        scratch,
        [{"location": x, "date": day(d)} for x in "AB" for d in range(1, 10)],
        [{"location": "A", "date": day(d), "new_vaccinations": v} for d, v in doses] + [{"location": "B", "date": day(2)}],
    )
    found = reports.coverage_milestones(spark, scratch, levels=(50, 25, 75, 100, 25))
    assert found.dtypes[1] == ("coverage_level", "int") and found.dtypes[4] == ("days_taken", "int")
    assert as_bag(found.collect()) == as_bag(
        [("A", 25, day(2), day(2), 0), ("A", 50, day(2), day(3), 1), ("A", 75, day(2), day(9), 7), ("A", 100, day(2), None, None)]
        + [("B", level, None, None, None) for level in (25, 50, 75, 100)]
    )


def test_problem_days(spark, scratch):
    write_series(
        spark,
        scratch,
        [
            {"location": "A", "date": day(1), "total_cases": 5, "new_cases": -1, "new_deaths": -1},
            # replaced by the later version below
            {"location": "A", "date": day(2), "total_cases": 1, "population": 0},
            {"location": "A", "date": day(2), "total_cases": None, "reported_at": LATER},
            {"location": "A", "date": day(5), "total_cases": 4, "total_deaths": 1, "population": None},
            {"location": "Group", "date": day(1), "continent": None, "population": 0},
        ],
        [{"location": "A", "date": day(d), "total_vaccinations": n, "new_vaccinations": -n} for d, n in ((1, 3), (3, 3), (5, 2))],
    )
    assert as_bag(reports.series_problem_days(spark, scratch).collect()) == as_bag(
        [("A", day(d), "negative increment") for d in (1, 3, 5)]
        + [("A", day(d), "missing case day") for d in (3, 4)]
        + [("A", day(d), "missing vaccination day") for d in (2, 4)]
        + [("A", day(5), "falling counter"), ("A", day(5), "unknown population"), ("Group", day(1), "unknown population")]
    )


@pytest.mark.parametrize(
    "pattern,matched",
    [
        ("%states%", {"United States", "statesboro"}),
        ("%states", {"United States"}),
        ("[a-m]%", {"a.b", "isle (new)"}),
        ("[^a-m]%", {"United States", "statesboro", "x-y", "[x]", "ÉTÉ"}),
        ("_._", {"a.b"}),
        ("x[ab-]y", {"x-y"}),
        ("%(new)", {"isle (new)"}),
        ("été", {"ÉTÉ"}),
        ("[[]x]", {"[x]"}),
        ("", {""}),
    ],
)
def test_name_patterns(spark, pattern, matched):
    names = ["United States", "statesboro", "a.b", "isle (new)", "x-y", "[x]", "ÉTÉ", "", None]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    assert {r.name for r in df.where(matches_pattern("name", pattern)).collect()} == matched


def test_a_location_counts_in_every_group_that_it_matches(spark, scratch):
    write_series(
        spark,
        scratch,
        [
            {"location": "East Islands", "date": day(1), "new_cases": 4, "new_deaths": 1},
            {"location": "West Islands", "date": day(1), "new_cases": None, "new_deaths": 1},
            {"location": "Elsewhere", "date": day(2), "new_cases": 0, "new_deaths": 0},
            {"location": "All Islands", "date": day(1), "new_cases": 9, "continent": None},
        ],
    )
    found = reports.location_group_rates(spark, scratch, ["% islands", "e%", "e%", "nowhere"])
    assert as_bag(found.collect()) == as_bag(
        [("% islands", day(1), 2, 4, 2, 50.0), ("e%", day(1), 1, 4, 1, 25.0), ("e%", day(2), 1, 0, 0, None)]
    )


def test_versions_arriving_in_any_order_give_one_history(spark, scratch):
    at = [datetime(2021, 2, n) for n in range(1, 6)]
    versions = [("A", day(1), at[0], 5), ("A", day(1), at[1], None), ("A", day(1), at[2], 7), ("A", day(1), at[4], 4), ("A", day(40), at[3], 1)]
    rows = [(x, "Land", d, 100, None, n, None, None, r) for x, d, r, n in versions]
    expected = [
        ("A", day(1), at[0], 1, at[1], None),
        ("A", day(1), at[1], 2, at[2], None),
        ("A", day(1), at[2], 3, at[4], None),
        ("A", day(1), at[4], 4, None, -3),
        ("A", day(40), at[3], 1, None, None),
    ]
    rng = random.Random(2)
    for attempt in range(2):
        table = revisions.RevisionTable(spark, f"{scratch}/{attempt}")
        rng.shuffle(rows)
        # the first rows come twice
        for batch in (rows[:2], rows[2:], rows[:1]):
            table.merge(spark.createDataFrame(batch, SCHEMAS["case_daily"]))
        found = table.read()
        assert found.columns == revisions.HISTORY_COLUMNS
        kept = found.select("location", "date", "reported_at", "version_number", "valid_to", "new_cases_change")
        assert as_bag(kept.collect()) == as_bag(expected)


def test_history_holds_the_series_as_known_at_any_moment(spark, small_dir):
    cutoff = series.DEFAULT_CUTOFF
    history = revisions.case_revision_history(spark, small_dir)
    known = history.where((history.reported_at <= cutoff) & (history.valid_to.isNull() | (history.valid_to > cutoff)))
    expected = series.case_series_as_of(spark, small_dir, cutoff)
    assert as_bag(known.select(*expected.columns).collect()) == as_bag(expected.collect())
