"""Hand-made fixtures with expected answers for the panel queries.

All places and numbers are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest

from panelkit.operators import compare, features, indicators, rollups, slices
from panelkit.plans.daily import month_ranking

PANEL_ROWS = """\
Arden,North,2020-02-29,5,0,5,0,100
Arden,North,2020-03-01,10,1,15,1,100
Arden,North,2020-03-02,40,,55,,100
Arden,North,2020-03-31,20,2,75,3,120
Brill,North,2020-03-01,35,3,35,3,50
Brill,North,2020-03-02,-5,0,30,3,50
Corva,South,2020-03-01,7,0,7,0,
Corva,South,2020-03-31,43,4,50,4,
Corva,South,2021-03-01,9,1,59,5,
World,,2020-03-31,63,6,157,10,90
International,,2020-03-01,2,0,2,0,"""

SCHEMA = (
    "location string, continent string, date date, new_cases double, new_deaths double, "
    "total_cases double, total_deaths double, gdp_per_capita double"
)


def _num(x):
    return float(x) if x != "" else None


@pytest.fixture(scope="module")
def panel(spark):
    rows = []
    for line in PANEL_ROWS.splitlines():
        loc, cont, day, *nums = line.split(",")
        rows.append((loc, cont or None, dt.date.fromisoformat(day), *[_num(x) for x in nums]))
    return spark.createDataFrame(rows, SCHEMA)


def pairs(df, key="location"):
    return {r[key]: (r["cases"], r["deaths"]) for r in df.collect()}


def test_month_sums_keep_pseudo_locations_and_need_both_measures(panel):
    got = pairs(rollups.month_by_entity(panel, 2020, 3))
    assert got == {
        "Arden": (30, 3),
        "Brill": (30, 3),
        "Corva": (50, 4),
        "International": (2, 0),
        "World": (63, 6),
    }


def test_month_mean_divides_by_complete_rows(panel):
    assert pairs(rollups.month_by_entity(panel, 2020, 3, mean=True))["Arden"] == (15, 1.5)


def test_month_rankings_leave_out_pseudo_locations_and_break_ties_by_name(panel):
    top = [tuple(r) for r in month_ranking(panel, 2020, 3, 2, "cases", most=True).collect()]
    assert top == [("Corva", 50.0), ("Arden", 30.0)]
    bottom = [tuple(r) for r in month_ranking(panel, 2020, 3, 1, "cases", most=False).collect()]
    assert bottom == [("Arden", 30.0)]
    assert month_ranking(panel, 2020, 3, 0, "cases", most=True).count() == 0


def test_monthly_series_keeps_years_apart(panel):
    got = [(r["year_month"], r["cases"], r["deaths"]) for r in rollups.monthly_series(panel, "Corva").collect()]
    assert got == [("2020-03", 50, 4), ("2021-03", 9, 1)]


def test_month_by_group(panel):
    assert pairs(rollups.month_by_group(panel, 2020, 3), "continent") == {"North": (60, 6), "South": (50, 4)}


def test_cumulative_on_exact_date(panel):
    got = pairs(slices.cumulative_on_date(panel, "2020-03-31"))
    assert got == {"Arden": (75, 3), "Corva": (50, 4), "World": (157, 10)}
    assert pairs(rollups.cumulative_by_group(panel, "2020-03-31"), "continent") == {"North": (75, 3), "South": (50, 4)}


def test_cumulative_as_of_takes_last_complete_row(panel):
    got = {r["location"]: (r["date"], r["cases"]) for r in slices.cumulative_as_of(panel, "2020-03-02").collect()}
    assert got["Arden"] == (dt.date(2020, 3, 1), 15)
    assert got["Brill"] == (dt.date(2020, 3, 2), 30)


def test_compare_period_inner_matches_complete_days(panel):
    rows = compare.compare_period(panel, "Arden", "Brill").collect()
    assert [tuple(r) for r in rows] == [(dt.date(2020, 3, 1), "Arden", 10.0, 1.0, "Brill", 35.0, 3.0)]
    swapped = compare.compare_period(panel, "Brill", "Arden").collect()
    assert [tuple(r) for r in swapped] == [(dt.date(2020, 3, 1), "Brill", 35.0, 3.0, "Arden", 10.0, 1.0)]
    assert compare.compare_period(panel, "Arden", "Nowhere").count() == 0


def test_indicator_distinct_semantics(panel):
    assert [tuple(r) for r in indicators.indicator_entity(panel, "gdp_per_capita", "Corva").collect()] == [("Corva", None)]
    got = [tuple(r) for r in indicators.indicator_all(panel, "gdp_per_capita").collect()]
    assert got == [("Arden", 100.0), ("Arden", 120.0), ("Brill", 50.0)]
    stats = {r["continent"]: (r["mean"], r["min"], r["max"]) for r in indicators.indicator_group_stats(panel, "gdp_per_capita").collect()}
    assert stats == {"North": (90.0, 50.0, 120.0)}
    latest = {r["continent"]: r["mean"] for r in indicators.indicator_group_stats(panel, "gdp_per_capita", latest=True).collect()}
    assert latest == {"North": 85.0}


def test_latest_features_drop_rows_with_missing_features(panel):
    got = {
        r["location"]: (r["total_deaths"], r["gdp_per_capita"])
        for r in features.latest_features(panel, ("total_deaths", "gdp_per_capita")).collect()
    }
    assert got == {"Arden": (3.0, 120.0), "Brill": (3.0, 50.0)}


def test_top_per_group_with_positions(panel):
    got = [
        (r["continent"], r["location"], r["value"], r["pos"])
        for r in indicators.top_per_continent(panel, "gdp_per_capita", 2, position="pos").orderBy("pos").collect()
    ]
    assert got == [("North", "Arden", 120.0, 1), ("North", "Arden", 100.0, 2)]
