"""Yearly series, geography and survey on small made-up tables."""

from __future__ import annotations

import pytest

from panelkit.operators import survey as sv
from panelkit.operators import yearly as yr
from panelkit.sources.schemas import SURVEY_SCHEMA, YEAR_COLUMNS, YEARLY_SCHEMA


@pytest.fixture(scope="module")
def wide(spark):
    def row(name, cells):
        values = dict.fromkeys(YEAR_COLUMNS)
        values.update(cells)
        return (name, *[values[c] for c in YEAR_COLUMNS])

    rows = [
        row("Arden", {"y1960": 0.5, "y2016": 2.0, "y2017": 3.0}),
        row("Brill, Rep.", {"y2016": 4.0}),
        row("Corva", {"y1960": 0.25}),
        row("Corva", {"y1960": 0.25}),  # identical repeat
        row("Empty", {}),
    ]
    return spark.createDataFrame(rows, YEARLY_SCHEMA)


@pytest.fixture(scope="module")
def geo(spark):
    cols = "name string, region string"
    return spark.createDataFrame([("Arden", "North"), ("Brill", "North"), ("Corva", "South")], cols)


def test_unpivot_counts_filled_cells_once(wide):
    long = yr.yearly_long(wide)
    assert long.count() == 5
    assert {(r["location"], r["year"]) for r in long.collect()} >= {("Arden", 2017), ("Corva", 1960)}


def test_means_and_region_matching(wide, geo):
    long = yr.yearly_long(wide)
    assert yr.yearly_mean(long, 2016).collect()[0]["mean"] == 3.0
    assert yr.yearly_mean_region(long, geo, 2016, "North").collect()[0]["mean"] == 2.0
    south = yr.yearly_mean_region(long, geo, 2016, "South").collect()
    assert len(south) == 1 and south[0]["mean"] is None
    assert yr.yearly_mean(long, 1999).collect()[0]["mean"] is None


def test_latest_value_searches_every_year(wide):
    got = {r["location"]: (r["year"], r["value"]) for r in yr.latest_yearly_value(wide).collect()}
    assert got == {"Arden": (2017, 3.0), "Brill, Rep.": (2016, 4.0), "Corva": (1960, 0.25)}


def test_rankings_and_unmatched(wide, geo):
    long = yr.yearly_long(wide)
    assert [tuple(r) for r in yr.yearly_rank(long, 2016, 1).collect()] == [("Brill, Rep.", 4.0)]
    assert [tuple(r) for r in yr.yearly_rank_region(long, geo, 2016, "North", 5, highest=False).collect()] == [
        ("Arden", 2.0, "North")
    ]
    assert sorted(r[0] for r in yr.unmatched_names(wide, geo).collect()) == ["Brill, Rep.", "Empty"]


def test_survey_shares_collapse_equal_waves(spark):
    names = [f.name for f in SURVEY_SCHEMA.fields]

    def row(name, year, shares):
        values = dict.fromkeys(names)
        values.update(geo="ar", name=name, year=year)
        for answer, pct in shares.items():
            values[f"vaccine_importance__{answer}_pct"] = pct
        return tuple(values[n] for n in names)

    same = {"strongly_agree": 50.0, "tend_to_agree": 30.0, "agree": 80.0}
    rows = [
        row("Arden", 2016, same),
        row("Arden", 2017, same),
        row("Arden", 2017, same),  # identical repeat
        row("Arden", 2018, {"strongly_agree": 40.0, "tend_to_agree": 35.0, "agree": 75.0}),
    ]
    rows += [row("Arden", 2015, {}), row("Arden", 2014, {"strongly_agree": float("nan")}), row("Arden", 2013, {"disagree": 3.0})]
    wide = spark.createDataFrame(rows, SURVEY_SCHEMA)
    assert sv.survey_long(wide).where("topic = 'importance' AND answer = 'agree'").count() == 3

    def shares(**options):
        found = sv.survey_shares(wide, "Arden", "importance", sv.IMPORTANCE_ANSWERS, **options).orderBy("year").collect()
        return [(r["strongly_agree"], r["tend_to_disagree"], r["year"]) for r in found]

    assert shares() == [(50.0, None, 2017), (40.0, None, 2018)]
    # Waves without any of the five shares are one set of nulls.
    assert shares(empty_waves=True) == [(None, None, 2015), (50.0, None, 2017), (40.0, None, 2018)]
    assert sv.survey_shares(wide, "Nowhere", "importance", sv.IMPORTANCE_ANSWERS, empty_waves=True).count() == 0


def test_aliases_recover_variant_spellings(spark, wide, geo):
    long = yr.yearly_long(wide)
    aliases = spark.createDataFrame([("Brill, Rep.", "Brill")], "alias string, name string")
    assert yr.yearly_mean_region(long, geo, 2016, "North", aliases).collect()[0]["mean"] == 3.0
