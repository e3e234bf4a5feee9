"""Plan checks and laws that hold for any input."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from panelkit.operators import compare, rollups
from panelkit.operators.chartdata import share_of_total
from panelkit.operators.panel import build_panel
from panelkit.plans import charts, daily, derived, indicators, yearly
from panelkit.plans.daily import month_ranking
from panelkit.sources.readers import reports_in


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def panel(spark, data_root):
    return build_panel(reports_in(spark, f"{data_root}/sf0.01"))


def test_month_slice_reaches_the_scan_as_a_date_range(panel):
    plan = plan_of(rollups.month_by_entity(panel, 2021, 3))
    assert "GreaterThanOrEqual(date,2021-03-01)" in plan and "LessThan(date,2021-04-01)" in plan


@pytest.mark.parametrize(
    "job",
    [daily.month_fewest_cases, daily.monthly_all_entities, indicators.indicator_labels, derived.fill_gap_days,
     yearly.latest_yearly_value, charts.share_of_total],
)
def test_no_python_in_the_plan(spark, data_root, job):
    plan = plan_of(job(spark, f"{data_root}/sf0.01"))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_per_group_limit_is_pushed_below_the_shuffle(spark, data_root):
    plan = plan_of(indicators.top_per_group(spark, f"{data_root}/sf0.01"))
    assert "WindowGroupLimit" in plan


def test_ranking_plans_as_take_ordered(panel):
    assert "TakeOrderedAndProject" in plan_of(month_ranking(panel, 2021, 3, 5, "cases", most=True))


def test_top_n_is_a_prefix_of_top_n_plus_one(panel):
    for n in range(0, 8):
        a = [tuple(r) for r in month_ranking(panel, 2021, 3, n, "deaths", most=False).collect()]
        b = [tuple(r) for r in month_ranking(panel, 2021, 3, n + 1, "deaths", most=False).collect()]
        assert a == b[: len(a)] and len(a) <= n


def test_group_sums_equal_entity_sums(panel):
    by_group = {r["continent"]: r["cases"] for r in rollups.month_by_group(panel, 2021, 3).collect()}
    rows = panel.where(F.col("continent").isNotNull())
    per_place = rows.select("location", "continent").distinct()
    entity = rollups.month_by_entity(rows, 2021, 3).join(per_place, "location")
    summed = {r[0]: r[1] for r in entity.groupBy("continent").agg(F.sum("cases")).collect()}
    assert summed == pytest.approx(by_group)


def test_swapping_comparison_sides_swaps_suffixes(panel):
    names = [r[0] for r in panel.select("location").distinct().orderBy("location").limit(3).collect()]
    a = compare.compare_month(panel, 2021, 3, names[1], names[2]).collect()
    b = compare.compare_month(panel, 2021, 3, names[2], names[1]).collect()
    assert [(r[0], *r[4:], *r[1:4]) for r in a] == [tuple(r) for r in b]


def test_comparisons_read_and_deduplicate_the_feed_once(spark, data_root):
    from panelkit.plans import comparisons

    for job in (comparisons.compare_period, comparisons.compare_month, comparisons.compare_monthly, comparisons.compare_period_totals):
        plan = plan_of(job(spark, f"{data_root}/sf0.001"))
        assert plan.count("FileScan parquet") == 1 and "Join" not in plan
        assert re.search(r"PushedFilters: \[[^\]]*In\(location", plan)


def test_shares_total_one_hundred(panel):
    shares = share_of_total(rollups.month_by_group(panel, 2021, 3)).collect()
    assert sum(r["cases_pct"] for r in shares) == pytest.approx(100.0, abs=0.01 * len(shares))


def test_fill_gap_days_laws(panel):
    from panelkit.operators.derived import fill_gap_days

    filled = fill_gap_days(panel)
    spans = panel.groupBy("location").agg((F.datediff(F.max("date"), F.min("date")) + 1).alias("days"), F.sum("new_cases").alias("s"))
    counts = filled.groupBy("location").agg(F.count(F.lit(1)).alias("rows"), F.sum("new_cases").alias("s2"))
    bad = spans.join(counts, "location").where((F.col("days") != F.col("rows")) | (F.col("s") != F.col("s2")))
    assert bad.count() == 0
    assert filled.groupBy("location", "date").count().where("count > 1").count() == 0


def test_month_key_is_half_open(spark):
    from panelkit.functions.calendar import month_bounds

    assert month_bounds(2020, 12) == (dt.date(2020, 12, 1), dt.date(2021, 1, 1))
    assert month_bounds(2021, 2) == (dt.date(2021, 2, 1), dt.date(2021, 3, 1))


def test_entity_numbering_has_no_global_row_number(spark, data_root):
    from panelkit.plans import clustering

    plan = plan_of(clustering.entity_ordinal(spark, f"{data_root}/sf0.01"))
    assert "row_number()" not in plan
    # The one single-partition step is the prefix sum over per-partition counts.
    assert plan.count("Exchange SinglePartition") == 1 and "HashAggregate(keys=[_part" in plan


def test_fill_gap_days_matches_brute_force(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    from panelkit.operators.derived import fill_gap_days

    start = dt.date(2020, 3, 1)
    # Made-up panel rows: (place, day offset, cases, deaths), one row per place and day.
    rows = st.lists(
        st.tuples(st.sampled_from(["A", "B", "C"]), st.integers(0, 40), st.one_of(st.none(), st.floats(-3, 9)), st.none() | st.floats(0, 2)),
        min_size=1,
        max_size=30,
        unique_by=lambda r: (r[0], r[1]),
    )

    @settings(max_examples=5, deadline=None)
    @given(rows)
    def check(values):
        panel = spark.createDataFrame(
            [(p, start + dt.timedelta(days=o), c, d) for p, o, c, d in values],
            "location string, date date, new_cases double, new_deaths double",
        )
        want = set()
        for place in {p for p, *_ in values}:
            days = {o: (c, d) for p, o, c, d in values if p == place}
            for o in range(min(days), max(days) + 1):
                c, d = days.get(o, (0.0, 0.0))
                want.add((place, start + dt.timedelta(days=o), c, d, o not in days))
        got = {tuple(r) for r in fill_gap_days(panel).collect()}
        assert got == want

    check()
