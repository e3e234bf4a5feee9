"""The panel build: latest delivery wins, repeats collapse, NaN becomes null."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from panelkit.operators.panel import build_panel, panel_as_of, quarantined
from panelkit.sources.schemas import REPORT_NAMES, REPORTS_SCHEMA


def feed(spark, rows):
    """Made-up deliveries: (row_id, location, date, new_cases, reported_at) plus nulls elsewhere."""
    full = []
    for row_id, loc, day, cases, at in rows:
        values = dict.fromkeys(REPORT_NAMES)
        values.update(row_id=row_id, iso_code="XX", location=loc, date=day, new_cases=cases, reported_at=at)
        full.append(tuple(values[n] for n in REPORT_NAMES))
    return spark.createDataFrame(full, REPORTS_SCHEMA)


D1 = dt.date(2020, 3, 1)
T = dt.datetime(2020, 3, 2, 10, 0, 0)


def test_latest_delivery_wins_and_ties_go_to_row_id(spark):
    reports = feed(
        spark,
        [
            (1, "A", D1, 5.0, T),
            (2, "A", D1, 7.0, T + dt.timedelta(days=3)),
            (3, "A", D1, 9.0, T + dt.timedelta(days=3)),  # same instant, greater row id
            (3, "A", D1, 9.0, T + dt.timedelta(days=3)),  # exact repeat
            (4, "B", D1, float("nan"), T),
            (5, None, D1, 1.0, T),
            (6, "C", None, 1.0, T),
        ],
    )
    got = {r["location"]: r["new_cases"] for r in build_panel(reports).collect()}
    assert got == {"A": 9.0, "B": None}
    by_struct = build_panel(reports, columns=REPORT_NAMES)
    assert sorted(by_struct.columns) == sorted(REPORT_NAMES)
    assert {r["location"]: r["new_cases"] for r in by_struct.collect()} == got
    assert quarantined(reports).count() == 2


def test_panel_as_of_sees_only_earlier_deliveries(spark):
    reports = feed(spark, [(1, "A", D1, 5.0, T), (2, "A", D1, 7.0, T + dt.timedelta(days=3))])
    assert panel_as_of(reports, T + dt.timedelta(days=1)).collect()[0]["new_cases"] == 5.0
    assert panel_as_of(reports, T + dt.timedelta(days=9)).collect()[0]["new_cases"] == 7.0


def test_result_ignores_input_partitioning(spark):
    rows = [(i, f"P{i % 7}", D1 + dt.timedelta(days=i % 5), float(i), T + dt.timedelta(hours=i)) for i in range(200)]
    reports = feed(spark, rows)
    one = sorted(build_panel(reports.coalesce(1)).select("location", "date", "new_cases").collect())
    many = sorted(build_panel(reports.repartition(13)).select("location", "date", "new_cases").collect())
    assert one == many


def test_filters_and_pruning_reach_the_scan(spark, data_root):
    from panelkit.sources.readers import reports_in

    panel = build_panel(reports_in(spark, f"{data_root}/sf0.001"))
    q = panel.where((F.col("date") >= F.lit(dt.date(2021, 3, 1))) & (F.col("location") == "X")).select("new_cases")
    plan = q._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(location), IsNotNull(date), GreaterThanOrEqual(date,2021-03-01)" in plan
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "new_deaths" not in read_schema and "population" not in read_schema


def test_delivery_order_sorts_like_the_pair(spark):
    from panelkit.operators.panel import delivery_order

    pairs = [
        (dt.datetime(1900, 1, 1, 0, 0, 0), -(2**63)),
        (dt.datetime(1969, 12, 31, 23, 59, 59), 5),
        (dt.datetime(2020, 1, 1), -1),
        (dt.datetime(2020, 1, 1), 0),
        (dt.datetime(2020, 1, 1), 2**63 - 1),
        (dt.datetime(2020, 1, 1, 0, 0, 0, 1), -(2**63)),
        (dt.datetime(9999, 12, 31, 23, 59, 59, 999999), 2**63 - 1),
    ]
    df = spark.createDataFrame(pairs, "reported_at timestamp, row_id long")
    got = [(r["reported_at"], r["row_id"]) for r in df.orderBy(delivery_order()).collect()]
    assert got == [(r["reported_at"], r["row_id"]) for r in df.orderBy("reported_at", "row_id").collect()]


def test_numeric_queries_use_a_hash_aggregate(spark, data_root):
    from panelkit.sources.readers import reports_in

    panel = build_panel(reports_in(spark, f"{data_root}/sf0.001")).select("location", "date", "new_cases")
    plan = panel._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_delivery_order_property(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    from panelkit.operators.panel import delivery_order

    stamps = st.datetimes(min_value=dt.datetime(1970, 1, 2), max_value=dt.datetime(2200, 1, 1))
    ids = st.integers(min_value=-(2**63), max_value=2**63 - 1)

    @settings(max_examples=5, deadline=None)
    @given(st.lists(st.tuples(stamps, ids), min_size=2, max_size=40))
    def check(pairs):
        df = spark.createDataFrame(pairs, "reported_at timestamp, row_id long")
        by_key = [tuple(r) for r in df.orderBy(delivery_order()).collect()]
        by_pair = [tuple(r) for r in df.orderBy("reported_at", "row_id").collect()]
        assert by_key == by_pair

    check()


def test_build_panel_matches_brute_force(spark):
    import math

    from hypothesis import given, settings
    from hypothesis import strategies as st

    # Made-up deliveries: few places and days so keys repeat, copies share a row id.
    place = st.sampled_from(["A", "B", "World", None])
    day = st.sampled_from([D1, D1 + dt.timedelta(days=1), None])
    at = st.sampled_from([T, T + dt.timedelta(hours=5), T + dt.timedelta(days=2)])
    cases = st.one_of(st.none(), st.just(float("nan")), st.floats(min_value=-5, max_value=50, allow_nan=False))
    delivery = st.tuples(place, day, cases, at)

    @settings(max_examples=6, deadline=None)
    @given(st.lists(delivery, min_size=1, max_size=25), st.data())
    def check(rows, data):
        feed_rows = [(i + 1, *r) for i, r in enumerate(rows)]
        copies = data.draw(st.lists(st.sampled_from(feed_rows), max_size=5))
        feed_rows = feed_rows + copies
        want = {}
        for row_id, loc, d, c, a in feed_rows:
            if loc is None or d is None:
                continue
            if (loc, d) not in want or (a, row_id) > want[(loc, d)][0]:
                want[(loc, d)] = ((a, row_id), None if c is None or math.isnan(c) else c)
        got = {(r["location"], r["date"]): r["new_cases"] for r in build_panel(feed(spark, feed_rows)).collect()}
        assert got == {k: v for k, (_, v) in want.items()}

    check()
