"""Approximate sketches stay within their stated error of the exact answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from panelkit.operators import rollups
from panelkit.operators.panel import build_panel
from panelkit.sources.readers import reports_in
from panelkit.spec import PSEUDO_LOCATIONS


@pytest.fixture(scope="module")
def reports(spark, data_root):
    return reports_in(spark, f"{data_root}/sf0.1")


def test_reporting_places_within_five_percent(reports):
    approx = rollups.reporting_places(reports)
    exact = (
        reports.where(F.col("location").isNotNull() & F.col("date").isNotNull() & ~F.col("location").isin(*PSEUDO_LOCATIONS))
        .groupBy("date")
        .agg(F.count_distinct("location").alias("exact"))
    )
    joined = exact.join(approx, "date", "full_outer").collect()
    assert joined and all(r["places"] is not None and r["exact"] is not None for r in joined)
    assert all(abs(r["places"] - r["exact"]) <= 0.05 * r["exact"] for r in joined)


def test_case_quantiles_within_one_percent_of_rank(reports):
    panel = build_panel(reports)
    got = {(r["continent"], r["year_month"]): r for r in rollups.case_quantiles_by_group(panel).collect()}
    rows = (
        panel.where("continent IS NOT NULL AND new_cases IS NOT NULL AND new_deaths IS NOT NULL")
        .groupBy("continent", F.date_format("date", "yyyy-MM").alias("ym"))
        .agg(F.sort_array(F.collect_list("new_cases")).alias("v"))
        .collect()
    )
    assert len(rows) == len(got)
    for r in rows:
        values, n = r["v"], len(r["v"])
        q = got[(r["continent"], r["ym"])]
        assert q["rows"] == n
        for p, col in ((0.5, "p50"), (0.9, "p90")):
            target = p * n
            ranks = [i + 1 for i, v in enumerate(values) if v == q[col]]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1
