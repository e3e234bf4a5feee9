"""Preset comparisons of the first two real locations by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelkit.operators import compare
from panelkit.operators.panel import build_panel
from panelkit.plans.common import FIRST_PLACE_SQL, MONTH, PANEL_SQL, PERIOD, SECOND_PLACE_SQL, YEAR, OTHER_PLACE, PLACE
from panelkit.sources.readers import reports_in


def _pair(where: str, kind: str = "new") -> str:
    def side(place: str, s: str) -> str:
        return (
            f"SELECT date, location AS location_{s}, {kind}_cases AS cases_{s}, {kind}_deaths AS deaths_{s} FROM panel "
            f"WHERE location = {place} AND {kind}_cases IS NOT NULL AND {kind}_deaths IS NOT NULL AND {where}"
        )

    return f"""WITH {PANEL_SQL}
SELECT a.date, location_1, cases_1, deaths_1, location_2, cases_2, deaths_2
FROM ({side(FIRST_PLACE_SQL, '1')}) AS a JOIN ({side(SECOND_PLACE_SQL, '2')}) AS b ON a.date = b.date ORDER BY a.date"""


COMPARE_PERIOD_SQL = _pair(f"date BETWEEN DATE '{PERIOD[0]}' AND DATE '{PERIOD[1]}'")
COMPARE_MONTH_SQL = _pair(f"year(date) = {YEAR} AND month(date) = {MONTH}")

COMPARE_MONTHLY_SQL = f"""WITH {PANEL_SQL},
m AS (SELECT location, strftime(date, '%Y-%m') AS year_month, sum(new_cases) AS cases, sum(new_deaths) AS deaths
      FROM panel WHERE new_cases IS NOT NULL AND new_deaths IS NOT NULL GROUP BY 1, 2)
SELECT a.year_month, a.location AS location_1, a.cases AS cases_1, a.deaths AS deaths_1,
       b.location AS location_2, b.cases AS cases_2, b.deaths AS deaths_2
FROM m AS a JOIN m AS b ON a.year_month = b.year_month
WHERE a.location = {FIRST_PLACE_SQL} AND b.location = {SECOND_PLACE_SQL} ORDER BY a.year_month"""


def compare_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first two real locations day by day over the preset half-year."""
    reports = reports_in(spark, tables_dir)
    first, second = PLACE, OTHER_PLACE
    return compare.compare_period(build_panel(reports), first, second, *PERIOD)


COMPARE_PERIOD_TOTALS_SQL = _pair("true", "total")


def compare_period_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two locations' published cumulative cases and deaths on every date that both report."""
    return compare.compare_period(build_panel(reports_in(spark, tables_dir)), PLACE, OTHER_PLACE, totals=True)


def compare_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first two real locations day by day in the preset month."""
    reports = reports_in(spark, tables_dir)
    first, second = PLACE, OTHER_PLACE
    return compare.compare_month(build_panel(reports), YEAR, MONTH, first, second)


def compare_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first two real locations' monthly totals side by side."""
    reports = reports_in(spark, tables_dir)
    first, second = PLACE, OTHER_PLACE
    return compare.compare_monthly(build_panel(reports), first, second)
