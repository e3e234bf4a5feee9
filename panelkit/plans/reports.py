"""Preset monthly reports and correlations."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from panelkit.operators import reports
from panelkit.operators.panel import build_panel
from panelkit.plans.common import PANEL_SQL, PSEUDO_SQL
from panelkit.plans.daily import MONTHLY_ALL_ENTITIES_SQL
from panelkit.session import shared_dir
from panelkit.sources.readers import reports_in
from panelkit.sources.sinks import read_result_csv, write_result_csv
from panelkit.spec import INDICATORS

PUBLISHED = dt.datetime(2022, 1, 1, tzinfo=dt.timezone.utc)

MONTHLY_REPORT_SQL = f"""WITH {PANEL_SQL},
m AS (SELECT location, date_trunc('month', date) AS month, sum(new_cases) AS cases, sum(new_deaths) AS deaths
      FROM panel WHERE new_cases IS NOT NULL AND new_deaths IS NOT NULL AND location NOT IN {PSEUDO_SQL} GROUP BY 1, 2),
c AS (SELECT location, arg_max(continent, date) AS continent FROM panel WHERE continent IS NOT NULL GROUP BY 1),
t AS (SELECT m.*, c.continent, p.cases AS previous_cases FROM m LEFT JOIN c ON c.location = m.location
      LEFT JOIN m AS p ON p.location = m.location AND p.month + INTERVAL 1 MONTH = m.month)
SELECT location, strftime(month, '%Y-%m') AS year_month, continent, cases, deaths, previous_cases,
  CASE WHEN previous_cases > 0 THEN 100 * (cases - previous_cases) / previous_cases END AS change_pct,
  CASE WHEN continent IS NOT NULL THEN
    1 + (SELECT count(*) FROM t AS o WHERE o.continent = t.continent AND o.month = t.month AND o.cases > t.cases) END AS rank_in_continent
FROM t"""


def monthly_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The situation report of every month, also saved as a headered CSV result that replaces the earlier one."""
    report = reports.monthly_report(build_panel(reports_in(spark, tables_dir)))
    root = f"{shared_dir(spark)}/panelkit/results/monthly_report"
    return read_result_csv(spark, root, report.schema, write_result_csv(report, root))


_AS_PUBLISHED_SQL = MONTHLY_ALL_ENTITIES_SQL.replace("WHERE location IS NOT NULL", f"WHERE reported_at <= TIMESTAMPTZ '{PUBLISHED.isoformat()}' AND location IS NOT NULL")
RESTATED_MONTHS_SQL = f"""SELECT b.location, b.year_month, b.cases AS cases_before, n.cases AS cases_now, b.deaths AS deaths_before, n.deaths AS deaths_now,
  b.days AS days_before, n.days AS days_now
FROM ({_AS_PUBLISHED_SQL}) AS b LEFT JOIN ({MONTHLY_ALL_ENTITIES_SQL}) AS n USING (location, year_month)
WHERE n.days IS NULL OR n.days <> b.days OR abs(n.cases - b.cases) > 1e-9 * greatest(abs(n.cases), abs(b.cases))
  OR abs(n.deaths - b.deaths) > 1e-9 * greatest(abs(n.deaths), abs(b.deaths))"""


def restated_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly totals that deliveries after the start of 2022 have changed."""
    return reports.restated_months(reports_in(spark, tables_dir), PUBLISHED)


INDICATOR_CORRELATIONS_SQL = f"WITH {PANEL_SQL} " + " UNION ALL ".join(
    f"""SELECT '{i}' AS indicator, '{o}' AS outcome, count(*) AS locations,
  CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM (SELECT arg_max({i}, date) AS x, arg_max({o}, date) AS y FROM panel
      WHERE {i} IS NOT NULL AND {o} IS NOT NULL AND location NOT IN {PSEUDO_SQL} GROUP BY location)"""
    for i in INDICATORS
    for o in reports.OUTCOMES
)


def indicator_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How strongly each indicator goes along with cases and deaths per million."""
    return reports.indicator_correlations(build_panel(reports_in(spark, tables_dir)))
