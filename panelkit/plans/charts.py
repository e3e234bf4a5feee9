"""Preset chart-data jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelkit.functions.calendar import MONTH_NAMES
from panelkit.operators import chartdata as cd
from panelkit.operators import indicators as ind
from panelkit.operators import rollups, slices
from panelkit.operators.panel import build_panel, keyed
from panelkit.plans.common import FIRST_PLACE_SQL, GROUP_N, INDICATOR, MONTH, PANEL_SQL, PERIOD, YEAR, PLACE
from panelkit.sources.readers import reports_in

_MONTHS_SQL = "[" + ", ".join(f"'{m}'" for m in MONTH_NAMES) + "]"

LINE_SERIES_SQL = f"""WITH {PANEL_SQL},
p AS (SELECT date, new_cases AS cases, new_deaths AS deaths FROM panel
      WHERE location = {FIRST_PLACE_SQL} AND date BETWEEN DATE '{PERIOD[0]}' AND DATE '{PERIOD[1]}'
      AND new_cases IS NOT NULL AND new_deaths IS NOT NULL)
SELECT 'cases' AS series, date, cases AS value FROM p UNION ALL SELECT 'deaths', date, deaths FROM p
ORDER BY series, date"""


def line_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first real location's daily cases and deaths as a long chart table."""
    reports = reports_in(spark, tables_dir)
    place = PLACE
    return cd.line_series(slices.period_series(build_panel(reports), place, *PERIOD))


MONTHLY_BARS_SQL = f"""WITH {PANEL_SQL},
m AS (SELECT strftime(date, '%Y-%m') AS year_month, sum(new_cases) AS cases, sum(new_deaths) AS deaths
      FROM panel WHERE location = {FIRST_PLACE_SQL} AND new_cases IS NOT NULL AND new_deaths IS NOT NULL GROUP BY 1),
l AS (SELECT *, {_MONTHS_SQL}[CAST(substr(year_month, 6, 2) AS INTEGER)] || ' ' || substr(year_month, 1, 4) AS label FROM m)
SELECT year_month, label, 'cases' AS series, cases AS value FROM l
UNION ALL SELECT year_month, label, 'deaths', deaths FROM l ORDER BY year_month, series"""


def monthly_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first real location's monthly totals with English month labels."""
    reports = reports_in(spark, tables_dir)
    place = PLACE
    return cd.monthly_bars(rollups.monthly_series(build_panel(reports), place))


CATEGORY_BARS_SQL = f"""WITH {PANEL_SQL},
v AS (SELECT DISTINCT continent, location, {INDICATOR} AS value FROM panel WHERE {INDICATOR} IS NOT NULL AND continent IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY continent ORDER BY value DESC, location) AS pos FROM v)
SELECT continent AS facet, CAST(pos AS INTEGER) AS position, location AS category, '{INDICATOR}' AS series, value
FROM r WHERE pos <= {GROUP_N}"""


def category_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars of the three highest GDP per capita values per continent."""
    panel = build_panel(reports_in(spark, tables_dir), ("location", "date", "continent", INDICATOR))
    ranked = ind.top_per_continent(panel, INDICATOR, GROUP_N, highest=True, position="position")
    return cd.category_bars(ranked, INDICATOR)


SHARE_OF_TOTAL_SQL = f"""WITH {PANEL_SQL},
g AS (SELECT continent, sum(new_cases) AS cases, sum(new_deaths) AS deaths FROM panel
      WHERE year(date) = {YEAR} AND month(date) = {MONTH} AND continent IS NOT NULL
      AND new_cases IS NOT NULL AND new_deaths IS NOT NULL GROUP BY continent),
t AS (SELECT sum(cases) AS tc, sum(deaths) AS td FROM g)
SELECT continent, CASE WHEN tc = 0 THEN NULL ELSE round(100.0 * cases / tc, 2) END AS cases_pct,
       CASE WHEN td = 0 THEN NULL ELSE round(100.0 * deaths / td, 2) END AS deaths_pct FROM g, t"""


def share_of_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each continent's percentage of the preset month's new cases and deaths."""
    panel = build_panel(reports_in(spark, tables_dir), ("location", "date", "continent", "new_cases", "new_deaths"))
    return cd.share_of_total(rollups.month_by_group(panel, YEAR, MONTH))


CALENDAR_LABELS_SQL = f"""SELECT DISTINCT year(date) AS year, month(date) AS month, strftime(date, '%Y-%m') AS year_month,
  {_MONTHS_SQL}[month(date)] || ' ' || CAST(year(date) AS VARCHAR) AS label
FROM daily_reports WHERE location IS NOT NULL AND date IS NOT NULL"""


def calendar_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar keys and labels of every month present in the panel.

    The panel holds a row for every keyed (location, date) of the feed, so
    its months are the months of the keyed feed rows: no dedupe is needed.
    """
    return cd.calendar_labels(keyed(reports_in(spark, tables_dir)).select("date"))


