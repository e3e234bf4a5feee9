"""Preset jobs over the daily panel: slices, monthly rollups and rankings.

Each job reads the raw report feed from the tables folder and builds the
panel on the way (see ``panelkit.operators.panel``); the dedupe prunes to the
columns the job reads and lets date and location filters reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.functions.measures import real_places
from panelkit.operators import ranking, rollups, slices
from panelkit.operators.panel import build_panel
from panelkit.plans.common import (
    DAY,
    FIRST_PLACE_SQL,
    MONTH,
    PANEL_SQL,
    PERIOD,
    PSEUDO_SQL,
    TOP_N,
    YEAR,
    PLACE,
)
from panelkit.sources.readers import reports_in
from panelkit.spec import measure_pair


def _panel(spark: SparkSession, tables_dir: str, columns=None) -> DataFrame:
    """The panel built from the feed; ``columns`` names what a job reads when
    it includes text columns, so the compact struct dedupe is used."""
    return build_panel(reports_in(spark, tables_dir), columns)


_GROUP_NEW = ("location", "date", "continent", "new_cases", "new_deaths")
_GROUP_TOTAL = ("location", "date", "continent", "total_cases", "total_deaths")


# ---------------------------------------------------------------- slices

SELECT_MEASURES_SQL = f"""WITH {PANEL_SQL}
SELECT location, date, new_cases AS cases, new_deaths AS deaths FROM panel
WHERE new_cases IS NOT NULL AND new_deaths IS NOT NULL"""


def select_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every complete place-day with new cases and deaths."""
    return slices.select_measures(_panel(spark, tables_dir))


ON_DATE_SQL = f"""WITH {PANEL_SQL}
SELECT location, date, new_cases AS cases, new_deaths AS deaths FROM panel
WHERE date = DATE '{DAY}' AND new_cases IS NOT NULL AND new_deaths IS NOT NULL"""


def on_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All locations' new cases and deaths on the preset date."""
    return slices.on_date(_panel(spark, tables_dir), DAY)


ON_DATE_ENTITY_SQL = f"""WITH {PANEL_SQL}
SELECT location, date, new_cases AS cases, new_deaths AS deaths FROM panel
WHERE date = DATE '{DAY}' AND location = {FIRST_PLACE_SQL} AND new_cases IS NOT NULL AND new_deaths IS NOT NULL"""


def on_date_entity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first real location's new cases and deaths on the preset date."""
    reports = reports_in(spark, tables_dir)
    place = PLACE
    return slices.on_date_entity(build_panel(reports), DAY, place)


PERIOD_SERIES_SQL = f"""WITH {PANEL_SQL}
SELECT location, date, new_cases AS cases, new_deaths AS deaths FROM panel
WHERE location = {FIRST_PLACE_SQL} AND date BETWEEN DATE '{PERIOD[0]}' AND DATE '{PERIOD[1]}'
AND new_cases IS NOT NULL AND new_deaths IS NOT NULL"""


def period_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first real location's daily series over the preset half-year."""
    reports = reports_in(spark, tables_dir)
    place = PLACE
    return slices.period_series(build_panel(reports), place, *PERIOD)


MONTH_DAILY_SQL = f"""WITH {PANEL_SQL}
SELECT location, date, new_cases AS cases, new_deaths AS deaths FROM panel
WHERE year(date) = {YEAR} AND month(date) = {MONTH} AND new_cases IS NOT NULL AND new_deaths IS NOT NULL"""


def month_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every location's daily rows in the preset month."""
    return slices.month_daily(_panel(spark, tables_dir), YEAR, MONTH)


MONTH_DAILY_ENTITY_SQL = f"""WITH {PANEL_SQL}
SELECT location, date, new_cases AS cases, new_deaths AS deaths FROM panel
WHERE year(date) = {YEAR} AND month(date) = {MONTH} AND location = {FIRST_PLACE_SQL}
AND new_cases IS NOT NULL AND new_deaths IS NOT NULL"""


def month_daily_entity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first real location's daily rows in the preset month."""
    reports = reports_in(spark, tables_dir)
    place = PLACE
    return slices.month_daily_entity(build_panel(reports), YEAR, MONTH, place)


CUMULATIVE_ON_DATE_SQL = f"""WITH {PANEL_SQL}
SELECT location, date, total_cases AS cases, total_deaths AS deaths FROM panel
WHERE date = DATE '{DAY}' AND total_cases IS NOT NULL AND total_deaths IS NOT NULL"""


def cumulative_on_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published cumulative totals of every location on the preset date."""
    return slices.cumulative_on_date(_panel(spark, tables_dir), DAY)


CUMULATIVE_AS_OF_SQL = f"""WITH {PANEL_SQL},
c AS (SELECT location, date, total_cases AS cases, total_deaths AS deaths,
        row_number() OVER (PARTITION BY location ORDER BY date DESC) AS rn
      FROM panel WHERE date <= DATE '{DAY}' AND total_cases IS NOT NULL AND total_deaths IS NOT NULL)
SELECT location, date, cases, deaths FROM c WHERE rn = 1"""


def cumulative_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each location's latest complete cumulative totals on or before the preset date."""
    return slices.cumulative_as_of(_panel(spark, tables_dir), DAY)


# ---------------------------------------------------------------- rollups

def _month_sql(agg: str) -> str:
    return f"""WITH {PANEL_SQL}
SELECT location, {agg}(new_cases) AS cases, {agg}(new_deaths) AS deaths FROM panel
WHERE year(date) = {YEAR} AND month(date) = {MONTH} AND new_cases IS NOT NULL AND new_deaths IS NOT NULL
GROUP BY location"""


MONTH_BY_ENTITY_SQL = _month_sql("sum")
MONTH_MEAN_BY_ENTITY_SQL = _month_sql("avg")


def month_by_entity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every location's total new cases and deaths in the preset month."""
    return rollups.month_by_entity(_panel(spark, tables_dir), YEAR, MONTH)


def month_mean_by_entity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every location's mean daily new cases and deaths in the preset month."""
    return rollups.month_by_entity(_panel(spark, tables_dir), YEAR, MONTH, mean=True)


MONTHLY_ALL_ENTITIES_SQL = f"""WITH {PANEL_SQL}
SELECT location, strftime(date, '%Y-%m') AS year_month, sum(new_cases) AS cases, sum(new_deaths) AS deaths,
       count(*) AS days
FROM panel WHERE new_cases IS NOT NULL AND new_deaths IS NOT NULL GROUP BY 1, 2"""


def monthly_all_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly totals for every location and month at once."""
    return rollups.monthly_all_entities(_panel(spark, tables_dir))


MONTHLY_SERIES_SQL = f"""WITH {PANEL_SQL}
SELECT location, strftime(date, '%Y-%m') AS year_month, sum(new_cases) AS cases, sum(new_deaths) AS deaths
FROM panel WHERE location = {FIRST_PLACE_SQL} AND new_cases IS NOT NULL AND new_deaths IS NOT NULL
GROUP BY 1, 2 ORDER BY 2"""


def monthly_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first real location's monthly totals."""
    reports = reports_in(spark, tables_dir)
    place = PLACE
    return rollups.monthly_series(build_panel(reports), place)


MONTH_BY_GROUP_SQL = f"""WITH {PANEL_SQL}
SELECT continent, sum(new_cases) AS cases, sum(new_deaths) AS deaths FROM panel
WHERE year(date) = {YEAR} AND month(date) = {MONTH} AND continent IS NOT NULL
AND new_cases IS NOT NULL AND new_deaths IS NOT NULL GROUP BY continent"""


def month_by_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total new cases and deaths per continent in the preset month."""
    return rollups.month_by_group(_panel(spark, tables_dir, _GROUP_NEW), YEAR, MONTH)


GROUP_MONTHLY_SERIES_SQL = f"""WITH {PANEL_SQL}
SELECT continent, strftime(date, '%Y-%m') AS year_month, sum(new_cases) AS cases, sum(new_deaths) AS deaths
FROM panel WHERE continent IS NOT NULL AND new_cases IS NOT NULL AND new_deaths IS NOT NULL GROUP BY 1, 2"""


def group_monthly_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total new cases and deaths per continent for every month."""
    return rollups.group_monthly_series(_panel(spark, tables_dir, _GROUP_NEW))


CUMULATIVE_BY_GROUP_SQL = f"""WITH {PANEL_SQL}
SELECT continent, sum(total_cases) AS cases, sum(total_deaths) AS deaths FROM panel
WHERE date = DATE '{DAY}' AND continent IS NOT NULL AND total_cases IS NOT NULL AND total_deaths IS NOT NULL
GROUP BY continent"""


def cumulative_by_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum of published cumulative totals per continent on the preset date."""
    return rollups.cumulative_by_group(_panel(spark, tables_dir, _GROUP_TOTAL), DAY)


def approx_case_quantiles_by_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of daily new cases per continent and month."""
    return rollups.case_quantiles_by_group(_panel(spark, tables_dir, _GROUP_NEW))


def approx_reporting_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate number of real places delivering reports per date."""
    return rollups.reporting_places(reports_in(spark, tables_dir))


# ---------------------------------------------------------------- rankings

def month_ranking(panel: DataFrame, year: int, month: int, n: int, measure: str, most: bool, relative=False) -> DataFrame:
    """The N real locations with the most (or fewest) new cases or deaths in a month."""
    totals = rollups.month_by_entity(real_places(panel), year, month, relative=relative)
    ranked = ranking.rank_entities(totals.select("location", F.col(measure).alias("value")), "value", n, descending=most)
    return ranked


def cumulative_ranking(panel: DataFrame, day, n: int, measure: str, most: bool, relative=False) -> DataFrame:
    """The N real locations with the highest (or lowest) published totals on a date."""
    totals = slices.cumulative_on_date(real_places(panel), day, relative=relative)
    return ranking.rank_entities(totals.select("location", F.col(measure).alias("value")), "value", n, descending=most)


def _rank_sql(source: str, measure: str, most: bool) -> str:
    order = "DESC" if most else "ASC"
    if source == "month":
        cases, deaths = measure_pair()
        col = cases if measure == "cases" else deaths
        return f"""WITH {PANEL_SQL}
SELECT location, sum({col}) AS value FROM panel
WHERE year(date) = {YEAR} AND month(date) = {MONTH} AND location NOT IN {PSEUDO_SQL}
AND new_cases IS NOT NULL AND new_deaths IS NOT NULL
GROUP BY location ORDER BY value {order}, location LIMIT {TOP_N}"""
    col = "total_cases" if measure == "cases" else "total_deaths"
    return f"""WITH {PANEL_SQL}
SELECT location, {col} AS value FROM panel
WHERE date = DATE '{DAY}' AND location NOT IN {PSEUDO_SQL}
AND total_cases IS NOT NULL AND total_deaths IS NOT NULL
ORDER BY value {order}, location LIMIT {TOP_N}"""


MONTH_MOST_CASES_SQL = _rank_sql("month", "cases", True)
MONTH_FEWEST_CASES_SQL = _rank_sql("month", "cases", False)
MONTH_MOST_DEATHS_SQL = _rank_sql("month", "deaths", True)
MONTH_FEWEST_DEATHS_SQL = _rank_sql("month", "deaths", False)
CUMULATIVE_MOST_CASES_SQL = _rank_sql("day", "cases", True)
CUMULATIVE_FEWEST_CASES_SQL = _rank_sql("day", "cases", False)
CUMULATIVE_MOST_DEATHS_SQL = _rank_sql("day", "deaths", True)
CUMULATIVE_FEWEST_DEATHS_SQL = _rank_sql("day", "deaths", False)


def month_fewest_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five real locations with the fewest new cases in the preset month."""
    return month_ranking(_panel(spark, tables_dir), YEAR, MONTH, TOP_N, "cases", most=False)


def month_most_deaths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five real locations with the most new deaths in the preset month."""
    return month_ranking(_panel(spark, tables_dir), YEAR, MONTH, TOP_N, "deaths", most=True)


def month_fewest_deaths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five real locations with the fewest new deaths in the preset month."""
    return month_ranking(_panel(spark, tables_dir), YEAR, MONTH, TOP_N, "deaths", most=False)


def cumulative_most_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five real locations with the highest published total cases on the preset date."""
    return cumulative_ranking(_panel(spark, tables_dir), DAY, TOP_N, "cases", most=True)


def cumulative_fewest_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five real locations with the lowest published total cases on the preset date."""
    return cumulative_ranking(_panel(spark, tables_dir), DAY, TOP_N, "cases", most=False)


def cumulative_most_deaths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five real locations with the highest published total deaths on the preset date."""
    return cumulative_ranking(_panel(spark, tables_dir), DAY, TOP_N, "deaths", most=True)


def cumulative_fewest_deaths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five real locations with the lowest published total deaths on the preset date."""
    return cumulative_ranking(_panel(spark, tables_dir), DAY, TOP_N, "deaths", most=False)
