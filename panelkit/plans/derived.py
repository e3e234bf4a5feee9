"""Preset jobs that recompute measures from the daily counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.functions.measures import real_places
from panelkit.operators import derived
from panelkit.operators.panel import build_panel
from panelkit.operators.slices import select_measures
from panelkit.plans.common import PANEL_SQL, PSEUDO_SQL
from panelkit.sources.readers import reports_in


def _panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_panel(reports_in(spark, tables_dir))


FILL_GAP_DAYS_SQL = f"""WITH {PANEL_SQL},
b AS (SELECT location, min(date) AS lo, max(date) AS hi FROM panel GROUP BY location),
d AS (SELECT location, unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS date FROM b)
SELECT d.location, d.date, CASE WHEN p.location IS NULL THEN 0.0 ELSE p.new_cases END AS new_cases,
       CASE WHEN p.location IS NULL THEN 0.0 ELSE p.new_deaths END AS new_deaths, p.location IS NULL AS filled
FROM d LEFT JOIN panel AS p ON d.location = p.location AND d.date = p.date"""


def fill_gap_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every location's days between its first and last report, gaps as zero."""
    return derived.fill_gap_days(_panel(spark, tables_dir))


RUNNING_TOTAL_SQL = f"""WITH {PANEL_SQL}
SELECT location, date,
  sum(new_cases) OVER (PARTITION BY location ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_cases,
  sum(new_deaths) OVER (PARTITION BY location ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_deaths
FROM panel"""


def running_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative new cases and deaths recomputed per location."""
    return derived.running_total(_panel(spark, tables_dir))


SMOOTHED_MEASURES_SQL = f"""WITH {PANEL_SQL}
SELECT location, date,
  avg(new_cases) OVER (PARTITION BY location ORDER BY date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS smoothed_cases,
  avg(new_deaths) OVER (PARTITION BY location ORDER BY date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS smoothed_deaths
FROM panel"""


def smoothed_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven-day trailing means of new cases and deaths per location and day."""
    return derived.smoothed(_panel(spark, tables_dir))


def _pm(c: str) -> str:
    return f"CASE WHEN population = 0 THEN NULL ELSE {c} * 1000000.0 / population END"


PER_MILLION_SQL = f"""WITH {PANEL_SQL}
SELECT location, date, {_pm('new_cases')} AS new_cases_pm, {_pm('new_deaths')} AS new_deaths_pm,
       {_pm('total_cases')} AS total_cases_pm, {_pm('total_deaths')} AS total_deaths_pm FROM panel"""


def per_million(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New and cumulative counts per million of the row's population."""
    return derived.per_million(_panel(spark, tables_dir))


WORLD_ROWS_SQL = f"""WITH {PANEL_SQL}
SELECT 'World' AS location, CAST(NULL AS VARCHAR) AS continent, date, sum(new_cases) AS new_cases,
       sum(new_deaths) AS new_deaths, count(*) AS places
FROM panel WHERE location NOT IN {PSEUDO_SQL} GROUP BY date"""


def world_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A world series per date summed over the real places."""
    return derived.world_rows(_panel(spark, tables_dir))


EPIDEMIC_PEAKS_SQL = f"""WITH {PANEL_SQL},
p AS (SELECT location, date, new_cases_smoothed_per_million AS c, new_deaths_smoothed_per_million AS d FROM panel
      WHERE location NOT IN ('World', 'International')),
m AS (SELECT * FROM p WHERE c IS NOT NULL AND d IS NOT NULL)
SELECT location, max(c) AS peak_cases, arg_max(date, (c, -date_diff('day', DATE '2000-01-01', date))) AS peak_cases_date,
       max(d) AS peak_deaths, arg_max(date, (d, -date_diff('day', DATE '2000-01-01', date))) AS peak_deaths_date
FROM m GROUP BY location"""


def epidemic_peaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each real location's highest smoothed daily cases and deaths per million, with the first date of each."""
    panel = real_places(build_panel(reports_in(spark, tables_dir)))
    rows = select_measures(panel, smoothed=True, relative=True)
    earliest = -F.unix_date("date")

    def peak(measure: str) -> list:
        return [F.max(measure).alias(f"peak_{measure}"), F.max_by("date", F.struct(measure, earliest)).alias(f"peak_{measure}_date")]

    return rows.groupBy("location").agg(*peak("cases"), *peak("deaths"))
