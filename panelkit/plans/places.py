"""Preset jobs that bring the sources' place names together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelkit.operators import places
from panelkit.operators.panel import build_panel
from panelkit.plans.common import PANEL_SQL
from panelkit.plans.survey import SURVEY_LONG_SQL
from panelkit.plans.yearly import YEARLY_LONG_SQL
from panelkit.sources.readers import aliases_in, countries_in, reports_in, survey_in, yearly_in

_RESOLVED_SQL = """names AS (SELECT 'yearly' AS source, country AS spelling FROM doctors_yearly UNION SELECT 'survey', name FROM vaccine_survey),
resolved AS (SELECT source, spelling, coalesce(c.name, a.name) AS place,
    CASE WHEN c.name IS NOT NULL THEN 'exact' WHEN a.name IS NOT NULL THEN 'alias' ELSE 'none' END AS match
  FROM names LEFT JOIN countries AS c ON c.name = spelling
  LEFT JOIN (SELECT DISTINCT alias, name FROM place_aliases WHERE name IN (SELECT name FROM countries)) AS a ON a.alias = spelling)"""
RESOLVE_PLACE_NAMES_SQL = f"WITH {_RESOLVED_SQL} SELECT * FROM resolved"


def resolve_place_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every country spelling of the yearly series and the survey with its place."""
    return places.resolve_place_names(*(read(spark, tables_dir) for read in (yearly_in, survey_in, countries_in, aliases_in)))


def _newest_sql(source: str, rows: str, value: str) -> str:
    return f"""(SELECT DISTINCT ON (place) place, year, {value} AS value FROM {rows} JOIN resolved ON spelling = location AND source = '{source}'
  WHERE place IS NOT NULL ORDER BY place, year DESC, match = 'exact' DESC, spelling)"""


PLACE_PROFILES_SQL = f"""WITH {PANEL_SQL}, {YEARLY_LONG_SQL}, {SURVEY_LONG_SQL}, {_RESOLVED_SQL},
agree AS (SELECT * FROM survey WHERE topic = 'importance' AND answer = 'strongly agree'),
p AS (SELECT location, arg_max(continent, date) AS continent, arg_max(gdp_per_capita, date) AS gdp_per_capita,
        arg_max(total_deaths_per_million, date) AS total_deaths_per_million FROM panel GROUP BY 1)
SELECT c.name, c.region, p.continent, p.gdp_per_capita, p.total_deaths_per_million, d.year AS doctors_year, d.value AS doctors_per_thousand,
  s.year AS survey_year, s.value AS importance_strongly_agree
FROM countries AS c LEFT JOIN p ON p.location = c.name LEFT JOIN {_newest_sql("yearly", "yearly", "value")} AS d ON d.place = c.name
LEFT JOIN {_newest_sql("survey", "agree", "pct")} AS s ON s.place = c.name"""


def place_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One profile for each place of the geography, differing spellings resolved."""
    panel = build_panel(reports_in(spark, tables_dir))
    return places.place_profiles(panel, *(read(spark, tables_dir) for read in (yearly_in, survey_in, countries_in, aliases_in)))
