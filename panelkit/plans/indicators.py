"""Preset jobs over the indicators carried on the panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelkit.operators import indicators as ind
from panelkit.operators.panel import build_panel
from panelkit.plans.common import FIRST_PLACE_SQL, GROUP_N, INDICATOR, PANEL_SQL, PSEUDO_SQL, TOP_N, PLACE
from panelkit.sources.readers import reports_in
from panelkit.spec import DEMOGRAPHIC, ECONOMIC, INDICATOR_CHOICES


def _panel(spark: SparkSession, tables_dir: str, columns=None) -> DataFrame:
    return build_panel(reports_in(spark, tables_dir), columns)


I = INDICATOR
_GROUPED = ("location", "date", "continent", I)

INDICATOR_ENTITY_SQL = f"""WITH {PANEL_SQL}
SELECT DISTINCT location, {I} AS value FROM panel WHERE location = {FIRST_PLACE_SQL}"""


def indicator_entity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first real location's distinct GDP per capita values, null included."""
    reports = reports_in(spark, tables_dir)
    place = PLACE
    return ind.indicator_entity(build_panel(reports), I, place)


INDICATOR_ALL_SQL = f"""WITH {PANEL_SQL}
SELECT DISTINCT location, {I} AS value FROM panel
WHERE {I} IS NOT NULL AND location NOT IN {PSEUDO_SQL} ORDER BY location, value"""


def indicator_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every real location's distinct GDP per capita values."""
    return ind.indicator_all(_panel(spark, tables_dir), I)


INDICATOR_LATEST_ALL_SQL = f"""WITH {PANEL_SQL}
SELECT location, arg_max({I}, date) AS value FROM panel
WHERE {I} IS NOT NULL AND location NOT IN {PSEUDO_SQL} GROUP BY location"""


def indicator_latest_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every real location's latest GDP per capita."""
    return ind.indicator_latest_all(_panel(spark, tables_dir), I)


def _top_sql(order: str) -> str:
    return f"""WITH {PANEL_SQL}
SELECT location, value FROM (SELECT DISTINCT location, {I} AS value FROM panel
WHERE {I} IS NOT NULL AND location NOT IN {PSEUDO_SQL}) AS v ORDER BY value {order}, location LIMIT {TOP_N}"""


INDICATOR_TOP_SQL = _top_sql("DESC")
INDICATOR_BOTTOM_SQL = _top_sql("ASC")


def indicator_top(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five highest GDP per capita values among real locations."""
    return ind.indicator_top(_panel(spark, tables_dir), I, TOP_N)


def indicator_bottom(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five lowest GDP per capita values among real locations."""
    return ind.indicator_bottom(_panel(spark, tables_dir), I, TOP_N)


INDICATOR_GROUP_STATS_SQL = f"""WITH {PANEL_SQL},
v AS (SELECT DISTINCT continent, location, {I} AS value FROM panel WHERE {I} IS NOT NULL AND continent IS NOT NULL)
SELECT continent, avg(value) AS mean, min(value) AS min, max(value) AS max FROM v GROUP BY continent"""


def indicator_group_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, minimum and maximum GDP per capita per continent."""
    return ind.indicator_group_stats(_panel(spark, tables_dir, _GROUPED), I)


def _per_group_sql(order: str) -> str:
    return f"""WITH {PANEL_SQL},
v AS (SELECT DISTINCT continent, location, {I} AS value FROM panel WHERE {I} IS NOT NULL AND continent IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY continent ORDER BY value {order}, location) AS pos FROM v)
SELECT continent, location, value FROM r WHERE pos <= {GROUP_N}"""


TOP_PER_GROUP_SQL = _per_group_sql("DESC")
BOTTOM_PER_GROUP_SQL = _per_group_sql("ASC")


def top_per_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three locations with the highest GDP per capita in each continent."""
    return ind.top_per_continent(_panel(spark, tables_dir, _GROUPED), I, GROUP_N, highest=True)


def bottom_per_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three locations with the lowest GDP per capita in each continent."""
    return ind.top_per_continent(_panel(spark, tables_dir, _GROUPED), I, GROUP_N, highest=False)


def _profile_sql(cols) -> str:
    return f"""WITH {PANEL_SQL}
SELECT DISTINCT location, {', '.join(cols)} FROM panel WHERE location = {FIRST_PLACE_SQL}"""


def _group_means_sql(cols, order: str = "") -> str:
    present = " AND ".join(f"{c} IS NOT NULL" for c in ("continent", *cols))
    means = ", ".join(f"avg({c}) AS {c}" for c in cols)
    return f"""WITH {PANEL_SQL},
v AS (SELECT DISTINCT continent, location, {', '.join(cols)} FROM panel WHERE {present})
SELECT continent, {means} FROM v GROUP BY continent {order}"""


ECONOMIC_PROFILE_SQL = _profile_sql(ECONOMIC)
POPULATION_PROFILE_SQL = _profile_sql(DEMOGRAPHIC)
ECONOMIC_BY_GROUP_SQL = _group_means_sql(
    ECONOMIC, "ORDER BY gdp_per_capita DESC, extreme_poverty ASC, human_development_index DESC"
)
POPULATION_BY_GROUP_SQL = _group_means_sql(DEMOGRAPHIC)


def economic_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first real location's distinct economic indicator combinations."""
    reports = reports_in(spark, tables_dir)
    place = PLACE
    return ind.economic_profile(build_panel(reports), place)


def population_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first real location's distinct demographic indicator combinations."""
    reports = reports_in(spark, tables_dir)
    place = PLACE
    return ind.population_profile(build_panel(reports), place)


def economic_by_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Continent means of the economic indicators."""
    columns = ["location", "date", "continent", *ECONOMIC]
    return ind.economic_by_group(build_panel(reports_in(spark, tables_dir), columns=columns))


def population_by_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Continent means of the demographic indicators."""
    columns = ["location", "date", "continent", *DEMOGRAPHIC]
    return ind.population_by_group(build_panel(reports_in(spark, tables_dir), columns=columns))


def _labels_sql() -> str:
    parts = []
    for name, label in ind.INDICATOR_LABELS:
        parts.append(
            f"SELECT location, '{name}' AS indicator, '{label}' AS label, arg_max({name}, date) AS value "
            f"FROM panel WHERE {name} IS NOT NULL AND location NOT IN {PSEUDO_SQL} GROUP BY location"
        )
    return f"WITH {PANEL_SQL} " + " UNION ALL ".join(parts)


INDICATOR_LABELS_SQL = _labels_sql()


def indicator_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each real location's latest indicator values with display names.

    Sixteen value columns travel through the dedupe as one struct, which
    shuffles one ordering key per row instead of one per column.
    """
    columns = ["location", "date", *INDICATOR_CHOICES]
    return ind.indicator_labels(build_panel(reports_in(spark, tables_dir), columns=columns))
