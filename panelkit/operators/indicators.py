"""Indicator queries: per-place attributes carried on every daily row.

An indicator is per place but repeated on each of its daily rows, so a place
whose value changed carries several values. "Distinct" queries keep each
(location, value) or (continent, location, value) once, and count every
distinct value; "latest" queries keep the value of the newest dated row.
Both reduce the panel with partial aggregates before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.functions.measures import all_present, real_places
from panelkit.operators.ranking import rank_entities, top_per_group
from panelkit.spec import DEMOGRAPHIC, ECONOMIC, INDICATOR_CHOICES, PSEUDO_LOCATIONS, check_indicator

# Display names of the indicator choices, in column order.
INDICATOR_LABELS = (
    ("stringency_index", "Stringency index"),
    ("population", "Population"),
    ("population_density", "Population density"),
    ("median_age", "Median age"),
    ("aged_65_older", "Population older than 65"),
    ("aged_70_older", "Population older than 70"),
    ("gdp_per_capita", "Gdp per capita"),
    ("extreme_poverty", "Extreme poverty "),
    ("cardiovasc_death_rate", "Cardiovacular death rate"),
    ("diabetes_prevalence", "Diabetes prevalence"),
    ("female_smokers", "Female smokers"),
    ("male_smokers", "Male smokers"),
    ("handwashing_facilities", "Handwashing facilities"),
    ("hospital_beds_per_thousand", "Hospital beds per thousand"),
    ("life_expectancy", "Life expectancy"),
    ("human_development_index", "Development index"),
)


def indicator_entity(panel: DataFrame, indicator: str, location: str) -> DataFrame:
    """One location's distinct values of an indicator, a null value included."""
    check_indicator(indicator)
    rows = panel.where(F.col("location") == F.lit(location))
    return rows.select("location", F.col(indicator).alias("value")).distinct()


def location_values(
    panel: DataFrame, indicator: str, excluded: Sequence[str] = PSEUDO_LOCATIONS, latest: bool = False
) -> DataFrame:
    """Distinct (location, value) pairs of an indicator among real places.

    With ``latest`` each place gives only its newest non-null value.
    """
    if latest:
        return indicator_latest_all(panel, indicator, excluded)
    check_indicator(indicator)
    rows = real_places(panel, excluded).where(F.col(indicator).isNotNull())
    return rows.select("location", F.col(indicator).alias("value")).distinct()


def indicator_all(panel: DataFrame, indicator: str) -> DataFrame:
    """Every real location's distinct non-null values, ordered by location then value."""
    return location_values(panel, indicator).orderBy("location", "value")


def indicator_latest_all(panel: DataFrame, indicator: str, excluded: Sequence[str] = PSEUDO_LOCATIONS) -> DataFrame:
    """Every real location's value on its latest dated row where it is present."""
    check_indicator(indicator)
    rows = real_places(panel, excluded).where(F.col(indicator).isNotNull())
    return rows.groupBy("location").agg(F.max_by(indicator, "date").alias("value"))


def indicator_top(panel: DataFrame, indicator: str, n: int, latest: bool = False) -> DataFrame:
    """The N highest distinct (location, value) pairs, ties by location."""
    return rank_entities(location_values(panel, indicator, latest=latest), "value", n, descending=True)


def indicator_bottom(panel: DataFrame, indicator: str, n: int, latest: bool = False) -> DataFrame:
    """The N lowest distinct (location, value) pairs, ties by location."""
    return rank_entities(location_values(panel, indicator, latest=latest), "value", n, descending=False)


def group_values(panel: DataFrame, indicator: str, latest: bool = False) -> DataFrame:
    """(continent, location, value) rows of an indicator with continent present.

    By default every distinct triple counts; with ``latest`` each location
    gives one triple, from its newest row where both are present.
    """
    check_indicator(indicator)
    rows = panel.where(F.col(indicator).isNotNull() & F.col("continent").isNotNull())
    if latest:
        last = rows.groupBy("location").agg(F.max_by(F.struct("continent", indicator), "date").alias("r"))
        return last.select(F.col("r.continent").alias("continent"), "location", F.col("r")[indicator].alias("value"))
    return rows.select("continent", "location", F.col(indicator).alias("value")).distinct()


def indicator_group_stats(panel: DataFrame, indicator: str, latest: bool = False) -> DataFrame:
    """Unweighted mean, minimum and maximum of an indicator per continent."""
    values = group_values(panel, indicator, latest)
    return values.groupBy("continent").agg(
        F.avg("value").alias("mean"), F.min("value").alias("min"), F.max("value").alias("max")
    )


def top_per_continent(
    panel: DataFrame, indicator: str, n: int, highest: bool = True, position: str | None = None, latest: bool = False
) -> DataFrame:
    """The N highest (or lowest) value rows within each continent."""
    values = group_values(panel, indicator, latest)
    return top_per_group(values, "continent", "value", n, descending=highest, position=position)


def profile(panel: DataFrame, location: str, columns: Sequence[str]) -> DataFrame:
    """One location's distinct combinations of the given indicators, nulls kept."""
    rows = panel.where(F.col("location") == F.lit(location))
    return rows.select("location", *columns).distinct()


def group_means(panel: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Continent means over distinct (continent, location, values) rows having all values."""
    rows = panel.where(all_present(["continent", *columns]))
    distinct = rows.select("continent", "location", *columns).distinct()
    return distinct.groupBy("continent").agg(*[F.avg(c).alias(c) for c in columns])


def economic_profile(panel: DataFrame, location: str) -> DataFrame:
    return profile(panel, location, ECONOMIC)


def economic_by_group(panel: DataFrame) -> DataFrame:
    """Economic means per continent, richest first."""
    means = group_means(panel, ECONOMIC)
    return means.orderBy(
        F.col("gdp_per_capita").desc(), F.col("extreme_poverty").asc(), F.col("human_development_index").desc()
    )


def population_profile(panel: DataFrame, location: str) -> DataFrame:
    return profile(panel, location, DEMOGRAPHIC)


def population_by_group(panel: DataFrame) -> DataFrame:
    return group_means(panel, DEMOGRAPHIC)


def indicator_labels(panel: DataFrame, excluded: Sequence[str] = PSEUDO_LOCATIONS) -> DataFrame:
    """Long table of each real location's latest value of every indicator, with its label.

    One aggregate per location computes all sixteen latest values at once
    (``max_by`` ignores rows whose ordering is null, so each indicator takes
    its own newest non-null row); the unpivot runs after the aggregate, on one
    row per location.
    """
    names = [n for n, _ in INDICATOR_LABELS]
    assert tuple(names) == INDICATOR_CHOICES
    rows = real_places(panel, excluded)
    latest = rows.groupBy("location").agg(
        *[F.max_by(c, F.when(F.col(c).isNotNull(), F.col("date"))).alias(c) for c in names]
    )
    long = latest.unpivot("location", names, "indicator", "value").where(F.col("value").isNotNull())
    labels = F.create_map(*[F.lit(x) for pair in INDICATOR_LABELS for x in pair])
    return long.select("location", "indicator", F.element_at(labels, F.col("indicator")).alias("label"), "value")
