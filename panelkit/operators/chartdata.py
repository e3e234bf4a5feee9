"""Chart-ready tables: each chart's data as a long DataFrame, drawn elsewhere."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.functions.calendar import label_of_year_month, month_label, year_month


def line_series(series: DataFrame, measures: Sequence[str] = ("cases", "deaths")) -> DataFrame:
    """``(series, date, value)`` for one or more measures, ordered by series then date."""
    long = series.unpivot("date", list(measures), "series", "value")
    return long.select("series", "date", "value").orderBy("series", "date")


def monthly_bars(monthly: DataFrame, measures: Sequence[str] = ("cases", "deaths")) -> DataFrame:
    """``(year_month, label, series, value)`` with English month labels."""
    long = monthly.unpivot("year_month", list(measures), "series", "value")
    return long.select("year_month", label_of_year_month(F.col("year_month")).alias("label"), "series", "value").orderBy(
        "year_month", "series"
    )


def category_bars(ranked: DataFrame, series_name: str, facet: str = "continent", category: str = "location") -> DataFrame:
    """``(facet, position, category, series, value)`` from a per-group ranking with positions."""
    return ranked.select(
        F.col(facet).alias("facet"),
        F.col("position").cast("int").alias("position"),
        F.col(category).alias("category"),
        F.lit(series_name).alias("series"),
        F.col("value"),
    )


def share_of_total(groups: DataFrame, key: str = "continent", measures: Sequence[str] = ("cases", "deaths")) -> DataFrame:
    """Each group's percentage of the total, rounded half up to 2 decimals; null on a zero total.

    ``groups`` holds one row per group (a handful of continents), so the
    totals are a window over all of its rows in one partition.
    """
    everything = Window.partitionBy()
    return groups.select(
        key,
        *[
            F.round(F.try_divide(F.lit(100.0) * F.col(m), F.sum(m).over(everything)), 2).alias(f"{m}_pct")
            for m in measures
        ],
    )


def calendar_labels(dates: DataFrame, column: str = "date") -> DataFrame:
    """One row per calendar month present: year, month, ``yyyy-MM`` key and English label."""
    months = dates.select(F.trunc(column, "MM").alias("m")).where(F.col("m").isNotNull()).distinct()
    return months.select(
        F.year("m").alias("year"),
        F.month("m").alias("month"),
        year_month("m").alias("year_month"),
        month_label(F.year("m"), F.month("m")).alias("label"),
    )


def cluster_projections(assignments: DataFrame, features: Sequence[str]) -> DataFrame:
    """Labelled points for every pair and triple of features, in one pass.

    Each location row expands (``inline`` over an array of structs) into one
    row per projection; ``z`` is null for pairs.
    """
    projections = list(combinations(features, 2)) + list(combinations(features, 3))
    structs = [
        F.struct(
            F.lit("|".join(p)).alias("projection"),
            F.col(p[0]).cast("double").alias("x"),
            F.col(p[1]).cast("double").alias("y"),
            (F.col(p[2]).cast("double") if len(p) == 3 else F.lit(None).cast("double")).alias("z"),
        )
        for p in projections
    ]
    exploded = assignments.select("location", "cluster", F.inline(F.array(*structs)))
    return exploded.select("projection", "location", "cluster", "x", "y", "z")
