"""Measures recomputed from the daily counts: gap filling, running totals,
seven-day smoothing, per-million rates and a world series.

After the panel dedupe each location has at most one row per day, so a
window partitioned by location holds at most the length of the date span:
these windows stay bounded however many rows the feed has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.functions.measures import real_places
from panelkit.spec import PSEUDO_LOCATIONS


def fill_gap_days(panel: DataFrame, measures: Sequence[str] = ("new_cases", "new_deaths")) -> DataFrame:
    """One row per location and day between its first and last reported day.

    Each reported row looks ahead to the location's next reported day
    (``lead`` over a window by location) and expands, in one ``inline``, into
    itself plus the missing days before the next report with zero counts.
    One scan and one window shuffle of the panel, no join. Reported values are
    kept as they are, nulls included.
    """
    w = Window.partitionBy("location").orderBy("date")
    rows = panel.select("location", "date", *measures).withColumn("_next", F.lead("date").over(w))
    missing = F.when(
        F.datediff("_next", "date") > 1, F.sequence(F.date_add("date", 1), F.date_sub("_next", 1))
    ).otherwise(F.array().cast("array<date>"))
    reported = F.struct(F.col("date").alias("date"), *[F.col(m).cast("double").alias(m) for m in measures], F.lit(False).alias("filled"))
    entries = F.concat(
        F.array(reported),
        F.transform(
            missing,
            lambda d: F.struct(d.alias("date"), *[F.lit(0.0).alias(m) for m in measures], F.lit(True).alias("filled")),
        ),
    )
    return rows.select("location", F.inline(entries))


def running_total(panel: DataFrame) -> DataFrame:
    """Cumulative sums of the non-null new counts up to each date."""
    w = Window.partitionBy("location").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return panel.select(
        "location",
        "date",
        F.sum("new_cases").over(w).alias("running_cases"),
        F.sum("new_deaths").over(w).alias("running_deaths"),
    )


def smoothed(panel: DataFrame, days: int = 7) -> DataFrame:
    """Mean of the non-null new counts over a trailing calendar window of ``days``.

    The frame is a range over the day number, so missing days shorten it
    instead of reaching further back.
    """
    w = Window.partitionBy("location").orderBy(F.unix_date("date")).rangeBetween(-(days - 1), 0)
    return panel.select(
        "location",
        "date",
        F.avg("new_cases").over(w).alias("smoothed_cases"),
        F.avg("new_deaths").over(w).alias("smoothed_deaths"),
    )


def per_million(panel: DataFrame) -> DataFrame:
    """New and cumulative counts per million inhabitants of the row's population."""

    def rate(c: str):
        return F.try_divide(F.col(c) * F.lit(1_000_000.0), F.col("population"))

    return panel.select(
        "location",
        "date",
        rate("new_cases").alias("new_cases_pm"),
        rate("new_deaths").alias("new_deaths_pm"),
        rate("total_cases").alias("total_cases_pm"),
        rate("total_deaths").alias("total_deaths_pm"),
    )


def world_rows(panel: DataFrame, name: str = "World", excluded: Sequence[str] = PSEUDO_LOCATIONS) -> DataFrame:
    """A world series per date summed over the real places."""
    rows = real_places(panel, excluded)
    per_day = rows.groupBy("date").agg(
        F.sum("new_cases").alias("new_cases"), F.sum("new_deaths").alias("new_deaths"), F.count(F.lit(1)).alias("places")
    )
    return per_day.select(
        F.lit(name).alias("location"), F.lit(None).cast("string").alias("continent"), "date", "new_cases", "new_deaths", "places"
    )
