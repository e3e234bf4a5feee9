"""Date and month slices of the panel with a chosen (cases, deaths) pair.

Each slice returns ``location, date, cases, deaths`` for the complete rows:
a row takes part only if location, date and both measures are present, so a
day with null deaths does not count for cases either. Date and location
predicates are written as plain comparisons so they reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.functions.calendar import as_date, in_month, in_range
from panelkit.functions.measures import complete
from panelkit.spec import measure_pair


def select_measures(panel: DataFrame, smoothed=False, totals=False, relative=False) -> DataFrame:
    """Every complete place-day with the chosen pair as ``cases, deaths``."""
    cases, deaths = measure_pair(smoothed, totals, relative)
    return complete(panel, [cases, deaths]).select(
        "location", "date", F.col(cases).alias("cases"), F.col(deaths).alias("deaths")
    )


def on_date(panel: DataFrame, day, smoothed=False, totals=False, relative=False) -> DataFrame:
    """All locations' measures on one date, pseudo-locations included."""
    return select_measures(panel.where(F.col("date") == F.lit(as_date(day))), smoothed, totals, relative)


def on_date_entity(panel: DataFrame, day, location: str, smoothed=False, totals=False, relative=False) -> DataFrame:
    """One location's measures on one date: at most one row."""
    return on_date(panel.where(F.col("location") == F.lit(location)), day, smoothed, totals, relative)


def period_series(panel: DataFrame, location: str, lo=None, hi=None, smoothed=False, totals=False, relative=False) -> DataFrame:
    """One location's daily series between optional inclusive bounds."""
    rows = panel.where((F.col("location") == F.lit(location)) & in_range("date", lo, hi))
    return select_measures(rows, smoothed, totals, relative)


def month_daily(panel: DataFrame, year: int, month: int, smoothed=False, totals=False, relative=False) -> DataFrame:
    """Daily rows of every location in one calendar month."""
    return select_measures(panel.where(in_month("date", year, month)), smoothed, totals, relative)


def month_daily_entity(panel: DataFrame, year: int, month: int, location: str, smoothed=False, totals=False, relative=False) -> DataFrame:
    """Daily rows of one location in one calendar month."""
    return month_daily(panel.where(F.col("location") == F.lit(location)), year, month, smoothed, totals, relative)


def cumulative_on_date(panel: DataFrame, day, relative=False) -> DataFrame:
    """Published cumulative totals on exactly that date; no row if none that day."""
    return on_date(panel, day, totals=True, relative=relative)


def cumulative_as_of(panel: DataFrame, day, relative=False) -> DataFrame:
    """Each location's latest complete cumulative totals on or before a date.

    One ``max_by`` per location over the complete rows up to the date; the
    partial aggregate keeps the shuffle to one row per location and map task.
    """
    rows = select_measures(panel.where(F.col("date") <= F.lit(as_date(day))), totals=True, relative=relative)
    latest = rows.groupBy("location").agg(F.max_by(F.struct("date", "cases", "deaths"), F.col("date")).alias("r"))
    return latest.select("location", "r.date", "r.cases", "r.deaths")
