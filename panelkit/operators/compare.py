"""Side-by-side comparison of two locations on the times both have.

The rows of both locations are read together and grouped by time, each side
filling its own columns, so the panel is scanned and deduplicated once and nothing
is joined. Times that only one side has are left out, and an empty side gives
an empty result. Swapping the locations swaps the ``_1`` and ``_2`` columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.functions.calendar import in_month, in_range, year_month
from panelkit.functions.measures import complete
from panelkit.spec import measure_pair


def side_by_side(rows: DataFrame, time: Column, name: str, first: str, second: str, measures: tuple[str, str], mean: bool = False) -> DataFrame:
    """``(name, location_1, cases_1, deaths_1, location_2, cases_2, deaths_2)``, ordered by time: the locations' sums (or means) of complete rows."""
    reduce, location = F.avg if mean else F.sum, F.col("location")
    own = complete(rows.where(location.isin(first, second)), list(measures))
    sides = [reduce(F.when(location == F.lit(place), F.col(m))).alias(f"{kind}_{i}") for i, place in ((1, first), (2, second)) for kind, m in zip(("cases", "deaths"), measures, strict=True)]
    both = own.groupBy(time.alias(name)).agg(*sides).where("cases_1 IS NOT NULL AND cases_2 IS NOT NULL")
    names = [F.lit(place).alias(f"location_{i}") for i, place in ((1, first), (2, second))]
    return both.select(name, names[0], "cases_1", "deaths_1", names[1], "cases_2", "deaths_2").orderBy(name)


def compare_period(panel: DataFrame, first: str, second: str, lo=None, hi=None, smoothed=False, totals=False, relative=False) -> DataFrame:
    """Day by day, over an optional range of dates; a day has one row per location."""
    return side_by_side(panel.where(in_range("date", lo, hi)), F.col("date"), "date", first, second, measure_pair(smoothed, totals, relative))


def compare_month(panel: DataFrame, year: int, month: int, first: str, second: str, smoothed=False, totals=False, relative=False) -> DataFrame:
    return side_by_side(panel.where(in_month("date", year, month)), F.col("date"), "date", first, second, measure_pair(smoothed, totals, relative))


def compare_monthly(panel: DataFrame, first: str, second: str, mean=False, relative=False) -> DataFrame:
    return side_by_side(panel, year_month("date"), "year_month", first, second, measure_pair(relative=relative), mean)
