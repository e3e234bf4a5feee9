"""Monthly, regional and distribution rollups of the panel.

All rollups group on low-cardinality keys (location, month, continent, date)
and use sum, avg, count or sketch aggregates, which Spark splits into a
partial aggregate before the shuffle and a final one after it, so a hot key
costs one row per map task on the wire. Months are grouped on
``trunc(date, 'MM')`` (a date, cheap to hash) and formatted as ``yyyy-MM``
only after the aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.functions.calendar import as_date, in_month, year_month
from panelkit.functions.measures import all_present, complete
from panelkit.spec import measure_pair


def _new_pair(relative: bool) -> tuple[str, str]:
    return measure_pair(relative=relative)


def _reduce(mean: bool):
    return F.avg if mean else F.sum


def month_by_entity(panel: DataFrame, year: int, month: int, mean=False, relative=False) -> DataFrame:
    """Sum (or unweighted mean) of new cases and deaths per location in a month.

    The divisor of a mean is the number of complete rows, not the days of the
    month. Pseudo-locations are kept.
    """
    cases, deaths = _new_pair(relative)
    agg = _reduce(mean)
    rows = complete(panel.where(in_month("date", year, month)), [cases, deaths])
    return rows.groupBy("location").agg(agg(cases).alias("cases"), agg(deaths).alias("deaths"))


def monthly_all_entities(panel: DataFrame, relative=False) -> DataFrame:
    """Monthly totals and complete-day counts for every location and month."""
    cases, deaths = _new_pair(relative)
    rows = complete(panel, [cases, deaths])
    grouped = rows.groupBy("location", F.trunc("date", "MM").alias("month")).agg(
        F.sum(cases).alias("cases"), F.sum(deaths).alias("deaths"), F.count(F.lit(1)).alias("days")
    )
    return grouped.select("location", year_month("month").alias("year_month"), "cases", "deaths", "days")


def monthly_series(panel: DataFrame, location: str, mean=False, relative=False) -> DataFrame:
    """One location's monthly sums (or means), ordered by ``yyyy-MM``."""
    cases, deaths = _new_pair(relative)
    agg = _reduce(mean)
    rows = complete(panel.where(F.col("location") == F.lit(location)), [cases, deaths])
    grouped = rows.groupBy("location", F.trunc("date", "MM").alias("month")).agg(
        agg(cases).alias("cases"), agg(deaths).alias("deaths")
    )
    return grouped.select("location", year_month("month").alias("year_month"), "cases", "deaths").orderBy("year_month")


def month_by_group(panel: DataFrame, year: int, month: int) -> DataFrame:
    """Sum of new cases and deaths per continent in one month."""
    rows = panel.where(in_month("date", year, month) & all_present(["location", "date", "continent", "new_cases", "new_deaths"]))
    return rows.groupBy("continent").agg(F.sum("new_cases").alias("cases"), F.sum("new_deaths").alias("deaths"))


def group_monthly_series(panel: DataFrame) -> DataFrame:
    """Sum of new cases and deaths per continent and month, every month at once."""
    rows = panel.where(all_present(["location", "date", "continent", "new_cases", "new_deaths"]))
    grouped = rows.groupBy("continent", F.trunc("date", "MM").alias("month")).agg(
        F.sum("new_cases").alias("cases"), F.sum("new_deaths").alias("deaths")
    )
    return grouped.select("continent", year_month("month").alias("year_month"), "cases", "deaths")


def cumulative_by_group(panel: DataFrame, day) -> DataFrame:
    """Sum of published cumulative totals per continent on exactly one date."""
    rows = panel.where(
        (F.col("date") == F.lit(as_date(day))) & all_present(["location", "continent", "total_cases", "total_deaths"])
    )
    return rows.groupBy("continent").agg(F.sum("total_cases").alias("cases"), F.sum("total_deaths").alias("deaths"))


def case_quantiles_by_group(panel: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of daily new cases per continent and month.

    ``percentile_approx`` keeps a bounded quantile sketch per group and merges
    sketches across map tasks, so no group is ever sorted whole; its rank
    error is at most ``rows / accuracy``.
    """
    rows = complete(panel.where(F.col("continent").isNotNull()), ["new_cases", "new_deaths"])
    grouped = rows.groupBy("continent", F.trunc("date", "MM").alias("month")).agg(
        F.percentile_approx("new_cases", [0.5, 0.9], accuracy).alias("q"), F.count(F.lit(1)).alias("rows")
    )
    return grouped.select(
        "continent",
        year_month("month").alias("year_month"),
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        "rows",
    )


def reporting_places(reports: DataFrame, excluded=("World", "International"), rsd: float = 0.01) -> DataFrame:
    """Approximate distinct places delivering reports per date (HyperLogLog++).

    Works on the raw feed, repeats and revisions included: the sketch is
    insensitive to duplicates, so no dedupe shuffle is needed.
    """
    rows = reports.where(F.col("location").isNotNull() & F.col("date").isNotNull() & ~F.col("location").isin(*excluded))
    return rows.groupBy("date").agg(F.approx_count_distinct("location", rsd).alias("places"))
