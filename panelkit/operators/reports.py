"""Monthly situation reports, their later restatements, and how indicators go along with outcomes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.functions.measures import real_places
from panelkit.operators.panel import build_panel, panel_as_of
from panelkit.operators.rollups import monthly_all_entities
from panelkit.spec import INDICATORS

OUTCOMES = ("total_cases_per_million", "total_deaths_per_million")
#: Sums that differ by less than this share differ by rounding only.
ROUNDING = 1e-9


def monthly_report(panel: DataFrame) -> DataFrame:
    """Every real location's monthly totals, the change on the calendar month before, and its rank in the continent.

    A month without a row for the month directly before has no change; equal
    case totals share a rank. Both windows run on monthly totals, so a
    partition holds a location's months or a continent's locations in one month.
    """
    panel = real_places(panel)
    continents = panel.where(F.col("continent").isNotNull()).groupBy("location").agg(F.max_by("continent", "date").alias("continent"))
    month = F.to_date("year_month", "yyyy-MM")
    by_place = Window.partitionBy("location").orderBy("year_month")
    by_group = Window.partitionBy("continent", "year_month").orderBy(F.col("cases").desc())
    follows = F.lag(month).over(by_place) == F.add_months(month, -1)
    totals = monthly_all_entities(panel).withColumn("previous_cases", F.when(follows, F.lag("cases").over(by_place)))
    change = 100 * (F.col("cases") - F.col("previous_cases")) / F.col("previous_cases")
    return totals.join(continents, "location", "left").select(
        "location",
        "year_month",
        "continent",
        "cases",
        "deaths",
        "previous_cases",
        F.when(F.col("previous_cases") > 0, change).alias("change_pct"),
        F.when(F.col("continent").isNotNull(), F.rank().over(by_group).cast("long")).alias("rank_in_continent"),
    )


def restated_months(reports: DataFrame, instant) -> DataFrame:
    """Monthly totals known at ``instant`` that later deliveries have changed or removed."""
    measures = ("cases", "deaths", "days")
    key = ["location", "year_month"]
    before = monthly_all_entities(panel_as_of(reports, instant)).select(*key, *[F.col(m).alias(f"{m}_before") for m in measures])
    now = monthly_all_entities(build_panel(reports)).select(*key, *[F.col(m).alias(f"{m}_now") for m in measures])

    def differs(m: str):
        old, new = F.col(f"{m}_before"), F.col(f"{m}_now")
        return F.abs(old - new) > ROUNDING * F.greatest(F.abs(old), F.abs(new))

    changed = F.col("days_now").isNull() | (F.col("days_before") != F.col("days_now")) | differs("cases") | differs("deaths")
    return before.join(now, key, "left").where(changed).select(*key, *[f"{m}_{t}" for m in measures for t in ("before", "now")])


def indicator_correlations(panel: DataFrame, indicators: Sequence[str] = INDICATORS, outcomes: Sequence[str] = OUTCOMES) -> DataFrame:
    """Pearson correlation of each indicator with each outcome across the real locations.

    A location counts once for a pair, with its latest row that has both
    values. All pairs are found in one pass: one aggregate for each pair by
    location, then one over the locations.
    """
    pairs = [(i, o) for i in indicators for o in outcomes]
    latest = real_places(panel).groupBy("location").agg(
        *[
            F.max_by(F.struct(F.col(i).alias("x"), F.col(o).alias("y")), F.when(F.col(i).isNotNull() & F.col(o).isNotNull(), F.col("date"))).alias(f"p{n}")
            for n, (i, o) in enumerate(pairs)
        ]
    )

    def result(n: int, indicator: str, outcome: str):
        x, y = F.col(f"p{n}.x"), F.col(f"p{n}.y")
        varies = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
        return F.struct(
            F.lit(indicator).alias("indicator"), F.lit(outcome).alias("outcome"), F.count(x).alias("locations"), F.when(varies, F.corr(x, y)).alias("correlation")
        )

    return latest.agg(F.array(*[result(n, *pair) for n, pair in enumerate(pairs)]).alias("pairs")).select(F.inline("pairs"))
