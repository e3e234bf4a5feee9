"""Per-location feature tables for clustering.

Every table here has one row per location, built with per-location
aggregates (partial before the shuffle) and joined on the location name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.functions.measures import all_present, real_places
from panelkit.operators import survey as sv
from panelkit.spec import DEFAULT_CLUSTER_FEATURES, PSEUDO_LOCATIONS


def latest_features(
    panel: DataFrame, features: Sequence[str] = DEFAULT_CLUSTER_FEATURES, excluded: Sequence[str] = PSEUDO_LOCATIONS
) -> DataFrame:
    """Each real location's newest row on which every feature is present.

    Rows with a missing feature are dropped before the newest date is taken,
    so locations may come from different dates. Dates are unique per
    location on the panel, so ``max_by`` picks exactly one row.
    """
    rows = real_places(panel, excluded).where(all_present(["location", "date", *features]))
    newest = rows.groupBy("location").agg(F.max_by(F.struct("continent", "date", *features), "date").alias("r"))
    return newest.select("location", "r.continent", "r.date", *[F.col("r")[f].alias(f) for f in features])


def features_with_survey(
    panel: DataFrame,
    survey_long: DataFrame,
    features: Sequence[str] = ("total_deaths_per_million",),
    shares: Sequence[tuple[str, str]] = (("importance", "strongly agree"),),
) -> DataFrame:
    """Latest panel features joined with survey shares by exact name."""
    base = latest_features(panel, features).drop("continent")
    return base.join(sv.survey_features(survey_long, shares), "location", "inner")


def features_with_yearly(
    panel: DataFrame,
    latest_yearly: DataFrame,
    features: Sequence[str] = ("total_deaths_per_million",),
    name: str = "physicians_per_thousand",
) -> DataFrame:
    """Latest panel features joined with each country's latest yearly value by exact name."""
    base = latest_features(panel, features).drop("continent")
    yearly = latest_yearly.select("location", F.col("value").alias(name))
    return base.join(yearly, "location", "inner")
