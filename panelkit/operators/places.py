"""Country spellings led to their places, and what all sources know about each place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.operators.survey import survey_long
from panelkit.operators.yearly import yearly_long


def resolve_names(spellings: DataFrame, geography: DataFrame, aliases: DataFrame) -> DataFrame:
    """Add ``place`` and ``match`` (exact, alias or none) to rows with a ``spelling``.

    A place's own name comes before an alias, texts are compared exactly, and aliases are not chained.
    """
    names = geography.select(F.col("name").alias("_name")).distinct()
    known = aliases.join(names, aliases["name"] == names["_name"]).groupBy(F.col("alias").alias("_alias")).agg(F.min("_name").alias("_place"))
    joined = spellings.join(names, F.col("spelling") == F.col("_name"), "left").join(known, F.col("spelling") == F.col("_alias"), "left")
    match = F.when(F.col("_name").isNotNull(), "exact").when(F.col("_place").isNotNull(), "alias").otherwise("none")
    return joined.select(*spellings.columns, F.coalesce("_name", "_place").alias("place"), match.alias("match"))


def resolve_place_names(yearly: DataFrame, survey: DataFrame, geography: DataFrame, aliases: DataFrame) -> DataFrame:
    """Every distinct spelling of the yearly series and the survey with its place."""
    spellings = yearly.select(F.lit("yearly").alias("source"), F.col("country").alias("spelling"))
    spellings = spellings.unionAll(survey.select(F.lit("survey"), "name")).distinct()
    return resolve_names(spellings, geography, aliases)


def _newest(long: DataFrame, value: str, geography: DataFrame, aliases: DataFrame) -> DataFrame:
    """Each place's value of its newest year; of several spellings the exact one counts, then the first by text."""
    rows = resolve_names(long.withColumnRenamed("location", "spelling"), geography, aliases).where(F.col("place").isNotNull())
    order = F.struct(-F.col("year"), F.col("match") != "exact", "spelling")
    return rows.groupBy(F.col("place").alias("name")).agg(F.min_by("year", order).alias("year"), F.min_by(value, order).alias("value"))


def place_profiles(panel: DataFrame, yearly: DataFrame, survey: DataFrame, geography: DataFrame, aliases: DataFrame) -> DataFrame:
    """One row per place of the geography with its newest values from panel, yearly series and survey."""
    latest = [F.max_by(c, F.when(F.col(c).isNotNull(), F.col("date"))).alias(c) for c in ("continent", "gdp_per_capita", "total_deaths_per_million")]
    known = panel.groupBy(F.col("location").alias("name")).agg(*latest)
    doctors = _newest(yearly_long(yearly), "value", geography, aliases)
    agree = survey_long(survey).where((F.col("topic") == "importance") & (F.col("answer") == "strongly agree"))
    shares = _newest(agree, "pct", geography, aliases)
    return (
        geography.select("name", "region")
        .join(known, "name", "left")
        .join(doctors.select("name", F.col("year").alias("doctors_year"), F.col("value").alias("doctors_per_thousand")), "name", "left")
        .join(shares.select("name", F.col("year").alias("survey_year"), F.col("value").alias("importance_strongly_agree")), "name", "left")
    )


def country_facts(yearly: DataFrame, survey: DataFrame, geography: DataFrame) -> DataFrame:
    """Yearly series and survey as one long table of facts, with the region where the geography has that name."""
    doctors = yearly_long(yearly).select("location", F.lit("doctors per 1,000").alias("series"), "year", "value")
    shares = survey_long(survey).select("location", F.concat_ws(": ", "topic", "answer"), "year", "pct")
    return doctors.unionAll(shares).join(geography.select(F.col("name").alias("location"), "region"), "location", "left")
