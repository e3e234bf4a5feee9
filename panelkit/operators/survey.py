"""The vaccine-confidence survey: long form and per-country answer shares."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.functions.measures import all_present
from panelkit.sources.schemas import SURVEY_ANSWERS, SURVEY_SHARE_COLUMNS, SURVEY_TOPICS

IMPORTANCE_ANSWERS = ("strongly agree", "tend to agree", "tend to disagree", "strongly disagree", "agree")
EFFECTIVENESS_ANSWERS = ("tend to agree", "tend to disagree", "strongly disagree", "agree")


def _lookup(pairs: dict[str, str]):
    return F.create_map(*[F.lit(x) for kv in pairs.items() for x in kv])


def survey_long(wide: DataFrame) -> DataFrame:
    """``(location, geo, year, topic, answer, pct)``: one row per present share.

    Share columns are mapped by name: ``<topic>__<answer>_pct`` is split at
    the double underscore and both parts are normalised; identical repeated
    rows count once.
    """
    shares = [c for c in SURVEY_SHARE_COLUMNS if c in wide.columns]
    rows = wide.select("geo", "name", "year", *[F.nanvl(F.col(c), F.lit(None).cast("double")).alias(c) for c in shares])
    long = rows.distinct().unpivot(["geo", "name", "year"], shares, "share_column", "pct").where(F.col("pct").isNotNull())
    parts = F.split(F.regexp_replace("share_column", "_pct$", ""), "__")
    return long.select(
        F.col("name").alias("location"),
        "geo",
        "year",
        F.element_at(_lookup(SURVEY_TOPICS), parts[0]).alias("topic"),
        F.element_at(_lookup(SURVEY_ANSWERS), parts[1]).alias("answer"),
        "pct",
    )


def answer_column(answer: str) -> str:
    return answer.replace(" ", "_")


def survey_shares(wide: DataFrame, location: str, topic: str, answers: Sequence[str], empty_waves: bool = False) -> DataFrame:
    """One country's shares on a topic: one row per distinct set of shares, with its latest year.

    Waves with equal shares collapse to one row. A wave without any of the shares
    is left out unless ``empty_waves`` asks for it, as a row of nulls.
    """

    def share(answer: str):
        columns = [f"{t}__{a}_pct" for t, t_name in SURVEY_TOPICS.items() for a, a_name in SURVEY_ANSWERS.items() if (t_name, a_name) == (topic, answer)]
        present = [F.nanvl(F.col(c), F.lit(None).cast("double")) for c in columns if c in wide.columns]
        return F.max(F.coalesce(*present) if present else F.lit(None).cast("double")).alias(answer_column(answer))

    names = [answer_column(a) for a in answers]
    waves = wide.where(F.col("name") == F.lit(location)).groupBy(F.col("name").alias("location"), "year").agg(*map(share, answers))
    if not empty_waves:
        waves = waves.where(F.coalesce(*names).isNotNull())
    return waves.groupBy("location", *names).agg(F.max("year").alias("year"))


def survey_features(long: DataFrame, shares: Sequence[tuple[str, str]]) -> DataFrame:
    """Per survey name, the chosen shares from its latest year having all of them.

    ``shares`` lists (topic, answer) pairs; each becomes a column named
    ``<topic>_<answer>`` with spaces as underscores.
    """
    names = [f"{t}_{answer_column(a)}" for t, a in shares]
    wanted = F.lit(False)
    for t, a in shares:
        wanted = wanted | ((F.col("topic") == F.lit(t)) & (F.col("answer") == F.lit(a)))
    keyed = long.where(wanted).select(
        "location", "year", F.concat_ws("_", "topic", F.regexp_replace("answer", " ", "_")).alias("share"), "pct"
    )
    wide = keyed.groupBy("location", "year").pivot("share", names).agg(F.max("pct"))
    complete = wide.where(all_present(names))
    latest = complete.groupBy("location").agg(F.max_by(F.struct(*names), "year").alias("r"))
    return latest.select("location", *[F.col("r")[n].alias(n) for n in names])


def unmatched_names(wide: DataFrame, reports: DataFrame) -> DataFrame:
    """Distinct survey names that equal no non-null location of the report feed."""
    names = wide.select("name").where(F.col("name").isNotNull()).distinct()
    places = reports.select(F.col("location").alias("name")).where(F.col("name").isNotNull()).distinct()
    return names.join(places, "name", "left_anti")
