"""Preset jobs over the vaccine-confidence survey."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.operators import survey as sv
from panelkit.session import shared_dir
from panelkit.sources.readers import reports_in, survey_in
from panelkit.sources.schemas import SURVEY_ANSWERS, SURVEY_TOPICS
from panelkit.sources.sinks import publish_snapshot


def _survey_long_sql() -> str:
    parts = []
    for topic, t_name in SURVEY_TOPICS.items():
        for answer, a_name in SURVEY_ANSWERS.items():
            # The file words "do not know" as dont_know for safety only.
            if answer in ("dont_know", "do_not_know_refused") and (answer == "dont_know") != (topic == "vaccine_safety"):
                continue
            col = f"{topic}__{answer}_pct"
            parts.append(
                f"SELECT name AS location, geo, year, '{t_name}' AS topic, '{a_name}' AS answer, {col} AS pct "
                f"FROM s WHERE {col} IS NOT NULL"
            )
    return "s AS (SELECT DISTINCT * FROM vaccine_survey), survey AS (" + " UNION ALL ".join(parts) + ")"


# The survey in long form in SQL, over the share columns the file carries.
SURVEY_LONG_SQL = _survey_long_sql()

# The surveyed name with the most distinct waves, ties by name.
BUSIEST_NAME_SQL = "(SELECT name FROM vaccine_survey GROUP BY name ORDER BY count(DISTINCT year) DESC, name LIMIT 1)"


def busiest_name(wide: DataFrame) -> str | None:
    """The surveyed name with the most distinct waves, ties by name; None if none."""
    row = (
        wide.groupBy("name")
        .agg(F.count_distinct("year").alias("waves"))
        .orderBy(F.col("waves").desc(), F.col("name"))
        .limit(1)
        .first()
    )
    return row[0] if row else None


def ingest_survey(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unpivot the wide survey by column name and publish the long table."""
    root = f"{shared_dir(spark)}/panelkit/tables/survey"
    table = sv.survey_long(survey_in(spark, tables_dir))
    return spark.read.schema(table.schema).parquet(publish_snapshot(table, root))


def _shares_sql(topic: str, answers, empty_waves: bool = False) -> str:
    prefix = {v: k for k, v in SURVEY_TOPICS.items()}[topic]
    cols = [f"{prefix}__{sv.answer_column(a)}_pct AS {sv.answer_column(a)}" for a in answers]
    any_present = "true" if empty_waves else " OR ".join(f"{prefix}__{sv.answer_column(a)}_pct IS NOT NULL" for a in answers)
    names = ", ".join(sv.answer_column(a) for a in answers)
    return f"""WITH s AS (SELECT DISTINCT * FROM vaccine_survey)
SELECT name AS location, {names}, max(year) AS year FROM (SELECT name, year, {', '.join(cols)} FROM s
WHERE name = {BUSIEST_NAME_SQL} AND ({any_present})) AS p GROUP BY name, {names}"""


SURVEY_IMPORTANCE_SQL = _shares_sql("importance", sv.IMPORTANCE_ANSWERS, empty_waves=True)
SURVEY_SAFETY_SQL = _shares_sql("safety", sv.IMPORTANCE_ANSWERS)
SURVEY_EFFECTIVENESS_SQL = _shares_sql("effectiveness", sv.EFFECTIVENESS_ANSWERS)


def _shares(spark: SparkSession, tables_dir: str, topic: str, answers, empty_waves: bool = False) -> DataFrame:
    wide = survey_in(spark, tables_dir)
    return sv.survey_shares(wide, busiest_name(wide), topic, answers, empty_waves)


def survey_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Importance shares of the most surveyed country, once per distinct set; waves without any share count too."""
    return _shares(spark, tables_dir, "importance", sv.IMPORTANCE_ANSWERS, empty_waves=True)


def survey_safety(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Safety shares of the most surveyed country, once per distinct set."""
    return _shares(spark, tables_dir, "safety", sv.IMPORTANCE_ANSWERS)


def survey_effectiveness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Effectiveness shares (without "strongly agree") of the most surveyed country."""
    return _shares(spark, tables_dir, "effectiveness", sv.EFFECTIVENESS_ANSWERS)


UNMATCHED_SURVEY_NAMES_SQL = """SELECT DISTINCT name FROM vaccine_survey
WHERE name NOT IN (SELECT location FROM daily_reports WHERE location IS NOT NULL)"""


def unmatched_survey_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Survey names that match no location of the report feed."""
    return sv.unmatched_names(survey_in(spark, tables_dir), reports_in(spark, tables_dir))
