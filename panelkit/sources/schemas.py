"""Declared schemas of the four input tables, so no scan infers types."""

from __future__ import annotations

from pyspark.sql import types as T

from panelkit.spec import INDICATORS, MEASURES

REPORT_COLUMNS = (
    ("row_id", T.LongType()),
    ("iso_code", T.StringType()),
    ("continent", T.StringType()),
    ("location", T.StringType()),
    ("date", T.DateType()),
    ("total_cases", T.DoubleType()),
    ("new_cases", T.DoubleType()),
    ("new_cases_smoothed", T.DoubleType()),
    ("total_deaths", T.DoubleType()),
    ("new_deaths", T.DoubleType()),
    ("new_deaths_smoothed", T.DoubleType()),
    ("total_cases_per_million", T.DoubleType()),
    ("new_cases_per_million", T.DoubleType()),
    ("new_cases_smoothed_per_million", T.DoubleType()),
    ("total_deaths_per_million", T.DoubleType()),
    ("new_deaths_per_million", T.DoubleType()),
    ("new_deaths_smoothed_per_million", T.DoubleType()),
    ("stringency_index", T.DoubleType()),
) + tuple((c, T.DoubleType()) for c in INDICATORS) + (("reported_at", T.TimestampType()),)

REPORTS_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in REPORT_COLUMNS])
REPORT_NAMES = tuple(n for n, _ in REPORT_COLUMNS)
DOUBLE_REPORT_COLUMNS = tuple(n for n, t in REPORT_COLUMNS if isinstance(t, T.DoubleType))

assert set(MEASURES) <= set(DOUBLE_REPORT_COLUMNS)

# Wide yearly series: the country name and one double column per year,
# named "y" plus the year.
YEARS = tuple(range(1960, 2019))
YEAR_COLUMNS = tuple(f"y{y}" for y in YEARS)
YEARLY_SCHEMA = T.StructType(
    [T.StructField("country", T.StringType(), True)]
    + [T.StructField(c, T.DoubleType(), True) for c in YEAR_COLUMNS]
)

# Survey topics and answers as they appear in the wide column names
# "<topic>__<answer>_pct", with the normalised names the long table uses.
SURVEY_TOPICS = {
    "vaccine_importance": "importance",
    "vaccine_safety": "safety",
    "vaccine_effectiveness": "effectiveness",
    "vaccine_religion": "religion",
}
SURVEY_ANSWERS = {
    "strongly_agree": "strongly agree",
    "tend_to_agree": "tend to agree",
    "tend_to_disagree": "tend to disagree",
    "strongly_disagree": "strongly disagree",
    "agree": "agree",
    "disagree": "disagree",
    "dont_know": "do not know",
    "do_not_know_refused": "do not know",
}

COUNTRY_COLUMNS = (
    "name",
    "alpha_2",
    "alpha_3",
    "country_code",
    "iso_3166_2",
    "region",
    "sub_region",
    "intermediate_region",
    "region_code",
    "sub_region_code",
    "intermediate_region_code",
)
COUNTRIES_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in COUNTRY_COLUMNS])

# Every share column the survey may carry: each topic with each answer
# wording. Parquet returns a declared column the file lacks as null, and null
# shares produce no long rows, so declaring both "do not know" wordings for
# every topic is harmless.
SURVEY_SHARE_COLUMNS = tuple(f"{t}__{a}_pct" for t in SURVEY_TOPICS for a in SURVEY_ANSWERS)
SURVEY_SCHEMA = T.StructType(
    [
        T.StructField("geo", T.StringType(), True),
        T.StructField("name", T.StringType(), True),
        T.StructField("year", T.IntegerType(), True),
    ]
    + [T.StructField(c, T.DoubleType(), True) for c in SURVEY_SHARE_COLUMNS]
)
