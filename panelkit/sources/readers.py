"""Readers for the inputs, each with a declared schema.

Parquet binds a declared schema by column name, so the reader never infers
types and never depends on column order. Every reader takes the path of the
table (file or folder) as an argument.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelkit.session import table_path
from panelkit.sources.schemas import (
    COUNTRIES_SCHEMA,
    REPORTS_SCHEMA,
    SURVEY_SCHEMA,
    YEARLY_SCHEMA,
)


def read_reports(spark: SparkSession, path: str) -> DataFrame:
    """The raw delivery feed of daily reports, one row per delivered report."""
    return spark.read.schema(REPORTS_SCHEMA).parquet(path)


def read_yearly_wide(spark: SparkSession, path: str) -> DataFrame:
    """The wide yearly series: country plus one double column per year."""
    return spark.read.schema(YEARLY_SCHEMA).parquet(path)


def read_survey_wide(spark: SparkSession, path: str) -> DataFrame:
    """The wide survey: geo, name, year and one share column per topic and answer.

    Share columns are bound by name; a declared column absent from the file
    reads as null.
    """
    return spark.read.schema(SURVEY_SCHEMA).parquet(path)


def read_countries(spark: SparkSession, path: str) -> DataFrame:
    """The geography dimension with every column read as text."""
    return spark.read.schema(COUNTRIES_SCHEMA).parquet(path)


def reports_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_reports(spark, table_path(tables_dir, "daily_reports"))


def yearly_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_yearly_wide(spark, table_path(tables_dir, "doctors_yearly"))


def survey_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_survey_wide(spark, table_path(tables_dir, "vaccine_survey"))


def countries_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_countries(spark, table_path(tables_dir, "countries"))


def aliases_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Other spellings of place names: ``alias`` and the ``name`` it stands for."""
    return spark.read.schema("alias string, name string").parquet(table_path(tables_dir, "place_aliases"))
