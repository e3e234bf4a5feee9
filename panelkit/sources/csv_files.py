"""Headered CSV files as publishers deliver them, bound to the declared schemas by column name.

Files of one folder may order their columns differently and carry unknown ones. Spark binds a
CSV schema by position, so the first line of each file is looked up, and files with the same
header are then read together. Headers match whatever their case, spaces and
punctuation: ``Vaccine importance, Strongly agree (%)`` is ``vaccine_importance__strongly_agree_pct``.

An empty field is null and a quoted empty one is empty text; all other text stays as it is. A field
that can't be read as its column's type is null in the table, and ``unreadable_fields`` lists it with its text and file.
"""

from __future__ import annotations

import csv
import re
from collections import defaultdict
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce
from operator import or_
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelkit.sources.schemas import COUNTRIES_SCHEMA, REPORTS_SCHEMA, SURVEY_SCHEMA, YEARLY_SCHEMA

#: Stands for quoted empty text while Spark reads, as it would take that for null.
_EMPTY = "\ue000"
FORM = {"quote": '"', "escape": '"', "multiLine": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "nullValue": "", "emptyValue": _EMPTY}
#: Files whose first line is fetched at the same time, as a distant store takes a while to open each.
OPEN_FILES = 16
_UNREADABLE = T.ArrayType(T.StructType([T.StructField("field", T.StringType()), T.StructField("text", T.StringType())]))


def header_key(name: str) -> str:
    """What counts in a column name: letters and digits, with a year as ``y`` and the year."""
    key = re.sub(r"[^a-z0-9]", "", name.lower().replace("%", "pct"))
    return f"y{key}" if re.fullmatch(r"\d{4}", key) else key


def _first_line(spark: SparkSession, file: str) -> str | None:
    """The first line of a file on any storage that Spark reads, unpacked if its name ends like that of a packed one; None if it is empty."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(file)
    codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf).getCodec(path)
    stream = path.getFileSystem(conf).open(path)
    try:
        text = jvm.java.io.InputStreamReader(codec.createInputStream(stream) if codec else stream, "UTF-8")
        return jvm.java.io.BufferedReader(text).readLine()
    finally:
        stream.close()


def headers(spark: SparkSession, path: str) -> dict[tuple[str, ...], list[str]]:
    """The distinct headers of the CSV files under ``path``, each with its files.

    Only the start of each file is read, several files at a time; a scan would read all their lines.
    """
    files = sorted(map(unquote, spark.read.option("pathGlobFilter", "*.csv*").text(path).inputFiles()))
    with ThreadPoolExecutor(OPEN_FILES) as pool:
        lines = [*pool.map(partial(_first_line, spark), files)]
    found = defaultdict(list)
    for file, line in zip(files, lines):
        if line is not None:
            found[tuple(next(csv.reader([line.removeprefix("\ufeff")]), []))].append(file)
    return dict(found)


def parse_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All rows under ``path`` with the columns of ``schema``, ``_file``, and ``_unreadable``: the fields that don't fit their types.

    ``_unreadable`` is null for rows whose fields all fit.
    """
    parts = [_read(spark, files, header, schema) for header, files in headers(spark, path).items()]
    return reduce(DataFrame.unionAll, parts) if parts else spark.createDataFrame([], T.StructType([*schema, T.StructField("_file", T.StringType()), T.StructField("_unreadable", _UNREADABLE)]))


def _text(field: Column) -> Column:
    return F.when(field == _EMPTY, "").otherwise(field)


def _typed(field: Column, kind: T.DataType) -> Column:
    """The field as its column's type. Only text can be empty; what stands for it is no number or date either."""
    return _text(field) if isinstance(kind, T.StringType) else field.try_cast(kind)


def _read(spark: SparkSession, files: list[str], header: tuple[str, ...], schema: T.StructType) -> DataFrame:
    text = T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(len(header))])
    rows = spark.read.schema(text).options(**FORM, header=True).csv(files)
    places = {header_key(h): i for i, h in reversed([*enumerate(header)])}
    found = {f.name: places[header_key(f.name)] for f in schema.fields if header_key(f.name) in places}
    # Step by step, so that each field is converted once for both the table and the list of unreadable fields.
    texts = rows.select(*[F.col(f"c{at}").alias(f"_{name}") for name, at in found.items()], F.col("_metadata.file_path").alias("_file"))
    typed = texts.select("*", *[(_typed(F.col(f"_{f.name}"), f.dataType) if f.name in found else F.lit(None).cast(f.dataType)).alias(f.name) for f in schema.fields])
    misfits = {f.name: F.col(f"_{f.name}").isNotNull() & F.col(f.name).isNull() for f in schema.fields if f.name in found and not isinstance(f.dataType, T.StringType)}
    fields = [F.when(misfit, F.struct(F.lit(header[found[name]].strip()).alias("field"), _text(F.col(f"_{name}")).alias("text"))) for name, misfit in misfits.items()]
    unreadable = F.when(reduce(or_, misfits.values()), F.array_compact(F.array(*fields))) if fields else F.lit(None)
    return typed.select(*schema.names, "_file", unreadable.cast(_UNREADABLE).alias("_unreadable"))


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All CSV files under ``path`` with the columns of ``schema``; a column that a file lacks, or a field that can't be read, is null."""
    return parse_csv(spark, path, schema).select(*schema.names)


def unreadable_fields(parsed: DataFrame, keep: Sequence[str]) -> DataFrame:
    """``(*keep, field, text, file)``: every field of ``parse_csv``'s rows that can't be read as its column's type, under its header, with the row's ``keep`` columns.

    Repeated rows count once, with the first file that holds them.
    """
    rows = parsed.select(*keep, F.explode("_unreadable").alias("found"), F.col("_file").alias("file"))
    return rows.groupBy(*keep, F.col("found.field").alias("field"), F.col("found.text").alias("text")).agg(F.min("file").alias("file"))


def read_reports_csv(spark: SparkSession, path: str) -> DataFrame:
    return read_csv(spark, path, REPORTS_SCHEMA)


def read_yearly_csv(spark: SparkSession, path: str) -> DataFrame:
    return read_csv(spark, path, YEARLY_SCHEMA)


def read_survey_csv(spark: SparkSession, path: str) -> DataFrame:
    return read_csv(spark, path, SURVEY_SCHEMA)


def read_countries_csv(spark: SparkSession, path: str) -> DataFrame:
    return read_csv(spark, path, COUNTRIES_SCHEMA)
