"""From raw documents to packed training sequences, in five stages.

``STAGES`` lists each stage's name and function. A function takes the Spark session, the
documents that the stage before kept, and the folder of the other tables. ``run`` applies them in order
and writes every stage's result to the shared folder, where the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelkit.llm.decontamination import without_benchmark
from panelkit.llm.packing import pack, tokenizer_path
from panelkit.llm.pii import with_surrogates
from panelkit.llm.quality_rules import keep_good
from panelkit.llm.simhash import one_of_each_group
from panelkit.llm.storage import stored
from panelkit.session import table_path

#: For trial runs; a real corpus gets a secret key of its own.
SURROGATE_KEY = b"trial key"


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents within the limits of their language and source."""
    return keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id."""
    return one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return without_benchmark(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The same documents with surrogates for personal data."""
    return with_surrogates(docs, SURROGATE_KEY)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document piece, with their place in the training sequences."""
    return pack(docs, tokenizer_path(), with_ids=True)


STAGES = [
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed pieces, token ids included, of all documents that pass every stage."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"stage-{name}")
    return docs
