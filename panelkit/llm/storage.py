"""Tables that an operator writes once and reads several times."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from panelkit.session import shared_dir


def new_folder(spark, name: str) -> str:
    """A path for a new table in the folder that the cluster shares."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and return it as read back from there.

    Later steps start from these files, so a lost executor never sends a job
    back to the raw input, and every later step sees the same rows.
    """
    path = new_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
