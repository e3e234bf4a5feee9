"""Session helpers: the shared working folder for written tables and checkpoints."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Return the folder the cluster shares for checkpoints and written tables.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint
    folder). Only a local session without one gets a fresh temporary folder;
    on a cluster a machine-local folder would be lost with its executor, so a
    missing setting is an error there.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    ctx_dir = spark.sparkContext.getCheckpointDir()
    if ctx_dir:
        return ctx_dir.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    local = tempfile.mkdtemp(prefix="panelkit-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def table_path(tables_dir: str, name: str) -> str:
    """Location of one input table (a Parquet file or folder) in a tables folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"
