"""Sinks: result files and published table snapshots.

Nothing here deletes or overwrites an existing folder: every write goes to a
new version folder, and readers take the newest committed one.

``write_result_csv`` saves a result as a headered CSV folder per run; the
newest run's folder replaces the earlier output for every reader.

``publish_snapshot`` / ``read_snapshot`` give a stored table that is replaced
as a whole: each publish writes a new ``version=<stamp>`` folder under the
table root, and a version counts only once Spark's job commit has written its
``_SUCCESS`` marker. Readers always open the newest committed version, so they
see the old table or the new one, never a mix, and a failed write leaves the
old table current. Old versions stay on storage for time travel; retention is
left to the storage's lifecycle rules.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Keeps text as it is: edge spaces, quotes, line breaks, and empty text apart from null.
CSV_FORM = {
    "header": True, "escape": '"', "quote": '"', "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}


def write_result_csv(df: DataFrame, root: str, single_file: bool = False) -> str:
    """Write ``df`` as a new headered CSV folder under ``root``; returns its path.

    Each run writes its own ``version=`` folder; ``read_result_csv`` returns
    the newest committed one, so a rerun replaces the earlier output.
    ``single_file`` coalesces to one part file; use it only for results whose
    size is bounded by a parameter (a top-N list), never for tables that grow
    with the data.
    """
    path = f"{root.rstrip('/')}/{new_version()}"
    out = df.coalesce(1) if single_file else df
    out.write.mode("errorifexists").options(**CSV_FORM).csv(path)
    return path


def read_result_csv(spark: SparkSession, root: str, schema: str, path: str | None = None) -> DataFrame:
    """The result at ``path``, by default the newest committed one under ``root``."""
    return spark.read.schema(schema).options(**CSV_FORM, multiLine=True).csv(path or current_snapshot_path(spark, root))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def committed_versions(spark: SparkSession, root: str, after: str = "") -> list[str]:
    """Names of the committed ``version=`` folders under ``root``, oldest first; only those behind ``after`` in name order."""
    fs, jroot = _fs(spark, root)
    if not fs.exists(jroot):
        return []
    jvm = spark.sparkContext._jvm
    names = []
    for status in fs.listStatus(jroot):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("version=") and name > after:
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                names.append(name)
    return sorted(names)


def new_version(mark: str = "") -> str:
    """A folder name for a new version; ``mark`` ends it, for readers that look for a version made from a certain input."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"version={stamp}-{uuid.uuid4().hex[:8]}{mark and '-'}{mark}"


def files_mark(spark: SparkSession, path: str) -> str:
    """A fingerprint of the files under ``path``: their names, sizes and times of change. Their content isn't read."""
    files = spark.read.format("binaryFile").load(path)
    n, total = files.agg(F.count(F.lit(1)), F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))).first()
    return f"{n}x{int(total or 0) % 2**64:016x}"


def version_with_mark(spark: SparkSession, root: str, mark: str) -> str | None:
    """The newest committed version under ``root`` whose name ends with ``mark``."""
    found = [v for v in committed_versions(spark, root) if v.endswith(f"-{mark}")]
    return f"{root.rstrip('/')}/{found[-1]}" if found else None


def publish_snapshot(df: DataFrame, root: str, partition_by: Sequence[str] = (), version: str | None = None, options: dict | None = None) -> str:
    """Write ``df`` as a new committed version of the table at ``root``; ``options`` go to the Parquet writer."""
    path = f"{root.rstrip('/')}/{version or new_version()}"
    writer = df.write.mode("errorifexists").options(**options or {})
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def current_snapshot_path(spark: SparkSession, root: str) -> str:
    versions = committed_versions(spark, root)
    if not versions:
        raise FileNotFoundError(f"no committed snapshot under {root}")
    return f"{root.rstrip('/')}/{versions[-1]}"


def read_snapshot(spark: SparkSession, root: str, schema=None) -> DataFrame:
    """The newest committed version of the table at ``root``."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(current_snapshot_path(spark, root))
