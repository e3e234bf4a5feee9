"""Streaming upsert of report deliveries into the stored panel.

Deliveries arrive as a file stream read with the declared schema. Each
micro-batch is handled in ``foreachBatch``:

1. rows without a location or date go to the quarantine folder;
2. the batch is reduced to one winner per (location, date), the delivery
   with the greatest (reported_at, row_id), with the same partial aggregate
   as the batch ingest;
3. the winners are written as the batch's slice of the change log,
   ``changes/version=<batch id>-<attempt>/year_month=<yyyy-MM>/``;
4. once the log has ``TAIL_BATCHES`` slices that no snapshot holds,
   ``compact_panel`` folds them into a new one,
   ``snapshots/version=<last batch it holds>-<attempt>/``.

The stored panel is the newest snapshot plus the slices behind it (the tail),
read with the same rule, so a late delivery of any age wins exactly when it is
newer, whatever order the batches ran in. Readers open neither a
compacted slice nor an older snapshot, and only the months that the
tail touches are deduplicated again.

Readers use only committed folders (those with Spark's ``_SUCCESS`` marker),
and a batch replayed after a failure skips the writes it already committed,
so nothing is lost or applied twice; Spark's checkpoint records which input
files each batch consumed. No folder is ever overwritten.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from panelkit.functions.calendar import year_month
from panelkit.operators.panel import build_panel, keyed, quarantined
from panelkit.sources.schemas import REPORT_NAMES, REPORTS_SCHEMA
from panelkit.sources.sinks import committed_versions, publish_snapshot

STORED_SCHEMA = T.StructType([*REPORTS_SCHEMA.fields, T.StructField("year_month", T.StringType(), True)])
#: Batches that may lie behind a snapshot. A compaction rewrites the panel once in so many batches.
TAIL_BATCHES = 50


def report_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Deliveries as a file stream with the declared schema.

    ``path`` is normally a folder that receives delivery files; a single
    file is streamed by watching its folder for that file name only.
    """
    reader = spark.readStream.schema(REPORTS_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(jpath) and fs.getFileStatus(jpath).isFile():
        return reader.option("pathGlobFilter", jpath.getName()).parquet(jpath.getParent().toString())
    return reader.parquet(path)


def by_month(panel: DataFrame) -> DataFrame:
    """Panel rows laid out for the store: well-sized files of one month, in date order so that readers of few dates skip the rest."""
    rows = panel.withColumn("year_month", year_month("date")).hint("rebalance", "year_month")
    return rows.sortWithinPartitions("year_month", "date", "location")


def batch_version(batch_id: int) -> str:
    """A fresh folder name for one attempt at writing a batch."""
    return f"{_first_version(batch_id)}-{uuid.uuid4().hex[:8]}"


def _first_version(batch_id: int) -> str:
    """Stands before all folder names of a batch and behind those of earlier ones."""
    return f"version={batch_id:012d}"


def batch_of(version: str) -> int:
    return int(version.split("=")[1].split("-")[0])


def committed_batch(spark: SparkSession, root: str, batch_id: int) -> str | None:
    """The committed folder of ``batch_id`` under ``root``, if an attempt finished."""
    done = [v for v in committed_versions(spark, root, _first_version(batch_id)) if batch_of(v) == batch_id]
    return f"{root}/{done[-1]}" if done else None


def write_batch(batch: DataFrame, batch_id: int, store: str) -> DataFrame:
    """Write one micro-batch's quarantine rows and winners; returns the winners as stored."""
    spark = batch.sparkSession
    if committed_batch(spark, f"{store}/quarantine", batch_id) is None:
        publish_snapshot(quarantined(batch), f"{store}/quarantine", version=batch_version(batch_id))
    changes = f"{store}/changes"
    target = committed_batch(spark, changes, batch_id)
    if target is None:
        winners = by_month(build_panel(keyed(batch), columns=REPORT_NAMES))
        target = publish_snapshot(winners, changes, ("year_month",), version=batch_version(batch_id))
    return _read(spark, [target])


def _read(spark: SparkSession, folders: list[str]) -> DataFrame:
    """Rows of the given slices or snapshots, which may hold no file at all."""
    parts = [spark.read.schema(STORED_SCHEMA).option("basePath", f).parquet(f) for f in folders[:1]]
    if len(folders) > 1:
        root = folders[0].rpartition("/")[0]
        parts = [spark.read.schema(STORED_SCHEMA).option("basePath", root).parquet(*folders)]
    return parts[0].select(*STORED_SCHEMA.names) if parts else spark.createDataFrame([], STORED_SCHEMA)


def stored_folders(spark: SparkSession, store: str, before: int | None = None) -> tuple[list[str], list[str]]:
    """The newest snapshot (none or one) and the slices behind it; with ``before``, as they were ahead of that batch."""

    def earlier(versions: list[str]) -> list[str]:
        return [v for v in versions if before is None or batch_of(v) < before]

    snapshot = earlier(committed_versions(spark, f"{store}/snapshots"))[-1:]
    held = _first_version(batch_of(snapshot[0]) + 1) if snapshot else ""
    by_batch = {batch_of(v): f"{store}/changes/{v}" for v in earlier(committed_versions(spark, f"{store}/changes", held))}
    return [f"{store}/snapshots/{v}" for v in snapshot], list(by_batch.values())


def stored_rows(spark: SparkSession, store: str, before: int | None = None) -> DataFrame:
    """Snapshot and tail as they lie in the store: a (location, date) has a row for each slice that delivered it."""
    snapshot, tail = stored_folders(spark, store, before)
    return _read(spark, snapshot).unionAll(_read(spark, tail)) if snapshot and tail else _read(spark, snapshot or tail)


def read_stored_panel(spark: SparkSession, store: str) -> DataFrame:
    """The stored panel: the newest delivery per (location, date)."""
    snapshot, tail = stored_folders(spark, store)
    if not tail:
        return _read(spark, snapshot).select(*REPORT_NAMES)
    held, changes = _read(spark, snapshot), _read(spark, tail)
    touched = F.col("year_month").isin(*sorted({m for f in changes.inputFiles() for m in re.findall(r"/year_month=([\d-]+)/", f)}))
    current = build_panel(held.where(touched).unionAll(changes), columns=REPORT_NAMES)
    return held.where(~touched).select(*current.columns).unionAll(current)


def compact_panel(spark: SparkSession, store: str) -> str | None:
    """Fold the tail into a new snapshot; returns the newest snapshot's folder (None for an empty store)."""
    snapshot, tail = stored_folders(spark, store)
    if not tail:
        return snapshot[0] if snapshot else None
    version = batch_version(batch_of(tail[-1].rpartition("/")[2]))
    return publish_snapshot(by_month(read_stored_panel(spark, store)), f"{store}/snapshots", ("year_month",), version=version)


def start_batches(
    stream: DataFrame, handle: Callable[[DataFrame, int], object], store: str, checkpoint: str, name: str, available_now: bool = True, tail_batches: int = TAIL_BATCHES
) -> StreamingQuery:
    """Run ``handle`` on each micro-batch, and compact the store when its tail has grown long."""

    def run(batch: DataFrame, batch_id: int) -> None:
        handle(batch, batch_id)
        if len(stored_folders(batch.sparkSession, store)[1]) >= tail_batches:
            compact_panel(batch.sparkSession, store)

    writer = stream.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint).queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_upsert(
    spark: SparkSession,
    source_path: str,
    store: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
    tail_batches: int = TAIL_BATCHES,
) -> StreamingQuery:
    """Start the upsert stream from ``source_path`` into the store at ``store``."""
    stream = report_stream(spark, source_path, files_per_batch)
    return start_batches(stream, lambda df, bid: write_batch(df, bid, store), store, checkpoint, "panel_upsert", available_now, tail_batches)


def quarantine_log(spark: SparkSession, store: str) -> DataFrame:
    """Rows set aside by the committed batches."""
    paths = [f"{store}/quarantine/{v}" for v in committed_versions(spark, f"{store}/quarantine")]
    return spark.read.schema(REPORTS_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], REPORTS_SCHEMA)
