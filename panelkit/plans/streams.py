"""Preset streaming jobs over the report feed.

Both run the stream over the feed with ``availableNow`` (every delivery
present is consumed, then the query stops) and return the table they keep.
State lives under the session's shared folder: the checkpoint that records
consumed files and the stored tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from panelkit.session import shared_dir, table_path
from panelkit.streaming import monthly, upsert


def _run_dir(spark: SparkSession, name: str) -> str:
    return f"{shared_dir(spark)}/panelkit/streams/{name}-{uuid.uuid4().hex[:8]}"


def stream_upsert_daily_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the feed as a stream into a stored panel and return the panel."""
    root = _run_dir(spark, "panel")
    query = upsert.start_upsert(spark, table_path(tables_dir, "daily_reports"), f"{root}/store", f"{root}/checkpoint")
    query.awaitTermination()
    return upsert.read_stored_panel(spark, f"{root}/store")


def stream_month_by_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep continent monthly totals current over the streamed feed and return them."""
    root = _run_dir(spark, "month_totals")
    query = monthly.start_month_totals(spark, table_path(tables_dir, "daily_reports"), f"{root}/store", f"{root}/checkpoint")
    query.awaitTermination()
    return monthly.read_totals(spark, f"{root}/store")
