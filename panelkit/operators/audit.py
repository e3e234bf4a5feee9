"""Audits of the raw feed: revisions and data-quality counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.operators.panel import keyed
from panelkit.sources.schemas import DOUBLE_REPORT_COLUMNS

ISSUE_KINDS = ("exact_repeat", "null_location", "null_date", "superseded", "nan_value", "negative_new", "late")


def compare_revisions(reports: DataFrame) -> DataFrame:
    """First and current delivery of every (location, date) delivered more than once.

    ``min_by``/``max_by`` over (reported_at, row_id) and the distinct count of
    row ids all aggregate partially before the shuffle, so a place-day
    republished many times costs one row per map task.
    """
    order = F.struct("reported_at", "row_id")
    vals = F.struct(
        F.nanvl("new_cases", F.lit(None).cast("double")).alias("new_cases"),
        F.nanvl("new_deaths", F.lit(None).cast("double")).alias("new_deaths"),
        F.col("reported_at"),
    )
    per_key = keyed(reports).groupBy("location", "date").agg(
        F.count_distinct("row_id").alias("deliveries"),
        F.min_by(vals, order).alias("f"),
        F.max_by(vals, order).alias("c"),
    )
    return per_key.where(F.col("deliveries") > 1).select(
        "location",
        "date",
        "deliveries",
        F.col("f.new_cases").alias("first_new_cases"),
        F.col("c.new_cases").alias("current_new_cases"),
        F.col("f.new_deaths").alias("first_new_deaths"),
        F.col("c.new_deaths").alias("current_new_deaths"),
        F.col("f.reported_at").alias("first_reported_at"),
        F.col("c.reported_at").alias("current_reported_at"),
    )


def report_quality_issues(reports: DataFrame, late_days: int = 7) -> DataFrame:
    """Counts of data-quality problems in the feed, one row per kind, all kinds present.

    Rows sharing a row_id are copies, so distinct rows are distinct row ids.
    Per-row flags are computed before the shuffle and only the row id, the
    key and the flags travel; each distinct row counts under every kind it
    meets.
    """
    any_nan = F.lit(False)
    for c in DOUBLE_REPORT_COLUMNS:
        any_nan = any_nan | F.coalesce(F.isnan(c), F.lit(False))
    flags = reports.select(
        "row_id",
        "location",
        "date",
        any_nan.alias("nan_value"),
        ((F.col("new_cases") < 0) | (F.col("new_deaths") < 0)).alias("negative_new"),
        # Compared as microseconds since the epoch, so the session time zone
        # plays no part: "late" is after midnight UTC of date plus the delay.
        (F.unix_micros("reported_at") > (F.unix_date("date") + F.lit(late_days)).cast("long") * F.lit(86_400_000_000)).alias(
            "late"
        ),
    )
    distinct = flags.groupBy("row_id", "location", "date", "nan_value", "negative_new", "late").agg(
        F.count(F.lit(1)).alias("copies")
    )

    def n(cond):
        return F.sum(F.when(cond, 1).otherwise(0))

    # Second level: one row per (location, date) key, null keys grouped
    # together. Its partial aggregate runs before the shuffle, so a key with
    # many revisions costs one row per map task.
    per_key = distinct.groupBy("location", "date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("copies").alias("copies"),
        n(F.col("nan_value")).alias("nan_value"),
        n(F.coalesce(F.col("negative_new"), F.lit(False))).alias("negative_new"),
        n(F.coalesce(F.col("late"), F.lit(False))).alias("late"),
    )
    keyed_rows = F.col("location").isNotNull() & F.col("date").isNotNull()

    def total(col):
        return F.coalesce(F.sum(col), F.lit(0)).cast("long")

    counts = per_key.agg(
        total(F.col("copies") - F.col("rows")).alias("exact_repeat"),
        total(F.when(F.col("location").isNull(), F.col("rows"))).alias("null_location"),
        total(F.when(F.col("date").isNull(), F.col("rows"))).alias("null_date"),
        total(F.when(keyed_rows, F.col("rows") - 1)).alias("superseded"),
        total(F.col("nan_value")).alias("nan_value"),
        total(F.col("negative_new")).alias("negative_new"),
        total(F.col("late")).alias("late"),
    )
    return counts.unpivot([], list(ISSUE_KINDS), "issue", "rows")
