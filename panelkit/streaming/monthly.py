"""Continent monthly totals kept current while deliveries stream in.

The stream shares the upsert's store. After a batch's winners are written, each
is compared with the delivery that the store held for its (location, date)
before. Where the new one wins, its counts are added and those of the old one
taken away, so a batch only adds differences to the totals of the batch before.
The comparison is one join on the batch's keys; the store is read only
on the batch's dates, where its files are in date order. The work of a batch
therefore follows the batch and its dates, not the age of the store.

The totals, a row for each continent and month, are published under the
batch id. A replayed batch skips what it has committed and compares with the
store as it was ahead of it, so a restart neither loses nor double counts. A
row counts when continent, new_cases and new_deaths are all present (NaN counts
as missing), as in ``rollups.group_monthly_series``; sums of differences are
exact for whole-number counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from panelkit.operators.panel import KEY, ORDER, build_panel, delivery_order
from panelkit.sources.sinks import committed_versions, publish_snapshot
from panelkit.streaming.upsert import TAIL_BATCHES, batch_of, batch_version, committed_batch, report_stream, start_batches, stored_rows, write_batch

COUNTED = ("continent", "new_cases", "new_deaths")
TOTALS_SCHEMA = "continent string, year_month string, cases double, deaths double, rows long"


def total_changes(winners: DataFrame, earlier: DataFrame) -> DataFrame:
    """What a batch's winners change in the totals: ``(continent, year_month, cases, deaths, rows)``, one row for each count added or taken away.

    ``earlier`` holds the deliveries stored before, repeated keys included.
    """
    # A batch may touch any date, but there are only so many days.
    dates = [r["date"] for r in winners.select("date").distinct().collect()]
    months = sorted({f"{d:%Y-%m}" for d in dates})
    known = earlier.where(F.col("year_month").isin(*months) & F.col("date").isin(*dates)).join(winners.select(*KEY), [*KEY], "left_semi")

    def side(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(*KEY, F.struct(*COUNTED, delivery_order().alias("delivery")).alias(name))

    joined = side(winners, "new").join(side(build_panel(known, columns=[*COUNTED, *ORDER]), "old"), [*KEY], "left")
    newer = joined.where(F.col("old").isNull() | (F.col("new.delivery") > F.col("old.delivery")))
    changes = F.array(*[
        F.struct(F.col(f"{name}.continent").alias("continent"), (sign * F.col(f"{name}.new_cases")).alias("cases"), (sign * F.col(f"{name}.new_deaths")).alias("deaths"), F.lit(sign).cast("long").alias("rows"))
        for name, sign in (("new", 1), ("old", -1))
    ])
    rows = newer.select(F.date_format("date", "yyyy-MM").alias("year_month"), F.explode(changes).alias("change"))
    return rows.select("change.continent", "year_month", "change.cases", "change.deaths", "change.rows").where("continent IS NOT NULL AND cases IS NOT NULL AND deaths IS NOT NULL")


def _newest_totals(spark: SparkSession, store: str, before: int | None = None) -> DataFrame:
    root = f"{store}/totals"
    versions = [v for v in committed_versions(spark, root) if before is None or batch_of(v) < before]
    return spark.read.schema(TOTALS_SCHEMA).parquet(f"{root}/{versions[-1]}") if versions else spark.createDataFrame([], TOTALS_SCHEMA)


def add_batch(batch: DataFrame, batch_id: int, store: str) -> None:
    """Write the batch's winners, then the totals with its changes."""
    spark = batch.sparkSession
    winners = write_batch(batch, batch_id, store)
    if committed_batch(spark, f"{store}/totals", batch_id) is not None:
        return
    changes = total_changes(winners, stored_rows(spark, store, before=batch_id))
    both = _newest_totals(spark, store, before=batch_id).unionByName(changes)
    totals = both.groupBy("continent", "year_month").agg(*[F.sum(c).alias(c) for c in ("cases", "deaths", "rows")])
    publish_snapshot(totals.coalesce(1), f"{store}/totals", version=batch_version(batch_id))


def start_month_totals(
    spark: SparkSession, source_path: str, store: str, checkpoint: str, files_per_batch: int | None = None, tail_batches: int = TAIL_BATCHES
) -> StreamingQuery:
    """Stream deliveries from ``source_path`` into the store, with its continent monthly totals."""
    stream = report_stream(spark, source_path, files_per_batch)
    return start_batches(stream, lambda df, bid: add_batch(df, bid, store), store, checkpoint, "continent_month_totals", tail_batches=tail_batches)


def read_totals(spark: SparkSession, store: str) -> DataFrame:
    """Current continent monthly totals."""
    return _newest_totals(spark, store).where("rows > 0").select("continent", "year_month", "cases", "deaths")
