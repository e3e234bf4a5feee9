"""Streaming upsert and monthly totals: any batch split, stop and restart."""

from __future__ import annotations

import os
import re

import pytest

from pyspark.sql import functions as F

from panelkit.operators.panel import build_panel
from panelkit.operators.rollups import group_monthly_series
from panelkit.sources.readers import reports_in
from panelkit.streaming import monthly, upsert
from tests.conftest import as_rows


CUTS = ("2020-09-01", "2021-03-01", "2021-09-01", "2022-03-01", "2022-09-01")


def split_feed(spark, data_root, folder, parts=4):
    """Write the whole odd feed as delivery files cut at delivery-time boundaries."""
    reports = reports_in(spark, f"{data_root}/odd")
    part = F.lit(0)
    for cut in CUTS[: parts - 1]:
        part = part + (F.col("reported_at") >= F.lit(cut).cast("timestamp")).cast("int")
    staged = reports.withColumn("_part", part)
    paths = []
    for p in range(parts):
        path = os.path.join(folder, f"part-{p}")
        staged.where(F.col("_part") == p).drop("_part").write.parquet(path)
        paths.append(path)
    return reports, paths


def test_upsert_survives_stop_and_restart(spark, data_root, tmp_path):
    reports, parts = split_feed(spark, data_root, str(tmp_path / "staged"))
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    store, ckpt = str(tmp_path / "store"), str(tmp_path / "ckpt")

    def deliver(i):
        for f in os.listdir(parts[i]):
            if f.endswith(".parquet"):
                os.link(os.path.join(parts[i], f), inbox / f"{i}-{f}")

    # Newest deliveries first, so older revisions arrive after the ones that
    # supersede them and must not win.
    deliver(3)
    deliver(2)
    upsert.start_upsert(spark, str(inbox), store, ckpt, files_per_batch=1).awaitTermination()
    first_run = upsert.read_stored_panel(spark, store).count()
    deliver(1)
    deliver(0)
    upsert.start_upsert(spark, str(inbox), store, ckpt, files_per_batch=1).awaitTermination()
    stored = upsert.read_stored_panel(spark, store)
    expected = build_panel(reports)
    assert first_run < stored.count() == expected.count()
    assert as_rows(stored.collect()) == as_rows(expected.select(*stored.columns).collect())
    assert upsert.quarantine_log(spark, store).count() == reports.where("location IS NULL OR date IS NULL").count()


def inbox_for(tmp_path, parts):
    """A watched folder, and a function that delivers one part's files there."""
    inbox = tmp_path / "inbox"
    inbox.mkdir()

    def deliver(i):
        for f in os.listdir(parts[i]):
            if f.endswith(".parquet"):
                os.link(os.path.join(parts[i], f), inbox / f"{i}-{f}")

    return str(inbox), deliver


@pytest.mark.parametrize("tail_batches", [1, 2, 50])
def test_month_totals_stream_equals_batch(spark, data_root, tmp_path, tail_batches):
    reports, parts = split_feed(spark, data_root, str(tmp_path / "staged"), parts=3)
    inbox, deliver = inbox_for(tmp_path, parts)
    store, ckpt = str(tmp_path / "store"), str(tmp_path / "ckpt")
    # Deliveries arrive out of time order, with a stop and restart after each.
    for i in (2, 0, 1):
        deliver(i)
        monthly.start_month_totals(spark, inbox, store, ckpt, files_per_batch=1, tail_batches=tail_batches).awaitTermination()
    got = monthly.read_totals(spark, store)
    want = group_monthly_series(build_panel(reports))
    assert as_rows(got.collect()) == as_rows(want.select(*got.columns).collect())


def test_readers_open_only_the_snapshot_and_later_batches(spark, data_root, tmp_path):
    reports, parts = split_feed(spark, data_root, str(tmp_path / "staged"), parts=3)
    inbox, deliver = inbox_for(tmp_path, parts)
    store, ckpt = str(tmp_path / "store"), str(tmp_path / "ckpt")

    def run(tail_batches=50):
        upsert.start_upsert(spark, inbox, store, ckpt, tail_batches=tail_batches).awaitTermination()

    def opened():
        return {f.split("version=")[0].rstrip("/").rpartition("/")[2] + ":" + str(upsert.batch_of("version=" + f.split("version=")[1])) for f in upsert.read_stored_panel(spark, store).inputFiles()}

    assert upsert.compact_panel(spark, store) is None
    deliver(2)
    run()
    deliver(0)
    run(tail_batches=2)  # compacts after this batch
    assert opened() == {"snapshots:1"}
    assert upsert.compact_panel(spark, store) == f"{store}/snapshots/{os.listdir(store + '/snapshots')[0]}"
    deliver(1)
    run()
    assert opened() == {"snapshots:1", "changes:2"}
    expected = build_panel(reports)
    for _ in range(2):  # before and after the last compaction
        stored = upsert.read_stored_panel(spark, store)
        assert as_rows(stored.collect()) == as_rows(expected.select(*stored.columns).collect())
        upsert.compact_panel(spark, store)
    assert opened() == {"snapshots:2"}


def test_a_replayed_batch_changes_nothing(spark, data_root, tmp_path):
    reports, parts = split_feed(spark, data_root, str(tmp_path / "staged"), parts=2)
    store = str(tmp_path / "store")
    batches = [spark.read.schema(reports.schema).parquet(p) for p in parts]
    monthly.add_batch(batches[1], 0, store)
    upsert.write_batch(batches[0], 1, store)  # stopped before the totals were written,
    upsert.compact_panel(spark, store)  # and the slice compacted meanwhile
    for _ in range(2):
        monthly.add_batch(batches[0], 1, store)
    got = monthly.read_totals(spark, store)
    assert as_rows(got.collect()) == as_rows(group_monthly_series(build_panel(reports)).select(*got.columns).collect())


def test_a_batch_reads_the_store_only_on_its_own_dates(spark, data_root, tmp_path):
    store = str(tmp_path / "store")
    reports = reports_in(spark, f"{data_root}/sf0.001")
    upsert.write_batch(reports, 0, store)
    batch = reports.where("date = DATE'2021-03-15'").withColumn("row_id", F.col("row_id") + 10_000_000)
    winners = upsert.write_batch(batch, 1, store)
    changes = monthly.total_changes(winners, upsert.stored_rows(spark, store, before=1))
    plan = changes._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*year_month", plan) and "EqualTo(date,2021-03-15)" in plan
    assert as_rows(changes.groupBy("continent").agg(F.sum("cases"), F.sum("rows")).collect()) == as_rows((r[0], 0.0, 0) for r in changes.select("continent").distinct().collect())
