"""Snapshot publishing, the ingest and refresh jobs and the result CSV."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from panelkit.plans import jobs
from panelkit.sources.readers import reports_in
from panelkit.sources.sinks import committed_versions, publish_snapshot, read_result_csv, read_snapshot, write_result_csv


def test_snapshot_readers_see_newest_committed_version(spark, tmp_path):
    root = str(tmp_path / "t")
    publish_snapshot(spark.range(3), root)
    assert read_snapshot(spark, root).count() == 3
    publish_snapshot(spark.range(5, 7), root)
    assert sorted(r[0] for r in read_snapshot(spark, root).collect()) == [5, 6]
    # A version without its commit marker is invisible.
    os.makedirs(os.path.join(root, "version=99999999T000000000000Z-zzzz"))
    assert sorted(r[0] for r in read_snapshot(spark, root).collect()) == [5, 6]
    assert len(committed_versions(spark, root)) == 2


def test_refresh_replaces_the_stored_panel(spark, data_root, tmp_path):
    panel_dir, quarantine_dir = str(tmp_path / "panel"), str(tmp_path / "q")
    older = reports_in(spark, f"{data_root}/odd")
    newer = reports_in(spark, f"{data_root}/sf0.001")
    jobs.store_panel(older, panel_dir, quarantine_dir)
    jobs.store_panel(newer, panel_dir, quarantine_dir)
    stored = jobs.read_panel(spark, panel_dir)
    fresh = jobs.build_panel(newer)
    assert stored.count() == fresh.count()
    assert stored.select("location", "date", "row_id").exceptAll(fresh.select("location", "date", "row_id")).count() == 0
    stamped = read_snapshot(spark, panel_dir)
    assert {"year", "month"} <= set(stamped.columns)
    assert stamped.where(F.year("date") != F.col("year")).count() == 0


def test_result_csv_round_trip(spark, tmp_path):
    # Made-up names, with an accent and a quoted comma.
    df = spark.createDataFrame([("Ärden", 1.5), ("B, Rep.", None), ("C", 1e-7)], "location string, value double")
    root = str(tmp_path / "out")
    write_result_csv(df.limit(1), root, single_file=True)
    latest = write_result_csv(df, root, single_file=True)  # a rerun replaces the earlier output
    back = read_result_csv(spark, root, "location string, value double")
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)
    assert len([f for f in os.listdir(latest) if f.endswith(".csv")]) == 1


def test_stored_panel_reads_prune_month_folders(spark, data_root, tmp_path):
    panel_dir, quarantine_dir = str(tmp_path / "panel"), str(tmp_path / "q")
    jobs.store_panel(reports_in(spark, f"{data_root}/sf0.001"), panel_dir, quarantine_dir)
    march = jobs.read_panel(spark, panel_dir, "2021-03-01", "2021-03-31")
    plan = march._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan
    full = jobs.read_panel(spark, panel_dir)
    assert march.count() == full.where("date BETWEEN DATE'2021-03-01' AND DATE'2021-03-31'").count() > 0


def test_result_file_keeps_text_as_it_is(spark, tmp_path):
    # Made-up names that a careless writer would change.
    names = [" edge ", "", None, 'say "x"', "two\nlines", "a,b", "back\\slash"]
    path = write_result_csv(spark.createDataFrame([(n, float(i)) for i, n in enumerate(names)], "location string, value double"), str(tmp_path))
    back = read_result_csv(spark, str(tmp_path), "location string, value double", path).orderBy("value")
    assert [r["location"] for r in back.collect()] == names


def test_ingest_of_a_feed_without_keyed_rows_gives_an_empty_panel(spark, data_root, tmp_path):
    keyless = reports_in(spark, f"{data_root}/sf0.001").limit(5).withColumn("location", F.lit(None).cast("string"))
    version = jobs.store_panel(keyless, str(tmp_path / "panel"), str(tmp_path / "q"))
    assert jobs.read_panel(spark, str(tmp_path / "panel"), version=version).count() == 0


def test_each_run_reads_its_own_version(spark, data_root, tmp_path):
    reports = reports_in(spark, f"{data_root}/sf0.001")
    first = jobs.store_panel(reports.where("location = 'World'"), str(tmp_path / "panel"), str(tmp_path / "q"))
    jobs.store_panel(reports, str(tmp_path / "panel"), str(tmp_path / "q"))
    places = jobs.read_panel(spark, str(tmp_path / "panel"), version=first).select("location").distinct().collect()
    assert [r[0] for r in places] == ["World"]


def rows_scanned(df):
    """Rows that the Parquet scan of a collected query handed on."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().apply(0)
    return scan.metrics().apply("numOutputRows").value()


def test_a_lookup_of_one_place_skips_most_of_the_stored_panel(spark, data_root, tmp_path, monkeypatch):
    monkeypatch.setitem(jobs.PANEL_FORM, "parquet.page.row.count.limit", 50)  # few rows here, so small pages
    panel_dir = str(tmp_path / "panel")
    jobs.store_panel(reports_in(spark, f"{data_root}/sf0.01"), panel_dir, str(tmp_path / "q"))
    march = jobs.read_panel(spark, panel_dir, "2021-03-01", "2021-03-31").select("location", "date", "new_cases")
    assert march.where("location = 'Ba Islands'").count() == march.groupBy("location").count().where("location = 'Ba Islands'").first()["count"] > 0
    assert 0 < rows_scanned(march.where("location = 'Ba Islands'")) <= 100 < march.count() / 3
    assert rows_scanned(march.where("location = 'Ba Islandz'")) == 0  # within the names' range, but not in the Bloom filter


def test_the_stored_panel_is_rebuilt_only_for_a_changed_feed(spark, data_root, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "shared_dir", lambda _: str(tmp_path / "shared"))
    tables = tmp_path / "tables"
    reports = reports_in(spark, f"{data_root}/sf0.001").limit(500)
    reports.write.parquet(str(tables / "daily_reports.parquet"))
    first = jobs.current_panel(spark, str(tables))
    assert jobs.current_panel(spark, str(tables)) == first
    reports.limit(3).write.mode("append").parquet(str(tables / "daily_reports.parquet"))
    second = jobs.current_panel(spark, str(tables))
    assert second != first and jobs.current_panel(spark, str(tables)) == second


def test_the_stored_panel_takes_one_shuffle_and_one_sort_of_the_full_rows(spark, data_root, tmp_path, monkeypatch):
    written = {}
    monkeypatch.setattr(jobs, "publish_snapshot", lambda df, root, *_, **__: written.update({root: df}))
    jobs.store_panel(reports_in(spark, f"{data_root}/sf0.001"), "panel", "quarantine")
    plan = written["panel"]._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == plan.count("- Sort ") == 1
    assert written["panel"].count() == jobs.build_panel(reports_in(spark, f"{data_root}/sf0.001")).count()
