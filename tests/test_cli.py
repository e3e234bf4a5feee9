"""The command-line runner resolves a preset by name and writes its result."""

from __future__ import annotations

from panelkit.__main__ import main


def test_runs_a_preset_and_writes_its_rows(spark, data_root, tmp_path):
    out = str(tmp_path / "result")
    main(["plans.daily:month_by_group", f"{data_root}/sf0.001", "--out", out])
    assert spark.read.parquet(out).count() > 0
