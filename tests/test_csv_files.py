"""CSV files bound by header name; all rows are made up for the test."""

from __future__ import annotations

import datetime as dt
import gzip

from panelkit.operators.panel import build_panel
from panelkit.plans import jobs
from panelkit.plans.jobs import read_panel, store_panel_from_csv
from panelkit.sources.csv_files import headers, parse_csv, read_reports_csv, read_survey_csv, read_yearly_csv
from panelkit.sources.schemas import REPORT_NAMES, REPORTS_SCHEMA
from panelkit.sources.sinks import publish_snapshot
from tests.conftest import as_rows


def test_reports_bind_by_name_and_keep_their_text(spark, tmp_path):
    (tmp_path / "a.csv").write_text('row_id,location,date,new_cases,extra,reported_at\n1," Å ""x"",\ny ",2021-01-02,3.5,?,2021-01-03T01:02:03.000004Z\n2,"",2021-01-02,NaN,?,2021-01-03T00:00:00Z\n')
    (tmp_path / "b.csv").write_text("Reported_At, New Cases ,date,location,row_id\n2021-01-04T00:00:00Z,,2021-01-02,,3\n")
    (tmp_path / "empty.csv").write_text("")
    rows = {r["row_id"]: r for r in read_reports_csv(spark, str(tmp_path)).collect()}
    assert rows[1]["location"] == ' Å "x",\ny ' and rows[1]["new_cases"] == 3.5 and rows[1]["new_deaths"] is None
    assert rows[1]["reported_at"].replace(tzinfo=None).microsecond == 4 and rows[1]["date"] == dt.date(2021, 1, 2)
    assert rows[2]["location"] == "" and rows[3]["location"] is None and rows[3]["new_cases"] is None
    panel = {r["location"]: r["new_cases"] for r in build_panel(read_reports_csv(spark, str(tmp_path))).collect()}
    assert panel == {' Å "x",\ny ': 3.5, "": None}


def test_publishers_headers(spark, tmp_path):
    (tmp_path / "s.csv").write_text('year,"Vaccine importance,  Strongly agree (%)",NAME,geo\n2018,61.5,Ba,ba\n')
    row = read_survey_csv(spark, str(tmp_path / "s.csv")).first()
    assert (row["geo"], row["name"], row["year"], row["vaccine_importance__strongly_agree_pct"]) == ("ba", "Ba", 2018, 61.5)
    (tmp_path / "y.csv").write_text("Country,2001, 1960\nBa,2.5,\n")
    row = read_yearly_csv(spark, str(tmp_path / "y.csv")).first()
    assert (row["country"], row["y2001"], row["y1960"]) == ("Ba", 2.5, None)


def test_unreadable_fields_are_kept_with_their_file(spark, tmp_path):
    files = tmp_path / "in coming+"  # signs that differ in an address
    files.mkdir()
    (files / "a b.csv").write_text('row_id,location,date,New cases,population,note\n7,Ba,2021-01-02,"1,234",n/a,?\n7,Ba,2021-01-02,"1,234",n/a,?\n8,Ba,31/12/2021,5,NaN,\n9,Bo,2021-01-02,"",,x\n')
    (files / "b.csv").write_text("population,row_id,date,location\r\n12,10,2021-01-05,Ba\r\nmany,x11,2021-01-06,Be\r\n")
    panel, rejects = store_panel_from_csv(spark, str(files), *(str(tmp_path / t) for t in ("panel", "quarantine", "rejects")))
    found = [(r["row_id"], r["location"], r["field"], r["text"], r["file"].rpartition("/")[2]) for r in spark.read.parquet(rejects).collect()]
    assert as_rows(found) == as_rows([
        (7, "Ba", "New cases", "1,234", "a%20b.csv"), (7, "Ba", "population", "n/a", "a%20b.csv"), (8, "Ba", "date", "31/12/2021", "a%20b.csv"),
        (9, "Bo", "New cases", "", "a%20b.csv"), (None, "Be", "row_id", "x11", "b.csv"), (None, "Be", "population", "many", "b.csv"),
    ])
    stored = [(r["location"], r["row_id"], r["new_cases"], r["population"]) for r in read_panel(spark, panel.rpartition("/")[0], version=panel).collect()]
    assert as_rows(stored) == as_rows([("Ba", 7, None, None), ("Ba", 10, None, 12.0), ("Be", None, None, None), ("Bo", 9, None, None)])


def test_headers_of_many_files_take_as_many_jobs_as_those_of_one(spark, tmp_path):
    def jobs(count):
        folder = tmp_path / str(count)
        folder.mkdir()
        for i in range(count):
            (folder / f"{i}.csv").write_text(f"row_id,location,own {i}\n{i},Ba,x\n")
        spark.sparkContext.setJobGroup(str(count), "headers")
        assert len(headers(spark, str(folder))) == count
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(str(count)))

    assert jobs(1) == jobs(12)


def test_headers_are_found_without_a_scan_of_the_lines(spark, tmp_path):
    (tmp_path / "a.csv").write_text("row_id,location\n1,Ba\n")
    (tmp_path / "marked.csv").write_text('\ufeff"row_id",location\r\n2,Be\r\n')  # the same header after a byte order mark
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(b"location,row_id\nBo,3\n"))
    (tmp_path / "empty.csv").write_text("")
    spark.sparkContext.setJobGroup("first lines", "headers")
    found = headers(spark, str(tmp_path))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("first lines")
    assert {k: [f.rpartition("/")[2] for f in v] for k, v in found.items()} == {("row_id", "location"): ["a.csv", "marked.csv"], ("location", "row_id"): ["packed.csv.gz"]}
    assert as_rows([(r["row_id"], r["location"]) for r in read_reports_csv(spark, str(tmp_path)).collect()]) == as_rows([(1, "Ba"), (2, "Be"), (3, "Bo")])


def test_loading_parses_the_files_once(spark, tmp_path, monkeypatch):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text("row_id,location,date,new_cases\n1,Ba,2021-01-02,many\n2,,2021-01-02,5\n")
    written = []
    monkeypatch.setattr(jobs, "publish_snapshot", lambda df, *a, **k: written.append(df) or publish_snapshot(df, *a, **k))
    jobs.store_panel_from_csv(spark, str(tmp_path / "in"), *(str(tmp_path / t) for t in ("panel", "quarantine", "rejects")))
    assert sum("FileScan csv" in df._jdf.queryExecution().executedPlan().toString() for df in written) == 1
    assert sorted(df.count() for df in written) == [1, 1, 1, 2]


def test_parsing_runs_in_methods_that_the_jvm_compiles(spark, tmp_path):
    (tmp_path / "a.csv").write_text(",".join(REPORT_NAMES) + "\n")
    plans = parse_csv(spark, str(tmp_path), REPORTS_SCHEMA)._jdf.queryExecution().debug().codegenToSeq()
    sizes = [plans.apply(i)._3().maxMethodCodeSize() for i in range(plans.size())]
    assert sizes and max(sizes) < 8000  # bytes; larger methods stay interpreted


def test_parsed_rows_list_only_their_unreadable_fields(spark, tmp_path):
    (tmp_path / "a.csv").write_text('row_id,location,date,new_cases,new_deaths\n1,"",2021-01-02,"",NaN\n2,,2021-01-02,,5\nx,Ba,soon,1,2\n')
    rows = {r["location"]: r["_unreadable"] for r in parse_csv(spark, str(tmp_path), REPORTS_SCHEMA).collect()}
    assert rows == {"": [("new_cases", "")], None: None, "Ba": [("row_id", "x"), ("date", "soon")]}
