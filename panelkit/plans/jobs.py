"""End-to-end jobs that write tables: ingest, refresh and the flagship report.

Written tables live under the session's shared folder (``spark.checkpoint.dir``),
so every executor and a restarted driver can reach them.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelkit.functions.calendar import as_date
from panelkit.operators.panel import KEY, build_panel, keyed, quarantined
from panelkit.plans.common import MONTH, PANEL_SQL, PSEUDO_SQL, TOP_N, YEAR
from panelkit.plans.daily import month_ranking
from panelkit.session import shared_dir, table_path
from panelkit.sources.csv_files import parse_csv, unreadable_fields
from panelkit.sources.readers import reports_in
from panelkit.sources.schemas import REPORT_NAMES, REPORTS_SCHEMA
from panelkit.sources.sinks import current_snapshot_path, files_mark, new_version, publish_snapshot, read_result_csv, version_with_mark, write_result_csv

RELATIVE_N = 10
#: Small pages and a Bloom filter let a lookup of one place skip nearly all of a file that is sorted by place.
PANEL_FORM = {
    "parquet.page.row.count.limit": 2000, "parquet.bloom.filter.enabled#location": "true",
    "parquet.bloom.filter.adaptive.enabled": "true", "parquet.bloom.filter.max.bytes": 1 << 17,
}
PANEL_SCHEMA = T.StructType([*REPORTS_SCHEMA.fields, T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType())])


def panel_root(spark: SparkSession) -> str:
    return f"{shared_dir(spark)}/panelkit/tables/panel"


def quarantine_root(spark: SparkSession) -> str:
    return f"{shared_dir(spark)}/panelkit/tables/quarantine"


def store_panel(reports: DataFrame, panel_dir: str, quarantine_dir: str, mark: str = "") -> str:
    """Build the clean panel from a full feed snapshot and publish it as the new version.

    The panel is written partitioned by year and month so date-bounded
    readers prune whole folders, and sorted by location so that those of one place
    skip most of each file. Rows without a location or date go to the
    quarantine table under the same version name. ``mark`` tells which feed the version was made from.
    """
    version = new_version(mark)
    # One shuffle and one sort of the full rows serve both the choice of the latest delivery and the files: a task
    # gets a range of places within a month, so it writes a few well-sized files. The date splits places that are
    # delivered very often.
    order = ["year", "month", *KEY]
    dealt = keyed(reports).withColumn("year", F.year("date")).withColumn("month", F.month("date")).repartitionByRange(*order)
    panel = build_panel(dealt, REPORT_NAMES, ["year", "month"]).sortWithinPartitions(*order)
    publish_snapshot(quarantined(reports), quarantine_dir, version=version)
    return publish_snapshot(panel, panel_dir, ("year", "month"), version, PANEL_FORM)


def store_panel_from_csv(spark: SparkSession, csv_dir: str, panel_dir: str, quarantine_dir: str, rejects_dir: str) -> tuple[str, str]:
    """Load CSV deliveries into the stored panel; returns the paths of the new version and of its rejects.

    A field that can't be read as its column's type counts as null, so a row with an unreadable date is set
    aside. The rejects table keeps each such field with its text, its row's id and place, and its file.

    The files are parsed once, into a table under the shared folder from which all three results are made.
    """
    parsed = parse_csv(spark, csv_dir, REPORTS_SCHEMA)
    parsed = spark.read.schema(parsed.schema).parquet(publish_snapshot(parsed, f"{shared_dir(spark)}/panelkit/tables/parsed_reports"))
    panel = store_panel(parsed.select(*REPORT_NAMES), panel_dir, quarantine_dir)
    rejects = unreadable_fields(parsed, ["row_id", "location"])
    return panel, publish_snapshot(rejects, rejects_dir, version=panel.rpartition("/")[2])


def current_panel(spark: SparkSession, tables_dir: str) -> str:
    """The stored panel made from the feed as it is now; built only if no version was made from the same files."""
    mark = files_mark(spark, table_path(tables_dir, "daily_reports"))
    found = version_with_mark(spark, panel_root(spark), mark)
    return found or store_panel(reports_in(spark, tables_dir), panel_root(spark), quarantine_root(spark), mark)


def read_panel(spark: SparkSession, panel_dir: str, start=None, end=None, version: str | None = None) -> DataFrame:
    """The stored panel at ``version`` (a published path; default: the current one), with the feed's columns only.

    A filter on ``location`` reads only the pages of the files that may hold the place.

    Optional inclusive ``start``/``end`` dates also bound the ``year`` and
    ``month`` partition columns, so whole month folders outside the range
    are never listed or read.
    """
    stored = spark.read.schema(PANEL_SCHEMA).parquet(version or current_snapshot_path(spark, panel_dir))
    key = F.col("year") * 100 + F.col("month")
    if start is not None:
        first = as_date(start)
        stored = stored.where((key >= first.year * 100 + first.month) & (F.col("date") >= F.lit(first)))
    if end is not None:
        last = as_date(end)
        stored = stored.where((key <= last.year * 100 + last.month) & (F.col("date") <= F.lit(last)))
    return stored.select(*REPORT_NAMES)


def ingest_daily_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Turn the raw report feed into the stored clean panel and return it.

    Reads with a declared schema, sets aside rows without location or date,
    drops exact repeats and superseded revisions, and publishes the panel
    partitioned by year and month; a rerun publishes a new version that
    replaces the earlier one for every reader.
    """
    mark = files_mark(spark, table_path(tables_dir, "daily_reports"))
    version = store_panel(reports_in(spark, tables_dir), panel_root(spark), quarantine_root(spark), mark)
    return read_panel(spark, panel_root(spark), version=version)


STORED_PANEL_MONTH_SQL = f"WITH {PANEL_SQL} SELECT * FROM panel WHERE year(date) = {YEAR} AND month(date) = {MONTH}"


def stored_panel_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The preset month of the stored panel; only that month's folder is read, and the panel is rebuilt only if the feed has changed."""
    version = current_panel(spark, tables_dir)
    last = calendar.monthrange(YEAR, MONTH)[1]
    return read_panel(spark, panel_root(spark), dt.date(YEAR, MONTH, 1), dt.date(YEAR, MONTH, last), version)


def refresh_panel_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the stored panel as a whole with one rebuilt from the current feed.

    The new version is built only from the given snapshot, so rows that only
    the earlier panel held are gone; readers switch from the old to the new
    version at the commit, never seeing a mix.
    """
    return ingest_daily_reports(spark, tables_dir)


INGEST_DAILY_REPORTS_SQL = f"WITH {PANEL_SQL} SELECT * FROM panel"
REFRESH_PANEL_SNAPSHOT_SQL = INGEST_DAILY_REPORTS_SQL

MONTH_MOST_CASES_SQL = f"""WITH {PANEL_SQL}
SELECT location, sum(new_cases) AS value FROM panel
WHERE year(date) = {YEAR} AND month(date) = {MONTH} AND location NOT IN {PSEUDO_SQL}
AND new_cases IS NOT NULL AND new_deaths IS NOT NULL
GROUP BY location ORDER BY value DESC, location LIMIT {TOP_N}"""


def month_most_cases_report(reports: DataFrame, year: int, month: int, n: int, out_dir: str, relative=False) -> str:
    """Build the panel, rank the N locations with most new cases, save as CSV."""
    top = month_ranking(build_panel(reports), year, month, n, "cases", most=True, relative=relative)
    return write_result_csv(top, out_dir, single_file=True)


def month_most_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship job: the five locations with most new cases in the preset month.

    The result is written as one headered CSV folder under the shared folder,
    replacing the previous run's file, and returned as read back from it.
    """
    out = f"{shared_dir(spark)}/panelkit/results/month_most_cases"
    path = month_most_cases_report(reports_in(spark, tables_dir), YEAR, MONTH, TOP_N, out)
    return read_result_csv(spark, out, "location string, value double", path)


MONTH_MOST_CASES_RELATIVE_SQL = f"""WITH {PANEL_SQL}
SELECT location, sum(new_cases_per_million) AS value FROM panel
WHERE year(date) = {YEAR} AND month(date) = {MONTH} AND location NOT IN {PSEUDO_SQL}
AND new_cases_per_million IS NOT NULL AND new_deaths_per_million IS NOT NULL
GROUP BY location ORDER BY value DESC, location LIMIT {RELATIVE_N}"""


def month_most_cases_relative(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten locations with most new cases per million inhabitants in the preset month, also saved as a result file."""
    out = f"{shared_dir(spark)}/panelkit/results/month_most_cases_relative"
    path = month_most_cases_report(reports_in(spark, tables_dir), YEAR, MONTH, RELATIVE_N, out, relative=True)
    return read_result_csv(spark, out, "location string, value double", path)


