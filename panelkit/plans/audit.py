"""Preset audits of the raw feed and the panel as of a past delivery time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelkit.operators import audit
from panelkit.operators.panel import panel_as_of as build_panel_as_of
from panelkit.operators.panel import quarantined
from panelkit.plans.common import AS_OF, PANEL_SQL
from panelkit.session import shared_dir
from panelkit.sources.readers import reports_in
from panelkit.sources.schemas import DOUBLE_REPORT_COLUMNS
from panelkit.sources.sinks import new_version, publish_snapshot

COMPARE_REVISIONS_SQL = """WITH d AS (SELECT DISTINCT ON (row_id) * FROM daily_reports
                                    WHERE location IS NOT NULL AND date IS NOT NULL),
r AS (SELECT location, date, count(*) AS deliveries,
        arg_min(struct_pack(c := new_cases, d := new_deaths, t := reported_at), struct_pack(t := reported_at, r := row_id)) AS f,
        arg_max(struct_pack(c := new_cases, d := new_deaths, t := reported_at), struct_pack(t := reported_at, r := row_id)) AS l
      FROM d GROUP BY location, date HAVING count(*) > 1)
SELECT location, date, deliveries,
  CASE WHEN isnan(f.c) THEN NULL ELSE f.c END AS first_new_cases, CASE WHEN isnan(l.c) THEN NULL ELSE l.c END AS current_new_cases,
  CASE WHEN isnan(f.d) THEN NULL ELSE f.d END AS first_new_deaths, CASE WHEN isnan(l.d) THEN NULL ELSE l.d END AS current_new_deaths,
  f.t AS first_reported_at, l.t AS current_reported_at FROM r"""


def compare_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each revised place-day changed between its first and current delivery."""
    return audit.compare_revisions(reports_in(spark, tables_dir))


_ANY_NAN = " OR ".join(f"isnan({c})" for c in DOUBLE_REPORT_COLUMNS)

REPORT_QUALITY_ISSUES_SQL = f"""WITH d AS (SELECT DISTINCT ON (row_id) * FROM daily_reports),
k AS (SELECT location, date, count(*) AS n FROM d WHERE location IS NOT NULL AND date IS NOT NULL GROUP BY 1, 2)
SELECT 'exact_repeat' AS issue, (SELECT count(*) FROM daily_reports) - (SELECT count(*) FROM d) AS rows
UNION ALL SELECT 'null_location', count(*) FILTER (WHERE location IS NULL) FROM d
UNION ALL SELECT 'null_date', count(*) FILTER (WHERE date IS NULL) FROM d
UNION ALL SELECT 'superseded', coalesce(sum(n - 1), 0) FROM k
UNION ALL SELECT 'nan_value', count(*) FILTER (WHERE {_ANY_NAN}) FROM d
UNION ALL SELECT 'negative_new', count(*) FILTER (WHERE new_cases < 0 OR new_deaths < 0) FROM d
UNION ALL SELECT 'late', count(*) FILTER (WHERE epoch_us(reported_at) > (epoch_us(date::TIMESTAMP) + 7 * 86400000000)) FROM d"""


def report_quality_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the feed's data-quality problems by kind and write the quarantine table.

    Rows without a location or date are published as a quarantine snapshot
    under the shared folder, so each load leaves its set-aside rows for review.
    """
    reports = reports_in(spark, tables_dir)
    root = f"{shared_dir(spark)}/panelkit/tables/quarantine"
    publish_snapshot(quarantined(reports), root, version=new_version())
    return audit.report_quality_issues(reports)


PANEL_AS_OF_SQL = f"""WITH {PANEL_SQL.replace("WHERE location IS NOT NULL", "WHERE reported_at <= TIMESTAMPTZ '" + AS_OF.isoformat() + "' AND location IS NOT NULL")}
SELECT * FROM panel"""


def panel_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The panel as it stood at the preset delivery time."""
    return build_panel_as_of(reports_in(spark, tables_dir), AS_OF)
