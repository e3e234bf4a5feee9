"""Shared pieces of the preset jobs: default parameters and the panel in SQL.

Each preset job is a function of ``(spark, tables_dir)``: it reads the input
tables from the folder, and returns the result DataFrame for the parameters below.

Every preset with a stated result has SQL beside it that states the expected
rows, written for DuckDB over the input tables registered as views under
their own names; the tests compare each preset with it.
"""

from __future__ import annotations

import datetime as dt

from panelkit.sources.schemas import DOUBLE_REPORT_COLUMNS, REPORT_NAMES
from panelkit.spec import PSEUDO_LOCATIONS

# Default parameters of the preset jobs.
YEAR, MONTH = 2021, 3
DAY = dt.date(2021, 3, 15)
PERIOD = (dt.date(2021, 1, 1), dt.date(2021, 6, 30))
TOP_N = 5
GROUP_N = 3
PLACE, OTHER_PLACE = "Ba Islands", "Bepemulålå Province"
INDICATOR = "gdp_per_capita"
YEARLY_YEAR = 2016
AS_OF = dt.datetime(2021, 6, 30, 0, 0, 0, tzinfo=dt.timezone.utc)

PSEUDO_SQL = "(" + ", ".join(f"'{p}'" for p in PSEUDO_LOCATIONS) + ")"


def _clean(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" if c in DOUBLE_REPORT_COLUMNS else c


# The clean panel in SQL: exact repeats and superseded revisions removed
# (latest reported_at, then row_id, per location and date), NaN as null.
PANEL_SQL = (
    "panel AS (SELECT "
    + ", ".join(_clean(c) for c in REPORT_NAMES)
    + " FROM (SELECT *, row_number() OVER (PARTITION BY location, date ORDER BY reported_at DESC, row_id DESC) AS rn_"
    " FROM daily_reports WHERE location IS NOT NULL AND date IS NOT NULL) AS d WHERE rn_ = 1)"
)

FIRST_PLACE_SQL, SECOND_PLACE_SQL = f"'{PLACE}'", f"'{OTHER_PLACE}'"
