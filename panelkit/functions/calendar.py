"""Calendar helpers: month ranges, year-month keys and English month labels."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month names, January to December, for chart labels. Spelled out
# here so labels do not depend on the JVM's default locale.
MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)


def as_date(value) -> dt.date:
    """Accept a ``datetime.date`` or an ISO ``yyyy-MM-dd`` string."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def month_bounds(year: int, month: int) -> tuple[dt.date, dt.date]:
    """First day of the month and first day of the next month (half-open)."""
    first = dt.date(int(year), int(month), 1)
    nxt = dt.date(first.year + (first.month == 12), first.month % 12 + 1, 1)
    return first, nxt


def in_month(date_col: str | Column, year: int, month: int) -> Column:
    """Date in calendar month ``month`` of ``year``, as a range Parquet can push down."""
    first, nxt = month_bounds(year, month)
    c = F.col(date_col) if isinstance(date_col, str) else date_col
    return (c >= F.lit(first)) & (c < F.lit(nxt))


def in_range(date_col: str | Column, lo=None, hi=None) -> Column:
    """Inclusive optional bounds; a missing bound means no limit."""
    c = F.col(date_col) if isinstance(date_col, str) else date_col
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (c >= F.lit(as_date(lo)))
    if hi is not None:
        cond = cond & (c <= F.lit(as_date(hi)))
    return cond


def year_month(date_col: str | Column) -> Column:
    """Zero-padded ``yyyy-MM`` key of a date."""
    c = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.date_format(c, "yyyy-MM")


def month_label(year: Column, month: Column) -> Column:
    """English label such as ``March 2020``."""
    names = F.array(*[F.lit(n) for n in MONTH_NAMES])
    return F.concat(F.element_at(names, month.cast("int")), F.lit(" "), F.lpad(year.cast("string"), 4, "0"))


def label_of_year_month(ym: Column) -> Column:
    """English label of a ``yyyy-MM`` key."""
    return month_label(F.substring(ym, 1, 4).cast("int"), F.substring(ym, 6, 2).cast("int"))
