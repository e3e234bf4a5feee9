"""Row predicates shared by the panel queries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.spec import PSEUDO_LOCATIONS


def all_present(columns: Sequence[str]) -> Column:
    """True when every named column is non-null (NaN is null on the panel)."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond


def complete(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows with a location, a date and every named value present."""
    return df.where(all_present(["location", "date", *columns]))


def real_places(df: DataFrame, excluded: Sequence[str] = PSEUDO_LOCATIONS, column: str = "location") -> DataFrame:
    """Leave out the published aggregate rows (World, International)."""
    return df.where(~F.col(column).isin(*excluded))
