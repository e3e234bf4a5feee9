"""Top-N and bottom-N rankings, overall and within groups.

Ties are broken by the entity name ascending, so the top N is always a
prefix of the top N+1. ``orderBy(...).limit(n)`` plans as
``TakeOrderedAndProject``: each task keeps its own N best rows and only those
reach the final merge. Per-group limits use ``row_number() <= n`` with a
literal N, which Spark turns into a ``WindowGroupLimit`` on both sides of the
shuffle, so a large group sends at most N rows per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _order(value: str, descending: bool, tiebreak: Sequence[str]):
    v = F.col(value).desc() if descending else F.col(value).asc()
    return [v, *[F.col(t).asc() for t in tiebreak]]


def rank_entities(df: DataFrame, value: str, n: int, descending: bool = True, tiebreak: Sequence[str] = ("location",)) -> DataFrame:
    """The first ``n`` rows by ``value`` (ties by ``tiebreak``); N = 0 gives none."""
    if n < 0:
        raise ValueError("n must be at least 0")
    return df.orderBy(*_order(value, descending, tiebreak)).limit(int(n))


def top_per_group(
    df: DataFrame,
    group: str,
    value: str,
    n: int,
    descending: bool = True,
    tiebreak: Sequence[str] = ("location",),
    position: str | None = None,
) -> DataFrame:
    """The first ``n`` rows of every group, optionally with their 1-based position."""
    if n < 0:
        raise ValueError("n must be at least 0")
    w = Window.partitionBy(group).orderBy(*_order(value, descending, tiebreak))
    ranked = df.withColumn("_pos", F.row_number().over(w)).where(F.col("_pos") <= F.lit(int(n)))
    if position:
        return ranked.withColumnRenamed("_pos", position)
    return ranked.drop("_pos")
