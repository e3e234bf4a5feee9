"""The yearly series (doctors per 1,000 people) and the geography dimension.

The wide table has one column per year; ``unpivot`` turns it into
``(location, year, value)`` in one ``Expand`` with no shuffle. Country names
are matched to the geography by exact text, so variant spellings drop out of
regional queries; ``unmatched_names`` lists them so aliases can be fixed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.operators.ranking import rank_entities
from panelkit.sources.schemas import YEAR_COLUMNS, YEARS


def _valid(column: str):
    return F.nanvl(F.col(column), F.lit(None).cast("double"))


def yearly_long(wide: DataFrame) -> DataFrame:
    """One row per (country, year) with a measured value; identical rows once."""
    rows = wide.select("country", *[_valid(c).alias(c) for c in YEAR_COLUMNS]).distinct()
    long = rows.unpivot("country", list(YEAR_COLUMNS), "year_column", "value")
    return long.where(F.col("value").isNotNull()).select(
        F.col("country").alias("location"),
        F.substring("year_column", 2, 4).cast("int").alias("year"),
        "value",
    )


def latest_yearly_value(wide: DataFrame) -> DataFrame:
    """Each country's value in its most recent year with one, searching every year.

    Computed per row with ``coalesce`` over the year columns from newest to
    oldest, so it needs no shuffle beyond removing identical rows.
    """
    newest_first = list(zip(reversed(YEARS), reversed(YEAR_COLUMNS)))
    value = F.coalesce(*[_valid(c) for _, c in newest_first])
    year = F.coalesce(*[F.when(_valid(c).isNotNull(), F.lit(y)) for y, c in newest_first])
    rows = wide.select(F.col("country").alias("location"), year.alias("year"), value.alias("value"))
    return rows.where(F.col("value").isNotNull()).distinct()


def with_region(long: DataFrame, geography: DataFrame, aliases: DataFrame | None = None) -> DataFrame:
    """Attach the geography region by exact name (inner join).

    ``aliases`` optionally maps variant spellings to geography names
    (columns ``alias, name``); a location matching an alias takes that
    name's region. The join strategy is left to adaptive execution, which
    broadcasts the geography only when its measured size is under the
    broadcast threshold.
    """
    geo = geography.select(F.col("name").alias("location"), "region")
    if aliases is not None:
        via_alias = aliases.select(F.col("alias").alias("location"), F.col("name").alias("_canonical")).join(
            geography.select(F.col("name").alias("_canonical"), "region"), "_canonical"
        )
        direct = geo.join(via_alias.select("location"), "location", "left_anti")
        geo = direct.unionByName(via_alias.select("location", "region"))
    return long.join(geo, "location", "inner")


def yearly_value(long: DataFrame, country: str, year: int) -> DataFrame:
    rows = long.where((F.col("location") == F.lit(country)) & (F.col("year") == F.lit(int(year))))
    return rows.select(F.col("location").alias("country"), "value")


def yearly_rank(long: DataFrame, year: int, n: int, highest: bool = True) -> DataFrame:
    rows = long.where(F.col("year") == F.lit(int(year))).select(F.col("location").alias("country"), "value")
    return rank_entities(rows, "value", n, descending=highest, tiebreak=("country",))


def yearly_rank_region(
    long: DataFrame, geography: DataFrame, year: int, region: str, n: int, highest: bool = True, aliases: DataFrame | None = None
) -> DataFrame:
    rows = with_region(long.where(F.col("year") == F.lit(int(year))), geography, aliases).where(F.col("region") == F.lit(region))
    rows = rows.select(F.col("location").alias("country"), "value", "region")
    return rank_entities(rows, "value", n, descending=highest, tiebreak=("country",))


def yearly_mean(long: DataFrame, year: int) -> DataFrame:
    """Mean over all countries in a year: always one row, null when none."""
    return long.where(F.col("year") == F.lit(int(year))).agg(F.avg("value").alias("mean"))


def yearly_mean_region(
    long: DataFrame, geography: DataFrame, year: int, region: str, aliases: DataFrame | None = None
) -> DataFrame:
    """Mean over one region's matched countries in a year: always one row."""
    rows = with_region(long.where(F.col("year") == F.lit(int(year))), geography, aliases).where(F.col("region") == F.lit(region))
    return rows.agg(F.avg("value").alias("mean"))


def region_of(geography: DataFrame, name: str) -> DataFrame:
    """The region of one place by exact name; empty text kept."""
    return geography.where(F.col("name") == F.lit(name)).select("name", "region")


def unmatched_names(wide: DataFrame, geography: DataFrame) -> DataFrame:
    """Distinct yearly-series country texts that equal no geography name."""
    names = wide.select("country").where(F.col("country").isNotNull()).distinct()
    geo = geography.select(F.col("name").alias("country"))
    return names.join(geo, "country", "left_anti")
