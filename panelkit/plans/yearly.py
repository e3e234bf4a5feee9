"""Preset jobs over the yearly series and the geography dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.operators import yearly as yr
from panelkit.plans.common import TOP_N, YEARLY_YEAR
from panelkit.session import shared_dir
from panelkit.sources.readers import countries_in, yearly_in
from panelkit.sources.schemas import YEAR_COLUMNS, YEARS
from panelkit.sources.sinks import publish_snapshot

Y = YEARLY_YEAR

# The yearly series in long form, identical rows once, in SQL.
YEARLY_LONG_SQL = "yearly AS (" + " UNION ALL ".join(
    f"SELECT country AS location, {y} AS year, {c} AS value FROM (SELECT DISTINCT * FROM doctors_yearly) AS d "
    f"WHERE {c} IS NOT NULL AND NOT isnan({c})"
    for y, c in zip(YEARS, YEAR_COLUMNS)
) + ")"

# The first country by name with a value in the preset year.
FIRST_COUNTRY_SQL = f"(SELECT min(location) FROM yearly WHERE year = {Y})"
# The region holding the most geography rows (non-empty), ties by name.
BUSIEST_REGION_SQL = "(SELECT region FROM countries WHERE region <> '' GROUP BY region ORDER BY count(*) DESC, region LIMIT 1)"


def _first_country(long: DataFrame, year: int) -> str | None:
    """The first country by name with a value in ``year``; None (matching nothing) if none."""
    return long.where(F.col("year") == F.lit(year)).agg(F.min("location")).first()[0]


def busiest_region(geography: DataFrame) -> str | None:
    """The non-empty region with the most geography rows, ties by name; None if none."""
    row = (
        geography.where(F.col("region") != F.lit(""))
        .groupBy("region")
        .count()
        .orderBy(F.col("count").desc(), F.col("region"))
        .limit(1)
        .first()
    )
    return row[0] if row else None


INGEST_YEARLY_SERIES_SQL = f"WITH {YEARLY_LONG_SQL} SELECT location, year, value FROM yearly"


def ingest_yearly_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unpivot the wide yearly table and publish it as the long yearly table."""
    root = f"{shared_dir(spark)}/panelkit/tables/yearly"
    table = yr.yearly_long(yearly_in(spark, tables_dir))
    return spark.read.schema(table.schema).parquet(publish_snapshot(table, root))


def _long(spark: SparkSession, tables_dir: str) -> DataFrame:
    return yr.yearly_long(yearly_in(spark, tables_dir))


YEARLY_VALUE_SQL = f"""WITH {YEARLY_LONG_SQL}
SELECT location AS country, value FROM yearly WHERE year = {Y} AND location = {FIRST_COUNTRY_SQL}"""


def yearly_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first country's value in the preset year."""
    long = _long(spark, tables_dir)
    return yr.yearly_value(long, _first_country(long, Y), Y)


def _rank_sql(order: str) -> str:
    return f"""WITH {YEARLY_LONG_SQL}
SELECT location AS country, value FROM yearly WHERE year = {Y} ORDER BY value {order}, country LIMIT {TOP_N}"""


YEARLY_TOP_SQL = _rank_sql("DESC")
YEARLY_BOTTOM_SQL = _rank_sql("ASC")


def yearly_top(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five countries with most doctors per 1,000 people in the preset year."""
    return yr.yearly_rank(_long(spark, tables_dir), Y, TOP_N, highest=True)


def yearly_bottom(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five countries with fewest doctors per 1,000 people in the preset year."""
    return yr.yearly_rank(_long(spark, tables_dir), Y, TOP_N, highest=False)


def _region_rank_sql(order: str) -> str:
    return f"""WITH {YEARLY_LONG_SQL}
SELECT y.location AS country, y.value, c.region FROM yearly AS y JOIN countries AS c ON y.location = c.name
WHERE y.year = {Y} AND c.region = {BUSIEST_REGION_SQL} ORDER BY y.value {order}, country LIMIT {TOP_N}"""


YEARLY_TOP_REGION_SQL = _region_rank_sql("DESC")
YEARLY_BOTTOM_REGION_SQL = _region_rank_sql("ASC")


def yearly_top_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five countries of the busiest region with most doctors in the preset year."""
    geo = countries_in(spark, tables_dir)
    return yr.yearly_rank_region(_long(spark, tables_dir), geo, Y, busiest_region(geo), TOP_N, highest=True)


def yearly_bottom_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five countries of the busiest region with fewest doctors in the preset year."""
    geo = countries_in(spark, tables_dir)
    return yr.yearly_rank_region(_long(spark, tables_dir), geo, Y, busiest_region(geo), TOP_N, highest=False)


YEARLY_MEAN_SQL = f"WITH {YEARLY_LONG_SQL} SELECT avg(value) AS mean FROM yearly WHERE year = {Y}"
YEARLY_MEAN_REGION_SQL = f"""WITH {YEARLY_LONG_SQL}
SELECT avg(y.value) AS mean FROM yearly AS y JOIN countries AS c ON y.location = c.name
WHERE y.year = {Y} AND c.region = {BUSIEST_REGION_SQL}"""


def yearly_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean doctors per 1,000 people over all countries in the preset year."""
    return yr.yearly_mean(_long(spark, tables_dir), Y)


def yearly_mean_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean doctors per 1,000 people over the busiest region in the preset year."""
    geo = countries_in(spark, tables_dir)
    return yr.yearly_mean_region(_long(spark, tables_dir), geo, Y, busiest_region(geo))


LATEST_YEARLY_VALUE_SQL = f"""WITH {YEARLY_LONG_SQL}
SELECT DISTINCT location, max(year) OVER (PARTITION BY location) AS year,
       arg_max(value, year) OVER (PARTITION BY location) AS value FROM yearly"""


def latest_yearly_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each country's most recent measured value, with its year."""
    return yr.latest_yearly_value(yearly_in(spark, tables_dir))


REGION_OF_SQL = "SELECT name, region FROM countries WHERE name = (SELECT min(name) FROM countries)"


def region_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The region of the first geography name."""
    geo = countries_in(spark, tables_dir)
    return yr.region_of(geo, geo.agg(F.min("name")).first()[0])


INGEST_GEOGRAPHY_SQL = "SELECT * FROM countries"


def ingest_geography(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the geography with every column as text and publish the dimension table."""
    root = f"{shared_dir(spark)}/panelkit/tables/geography"
    table = countries_in(spark, tables_dir)
    return spark.read.schema(table.schema).parquet(publish_snapshot(table, root))


UNMATCHED_YEARLY_NAMES_SQL = """SELECT DISTINCT country FROM doctors_yearly
WHERE country NOT IN (SELECT name FROM countries WHERE name IS NOT NULL)"""


def unmatched_yearly_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly-series country names that match no geography name."""
    return yr.unmatched_names(yearly_in(spark, tables_dir), countries_in(spark, tables_dir))
