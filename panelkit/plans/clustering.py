"""Preset feature, numbering and clustering jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelkit.functions.measures import real_places
from panelkit.operators import clustering as cl
from panelkit.operators import features as ft
from panelkit.operators import survey as sv
from panelkit.operators import yearly as yr
from panelkit.operators.chartdata import cluster_projections as projections_of
from panelkit.operators.ordinal import dense_ids
from panelkit.operators.panel import build_panel
from panelkit.plans.common import PANEL_SQL, PSEUDO_SQL
from panelkit.plans.survey import SURVEY_LONG_SQL
from panelkit.plans.yearly import YEARLY_LONG_SQL
from panelkit.session import shared_dir
from panelkit.sources.readers import reports_in, survey_in, yearly_in
from panelkit.sources.sinks import write_result_csv
from panelkit.spec import DEFAULT_CLUSTER_FEATURES

FEATURES = DEFAULT_CLUSTER_FEATURES
SURVEY_FEATURES = ("total_deaths_per_million", "importance_strongly_agree")
YEARLY_FEATURES = ("total_deaths_per_million", "physicians_per_thousand")


def _panel(spark: SparkSession, tables_dir: str, features=FEATURES) -> DataFrame:
    """The panel columns the feature tables read, deduped in the compact struct form."""
    return build_panel(reports_in(spark, tables_dir), ("location", "date", "continent", *features))


def _latest_sql(features) -> str:
    present = " AND ".join(f"{f} IS NOT NULL" for f in features)
    return f"""{PANEL_SQL},
lf AS (SELECT location, continent, date, {', '.join(features)} FROM (
  SELECT *, row_number() OVER (PARTITION BY location ORDER BY date DESC) AS rn FROM panel
  WHERE location NOT IN {PSEUDO_SQL} AND {present}) AS x WHERE rn = 1)"""


LATEST_FEATURES_SQL = f"WITH {_latest_sql(FEATURES)} SELECT * FROM lf"


def latest_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each real location's newest row with all default clustering features."""
    return ft.latest_features(_panel(spark, tables_dir))


FEATURES_WITH_SURVEY_SQL = f"""WITH {_latest_sql(("total_deaths_per_million",))}, {SURVEY_LONG_SQL},
sf AS (SELECT location, arg_max(pct, year) AS importance_strongly_agree FROM survey
       WHERE topic = 'importance' AND answer = 'strongly agree' GROUP BY location)
SELECT lf.location, lf.date, lf.total_deaths_per_million, sf.importance_strongly_agree
FROM lf JOIN sf ON lf.location = sf.location"""


def features_with_survey(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest deaths per million joined with the latest importance 'strongly agree' share."""
    long = sv.survey_long(survey_in(spark, tables_dir))
    return ft.features_with_survey(_panel(spark, tables_dir, ("total_deaths_per_million",)), long)


FEATURES_WITH_YEARLY_SQL = f"""WITH {_latest_sql(("total_deaths_per_million",))}, {YEARLY_LONG_SQL},
ly AS (SELECT location, arg_max(value, year) AS physicians_per_thousand FROM yearly GROUP BY location)
SELECT lf.location, lf.date, lf.total_deaths_per_million, ly.physicians_per_thousand
FROM lf JOIN ly ON lf.location = ly.location"""


def features_with_yearly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest deaths per million joined with the latest doctors per 1,000 people."""
    latest = yr.latest_yearly_value(yearly_in(spark, tables_dir))
    return ft.features_with_yearly(_panel(spark, tables_dir, ("total_deaths_per_million",)), latest)


ENTITY_ORDINAL_SQL = f"""WITH {PANEL_SQL}
SELECT location, row_number() OVER (ORDER BY location) AS id FROM (
  SELECT DISTINCT location FROM panel WHERE location NOT IN {PSEUDO_SQL}) AS d"""


def entity_ordinal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids 1..n for the real locations in name order."""
    return dense_ids(real_places(build_panel(reports_in(spark, tables_dir)).select("location")))


def _z_sql() -> str:
    stats = ", ".join(f"avg({f}) AS m_{f}, stddev_samp({f}) AS s_{f}" for f in FEATURES)
    zs = ", ".join(
        f"CASE WHEN s_{f} IS NULL OR s_{f} = 0 THEN 0.0 ELSE ({f} - m_{f}) / s_{f} END AS z_{f}" for f in FEATURES
    )
    return f"WITH {_latest_sql(FEATURES)}, st AS (SELECT {stats} FROM lf) SELECT location, {zs} FROM lf, st"


STANDARDIZE_SQL = _z_sql()


def _stored_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The default features, computed once for the passes that need them."""
    shared_dir(spark)
    return ft.latest_features(_panel(spark, tables_dir)).select("location", *FEATURES).checkpoint(eager=True)


def standardize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """z-scores of the default clustering features across locations."""
    return cl.standardize(_stored_features(spark, tables_dir), FEATURES)


def _silhouette_sql() -> str:
    dist = " + ".join(f"(a.{f} - b.{f}) * (a.{f} - b.{f})" for f in FEATURES)
    return f"""WITH {_latest_sql(FEATURES)},
p AS (SELECT * FROM lf WHERE continent IS NOT NULL),
d AS (SELECT a.location, a.continent AS ca, b.continent AS cb, avg({dist}) AS md
      FROM p AS a JOIN p AS b ON a.location <> b.location GROUP BY 1, 2, 3),
s AS (SELECT p.location,
        (SELECT md FROM d WHERE d.location = p.location AND d.cb = p.continent) AS a_,
        (SELECT min(md) FROM d WHERE d.location = p.location AND d.cb <> p.continent) AS b_
      FROM p)
SELECT CASE WHEN (SELECT count(DISTINCT continent) FROM p) < 2 THEN NULL ELSE
  avg(CASE WHEN a_ IS NULL THEN 0.0 WHEN greatest(a_, b_) = 0 THEN 0.0 ELSE (b_ - a_) / greatest(a_, b_) END) END
  AS silhouette FROM s"""


SILHOUETTE_SQL = _silhouette_sql()


def silhouette(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silhouette of the continents as a labelling of the locations' raw features."""
    rows = ft.latest_features(_panel(spark, tables_dir))
    return cl.silhouette_by_label(rows, FEATURES, "continent")


def kmeans_fixed_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-cluster K-means of the locations' standardised default features."""
    return cl.kmeans_fixed_k(cl.standardize(_stored_features(spark, tables_dir), FEATURES), 2)


def choose_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silhouette of each k from 2 to 9, the best one marked."""
    points = cl.prepare_points(ft.latest_features(_panel(spark, tables_dir)), FEATURES)
    return cl.curve_frame(spark, cl.choose_k(points))


def cluster_assignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Locations labelled with the best k on the default features."""
    out, _ = cl.cluster_assignments(ft.latest_features(_panel(spark, tables_dir)), FEATURES)
    return out


def _write(spark: SparkSession, name: str, assignments: DataFrame, curve: DataFrame) -> DataFrame:
    root = f"{shared_dir(spark)}/panelkit/results/{name}"
    stored = assignments.checkpoint(eager=True)
    write_result_csv(stored, f"{root}/assignments")
    write_result_csv(curve, f"{root}/silhouette", single_file=True)
    return stored.orderBy("id")


def cluster_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster real locations on deaths per million, GDP per capita and hospital beds.

    Writes the assignments and the silhouette curve as result files.
    """
    out, curve = cl.cluster_assignments(ft.latest_features(_panel(spark, tables_dir)), FEATURES)
    return _write(spark, "cluster_indicators", out, curve)


def cluster_with_survey(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster locations on deaths per million and the importance 'strongly agree' share."""
    feats = features_with_survey(spark, tables_dir)
    out, curve = cl.cluster_assignments(feats, SURVEY_FEATURES)
    return _write(spark, "cluster_with_survey", out, curve)


def cluster_with_yearly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster locations on deaths per million and the latest doctors per 1,000 people."""
    feats = features_with_yearly(spark, tables_dir)
    out, curve = cl.cluster_assignments(feats, YEARLY_FEATURES)
    return _write(spark, "cluster_with_yearly", out, curve)


def cluster_projections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """2D and 3D projections of the indicator clustering, for scatter charts."""
    out = cluster_indicators(spark, tables_dir)
    return projections_of(out, FEATURES)


