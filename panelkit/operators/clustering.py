"""K-means clustering of locations with an automatic choice of k.

Stages: standardise the features (z-scores with the sample standard
deviation), fit K-means for each k in a range, score each labelling with the
squared-Euclidean silhouette, keep the best k (smallest on a tie), and label
every location with it. Fitting and scoring use Spark ML, which keeps the
points distributed and only moves k centres and per-cluster sums.

The feature table is checkpointed to the shared folder before the fits, so
the eight fits reuse it instead of recomputing the panel, and a lost
executor does not send the job back to the raw feed.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelkit.operators.ordinal import dense_ids
from panelkit.session import shared_dir

SEED = 1
#: Rounds of the first fit; a fit that needs more is repeated with twice as many.
FIRST_ROUNDS = 300
#: Centres that move less than this between rounds stand still; sums of floats never repeat exactly.
TOLERANCE = 1e-9


def z_name(feature: str) -> str:
    return f"z_{feature}"


def standardize(df: DataFrame, features: Sequence[str], keep: Sequence[str] = ("location",)) -> DataFrame:
    """The ``keep`` columns plus one ``z_<feature>`` column per feature.

    z = (x - mean) / s with the sample standard deviation; z is 0 when s is
    0 or undefined (a single row). The statistics are one global aggregate,
    a single row whatever the input size, fetched once and applied as
    literals.
    """
    stats = df.agg(*[F.avg(f).alias(f"m_{f}") for f in features], *[F.stddev_samp(f).alias(f"s_{f}") for f in features]).first()

    def z(f: str):
        mean, sd = stats[f"m_{f}"], stats[f"s_{f}"]
        if mean is None or sd is None or sd == 0:
            return F.lit(0.0)
        return (F.col(f) - F.lit(float(mean))) / F.lit(float(sd))

    return df.select(*keep, *[z(f).alias(z_name(f)) for f in features])


def _vector(df: DataFrame, columns: Sequence[str], out: str) -> DataFrame:
    return VectorAssembler(inputCols=list(columns), outputCol=out, handleInvalid="error").transform(df)


@dataclass
class Centres:
    """K-means centres that label points by the nearest one, like a fitted Spark ML model."""

    centres: list[list[float]]
    features_col: str = "zvec"

    def clusterCenters(self) -> list[list[float]]:
        return self.centres

    def transform(self, points: DataFrame) -> DataFrame:
        return self.measured(points).withColumn("cluster", F.col("_nearest.cluster")).drop("_nearest")

    def measured(self, points: DataFrame) -> DataFrame:
        """Add ``_nearest``: the squared distance to the nearest centre, and its number."""
        at = vector_to_array(self.features_col)

        def distance(centre: list[float]):
            squares = F.zip_with(at, F.array(*[F.lit(float(x)) for x in centre]), lambda x, y: (x - y) * (x - y))
            return F.aggregate(squares, F.lit(0.0), lambda total, x: total + x)

        return points.withColumn("_nearest", F.least(*[F.struct(distance(c).alias("distance"), F.lit(i).alias("cluster")) for i, c in enumerate(self.centres)]))


def with_all_clusters(points: DataFrame, centres: Sequence[Sequence[float]], features_col: str = "zvec") -> Centres:
    """Go on from centres of which some have no points: an empty cluster starts anew at the point farthest from its own centre.

    Each new start lowers the sum of squared distances, so with at least as many distinct points as centres
    this ends with every cluster in use. A round brings one row per cluster to the driver.
    """
    now = Centres([[float(x) for x in c] for c in centres], features_col)
    at, size = vector_to_array(features_col), len(now.centres[0])
    while True:
        means = F.array(*[F.avg(F.get(at, F.lit(i))) for i in range(size)]).alias("mean")
        farthest = F.max(F.struct("_nearest.distance", at.alias("point"))).alias("farthest")
        found = {r["cluster"]: r for r in now.measured(points).groupBy("_nearest.cluster").agg(means, farthest).collect()}
        moved = [list(found[i]["mean"]) if i in found else c for i, c in enumerate(now.centres)]
        empty = [i for i in range(len(moved)) if i not in found]
        if not empty and max(abs(x - y) for a, b in zip(moved, now.centres, strict=True) for x, y in zip(a, b, strict=True)) < TOLERANCE:
            return Centres(moved, features_col)
        if empty:
            moved[empty[0]] = list(max(r["farthest"] for r in found.values())["point"])
        now = Centres(moved, features_col)


def fit_kmeans(points: DataFrame, k: int, features_col: str = "zvec", seed: int = SEED, rounds: int = FIRST_ROUNDS) -> KMeansModel | Centres:
    """K-means run until its centres stand still, with all k clusters in use.

    At that point every centre is the mean of its members and every point is
    nearest to its own centre. A fit cut short by its round limit is repeated
    with a higher one; from a fit with an empty cluster, ``with_all_clusters`` goes on.
    """
    while True:
        model = KMeans(k=int(k), seed=seed, maxIter=rounds, tol=TOLERANCE, featuresCol=features_col, predictionCol="cluster").fit(points)
        if model.summary.numIter < rounds:
            break
        rounds *= 2
    sizes = model.summary.clusterSizes
    if len(sizes) == k and all(sizes):
        return model
    centres = [list(c) for c in model.clusterCenters()]
    return with_all_clusters(points, centres + centres[:1] * (k - len(centres)), features_col)


def kmeans_fixed_k(z: DataFrame, k: int = 2, seed: int = SEED) -> DataFrame:
    """``(location, cluster)`` for K-means with k clusters on the z columns."""
    zcols = [c for c in z.columns if c.startswith("z_")]
    points = _vector(z, zcols, "zvec")
    model = fit_kmeans(points, k, seed=seed)
    return model.transform(points).select("location", F.col("cluster").cast("int").alias("cluster"))


def silhouette_score(df: DataFrame, vector_col: str, label_col: str) -> float | None:
    """Mean squared-Euclidean silhouette of a labelling; None with fewer than two labels."""
    labels = df.select(label_col).distinct().limit(2).count()
    if labels < 2:
        return None
    evaluator = ClusteringEvaluator(
        featuresCol=vector_col, predictionCol=label_col, metricName="silhouette", distanceMeasure="squaredEuclidean"
    )
    return float(evaluator.evaluate(df))


def silhouette_by_label(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """One-row ``silhouette`` of the rows labelled by a (text or numeric) column."""
    spark = df.sparkSession
    shared_dir(spark)
    rows = df.where(F.col(label).isNotNull()).select(label, *features).checkpoint(eager=True)
    if isinstance(rows.schema[label].dataType, T.StringType):
        indexed = StringIndexer(inputCol=label, outputCol="_label").fit(rows).transform(rows)
    else:
        indexed = rows.withColumn("_label", F.col(label).cast("double"))
    score = silhouette_score(_vector(indexed, features, "_raw"), "_raw", "_label")
    return spark.createDataFrame([(score,)], "silhouette double")


@dataclass
class Choice:
    curve: list[tuple[int, float | None, bool]]
    best_k: int | None
    model: KMeansModel | Centres | None


def choose_k(
    points: DataFrame, ks: Sequence[int] = range(2, 10), score_on: str = "raw", seed: int = SEED, parallelism: int = 4
) -> Choice:
    """Fit each k and score it; ``points`` carries ``zvec`` (scaled) and ``rawvec``.

    k is capped by the number of distinct points. ``score_on='raw'`` scores
    the unscaled features with labels from the scaled fit; ``'scaled'``
    scores the space the fit used. Ties go to the smaller k.

    The fits are independent, so up to ``parallelism`` of them are submitted
    at once from driver threads (as Spark ML's cross-validation does); each
    is still an ordinary distributed job, and the scheduler interleaves them.
    """
    distinct = points.select("zvec").distinct().count()
    col = "rawvec" if score_on == "raw" else "zvec"
    todo = [int(k) for k in ks if 2 <= k <= distinct]

    def fit_and_score(k: int):
        model = fit_kmeans(points, k, seed=seed)
        return k, silhouette_score(model.transform(points), col, "cluster"), model

    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(todo) or 1))) as pool:
        results = sorted(pool.map(fit_and_score, todo), key=lambda r: r[0])
    best = None
    for k, score, model in results:
        if score is not None and (best is None or score > best[1]):
            best = (k, score, model)
    best_k = best[0] if best else None
    curve = [(k, score, k == best_k) for k, score, _ in results]
    return Choice(curve, best_k, best[2] if best else None)


def curve_frame(spark, choice: Choice) -> DataFrame:
    return spark.createDataFrame(choice.curve, "k int, silhouette double, is_best boolean")


def prepare_points(features_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Checkpointed ``location``, raw features, ``zvec`` and ``rawvec``."""
    shared_dir(features_df.sparkSession)
    base = features_df.select("location", *features).checkpoint(eager=True)
    z = standardize(base, features, keep=("location", *features))
    zcols = [z_name(f) for f in features]
    return _vector(_vector(z, zcols, "zvec"), list(features), "rawvec")


def cluster_assignments(
    features_df: DataFrame, features: Sequence[str], ks: Sequence[int] = range(2, 10), score_on: str = "raw"
) -> tuple[DataFrame, DataFrame]:
    """Label every location with the best k; returns (assignments, silhouette curve).

    Assignments are ``id, location, cluster, <features>`` ordered by id, the
    ids numbering these locations 1..n in name order.
    """
    spark = features_df.sparkSession
    points = prepare_points(features_df, features)
    choice = choose_k(points, ks, score_on)
    if choice.model is None:
        labelled = points.select("location", *features, F.lit(0).alias("cluster"))
    else:
        labelled = choice.model.transform(points).select("location", *features, F.col("cluster").cast("int"))
    ids = dense_ids(labelled.select("location"))
    out = labelled.join(ids, "location").select("id", "location", "cluster", *features).orderBy("id")
    return out, curve_frame(spark, choice)
