"""Clustering on planted points, silhouette against brute force, dense ids."""

from __future__ import annotations

import itertools

import pytest
from pyspark.sql import functions as F

from panelkit.operators import clustering as cl
from panelkit.operators.chartdata import cluster_projections
from panelkit.operators.ordinal import dense_ids

# Nine planted points: three tight groups on a wide x axis.
POINTS = [
    ("A", 0.0, 0.0),
    ("B", 10.0, 0.0),
    ("C", 0.0, 0.01),
    ("D", 1000.0, 0.0),
    ("E", 1010.0, 0.0),
    ("F", 1000.0, 0.01),
    ("G", 0.0, 1.0),
    ("H", 10.0, 1.0),
    ("I", 0.0, 1.01),
]


@pytest.fixture(scope="module")
def points(spark):
    return spark.createDataFrame(POINTS, "location string, x double, y double").coalesce(1)


def brute_silhouette(rows, labels):
    score = []
    for i, p in enumerate(rows):
        def mean_to(label, p=p, i=i):
            ds = [sum((a - b) ** 2 for a, b in zip(p, q)) for j, q in enumerate(rows) if labels[j] == label and j != i]
            return sum(ds) / len(ds) if ds else None

        a = mean_to(labels[i])
        if a is None:
            score.append(0.0)
            continue
        b = min(mean_to(other) for other in set(labels) if other != labels[i])
        score.append(0.0 if max(a, b) == 0 else (b - a) / max(a, b))
    return sum(score) / len(score)


def test_silhouette_matches_brute_force(spark, points):
    labels = {"A": "p", "B": "p", "C": "q", "D": "q", "E": "r", "F": "p", "G": "r", "H": "r", "I": "q"}
    df = points.withColumn("label", F.element_at(F.create_map(*[F.lit(x) for kv in labels.items() for x in kv]), F.col("location")))
    got = cl.silhouette_by_label(df, ["x", "y"], "label").collect()[0]["silhouette"]
    rows = [(x, y) for _, x, y in POINTS]
    want = brute_silhouette(rows, [labels[n] for n, _, _ in POINTS])
    assert got == pytest.approx(want, abs=1e-9)
    one = cl.silhouette_by_label(df.withColumn("label", F.lit("only")), ["x", "y"], "label").collect()[0]
    assert one["silhouette"] is None


def memberships(df):
    groups = {}
    for r in df.collect():
        groups.setdefault(r["cluster"], set()).add(r["location"])
    return sorted(sorted(g) for g in groups.values())


def test_raw_and_scaled_scores_pick_different_k(spark, points):
    prepared = cl.prepare_points(points, ["x", "y"])
    raw = cl.choose_k(prepared, range(2, 5), score_on="raw")
    scaled = cl.choose_k(prepared, range(2, 5), score_on="scaled")
    assert raw.best_k == 2
    assert scaled.best_k == 3
    assert [k for k, _, best in raw.curve if best] == [2]
    labelled = scaled.model.transform(prepared).select("location", "cluster")
    assert memberships(labelled) == [["A", "B", "C"], ["D", "E", "F"], ["G", "H", "I"]]


def test_assignments_are_lloyd_fixed_points(spark, points):
    out, curve = cl.cluster_assignments(points, ["x", "y"], ks=range(2, 6))
    rows = out.collect()
    assert [r["id"] for r in rows] == list(range(1, 10))
    assert [r["location"] for r in rows] == sorted(p[0] for p in POINTS)
    z = {r["location"]: (r["z_x"], r["z_y"]) for r in cl.standardize(points, ["x", "y"]).collect()}
    label = {r["location"]: r["cluster"] for r in rows}
    k = len(set(label.values()))
    assert k == [r["k"] for r in curve.collect() if r["is_best"]][0]
    means = {}
    for c in set(label.values()):
        members = [z[n] for n in label if label[n] == c]
        means[c] = tuple(sum(v) / len(members) for v in zip(*members))
    for name, c in label.items():
        own = sum((a - b) ** 2 for a, b in zip(z[name], means[c]))
        assert all(own <= sum((a - b) ** 2 for a, b in zip(z[name], m)) + 1e-12 for m in means.values())


def test_standardize_uses_sample_deviation_and_zero_for_constants(spark):
    df = spark.createDataFrame([("a", 1.0, 5.0), ("b", 3.0, 5.0)], "location string, u double, v double")
    got = {r["location"]: (r["z_u"], r["z_v"]) for r in cl.standardize(df, ["u", "v"]).collect()}
    s = 2 ** 0.5
    assert got["a"] == pytest.approx((-1 / s, 0.0)) and got["b"] == pytest.approx((1 / s, 0.0))


def test_dense_ids_follow_code_point_order_across_partitions(spark):
    names = ["b", "a", "Ä", "Z", "ab", "é", "e", "aa"] * 3  # repeats collapse
    df = spark.createDataFrame([(n,) for n in names], "location string").repartition(5)
    got = [tuple(r) for r in dense_ids(df, partitions=3).orderBy("id").collect()]
    want = sorted(set(names), key=lambda s: [ord(ch) for ch in s])
    assert got == [(n, i + 1) for i, n in enumerate(want)]


def test_projections_cover_every_pair_and_triple(spark):
    df = spark.createDataFrame([("a", 0, 1.0, 2.0, 3.0)], "location string, cluster int, f double, g double, h double")
    got = {r["projection"]: (r["x"], r["y"], r["z"]) for r in cluster_projections(df, ["f", "g", "h"]).collect()}
    want = {"|".join(p) for p in itertools.combinations("fgh", 2)} | {"f|g|h"}
    assert set(got) == want
    assert got["f|h"] == (1.0, 3.0, None) and got["f|g|h"] == (1.0, 2.0, 3.0)


@pytest.mark.parametrize("preset", ["cluster_indicators", "cluster_with_survey", "cluster_with_yearly"])
def test_presets_meet_the_assignment_rules(spark, data_root, preset):
    from panelkit.plans import clustering as plans

    out = getattr(plans, preset)(spark, f"{data_root}/sf0.01")
    features = out.columns[3:]
    rows = out.collect()
    assert [r["id"] for r in rows] == list(range(1, len(rows) + 1))
    names = [r["location"] for r in rows]
    assert names == sorted(names) and len(set(names)) == len(names)
    z = {r["location"]: tuple(r[f"z_{f}"] for f in features) for r in cl.standardize(out, features).collect()}
    label = {r["location"]: r["cluster"] for r in rows}
    k = len(set(label.values()))
    assert 2 <= k <= 9
    means = {}
    for c in set(label.values()):
        members = [z[n] for n in label if label[n] == c]
        means[c] = tuple(sum(v) / len(members) for v in zip(*members))
    for name, c in label.items():
        own = sum((a - b) ** 2 for a, b in zip(z[name], means[c]))
        assert all(own <= sum((a - b) ** 2 for a, b in zip(z[name], m)) + 1e-9 for m in means.values())


def test_kmeans_and_choose_k_presets(spark, data_root):
    from panelkit.plans import clustering as plans

    tables_dir = f"{data_root}/sf0.01"
    z = {r["location"]: tuple(r[1:]) for r in plans.standardize(spark, tables_dir).collect()}
    label = {r["location"]: r["cluster"] for r in plans.kmeans_fixed_k(spark, tables_dir).collect()}
    assert set(label) == set(z) and set(label.values()) == {0, 1}
    means = {}
    for c in (0, 1):
        members = [z[n] for n in label if label[n] == c]
        means[c] = tuple(sum(v) / len(members) for v in zip(*members))
    for name, c in label.items():
        own = sum((a - b) ** 2 for a, b in zip(z[name], means[c]))
        assert own <= sum((a - b) ** 2 for a, b in zip(z[name], means[1 - c])) + 1e-9

    curve = plans.choose_k(spark, tables_dir).orderBy("k").collect()
    assert [r["k"] for r in curve] == list(range(2, 2 + len(curve))) and len(curve) <= 8
    best = [r for r in curve if r["is_best"]]
    assert len(best) == 1
    scored = [r for r in curve if r["silhouette"] is not None]
    top = max(r["silhouette"] for r in scored)
    assert best[0]["silhouette"] == top and best[0]["k"] == min(r["k"] for r in scored if r["silhouette"] == top)


def test_dense_ids_property(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    # Made-up names over a mixed alphabet, including shared prefixes and accents.
    names = st.lists(st.text(alphabet="abAZéÄ ßçz", min_size=1, max_size=4), min_size=1, max_size=40)

    @settings(max_examples=5, deadline=None)
    @given(names, st.integers(min_value=1, max_value=6))
    def check(values, parts):
        df = spark.createDataFrame([(v,) for v in values], "location string")
        got = [tuple(r) for r in dense_ids(df, partitions=parts).orderBy("id").collect()]
        want = sorted(set(values), key=lambda s: [ord(ch) for ch in s])
        assert got == [(n, i + 1) for i, n in enumerate(want)]

    check()


def test_fit_cut_short_is_repeated_until_every_point_is_nearest_its_own_mean(spark):
    import numpy as np
    from pyspark.ml.functions import vector_to_array

    from panelkit.operators.clustering import _vector, fit_kmeans

    points = np.random.default_rng(3).normal(size=(400, 2))
    df = _vector(spark.createDataFrame([(float(x), float(y)) for x, y in points], "a double, b double"), ["a", "b"], "zvec")
    labelled = fit_kmeans(df, 6, rounds=1).transform(df).select(vector_to_array("zvec").alias("p"), "cluster").collect()
    x, label = np.array([r["p"] for r in labelled]), np.array([r["cluster"] for r in labelled])
    means = np.array([x[label == k].mean(axis=0) for k in range(6)])
    assert (((x[:, None] - means) ** 2).sum(axis=2).argmin(axis=1) == label).all()


@pytest.mark.parametrize("k", [2, 5, 9])
def test_empty_clusters_start_anew_until_all_are_used(spark, points, k):
    df = cl.prepare_points(points, ["x", "y"])
    centres = cl.with_all_clusters(df, [[0.0, 0.0]] * k)  # equal centres leave all but one cluster empty
    rows = [(tuple(r["zvec"]), r["cluster"]) for r in centres.transform(df).collect()]
    assert {c for _, c in rows} == set(range(k))
    means = {c: [sum(x) / len(x) for x in zip(*[p for p, own in rows if own == c], strict=True)] for c in range(k)}
    for point, cluster in rows:
        assert min(means, key=lambda c: (round(sum((a - b) ** 2 for a, b in zip(point, means[c], strict=True)), 9), c != cluster)) == cluster
