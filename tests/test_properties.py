"""Distributed forms checked against brute-force versions on generated inputs."""

import random
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.functions import round_half_up_ratio
from marketlens.operators import clustering as KM
from marketlens.operators import segments as S


def _half_up(num: int, den: int, scale: int, factor: int) -> float:
    q = Fraction(num * factor, den) * 10**scale
    sign = -1 if q < 0 else 1
    q = abs(q)
    whole = int(q)
    if q - whole >= Fraction(1, 2):
        whole += 1
    return sign * whole / 10**scale


def test_round_half_up_ratio_is_exact(spark):
    rnd = random.Random(7)
    rows = [(rnd.randint(-10**9, 10**9), rnd.choice([1, 3, 7, 8, 200, 999983, rnd.randint(1, 10**6)]))
            for _ in range(400)]
    rows += [(1, 8), (5, 1000), (-5, 1000), (1, 200), (0, 5)]
    df = spark.createDataFrame(rows, "n long, d long")
    for scale, factor in [(2, 100), (1, 100), (0, 1), (2, 1)]:
        got = [r[0] for r in df.select(round_half_up_ratio(F.col("n"), F.col("d"), scale, factor)).collect()]
        want = [_half_up(n, d, scale, factor) for n, d in rows]
        assert got == want


def test_exact_quartiles_match_numpy(spark):
    rnd = np.random.default_rng(3)
    rows = []
    for cluster, size in [(0, 1), (1, 2), (2, 57), (3, 1200)]:
        vals = np.round(rnd.lognormal(3, 1.5, size), 2)
        vals[: size // 5] = vals[0]
        for i, v in enumerate(vals):
            rows.append((f"{cluster}-{i}", cluster, float(v), int(i % 7), float(v) / 3, float(i), int(v), float(i % 11)))
    schema = ("product_id string, cluster int, total_revenue double, times_sold long, avg_price double, "
              "avg_freight double, weight_g int, avg_delivery_days double")
    df = spark.createDataFrame(rows, schema)
    got = {(r.cluster, r.metric): r for r in S.cluster_box_stats(df).collect()}
    for (cluster, metric), r in got.items():
        v = np.array([row[schema.split(", ").index(next(s for s in schema.split(", ") if s.startswith(metric + " ")))]
                      for row in rows if row[1] == cluster], dtype=float)
        q1, med, q3 = np.percentile(v, [25, 50, 75])
        assert np.isclose([r.q1, r.median, r.q3], [q1, med, q3], rtol=1e-12, atol=1e-9).all()
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        assert r.lower_whisker == v[v >= lo].min() and r.upper_whisker == v[v <= hi].max()
        assert r.outliers == int(((v < lo) | (v > hi)).sum())


def test_box_stats_example(spark):
    rows = [(f"p{i}", 0, float(v), 1, 1.0, 1.0, 1, 1.0) for i, v in enumerate([1, 2, 3, 4, 5, 100])]
    df = spark.createDataFrame(rows, "product_id string, cluster int, total_revenue double, times_sold long, "
                                     "avg_price double, avg_freight double, weight_g int, avg_delivery_days double")
    r = [x for x in S.cluster_box_stats(df).collect() if x.metric == "total_revenue"][0]
    assert (r.q1, r.median, r.q3, r.lower_whisker, r.upper_whisker, r.outliers) == (2.25, 3.5, 4.75, 1.0, 5.0, 1)


def _points(spark, arrays):
    return spark.createDataFrame([(f"p{i:04d}", [float(x) for x in a]) for i, a in enumerate(arrays)],
                                 "product_id string, features array<double>")


def test_silhouette_equals_pairwise(spark):
    rnd = np.random.default_rng(5)
    pts = rnd.normal(size=(60, 6))
    labels = np.array([0] * 25 + [1] * 34 + [2])  # cluster 2 is a singleton
    df = _points(spark, pts).withColumn("cluster", F.lit(0))
    assigned = spark.createDataFrame(
        [(f"p{i:04d}", [float(x) for x in pts[i]], int(labels[i])) for i in range(60)],
        "product_id string, features array<double>, cluster int",
    )
    got = KM.silhouette(assigned).first()[0]
    d = ((pts[:, None, :] - pts[None, :, :]) ** 2).sum(-1)
    s = []
    for i in range(60):
        own = labels == labels[i]
        if own.sum() == 1:
            s.append(0.0)
            continue
        a = d[i, own & (np.arange(60) != i)].mean()
        b = min(d[i, labels == c].mean() for c in set(labels) if c != labels[i])
        s.append((b - a) / max(a, b))
    assert abs(got - float(np.mean(s))) < 1e-12
    assert df.count() == 60


def test_silhouette_null_with_one_cluster(spark):
    assigned = spark.createDataFrame([("a", [0.0] * 6, 0), ("b", [1.0] * 6, 0)],
                                     "product_id string, features array<double>, cluster int")
    assert KM.silhouette(assigned).first()[0] is None


def test_nearest_centre_ties_go_to_lower_index(spark):
    pts = _points(spark, [[0.0] * 6, [1.0] * 6, [0.5] * 6])
    centres = spark.createDataFrame([(0, [0.0] * 6), (1, [1.0] * 6)], "cluster int, centre array<double>")
    got = {r.product_id: r.cluster for r in KM.assign_nearest(pts, centres).collect()}
    assert got == {"p0000": 0, "p0001": 1, "p0002": 0}


def test_planted_clusters_are_found_and_labelled(spark):
    rnd = np.random.default_rng(11)
    centres = [np.full(6, -6.0), np.zeros(6), np.full(6, 6.0)]
    pts = np.vstack([c + rnd.normal(scale=0.1, size=(30, 6)) for c in centres])
    points = _points(spark, pts)
    scores, model, prepared = KM.select_k(points, k_values=range(2, 6))
    try:
        best = [r.k for r in scores.collect() if r.is_best]
        assert best == [3]
        assigned = KM.fitted_assignment(prepared, model)
        groups = {}
        for r in assigned.collect():
            groups.setdefault(int(r.product_id[1:]) // 30, set()).add(r.cluster)
        assert all(len(v) == 1 for v in groups.values()) and len({min(v) for v in groups.values()}) == 3
        revenue = assigned.withColumn("total_revenue", F.element_at("features", 1) + F.lit(100.0))
        labels = {r.product_id: r.cluster_label for r in KM.label_clusters(revenue).collect()}
        assert labels["p0060"] == "Premium" and labels["p0030"] == "Standard" and labels["p0000"] == "Economy"
    finally:
        prepared.unpersist()


def test_scatter_sample_is_whole_below_cap_and_stable_above(spark):
    rows = [(f"p{i}", 1.0, 2.0, 3.0, 4.0, 5.0) for i in range(300)]
    df = spark.createDataFrame(rows, "product_id string, log_revenue double, log_times_sold double, "
                                     "avg_price double, avg_freight double, log_weight double")
    assert S.scatter_sample(df, size=1000).count() == 300
    a = {r.product_id for r in S.scatter_sample(df, size=50).collect()}
    b = {r.product_id for r in S.scatter_sample(df.repartition(7), size=50).collect()}
    assert len(a) == 50 and a == b
    c = {r.product_id for r in S.scatter_sample(df, size=50, seed=43).collect()}
    assert c != a
    brute = df.orderBy(F.xxhash64(F.lit(42), F.col("product_id")), "product_id").limit(50)
    assert a == {r.product_id for r in brute.collect()}
