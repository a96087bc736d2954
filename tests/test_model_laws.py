"""Laws of the jobs whose values depend on fits or sketches."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.operators import fact as Fa
from marketlens.operators import reports as R
from marketlens.plans import jobs as J
from marketlens.plans import pipeline as PL
from marketlens.sources.tables import load_tables


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


def test_approx_unique_customers_within_ten_percent(spark, odd):
    approx = {r.order_yearmonth: r for r in J.approx_unique_customers_monthly(spark, odd).collect()}
    exact = {r.order_yearmonth: r for r in J.monthly_revenue(spark, odd).collect()}
    assert set(approx) == set(exact)
    for month, row in approx.items():
        want = exact[month].unique_customers
        assert row.num_items == exact[month].num_orders
        assert (want == 0 and row.approx_unique_customers == 0) or abs(row.approx_unique_customers - want) <= 0.1 * want


def test_approx_quartiles_are_close_in_rank(spark, odd):
    approx = {(r.cluster, r.metric): r for r in J.approx_cluster_box_stats(spark, odd).collect()}
    clustered = J._clustered(spark, odd).toPandas()
    for (cluster, metric), r in approx.items():
        v = np.sort(clustered.loc[clustered.cluster == cluster, metric].dropna().astype(float).to_numpy())
        n = len(v)
        for value, p in ((r.q1, 0.25), (r.median, 0.5), (r.q3, 0.75)):
            lo = np.searchsorted(v, value, side="left")
            hi = np.searchsorted(v, value, side="right") - 1
            assert value in v
            assert lo - 0.01 * n - 1 <= p * n <= hi + 0.01 * n + 1


def test_kmeans_fit_laws(spark, odd):
    first = sorted(J.kmeans_fit(spark, odd, k=4).collect())
    second = sorted(J.kmeans_fit(spark, odd, k=4).collect())
    assert first == second, "the same input and seed give the same fit"
    points = J.standardize_features(spark, odd).toPandas()
    assert sum(r.size for r in first) == len(points)
    centres = np.array([r.centre for r in first])
    x = np.array(points.features.tolist())
    nearest = ((x[:, None, :] - centres[None, :, :]) ** 2).sum(-1).argmin(1)
    sizes = np.bincount(nearest, minlength=len(centres))
    assert sorted(sizes[sizes > 0].tolist()) == sorted(r.size for r in first)


def test_select_k_has_one_best(spark, odd):
    rows = J.select_k(spark, odd).collect()
    assert [r.k for r in rows] == list(range(2, 9))
    assert sum(r.is_best for r in rows) == 1
    best = [r for r in rows if r.is_best][0]
    scored = [r for r in rows if r.silhouette is not None]
    assert best.silhouette == max(r.silhouette for r in scored)
    assert all(-1 <= r.silhouette <= 1 and r.wssse >= 0 for r in scored)


def test_segments_cover_every_product_and_follow_revenue_order(spark, odd):
    segments = J.segment_products(spark, odd)
    features = J.product_features(spark, odd)
    assert segments.count() == features.count()
    means = (
        segments.groupBy("cluster", "cluster_label")
        .agg(F.avg("total_revenue").alias("m"))
        .orderBy(F.col("m").desc(), "cluster")
        .collect()
    )
    names = ["Premium", "Standard", "Economy", "Low-value"]
    for i, r in enumerate(means):
        assert r.cluster_label == (names[i] if i < 4 else f"Cluster {r.cluster}")


def test_reconciliation_fails_on_a_wrong_report(spark, odd):
    fact = Fa.order_fact(load_tables(spark, odd))
    sources = PL.reconciliation_sources(fact)
    assert all(r.agrees for r in PL.report_reconciliation(fact, sources).collect())
    sources["monthly_revenue"] = R.monthly_revenue(fact).withColumn("revenue", F.col("revenue") + 1)
    rows = {r.source: r.agrees for r in PL.report_reconciliation(fact, sources).collect()}
    assert rows["monthly_revenue"] is False and rows["fact"] is True


def test_kmeans_assign_agrees_with_the_fit(spark, odd):
    assigned = J.kmeans_assign(spark, odd, k=4)
    sizes = {r.cluster: r["count"] for r in assigned.groupBy("cluster").count().collect()}
    fitted = {r.cluster: r.size for r in J.kmeans_fit(spark, odd, k=4).collect()}
    assert sizes == fitted
    assert assigned.count() == J.product_features(spark, odd).count()


def test_kmeans_assign_uses_the_kept_fit(spark, odd, monkeypatch):
    from marketlens.operators import clustering as KM

    J.kmeans_fit(spark, odd, k=3)

    def refit(*args, **options):
        raise AssertionError("fitted again")

    monkeypatch.setattr(KM, "fit_kmeans", refit)
    assert J.kmeans_assign(spark, odd, k=3).count() == J.product_features(spark, odd).count()


def test_batched_scores_equal_single_fit_scores(spark, odd):
    from marketlens.operators import clustering as KM
    from marketlens.operators import features as FE

    points = FE.standardize(FE.assemble_features(FE.with_log_features(J.product_features(spark, odd))))
    scores, model, prepared = KM.select_k(points, k_values=range(2, 5))
    try:
        best = [r for r in scores.collect() if r.is_best][0]
        assigned = KM.fitted_assignment(prepared, model)
        single = KM.silhouette(assigned).first()[0]
        err = KM.wssse(assigned, KM.model_centres(spark, model)).first()[0]
        assert abs(best.silhouette - single) < 1e-12
        assert abs(best.wssse - err) <= 1e-9 * max(1.0, err)
    finally:
        prepared.unpersist()


def test_fits_are_scored_on_blocks_of_points_like_one_by_one(spark):
    from marketlens.operators import clustering as KM

    source = np.random.default_rng(5)
    vectors = np.vstack([source.normal(size=(700, KM.WIDTH)), np.full((1, KM.WIDTH), 50.0)])
    rows = [(f"p{i:04}", [float(v) for v in x]) for i, x in enumerate(vectors)]
    points = spark.createDataFrame(rows, "product_id string, features array<double>")
    prepared = KM.arranged(points, partitions=3)
    packed = KM.blocks(prepared)
    assert packed.count() == 3, "a pass reads a row per block, not one per point"

    far = vectors[-1]  # alone in its cluster
    nowhere = np.full(KM.WIDTH, -900.0)  # nearest to no point
    fits = {2: [vectors[0], far], 4: [vectors[0], far, nowhere, vectors[1]], 3: [vectors[0], nowhere, nowhere]}
    scores = KM.evaluate_models(packed, {k: KM.FittedCentres(np.array(c)) for k, c in fits.items()})
    for k, centres in fits.items():
        frame = KM.centres_frame(spark, centres)
        assigned = KM.assign_nearest(points, frame)
        single = KM.silhouette(assigned).first()[0]
        assert scores[k][0] == (None if single is None else pytest.approx(single, abs=1e-12))
        assert scores[k][1] == pytest.approx(KM.wssse(assigned, frame).first()[0], rel=1e-12)
    assert scores[3][0] is None
