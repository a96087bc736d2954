"""K-Means product segmentation and its evaluation.

Points are ``product_id`` plus a ``features`` array of doubles (see
:mod:`marketlens.operators.features`). Centres are small (k rows), so they
are gathered into one array and broadcast; every per-point computation
(nearest centre, silhouette terms, squared error) is a column expression over
that array, and every summary is a grouped aggregate. No pair of points is
ever formed: the silhouette uses the identity

    mean_y in D ||x - y||^2 = ||x||^2 - 2 x . mean(D) + mean_y in D ||y||^2,

so each point needs only per-cluster counts, sums and sums of squares.
A single fit uses ``pyspark.ml.clustering.KMeans`` on a cached, deterministically
arranged copy of the points. To compare several k, :func:`fit_together` moves the
centres of all of them in the same passes over the points.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.operators.features import FEATURE_COLUMNS

WIDTH = len(FEATURE_COLUMNS)
# Segment names, given to clusters from the highest mean revenue down; later ones are numbered.
DEFAULT_LABELS: tuple[str, ...] = ("Premium", "Standard", "Economy", "Low-value")


def _sq_dist(x: Column, c: Column) -> Column:
    """Squared Euclidean distance between two arrays of WIDTH doubles, summed in element order."""
    total = None
    for j in range(WIDTH):
        d = (x[j] - c[j]) * (x[j] - c[j])
        total = d if total is None else total + d
    return total


def centres_from_points(points: DataFrame, n: int = 5) -> DataFrame:
    """Fixed centres: the features of the ``n`` products with the smallest ids, as ``cluster, centre``.

    The top-n runs distributed; only n rows are numbered.
    """
    head = points.orderBy("product_id").limit(n)
    return head.select(
        (F.row_number().over(Window.orderBy("product_id")) - 1).cast("int").alias("cluster"),
        F.col("features").alias("centre"),
    )


def centres_frame(spark: SparkSession, centres: list) -> DataFrame:
    """Centres given as a list of vectors (for example a fitted model's) as ``cluster, centre``."""
    rows = [(i, [float(v) for v in c]) for i, c in enumerate(centres)]
    schema = T.StructType(
        [T.StructField("cluster", T.IntegerType()), T.StructField("centre", T.ArrayType(T.DoubleType()))]
    )
    return spark.createDataFrame(rows, schema)


def _centre_array(centres: DataFrame) -> DataFrame:
    """All centres in one row, ordered by cluster index (k is small by construction)."""
    return centres.agg(F.array_sort(F.collect_list(F.struct("cluster", "centre"))).alias("_centres"))


def assign_nearest(points: DataFrame, centres: DataFrame) -> DataFrame:
    """Adds ``cluster``: the centre at the smallest Euclidean distance, the lower index on ties."""
    dists = F.transform(
        F.col("_centres"), lambda c: F.struct(_sq_dist(F.col("features"), c["centre"]).alias("d"), c["cluster"].alias("i"))
    )
    return (
        points.crossJoin(F.broadcast(_centre_array(centres)))
        .withColumn("cluster", F.array_min(dists)["i"])
        .drop("_centres")
    )


def _cluster_stats(assigned: DataFrame) -> DataFrame:
    """Per cluster: size, element-wise sum and sum of squared norms, all in one row."""
    norm2 = _sq_dist(F.col("features"), F.array(*[F.lit(0.0)] * WIDTH))
    per = assigned.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n"),
        F.array(*[F.sum(F.col("features")[j]) for j in range(WIDTH)]).alias("s"),
        F.sum(norm2).alias("q"),
    )
    return per.agg(F.collect_list(F.struct("cluster", "n", "s", "q")).alias("_stats"))


def silhouette_scores(assigned: DataFrame) -> DataFrame:
    """Adds ``silhouette``: the per-point silhouette with squared Euclidean distance.

    a = mean squared distance to the other members of its cluster, b = the
    smallest mean squared distance to another non-empty cluster; a point alone
    in its cluster scores 0. The per-cluster table, k rows, is broadcast.
    """
    x = F.col("features")
    xx = _sq_dist(x, F.array(*[F.lit(0.0)] * WIDTH))

    def dot(s):
        total = None
        for j in range(WIDTH):
            t = x[j] * s[j]
            total = t if total is None else total + t
        return total

    # Sum over the members y of a cluster of ||x - y||^2 = n ||x||^2 - 2 x . S + Q.
    def spread(st):
        return st["n"] * F.col("_xx") - F.lit(2.0) * dot(st["s"]) + st["q"]

    own = F.filter(F.col("_stats"), lambda st: st["cluster"] == F.col("cluster"))[0]
    others = F.filter(F.col("_stats"), lambda st: st["cluster"] != F.col("cluster"))
    a = spread(own) / (own["n"] - F.lit(1))
    b = F.array_min(F.transform(others, lambda st: spread(st) / st["n"]))
    s = (
        F.when(own["n"] <= 1, F.lit(0.0))
        .when(F.col("_a") < F.col("_b"), F.lit(1.0) - F.col("_a") / F.col("_b"))
        .when(F.col("_a") > F.col("_b"), F.col("_b") / F.col("_a") - F.lit(1.0))
        .otherwise(F.lit(0.0))
    )
    return (
        assigned.crossJoin(F.broadcast(_cluster_stats(assigned)))
        .withColumn("_xx", xx)
        .withColumns({"_a": F.when(own["n"] > 1, a), "_b": b})
        .withColumn("silhouette", s)
        .drop("_stats", "_xx", "_a", "_b")
    )


def silhouette(assigned: DataFrame) -> DataFrame:
    """One row: the mean silhouette, NULL when fewer than two clusters are non-empty."""
    scored = silhouette_scores(assigned)
    return scored.agg(
        F.when(F.countDistinct("cluster") >= 2, F.avg("silhouette")).alias("silhouette")
    )


def wssse(assigned: DataFrame, centres: DataFrame) -> DataFrame:
    """One row: the sum over points of the squared distance to their assigned centre."""
    joined = assigned.join(F.broadcast(centres), "cluster", "inner")
    return joined.agg(F.sum(_sq_dist(F.col("features"), F.col("centre"))).alias("wssse"))


# ---------------------------------------------------------------- fitting

def arranged(points: DataFrame, partitions: int | None = None, rows_per_partition: int = 250_000) -> DataFrame:
    """Points as ML vectors in a fixed arrangement: hashed by id, sorted within partitions.

    K-Means with a seed is repeatable only for a fixed arrangement of its
    input; this pins it independently of how the input was produced. The
    partition count follows the number of points (about ``rows_per_partition``
    each) unless given, so every iteration runs as many tasks as the data
    needs and no more.
    """
    if partitions is None:
        partitions = max(1, -(-points.count() // rows_per_partition))
    return (
        points.select("product_id", "features", array_to_vector("features").alias("_vec"))
        .repartition(partitions, "product_id")
        .sortWithinPartitions("product_id")
    )


def fit_kmeans(prepared: DataFrame, k: int, seed: int = 42, max_iter: int = 100):
    """Fit K-Means (Euclidean, k-means|| initialisation) on ``_vec`` of :func:`arranged` points.

    The row solver also fits fewer distinct points than ``k``, with fewer centres.
    """
    estimator = KMeans(
        k=k, seed=seed, maxIter=max_iter, featuresCol="_vec", predictionCol="cluster", solver="row"
    )
    return estimator.fit(prepared)


def model_centres(spark: SparkSession, model) -> DataFrame:
    return centres_frame(spark, model.clusterCenters())


def fitted_assignment(prepared: DataFrame, model) -> DataFrame:
    """``product_id, features, cluster`` under a fitted model's centres (nearest, lower index on ties)."""
    centres = np.array(model.clusterCenters()).reshape(-1, WIDTH)

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nearest = _squared_distances(_features(batch), centres).argmin(0)
            yield batch.append_column("cluster", pa.array(nearest, pa.int32()))

    points = prepared.select("product_id", "features")
    return points.mapInArrow(assigned, "product_id string, features array<double>, cluster int")


def kmeans_clusters(prepared: DataFrame, model) -> DataFrame:
    """Per non-empty cluster of a fitted model: ``cluster, size, centre``."""
    spark = prepared.sparkSession
    sizes = fitted_assignment(prepared, model).groupBy("cluster").agg(F.count(F.lit(1)).alias("size"))
    return sizes.join(F.broadcast(model_centres(spark, model)), "cluster").orderBy("cluster")


def _squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """From every point (column) to every centre (row), summed in element order like :func:`_sq_dist`."""
    return sum((points[:, j] - centres[:, j, None]) ** 2 for j in range(WIDTH))


def blocks(prepared: DataFrame) -> DataFrame:
    """The features of many points per row, as bytes that tasks read as one array.

    A pass over them costs next to nothing per point but the arithmetic. Rows
    and partitions keep their order.
    """

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([_features(batch).tobytes()], pa.binary())], ["block"])

    return prepared.select("features").mapInArrow(packed, "block binary")


def _features(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("features").flatten().to_numpy().reshape(-1, WIDTH)


def _tables_by_k(
    points: DataFrame, sizes: dict[int, tuple[int, int]], table: Callable[[int, np.ndarray], np.ndarray]
) -> dict[int, np.ndarray]:
    """For each k the sum of ``table(k, points)`` over all :func:`blocks`, from one pass without a shuffle.

    ``sizes`` are the tables' shapes. Each task adds up its points and returns a small
    table per k; the driver adds them up in order.
    """

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {k: np.zeros(size) for k, size in sizes.items()}
        for batch in batches:
            for block in batch.column("block"):
                vectors = np.frombuffer(block.as_buffer()).reshape(-1, WIDTH)
                for k in sums:
                    sums[k] += table(k, vectors)
        tables = pa.array([t.ravel().tolist() for t in sums.values()], pa.list_(pa.float64()))
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), tables], ["k", "sums"])

    found = {k: np.zeros(size) for k, size in sizes.items()}
    for k, sums in points.mapInArrow(partial, "k int, sums array<double>").collect():
        found[k] += np.reshape(sums, sizes[k])
    return found


def _added_up(nearest: np.ndarray, n: int, columns: Iterable[np.ndarray | None]) -> np.ndarray:
    """Per centre (row) the sum of each column over its points; None counts them."""
    return np.stack([np.bincount(nearest, column, minlength=n) for column in columns], axis=1)


def evaluate_models(points: DataFrame, models: dict) -> dict[int, tuple]:
    """Silhouette and squared error of several fits at once: ``{k: (silhouette, wssse)}``.

    ``points`` are :func:`blocks`. One pass adds up the points of every cluster of
    every fit, a second one scores each point with these sums as
    :func:`silhouette_scores` does.
    """
    centres = {int(k): np.array(m.clusterCenters()).reshape(-1, WIDTH) for k, m in models.items()}
    centres = {k: c for k, c in centres.items() if len(c)}

    def clusters(k: int, x: np.ndarray) -> np.ndarray:
        distances = _squared_distances(x, centres[k])
        return _added_up(distances.argmin(0), len(centres[k]), [None, *x.T, (x**2).sum(1), distances.min(0)])

    stats = _tables_by_k(points, {k: (len(c), WIDTH + 3) for k, c in centres.items()}, clusters)

    def scores(k: int, x: np.ndarray) -> np.ndarray:
        nearest = _squared_distances(x, centres[k]).argmin(0)
        n, sums, squares = stats[k][:, :1], stats[k][:, 1:-2], stats[k][:, -2:-1]
        # Sum over the members y of a cluster of ||x - y||^2 = n ||x||^2 - 2 x . S + Q.
        spread = n * (x**2).sum(1) - 2 * sums @ x.T + squares
        each = np.arange(len(x))
        size = n[nearest, 0]
        own = spread[nearest, each] / np.maximum(size - 1, 1)
        others = np.where(n > 0, spread / np.maximum(n, 1), np.inf)
        others[nearest, each] = np.inf
        other = others.min(0)
        larger = np.maximum(own, other)
        score = np.divide(other - own, larger, out=np.zeros(len(x)), where=(size > 1) & (larger > 0))
        return score.sum(keepdims=True)

    scored = [k for k, table in stats.items() if (table[:, 0] > 0).sum() >= 2]
    totals = _tables_by_k(points, {k: (1,) for k in scored}, scores) if scored else {}
    return {
        k: (float(totals[k][0] / table[:, 0].sum()) if k in totals else None, float(table[:, -1].sum()))
        for k, table in stats.items()
    }


@dataclass(frozen=True)
class FittedCentres:
    """The centres of a fit, read like those of an MLlib model."""

    centres: np.ndarray

    def clusterCenters(self) -> list[np.ndarray]:
        return list(self.centres)


def _sums_by_centre(
    points: DataFrame, centres: dict[int, np.ndarray]
) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """For each set of centres, the number of points nearest to each centre and the sum of their features."""

    def sums(k: int, x: np.ndarray) -> np.ndarray:
        c = centres[k]
        nearest = ((c**2).sum(1)[:, None] - 2 * c @ x.T).argmin(0)  # a point's own length doesn't matter
        return _added_up(nearest, len(c), [None, *x.T])

    found = _tables_by_k(points, {k: (len(c), WIDTH + 1) for k, c in centres.items()}, sums)
    return {k: (table[:, 0], table[:, 1:]) for k, table in found.items()}


def _candidates(prepared: DataFrame, n: int, seed: int, rounds: int = 3) -> np.ndarray:
    """About ``n`` points per round, drawn the likelier the further they lie from those drawn before."""
    drawn = prepared.orderBy(F.xxhash64("product_id", F.lit(seed)), "product_id").select("features").limit(1)
    found = np.array([r["features"] for r in drawn.collect()]).reshape(-1, WIDTH)
    for number in range(rounds if len(found) else 0):

        def measured(batches: Iterator[pa.RecordBatch], centres: np.ndarray = found) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.append_column("_d", pa.array(_squared_distances(_features(batch), centres).min(0)))

        chance = F.pmod(F.xxhash64("product_id", F.lit(seed + number + 1)), F.lit(1 << 30)) / float(1 << 30)
        far = prepared.select("product_id", "features", chance.alias("_chance")).mapInArrow(
            measured, "product_id string, features array<double>, _chance double, _d double"
        )
        total = far.agg(F.sum("_d")).first()[0]
        if not total:
            break
        likely = F.col("_chance") < F.col("_d") * (n / total)
        more = far.where(likely).orderBy("product_id").select("features").collect()
        found = np.concatenate([found, np.array([r["features"] for r in more]).reshape(-1, WIDTH)])
    return np.unique(found, axis=0)


def _first_centres(candidates: np.ndarray, weights: np.ndarray, k: int, seed: int) -> np.ndarray:
    """At most ``k`` of the weighted candidates, spread like the points they stand for (k-means++)."""
    source = np.random.default_rng(seed)
    chosen: list[int] = []
    chance = weights.astype(float)
    while len(chosen) < k and chance.sum() > 0:
        chosen.append(int(source.choice(len(candidates), p=chance / chance.sum())))
        gaps = ((candidates[:, None, :] - candidates[chosen][None]) ** 2).sum(-1).min(1)
        chance = weights * gaps
    return candidates[chosen]


def fit_together(
    prepared: DataFrame, points: DataFrame, k_values: Iterable[int], seed: int = 42, max_iter: int = 100,
    tolerance: float = 1e-3,
) -> dict[int, FittedCentres]:
    """K-Means for several k at once: every iteration is one pass over the points for all of them.

    ``points`` are the persisted :func:`blocks` of ``prepared``. So the number of passes is that of the slowest fit, however many k there
    are. A fit is done when no centre moves by more than ``tolerance``, for standardized
    features a thousandth of their deviation. First
    centres are drawn from candidates that all k share. With fewer distinct points
    than k there are fewer centres.
    """
    ks = list(k_values)
    candidates = _candidates(prepared, 2 * max(ks), seed)
    weights = _sums_by_centre(points, {0: candidates})[0][0] if len(candidates) else np.zeros(0)
    fits = {k: _first_centres(candidates, weights, k, seed) for k in ks}
    moving = {k: centres for k, centres in fits.items() if len(centres)}
    for _ in range(max_iter):
        if not moving:
            break
        for k, (n, sums) in _sums_by_centre(points, moving).items():
            moved = np.where(n[:, None] > 0, sums / np.maximum(n, 1)[:, None], fits[k])
            step = np.sqrt(((moved - fits[k]) ** 2).sum(1).max())
            fits[k] = moved
            if step <= tolerance:
                del moving[k]
            else:
                moving[k] = moved
    return {k: FittedCentres(centres) for k, centres in fits.items()}


def select_k(points: DataFrame, k_values=range(2, 9), seed: int = 42, max_iter: int = 100):
    """Fit every k on one cached, arranged copy of the points; pick the best silhouette.

    Returns ``(scores, best_model, prepared)``: ``scores`` is a DataFrame of
    ``k, silhouette, wssse, is_best`` (one row per k; a k with fewer than two
    non-empty clusters has NULL silhouette and is never best; the smaller k
    wins ties). All k are fitted and scored in shared passes. The caller
    unpersists ``prepared``.
    """
    spark = points.sparkSession
    prepared = arranged(points).drop("_vec").persist()
    packed = blocks(prepared).persist()
    ks = list(k_values)
    try:
        models = fit_together(prepared, packed, ks, seed, max_iter)
        scores = evaluate_models(packed, models)
    finally:
        packed.unpersist()
    results = [(k, *scores.get(k, (None, None)), models[k]) for k in ks]
    scored = [r for r in results if r[1] is not None]
    best = max(scored, key=lambda r: (r[1], -r[0])) if scored else None
    rows = [(int(k), s, float(w) if w is not None else None, best is not None and k == best[0])
            for k, s, w, _ in results]
    schema = "k int, silhouette double, wssse double, is_best boolean"
    return spark.createDataFrame(rows, schema), (best[3] if best else None), prepared


# ---------------------------------------------------------------- cluster reports

def label_clusters(features: DataFrame, labels=DEFAULT_LABELS) -> DataFrame:
    """``product_id, cluster, cluster_label`` from products with ``total_revenue`` and ``cluster``.

    Clusters are ordered by mean revenue (exact, from cents), highest first,
    ties by cluster index; the first get ``labels`` in order, later ones
    ``Cluster <id>``. The per-cluster table has k rows and is broadcast.
    """
    means = features.groupBy("cluster").agg(
        (F.sum(F.col("total_revenue").cast("decimal(18,2)")) / F.count(F.lit(1))).alias("_mean")
    )
    order = Window.orderBy(F.col("_mean").desc(), F.col("cluster").asc())
    label_array = F.array(*[F.lit(x) for x in labels])
    named = means.withColumn("_pos", F.row_number().over(order)).select(
        "cluster",
        F.when(F.col("_pos") <= len(labels), F.element_at(label_array, F.col("_pos")))
        .otherwise(F.concat(F.lit("Cluster "), F.col("cluster").cast("string")))
        .alias("cluster_label"),
    )
    return features.join(F.broadcast(named), "cluster", "left").select(
        "product_id", "cluster", F.coalesce("cluster_label", F.lit("Other")).alias("cluster_label")
    )


# ================================================================ DuckDB statements

def sql_sq_dist(x: str, c: str) -> str:
    """DuckDB twin of the squared distance, summed in element order."""
    return " + ".join(f"(({x}[{j + 1}] - {c}[{j + 1}]) * ({x}[{j + 1}] - {c}[{j + 1}]))" for j in range(WIDTH))


ASSIGNED_CTE_SQL = f"""
, centres AS (
  SELECT CAST(row_number() OVER (ORDER BY product_id) - 1 AS INTEGER) AS cluster, features AS centre
  FROM sf QUALIFY cluster < 5),
assigned AS (
  SELECT product_id, features, cluster FROM (
    SELECT s.product_id, s.features, c.cluster, c.centre,
      row_number() OVER (PARTITION BY s.product_id ORDER BY {sql_sq_dist('s.features', 'c.centre')}, c.cluster) AS rn
    FROM sf s CROSS JOIN centres c)
  WHERE rn = 1)
"""


def over_assignment(body: str, more: str = "") -> str:
    from marketlens.operators.features import over_features

    return over_features(body, ASSIGNED_CTE_SQL + more)


NEAREST_CENTRE_ASSIGN_SQL = over_assignment("SELECT product_id, cluster FROM assigned")

WSSSE_SQL = over_assignment(
    f"SELECT sum({sql_sq_dist('a.features', 'c.centre')}) AS wssse FROM assigned a JOIN centres c USING (cluster)"
)

SILHOUETTE_SQL = over_assignment(
    """
SELECT CASE WHEN (SELECT count(DISTINCT cluster) FROM assigned) >= 2 THEN avg(s) END AS silhouette
FROM (
  SELECT x.product_id,
    CASE WHEN sz.n <= 1 THEN 0.0
         WHEN own.m < other.m THEN 1 - own.m / other.m
         WHEN own.m > other.m THEN other.m / own.m - 1
         ELSE 0.0 END AS s
  FROM assigned x
  JOIN sizes sz ON sz.cluster = x.cluster
  LEFT JOIN (SELECT product_id, m FROM means WHERE same) own ON own.product_id = x.product_id
  LEFT JOIN (SELECT product_id, min(m) AS m FROM means WHERE NOT same GROUP BY product_id) other
    ON other.product_id = x.product_id)
""",
    f""",
sizes AS (SELECT cluster, count(*) AS n FROM assigned GROUP BY cluster),
means AS (
  SELECT a.product_id, b.cluster, a.cluster = b.cluster AS same, avg({sql_sq_dist('a.features', 'b.features')}) AS m
  FROM assigned a JOIN assigned b ON a.product_id <> b.product_id
  GROUP BY a.product_id, b.cluster, a.cluster = b.cluster)""",
)
