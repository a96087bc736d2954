"""Reports over segmented products: summaries, labels, shares, box-plot numbers, samples.

Inputs are product features (:func:`marketlens.operators.features.product_features`)
with a ``cluster`` column. Exact quartiles are found without holding any
group in one task: a histogram finds the few buckets of values that hold the
quartiles of a (cluster, metric), and only their values are put in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import cents, money_sum, round_half_up_ratio
from marketlens.operators.ranking import value_bucket

# Product metrics shown as box plots per cluster.
BOX_METRICS: tuple[str, ...] = (
    "total_revenue", "times_sold", "avg_price", "avg_freight", "weight_g", "avg_delivery_days",
)
# Box-plot quantiles: name and probability.
QUARTILES = (("q1", 0.25), ("median", 0.5), ("q3", 0.75))


def cluster_summary(clustered: DataFrame) -> DataFrame:
    """Per non-empty cluster: products and rounded unweighted means of revenue, units, price, weight, freight."""
    n = F.count(F.lit(1))
    return (
        clustered.groupBy("cluster")
        .agg(
            n.alias("num_products"),
            F.sum(cents("total_revenue")).alias("_rev_cents"),
            F.sum("times_sold").alias("_units"),
            F.avg("avg_price").alias("_price"),
            F.sum("weight_g").alias("_weight"),
            F.avg("avg_freight").alias("_freight"),
        )
        .select(
            F.col("cluster").cast("int").alias("cluster"),
            "num_products",
            round_half_up_ratio(F.col("_rev_cents"), F.col("num_products") * 100, 2, factor=1).alias("avg_revenue"),
            round_half_up_ratio(F.col("_units"), F.col("num_products"), 1, factor=1).alias("avg_times_sold"),
            F.round("_price", 2).alias("avg_price"),
            round_half_up_ratio(F.col("_weight"), F.col("num_products"), 0, factor=1).alias("avg_weight"),
            F.round("_freight", 2).alias("avg_freight"),
        )
        .orderBy("cluster")
    )


def cluster_distribution(labelled: DataFrame) -> DataFrame:
    """Products per (cluster, label) and each one's share of all products (%, 1 place)."""
    counts = labelled.groupBy("cluster", "cluster_label").agg(F.count(F.lit(1)).alias("count"))
    total = labelled.agg(F.count(F.lit(1)).alias("_total"))
    return (
        counts.crossJoin(F.broadcast(total))
        .select(
            F.col("cluster").cast("int").alias("cluster"),
            "cluster_label",
            "count",
            round_half_up_ratio(F.col("count"), F.col("_total"), 1).alias("share_pct"),
        )
        .orderBy("cluster")
    )


def _metric_values(clustered: DataFrame, metrics=BOX_METRICS) -> DataFrame:
    """Long form ``cluster, metric, v`` with NULL values dropped."""
    stack = ", ".join(f"'{m}', CAST({m} AS DOUBLE)" for m in metrics)
    long = clustered.select("cluster", F.expr(f"stack({len(metrics)}, {stack}) as (metric, v)"))
    return long.filter(F.col("v").isNotNull())


def _whiskers(values: DataFrame, quartiles: DataFrame) -> DataFrame:
    """Whiskers and outlier counts from per-group quartiles (broadcast: one row per group)."""
    iqr = F.col("q3") - F.col("q1")
    fenced = quartiles.withColumns(
        {"_lo": F.col("q1") - F.lit(1.5) * iqr, "_hi": F.col("q3") + F.lit(1.5) * iqr}
    )
    j = values.join(F.broadcast(fenced), ["cluster", "metric"], "inner")
    outside = (F.col("v") < F.col("_lo")) | (F.col("v") > F.col("_hi"))
    agg = j.groupBy("cluster", "metric").agg(
        F.min(F.when(F.col("v") >= F.col("_lo"), F.col("v"))).alias("lower_whisker"),
        F.max(F.when(F.col("v") <= F.col("_hi"), F.col("v"))).alias("upper_whisker"),
        F.count_if(outside).alias("outliers"),
    )
    return quartiles.join(agg, ["cluster", "metric"], "inner").select(
        F.col("cluster").cast("int").alias("cluster"), "metric", "q1", "median", "q3",
        "lower_whisker", "upper_whisker", "outliers",
    ).orderBy("cluster", "metric")


def _quartiles(values: DataFrame, steps_per_decade: int) -> DataFrame:
    """Exact quartiles per (cluster, metric) by distributed selection.

    A histogram over buckets that are ordered like the values tells which
    buckets hold the positions around each quartile. Only their values are
    counted one by one and put in order, all others never are.
    """
    group = ["cluster", "metric"]
    bucketed = values.withColumn("_b", value_bucket(F.col("v"), steps_per_decade))
    histogram = bucketed.groupBy(*group, "_b").agg(F.count(F.lit(1)).alias("_n"))
    # One row per group and non-empty bucket: bounded by the number of possible buckets.
    of_group = Window.partitionBy(*group)
    histogram = histogram.select(
        *group,
        "_b",
        "_n",
        (F.sum("_n").over(of_group.orderBy("_b")) - F.col("_n")).alias("_before"),
        (F.sum("_n").over(of_group) - 1).alias("_last"),
    )
    position = [
        F.struct(F.lit(q).alias("q"), (F.col("_last") * F.lit(p)).alias("pos"), at(F.col("_last") * F.lit(p)).alias("_at"))
        for q, p in QUARTILES
        for at in (F.floor, F.ceil)
    ]
    targets = histogram.select(*group, "_b", "_n", "_before", F.inline(F.array(*position)))
    targets = targets.where((F.col("_at") >= F.col("_before")) & (F.col("_at") < F.col("_before") + F.col("_n"))).drop("_n")
    # At most six rows per group.
    buckets = F.broadcast(targets.select(*group, "_b", "_before").distinct())
    inside = bucketed.join(buckets, [*group, "_b"]).groupBy(*group, "_b", "_before", "v").agg(F.count(F.lit(1)).alias("_n"))
    up_to = F.col("_before") + F.sum("_n").over(Window.partitionBy(*group, "_b").orderBy("v"))
    inside = inside.withColumn("_up_to", up_to).drop("_before")
    found = inside.join(F.broadcast(targets), [*group, "_b"]).where(
        (F.col("_at") < F.col("_up_to")) & (F.col("_at") >= F.col("_up_to") - F.col("_n"))
    )
    per_q = found.groupBy(*group, "q").agg(
        F.first("pos").alias("pos"), F.min_by("v", "_at").alias("_lo_v"), F.max_by("v", "_at").alias("_hi_v")
    )
    value = F.col("_lo_v") + (F.col("pos") - F.floor("pos")) * (F.col("_hi_v") - F.col("_lo_v"))
    return per_q.groupBy(*group).agg(*[F.max(F.when(F.col("q") == name, value)).alias(name) for name, _ in QUARTILES])


def cluster_box_stats(clustered: DataFrame, metrics=BOX_METRICS, steps_per_decade: int = 2000) -> DataFrame:
    """Exact box-plot numbers per (cluster, metric): quartiles, whiskers and outlier count.

    Quantile p is the linear interpolation at position (n - 1) p of the
    group's sorted values; whiskers are the furthest values within 1.5 IQR of
    the box; outliers are the values beyond. ``steps_per_decade`` only sets how
    many different values a bucket of the selection can hold.
    """
    values = _metric_values(clustered, metrics)
    return _whiskers(values, _quartiles(values, steps_per_decade))


def approx_cluster_box_stats(clustered: DataFrame, metrics=BOX_METRICS, accuracy: int = 10000) -> DataFrame:
    """Box-plot numbers with ``percentile_approx`` quartiles (rank error about 1/accuracy of n).

    The sketch has a fixed size per group, so very large catalogues cost no
    more memory per task than small ones.
    """
    values = _metric_values(clustered, metrics)
    q = F.percentile_approx("v", [p for _, p in QUARTILES], accuracy)
    quartiles = values.groupBy("cluster", "metric").agg(q.alias("_q")).select(
        "cluster", "metric", *[F.col("_q")[i].alias(name) for i, (name, _) in enumerate(QUARTILES)]
    )
    return _whiskers(values, quartiles)


def top_categories_per_cluster(clustered: DataFrame, n: int = 5) -> DataFrame:
    """Per cluster, the ``n`` categories with the highest summed product revenue, with product counts."""
    grouped = clustered.groupBy("cluster", "category").agg(
        money_sum("total_revenue").alias("revenue"), F.count(F.lit(1)).alias("count")
    )
    order = Window.partitionBy("cluster").orderBy(F.col("revenue").desc_nulls_last(), F.col("category").asc_nulls_last())
    return (
        grouped.withColumn("position", F.row_number().over(order))
        .filter(F.col("position") <= n)
        .select(F.col("cluster").cast("int").alias("cluster"), "position", "category", "revenue", "count")
        .orderBy("cluster", "position")
    )


def scatter_sample(logged: DataFrame, size: int = 10_000, seed: int = 42) -> DataFrame:
    """At most ``size`` products for scatter charts, the same set for the same seed on any partitioning.

    Products are ordered by a seeded 64-bit hash of their id (ties by id) and
    the first ``size`` kept; with ``size`` or fewer products every one appears.
    The hash is uniform, so only products whose hash lies in the lowest part
    of its range (about three times ``size`` of them) are candidates for the
    distributed top-k; if the cut ever leaves fewer than ``size`` candidates,
    all products compete. Only two counts reach the driver.
    """
    columns = ["product_id", "log_revenue", "log_times_sold", "avg_price", "avg_freight", "log_weight"]
    key = F.xxhash64(F.lit(seed), F.col("product_id"))
    n = logged.count()
    if n <= size:
        return logged.select(*columns)
    cut = -(2**63) + int(min(1.0, 3.0 * size / n) * (2**64 - 1))
    candidates = logged.filter(key <= F.lit(cut)) if cut < 2**63 - 1 else logged
    if candidates.count() < size:
        candidates = logged
    return candidates.orderBy(key, F.col("product_id")).limit(size).select(*columns)


# ================================================================ DuckDB statements

def _sql_clustered(body: str, more: str = "") -> str:
    from marketlens.operators.clustering import over_assignment

    return over_assignment(
        body, ", clustered AS (SELECT pf.*, a.cluster FROM pf JOIN assigned a USING (product_id))" + more
    )


def _sql_ratio(num: str, den: str, scale: int, factor: int) -> str:
    from marketlens.operators.reports import sql_ratio

    return sql_ratio(num, den, scale, factor)


CLUSTER_SUMMARY_SQL = _sql_clustered(f"""
SELECT cluster, count(*) AS num_products,
  {_sql_ratio('sum(round(total_revenue * 100)::HUGEINT)', 'count(*) * 100', 2, 1)} AS avg_revenue,
  {_sql_ratio('sum(times_sold)', 'count(*)', 1, 1)} AS avg_times_sold,
  round(avg(avg_price), 2) AS avg_price,
  {_sql_ratio('sum(weight_g)', 'count(*)', 0, 1)} AS avg_weight,
  round(avg(avg_freight), 2) AS avg_freight
FROM clustered GROUP BY cluster ORDER BY cluster
""")

_LABELS_CTE = """,
named AS (
  SELECT cluster, CASE row_number() OVER (ORDER BY sum(round(total_revenue * 100)::HUGEINT) / count(*) DESC, cluster)
      WHEN 1 THEN 'Premium' WHEN 2 THEN 'Standard' WHEN 3 THEN 'Economy' WHEN 4 THEN 'Low-value'
      ELSE 'Cluster ' || cluster::VARCHAR END AS cluster_label
  FROM clustered GROUP BY cluster),
labelled AS (SELECT c.product_id, c.cluster, n.cluster_label FROM clustered c JOIN named n USING (cluster))"""

LABEL_CLUSTERS_SQL = _sql_clustered("SELECT product_id, cluster, cluster_label FROM labelled", _LABELS_CTE)

CLUSTER_DISTRIBUTION_SQL = _sql_clustered(
    f"""
SELECT cluster, cluster_label, count(*) AS count,
  {_sql_ratio('count(*)', '(SELECT count(*) FROM labelled)', 1, 100)} AS share_pct
FROM labelled GROUP BY cluster, cluster_label ORDER BY cluster""",
    _LABELS_CTE,
)

_BOX_CTE = ",\nlong AS (" + " UNION ALL ".join(
    f"SELECT cluster, '{m}' AS metric, CAST({m} AS DOUBLE) AS v FROM clustered WHERE {m} IS NOT NULL"
    for m in BOX_METRICS
) + """),
quart AS (
  SELECT cluster, metric, q[1] AS q1, q[2] AS median, q[3] AS q3
  FROM (SELECT cluster, metric, quantile_cont(v, [0.25, 0.5, 0.75]) AS q FROM long GROUP BY cluster, metric))"""

CLUSTER_BOX_STATS_SQL = _sql_clustered(
    """
SELECT q.cluster, q.metric, q.q1, q.median, q.q3,
  min(v) FILTER (WHERE v >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
  max(v) FILTER (WHERE v <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker,
  count(*) FILTER (WHERE v < q.q1 - 1.5 * (q.q3 - q.q1) OR v > q.q3 + 1.5 * (q.q3 - q.q1)) AS outliers
FROM long l JOIN quart q USING (cluster, metric)
GROUP BY q.cluster, q.metric, q.q1, q.median, q.q3 ORDER BY q.cluster, q.metric""",
    _BOX_CTE,
)

TOP_CATEGORIES_PER_CLUSTER_SQL = _sql_clustered("""
SELECT cluster, CAST(position AS INTEGER) AS position, category, revenue, count FROM (
  SELECT cluster, category, CAST(sum(round(total_revenue * 100)::HUGEINT) AS DOUBLE) / 100.0 AS revenue,
    count(*) AS count,
    row_number() OVER (PARTITION BY cluster ORDER BY sum(round(total_revenue * 100)::HUGEINT) DESC NULLS LAST,
      category ASC NULLS LAST) AS position
  FROM clustered GROUP BY cluster, category)
WHERE position <= 5 ORDER BY cluster, position
""")
