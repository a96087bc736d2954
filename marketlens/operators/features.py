"""Per-product sales features for segmentation.

Features are aggregated from the order fact, log-transformed where skewed,
assembled in one fixed order and standardized with statistics over all
products. Standardization is a single global aggregate (one row) joined back
as a broadcast, so it stays one pass over the products.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.reports import over_fact
from marketlens.operators.sums import item_sums, mean, money_total, n_items

# The model's six features, in the order of the feature vector.
FEATURE_COLUMNS: tuple[str, ...] = (
    "log_revenue", "log_times_sold", "avg_price", "avg_freight", "log_weight", "log_volume",
)

# Numeric product features described by feature_summary, in report order.
SUMMARY_FEATURES: tuple[str, ...] = (
    "total_revenue", "times_sold", "avg_price", "avg_freight", "weight_g", "volume_cm3", "avg_delivery_days",
    "log_revenue", "log_times_sold", "log_weight", "log_volume",
)

# Columns of the per-product feature table, in order.
PRODUCT_FEATURE_COLUMNS: tuple[str, ...] = (
    "product_id", "total_revenue", "times_sold", "avg_price", "avg_freight", "weight_g", "volume_cm3", "category",
    "avg_delivery_days",
)


def product_features(fact: DataFrame) -> DataFrame:
    """One row per product with positive revenue: revenue, units, means, weight, volume, category, delivery.

    Numeric NULL and NaN become 0 (a never-delivered product has mean delivery
    0, an unknown product weight 0); the category stays NULL. The category
    is part of the grouping key (it is fixed per product), which keeps the
    aggregate a hash aggregate. Takes the fact or sums of its items, such as
    :func:`marketlens.operators.sums.product_sums`.
    """
    grouped = item_sums(fact).groupBy("product_id", F.col("product_category_name_english").alias("category")).agg(
        money_total("_revenue").alias("total_revenue"),
        n_items().alias("times_sold"),
        mean("_price", "_priced").alias("avg_price"),
        mean("_freight", "_freighted").alias("avg_freight"),
        F.max("product_weight_g").alias("weight_g"),
        F.max("product_volume_cm3").alias("volume_cm3"),
        mean("_days", "_timed").alias("avg_delivery_days"),
    )
    numeric = ["total_revenue", "times_sold", "avg_price", "avg_freight", "weight_g", "volume_cm3",
               "avg_delivery_days"]
    filled = grouped.na.fill(0, subset=numeric)
    return filled.filter((F.col("total_revenue") > 0) & (F.col("times_sold") > 0)).select(*PRODUCT_FEATURE_COLUMNS)


def with_log_features(features: DataFrame) -> DataFrame:
    """Adds natural logs of (x + 1) for revenue, units, weight and volume."""
    return features.withColumns(
        {
            "log_revenue": F.log(F.col("total_revenue") + F.lit(1.0)),
            "log_times_sold": F.log(F.col("times_sold").cast("double") + F.lit(1.0)),
            "log_weight": F.log(F.col("weight_g").cast("double") + F.lit(1.0)),
            "log_volume": F.log(F.col("volume_cm3").cast("double") + F.lit(1.0)),
        }
    )


def log_features(features: DataFrame) -> DataFrame:
    return with_log_features(features).select(
        "product_id", "avg_price", "avg_freight", "log_revenue", "log_times_sold", "log_weight", "log_volume"
    )


def assemble_features(logged: DataFrame, columns=FEATURE_COLUMNS, output: str = "features_raw") -> DataFrame:
    """``product_id`` and the raw feature array in the model's fixed order."""
    return logged.select("product_id", F.array(*[F.col(c).cast("double") for c in columns]).alias(output))


def feature_scaling(assembled: DataFrame, input_col: str = "features_raw") -> DataFrame:
    """One row with the mean ``_mean`` and the sample standard deviation ``_sd`` of every element."""
    width = len(FEATURE_COLUMNS)
    return assembled.agg(
        F.array(*[F.avg(F.col(input_col)[j]) for j in range(width)]).alias("_mean"),
        F.array(*[F.stddev_samp(F.col(input_col)[j]) for j in range(width)]).alias("_sd"),
    )


def standardize(
    assembled: DataFrame,
    input_col: str = "features_raw",
    output: str = "features",
    scaling: DataFrame | None = None,
) -> DataFrame:
    """Each element minus its mean over all rows, divided by its sample standard deviation.

    An element whose deviation is 0 or undefined (one row) becomes 0. The
    statistics are one global aggregate row, broadcast to every task; ``scaling``
    takes those of other rows (:func:`feature_scaling`).
    """
    width = len(FEATURE_COLUMNS)
    stats = feature_scaling(assembled, input_col) if scaling is None else scaling
    x = F.col(input_col)
    scaled = F.array(
        *[
            F.when(F.col("_sd")[j].isNull() | (F.col("_sd")[j] == 0), F.lit(0.0)).otherwise(
                (x[j] - F.col("_mean")[j]) / F.col("_sd")[j]
            )
            for j in range(width)
        ]
    )
    return assembled.crossJoin(F.broadcast(stats)).select("product_id", scaled.alias(output))


def standardized_features(fact: DataFrame) -> DataFrame:
    """From the fact to ``product_id, features`` in one lazy plan."""
    return standardize(assemble_features(with_log_features(product_features(fact))))


def feature_summary(features: DataFrame) -> DataFrame:
    """Count, mean, sample deviation, min and max of every numeric feature (one aggregate pass)."""
    logged = with_log_features(features)
    aggs = []
    for i, c in enumerate(SUMMARY_FEATURES):
        v = F.col(c).cast("double")
        aggs += [
            F.count(v).alias(f"c{i}"), F.avg(v).alias(f"m{i}"), F.stddev_samp(v).alias(f"s{i}"),
            F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}"),
        ]
    one = logged.agg(*aggs)
    stack = ", ".join(f"'{c}', c{i}, m{i}, s{i}, lo{i}, hi{i}" for i, c in enumerate(SUMMARY_FEATURES))
    return one.select(
        F.expr(f"stack({len(SUMMARY_FEATURES)}, {stack}) as (feature, count, mean, stddev, min, max)")
    )


# ================================================================ DuckDB statements

_FEATURES_CTE = """
, pf_raw AS (
  SELECT product_id, product_category_name_english AS category,
    CAST(sum(CASE WHEN isnan(total_item_value) THEN NULL ELSE total_item_value::DECIMAL(18,2) END) AS DOUBLE)
      AS total_revenue,
    count(*) AS times_sold,
    CAST(sum(price::DECIMAL(18,2)) AS DOUBLE) / count(price) AS avg_price,
    CAST(sum(freight_value::DECIMAL(18,2)) AS DOUBLE) / count(freight_value) AS avg_freight,
    max(product_weight_g) AS weight_g, max(product_volume_cm3) AS volume_cm3,
    avg(delivery_days)::DOUBLE AS avg_delivery_days
  FROM fact GROUP BY product_id, product_category_name_english),
pf AS (
  SELECT product_id, coalesce(total_revenue, 0) AS total_revenue, times_sold,
    CASE WHEN avg_price IS NULL OR isnan(avg_price) THEN 0 ELSE avg_price END AS avg_price,
    CASE WHEN avg_freight IS NULL OR isnan(avg_freight) THEN 0 ELSE avg_freight END AS avg_freight,
    coalesce(weight_g, 0) AS weight_g, coalesce(volume_cm3, 0) AS volume_cm3, category,
    coalesce(avg_delivery_days, 0) AS avg_delivery_days
  FROM pf_raw WHERE coalesce(total_revenue, 0) > 0 AND times_sold > 0),
lf AS (
  SELECT *, ln(total_revenue + 1) AS log_revenue, ln(times_sold + 1) AS log_times_sold,
    ln(weight_g + 1) AS log_weight, ln(volume_cm3 + 1) AS log_volume
  FROM pf),
st AS (
  SELECT avg(log_revenue) m0, stddev_samp(log_revenue) s0, avg(log_times_sold) m1, stddev_samp(log_times_sold) s1,
    avg(avg_price) m2, stddev_samp(avg_price) s2, avg(avg_freight) m3, stddev_samp(avg_freight) s3,
    avg(log_weight) m4, stddev_samp(log_weight) s4, avg(log_volume) m5, stddev_samp(log_volume) s5
  FROM lf),
sf AS (
  SELECT product_id, [
    CASE WHEN coalesce(s0, 0) = 0 THEN 0.0 ELSE (log_revenue - m0) / s0 END,
    CASE WHEN coalesce(s1, 0) = 0 THEN 0.0 ELSE (log_times_sold - m1) / s1 END,
    CASE WHEN coalesce(s2, 0) = 0 THEN 0.0 ELSE (avg_price - m2) / s2 END,
    CASE WHEN coalesce(s3, 0) = 0 THEN 0.0 ELSE (avg_freight - m3) / s3 END,
    CASE WHEN coalesce(s4, 0) = 0 THEN 0.0 ELSE (log_weight - m4) / s4 END,
    CASE WHEN coalesce(s5, 0) = 0 THEN 0.0 ELSE (log_volume - m5) / s5 END]::DOUBLE[] AS features
  FROM lf CROSS JOIN st)
"""


def over_features(body: str, more: str = "") -> str:
    """A DuckDB statement over the fact with the feature CTEs ``pf``, ``lf`` and ``sf`` defined."""
    return over_fact(body, _FEATURES_CTE + more)


PRODUCT_FEATURES_SQL = over_features("SELECT * FROM pf")
LOG_FEATURES_SQL = over_features(
    "SELECT product_id, avg_price, avg_freight, log_revenue, log_times_sold, log_weight, log_volume FROM lf"
)
ASSEMBLE_FEATURES_SQL = over_features(
    "SELECT product_id, [log_revenue, log_times_sold, avg_price, avg_freight, log_weight, log_volume]::DOUBLE[]"
    " AS features_raw FROM lf"
)
STANDARDIZE_FEATURES_SQL = over_features("SELECT product_id, features FROM sf")
FEATURE_SUMMARY_SQL = over_features(
    " UNION ALL ".join(
        f"SELECT '{c}' AS feature, count({c}) AS count, avg({c})::DOUBLE AS mean, stddev_samp({c})::DOUBLE AS stddev,"
        f" min({c})::DOUBLE AS min, max({c})::DOUBLE AS max FROM lf"
        for c in SUMMARY_FEATURES
    )
)
