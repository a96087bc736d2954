"""End-to-end jobs: cleaning, the fact, reports, ABC, segmentation and BI exports.

The full run reads the nine raw tables once, profiles them, writes the
cleaned tables and the fact as Parquet (which also cuts the lineage: every
later report reads the written fact, so a lost executor costs at most one
stage, not the whole join), adds up its items for all reports in one pass,
reconciles the revenue reports against the fact, and only then writes the ten BI folders. Every write replaces its folder, so
a rerun after a stop leaves no rows of an earlier, partial run.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from marketlens.functions import cents
from marketlens.operators import cleaning as C
from marketlens.operators import clustering as KM
from marketlens.operators import fact as Fa
from marketlens.operators import features as FE
from marketlens.operators import profiling as P
from marketlens.operators import ranking as K
from marketlens.operators import raw_checks as RC
from marketlens.operators import reports as R
from marketlens.operators.sums import item_sums, of_grain, report_sums, with_attributes
from marketlens.sources.sinks import read_csv, write_csv, write_parquet
from marketlens.sources.tables import load_tables

# The seven revenue and delivery reports of the BI extract, by output name.
REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "monthly_revenue": R.monthly_revenue,
    "category_revenue": R.category_revenue,
    "seller_state_revenue": R.seller_state_revenue,
    "customer_state_revenue": R.customer_state_revenue,
    "delivery_performance": R.delivery_performance,
    "seller_performance": R.seller_performance,
    "product_analysis": R.product_analysis,
}

# What the rows behind each revenue and delivery report stand for, in sums for all reports.
REPORT_ROWS: dict[str, str] = {
    "monthly_revenue": "persons",
    "category_revenue": "products",
    "seller_state_revenue": "sellers",
    "customer_state_revenue": "persons",
    "delivery_performance": "sellers",
    "seller_performance": "sellers",
    "product_analysis": "products",
}

# The fact columns of the BI extract, in file order.
FACT_EXPORT_COLUMNS: tuple[str, ...] = (
    "order_id", "customer_unique_id", "customer_state", "customer_city", "order_yearmonth", "order_year",
    "order_month", "order_dayofweek", "order_status", "product_id", "product_category_name_english", "seller_id",
    "seller_state", "seller_city", "price", "freight_value", "total_item_value", "delivery_days",
    "delivery_delay_days", "primary_payment_type", "total_payment",
)

# Columns of the segmented-product extract, in file order.
CLUSTER_EXPORT_COLUMNS: tuple[str, ...] = (
    "product_id", "category", "total_revenue", "times_sold", "avg_price", "avg_freight", "weight_g", "volume_cm3",
    "cluster", "cluster_label",
)


# A saved segmentation: one row per segment, each with the scaling of the features.
SEGMENT_MODEL = "cluster int, cluster_label string, centre array<double>, _mean array<double>, _sd array<double>"


class ReconciliationError(AssertionError):
    """Raised when a revenue report does not sum to the fact's total."""


def _summary(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


# ---------------------------------------------------------------- exports

def all_reports(fact: DataFrame, products: DataFrame | None = None) -> dict[str, DataFrame]:
    """The seven reports, from a fact or from written :func:`~marketlens.operators.sums.report_sums`.

    Sums of a fact without product columns take them from cleaned ``products``.
    """
    def rows(grain: str) -> DataFrame:
        found = of_grain(fact, grain)
        return with_attributes(found, products) if grain == "products" and products is not None else found

    return {name: build(rows(REPORT_ROWS[name])) for name, build in REPORTS.items()}


def export_reports(
    spark: SparkSession, reports: dict[str, DataFrame | None], out_dir: str, single_file: bool = False
) -> DataFrame:
    """Write each present report to ``out_dir/<name>`` as headered CSV; absent ones are skipped.

    Returns ``report, row_count`` per written report. ``single_file`` writes
    one part per report, for small reports and tools that want one file.
    """
    rows = []
    for name, df in reports.items():
        if df is None:
            continue
        rows.append((name, write_csv(df, f"{out_dir}/{name}", single_file=single_file)))
    return _summary(spark, rows, "report string, row_count bigint")


def export_abc(spark: SparkSession, abc: DataFrame, out_dir: str, single_file: bool = False) -> DataFrame:
    """Write the ABC classification to ``out_dir/abc_classification``; one row with the count."""
    n = write_csv(abc, f"{out_dir}/abc_classification", single_file=single_file)
    return _summary(spark, [("abc_classification", n)], "output string, row_count bigint")


def export_fact(
    spark: SparkSession, fact: DataFrame, out_dir: str, partition_by_month: bool = False
) -> DataFrame:
    """Write the fact's BI columns (those present), all rows, to ``out_dir/fact_orders``."""
    present = [c for c in FACT_EXPORT_COLUMNS if c in fact.columns]
    n = write_csv(
        fact.select(*present), f"{out_dir}/fact_orders", partition_by=["order_yearmonth"] if partition_by_month else None
    )
    return _summary(spark, [("fact_orders", n, len(present))], "output string, row_count bigint, column_count int")


def export_product_clusters(spark: SparkSession, predictions: DataFrame | None, out_dir: str) -> DataFrame:
    """Write segmented products to ``out_dir/product_clusters``; nothing when there are no predictions."""
    schema = "output string, row_count bigint"
    if predictions is None:
        return _summary(spark, [], schema)
    n = write_csv(predictions.select(*CLUSTER_EXPORT_COLUMNS), f"{out_dir}/product_clusters")
    return _summary(spark, [("product_clusters", n)], schema)


# ---------------------------------------------------------------- segmentation

def unsegmented(features: DataFrame) -> DataFrame:
    """Products in the columns of the segment extract, without a segment."""
    none = {"cluster": F.lit(None).cast("int"), "cluster_label": F.lit(None).cast("string")}
    return features.withColumns(none).select(*CLUSTER_EXPORT_COLUMNS)


def segment_products(
    spark: SparkSession,
    fact: DataFrame,
    out_dir: str,
    k_values=range(2, 9),
    seed: int = 42,
    max_iter: int = 100,
) -> tuple[DataFrame, DataFrame]:
    """Features, choice of k by silhouette, the best model's clusters, revenue labels; export.

    Writes ``out_dir/product_clusters`` and returns ``(segments, scores)``:
    the segments read back from that folder (so the result no longer
    depends on the cached fit input) and the per-k scores. The fitted model is
    saved in ``out_dir/segment_model`` with all that :func:`assign_segments`
    needs: label and centre of each segment and the scaling of the features. Where no k gives two clusters, as with very few
    products, there are no segments and the segment model is empty.
    """
    features = FE.product_features(fact)
    assembled = FE.assemble_features(FE.with_log_features(features))
    points = FE.standardize(assembled)
    scores, model, prepared = KM.select_k(points, k_values, seed, max_iter)
    try:
        if model is None:
            spark.createDataFrame([], SEGMENT_MODEL).write.mode("overwrite").parquet(f"{out_dir}/segment_model")
            return spark.createDataFrame([], unsegmented(features).schema), scores
        assigned = KM.fitted_assignment(prepared, model).select("product_id", "cluster")
        clustered = features.join(assigned, "product_id", "inner")
        labels = KM.label_clusters(clustered).select("product_id", "cluster_label")
        segments = clustered.join(labels, "product_id", "inner").select(*CLUSTER_EXPORT_COLUMNS)
        export_product_clusters(spark, segments, out_dir)
    finally:
        prepared.unpersist()
    written = read_csv(spark, f"{out_dir}/product_clusters", segments.schema)
    model_rows = (
        written.select("cluster", "cluster_label")
        .distinct()
        .join(KM.model_centres(spark, model), "cluster")
        .crossJoin(F.broadcast(FE.feature_scaling(assembled)))
    )
    model_rows.coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/segment_model")
    return written, scores


def assign_segments(spark: SparkSession, fact: DataFrame, model_dir: str) -> DataFrame:
    """The products of ``fact`` in the segments that :func:`segment_products` saved in ``model_dir``.

    Nothing is fitted: features are scaled as those of the products that the
    model was fitted on. Without segments there are no rows.
    """
    model = spark.read.schema(SEGMENT_MODEL).parquet(f"{model_dir}/segment_model")
    assembled = FE.assemble_features(FE.with_log_features(FE.product_features(fact)))
    points = FE.standardize(assembled, scaling=model.select("_mean", "_sd").limit(1))
    assigned = KM.assign_nearest(points, model.select("cluster", "centre"))
    segments = F.broadcast(model.select("cluster", "cluster_label", "centre"))  # one row per segment
    return assigned.join(segments, "cluster").select("product_id", "features", "cluster", "cluster_label", "centre")


# ---------------------------------------------------------------- reconciliation

def report_reconciliation(fact: DataFrame, reports: dict[str, DataFrame], tolerance: float = 0.005) -> DataFrame:
    """One row per source: its revenue total and whether it is within ``tolerance`` of the fact's.

    Sources are the fact, the revenue reports (their ``revenue`` column) and
    ``abc_summary`` (its ``total_revenue``). All totals are exact sums of cents.
    """
    def total(name: str, df: DataFrame, col: str) -> DataFrame:
        return df.agg(F.sum(cents(col)).alias("_c")).select(F.lit(name).alias("source"), "_c")

    of_fact = item_sums(of_grain(fact, "all")).agg((F.sum("_revenue") * 100).cast("decimal(38,0)").alias("_c"))
    parts = [of_fact.select(F.lit("fact").alias("source"), "_c")]
    for name, df in reports.items():
        parts.append(total(name, df, "total_revenue" if name == "abc_summary" else "revenue"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    fact_total = parts[0].select(F.col("_c").alias("_fact"))
    return out.crossJoin(F.broadcast(fact_total)).select(
        "source",
        (F.col("_c").cast("double") / F.lit(100.0)).alias("total_revenue"),
        (F.abs(F.coalesce(F.col("_c"), F.lit(0)) - F.coalesce(F.col("_fact"), F.lit(0))) <= F.lit(tolerance * 100))
        .alias("agrees"),
    )


def reconciliation_sources(fact: DataFrame, products: DataFrame | None = None) -> dict[str, DataFrame]:
    """Every report with a revenue column, by name; takes what :func:`all_reports` takes."""
    reports = all_reports(fact, products)
    del reports["delivery_performance"]
    pr = R.product_revenue(of_grain(fact, "products") if products is None else with_attributes(of_grain(fact, "products"), products))
    return reports | {"product_revenue": pr, "abc_summary": K.abc_summary(K.abc_classification(pr))}


def checked_reconciliation(spark: SparkSession, fact: DataFrame, products: DataFrame | None = None) -> DataFrame:
    """Run the reconciliation (nine rows) and raise :class:`ReconciliationError` if any source disagrees."""
    rows = report_reconciliation(fact, reconciliation_sources(fact, products)).collect()
    bad = [r["source"] for r in rows if not r["agrees"]]
    if bad:
        raise ReconciliationError(f"revenue does not reconcile for: {', '.join(bad)}")
    return spark.createDataFrame(
        [tuple(r) for r in rows], "source string, total_revenue double, agrees boolean"
    )


# ---------------------------------------------------------------- cleaning and full run

def clean_tables(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The eight cleaned tables from the nine raw ones (lazy)."""
    return {
        "orders": C.clean_orders(raw["shop_orders"]),
        "order_items": C.valid_items(raw["order_items"]),
        "products": C.clean_products(raw["products"], raw["category_translation"]),
        "sellers": raw["sellers"],
        "customers": raw["customers"],
        "payments": C.valid_payments(raw["order_payments"]),
        "reviews": raw["order_reviews"],
        "geolocation": C.dedup_geolocation(raw["geolocation"]),
    }


def write_cleaned(raw: dict[str, DataFrame], out_dir: str, parallelism: int = 4) -> dict[str, int]:
    """Write the cleaned tables to a folder each, several at a time; the rows written by table.

    While the last tasks of one table run, those of the next keep the cluster busy.
    """
    tables = clean_tables(raw)
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        return dict(zip(tables, pool.map(lambda name: write_parquet(tables[name], f"{out_dir}/{name}"), tables)))


def clean_dataset(spark: SparkSession, root: str, out_dir: str, fmt: str = "parquet") -> DataFrame:
    """Read and check the nine raw tables, profile them, and write the eight cleaned tables.

    Returns ``table_name, row_count`` per cleaned table written.
    """
    raw = load_tables(spark, root, fmt)
    write_parquet(P.missing_values(raw), f"{out_dir}/profile/missing_values")
    rows = write_cleaned(raw, f"{out_dir}/cleaned")
    return _summary(spark, list(rows.items()), "table_name string, row_count bigint")


def check_raw_data(spark: SparkSession, raw: dict[str, DataFrame], unknown: DataFrame, out_dir: str) -> DataFrame:
    """Check the raw tables and write failing rows, whole and with ``failed_columns``, to a folder per table.

    ``unknown`` is :func:`~marketlens.operators.raw_checks.unknown_ids`, written
    before. Each table is read once more: rows are counted while the failing ones
    are written. An earlier quarantine in ``out_dir`` is replaced. Returns
    ``table_name, column_name, failed_rows, total_rows`` per check.
    """
    results = []
    for table in RC.CHECKED_TABLES:
        rows, columns = RC.checked_rows(table, raw[table], unknown)
        counts = Observation()
        failures = [F.count_if(F.array_contains("failed_columns", column)).alias(column) for column in columns]
        counted = rows.observe(counts, F.count(F.lit(1)).alias("_rows"), *failures)
        counted.where(F.size("failed_columns") > 0).write.mode("overwrite").parquet(f"{out_dir}/{table}")
        results += [(table, column, counts.get[column], counts.get["_rows"]) for column in columns]
    return _summary(spark, results, "table_name string, column_name string, failed_rows bigint, total_rows bigint")


def full_report_run(
    spark: SparkSession, root: str, out_dir: str, fmt: str = "parquet", parallelism: int = 4
) -> DataFrame:
    """Clean, build the fact, compute reports, ABC and segments, and write every BI folder.

    Returns ``output, row_count`` for the ten written outputs.
    """
    raw = load_tables(spark, root, fmt)
    write_parquet(P.missing_values(raw), f"{out_dir}/profile/missing_values")
    cleaned_dir = f"{out_dir}/cleaned"
    write_cleaned(raw, cleaned_dir, parallelism)
    cleaned = {name: spark.read.parquet(f"{cleaned_dir}/{name}") for name in ("orders", "order_items", "products",
                                                                                  "sellers", "customers", "payments")}
    fact_raw = Fa.build_fact(
        cleaned["orders"], cleaned["order_items"], cleaned["products"], cleaned["sellers"], cleaned["customers"],
        Fa.payment_rollup(cleaned["payments"]),
    )
    fact_rows = write_parquet(fact_raw, f"{cleaned_dir}/fact")
    fact = spark.read.parquet(f"{cleaned_dir}/fact")

    # One pass over the fact adds up its items for every report.
    write_parquet(report_sums(fact), f"{cleaned_dir}/report_sums", partition_by=["grain"])
    sums = spark.read.parquet(f"{cleaned_dir}/report_sums")
    checked_reconciliation(spark, sums)

    bi_dir = f"{out_dir}/bi"
    present = [c for c in FACT_EXPORT_COLUMNS if c in fact.columns]
    writes: dict[str, Callable[[], int]] = {
        name: (lambda report=report, name=name: write_csv(report, f"{bi_dir}/{name}"))
        for name, report in all_reports(sums).items()
    }
    per_product = of_grain(sums, "products")
    writes["abc_classification"] = lambda: write_csv(
        K.abc_classification(R.product_revenue(per_product)), f"{bi_dir}/abc_classification"
    )
    writes["fact_orders"] = lambda: write_csv(fact.select(*present), f"{bi_dir}/fact_orders")

    def write_segments() -> int:
        segments, _ = segment_products(spark, per_product, bi_dir)
        # With too few products for segments, replace those of an earlier run.
        return segments.count() or write_csv(unsegmented(FE.product_features(per_product)), f"{bi_dir}/product_clusters")

    # The extracts are independent Spark jobs over the written fact; running
    # them side by side keeps the cluster busy while small reports finish. The
    # segments take many short jobs, so they start first.
    writes = {"product_clusters": write_segments, **writes}
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        futures = {name: pool.submit(fn) for name, fn in writes.items()}
        counts = {name: f.result() for name, f in futures.items()}
    if counts["fact_orders"] != fact_rows:
        raise RuntimeError(f"fact export wrote {counts['fact_orders']} rows, the fact has {fact_rows}")
    order = [*REPORTS, "abc_classification", "product_clusters", "fact_orders"]
    outputs = [(name, counts[name]) for name in order]
    return _summary(spark, outputs, "output string, row_count bigint")


# ================================================================ DuckDB statements

def _count_of(name: str, sql: str, col: str) -> str:
    return f"SELECT '{name}' AS {col}, CAST(count(*) AS BIGINT) AS row_count FROM ({sql})"


def _sql_statements():
    from marketlens.operators import features as _FE
    from marketlens.operators import fact as _Fa
    from marketlens.operators import ranking as _K
    from marketlens.operators import reports as _R

    reports = {
        "monthly_revenue": _R.MONTHLY_REVENUE_SQL,
        "category_revenue": _R.CATEGORY_REVENUE_SQL,
        "seller_state_revenue": _R.SELLER_STATE_REVENUE_SQL,
        "customer_state_revenue": _R.CUSTOMER_STATE_REVENUE_SQL,
        "delivery_performance": _R.DELIVERY_PERFORMANCE_SQL,
        "seller_performance": _R.SELLER_PERFORMANCE_SQL,
        "product_analysis": _R.PRODUCT_ANALYSIS_SQL,
    }
    export_reports = " UNION ALL ".join(_count_of(n, s, "report") for n, s in reports.items())
    export_abc = _count_of("abc_classification", _K.ABC_CLASSIFICATION_SQL, "output")
    export_fact = (
        f"SELECT 'fact_orders' AS output, CAST(count(*) AS BIGINT) AS row_count, CAST(21 AS INTEGER) AS column_count"
        f" FROM ({_Fa.FACT_SQL})"
    )
    clusters = _count_of("product_clusters", _FE.PRODUCT_FEATURES_SQL, "output")
    full = " UNION ALL ".join(
        [_count_of(n, s, "output") for n, s in reports.items()]
        + [export_abc, clusters, _count_of("fact_orders", _Fa.FACT_SQL, "output")]
    )
    cleaned = {
        "orders": C.DEDUP_ORDERS_SQL,
        "order_items": C.VALID_ITEMS_SQL,
        "products": C.DEDUP_PRODUCTS_SQL,
        "sellers": "SELECT * FROM sellers",
        "customers": "SELECT * FROM customers",
        "payments": C.VALID_PAYMENTS_SQL,
        "reviews": "SELECT * FROM order_reviews",
        "geolocation": C.DEDUP_GEOLOCATION_SQL,
    }
    clean = " UNION ALL ".join(_count_of(n, s, "table_name") for n, s in cleaned.items())
    cents_sum = "sum(round({c} * 100)::HUGEINT)"
    sources = {"fact": (_Fa.FACT_SQL, "total_item_value")}
    sources.update({n: (reports[n], "revenue") for n in (
        "monthly_revenue", "category_revenue", "seller_state_revenue", "customer_state_revenue",
        "seller_performance", "product_analysis")})
    sources["product_revenue"] = (_R.PRODUCT_REVENUE_SQL, "revenue")
    sources["abc_summary"] = (_K.ABC_SUMMARY_SQL, "total_revenue")
    totals = " UNION ALL ".join(
        f"SELECT '{n}' AS source, {cents_sum.format(c=col)} AS c FROM ({s})" for n, (s, col) in sources.items()
    )
    reconcile = (
        f"WITH t AS ({totals}) SELECT source, c::DOUBLE / 100.0 AS total_revenue,"
        f" abs(coalesce(c, 0) - coalesce((SELECT c FROM t WHERE source = 'fact'), 0)) <= 0.5 AS agrees FROM t"
    )
    return export_reports, export_abc, export_fact, clusters, full, clean, reconcile


(
    EXPORT_REPORTS_SQL,
    EXPORT_ABC_SQL,
    EXPORT_FACT_SQL,
    EXPORT_PRODUCT_CLUSTERS_SQL,
    FULL_REPORT_RUN_SQL,
    CLEAN_DATASET_SQL,
    REPORT_RECONCILIATION_SQL,
) = _sql_statements()
