"""Ready-to-run jobs: each takes a session and the root folder of the raw tables.

These are the entry points a scheduler or notebook calls. Each one reads the
raw tables it needs with their declared schemas and returns the lazy result
DataFrame of one operator; sink jobs write their output first and return a
summary of what they wrote.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import cleaning as C
from marketlens.operators import clustering as KM
from marketlens.operators import fact as Fa
from marketlens.operators import features as FE
from marketlens.operators import follow_up as FU
from marketlens.operators import logistics as L
from marketlens.operators import profiling as P
from marketlens.operators import ranking as K
from marketlens.operators import raw_checks as RC
from marketlens.operators import reports as R
from marketlens.operators import segments as S
from marketlens.operators.sums import product_sums, report_sums
from marketlens.plans import pipeline as PL
from marketlens.plans.workspace import job_dir, materialize, temporary_tables
from marketlens.sources.tables import load_tables
from marketlens.streaming import incremental as INC
from marketlens.streaming import orders_stream as OS
from marketlens.streaming import stock_stream as SS

FACT_TABLES = (
    "shop_orders", "order_items", "order_payments", "customers", "products", "category_translation", "sellers",
)

SALES_TABLES = ("shop_orders", "order_items", "customers", "sellers")


def tables(spark: SparkSession, root: str, *names: str) -> dict[str, DataFrame]:
    """The named raw tables with their declared schemas, headers checked."""
    return load_tables(spark, root, names=names)


def cleaned_products(raw: dict[str, DataFrame]) -> DataFrame:
    return C.clean_products(raw["products"], raw["category_translation"])


def fact(spark: SparkSession, root: str) -> DataFrame:
    """The item-grain order fact without product and payment columns, for the reports that need neither."""
    return Fa.sales(tables(spark, root, *SALES_TABLES))


def product_fact(spark: SparkSession, root: str) -> DataFrame:
    """The whole item-grain order fact, built from the seven tables it needs."""
    return Fa.order_fact(tables(spark, root, *FACT_TABLES))


def product_sales(spark: SparkSession, root: str) -> DataFrame:
    """The sums of each product's items with its attributes, for reports by product or category."""
    raw = tables(spark, root, *SALES_TABLES, "products", "category_translation")
    return product_sums(Fa.sales(raw), cleaned_products(raw))


def written_product_sales(spark: SparkSession, root: str) -> DataFrame:
    """The same, written once for jobs that read it several times."""
    return materialize(product_sales(spark, root), spark, root, "product_sales")


def written_fact(spark: SparkSession, root: str) -> DataFrame:
    """The fact written once, for jobs that read it several times."""
    return materialize(product_fact(spark, root), spark, root, "fact")


# ---------------------------------------------------------------- cleaning

def parse_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Every order row with its five milestones parsed; bad text becomes NULL."""
    orders = tables(spark, root, "shop_orders")["shop_orders"]
    return C.parse_order_timestamps(orders).select("order_id", *C.ORDER_TIMESTAMP_COLUMNS)


def dedup_orders(spark: SparkSession, root: str) -> DataFrame:
    """One row per order id, the smallest of its repeated or conflicting rows."""
    return C.dedup_orders(tables(spark, root, "shop_orders")["shop_orders"])


def delivery_durations(spark: SparkSession, root: str) -> DataFrame:
    """Delivery days and delay in calendar days per deduplicated order."""
    return C.clean_orders(tables(spark, root, "shop_orders")["shop_orders"]).select(
        "order_id", "delivery_days", "delivery_delay_days"
    )


def calendar_columns(spark: SparkSession, root: str) -> DataFrame:
    """Purchase year, month, weekday (Sunday 1) and year-month per order."""
    orders = C.clean_orders(tables(spark, root, "shop_orders")["shop_orders"])
    return C.with_calendar_columns(orders).select(
        "order_id", "order_year", "order_month", "order_dayofweek", "order_yearmonth"
    )


def item_value(spark: SparkSession, root: str) -> DataFrame:
    """Every item row with price plus freight rounded to cents."""
    items = tables(spark, root, "order_items")["order_items"]
    return C.with_item_value(items).select("order_id", "order_item_id", "total_item_value")


def valid_items(spark: SparkSession, root: str) -> DataFrame:
    """Items with a positive price, parsed shipping limit and item value."""
    return C.valid_items(tables(spark, root, "order_items")["order_items"])


def valid_payments(spark: SparkSession, root: str) -> DataFrame:
    """Payment rows with a positive value."""
    return C.valid_payments(tables(spark, root, "order_payments")["order_payments"])


def translate_categories(spark: SparkSession, root: str) -> DataFrame:
    """Products with the English name of their category (left join)."""
    t = tables(spark, root, "products", "category_translation")
    return C.translate_categories(t["products"], t["category_translation"]).select(
        "product_id", "product_category_name", "product_category_name_english"
    )


def product_defaults(spark: SparkSession, root: str) -> DataFrame:
    """Products with 'unknown' for a missing English category and zero for missing sizes."""
    t = tables(spark, root, "products", "category_translation")
    translated = C.translate_categories(t["products"], t["category_translation"])
    return C.product_defaults(translated).select(
        "product_id", "product_category_name_english", *C.PRODUCT_SIZE_COLUMNS
    )


def product_volume(spark: SparkSession, root: str) -> DataFrame:
    """Volume of every product row from its three sides."""
    return C.product_volume(tables(spark, root, "products")["products"]).select("product_id", "product_volume_cm3")


def dedup_products(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned product table, one row per product id."""
    t = tables(spark, root, "products", "category_translation")
    return C.clean_products(t["products"], t["category_translation"])


def dedup_geolocation(spark: SparkSession, root: str) -> DataFrame:
    """One whole geolocation row per zip prefix."""
    return C.dedup_geolocation(tables(spark, root, "geolocation")["geolocation"])


# ---------------------------------------------------------------- joins and fact

def payment_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Per order: total paid, payment methods, primary type and installments."""
    return Fa.payment_rollup(tables(spark, root, "order_payments")["order_payments"])


def join_item_products(spark: SparkSession, root: str) -> DataFrame:
    """Valid items with their cleaned product attributes."""
    raw = tables(spark, root, "order_items", "products", "category_translation")
    return Fa.join_item_products(C.valid_items(raw["order_items"]), cleaned_products(raw))


def join_item_sellers(spark: SparkSession, root: str) -> DataFrame:
    """Valid items with their seller's zip, city and state."""
    return Fa.join_item_sellers(tables(spark, root, "order_items", "sellers"))


def join_order_items(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated orders joined to their valid items."""
    return Fa.join_order_items(tables(spark, root, "shop_orders", "order_items"))


def join_order_customers(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated orders with their customer's identity and location."""
    return Fa.join_order_customers(tables(spark, root, "shop_orders", "customers"))


def join_order_payments(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated orders with their payment rollup (NULL without valid payments)."""
    return Fa.join_order_payments(tables(spark, root, "shop_orders", "order_payments"))


def order_fact(spark: SparkSession, root: str) -> DataFrame:
    """The 42-column item-grain order fact."""
    return product_fact(spark, root)


# ---------------------------------------------------------------- reports

def monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, items, distinct persons, mean item value and freight per purchase month."""
    return R.monthly_revenue(fact(spark, root))


def category_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and item measures per English category."""
    return R.category_revenue(product_sales(spark, root))


def seller_state_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, items, sellers and mean delivery days per seller state."""
    return R.seller_state_revenue(fact(spark, root))


def customer_state_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, persons and mean item value per customer state."""
    return R.customer_state_revenue(fact(spark, root))


def delivery_performance(spark: SparkSession, root: str) -> DataFrame:
    """Delivery time, delay and late rate per seller state over delivered items."""
    return R.delivery_performance(fact(spark, root))


def seller_performance(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, items, products, orders and means per seller."""
    return R.seller_performance(fact(spark, root))


def product_analysis(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, units, means, weight and volume per product."""
    return R.product_analysis(product_sales(spark, root))


def product_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, units and mean freight per product, the input of ABC."""
    return R.product_revenue(product_sales(spark, root))


def distinct_seller_states(spark: SparkSession, root: str) -> DataFrame:
    """The seller states present in the fact."""
    return R.distinct_seller_states(fact(spark, root))


def item_counts_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Items per English category."""
    return R.item_counts(product_sales(spark, root), "product_category_name_english")


def item_counts_by_seller_state(spark: SparkSession, root: str) -> DataFrame:
    """Items per seller state."""
    return R.item_counts(fact(spark, root), "seller_state")


def lookup_join(spark: SparkSession, root: str) -> DataFrame:
    """The fact joined to the distinct seller states, taken from the sellers so that the fact is built once."""
    raw = tables(spark, root, *SALES_TABLES)
    return R.lookup_join(Fa.sales(raw), R.distinct_seller_states(raw["sellers"]))


def top_delivered_categories(spark: SparkSession, root: str) -> DataFrame:
    """The ten categories with the most delivered revenue."""
    return R.top_delivered_categories(product_sales(spark, root))


def top_categories(spark: SparkSession, root: str) -> DataFrame:
    """The fifteen categories with the most revenue."""
    return R.top_categories(product_sales(spark, root))


def top_seller_states(spark: SparkSession, root: str) -> DataFrame:
    """The ten seller states with the most revenue."""
    return R.top_seller_states(fact(spark, root))


def top_delivery_states(spark: SparkSession, root: str) -> DataFrame:
    """The ten seller states with the most delivered items."""
    return R.top_delivery_states(fact(spark, root))


def top_sellers(spark: SparkSession, root: str) -> DataFrame:
    """The 500 sellers with the most revenue."""
    return R.top_sellers(fact(spark, root))


def top_states_with_others(spark: SparkSession, root: str) -> DataFrame:
    """Top five seller states by revenue plus the rest, with shares."""
    return R.top_states_with_others(fact(spark, root))


def approx_unique_customers_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct persons and exact items per purchase month."""
    return R.approx_unique_customers_monthly(fact(spark, root))


def seller_monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and items per seller and purchase month."""
    return R.seller_monthly_revenue(fact(spark, root))


def review_score_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Review scores per English category."""
    reviews = tables(spark, root, "order_reviews")["order_reviews"]
    return R.review_score_by_category(product_fact(spark, root), reviews)


# ---------------------------------------------------------------- warehouse and shipping

def shipping_lanes(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries, distance, freight and lateness per seller state and customer state."""
    places = L.zip_places(tables(spark, root, "geolocation")["geolocation"])
    return L.shipping_lanes(fact(spark, root), materialize(places, spark, root, "zip_places"))


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of products that share orders, with their lift."""
    baskets = fact(spark, root).select("order_id", "product_id").distinct()
    return L.products_bought_together(materialize(baskets, spark, root, "baskets"))


def inventory_report(spark: SparkSession, root: str) -> DataFrame:
    """Stock, turnover and days of cover of every product in the warehouses, with its ABC class."""
    counts = L.holding_counts(tables(spark, root, "inventory")["inventory"])
    return L.inventory_report(materialize(counts, spark, root, "counts"), fact(spark, root), _abc(spark, root))


def reorder_levels(spark: SparkSession, root: str) -> DataFrame:
    """Stock at which to reorder each product in the warehouses, next to the level set now."""
    inventory = tables(spark, root, "inventory")["inventory"]
    demand = materialize(L.daily_demand(fact(spark, root)), spark, root, "demand")
    return L.reorder_levels(inventory, SS.current_counts(inventory), demand)


def demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Units per category for the next three months, and for the last three as a check."""
    return L.demand_forecast(product_fact(spark, root))


# ---------------------------------------------------------------- following up

def late_delivery_causes(spark: SparkSession, root: str) -> DataFrame:
    """Late deliveries per seller by cause, with the median hours of handling and carriage."""
    stages = FU.delivered_stages(fact(spark, root))
    return FU.late_delivery_causes(materialize(stages, spark, root, "delivered_stages"))


def customer_retention(spark: SparkSession, root: str) -> DataFrame:
    """Customers of each first month who buy again later, and their revenue."""
    return FU.customer_retention(fact(spark, root))


def payment_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose payments don't match the value of their items."""
    raw = tables(spark, root, "shop_orders", "order_items", "order_payments")
    return FU.payment_reconciliation(C.dedup_orders(raw["shop_orders"]), raw["order_items"], raw["order_payments"])


def raw_data_check(spark: SparkSession, root: str) -> DataFrame:
    """Check the raw tables, write failing rows to a quarantine and count them per rule."""
    raw = tables(spark, root, *RC.CHECKED_TABLES, "customers", "category_translation", "sellers")
    with temporary_tables(spark):
        unknown = materialize(RC.unknown_ids(raw), spark, root, "unknown_ids")
        return PL.check_raw_data(spark, raw, unknown, job_dir(spark, root, "quarantine"))


# ---------------------------------------------------------------- ranking

def _abc(spark: SparkSession, root: str) -> DataFrame:
    """The ABC classification over product revenue written once, as the ranking reads it twice."""
    return K.abc_classification(materialize(R.product_revenue(product_sales(spark, root)), spark, root, "product_revenue"))


def revenue_dense_rank(spark: SparkSession, root: str) -> DataFrame:
    """Dense rank of every product by revenue."""
    return _abc(spark, root).select("product_id", "revenue", "rank")


def revenue_percent_rank(spark: SparkSession, root: str) -> DataFrame:
    """Percent rank of every product by revenue."""
    return _abc(spark, root).select("product_id", "revenue", "pct_rank")


def revenue_share(spark: SparkSession, root: str) -> DataFrame:
    """Each product's share of all revenue, in percent."""
    return _abc(spark, root).select("product_id", "revenue", "revenue_pct")


def abc_classification(spark: SparkSession, root: str) -> DataFrame:
    """ABC class of every product by its position in the revenue ranking."""
    return _abc(spark, root)


def abc_summary(spark: SparkSession, root: str) -> DataFrame:
    """Products, revenue and units per ABC class."""
    return K.abc_summary(_abc(spark, root))


# ---------------------------------------------------------------- profiling and loading

def load_tables_summary(spark: SparkSession, root: str) -> DataFrame:
    """Read and check all nine raw tables; one row per table with rows and declared columns."""
    from marketlens.sources.tables import load_table_summary

    return load_table_summary(spark, root)


def table_overview(spark: SparkSession, root: str) -> DataFrame:
    """Rows, columns and schema of each raw table."""
    return P.table_overview(load_tables(spark, root))


def missing_values(spark: SparkSession, root: str) -> DataFrame:
    """Missing-value counts and shares per column of each raw table."""
    return P.missing_values(load_tables(spark, root))


def row_audit(spark: SparkSession, root: str) -> DataFrame:
    """Row counts through cleaning and each join of the fact."""
    return P.row_audit(tables(spark, root, *FACT_TABLES))


# ---------------------------------------------------------------- features

def _features(spark: SparkSession, root: str) -> DataFrame:
    return FE.product_features(product_sales(spark, root))


def product_features(spark: SparkSession, root: str) -> DataFrame:
    """Per-product sales features for segmentation."""
    return _features(spark, root)


def log_features(spark: SparkSession, root: str) -> DataFrame:
    """Log transforms of the skewed product features."""
    return FE.log_features(_features(spark, root))


def assemble_features(spark: SparkSession, root: str) -> DataFrame:
    """The raw six-value feature array per product."""
    return FE.assemble_features(FE.with_log_features(_features(spark, root)))


def standardize_features(spark: SparkSession, root: str) -> DataFrame:
    """The standardized six-value feature array per product."""
    return FE.standardized_features(product_sales(spark, root))


def feature_summary(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, deviation, min and max of every product feature."""
    return FE.feature_summary(_features(spark, root))


# ---------------------------------------------------------------- fixed-centre clustering

def _written_features(spark: SparkSession, root: str) -> DataFrame:
    """Product features, written once: they feed standardization, centres, assignment and reports."""
    return materialize(_features(spark, root), spark, root, "product_features")


def _fixed_assignment(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Product features, standardized points with clusters (written once), and the five fixed centres."""
    features = _written_features(spark, root)
    points = FE.standardize(FE.assemble_features(FE.with_log_features(features)))
    centres = materialize(KM.centres_from_points(points, 5), spark, root, "fixed_centres")
    assigned = materialize(KM.assign_nearest(points, centres), spark, root, "fixed_assignment")
    return features, assigned, centres


def _clustered(spark: SparkSession, root: str) -> DataFrame:
    features, assigned, _ = _fixed_assignment(spark, root)
    return features.join(assigned.select("product_id", "cluster"), "product_id", "inner")


def nearest_centre_assign(spark: SparkSession, root: str) -> DataFrame:
    """Each product's nearest of five fixed centres (the five smallest product ids)."""
    return _fixed_assignment(spark, root)[1].select("product_id", "cluster")


def silhouette(spark: SparkSession, root: str) -> DataFrame:
    """Mean silhouette of the fixed-centre clustering."""
    return KM.silhouette(_fixed_assignment(spark, root)[1])


def wssse(spark: SparkSession, root: str) -> DataFrame:
    """Within-cluster squared error of the fixed-centre clustering."""
    _, assigned, centres = _fixed_assignment(spark, root)
    return KM.wssse(assigned, centres)


def cluster_summary(spark: SparkSession, root: str) -> DataFrame:
    """Products and rounded means per fixed-centre cluster."""
    return S.cluster_summary(_clustered(spark, root))


def label_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Revenue-ordered labels of the fixed-centre clusters, per product."""
    return KM.label_clusters(_clustered(spark, root))


def cluster_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Products and shares per fixed-centre cluster and label."""
    return S.cluster_distribution(KM.label_clusters(_clustered(spark, root)))


def cluster_box_stats(spark: SparkSession, root: str) -> DataFrame:
    """Exact box-plot numbers per fixed-centre cluster and metric."""
    return S.cluster_box_stats(_clustered(spark, root))


def approx_cluster_box_stats(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based box-plot numbers per fixed-centre cluster and metric."""
    return S.approx_cluster_box_stats(_clustered(spark, root))


def top_categories_per_cluster(spark: SparkSession, root: str) -> DataFrame:
    """The five highest-revenue categories of each fixed-centre cluster."""
    return S.top_categories_per_cluster(_clustered(spark, root))


def scatter_sample(spark: SparkSession, root: str) -> DataFrame:
    """A repeatable sample of at most 10,000 products for scatter charts."""
    return S.scatter_sample(FE.log_features(_written_features(spark, root)))


# ---------------------------------------------------------------- fitted clustering

#: Every fit adds its centres, and the scaling of the features that they were fitted on.
KMEANS_MODEL = "cluster int, centre array<double>, _mean array<double>, _sd array<double>, fitted_at timestamp"


def _kept_fit(spark: SparkSession, root: str, k: int) -> DataFrame | None:
    """The newest fit with ``k`` clusters that was kept for ``root``; None before the first."""
    try:
        fits = spark.read.schema(KMEANS_MODEL).parquet(job_dir(spark, root, f"kmeans_model-{k}"))
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    newest = F.broadcast(fits.agg(F.max("fitted_at").alias("fitted_at")))
    return fits.join(newest, "fitted_at").select("cluster", "centre", "_mean", "_sd")


def kmeans_fit(spark: SparkSession, root: str, k: int = 4) -> DataFrame:
    """Fit K-Means with ``k`` clusters; one row per non-empty cluster with its size and centre.

    The fit is kept in the job folder for :func:`kmeans_assign`.
    """
    assembled = FE.assemble_features(FE.with_log_features(_written_features(spark, root)))
    prepared = KM.arranged(FE.standardize(assembled)).persist()
    try:
        model = KM.fit_kmeans(prepared, k)
        rows = [tuple(r) for r in KM.kmeans_clusters(prepared, model).collect()]
        kept = KM.model_centres(spark, model).crossJoin(F.broadcast(FE.feature_scaling(assembled)))
        kept = kept.withColumn("fitted_at", F.current_timestamp()).coalesce(1)
        kept.write.mode("append").parquet(job_dir(spark, root, f"kmeans_model-{k}"))
    finally:
        prepared.unpersist()
    return spark.createDataFrame(rows, "cluster int, size bigint, centre array<double>")


def kmeans_assign(spark: SparkSession, root: str, k: int = 4) -> DataFrame:
    """Every product's cluster, the nearest centre of the kept fit with ``k`` clusters.

    Fits only where :func:`kmeans_fit` has not run yet. Products that came later
    are scaled like those of the fit.
    """
    if _kept_fit(spark, root, k) is None:
        kmeans_fit(spark, root, k)
    model = _kept_fit(spark, root, k)
    assembled = FE.assemble_features(FE.with_log_features(_features(spark, root)))
    points = FE.standardize(assembled, scaling=model.select("_mean", "_sd").limit(1))
    return KM.assign_nearest(points, model.select("cluster", "centre")).select("product_id", "cluster")


def select_k(spark: SparkSession, root: str) -> DataFrame:
    features = _written_features(spark, root)
    points = FE.standardize(FE.assemble_features(FE.with_log_features(features)))
    scores, _, prepared = KM.select_k(points)
    prepared.unpersist()
    return scores


def segment_products(spark: SparkSession, root: str) -> DataFrame:
    """K-Means segments with k chosen by silhouette, labelled by revenue and written."""
    with temporary_tables(spark):
        return PL.segment_products(spark, written_product_sales(spark, root), job_dir(spark, root, "segment_products"))[0]


def assign_new_products(spark: SparkSession, root: str, cutoff: str = "2018-07-01 00:00:00") -> DataFrame:
    """Segments of the products first sold from ``cutoff`` on, by a model fitted on the sales before it."""
    sales = written_fact(spark, root)
    bought, start = F.col("order_purchase_timestamp"), F.lit(cutoff).cast("timestamp_ntz")
    old = sales.where(bought < start)
    model_dir = job_dir(spark, root, "assign_new_products")
    PL.segment_products(spark, old, model_dir)
    new = sales.where(bought >= start).join(old.select("product_id").distinct(), "product_id", "left_anti")
    return PL.assign_segments(spark, new, model_dir)


# ---------------------------------------------------------------- reconciliation, exports, full run

def _report_sums(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Written sums of the sold items for all reports, and the cleaned products to join to them."""
    raw = tables(spark, root, *SALES_TABLES, "products", "category_translation")
    sums = materialize(report_sums(Fa.sales(raw)), spark, root, "report_sums", partition_by=("grain",))
    return sums, cleaned_products(raw)


def report_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Revenue totals of every report against the fact; fails on a mismatch."""
    with temporary_tables(spark):
        return PL.checked_reconciliation(spark, *_report_sums(spark, root))


def export_reports(spark: SparkSession, root: str) -> DataFrame:
    """Write the seven reports as CSV folders."""
    with temporary_tables(spark):
        reports = PL.all_reports(*_report_sums(spark, root))
        return PL.export_reports(spark, reports, job_dir(spark, root, "export_reports"))


def export_abc(spark: SparkSession, root: str) -> DataFrame:
    """Write the ABC classification as a CSV folder."""
    with temporary_tables(spark):
        return PL.export_abc(spark, _abc(spark, root), job_dir(spark, root, "export_abc"))


def export_fact(spark: SparkSession, root: str) -> DataFrame:
    """Write the fact's 21 BI columns as a CSV folder."""
    return PL.export_fact(spark, product_fact(spark, root), job_dir(spark, root, "export_fact"))


def export_product_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Segment products and write them as a CSV folder."""
    out = job_dir(spark, root, "export_product_clusters")
    with temporary_tables(spark):
        segments, _ = PL.segment_products(spark, written_product_sales(spark, root), out)
        rows = segments.count()
    written = [("product_clusters", rows)] if rows else []  # nothing is written without segments
    return spark.createDataFrame(written, "output string, row_count bigint")


def clean_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Write the eight cleaned tables and count their rows."""
    return PL.clean_dataset(spark, root, job_dir(spark, root, "clean_dataset"))


def full_report_run(spark: SparkSession, root: str) -> DataFrame:
    """The whole pipeline, writing every BI folder."""
    return PL.full_report_run(spark, root, job_dir(spark, root, "full_report_run"))


# ---------------------------------------------------------------- streaming

STATIC_TABLES = ("order_payments", "customers", "products", "category_translation", "sellers")


def streaming_clean_orders(spark: SparkSession, root: str) -> DataFrame:
    """Stream the order files under ``root`` into the keyed orders table and return it."""
    return OS.run_clean_orders(spark, root, job_dir(spark, root, "streaming_clean_orders"))


def streaming_monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Stream order and item files under ``root`` and return the current monthly revenue report."""
    static = tables(spark, root, *STATIC_TABLES)
    return OS.run_report_stream(
        spark, root, static, INC.MONTHLY_REVENUE, job_dir(spark, root, "streaming_monthly_revenue")
    )


def streaming_delivery_performance(spark: SparkSession, root: str) -> DataFrame:
    """Stream order and item files under ``root`` and return the current delivery performance report."""
    static = tables(spark, root, *STATIC_TABLES)
    return OS.run_report_stream(
        spark, root, static, INC.DELIVERY_PERFORMANCE, job_dir(spark, root, "streaming_delivery_performance")
    )


def streaming_low_stock_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Stream the stock counts under ``root`` and return the products to be reordered per warehouse."""
    state_dir = job_dir(spark, root, "streaming_low_stock_alerts")
    SS.start_stock_counts(spark, root, state_dir).awaitTermination()
    return SS.low_stock_alerts(spark, state_dir)
