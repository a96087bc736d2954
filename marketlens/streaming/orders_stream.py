"""Structured Streaming jobs over arriving order and item files.

Sources are folders where the shop drops Parquet exports; a stream reads the
files of one table (``<name>*.parquet``) in arrival order. Every job keeps its
progress in a checkpoint folder, so a restart resumes after the last
completed micro-batch, and every sink write is keyed by the micro-batch id
and replaces that batch's output, so a batch replayed after a failure
changes nothing.

* :func:`start_clean_orders` keeps one current row per order id. The current
  row lives in Spark's state store (a grouped ``min`` over the raw row, so
  the outcome does not depend on arrival order); each batch upserts the ids it
  changed into a table partitioned by batch id, and :func:`current_orders`
  reads the newest row per id.
* :func:`start_report` lands order and item rows as they arrive, no row being
  dropped for lateness, and folds each micro-batch into a report (monthly
  revenue or delivery performance) incrementally, with repeated and
  conflicting order rows resolved by the cleaning rule;
  :func:`rebuild_report` recomputes a report from everything landed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlens.functions import smallest_row_per_key
from marketlens.operators import cleaning as C
from marketlens.operators import fact as Fa
from marketlens.schemas import RAW_SCHEMAS, TABLE_SCHEMAS
from marketlens.streaming.incremental import IncrementalReport, apply_batch, empty_report

ORDER_COLUMNS = RAW_SCHEMAS["shop_orders"].fieldNames()
ITEM_COLUMNS = RAW_SCHEMAS["order_items"].fieldNames()


def read_stream(spark: SparkSession, source_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the files of table ``name`` under ``source_dir``, oldest first.

    Takes single files ``<name>*.parquet`` as well as folders of that name that
    hold any number of files. A micro-batch takes all files that have arrived, so
    a backlog costs one pass and not one per file; ``files_per_batch`` limits it.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{source_dir.rstrip('/')}/{name}*.parquet")


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Replace the ``batch_id`` partition of the table at ``path`` (idempotent on replay)."""
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def _read_or_empty(spark: SparkSession, path: str, name: str) -> DataFrame:
    try:
        return spark.read.parquet(path).drop("batch_id")
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], RAW_SCHEMAS[name])
        raise


# ---------------------------------------------------------------- cleaned orders

def start_clean_orders(
    spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Start the stream that upserts each order id into ``table_dir``.

    The state store holds, per order id, the smallest raw row seen so far
    (column by column, NULL last); a row only replaces the current one when it
    is smaller, and re-delivered rows leave it unchanged.
    """
    raw = read_stream(spark, source_dir, "shop_orders")
    fields = []
    for i, c in enumerate(ORDER_COLUMNS[1:]):
        fields += [F.col(c).isNull().alias(f"n{i}"), F.col(c).alias(c)]
    current = raw.groupBy("order_id").agg(F.min(F.struct(*fields)).alias("_row"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("order_id", *[F.col(f"_row.{c}").alias(c) for c in ORDER_COLUMNS[1:]])
        write_batch(rows, table_dir, batch_id)

    writer = (
        current.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(upsert)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_orders(spark: SparkSession, table_dir: str) -> DataFrame:
    """The keyed orders table: one row per order id, timestamps parsed.

    Upserts only ever move an id to a smaller row, so the smallest row
    recorded for an id is its current one.
    """
    changes = _read_or_empty(spark, table_dir, "shop_orders").select(*ORDER_COLUMNS)
    return C.parse_order_timestamps(smallest_row_per_key(changes, ["order_id"]))


# ---------------------------------------------------------------- streaming reports

def _tagged_union(spark: SparkSession, source_dir: str, files_per_batch: int | None) -> DataFrame:
    orders = read_stream(spark, source_dir, "shop_orders", files_per_batch).select(
        F.lit("order").alias("_kind"), F.struct(*ORDER_COLUMNS).alias("o")
    )
    items = read_stream(spark, source_dir, "order_items", files_per_batch).select(
        F.lit("item").alias("_kind"), F.struct(*ITEM_COLUMNS).alias("i")
    )
    return orders.unionByName(items, allowMissingColumns=True)


def landed_fact(spark: SparkSession, landing_dir: str, static: dict[str, DataFrame]) -> DataFrame:
    """The order fact over all landed orders and items plus the static tables."""
    orders = _read_or_empty(spark, f"{landing_dir}/orders", "shop_orders").select(*ORDER_COLUMNS)
    items = _read_or_empty(spark, f"{landing_dir}/items", "order_items").select(*ITEM_COLUMNS)
    return Fa.order_fact({**static, "shop_orders": orders, "order_items": items})


def rebuild_report(
    spark: SparkSession, static: dict[str, DataFrame], report: Callable[[DataFrame], DataFrame], state_dir: str
) -> DataFrame:
    """Recompute ``report`` from everything landed so far and replace ``state_dir/report``."""
    result = report(landed_fact(spark, f"{state_dir}/landing", static))
    result.write.mode("overwrite").parquet(f"{state_dir}/report")
    return read_report(spark, state_dir)


def start_report(
    spark: SparkSession,
    source_dir: str,
    static: dict[str, DataFrame],
    spec: IncrementalReport,
    state_dir: str,
    available_now: bool = True,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start a stream that lands orders and items and keeps a report current in ``state_dir/report``.

    ``static`` holds the non-streamed tables (payments, customers, products,
    category names, sellers). Each micro-batch is landed, then folded into
    the report incrementally (:func:`marketlens.streaming.incremental.apply_batch`).
    """
    landing = f"{state_dir}/landing"

    def process(batch: DataFrame, batch_id: int) -> None:
        # Each landing write reads the batch's source files once; that costs less
        # than caching the whole batch first.
        write_batch(batch.filter(F.col("_kind") == "order").select("o.*"), f"{landing}/orders", batch_id)
        write_batch(batch.filter(F.col("_kind") == "item").select("i.*"), f"{landing}/items", batch_id)
        apply_batch(spark, spec, state_dir, static, batch_id)

    writer = (
        _tagged_union(spark, source_dir, files_per_batch)
        .writeStream.option("checkpointLocation", f"{state_dir}/checkpoint")
        .foreachBatch(process)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_report(spark: SparkSession, state_dir: str) -> DataFrame:
    return spark.read.parquet(f"{state_dir}/report")


def run_report_stream(
    spark: SparkSession,
    source_dir: str,
    static: dict[str, DataFrame],
    spec: IncrementalReport,
    state_dir: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Fold every file available now into the report, then return it."""
    start_report(spark, source_dir, static, spec, state_dir, files_per_batch=files_per_batch).awaitTermination()
    try:
        return read_report(spark, state_dir)
    except AnalysisException:
        return empty_report(spark, spec, static)


def run_clean_orders(spark: SparkSession, source_dir: str, state_dir: str) -> DataFrame:
    """Process every order file available now, then return the keyed orders table."""
    start_clean_orders(spark, source_dir, f"{state_dir}/orders", f"{state_dir}/checkpoint").awaitTermination()
    return current_orders(spark, f"{state_dir}/orders")


