"""Low-stock alerts from a stream of stock counts.

The state store keeps the current count of every product in every warehouse,
the greatest one by date, then count id. Each micro-batch writes the counts that
it changed, keyed by the batch id, so a replay changes nothing; late and
repeated counts never replace a newer one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlens.schemas import TABLE_SCHEMAS
from marketlens.streaming.orders_stream import read_stream, write_batch

KEYS = ("warehouse_id", "product_id")
#: What makes a count the current one, most important first.
ORDER = ("count_date", "count_id", "units_on_hand", "reorder_level")


def current_counts(counts: DataFrame) -> DataFrame:
    """The current count per warehouse and product; counts without valid units are left out."""
    newest = F.max(F.struct(*ORDER)).alias("_count")
    return counts.where("units_on_hand >= 0").groupBy(*KEYS).agg(newest).select(*KEYS, "_count.*")


def start_stock_counts(
    spark: SparkSession, source_dir: str, state_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Start the stream that keeps current counts in ``state_dir/counts``."""
    writer = (
        current_counts(read_stream(spark, source_dir, "inventory"))
        .writeStream.outputMode("update")
        .option("checkpointLocation", f"{state_dir}/checkpoint")
        .foreachBatch(lambda batch, batch_id: write_batch(batch, f"{state_dir}/counts", batch_id))
    )
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def low_stock_alerts(spark: SparkSession, state_dir: str) -> DataFrame:
    """Products at or below their reorder level by the counts so far; none without a level."""
    counts = spark.read.schema(TABLE_SCHEMAS["inventory"]).parquet(f"{state_dir}/counts")
    return current_counts(counts).where("units_on_hand <= reorder_level").select(
        *KEYS, "count_date", "units_on_hand", "reorder_level"
    )


# ================================================================ DuckDB statements

LOW_STOCK_ALERTS_SQL = """
SELECT warehouse_id, product_id, count_date, units_on_hand, reorder_level FROM (
  SELECT * FROM inventory WHERE units_on_hand >= 0
  QUALIFY row_number() OVER (PARTITION BY warehouse_id, product_id ORDER BY count_date DESC NULLS LAST,
    count_id DESC NULLS LAST, units_on_hand DESC, reorder_level DESC NULLS LAST) = 1)
WHERE units_on_hand <= reorder_level
"""
