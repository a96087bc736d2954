"""Incremental maintenance of grouped reports over streamed orders and items.

A micro-batch changes the fact only for the orders it touches: orders whose
rows arrived and orders that received items. For exactly those orders the
fact is built twice with the ordinary batch operator, once from the rows
landed before the batch and once including it, and the report's additive
partial sums are updated by the difference (new minus old), so an order that
changes month, status or customer is retracted from its old group and added
to its new one. Distinct counts are not additive: their (group, value)
contributions are appended as signed deltas to a log partitioned by group,
and only the groups a batch touched are recounted, reading only their
partitions.

Per batch this costs the batch's rows, a scan of the landed orders and
items filtered to the touched orders by a semi-join (only their rows enter
the fact's joins and shuffles), the touched groups' delta-log partitions and
the small per-group state; the report is never rebuilt from all history.
Every write is keyed by the batch id and replaces that batch's output, so a
replayed batch changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions import cents, round_half_up_ratio
from marketlens.operators import fact as Fa
from marketlens.schemas import RAW_SCHEMAS

ORDER_COLUMNS = RAW_SCHEMAS["shop_orders"].fieldNames()
ITEM_COLUMNS = RAW_SCHEMAS["order_items"].fieldNames()


@dataclass(frozen=True)
class IncrementalReport:
    """A grouped report expressed through additive partial sums.

    ``partials`` maps partial names to aggregate expressions over fact rows
    that add up across any split of the rows (sums and counts); ``finish``
    turns the per-group partials (plus ``_distinct`` when ``distinct`` names a
    column counted distinct per group) into the report's rows. ``inputs``
    lists the fact columns the partials read, and ``rows`` keeps only the fact
    rows the report covers.
    """

    key: str
    partials: Callable[[], dict[str, Column]]
    finish: Callable[[DataFrame], DataFrame]
    inputs: tuple[str, ...] = ()
    rows: Callable[[DataFrame], DataFrame] = lambda fact: fact
    distinct: str | None = None

    def narrow(self, fact: DataFrame) -> DataFrame:
        """The covered fact rows with only the columns the partials read."""
        extra = (self.distinct,) if self.distinct else ()
        return self.rows(fact).select(self.key, *extra, *self.inputs)


def _money(c_col: str, n_col: str) -> Column:
    """Exact money total from summed cents, NULL when no value was present (as a plain sum)."""
    return F.when(F.col(n_col) > 0, (F.col(c_col).cast("decimal(38,0)") / F.lit(100)).cast("double"))


def _monthly_finish(p: DataFrame) -> DataFrame:
    return p.filter(F.col("rows") > 0).select(
        "order_yearmonth",
        _money("rev_c", "rev_n").alias("revenue"),
        F.col("rows").cast("bigint").alias("num_orders"),
        F.col("_distinct").cast("bigint").alias("unique_customers"),
        F.try_divide(_money("rev_c", "rev_n"), F.col("rev_n").cast("double")).alias("avg_order_value"),
        _money("frt_c", "frt_n").alias("total_freight"),
    ).orderBy(F.col("order_yearmonth").asc_nulls_last())


MONTHLY_REVENUE = IncrementalReport(
    key="order_yearmonth",
    partials=lambda: {
        "rows": F.count(F.lit(1)),
        "rev_c": F.sum(cents("total_item_value")),
        "rev_n": F.count(cents("total_item_value")),
        "frt_c": F.sum(cents("freight_value")),
        "frt_n": F.count(cents("freight_value")),
    },
    finish=_monthly_finish,
    inputs=("total_item_value", "freight_value"),
    distinct="customer_unique_id",
)


def _delivery_finish(p: DataFrame) -> DataFrame:
    return p.filter(F.col("rows") > 0).select(
        "seller_state",
        F.try_divide(F.col("dd_s").cast("double"), F.col("dd_n").cast("double")).alias("avg_delivery_days"),
        F.try_divide(F.col("dl_s").cast("double"), F.col("dl_n").cast("double")).alias("avg_delay_days"),
        F.col("late").cast("bigint").alias("late_deliveries"),
        F.col("rows").cast("bigint").alias("total_deliveries"),
        round_half_up_ratio(F.col("late"), F.col("rows"), 2).alias("late_delivery_rate"),
    ).orderBy(F.col("total_deliveries").desc())


DELIVERY_PERFORMANCE = IncrementalReport(
    key="seller_state",
    partials=lambda: {
        "rows": F.count(F.lit(1)),
        "dd_s": F.sum(F.col("delivery_days").cast("bigint")),
        "dd_n": F.count("delivery_days"),
        "dl_s": F.sum(F.col("delivery_delay_days").cast("bigint")),
        "dl_n": F.count("delivery_delay_days"),
        "late": F.count_if(F.col("delivery_delay_days") > 0),
    },
    finish=_delivery_finish,
    inputs=("delivery_days", "delivery_delay_days"),
    rows=lambda fact: fact.filter(F.col("order_status") == "delivered"),
)


# ---------------------------------------------------------------- state helpers

def _read(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def _landed(spark: SparkSession, path: str, name: str) -> DataFrame:
    df = _read(spark, path)
    if df is None:
        return spark.createDataFrame([], RAW_SCHEMAS[name]).withColumn("batch_id", F.lit(0).cast("bigint"))
    return df


def _null_safe_join(left: DataFrame, right: DataFrame, key: str, how: str) -> DataFrame:
    r = right.withColumnRenamed(key, "_rk")
    joined = left.join(r, left[key].eqNullSafe(r["_rk"]), how)
    return joined.withColumn(key, F.coalesce(F.col(key), F.col("_rk"))).drop("_rk")


def _partials(spec: IncrementalReport, covered: DataFrame, sign: int) -> DataFrame:
    exprs = spec.partials()
    agg = covered.groupBy(spec.key).agg(*[e.alias(n) for n, e in exprs.items()])
    return agg.select(spec.key, *[(F.col(n) * F.lit(sign)).alias(n) for n in exprs])


def _sum_by_key(spec: IncrementalReport, parts: list[DataFrame], columns: list[str]) -> DataFrame:
    union = reduce(lambda a, b: a.unionByName(b), parts)
    return union.groupBy(spec.key).agg(*[F.sum(c).alias(c) for c in columns])


# ---------------------------------------------------------------- one micro-batch

def apply_batch(
    spark: SparkSession,
    spec: IncrementalReport,
    state_dir: str,
    static: dict[str, DataFrame],
    batch_id: int,
) -> None:
    """Fold batch ``batch_id`` (already landed) into the report state and rewrite the report."""
    landing = f"{state_dir}/landing"
    orders = _landed(spark, f"{landing}/orders", "shop_orders")
    items = _landed(spark, f"{landing}/items", "order_items")
    touched = (
        orders.filter(F.col("batch_id") == batch_id).select("order_id")
        .unionByName(items.filter(F.col("batch_id") == batch_id).select("order_id"))
        .distinct()
    )

    # Every batch leaves its partials behind, so without the previous batch's
    # partials nothing was landed before this batch: there is nothing to
    # retract and every landed row belongs to a touched order.
    previous = _read(spark, f"{state_dir}/partials/batch_id={batch_id - 1}")

    def covered_upto(last: int) -> DataFrame:
        o = orders.filter(F.col("batch_id") <= last)
        i = items.filter(F.col("batch_id") <= last)
        if previous is not None:
            o = o.join(touched, "order_id", "left_semi")
            i = i.join(touched, "order_id", "left_semi")
        fact = Fa.order_fact({**static, "shop_orders": o.select(*ORDER_COLUMNS), "order_items": i.select(*ITEM_COLUMNS)})
        return spec.narrow(fact)

    after = covered_upto(batch_id).persist()
    before = covered_upto(batch_id - 1).persist() if previous is not None else None
    try:
        _fold(spark, spec, state_dir, batch_id, before, after, previous)
    finally:
        after.unpersist()
        if before is not None:
            before.unpersist()


def _fold(
    spark: SparkSession,
    spec: IncrementalReport,
    state_dir: str,
    batch_id: int,
    before: DataFrame | None,
    after: DataFrame,
    previous: DataFrame | None,
) -> None:
    """Add the touched orders' new contributions, retract their old ones, and write state and report."""
    names = list(spec.partials())
    contributions = [_partials(spec, after, 1)]
    if before is not None:
        contributions.append(_partials(spec, before, -1))
    delta = _sum_by_key(spec, contributions, names)

    parts = [delta.withColumn("_distinct", F.lit(None).cast("bigint"))]
    if previous is not None:
        parts.append(previous.select(spec.key, *names, "_distinct"))
    merged = reduce(lambda a, b: a.unionByName(b), parts).groupBy(spec.key).agg(
        *[F.sum(c).alias(c) for c in names], F.max("_distinct").alias("_prev_distinct")
    )

    if spec.distinct:
        def per_value(fact: DataFrame, sign: int) -> DataFrame:
            rows = fact.filter(F.col(spec.distinct).isNotNull())
            return rows.groupBy(spec.key, spec.distinct).agg((F.count(F.lit(1)) * F.lit(sign)).alias("delta"))

        signed = [per_value(after, 1)] + ([per_value(before, -1)] if before is not None else [])
        counted = (
            reduce(lambda a, b: a.unionByName(b), signed)
            .groupBy(spec.key, spec.distinct)
            .agg(F.sum("delta").alias("delta"))
            .filter(F.col("delta") != 0)
        )
        log = f"{state_dir}/distinct_log"
        (
            counted.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            .repartition(spec.key)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(spec.key, "batch_id")
            .parquet(log)
        )
        changed = delta.select(spec.key)
        # The touched groups are report rows (a few dozen months), so they are
        # listed as literals: the log read then prunes to their partitions.
        keys = [r[0] for r in changed.collect()]
        wanted = F.col(spec.key).isin([k for k in keys if k is not None])
        if None in keys:
            wanted = wanted | F.col(spec.key).isNull()
        log_schema = f"{spec.distinct} string, delta bigint, {spec.key} string, batch_id bigint"
        history = spark.read.schema(log_schema).parquet(log).filter((F.col("batch_id") <= batch_id) & wanted)
        recount = (
            history.groupBy(spec.key, spec.distinct)
            .agg(F.sum("delta").alias("n"))
            .groupBy(spec.key)
            .agg(F.count_if(F.col("n") > 0).alias("_new_distinct"))
        )
        changed_counts = _null_safe_join(
            changed.withColumn("_changed", F.lit(True)), recount, spec.key, "left"
        ).withColumn("_new_distinct", F.coalesce("_new_distinct", F.lit(0)))
        merged = _null_safe_join(merged, changed_counts, spec.key, "left").withColumn(
            "_distinct",
            F.when(F.col("_changed"), F.col("_new_distinct")).otherwise(F.col("_prev_distinct")),
        )
    else:
        merged = merged.withColumn("_distinct", F.col("_prev_distinct"))

    state = merged.select(spec.key, *names, F.col("_distinct").cast("bigint").alias("_distinct"))
    state.write.mode("overwrite").parquet(f"{state_dir}/partials/batch_id={batch_id}")
    current = spark.read.parquet(f"{state_dir}/partials/batch_id={batch_id}")
    spec.finish(current).write.mode("overwrite").parquet(f"{state_dir}/report")


def empty_report(spark: SparkSession, spec: IncrementalReport, static: dict[str, DataFrame]) -> DataFrame:
    """The report's rows before any input: none, with the report's columns."""
    empty = {
        **static,
        "shop_orders": spark.createDataFrame([], RAW_SCHEMAS["shop_orders"]),
        "order_items": spark.createDataFrame([], RAW_SCHEMAS["order_items"]),
    }
    partials = _partials(spec, spec.narrow(Fa.order_fact(empty)), 1)
    partials = partials.withColumn("_distinct", F.lit(None).cast("bigint"))
    return spec.finish(partials)
