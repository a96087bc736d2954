"""Loading checks, CSV round trips, and stream restarts without loss or double counting."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from marketlens.operators import fact as Fa
from marketlens.operators import reports as R
from marketlens.plans import pipeline as PL
from marketlens.sources.sinks import read_csv, write_csv
from marketlens.sources.tables import MissingTablesError, SchemaMismatchError, load_tables
from marketlens.streaming import incremental as INC
from marketlens.streaming import orders_stream as OS
from oracle import compare
from marketlens.operators import cleaning as C


def test_missing_tables_are_all_named(spark, data_dir):
    root = tempfile.mkdtemp(prefix="partial-")
    src = load_tables(spark, os.path.join(data_dir, "sf0.001"), names=["sellers"])["sellers"]
    src.write.mode("overwrite").parquet(f"{root}/sellers.parquet")
    with pytest.raises(MissingTablesError) as err:
        load_tables(spark, root)
    assert set(err.value.missing) == {"shop_orders", "order_items", "order_payments", "order_reviews", "customers",
                                      "products", "category_translation", "geolocation"}


def test_header_mismatch_is_reported(spark):
    root = tempfile.mkdtemp(prefix="badheader-")
    spark.createDataFrame([("s1", "x")], "seller_id string, city string").write.parquet(f"{root}/sellers.parquet")
    with pytest.raises(SchemaMismatchError, match="sellers"):
        load_tables(spark, root, names=["sellers"])


def test_csv_round_trip_keeps_nulls_quotes_breaks_and_zeros(spark):
    # Made-up review texts with quotes, a line break, accents and an emoji.
    rows = [("01037", 'she said "fine"\nthen left', "", None, 1.25, "2018-01-01 10:00:00"),
            ("00001", None, "olá 🙂", "x,y", None, None)]
    df = spark.createDataFrame(rows, "zip string, message string, empty string, other string, v double, t string")
    df = df.withColumn("t", F.col("t").cast("timestamp_ntz"))
    path = tempfile.mkdtemp(prefix="csv-") + "/out"
    assert write_csv(df, path) == 2
    assert write_csv(df, path) == 2  # a rerun replaces, never appends
    back = read_csv(spark, path, df.schema)
    assert sorted(back.collect()) == sorted(df.collect())


def test_report_exports_read_back_equal(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    fact = Fa.order_fact(load_tables(spark, root))
    out = tempfile.mkdtemp(prefix="exports-")
    reports = {name: build(fact) for name, build in PL.REPORTS.items()}
    reports["product_analysis"] = None  # absent reports are skipped
    summary = {r.report: r.row_count for r in PL.export_reports(spark, reports, out).collect()}
    assert "product_analysis" not in summary
    for name, df in reports.items():
        if df is None:
            continue
        back = read_csv(spark, f"{out}/{name}", df.schema)
        assert summary[name] == df.count()
        assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def _split_sources(spark, data_dir, target):
    """Copy orders and items into two files each, to arrive one after the other."""
    src = load_tables(spark, os.path.join(data_dir, "odd"), names=["shop_orders", "order_items"])
    parts = {}
    for name, df in src.items():
        a, b = df.randomSplit([0.6, 0.4], seed=3)
        parts[name] = (a, b)
    for name, (a, _) in parts.items():
        a.coalesce(1).write.parquet(f"{target}/stage/{name}-1")
    for name, (_, b) in parts.items():
        b.coalesce(1).write.parquet(f"{target}/stage/{name}-2")
    return parts


def _move_in(target, name, part):
    folder = f"{target}/stage/{name}-{part}"
    (f,) = [x for x in os.listdir(folder) if x.endswith(".parquet")]
    os.link(f"{folder}/{f}", f"{target}/in/{name}-{part}.parquet")


def test_streaming_report_survives_restart(spark, data_dir):
    target = tempfile.mkdtemp(prefix="stream-")
    os.makedirs(f"{target}/in")
    _split_sources(spark, data_dir, target)
    root = os.path.join(data_dir, "odd")
    static = load_tables(spark, root, names=["order_payments", "customers", "products", "category_translation",
                                             "sellers"])
    state = f"{target}/state"
    _move_in(target, "shop_orders", 1)
    _move_in(target, "order_items", 2)
    first = OS.run_report_stream(spark, f"{target}/in", static, INC.MONTHLY_REVENUE, state).count()
    assert first > 0
    _move_in(target, "shop_orders", 2)
    _move_in(target, "order_items", 1)
    result = OS.run_report_stream(spark, f"{target}/in", static, INC.MONTHLY_REVENUE, state)
    compare(result, R.MONTHLY_REVENUE_SQL, root)
    again = OS.run_report_stream(spark, f"{target}/in", static, INC.MONTHLY_REVENUE, state)
    compare(again, R.MONTHLY_REVENUE_SQL, root)


def test_streaming_orders_upsert_is_order_independent(spark, data_dir):
    target = tempfile.mkdtemp(prefix="stream-orders-")
    os.makedirs(f"{target}/in")
    _split_sources(spark, data_dir, target)
    root = os.path.join(data_dir, "odd")
    state = f"{target}/state"
    _move_in(target, "shop_orders", 2)
    OS.run_clean_orders(spark, f"{target}/in", state)
    _move_in(target, "shop_orders", 1)
    compare(OS.run_clean_orders(spark, f"{target}/in", state), C.CLEAN_ORDERS_SQL, root)


def test_csv_inputs_give_the_same_fact(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    csv_root = tempfile.mkdtemp(prefix="csv-input-")
    raw = load_tables(spark, root)
    for name, df in raw.items():
        write_csv(df, f"{csv_root}/{name}.csv")
    from_csv = load_tables(spark, csv_root, fmt="csv")
    assert sorted(Fa.order_fact(from_csv).collect(), key=str) == sorted(Fa.order_fact(raw).collect(), key=str)
    assert from_csv["customers"].filter(F.col("customer_zip_code_prefix").startswith("0")).count() > 0
    for name in ("shop_orders", "order_reviews"):
        assert sorted(from_csv[name].collect(), key=str) == sorted(raw[name].collect(), key=str)


def test_full_run_writes_ten_outputs_and_reruns_cleanly(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    out = tempfile.mkdtemp(prefix="full-run-")
    first = {r.output: r.row_count for r in PL.full_report_run(spark, root, out).collect()}
    assert set(first) == {"monthly_revenue", "category_revenue", "seller_state_revenue", "customer_state_revenue",
                          "delivery_performance", "seller_performance", "product_analysis", "abc_classification",
                          "product_clusters", "fact_orders"}
    fact = Fa.order_fact(load_tables(spark, root))
    assert first["fact_orders"] == fact.count()
    second = {r.output: r.row_count for r in PL.full_report_run(spark, root, out).collect()}
    assert second == first
    back = spark.read.option("header", True).csv(f"{out}/bi/monthly_revenue").count()
    assert back == first["monthly_revenue"]


@pytest.mark.parametrize(
    "spec,sql", [(INC.MONTHLY_REVENUE, R.MONTHLY_REVENUE_SQL), (INC.DELIVERY_PERFORMANCE, R.DELIVERY_PERFORMANCE_SQL)],
    ids=["monthly_revenue", "delivery_performance"],
)
def test_incremental_report_over_many_batches(spark, data_dir, spec, sql):
    root = os.path.join(data_dir, "odd")
    target = tempfile.mkdtemp(prefix="stream-many-")
    src = load_tables(spark, root, names=["shop_orders", "order_items"])
    # Items are split with a different seed than orders, so many items land before their order.
    for name, seed in (("shop_orders", 5), ("order_items", 9)):
        for i, part in enumerate(src[name].randomSplit([1.0] * 4, seed=seed)):
            part.coalesce(1).write.parquet(f"{target}/stage/{name}-{i}")
    os.makedirs(f"{target}/in")
    for i in range(4):
        for name in ("shop_orders", "order_items"):
            folder = f"{target}/stage/{name}-{i}"
            (f,) = [x for x in os.listdir(folder) if x.endswith(".parquet")]
            os.link(f"{folder}/{f}", f"{target}/in/{name}-{i}.parquet")
    static = load_tables(spark, root, names=["order_payments", "customers", "products", "category_translation",
                                             "sellers"])
    result = OS.run_report_stream(spark, f"{target}/in", static, spec, f"{target}/state", files_per_batch=1)
    assert len(os.listdir(f"{target}/state/partials")) >= 4
    compare(result, sql, root)
