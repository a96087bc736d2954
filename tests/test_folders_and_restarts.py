"""Tables stored as folders, tables that change, restarts, hot keys and very small catalogues."""

import os
import shutil
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from marketlens.functions.timestamps import parse_timestamp_text
from marketlens.plans import jobs as J
from marketlens.schemas import RAW_SCHEMAS
from marketlens.sources.tables import MissingTablesError, SchemaMismatchError, load_tables


@pytest.fixture(scope="module")
def folders(spark, data_dir, tmp_path_factory):
    """The smallest sample with every table as a folder of several files."""
    root = str(tmp_path_factory.mktemp("folders"))
    for name in RAW_SCHEMAS:
        table = spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet")
        table.repartition(3).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.mark.parametrize(
    "stream, batch",
    [
        (J.streaming_clean_orders, None),
        (J.streaming_monthly_revenue, J.monthly_revenue),
        (J.streaming_delivery_performance, J.delivery_performance),
    ],
)
def test_streams_read_tables_stored_as_folders(spark, folders, stream, batch):
    got = stream(spark, folders)
    if batch is None:
        assert got.count() == J.dedup_orders(spark, folders).count() > 0
    else:
        assert sorted(map(str, got.collect())) == sorted(map(str, batch(spark, folders).collect()))


def test_tables_are_checked_on_every_load(spark, folders, tmp_path):
    root = str(tmp_path / "changing")
    shutil.copytree(folders, root)
    load_tables(spark, root)
    spark.range(3).write.mode("overwrite").parquet(f"{root}/sellers.parquet")
    with pytest.raises(SchemaMismatchError, match="sellers"):
        load_tables(spark, root)
    shutil.rmtree(f"{root}/shop_orders.parquet")
    shutil.rmtree(f"{root}/products.parquet")
    with pytest.raises(MissingTablesError, match="(?s)shop_orders.*products|products.*shop_orders"):
        load_tables(spark, root)


def test_job_folders_are_the_same_in_every_application(tmp_path):
    code = (
        "from pyspark.sql import SparkSession; from marketlens.plans.workspace import job_dir;"
        "s = SparkSession.builder.master('local[1]').config('spark.ui.enabled', 'false')"
        f".config('spark.checkpoint.dir', {str(tmp_path)!r}).getOrCreate();"
        "print('FOLDER', job_dir(s, '/exports', 'report'))"
    )
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    runs = [
        subprocess.run([sys.executable, "-c", code], cwd=root, capture_output=True, text=True, check=True).stdout
        for _ in range(2)
    ]
    assert runs[0] == runs[1] and str(tmp_path) in runs[0]


def test_a_trailing_line_break_is_no_timestamp(spark):
    rows = spark.createDataFrame([("2017-01-01 10:00:00\n",), ("2017-01-01 10:00:00",)], "t string")
    parsed = [row[0] for row in rows.select(parse_timestamp_text("t").cast("string")).collect()]
    assert parsed == [None, "2017-01-01 10:00:00"]


@pytest.mark.parametrize("n_products", [1, 3])
def test_segmentation_of_very_few_products(spark, folders, tmp_path, n_products):
    root = str(tmp_path / "few")
    shutil.copytree(folders, root)
    items = spark.read.parquet(f"{folders}/order_items.parquet").where("price > 0")
    few = [row[0] for row in items.groupBy("product_id").count().orderBy(F.desc("count"), "product_id").take(n_products)]
    items.where(F.col("product_id").isin(few)).write.mode("overwrite").parquet(f"{root}/order_items.parquet")
    segments = J.segment_products(spark, root)
    assert segments.count() == (0 if n_products == 1 else n_products)


def test_the_hot_product_is_split(spark, folders):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1b",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.01",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1kb",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        joined = J.join_item_products(spark, folders)
        joined.collect()
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
