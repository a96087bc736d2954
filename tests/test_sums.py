"""Items added up early give the same reports as the single items, and intermediates don't stay behind."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from marketlens.operators import cleaning as C
from marketlens.operators import fact as Fa
from marketlens.operators import sums as S
from marketlens.plans import jobs as J
from marketlens.plans import pipeline as PL
from marketlens.plans.workspace import job_dir, materialize, temporary_tables
from marketlens.schemas import RAW_TABLES
from marketlens.sources.tables import load_tables


@pytest.fixture(scope="module")
def raw(spark, data_dir):
    return load_tables(spark, os.path.join(data_dir, "odd"))


def rows(df):
    return sorted(map(str, df.collect()))


def test_all_reports_from_one_pass_equal_single_reports(spark, data_dir, raw):
    root = os.path.join(data_dir, "odd")
    fact = materialize(Fa.order_fact(raw), spark, root, "fact")
    products = C.clean_products(raw["products"], raw["category_translation"])
    with temporary_tables(spark):
        of_fact = materialize(S.report_sums(fact), spark, root, "sums", partition_by=("grain",))
        of_sales = materialize(S.report_sums(Fa.sales(raw)), spark, root, "sums", partition_by=("grain",))
        for name, report in PL.all_reports(fact).items():
            expected = rows(report)
            assert rows(PL.all_reports(of_fact)[name]) == expected, name
            assert rows(PL.all_reports(of_sales, products)[name]) == expected, name


def test_items_of_hot_products_are_found_and_keep_their_attributes(spark):
    items = spark.range(5000).select(
        F.when(F.col("id") % 3 == 0, "hot").when(F.col("id") % 50 == 1, None).otherwise(F.concat(F.lit("p"), F.col("id"))).alias("product_id"),
        F.col("id").alias("order_id"),
    )
    products = items.select("product_id").distinct().where("product_id <> 'p2'").withColumn("size", F.length("product_id"))
    assert [r.product_id for r in Fa.hot_products(items).collect()] == ["hot"]
    joined = Fa.join_products(items, products)
    assert rows(joined) == rows(items.join(products, "product_id", "left").select("product_id", "order_id", "size"))


def test_products_join_sums_of_their_items(spark, data_dir):
    """The products side meets an aggregate per product, not the items."""
    plan = J.product_revenue(spark, os.path.join(data_dir, "odd"))._jdf.queryExecution().optimizedPlan().toString()
    join = next(i for i, line in enumerate(plan.splitlines()) if "Join LeftOuter, (product_id" in line)
    assert "Aggregate [product_id" in plan.splitlines()[join + 1]


def test_temporary_tables_are_removed(spark, tmp_path):
    def folders():
        return set(glob.glob(job_dir(spark, str(tmp_path), "tables") + "/*"))

    stays = materialize(spark.range(3), spark, str(tmp_path), "stays")
    before = folders()
    with pytest.raises(RuntimeError), temporary_tables(spark):
        assert materialize(spark.range(5), spark, str(tmp_path), "goes").count() == 5
        assert len(folders()) == len(before) + 1
        raise RuntimeError("a job that fails")
    assert folders() == before and stays.count() == 3


def test_one_product_has_no_segments(spark, raw, tmp_path):
    product = raw["order_items"].where("price > 0").join(raw["shop_orders"], "order_id", "left_semi").first().product_id
    for name in RAW_TABLES:
        table = raw[name].where(F.col("product_id") == product) if name == "order_items" else raw[name]
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    assert J.export_product_clusters(spark, str(tmp_path)).collect() == []
    written = {r.output: r.row_count for r in J.full_report_run(spark, str(tmp_path)).collect()}
    assert len(written) == 10 and written["product_clusters"] == 1
