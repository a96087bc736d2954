"""Physical plan shape: pushed-down filters, pruned scans, no Python in the hot path."""

import contextlib
import io
import os

from marketlens.plans import jobs as J


def _formatted(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def _plan(df) -> str:
    return _formatted(df)


def test_item_filter_reaches_the_scan(spark, data_dir):
    text = _formatted(J.valid_items(spark, os.path.join(data_dir, "sf0.001")))
    assert "PushedFilters: [IsNotNull(price), GreaterThan(price,0.0)]" in text


def test_reports_read_only_needed_columns(spark, data_dir):
    text = _formatted(J.monthly_revenue(spark, os.path.join(data_dir, "sf0.001")))
    scans = [line for line in text.splitlines() if line.strip().startswith("ReadSchema:")]
    products_scan = [s for s in scans if "product_category_name" in s and "product_photos_qty" in s]
    assert not products_scan, "unused product columns are read"


def test_no_python_evaluation_in_jobs(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    for job in (J.order_fact, J.abc_classification, J.cluster_box_stats, J.silhouette, J.missing_values):
        plan = _plan(job(spark, root))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_ranking_moves_only_bucket_totals_to_one_partition(spark, data_dir):
    plan = _formatted(J.abc_classification(spark, os.path.join(data_dir, "sf0.001")))
    blocks = plan.split("\n\n")
    single = [b for b in blocks if "Arguments: SinglePartition" in b]
    assert single, "expected the per-bucket running sum"
    # Only the per-bucket totals (one row per non-empty value bucket) are gathered.
    assert all("_bd" in b and "_bn" in b and "product_id" not in b for b in single)
