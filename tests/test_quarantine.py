"""The quarantine of the raw data check: whole rows, all reasons, replaced by the next run."""

from collections import Counter

from marketlens.operators import raw_checks
from marketlens.plans import pipeline

# Made-up tables: item "b" names no product and has a price of 0, and its row is repeated.
TABLES = {
    "shop_orders": ("order_id string, customer_id string, order_purchase_timestamp string",
                    [("o1", "c1", "2018-01-01 10:00:00"), ("o2", "gone", "0000-00-00 00:00:00")]),
    "order_items": ("order_id string, product_id string, seller_id string, price double",
                    [("o1", "a", "s", 1.0), ("o1", "b", "s", 0.0), ("o1", "b", "s", 0.0), ("o1", "a", "s", float("nan"))]),
    "order_payments": ("order_id string, payment_value double", [("o1", None), ("o2", 5.0)]),
    "order_reviews": ("order_id string", []),
    "products": ("product_id string, product_category_name string", [("a", None), ("c", "unheard of")]),
    "customers": ("customer_id string", [("c1",), ("c1",)]),
    "sellers": ("seller_id string", [("s",)]),
    "category_translation": ("product_category_name string", [("toys",)]),
}


def test_quarantine_holds_every_failing_row_once_per_occurrence(spark, tmp_path):
    raw = {name: spark.createDataFrame(rows, schema) for name, (schema, rows) in TABLES.items()}
    unknown = raw_checks.unknown_ids(raw)
    for _ in range(2):  # the second run replaces what the first has written
        summary = pipeline.check_raw_data(spark, raw, unknown, str(tmp_path))
        got = {(row.table_name, row.column_name): (row.failed_rows, row.total_rows) for row in summary.collect()}
        assert len(got) == 10
        assert got["order_items", "price"] == (3, 4) and got["order_items", "product_id"] == (2, 4)
        assert got["shop_orders", "customer_id"] == got["shop_orders", "order_purchase_timestamp"] == (1, 2)
        assert got["order_payments", "payment_value"] == got["products", "product_category_name"] == (1, 2)
        assert got["order_reviews", "order_id"] == (0, 0)
        items = spark.read.parquet(f"{tmp_path}/order_items").collect()
        assert Counter(str((*row[:4], *sorted(row.failed_columns))) for row in items) == {
            str(("o1", "b", "s", 0.0, "price", "product_id")): 2,
            str(("o1", "a", "s", float("nan"), "price")): 1,
        }
