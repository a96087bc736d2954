"""A hand-checked marketplace: duplicates, orphans, ties, boundaries and missing values."""

import math

import pytest

from marketlens.operators import cleaning as C
from marketlens.operators import fact as Fa
from marketlens.operators import features as FE
from marketlens.operators import profiling as P
from marketlens.operators import reports as R
from marketlens.schemas import RAW_SCHEMAS


def _df(spark, name, rows):
    return spark.createDataFrame(rows, RAW_SCHEMAS[name])


@pytest.fixture(scope="module")
def tables(spark):
    orders = [
        # A Sunday; 3 calendar days; one minute over the estimate is not late.
        ("o1", "c1", "delivered", "2018-01-07 23:59:00", None, None, "2018-01-10 00:01:00", "2018-01-10 00:00:00"),
        ("o1", "c1", "delivered", "2018-01-07 23:59:00", None, None, "2018-01-10 00:01:00", "2018-01-10 00:00:00"),
        ("o2", "c2", "delivered", "2018-01-20 10:00:00", None, None, "2018-02-01 10:00:00", "2018-01-30 00:00:00"),
        ("o3", "c9", "canceled", "2018-02-05 08:00:00", None, None, None, "2018-02-20 00:00:00"),
        ("o4", "c1", "processing", "2018-02-06 08:00:00", None, None, None, "2018-02-21 00:00:00"),
    ]
    items = [
        ("o1", 1, "p1", "s1", "2018-01-08 00:00:00", 100.00, 10.00),
        ("o1", 2, "p2", "s1", "2018-01-08 00:00:00", 50.00, 5.00),
        ("o2", 1, "p1", "s2", "2018-01-21 00:00:00", 100.00, 20.00),
        ("o2", 2, "p2", "s2", "2018-01-21 00:00:00", 0.00, 5.00),
        ("o3", 1, "p9", "s9", "2018-02-06 00:00:00", 30.00, 3.00),
        ("o8", 1, "p1", "s1", "2018-02-06 00:00:00", 10.00, 1.00),
    ]
    products = [
        ("p1", "a", 10, 100, 1, 500, 10, 10, 10),
        ("p2", "b", 10, 100, 1, None, 10, None, 10),
    ]
    payments = [
        ("o1", 2, "voucher", 1, 65.00),
        ("o1", 1, "credit_card", 3, 100.00),
        ("o2", 1, "boleto", 1, 120.00),
        ("o3", 1, "voucher", 1, 0.00),
    ]
    return {
        "shop_orders": _df(spark, "shop_orders", orders),
        "order_items": _df(spark, "order_items", items),
        "products": _df(spark, "products", products),
        "category_translation": _df(spark, "category_translation", [("a", "toys")]),
        "sellers": _df(spark, "sellers", [("s1", "01037", "sao paulo", "SP"), ("s2", "20000", "rio", "RJ")]),
        "customers": _df(
            spark, "customers", [("c1", "u1", "01037", "sao paulo", "SP"), ("c2", "u1", "20000", "rio", "RJ")]
        ),
        "order_payments": _df(spark, "order_payments", payments),
    }


def test_product_volume_counts_missing_side_as_zero(spark, tables):
    got = {r.product_id: r.product_volume_cm3 for r in C.product_volume(tables["products"]).collect()}
    assert got == {"p1": 1000, "p2": 0}


def test_payment_rollup(spark, tables):
    got = {r.order_id: tuple(r)[1:] for r in Fa.payment_rollup(tables["order_payments"]).collect()}
    assert got == {"o1": (165.0, 2, "credit_card", 4), "o2": (120.0, 1, "boleto", 1)}


def test_fact_rows_and_revenue(spark, tables):
    fact = Fa.order_fact(tables)
    rows = fact.collect()
    assert len(rows) == 4
    assert {r.order_id for r in rows} == {"o1", "o2", "o3"}
    assert math.isclose(sum(r.total_item_value for r in rows), 318.0)
    o3 = [r for r in rows if r.order_id == "o3"][0]
    assert o3.product_category_name_english is None and o3.customer_unique_id is None
    o1 = [r for r in rows if r.order_id == "o1" and r.order_item_id == 1][0]
    assert o1.order_dayofweek == 1 and o1.delivery_days == 3 and o1.delivery_delay_days == 0


def test_monthly_revenue(spark, tables):
    got = {r.order_yearmonth: tuple(r)[1:] for r in R.monthly_revenue(Fa.order_fact(tables)).collect()}
    assert got == {"2018-01": (285.0, 3, 1, 95.0, 35.0), "2018-02": (33.0, 1, 0, 33.0, 3.0)}


def test_category_revenue(spark, tables):
    got = {r.product_category_name_english: (r.revenue, r.num_items_sold)
           for r in R.category_revenue(Fa.order_fact(tables)).collect()}
    assert got == {"toys": (230.0, 2), "unknown": (55.0, 1), None: (33.0, 1)}


def test_delivery_performance(spark, tables):
    got = {r.seller_state: tuple(r)[1:] for r in R.delivery_performance(Fa.order_fact(tables)).collect()}
    assert got == {"SP": (3.0, 0.0, 0, 2, 0.0), "RJ": (12.0, 2.0, 1, 1, 100.0)}


def test_seller_performance(spark, tables):
    got = {r.seller_id: tuple(r)[1:] for r in R.seller_performance(Fa.order_fact(tables)).collect()}
    assert got == {
        "s1": ("sao paulo", "SP", 165.0, 2, 2, 1, 3.0, 75.0),
        "s2": ("rio", "RJ", 120.0, 1, 1, 1, 12.0, 100.0),
        "s9": (None, None, 33.0, 1, 1, 1, None, 30.0),
    }


def test_product_analysis(spark, tables):
    got = {r.product_id: tuple(r)[1:] for r in R.product_analysis(Fa.order_fact(tables)).collect()}
    assert got == {
        "p1": ("toys", 230.0, 2, 100.0, 15.0, 500, 1000),
        "p2": ("unknown", 55.0, 1, 50.0, 5.0, 0, 0),
        "p9": (None, 33.0, 1, 30.0, 3.0, None, None),
    }


def test_customer_state_revenue(spark, tables):
    got = {r.customer_state: tuple(r)[1:] for r in R.customer_state_revenue(Fa.order_fact(tables)).collect()}
    assert got == {"SP": (165.0, 1, 82.5), "RJ": (120.0, 1, 120.0), None: (33.0, 0, 33.0)}


def test_row_audit_counts_repeated_sellers_and_customers(spark, tables):
    repeated = {
        "sellers": tables["sellers"].unionAll(tables["sellers"].where("seller_id = 's1'")),
        "customers": tables["customers"].unionAll(tables["customers"].where("customer_id = 'c2'")),
    }
    got = {r.metric: r.value for r in P.row_audit({**tables, **repeated}).collect()}
    assert got == {
        "orders_raw": 5,
        "orders_duplicates_removed": 1,
        "orders_delivered": 2,
        "products_joined": 2,
        "products_duplicates_removed": 0,
        "items_raw": 6,
        "items_invalid_removed": 1,
        "items_with_products": 5,
        "items_with_sellers": 8,  # three valid items of s1 twice, two others
        "fact_after_orders": 6,  # without the item of an unknown order
        "fact_after_customers": 7,  # the item of c2 twice
        "fact_after_payments": 7,
    }


def test_row_audit_of_empty_tables(spark, tables):
    empty = {name: df.limit(0) for name, df in tables.items()}
    assert {r.value for r in P.row_audit(empty).collect()} == {0}


def test_missing_values(spark):
    items = [("o1", 1, "p1", "s1", None, float("nan"), 1.0), ("o1", 2, "p1", "s1", "", 5.0, 1.0),
             ("o2", 1, "p1", None, " ", 5.0, 1.0)]
    got = {tuple(r) for r in P.missing_values({"order_items": _df(spark, "order_items", items)}).collect()}
    assert got == {
        ("order_items", "seller_id", 1, 33.3),
        ("order_items", "shipping_limit_date", 1, 33.3),
        ("order_items", "price", 1, 33.3),
    }


def test_product_features(spark, tables):
    got = {r.product_id: tuple(r)[1:] for r in FE.product_features(Fa.order_fact(tables)).collect()}
    assert got == {
        "p1": (230.0, 2, 100.0, 15.0, 500, 1000, "toys", 7.5),
        "p2": (55.0, 1, 50.0, 5.0, 0, 0, "unknown", 3.0),
        "p9": (33.0, 1, 30.0, 3.0, 0, 0, None, 0.0),
    }


def test_standardized_elements(spark):
    # Means 2 and 5, sample standard deviations 1 and 0; the other elements are constant too.
    rows = [(f"p{x:.0f}", [x, 5.0, 0.0, 0.0, 0.0, 0.0]) for x in (1.0, 2.0, 3.0)]
    raw = spark.createDataFrame(rows, "product_id string, features_raw array<double>")
    got = {r.product_id: r.features for r in FE.standardize(raw).collect()}
    assert got == {"p1": [-1.0] + [0.0] * 5, "p2": [0.0] * 6, "p3": [1.0] + [0.0] * 5}


def test_timestamp_text_rules(spark):
    # Made-up texts covering valid, other layouts and impossible dates.
    texts = ["2017-07-13 10:22:00", "13/07/2017 10:22", "", "0000-00-00 00:00:00", "2017-02-30 10:00:00",
             "2017-13-01 00:00:00", "2017-07-13", "2017-07-13T10:22:00", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    from marketlens.functions import parse_timestamp_text

    got = [r[0] for r in df.select(parse_timestamp_text("t")).collect()]
    assert got[0] is not None and str(got[0]) == "2017-07-13 10:22:00"
    assert all(v is None for v in got[1:])


def test_item_value_rounds_half_up_and_nan_is_null(spark):
    df = spark.createDataFrame(
        [(1.005, 0.0), (0.1, 0.2), (float("nan"), 1.0), (10.0, None), (-3.0, 1.0)], "price double, freight_value double"
    )
    got = [r.total_item_value for r in C.with_item_value(df).collect()]
    assert got == [1.01, 0.3, None, None, -2.0]


def test_valid_items_drops_nan_zero_negative_null(spark):
    rows = [("o", i, "p", "s", "2018-01-01 00:00:00", v, 1.0) for i, v in
            enumerate([1.0, 0.0, -1.0, float("nan"), None])]
    df = spark.createDataFrame(rows, RAW_SCHEMAS["order_items"])
    assert [r.order_item_id for r in C.valid_items(df).collect()] == [0]


def test_dedup_orders_prefers_smallest_and_nulls_last(spark):
    rows = [
        ("o", "c", "shipped", "2018-01-01 00:00:00", None, None, None, "2018-01-05 00:00:00"),
        ("o", "c", "delivered", "2018-01-01 00:00:00", None, None, "2018-01-04 00:00:00", "2018-01-05 00:00:00"),
        ("q", None, "delivered", "2018-01-01 00:00:00", None, None, None, "2018-01-05 00:00:00"),
        ("q", "z", "delivered", "2018-01-01 00:00:00", None, None, None, "2018-01-05 00:00:00"),
    ]
    got = {r.order_id: r for r in C.dedup_orders(_df(spark, "shop_orders", rows)).collect()}
    assert got["o"].order_status == "delivered"
    assert got["q"].customer_id == "z"


def test_status_filter_is_optional(spark, tables):
    assert Fa.order_fact(tables).count() == 4
    delivered = Fa.order_fact(tables, statuses=["delivered"])
    assert {r.order_id for r in delivered.collect()} == {"o1", "o2"}


def test_top_states_with_fewer_than_five_states(spark, tables):
    rows = [tuple(r) for r in R.top_states_with_others(Fa.order_fact(tables)).collect()]
    assert rows == [(1, "SP", 165.0, 51.9), (2, "RJ", 120.0, 37.7), (3, None, 33.0, 10.4), (6, "Others", 0.0, 0.0)]


def test_results_do_not_depend_on_the_session_time_zone(spark, tables):
    before = sorted(R.delivery_performance(Fa.order_fact(tables)).collect())
    months = sorted(R.monthly_revenue(Fa.order_fact(tables)).collect(), key=str)
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
        assert sorted(R.delivery_performance(Fa.order_fact(tables)).collect()) == before
        assert sorted(R.monthly_revenue(Fa.order_fact(tables)).collect(), key=str) == months
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
