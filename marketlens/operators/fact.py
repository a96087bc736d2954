"""The item-grain order fact and the joins that build it.

One row per valid item whose order exists, enriched with the order (parsed,
with delivery durations and calendar columns), the customer, the product
(translated, zero-filled, with volume), the seller and the order's payment
rollup. Only the order join is inner; the others are left joins, so a
missing dimension gives NULLs and a repeated seller or customer row repeats
the item, as in the source exports.

Join order is chosen so the order-level side (orders, customers, payments) is
assembled before it meets the larger item side: customers join the narrower
order rows rather than the fact, and the order rows and payment rollups are
both grouped by ``order_id``, so that join needs no extra shuffle. The item
side meets products and sellers on their own keys (Spark broadcasts either
when its measured size is small, else shuffles both sides) and then the
order side on ``order_id``. Adaptive execution splits the partition of a hot
seller at run time. It can't split that of a hot product, as cleaned products
come from an aggregate that isn't shuffled again: :func:`join_products` finds the
few hot ones with a frequency sketch and broadcasts their attributes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions import money_sum
from marketlens.operators import cleaning as C

# The 42 fact columns, in order: order, item, product, seller, customer, payment, calendar.
FACT_COLUMNS: tuple[str, ...] = (
    "order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at",
    "order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date",
    "delivery_days", "delivery_delay_days",
    "order_item_id", "product_id", "seller_id", "shipping_limit_date", "price", "freight_value",
    "total_item_value",
    "product_category_name", "product_name_lenght", "product_description_lenght", "product_photos_qty",
    "product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm",
    "product_category_name_english", "product_volume_cm3",
    "seller_zip_code_prefix", "seller_city", "seller_state",
    "customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state",
    "total_payment", "payment_methods_count", "primary_payment_type", "total_installments",
    "order_year", "order_month", "order_dayofweek", "order_yearmonth",
)

# A product with more than one in so many items is hot; there are fewer than this number of them.
HOT_PRODUCTS = 1000

# Ids that the frequency sketch tracks per task; its error is a small fraction of a hot product's items.
SKETCHED_IDS = 20_000


def payment_rollup(payments: DataFrame) -> DataFrame:
    """Per order with at least one valid payment: total paid, methods, primary type, installments.

    ``primary_payment_type`` is the type of the row with the smallest
    ``payment_sequential`` (ties: smallest type). Repeated rows count each time.
    """
    first = F.min(
        F.struct(
            F.col("payment_sequential").isNull(), F.col("payment_sequential"),
            F.col("payment_type").isNull(), F.col("payment_type").alias("t"),
        )
    )
    return (
        C.valid_payments(payments)
        .groupBy("order_id")
        .agg(
            money_sum("payment_value").alias("total_payment"),
            F.countDistinct("payment_type").alias("payment_methods_count"),
            first["t"].alias("primary_payment_type"),
            F.sum("payment_installments").cast("bigint").alias("total_installments"),
        )
    )


def order_level(orders_clean: DataFrame, customers: DataFrame, rollup: DataFrame | None) -> DataFrame:
    """Cleaned orders with customer identity, payment rollup and calendar columns."""
    with_customers = orders_clean.join(
        customers.select("customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city",
                         "customer_state"),
        "customer_id",
        "left",
    )
    return C.with_calendar_columns(
        with_customers if rollup is None else with_customers.join(rollup, "order_id", "left")
    )


def hot_products(items: DataFrame) -> DataFrame:
    """Ids of the products with more than one in ``HOT_PRODUCTS`` items each; at most that many rows."""
    sketch = items.agg(
        F.expr(f"approx_top_k(product_id, {HOT_PRODUCTS}, {SKETCHED_IDS})").alias("top"), F.count("product_id").alias("n")
    )
    top = sketch.select(F.inline("top"), "n")
    hot = F.col("item").isNotNull() & (F.col("count") * HOT_PRODUCTS > F.col("n"))
    return top.where(hot).select(F.col("item").alias("product_id"))


def join_products(items: DataFrame, products_clean: DataFrame) -> DataFrame:
    """Items with the attributes of cleaned products (left join), however many items one product has.

    Hot products' attributes are broadcast. Their items, and those without a product
    id, pass the shuffle join of the others on keys of their own, which spread them
    over all tasks and match nothing.
    """
    names = [c for c in products_clean.columns if c != "product_id"]
    attributes = F.struct(*names)
    hot = products_clean.join(F.broadcast(hot_products(items)), "product_id", "left_semi")
    spread = F.concat(F.lit("hot "), F.xxhash64(*items.columns).cast("string"))
    keyed = items.join(F.broadcast(hot.select("product_id", attributes.alias("_hot"))), "product_id", "left").withColumn(
        "_key", F.coalesce(F.when(F.col("_hot").isNull(), F.col("product_id")), spread)
    )
    others = products_clean.select(F.col("product_id").alias("_key"), attributes.alias("_other"))
    found = F.coalesce("_hot", "_other")
    return keyed.join(others, "_key", "left").select(*items.columns, *[found[c].alias(c) for c in names])


def item_level(items_valid: DataFrame, products_clean: DataFrame | None, sellers: DataFrame) -> DataFrame:
    """Valid items with product attributes and seller location (left joins)."""
    items = items_valid if products_clean is None else join_products(items_valid, products_clean)
    return items.join(sellers, "seller_id", "left")


def build_fact(
    orders_clean: DataFrame,
    items_valid: DataFrame,
    products_clean: DataFrame | None,
    sellers: DataFrame,
    customers: DataFrame,
    rollup: DataFrame | None,
    statuses: Sequence[str] | None = None,
) -> DataFrame:
    """Assemble the 42-column fact from already-cleaned parts.

    Without ``products_clean`` or ``rollup`` their columns are left out, for
    reports that don't need them.

    Every order status counts by default (cancelled and undelivered orders
    are revenue too); ``statuses`` keeps only orders whose status is one of
    the given texts exactly. The filter sits on the order side and reaches
    the order scan.
    """
    if statuses is not None:
        orders_clean = orders_clean.filter(F.col("order_status").isin(list(statuses)))
    orders_side = order_level(orders_clean, customers, rollup)
    items_side = item_level(items_valid, products_clean, sellers)
    joined = items_side.join(orders_side, "order_id", "inner")
    return joined.select(*[c for c in FACT_COLUMNS if c in joined.columns])


def order_fact(tables: dict[str, DataFrame], statuses: Sequence[str] | None = None) -> DataFrame:
    """The fact from the raw tables (``shop_orders``, ``order_items``, ``order_payments``,
    ``customers``, ``products``, ``category_translation``, ``sellers``); see :func:`build_fact`."""
    return build_fact(
        C.clean_orders(tables["shop_orders"]),
        C.valid_items(tables["order_items"]),
        C.clean_products(tables["products"], tables["category_translation"]),
        tables["sellers"],
        tables["customers"],
        payment_rollup(tables["order_payments"]),
        statuses,
    )


def sales(tables: dict[str, DataFrame]) -> DataFrame:
    """The fact from the raw tables without product and payment columns, for reports that don't need them."""
    return build_fact(
        C.clean_orders(tables["shop_orders"]), C.valid_items(tables["order_items"]), None,
        tables["sellers"], tables["customers"], None,
    )


def join_item_products(items_valid: DataFrame, products_clean: DataFrame) -> DataFrame:
    """Valid items with attributes of cleaned products; unknown products keep NULLs."""
    return join_products(items_valid, products_clean).select(
        "order_id", "order_item_id", "product_id", "price", "product_category_name_english",
        "product_weight_g", "product_volume_cm3",
    )


def join_item_sellers(tables: dict[str, DataFrame]) -> DataFrame:
    items = C.valid_items(tables["order_items"])
    return items.join(tables["sellers"], "seller_id", "left").select(
        "order_id", "order_item_id", "seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"
    )


def join_order_items(tables: dict[str, DataFrame]) -> DataFrame:
    orders = C.dedup_orders(tables["shop_orders"]).select("order_id", "order_status")
    items = C.valid_items(tables["order_items"])
    return orders.join(items, "order_id", "inner").select(
        "order_id", "order_item_id", "order_status", "product_id", "seller_id", "total_item_value"
    )


def join_order_customers(tables: dict[str, DataFrame]) -> DataFrame:
    orders = C.dedup_orders(tables["shop_orders"]).select("order_id", "customer_id")
    return orders.join(tables["customers"], "customer_id", "left").select(
        "order_id", "customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city",
        "customer_state",
    )


def join_order_payments(tables: dict[str, DataFrame]) -> DataFrame:
    orders = C.dedup_orders(tables["shop_orders"]).select("order_id")
    return orders.join(payment_rollup(tables["order_payments"]), "order_id", "left")


# ================================================================ DuckDB statements

PAYMENT_ROLLUP_SQL = f"""
SELECT order_id,
  CAST(sum({C.sql_dec('payment_value', 'DECIMAL(18,2)')}) AS DOUBLE) AS total_payment,
  CAST(count(DISTINCT payment_type) AS BIGINT) AS payment_methods_count,
  first(payment_type ORDER BY payment_sequential ASC NULLS LAST, payment_type ASC NULLS LAST)
    AS primary_payment_type,
  CAST(sum(payment_installments) AS BIGINT) AS total_installments
FROM ({C.VALID_PAYMENTS_SQL})
GROUP BY order_id
"""

FACT_SQL = f"""
SELECT o.order_id, o.customer_id, o.order_status, o.order_purchase_timestamp, o.order_approved_at,
  o.order_delivered_carrier_date, o.order_delivered_customer_date, o.order_estimated_delivery_date,
  o.delivery_days, o.delivery_delay_days,
  i.order_item_id, i.product_id, i.seller_id, i.shipping_limit_date, i.price, i.freight_value, i.total_item_value,
  p.product_category_name, p.product_name_lenght, p.product_description_lenght, p.product_photos_qty,
  p.product_weight_g, p.product_length_cm, p.product_height_cm, p.product_width_cm,
  p.product_category_name_english, p.product_volume_cm3,
  s.seller_zip_code_prefix, s.seller_city, s.seller_state,
  c.customer_unique_id, c.customer_zip_code_prefix, c.customer_city, c.customer_state,
  pay.total_payment, pay.payment_methods_count, pay.primary_payment_type, pay.total_installments,
  CAST(year(o.order_purchase_timestamp) AS INTEGER) AS order_year,
  CAST(month(o.order_purchase_timestamp) AS INTEGER) AS order_month,
  CAST(dayofweek(o.order_purchase_timestamp) + 1 AS INTEGER) AS order_dayofweek,
  strftime(o.order_purchase_timestamp, '%Y-%m') AS order_yearmonth
FROM ({C.VALID_ITEMS_SQL}) i
JOIN ({C.CLEAN_ORDERS_WITH_DURATIONS_SQL}) o ON i.order_id = o.order_id
LEFT JOIN ({C.DEDUP_PRODUCTS_SQL}) p ON i.product_id = p.product_id
LEFT JOIN sellers s ON i.seller_id = s.seller_id
LEFT JOIN customers c ON o.customer_id = c.customer_id
LEFT JOIN ({PAYMENT_ROLLUP_SQL}) pay ON o.order_id = pay.order_id
"""

JOIN_ITEM_PRODUCTS_SQL = f"""
SELECT i.order_id, i.order_item_id, i.product_id, i.price, p.product_category_name_english,
  p.product_weight_g, p.product_volume_cm3
FROM ({C.VALID_ITEMS_SQL}) i LEFT JOIN ({C.DEDUP_PRODUCTS_SQL}) p ON i.product_id = p.product_id
"""

JOIN_ITEM_SELLERS_SQL = f"""
SELECT i.order_id, i.order_item_id, i.seller_id, s.seller_zip_code_prefix, s.seller_city, s.seller_state
FROM ({C.VALID_ITEMS_SQL}) i LEFT JOIN sellers s ON i.seller_id = s.seller_id
"""

JOIN_ORDER_ITEMS_SQL = f"""
SELECT o.order_id, i.order_item_id, o.order_status, i.product_id, i.seller_id, i.total_item_value
FROM ({C.DEDUP_ORDERS_SQL}) o JOIN ({C.VALID_ITEMS_SQL}) i ON o.order_id = i.order_id
"""

JOIN_ORDER_CUSTOMERS_SQL = f"""
SELECT o.order_id, o.customer_id, c.customer_unique_id, c.customer_zip_code_prefix, c.customer_city,
  c.customer_state
FROM ({C.DEDUP_ORDERS_SQL}) o LEFT JOIN customers c ON o.customer_id = c.customer_id
"""

JOIN_ORDER_PAYMENTS_SQL = f"""
SELECT o.order_id, r.total_payment, r.payment_methods_count, r.primary_payment_type, r.total_installments
FROM ({C.DEDUP_ORDERS_SQL}) o LEFT JOIN ({PAYMENT_ROLLUP_SQL}) r ON o.order_id = r.order_id
"""
