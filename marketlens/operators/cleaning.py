"""Cleaning of the raw tables: parsing, validation, defaults and deduplication.

Every operator is a lazy DataFrame -> DataFrame function. Duplicates are
resolved by one deterministic rule (the smallest row, column by column, NULL
after every value) so results never depend on arrival order or partitioning.
The ``*_SQL`` constants state the same results in DuckDB SQL over the raw
tables; the test-suite compares the two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions import (
    is_missing,
    item_total,
    parse_timestamp_text,
    smallest_row_per_key,
)
from marketlens.schemas import ORDER_TIMESTAMP_COLUMNS, RAW_SCHEMAS

PRODUCT_SIZE_COLUMNS = ("product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm")


# ---------------------------------------------------------------- orders

def parse_order_timestamps(orders: DataFrame) -> DataFrame:
    """The five order milestones as zone-free timestamps; bad text becomes NULL."""
    return orders.withColumns({c: parse_timestamp_text(c) for c in ORDER_TIMESTAMP_COLUMNS})


def dedup_orders(orders: DataFrame) -> DataFrame:
    """One row per ``order_id``: the smallest row by the remaining columns in table order.

    Raw text is compared (before parsing), NULL after every value, so an
    older ``shipped`` copy and a ``delivered`` copy of one order always resolve
    the same way. Status is not filtered.
    """
    return smallest_row_per_key(orders, ["order_id"])


def with_delivery_durations(orders: DataFrame) -> DataFrame:
    """Adds ``delivery_days`` and ``delivery_delay_days`` in calendar days.

    Time of day is ignored (23:59 to 00:01 the next day is one day); negative
    values are kept; NULL when either timestamp is missing. Expects parsed
    timestamps.
    """
    delivered = F.to_date("order_delivered_customer_date")
    return orders.withColumns(
        {
            "delivery_days": F.datediff(delivered, F.to_date("order_purchase_timestamp")),
            "delivery_delay_days": F.datediff(delivered, F.to_date("order_estimated_delivery_date")),
        }
    )


def clean_orders(orders: DataFrame) -> DataFrame:
    """Deduplicated orders with parsed timestamps and delivery durations."""
    return with_delivery_durations(parse_order_timestamps(dedup_orders(orders)))


def with_calendar_columns(df: DataFrame, ts: str = "order_purchase_timestamp") -> DataFrame:
    """Adds ``order_year``, ``order_month``, ``order_dayofweek`` (Sunday 1) and ``order_yearmonth``."""
    return df.withColumns(
        {
            "order_year": F.year(ts),
            "order_month": F.month(ts),
            "order_dayofweek": F.dayofweek(ts),
            "order_yearmonth": F.date_format(ts, "yyyy-MM"),
        }
    )


# ---------------------------------------------------------------- items

def with_item_value(items: DataFrame) -> DataFrame:
    """Adds ``total_item_value`` = price + freight rounded to cents, exact; NULL if either is missing."""
    return items.withColumn("total_item_value", item_total("price", "freight_value"))


def has_valid_price() -> Column:
    """Whether an item's price is a number above 0."""
    return (F.col("price") > 0) & ~F.isnan("price")


def valid_items(items: DataFrame) -> DataFrame:
    """Items whose price is a number above 0, with a parsed shipping limit and the item value.

    NULL, NaN, zero and negative prices are dropped; freight is not checked;
    repeated rows stay.
    """
    kept = items.filter(has_valid_price())
    return with_item_value(kept.withColumn("shipping_limit_date", parse_timestamp_text("shipping_limit_date")))


# ---------------------------------------------------------------- payments

def valid_payments(payments: DataFrame) -> DataFrame:
    """Payment rows with a value above 0 (NULL, NaN, zero and negative dropped)."""
    return payments.filter((F.col("payment_value") > 0) & ~F.isnan("payment_value"))


# ---------------------------------------------------------------- products

def translate_categories(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Left join of products to the category translation on the exact Portuguese name.

    A category listed twice repeats its products; NULL never matches. The
    translation is left to Spark's size-checked broadcast choice.
    """
    return products.join(translation, "product_category_name", "left").select(
        *products.columns, "product_category_name_english"
    )


def product_defaults(translated: DataFrame) -> DataFrame:
    """English category ``unknown`` when missing; NULL weight and dimensions become 0."""
    return translated.withColumns(
        {
            "product_category_name_english": F.coalesce(
                F.col("product_category_name_english"), F.lit("unknown")
            ),
            **{c: F.coalesce(F.col(c), F.lit(0)) for c in PRODUCT_SIZE_COLUMNS},
        }
    )


def product_volume(products: DataFrame) -> DataFrame:
    """Adds ``product_volume_cm3`` = length x height x width as a 64-bit integer, a NULL side counting 0."""
    side = [F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in PRODUCT_SIZE_COLUMNS[1:]]
    return products.withColumn("product_volume_cm3", side[0] * side[1] * side[2])


def clean_products(products: DataFrame, translation: DataFrame) -> DataFrame:
    """One row per product: translated, zero-filled, with volume; smallest row wins."""
    full = product_volume(product_defaults(translate_categories(products, translation)))
    return smallest_row_per_key(full, ["product_id"])


# ---------------------------------------------------------------- geolocation

def dedup_geolocation(geolocation: DataFrame) -> DataFrame:
    """One whole row per zip prefix: the smallest by latitude, longitude, city, state."""
    return smallest_row_per_key(geolocation, ["geolocation_zip_code_prefix"])


# ---------------------------------------------------------------- profiling helpers

def missing_counts(df: DataFrame, table_name: str) -> DataFrame:
    """Missing-value count per column of one table, from a single aggregate.

    Returns ``table_name, column_name, missing_count, row_count`` for every
    column; NULL counts as missing, and so does NaN in float and double columns.
    """
    fields = df.schema.fields
    agg = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(is_missing(f.name, f.dataType)).alias(f"_m{i}") for i, f in enumerate(fields)],
    )
    stack = ", ".join(f"'{f.name}', _m{i}" for i, f in enumerate(fields))
    return agg.select(
        F.lit(table_name).alias("table_name"),
        F.expr(f"stack({len(fields)}, {stack}) as (column_name, missing_count)"),
        F.col("_rows").alias("row_count"),
    )


# ================================================================ DuckDB statements

def sql_ts(col: str) -> str:
    """DuckDB twin of :func:`parse_timestamp_text`."""
    return (
        f"CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')"
        f" AND substr({col}, 1, 4) <> '0000'"
        f" THEN try_strptime({col}, '%Y-%m-%d %H:%M:%S') END"
    )


def sql_dec(col: str, dtype: str = "DECIMAL(28,8)") -> str:
    return f"(CASE WHEN isnan({col}) OR isinf({col}) THEN NULL ELSE {col}::{dtype} END)"


def sql_smallest_row(table: str, key: str, columns: list[str]) -> str:
    order = ", ".join(f"{c} ASC NULLS LAST" for c in columns if c != key)
    return (
        f"SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY {order}) AS _rn"
        f" FROM {table}) WHERE _rn = 1"
    )


_ORDER_COLS = RAW_SCHEMAS["shop_orders"].fieldNames()
_PRODUCT_COLS = RAW_SCHEMAS["products"].fieldNames()
_GEO_COLS = RAW_SCHEMAS["geolocation"].fieldNames()

DEDUP_ORDERS_SQL = sql_smallest_row("shop_orders", "order_id", _ORDER_COLS)

CLEAN_ORDERS_SQL = f"""
SELECT order_id, customer_id, order_status,
       {', '.join(f'{sql_ts(c)} AS {c}' for c in ORDER_TIMESTAMP_COLUMNS)}
FROM ({DEDUP_ORDERS_SQL})
"""

CLEAN_ORDERS_WITH_DURATIONS_SQL = f"""
SELECT *,
  CAST(date_diff('day', order_purchase_timestamp::DATE, order_delivered_customer_date::DATE) AS INTEGER) AS delivery_days,
  CAST(date_diff('day', order_estimated_delivery_date::DATE, order_delivered_customer_date::DATE) AS INTEGER)
    AS delivery_delay_days
FROM ({CLEAN_ORDERS_SQL})
"""

PARSE_TIMESTAMPS_SQL = f"""
SELECT order_id, {', '.join(f'{sql_ts(c)} AS {c}' for c in ORDER_TIMESTAMP_COLUMNS)}
FROM shop_orders
"""

DELIVERY_DURATIONS_SQL = f"""
SELECT order_id, delivery_days, delivery_delay_days FROM ({CLEAN_ORDERS_WITH_DURATIONS_SQL})
"""

CALENDAR_COLUMNS_SQL = f"""
SELECT order_id,
  CAST(year(order_purchase_timestamp) AS INTEGER) AS order_year,
  CAST(month(order_purchase_timestamp) AS INTEGER) AS order_month,
  CAST(dayofweek(order_purchase_timestamp) + 1 AS INTEGER) AS order_dayofweek,
  strftime(order_purchase_timestamp, '%Y-%m') AS order_yearmonth
FROM ({CLEAN_ORDERS_SQL})
"""

ITEM_VALUE_EXPR_SQL = (
    f"CAST(round({sql_dec('price')} + {sql_dec('freight_value')}, 2) AS DOUBLE)"
)

ITEM_VALUE_SQL = f"""
SELECT order_id, order_item_id, {ITEM_VALUE_EXPR_SQL} AS total_item_value FROM order_items
"""

VALID_ITEMS_SQL = f"""
SELECT order_id, order_item_id, product_id, seller_id, {sql_ts('shipping_limit_date')} AS shipping_limit_date,
       price, freight_value, {ITEM_VALUE_EXPR_SQL} AS total_item_value
FROM order_items WHERE price > 0 AND NOT isnan(price)
"""

VALID_PAYMENTS_SQL = """
SELECT * FROM order_payments WHERE payment_value > 0 AND NOT isnan(payment_value)
"""

TRANSLATE_CATEGORIES_SQL = """
SELECT p.product_id, p.product_category_name, t.product_category_name_english
FROM products p LEFT JOIN category_translation t ON p.product_category_name = t.product_category_name
"""

_PRODUCTS_FULL_SQL = """
SELECT p.product_id, p.product_category_name, p.product_name_lenght, p.product_description_lenght,
  p.product_photos_qty,
  coalesce(p.product_weight_g, 0) AS product_weight_g,
  coalesce(p.product_length_cm, 0) AS product_length_cm,
  coalesce(p.product_height_cm, 0) AS product_height_cm,
  coalesce(p.product_width_cm, 0) AS product_width_cm,
  coalesce(t.product_category_name_english, 'unknown') AS product_category_name_english,
  coalesce(p.product_length_cm, 0)::BIGINT * coalesce(p.product_height_cm, 0)::BIGINT
    * coalesce(p.product_width_cm, 0)::BIGINT AS product_volume_cm3
FROM products p LEFT JOIN category_translation t ON p.product_category_name = t.product_category_name
"""

PRODUCT_DEFAULTS_SQL = f"""
SELECT product_id, product_category_name_english, product_weight_g, product_length_cm, product_height_cm,
       product_width_cm
FROM ({_PRODUCTS_FULL_SQL})
"""

PRODUCT_VOLUME_SQL = """
SELECT product_id, coalesce(product_length_cm, 0)::BIGINT * coalesce(product_height_cm, 0)::BIGINT
  * coalesce(product_width_cm, 0)::BIGINT AS product_volume_cm3
FROM products
"""

DEDUP_PRODUCTS_SQL = sql_smallest_row(
    f"({_PRODUCTS_FULL_SQL})",
    "product_id",
    _PRODUCT_COLS + ["product_category_name_english", "product_volume_cm3"],
)

DEDUP_GEOLOCATION_SQL = sql_smallest_row("geolocation", "geolocation_zip_code_prefix", _GEO_COLS)
