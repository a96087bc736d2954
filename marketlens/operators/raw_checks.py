"""Rules that the reports rely on, checked on the raw tables.

A rule concerns one column of one table. Ids without a row in the table that
they refer to are few, so they are looked for among the distinct ids first and
written; the raw rows then meet that small table and need no shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions import parse_timestamp_text
from marketlens.operators.cleaning import PARSE_TIMESTAMPS_SQL

# Columns that refer to another table: (table, column) to (table, column).
REFERENCES = {
    ("shop_orders", "customer_id"): ("customers", "customer_id"),
    ("order_items", "order_id"): ("shop_orders", "order_id"),
    ("order_items", "product_id"): ("products", "product_id"),
    ("order_items", "seller_id"): ("sellers", "seller_id"),
    ("order_payments", "order_id"): ("shop_orders", "order_id"),
    ("order_reviews", "order_id"): ("shop_orders", "order_id"),
    ("products", "product_category_name"): ("category_translation", "product_category_name"),
}

# Columns whose NULLs refer to nothing and are right.
OPTIONAL = {("products", "product_category_name")}


def _no_amount(column: str) -> Column:
    value = F.col(column)
    return value.isNull() | F.isnan(value) | (value <= 0)


def _no_time(column: str) -> Column:
    return parse_timestamp_text(column).isNull()


# Rules on a value alone: when it fails.
VALUES = {
    ("shop_orders", "order_purchase_timestamp"): _no_time,
    ("order_items", "price"): _no_amount,
    ("order_payments", "payment_value"): _no_amount,
}

CHECKED_TABLES = ("shop_orders", "order_items", "order_payments", "order_reviews", "products")


def unknown_ids(tables: dict[str, DataFrame]) -> DataFrame:
    """``rule, id``: the distinct non-NULL ids that lack a row in the table that they refer to."""
    missing = []
    for (table, column), (target, key) in REFERENCES.items():
        used = tables[table].select(F.col(column).alias("id")).where("id IS NOT NULL").distinct()
        known = tables[target].select(F.col(key).alias("id"))
        missing.append(used.join(known, "id", "left_anti").select(F.lit(f"{table}.{column}").alias("rule"), "id"))
    return reduce(DataFrame.unionByName, missing)


def checked_rows(table: str, rows: DataFrame, unknown: DataFrame) -> tuple[DataFrame, list[str]]:
    """The rows of a table with ``failed_columns``, and the columns that have a rule.

    ``unknown`` is :func:`unknown_ids`, written before. Rows stay as they are and
    as often as they occur.
    """
    failed: dict[str, Column] = {}
    checked = rows
    for name, column in REFERENCES:
        if name == table:
            ids = unknown.where(F.col("rule") == f"{table}.{column}").select(
                F.col("id").alias(column), F.lit(True).alias(f"_unknown_{column}")
            )
            checked = checked.join(ids, column, "left")
            absent = F.col(f"_unknown_{column}").isNotNull()
            failed[column] = absent if (table, column) in OPTIONAL else absent | F.col(column).isNull()
    for (name, column), fails in VALUES.items():
        if name == table:
            failed[column] = fails(column)
    names = F.array_compact(F.array(*[F.when(fails, column) for column, fails in failed.items()]))
    return checked.select(*rows.columns, names.alias("failed_columns")), list(failed)


# ================================================================ DuckDB statements

RAW_DATA_CHECK_SQL = "\nUNION ALL\n".join(
    [
        f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) FILTER (
  {f'{column} IS NOT NULL AND ' if (table, column) in OPTIONAL else ''}NOT EXISTS (
    FROM {target} t WHERE t.{key} = r.{column})) AS failed_rows, count(*) AS total_rows FROM {table} r"""
        for (table, column), (target, key) in REFERENCES.items()
    ]
    + [
        f"""SELECT '{table}', '{column}', count(*) FILTER ({column} IS NULL OR isnan({column}) OR {column} <= 0), count(*)
FROM {table}"""
        for table, column in (("order_items", "price"), ("order_payments", "payment_value"))
    ]
    + [
        f"""SELECT 'shop_orders', 'order_purchase_timestamp', count(*) FILTER (order_purchase_timestamp IS NULL), count(*)
FROM ({PARSE_TIMESTAMPS_SQL})"""
    ]
)
