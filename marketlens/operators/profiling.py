"""Profiling of the raw tables and an audit of row counts through cleaning and joins.

Each profile is one aggregate pass per table (not one pass per column), and
the per-table results are unioned into a single DataFrame, so a whole
profile is one Spark job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions import round_half_up_ratio
from marketlens.operators import cleaning as C
from marketlens.operators import fact as Fa
from marketlens.schemas import RAW_SCHEMAS


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _schema_text(df: DataFrame) -> str:
    return ", ".join(f"{f.name}: {f.dataType.simpleString()}" for f in df.schema.fields)


def table_overview(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: ``table_name, row_count, column_count, schema_text``."""
    return _union(
        [
            df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"),
                "row_count",
                F.lit(len(df.columns)).cast("int").alias("column_count"),
                F.lit(_schema_text(df)).alias("schema_text"),
            )
            for name, df in tables.items()
        ]
    )


def missing_values(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column with at least one missing value: count and percentage (1 place).

    NULL is missing, and so is NaN in float and double columns; empty text is not.
    """
    counts = _union([C.missing_counts(df, name) for name, df in tables.items()])
    return counts.filter(F.col("missing_count") > 0).select(
        "table_name",
        "column_name",
        F.col("missing_count").cast("bigint").alias("missing_count"),
        round_half_up_ratio(F.col("missing_count"), F.col("row_count"), 1).alias("missing_pct"),
    )


def _metrics(totals: DataFrame, **values: Column) -> DataFrame:
    """One row per metric from a single row of totals, so that the totals are computed once."""
    rows = [F.struct(F.lit(name).alias("metric"), value.cast("bigint").alias("value")) for name, value in values.items()]
    return totals.select(F.inline(F.array(*rows)))


def row_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Row counts through cleaning and the fact's joins (products, sellers, orders, customers, payments).

    Twelve metrics; computed only when asked for, never inside the cleaning
    itself. The joined rows are counted without building them: a left join gives
    an item as many rows as its key has in the other table, at least one, so the
    counts per key are multiplied in one pass over the items. Cleaned products
    and payment rollups have one row per key and change no count. Items are
    added up per seller before they meet the sellers, so a hot seller is no more
    than one row per task.
    """
    orders, products = tables["shop_orders"], tables["products"]
    orders_clean = C.clean_orders(orders)
    translated = C.translate_categories(products, tables["category_translation"])
    n = F.count(F.lit(1))

    customers = tables["customers"].groupBy("customer_id").agg(n.alias("_customers"))
    sellers = tables["sellers"].groupBy("seller_id").agg(n.alias("_sellers"))
    per_order = orders_clean.join(customers, "customer_id", "left").select(
        "order_id", F.coalesce("_customers", F.lit(1)).alias("_in_order")
    )
    valid = C.has_valid_price()
    matched = valid & F.col("_in_order").isNotNull()
    per_seller = (
        tables["order_items"]
        .join(per_order, "order_id", "left")
        .groupBy("seller_id")
        .agg(
            n.alias("items"),
            F.count_if(valid).alias("valid"),
            F.count_if(matched).alias("ordered"),
            F.sum(F.when(matched, F.col("_in_order")).otherwise(0)).alias("with_customers"),
        )
        .join(sellers, "seller_id", "left")
        .withColumn("_sellers", F.coalesce("_sellers", F.lit(1)))
    )

    def total(rows: Column) -> Column:
        return F.coalesce(F.sum(rows), F.lit(0))

    times = F.col("_sellers")
    items = per_seller.agg(
        total(F.col("items")).alias("items"),
        total(F.col("valid")).alias("valid"),
        total(F.col("valid") * times).alias("with_sellers"),
        total(F.col("ordered") * times).alias("ordered"),
        total(F.col("with_customers") * times).alias("with_customers"),
    )
    rows, keys = F.col("rows"), F.col("keys")
    parts = [
        _metrics(
            orders.agg(n.alias("rows"), F.count_distinct("order_id").alias("keys")),
            orders_raw=rows,
            orders_duplicates_removed=rows - keys,
        ),
        _metrics(
            orders_clean.agg(F.count_if(F.col("order_status") == "delivered").alias("rows")), orders_delivered=rows
        ),
        _metrics(
            translated.agg(n.alias("rows"), F.count_distinct("product_id").alias("keys")),
            products_joined=rows,
            products_duplicates_removed=rows - keys,
        ),
        _metrics(
            items,
            items_raw=F.col("items"),
            items_invalid_removed=F.col("items") - F.col("valid"),
            items_with_products=F.col("valid"),
            items_with_sellers=F.col("with_sellers"),
            fact_after_orders=F.col("ordered"),
            fact_after_customers=F.col("with_customers"),
            fact_after_payments=F.col("with_customers"),
        ),
    ]
    return _union(parts)


# ================================================================ DuckDB statements

def _sql_missing(table: str) -> str:
    parts = []
    for f in RAW_SCHEMAS[table].fields:
        nan = f" OR isnan({f.name})" if f.dataType.simpleString() in ("double", "float") else ""
        parts.append(
            f"SELECT '{table}' AS table_name, '{f.name}' AS column_name,"
            f" count(*) FILTER (WHERE {f.name} IS NULL{nan}) AS missing_count, count(*) AS n FROM {table}"
        )
    return " UNION ALL ".join(parts)


def _sql_missing_all() -> str:
    from marketlens.operators.reports import sql_ratio

    body = " UNION ALL ".join(_sql_missing(t) for t in RAW_SCHEMAS)
    return (
        f"SELECT table_name, column_name, missing_count, {sql_ratio('missing_count', 'n', 1)} AS missing_pct "
        f"FROM ({body}) WHERE missing_count > 0"
    )


MISSING_VALUES_SQL = _sql_missing_all()

TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count, CAST({len(s.fields)} AS INTEGER) AS column_count FROM {t}"
    for t, s in RAW_SCHEMAS.items()
)


def _sql_row_audit() -> str:
    v = C.VALID_ITEMS_SQL
    p = C.DEDUP_PRODUCTS_SQL
    o = C.CLEAN_ORDERS_SQL
    wp = f"(SELECT i.*, p.product_id AS _p FROM ({v}) i LEFT JOIN ({p}) p ON i.product_id = p.product_id)"
    ws = f"(SELECT i.* FROM {wp} i LEFT JOIN sellers s ON i.seller_id = s.seller_id)"
    wo = f"(SELECT i.*, o.customer_id FROM {ws} i JOIN ({o}) o ON i.order_id = o.order_id)"
    wc = f"(SELECT i.* FROM {wo} i LEFT JOIN customers c ON i.customer_id = c.customer_id)"
    wy = f"(SELECT i.* FROM {wc} i LEFT JOIN ({Fa.PAYMENT_ROLLUP_SQL}) r ON i.order_id = r.order_id)"
    tr = C.TRANSLATE_CATEGORIES_SQL
    rows = [
        ("orders_raw", "SELECT count(*) FROM shop_orders"),
        ("orders_duplicates_removed", "SELECT count(*) - count(DISTINCT order_id) FROM shop_orders"),
        ("orders_delivered", f"SELECT count(*) FROM ({o}) WHERE order_status = 'delivered'"),
        ("products_joined", f"SELECT count(*) FROM ({tr})"),
        ("products_duplicates_removed", f"SELECT count(*) - count(DISTINCT product_id) FROM ({tr})"),
        ("items_raw", "SELECT count(*) FROM order_items"),
        ("items_invalid_removed", f"SELECT (SELECT count(*) FROM order_items) - (SELECT count(*) FROM ({v}))"),
        ("items_with_products", f"SELECT count(*) FROM {wp}"),
        ("items_with_sellers", f"SELECT count(*) FROM {ws}"),
        ("fact_after_orders", f"SELECT count(*) FROM {wo}"),
        ("fact_after_customers", f"SELECT count(*) FROM {wc}"),
        ("fact_after_payments", f"SELECT count(*) FROM {wy}"),
    ]
    return " UNION ALL ".join(f"SELECT '{m}' AS metric, CAST(({q}) AS BIGINT) AS value" for m, q in rows)


ROW_AUDIT_SQL = _sql_row_audit()

TABLE_OVERVIEW_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count, CAST({len(s.fields)} AS INTEGER) AS column_count, "
    f"'{', '.join(f'{f.name}: {f.dataType.simpleString()}' for f in s.fields)}' AS schema_text FROM {t}"
    for t, s in RAW_SCHEMAS.items()
)
