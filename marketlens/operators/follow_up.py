"""Reports for following up: late deliveries by cause, returning customers, unmatched payments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import round_half_up_ratio, to_money
from marketlens.operators.cleaning import DEDUP_ORDERS_SQL, sql_dec
from marketlens.operators.ranking import group_medians
from marketlens.operators.reports import over_fact, sql_ratio
from marketlens.operators.sums import DELIVERED

# ---------------------------------------------------------------- late deliveries

STAGE_COLUMNS = (
    "seller_id", "delivery_delay_days", "shipping_limit_date", "order_approved_at", "order_delivered_carrier_date",
    "order_delivered_customer_date",
)


def delivered_stages(fact: DataFrame, status: str = DELIVERED) -> DataFrame:
    """The times of each delivered item, as :func:`late_delivery_causes` needs them."""
    return fact.where(F.col("order_status") == status).select(*STAGE_COLUMNS)


def hours_between(start: str, end: str) -> Column:
    """Hours between two zone-free times, exact to the second and whatever the session's time zone."""

    def second_of_day(time: str) -> Column:
        return F.hour(time) * 3600 + F.minute(time) * 60 + F.second(time)

    days = F.date_diff(F.to_date(end), F.to_date(start)).cast("bigint")
    return (days * 86400 + second_of_day(end) - second_of_day(start)) / 3600


def late_delivery_causes(stages: DataFrame) -> DataFrame:
    """Per seller: deliveries, late ones by cause, and the median hours of handling and of carriage.

    A late delivery is the seller's if the goods reached the carrier after the
    shipping limit, else the carrier's; without either time it is neither's.
    ``stages`` are :func:`delivered_stages`, written before.
    """
    late = F.col("delivery_delay_days") > 0
    over_limit = F.col("order_delivered_carrier_date") > F.col("shipping_limit_date")
    counts = stages.groupBy("seller_id").agg(
        F.count("*").alias("total_deliveries"),
        F.count_if(late).alias("late_deliveries"),
        F.count_if(late & over_limit).alias("late_by_seller"),
        F.count_if(late & ~over_limit).alias("late_by_carrier"),
    )
    handling = hours_between("order_approved_at", "order_delivered_carrier_date")
    transit = hours_between("order_delivered_carrier_date", "order_delivered_customer_date")
    return counts.join(group_medians(stages, "seller_id", handling, "median_handling_hours"), "seller_id", "left").join(
        group_medians(stages, "seller_id", transit, "median_transit_hours"), "seller_id", "left"
    )


# ---------------------------------------------------------------- returning customers

def customer_retention(fact: DataFrame) -> DataFrame:
    """Per month of first purchase and number of months later: customers who bought again and their revenue.

    Months in which nobody returned have a row too, up to the newest month of all.
    Purchases are added up per customer and month first; what follows has at
    most one row per customer and month, then per pair of months.
    """
    month = (F.col("order_year") * 12 + F.col("order_month") - 1).alias("month")
    bought = (
        fact.where("customer_unique_id IS NOT NULL AND order_yearmonth IS NOT NULL")
        .groupBy("customer_unique_id", month)
        .agg(F.sum(to_money("total_item_value")).alias("revenue"))
        .withColumn("cohort", F.min("month").over(Window.partitionBy("customer_unique_id")))
    )
    pairs = bought.groupBy("cohort", "month").agg(F.count("*").alias("active"), F.sum("revenue").alias("revenue"))
    month_cells = F.map_from_entries(F.collect_list(F.struct("month", F.struct("active", "revenue"))))
    # One row per month of the shop's history.
    cohorts = pairs.groupBy("cohort").agg(month_cells.alias("cells"), F.max("month").alias("last"))
    newest = F.max("last").over(Window.partitionBy(F.lit(1)))
    rows = cohorts.withColumn("newest", newest).select(
        "cohort",
        F.col("cells")[F.col("cohort")]["active"].alias("cohort_size"),
        "cells",
        F.explode(F.sequence("cohort", "newest")).alias("month"),
    )
    cell = F.try_element_at("cells", F.col("month"))
    active = F.coalesce(cell["active"], F.lit(0))
    return rows.select(
        F.format_string("%04d-%02d", F.floor(F.col("cohort") / 12), F.col("cohort") % 12 + 1).alias("cohort_month"),
        (F.col("month") - F.col("cohort")).alias("months_later"),
        "cohort_size",
        active.alias("active_customers"),
        round_half_up_ratio(active, F.col("cohort_size"), 2).alias("retention_pct"),
        F.coalesce(cell["revenue"].cast("double"), F.lit(0.0)).alias("revenue"),
    )


# ---------------------------------------------------------------- payments

def payment_reconciliation(
    orders: DataFrame, items: DataFrame, payments: DataFrame, tolerance: float = 0.10
) -> DataFrame:
    """Orders whose payments differ from the value of their items by more than ``tolerance``.

    ``orders`` are deduplicated orders, the other two are raw rows, whose exact
    copies count once. Amounts that are no number count as 0.
    """

    def total(rows: DataFrame, name: str, *amounts: str) -> DataFrame:
        value = sum(F.coalesce(to_money(amount), F.lit(0)) for amount in amounts)
        return rows.distinct().groupBy("order_id").agg(F.sum(value).alias(name))

    both = total(items, "items_value", "price", "freight_value").join(
        total(payments, "paid_value", "payment_value"), "order_id", "full"
    )
    difference = F.coalesce("paid_value", F.lit(0)) - F.coalesce("items_value", F.lit(0))
    unmatched = both.withColumn("difference", difference).where(
        F.abs("difference") > F.lit(tolerance).cast("decimal(18,2)")
    )
    return unmatched.join(orders.select("order_id", "order_status"), "order_id", "left").select(
        "order_id", "order_status", *[F.col(c).cast("double").alias(c) for c in ("items_value", "paid_value", "difference")]
    )


# ================================================================ DuckDB statements

LATE_DELIVERY_CAUSES_SQL = over_fact("""
SELECT seller_id, count(*) AS total_deliveries, count(*) FILTER (delivery_delay_days > 0) AS late_deliveries,
  count(*) FILTER (delivery_delay_days > 0 AND order_delivered_carrier_date > shipping_limit_date) AS late_by_seller,
  count(*) FILTER (delivery_delay_days > 0 AND order_delivered_carrier_date <= shipping_limit_date) AS late_by_carrier,
  median(epoch(order_delivered_carrier_date - order_approved_at) / 3600) AS median_handling_hours,
  median(epoch(order_delivered_customer_date - order_delivered_carrier_date) / 3600) AS median_transit_hours
FROM fact WHERE order_status = 'delivered' GROUP BY seller_id
""")

CUSTOMER_RETENTION_SQL = over_fact(
    f"""
SELECT printf('%04d-%02d', cohort // 12, cohort % 12 + 1) AS cohort_month, later::INTEGER AS months_later, cohort_size,
  coalesce(active, 0) AS active_customers, {sql_ratio('coalesce(active, 0)', 'cohort_size', 2)} AS retention_pct,
  coalesce(revenue, 0)::DOUBLE AS revenue
FROM (SELECT cohort, cohort_size, unnest(range((SELECT max(month) FROM bought) - cohort + 1)) AS later FROM cohorts)
LEFT JOIN (
  SELECT cohort, month - cohort AS later, count(*) AS active, sum(revenue) AS revenue
  FROM bought JOIN firsts USING (customer_unique_id) GROUP BY ALL) USING (cohort, later)
""",
    f""", bought AS (
  SELECT customer_unique_id, order_year * 12 + order_month - 1 AS month,
    sum({sql_dec('total_item_value', 'DECIMAL(18,2)')}) AS revenue
  FROM fact WHERE customer_unique_id IS NOT NULL AND order_yearmonth IS NOT NULL GROUP BY ALL),
firsts AS (SELECT customer_unique_id, min(month) AS cohort FROM bought GROUP BY ALL),
cohorts AS (SELECT cohort, count(*) AS cohort_size FROM firsts GROUP BY cohort)""",
)

PAYMENT_RECONCILIATION_SQL = f"""
WITH items AS (
  SELECT order_id, sum(coalesce({sql_dec('price', 'DECIMAL(18,2)')}, 0)
    + coalesce({sql_dec('freight_value', 'DECIMAL(18,2)')}, 0)) AS items_value
  FROM (SELECT DISTINCT * FROM order_items) GROUP BY order_id),
paid AS (
  SELECT order_id, sum(coalesce({sql_dec('payment_value', 'DECIMAL(18,2)')}, 0)) AS paid_value
  FROM (SELECT DISTINCT * FROM order_payments) GROUP BY order_id)
SELECT order_id, order_status, items_value::DOUBLE AS items_value, paid_value::DOUBLE AS paid_value,
  (coalesce(paid_value, 0) - coalesce(items_value, 0))::DOUBLE AS difference
FROM items FULL JOIN paid USING (order_id) LEFT JOIN ({DEDUP_ORDERS_SQL}) o USING (order_id)
WHERE abs(coalesce(paid_value, 0) - coalesce(items_value, 0)) > 0.10
"""
