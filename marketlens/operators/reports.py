"""Revenue, seller and delivery reports over the order fact.

Revenue always means the exact sum of ``total_item_value`` (price plus
freight) over fact rows. Several measures keep the names of the BI extracts
even where the grain is the item: ``num_orders`` in the monthly report counts
items, and ``avg_order_value`` is the mean item value.

Reports take the fact or sums of its items (:mod:`marketlens.operators.sums`).
Every report is one grouped aggregate: Spark combines partial aggregates in
each task before shuffling, so skewed keys (one seller state holds ~40% of
customers, one seller a tenth of the items) never concentrate raw rows in one
task. Distinct counts are planned as a two-level aggregate on (key, value).
Top-N reports use a distributed top-k (``orderBy().limit()``) and number only
the N surviving rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import cents, round_half_up_ratio
from marketlens.operators.cleaning import sql_dec
from marketlens.operators.fact import FACT_SQL
from marketlens.operators.sums import DELIVERED, is_summed, item_sums, mean, money_total, n_items


def revenue() -> Column:
    return money_total("_revenue").alias("revenue")


def _delivered(fact: DataFrame, status: str) -> DataFrame:
    """Sums in which items of the given status count; a fact is filtered first, which reaches the order scan."""
    return fact if is_summed(fact) else item_sums(fact.filter(F.col("order_status") == status), status)


def monthly_revenue(fact: DataFrame) -> DataFrame:
    """Per purchase month: revenue, items (``num_orders``), distinct persons, mean item value, freight."""
    return (
        item_sums(fact).groupBy("order_yearmonth")
        .agg(
            revenue(),
            n_items().alias("num_orders"),
            F.countDistinct("customer_unique_id").alias("unique_customers"),
            mean("_revenue", "_valued").alias("avg_order_value"),
            money_total("_freight").alias("total_freight"),
        )
        .orderBy(F.col("order_yearmonth").asc_nulls_last())
    )


def category_revenue(fact: DataFrame) -> DataFrame:
    """Per English category: revenue, items, distinct products, mean price, freight and weight."""
    weight = F.col("product_weight_g")
    return (
        item_sums(fact).groupBy("product_category_name_english")
        .agg(
            revenue(),
            n_items().alias("num_items_sold"),
            F.countDistinct("product_id").alias("unique_products"),
            mean("_price", "_priced").alias("avg_price"),
            mean("_freight", "_freighted").alias("avg_freight"),
            F.try_divide(F.sum(weight * F.col("_items")).cast("double"), F.sum(F.when(weight.isNotNull(), F.col("_items"))))
            .alias("avg_weight_g"),
        )
        .orderBy(F.col("revenue").desc_nulls_last())
    )


def seller_state_revenue(fact: DataFrame) -> DataFrame:
    """Per seller state: revenue, items, distinct sellers, mean delivery days."""
    return (
        item_sums(fact).groupBy("seller_state")
        .agg(
            revenue(),
            n_items().alias("num_items_sold"),
            F.countDistinct("seller_id").alias("num_sellers"),
            mean("_days", "_timed").alias("avg_delivery_days"),
        )
        .orderBy(F.col("revenue").desc_nulls_last())
    )


def customer_state_revenue(fact: DataFrame) -> DataFrame:
    """Per customer state: revenue, distinct persons, mean item value."""
    return (
        item_sums(fact).groupBy("customer_state")
        .agg(
            revenue(),
            F.countDistinct("customer_unique_id").alias("num_customers"),
            mean("_revenue", "_valued").alias("avg_order_value"),
        )
        .orderBy(F.col("revenue").desc_nulls_last())
    )


def delivery_performance(fact: DataFrame, status: str = DELIVERED) -> DataFrame:
    """Per seller state over delivered items: mean days and delay, late items, total, late rate (%).

    The status must match exactly. A NULL delay counts in the total and is
    not late. ``total_deliveries`` counts items.
    """
    return (
        _delivered(fact, status)
        .groupBy("seller_state")
        .agg(
            mean("_done_days", "_done_timed").alias("avg_delivery_days"),
            mean("_done_delay", "_done_delayed").alias("avg_delay_days"),
            n_items("_done_late").alias("late_deliveries"),
            n_items("_done").alias("total_deliveries"),
        )
        .where("total_deliveries > 0")
        .withColumn(
            "late_delivery_rate", round_half_up_ratio(F.col("late_deliveries"), F.col("total_deliveries"), 2)
        )
        .orderBy(F.col("total_deliveries").desc())
    )


def seller_performance(fact: DataFrame) -> DataFrame:
    """Per seller (id, city, state as stored): revenue, items, distinct products and orders, means."""
    return (
        item_sums(fact).groupBy("seller_id", "seller_city", "seller_state")
        .agg(
            revenue(),
            n_items().alias("items_sold"),
            F.countDistinct("product_id").alias("unique_products"),
            F.countDistinct("order_id").alias("num_orders"),
            mean("_days", "_timed").alias("avg_delivery_days"),
            mean("_price", "_priced").alias("avg_price"),
        )
        .orderBy(F.col("revenue").desc_nulls_last())
    )


def seller_monthly_revenue(fact: DataFrame) -> DataFrame:
    """Per seller and purchase month: revenue and items; orders without a month are a row of their own."""
    return item_sums(fact).groupBy("seller_id", "order_yearmonth").agg(revenue(), n_items().alias("items_sold"))


def review_score_by_category(fact: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per category: mean review score, reviews, and share of scores 1 and 2 (%).

    A review counts once in each category of its order. Reviews of orders
    without items, or without a score, are left out.
    """
    category = "product_category_name_english"
    score = F.col("review_score")
    scored = reviews.where(score.isNotNull()).select("order_id", "review_score")
    return (
        fact.select("order_id", category)
        .distinct()
        .join(scored, "order_id")
        .groupBy(category)
        .agg(
            F.avg("review_score").alias("avg_review_score"),
            F.count(F.lit(1)).alias("review_count"),
            round_half_up_ratio(F.count_if(score <= 2), F.count(F.lit(1)), 2).alias("low_score_share"),
        )
    )


def product_analysis(fact: DataFrame) -> DataFrame:
    """Per product: revenue, units, mean price and freight, weight and volume."""
    return (
        item_sums(fact).groupBy("product_id", "product_category_name_english")
        .agg(
            revenue(),
            n_items().alias("times_sold"),
            mean("_price", "_priced").alias("avg_price"),
            mean("_freight", "_freighted").alias("avg_freight"),
            F.max("product_weight_g").alias("weight_g"),
            F.max("product_volume_cm3").alias("volume_cm3"),
        )
        .orderBy(F.col("revenue").desc_nulls_last())
    )


def product_revenue(fact: DataFrame) -> DataFrame:
    """Per product: revenue, units sold (rows) and mean freight; the input of ABC."""
    return item_sums(fact).groupBy("product_id", "product_category_name_english").agg(
        revenue(),
        n_items().alias("quantity_sold"),
        mean("_freight", "_freighted").alias("avg_freight"),
    )


def distinct_seller_states(fact: DataFrame) -> DataFrame:
    """The distinct seller states of the fact, NULL included once if present."""
    return fact.select("seller_state").distinct()


def item_counts(fact: DataFrame, key: str) -> DataFrame:
    """Number of fact rows per value of ``key`` (NULL is its own group)."""
    return item_sums(fact).groupBy(key).agg(n_items().alias("count"))


def lookup_join(fact: DataFrame, lookup: DataFrame | None = None, broadcast_lookup: bool = True) -> DataFrame:
    """Inner join of the fact to a small table of seller states; NULL states drop out.

    The lookup has one row per state, however large the fact is, so it is
    broadcast and the fact is not shuffled by state. For a lookup that may be
    large, ``broadcast_lookup=False`` leaves the choice to Spark.
    """
    lookup = distinct_seller_states(fact) if lookup is None else lookup
    if broadcast_lookup:
        lookup = F.broadcast(lookup)
    return fact.join(lookup, "seller_state", "inner").select(
        "order_id", "order_item_id", "seller_id", "seller_state", "total_item_value"
    )


def top_n(report: DataFrame, n: int, order: list[Column], position: str = "position") -> DataFrame:
    """The first ``n`` rows of ``report`` under ``order``, numbered 1..n.

    The top-k runs distributed (each task keeps its best n); only the n
    survivors are numbered.
    """
    head = report.orderBy(*order).limit(n)
    numbered = head.withColumn(position, F.row_number().over(Window.orderBy(*order)))
    return numbered.select(position, *report.columns).orderBy(position)


def top_delivered_categories(fact: DataFrame, n: int = 10, status: str = DELIVERED) -> DataFrame:
    """The ``n`` categories with the highest revenue over delivered items, with item counts."""
    grouped = (
        _delivered(fact, status)
        .groupBy("product_category_name_english")
        .agg(money_total("_done_revenue").alias("revenue"), n_items("_done").alias("num_items"))
        .where("num_items > 0")
    )
    return top_n(
        grouped, n, [F.col("revenue").desc_nulls_last(), F.col("product_category_name_english").asc_nulls_last()]
    )


def top_categories(fact: DataFrame, n: int = 15) -> DataFrame:
    return top_n(
        category_revenue(fact),
        n,
        [F.col("revenue").desc_nulls_last(), F.col("product_category_name_english").asc_nulls_last()],
    )


def top_seller_states(fact: DataFrame, n: int = 10) -> DataFrame:
    return top_n(
        seller_state_revenue(fact), n, [F.col("revenue").desc_nulls_last(), F.col("seller_state").asc_nulls_last()]
    )


def top_delivery_states(fact: DataFrame, n: int = 10) -> DataFrame:
    return top_n(
        delivery_performance(fact),
        n,
        [F.col("total_deliveries").desc_nulls_last(), F.col("seller_state").asc_nulls_last()],
    )


def top_sellers(fact: DataFrame, n: int = 500) -> DataFrame:
    order = [
        F.col("revenue").desc_nulls_last(),
        F.col("seller_id").asc_nulls_last(),
        F.col("seller_city").asc_nulls_last(),
        F.col("seller_state").asc_nulls_last(),
    ]
    return top_n(seller_performance(fact), n, order)


def top_states_with_others(fact: DataFrame, n: int = 5, others: str = "Others") -> DataFrame:
    """Top ``n`` seller states by revenue, one ``Others`` row for the rest, and each row's share (%).

    NULL revenue counts as 0 and a NULL state is a row like any other. The
    rest is summed exactly with a null-safe anti join, so no state is counted
    twice. ``share_pct`` is NULL when the total is 0.
    """
    states = seller_state_revenue(fact).select(
        "seller_state", F.coalesce(cents("revenue"), F.lit(0).cast("decimal(38,0)")).alias("_cents")
    )
    order = [F.col("_cents").desc(), F.col("seller_state").asc_nulls_last()]
    head = states.orderBy(*order).limit(n).withColumn("position", F.row_number().over(Window.orderBy(*order)))
    rest = states.join(head, states["seller_state"].eqNullSafe(head["seller_state"]), "left_anti")
    rest_row = rest.agg(F.coalesce(F.sum("_cents"), F.lit(0)).cast("decimal(38,0)").alias("_cents")).select(
        F.lit(n + 1).alias("position"), F.lit(others).alias("seller_state"), "_cents"
    )
    rows = head.select("position", "seller_state", "_cents").unionByName(rest_row)
    total = states.agg(F.sum("_cents").alias("_total"))
    return (
        rows.crossJoin(F.broadcast(total))
        .select(
            F.col("position").cast("int").alias("position"),
            "seller_state",
            (F.col("_cents").cast("double") / F.lit(100.0)).alias("revenue"),
            round_half_up_ratio(F.col("_cents"), F.col("_total"), 1).alias("share_pct"),
        )
        .orderBy("position")
    )


def approx_unique_customers_monthly(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per purchase month, a HyperLogLog++ estimate of distinct persons and the exact item count."""
    return (
        fact.groupBy("order_yearmonth")
        .agg(
            F.approx_count_distinct("customer_unique_id", rsd).alias("approx_unique_customers"),
            F.count(F.lit(1)).alias("num_items"),
        )
        .orderBy(F.col("order_yearmonth").asc_nulls_last())
    )


# ================================================================ DuckDB statements


def over_fact(body: str, more_ctes: str = "") -> str:
    return f"WITH fact AS ({FACT_SQL}){more_ctes}\n{body}"


def _sql_sum(col: str) -> str:
    return f"CAST(sum({sql_dec(col, 'DECIMAL(18,2)')}) AS DOUBLE)"


def _sql_mean(col: str) -> str:
    return f"(CAST(sum({sql_dec(col, 'DECIMAL(18,2)')}) AS DOUBLE) / count({sql_dec(col, 'DECIMAL(18,2)')}))"


def sql_ratio(num: str, den: str, scale: int, factor: int = 100) -> str:
    """DuckDB twin of :func:`round_half_up_ratio` (exact integer rounding)."""
    unit = 10**scale
    return (
        f"(CASE WHEN ({den}) <> 0 THEN sign({num}) * sign({den}) * "
        f"((abs(({num})::HUGEINT) * {2 * factor * unit} + abs(({den})::HUGEINT)) // (2 * abs(({den})::HUGEINT)))"
        f"::DOUBLE / {float(unit)} END)"
    )


MONTHLY_REVENUE_SQL = over_fact(f"""
SELECT order_yearmonth, {_sql_sum('total_item_value')} AS revenue, count(*) AS num_orders,
  count(DISTINCT customer_unique_id) AS unique_customers, {_sql_mean('total_item_value')} AS avg_order_value,
  {_sql_sum('freight_value')} AS total_freight
FROM fact GROUP BY order_yearmonth ORDER BY order_yearmonth NULLS LAST
""")

CATEGORY_REVENUE_SQL = over_fact(f"""
SELECT product_category_name_english, {_sql_sum('total_item_value')} AS revenue, count(*) AS num_items_sold,
  count(DISTINCT product_id) AS unique_products, {_sql_mean('price')} AS avg_price,
  {_sql_mean('freight_value')} AS avg_freight, avg(product_weight_g)::DOUBLE AS avg_weight_g
FROM fact GROUP BY product_category_name_english ORDER BY revenue DESC NULLS LAST
""")

SELLER_STATE_REVENUE_SQL = over_fact(f"""
SELECT seller_state, {_sql_sum('total_item_value')} AS revenue, count(*) AS num_items_sold,
  count(DISTINCT seller_id) AS num_sellers, avg(delivery_days)::DOUBLE AS avg_delivery_days
FROM fact GROUP BY seller_state ORDER BY revenue DESC NULLS LAST
""")

CUSTOMER_STATE_REVENUE_SQL = over_fact(f"""
SELECT customer_state, {_sql_sum('total_item_value')} AS revenue,
  count(DISTINCT customer_unique_id) AS num_customers, {_sql_mean('total_item_value')} AS avg_order_value
FROM fact GROUP BY customer_state ORDER BY revenue DESC NULLS LAST
""")

DELIVERY_PERFORMANCE_SQL = over_fact(f"""
SELECT seller_state, avg_delivery_days, avg_delay_days, late_deliveries, total_deliveries,
  {sql_ratio('late_deliveries', 'total_deliveries', 2)} AS late_delivery_rate
FROM (
  SELECT seller_state, avg(delivery_days)::DOUBLE AS avg_delivery_days,
    avg(delivery_delay_days)::DOUBLE AS avg_delay_days,
    count(*) FILTER (WHERE delivery_delay_days > 0) AS late_deliveries, count(*) AS total_deliveries
  FROM fact WHERE order_status = 'delivered' GROUP BY seller_state)
ORDER BY total_deliveries DESC
""")

SELLER_PERFORMANCE_SQL = over_fact(f"""
SELECT seller_id, seller_city, seller_state, {_sql_sum('total_item_value')} AS revenue, count(*) AS items_sold,
  count(DISTINCT product_id) AS unique_products, count(DISTINCT order_id) AS num_orders,
  avg(delivery_days)::DOUBLE AS avg_delivery_days, {_sql_mean('price')} AS avg_price
FROM fact GROUP BY seller_id, seller_city, seller_state ORDER BY revenue DESC NULLS LAST
""")

SELLER_MONTHLY_REVENUE_SQL = over_fact(f"""
SELECT seller_id, order_yearmonth, {_sql_sum('total_item_value')} AS revenue, count(*) AS items_sold
FROM fact GROUP BY seller_id, order_yearmonth
""")

REVIEW_SCORE_BY_CATEGORY_SQL = over_fact(f"""
SELECT product_category_name_english, avg(review_score) AS avg_review_score, count(*) AS review_count,
  {sql_ratio('count(*) FILTER (WHERE review_score <= 2)', 'count(*)', 2)} AS low_score_share
FROM (SELECT DISTINCT order_id, product_category_name_english FROM fact) JOIN order_reviews USING (order_id)
WHERE review_score IS NOT NULL GROUP BY product_category_name_english
""")

PRODUCT_ANALYSIS_SQL = over_fact(f"""
SELECT product_id, product_category_name_english, {_sql_sum('total_item_value')} AS revenue,
  count(*) AS times_sold, {_sql_mean('price')} AS avg_price, {_sql_mean('freight_value')} AS avg_freight,
  max(product_weight_g) AS weight_g, max(product_volume_cm3) AS volume_cm3
FROM fact GROUP BY product_id, product_category_name_english ORDER BY revenue DESC NULLS LAST
""")

PRODUCT_REVENUE_BODY_SQL = f"""
SELECT product_id, product_category_name_english, {_sql_sum('total_item_value')} AS revenue,
  count(*) AS quantity_sold, {_sql_mean('freight_value')} AS avg_freight
FROM fact GROUP BY product_id, product_category_name_english
"""
PRODUCT_REVENUE_SQL = over_fact(PRODUCT_REVENUE_BODY_SQL)

DISTINCT_SELLER_STATES_SQL = over_fact("SELECT DISTINCT seller_state FROM fact")

ITEM_COUNTS_BY_CATEGORY_SQL = over_fact(
    "SELECT product_category_name_english, count(*) AS count FROM fact GROUP BY product_category_name_english"
)

ITEM_COUNTS_BY_SELLER_STATE_SQL = over_fact(
    "SELECT seller_state, count(*) AS count FROM fact GROUP BY seller_state"
)

LOOKUP_JOIN_SQL = over_fact("""
SELECT f.order_id, f.order_item_id, f.seller_id, f.seller_state, f.total_item_value
FROM fact f JOIN (SELECT DISTINCT seller_state FROM fact) s ON f.seller_state = s.seller_state
""")

TOP_DELIVERED_CATEGORIES_SQL = over_fact(f"""
SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, product_category_name_english ASC NULLS LAST)
         AS INTEGER) AS position, product_category_name_english, revenue, num_items
FROM (SELECT product_category_name_english, {_sql_sum('total_item_value')} AS revenue, count(*) AS num_items
      FROM fact WHERE order_status = 'delivered' GROUP BY product_category_name_english)
QUALIFY position <= 10 ORDER BY position
""")


def _sql_top(report_sql: str, n: int, order: str, columns: str) -> str:
    """Numbered top ``n`` rows of a report statement built by :func:`over_fact`."""
    body = report_sql[len(over_fact("")):].rsplit("ORDER BY", 1)[0]
    return over_fact(
        f"SELECT CAST(row_number() OVER (ORDER BY {order}) AS INTEGER) AS position, {columns} FROM report "
        f"QUALIFY position <= {n} ORDER BY position",
        f", report AS ({body})",
    )


TOP_CATEGORIES_SQL = _sql_top(
    CATEGORY_REVENUE_SQL, 15, "revenue DESC NULLS LAST, product_category_name_english ASC NULLS LAST",
    "product_category_name_english, revenue, num_items_sold, unique_products, avg_price, avg_freight, avg_weight_g",
)

TOP_SELLER_STATES_SQL = _sql_top(
    SELLER_STATE_REVENUE_SQL, 10, "revenue DESC NULLS LAST, seller_state ASC NULLS LAST",
    "seller_state, revenue, num_items_sold, num_sellers, avg_delivery_days",
)

TOP_DELIVERY_STATES_SQL = _sql_top(
    DELIVERY_PERFORMANCE_SQL, 10, "total_deliveries DESC NULLS LAST, seller_state ASC NULLS LAST",
    "seller_state, avg_delivery_days, avg_delay_days, late_deliveries, total_deliveries, late_delivery_rate",
)

TOP_SELLERS_SQL = _sql_top(
    SELLER_PERFORMANCE_SQL, 500,
    "revenue DESC NULLS LAST, seller_id ASC NULLS LAST, seller_city ASC NULLS LAST, seller_state ASC NULLS LAST",
    "seller_id, seller_city, seller_state, revenue, items_sold, unique_products, num_orders, avg_delivery_days, "
    "avg_price",
)

TOP_STATES_WITH_OTHERS_SQL = over_fact(
    f"""
SELECT CAST(position AS INTEGER) AS position, seller_state, c::DOUBLE / 100.0 AS revenue,
  {sql_ratio('c', 't', 1)} AS share_pct
FROM rows_ CROSS JOIN total ORDER BY position
""",
    f""",
states AS (
  SELECT seller_state, coalesce(sum({sql_dec('total_item_value', 'DECIMAL(18,2)')}) * 100, 0)::HUGEINT AS c
  FROM fact GROUP BY seller_state),
ranked AS (SELECT *, row_number() OVER (ORDER BY c DESC, seller_state ASC NULLS LAST) AS rn FROM states),
total AS (SELECT sum(c) AS t FROM states),
rows_ AS (
  SELECT rn AS position, seller_state, c FROM ranked WHERE rn <= 5
  UNION ALL
  SELECT 6, 'Others', coalesce(sum(c), 0)::HUGEINT FROM ranked WHERE rn > 5)""",
)
