"""Sums of item measures, at any grain between the single item and a report.

Every revenue and delivery report adds up the same few measures of items. A
table of sums has one column for each of them, and a row stands for any number
of items that share its keys. Reports take such tables as well as the fact, in
which each row is one item, so items can be added up early:

* :func:`product_sums` adds up items per product before products are joined, so
  the attributes of a product are looked up once, however often it was sold;
* :func:`report_sums` adds up the items for all reports in one pass over the fact.

Sums are decimals and counts, so results don't depend on the grain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions import to_money

# The order status that counts as delivered, matched exactly.
DELIVERED = "delivered"

# Product attributes that reports show, looked up per product.
PRODUCT_ATTRIBUTES = ("product_category_name_english", "product_weight_g", "product_volume_cm3")

# What the rows of report_sums stand for: the keys of each grain.
REPORT_GRAINS: dict[str, tuple[str, ...]] = {
    "persons": ("order_yearmonth", "customer_state", "customer_unique_id"),
    "products": ("product_id", *PRODUCT_ATTRIBUTES),
    "sellers": ("seller_id", "seller_city", "seller_state", "order_id", "product_id"),
    "all": (),
}


def _known(value: Column) -> Column:
    return value.isNotNull().cast("bigint")


def _measures(fact: DataFrame, status: str) -> dict[str, Column]:
    """The measures of one item that its columns allow."""
    value, price, freight = (to_money(c) for c in ("total_item_value", "price", "freight_value"))
    days, delay = F.col("delivery_days").cast("bigint"), F.col("delivery_delay_days").cast("bigint")
    done = F.col("order_status") == status
    measures = {
        "_items": (F.lit(1).cast("bigint"), ()),
        "_revenue": (value, ("total_item_value",)),
        "_valued": (_known(value), ("total_item_value",)),
        "_price": (price, ("price",)),
        "_priced": (_known(price), ("price",)),
        "_freight": (freight, ("freight_value",)),
        "_freighted": (_known(freight), ("freight_value",)),
        "_days": (days, ("delivery_days",)),
        "_timed": (_known(days), ("delivery_days",)),
        "_done": (F.when(done, 1).otherwise(0).cast("bigint"), ("order_status",)),
        "_done_revenue": (F.when(done, value), ("order_status", "total_item_value")),
        "_done_days": (F.when(done, days), ("order_status", "delivery_days")),
        "_done_timed": (_known(F.when(done, days)), ("order_status", "delivery_days")),
        "_done_delay": (F.when(done, delay), ("order_status", "delivery_delay_days")),
        "_done_delayed": (_known(F.when(done, delay)), ("order_status", "delivery_delay_days")),
        "_done_late": (F.when(done & (delay > 0), 1).otherwise(0).cast("bigint"), ("order_status", "delivery_delay_days")),
    }
    present = set(fact.columns)
    return {name: measure for name, (measure, sources) in measures.items() if present.issuperset(sources)}


def is_summed(rows: DataFrame) -> bool:
    """Whether a table holds sums already."""
    return "_items" in rows.columns


def item_sums(fact: DataFrame, status: str = DELIVERED) -> DataFrame:
    """The fact with the measures of each item; a table of sums stays as it is.

    ``status`` is the order status whose items the ``_done`` measures cover.
    """
    return fact if is_summed(fact) else fact.withColumns(_measures(fact, status))


def _totals(sums: DataFrame) -> list[Column]:
    return [F.sum(c).alias(c) for c in sums.columns if c in _MEASURE_NAMES]


def product_sums(fact: DataFrame, products: DataFrame) -> DataFrame:
    """One row per product id of the fact: sums of its items and the attributes of the cleaned product.

    The fact needs no product columns. Each task adds up its items first, so a
    product that very many items share reaches the join as one row.
    """
    sums = item_sums(fact)
    return with_attributes(sums.groupBy("product_id").agg(*_totals(sums)), products)


def with_attributes(per_product: DataFrame, products: DataFrame) -> DataFrame:
    """Sums per product with the attributes of the cleaned product; NULL for unknown products."""
    return per_product.join(products.select("product_id", *PRODUCT_ATTRIBUTES), "product_id", "left")


def report_sums(fact: DataFrame) -> DataFrame:
    """The sums that all reports need, from one pass over the fact.

    ``grain`` names what the rows stand for (:data:`REPORT_GRAINS`); keys of
    other grains are NULL, and keys that the fact lacks are left out. Write the
    result before reading several grains of it.
    """
    sums = item_sums(fact)
    grains = [[key for key in grain if key in fact.columns] for grain in REPORT_GRAINS.values()]
    keys = list(dict.fromkeys(key for grain in grains for key in grain))
    grain = (
        F.when(F.grouping("customer_unique_id") == 0, "persons")
        .when(F.grouping("order_id") == 0, "sellers")
        .when(F.grouping("product_id") == 0, "products")
        .otherwise("all")
    )
    return sums.groupingSets(grains, *keys).agg(grain.alias("grain"), *_totals(sums))


def of_grain(fact: DataFrame, grain: str) -> DataFrame:
    """The rows of one grain of :func:`report_sums`; a fact serves every grain as it is."""
    return fact.where(F.col("grain") == grain) if is_summed(fact) else fact


# ---------------------------------------------------------------- aggregates over sums

_MEASURE_NAMES = frozenset(
    f"_{name}"
    for name in (
        "items", "revenue", "valued", "price", "priced", "freight", "freighted", "days", "timed", "done", "done_revenue",
        "done_days", "done_timed", "done_delay", "done_delayed", "done_late",
    )
)


def n_items(measure: str = "_items") -> Column:
    """Number of items behind a group's rows."""
    return F.sum(measure)


def money_total(measure: str) -> Column:
    """Exact total of a money measure, as double; NULL when every value is NULL."""
    return F.sum(measure).cast("double")


def mean(measure: str, known: str) -> Column:
    """Mean of the items' non-NULL values: the exact sum over their number."""
    return F.try_divide(F.sum(measure).cast("double"), F.sum(known))
