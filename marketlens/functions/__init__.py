"""Column-level building blocks shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from marketlens.functions.money import (
    cents,
    item_total,
    money_mean,
    money_sum,
    round_half_up_ratio,
    to_money,
)
from marketlens.functions.nulls import is_missing
from marketlens.functions.ordering import smallest_row_per_key
from marketlens.functions.timestamps import parse_timestamp_text

__all__ = [
    "cents",
    "is_missing",
    "item_total",
    "money_mean",
    "money_sum",
    "parse_timestamp_text",
    "round_half_up_ratio",
    "smallest_row_per_key",
    "to_money",
]
