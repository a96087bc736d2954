"""Deterministic choice of one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def smallest_row_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str] | None = None) -> DataFrame:
    """Keep, per key, the row that is smallest column by column, NULL after every value.

    ``order`` lists the columns compared, first to last; by default every
    non-key column in table order. Text compares by code point, so the survivor
    never depends on arrival order or partitioning, and exact copies collapse.

    This is a grouped ``min`` over a struct of (is-NULL flag, value) pairs:
    the aggregate combines map-side, so a key repeated on a large share of the
    rows is reduced in every task before the shuffle instead of landing whole
    in one task.
    """
    keys = list(keys)
    cols = [c for c in df.columns if c not in keys]
    order = list(order) if order is not None else cols
    # Columns outside the comparison ride along as a final tie-break so the
    # whole row stays one choice.
    compared = order + [c for c in cols if c not in order]
    fields = []
    for i, c in enumerate(compared):
        fields += [F.col(c).isNull().alias(f"_null{i}"), F.col(c)]
    best = df.groupBy(*keys).agg(F.min(F.struct(*fields)).alias("_best"))
    picked = best.select(*keys, "_best.*").drop(*[f"_null{i}" for i in range(len(compared))])
    return picked if picked.columns == df.columns else picked.select(*df.columns)
