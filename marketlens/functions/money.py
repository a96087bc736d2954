"""Exact money arithmetic.

Money arrives as double. Sums and ratios are taken on decimals so that results
are exact to the cent and independent of row order and partitioning; the
result is turned back into double only at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wide enough for any single price, narrow enough that sums stay exact.
MONEY_WORK_TYPE = "decimal(28,8)"
MONEY_TYPE = "decimal(18,2)"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def to_money(col: Column | str) -> Column:
    """Money value as ``decimal(18,2)``; NULL for NULL and NaN."""
    return _c(col).try_cast(MONEY_TYPE)


def cents(col: Column | str) -> Column:
    """Money value in whole cents as ``decimal(38,0)``."""
    return (to_money(col) * F.lit(100)).cast("decimal(38,0)")


def item_total(price: Column | str, freight: Column | str) -> Column:
    """``price + freight`` rounded half up to cents, computed on decimals, as double.

    NULL when either side is NULL or NaN; zero and negative values add as
    they are.
    """
    p = _c(price).try_cast(MONEY_WORK_TYPE)
    f = _c(freight).try_cast(MONEY_WORK_TYPE)
    return F.round(p + f, 2).cast("double")


def money_sum(col: Column | str) -> Column:
    """Exact sum of a money column, as double; NULL when every value is NULL."""
    return F.sum(to_money(col)).cast("double")


def money_mean(col: Column | str) -> Column:
    """Mean of the non-NULL values of a money column: exact sum over count, as double."""
    return F.try_divide(F.sum(to_money(col)).cast("double"), F.count(to_money(col)))


def round_half_up_ratio(numerator: Column, denominator: Column, scale: int, factor: int = 100) -> Column:
    """``numerator * factor / denominator`` rounded half up (away from zero) to ``scale`` places.

    Both sides are integers (counts or cents). The rounding is done in exact
    integer arithmetic on ``decimal(38,0)``, so values such as x.xx5 never round
    the wrong way. NULL when the denominator is 0 or NULL.
    """
    num = numerator.cast("decimal(38,0)")
    den = F.abs(denominator.cast("decimal(38,0)"))
    unit = 10**scale
    # round(|n| * f * u / d) = floor((2 |n| f u + d) / 2d); the remainder is
    # taken off first so the decimal division below is exact.
    top = F.abs(num) * F.lit(2 * factor * unit) + den
    bottom = den * F.lit(2)
    quotient = ((top - top % bottom) / bottom).cast("decimal(38,0)")
    sign = F.signum(numerator) * F.signum(denominator)
    return F.when(den != 0, (sign * quotient.cast("double")) / F.lit(float(unit)))
