"""Missing-value tests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def is_missing(name: str, dtype: T.DataType) -> Column:
    """True when the value is NULL, or NaN in a float or double column."""
    c = F.col(name)
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()
