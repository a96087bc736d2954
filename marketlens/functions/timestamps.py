"""Parsing of exported timestamp text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The one layout the shop exports: yyyy-MM-dd HH:mm:ss, no zone.
TIMESTAMP_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def parse_timestamp_text(col: Column | str) -> Column:
    """Zone-free timestamp from ``yyyy-MM-dd HH:mm:ss`` text, NULL for anything else.

    Other layouts, empty text, impossible dates (month 13, 30 February) and year
    0000 give NULL instead of failing the job, whatever the session's ANSI mode.
    The layout is checked first so that the lenient cast cannot accept dates
    without a time or ISO ``T`` separators.
    """
    c = F.col(col) if isinstance(col, str) else col
    well_formed = c.rlike(TIMESTAMP_TEXT_PATTERN) & (F.substring(c, 1, 4) != F.lit("0000"))
    return F.when(well_formed, c.try_cast("timestamp_ntz"))
