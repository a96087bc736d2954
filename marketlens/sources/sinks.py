"""Writing results for BI tools: one headered CSV folder per table.

Writes are distributed (one file per partition, no trip through the driver)
and replace what was at the path. The row count of each write is taken with
an :class:`~pyspark.sql.Observation` during the write itself, so counting
costs no second pass over the data.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _writer(df: DataFrame):
    return (
        df.write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )


def write_csv(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    single_file: bool = False,
) -> int:
    """Write ``df`` as a headered CSV folder at ``path``, replacing it; return the rows written.

    Text with quotes or line breaks is quoted and padding is kept; NULL is
    written as an empty field and empty text as ``""``, so the two stay apart
    on reading back.
    ``single_file`` coalesces to one part for small extracts only.
    """
    obs = Observation(f"rows_{uuid.uuid4().hex}")
    counted = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    if single_file:
        counted = counted.coalesce(1)
    writer = _writer(counted)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)
    return int(obs.get["rows"])


# Marks a field as missing on reading. Written files hold NULL as an unquoted
# empty field and empty text as a quoted one; with this marker (a value no
# field holds) the reader maps the first to NULL and the second to "".
READ_NULL_MARK = "\u0001\u0002NULL"


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a folder written by :func:`write_csv` back with its declared types."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("escape", '"')
        .option("nullValue", READ_NULL_MARK)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("multiLine", True)
        .option("mode", "FAILFAST")
        .csv(path)
    )


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> int:
    """Write ``df`` as Parquet at ``path``, replacing it; return the rows written."""
    obs = Observation(f"rows_{uuid.uuid4().hex}")
    counted = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    counted.write.mode("overwrite").partitionBy(*(partition_by or [])).parquet(path)
    return int(obs.get["rows"])
