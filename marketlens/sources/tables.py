"""Reading the nine raw marketplace tables.

Tables live under one root folder (any Hadoop-compatible URI), one entry per
table: ``<root>/<name>.parquet`` for Parquet or ``<root>/<name>.csv`` (a file
or a folder of headered CSV parts) for CSV. Every table is read with its
declared schema; headers are checked against it, and every missing table is
reported in one error.
"""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from marketlens.schemas import RAW_TABLES, TABLE_SCHEMAS
from marketlens.sources.sinks import READ_NULL_MARK


class MissingTablesError(FileNotFoundError):
    """Raised when input tables are absent; names every one of them."""

    def __init__(self, missing: list[str], root: str):
        self.missing = missing
        super().__init__(f"missing input tables under {root}: {', '.join(missing)}")


class SchemaMismatchError(ValueError):
    """Raised when a table's columns differ from its declared ones."""


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    return f"{root.rstrip('/')}/{name}.{fmt}"


def _csv_reader(spark: SparkSession, name: str, schema=None):
    reader = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("nullValue", READ_NULL_MARK)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    # Review texts may span lines; only that table pays for an unsplittable read.
    reader = reader.option("multiLine", name == "order_reviews")
    return reader.schema(schema) if schema is not None else reader


def _open(spark: SparkSession, name: str, path: str, fmt: str, schema=None) -> DataFrame:
    if fmt == "parquet":
        reader = spark.read.schema(schema) if schema is not None else spark.read
        return reader.parquet(path)
    if fmt == "csv":
        return _csv_reader(spark, name, schema).csv(path)
    raise ValueError(f"unsupported format {fmt!r}")


def _checked_columns(name: str, path: str, found: list[str]) -> None:
    expected = TABLE_SCHEMAS[name].fieldNames()
    if found != expected:
        raise SchemaMismatchError(f"table {name} at {path} has columns {found}, expected {expected}")


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet", check: bool = True) -> DataFrame:
    """Read one raw table with its declared schema, checking its file footer or CSV header first."""
    path = table_path(root, name, fmt)
    if check:
        _checked_columns(name, path, _open(spark, name, path, fmt).columns)
    return _open(spark, name, path, fmt, TABLE_SCHEMAS[name])


def load_tables(
    spark: SparkSession,
    root: str,
    fmt: str = "parquet",
    names: Iterable[str] = RAW_TABLES,
    check: bool = True,
) -> dict[str, DataFrame]:
    """Read the named raw tables (all nine by default) from ``root``.

    Fails with :class:`MissingTablesError` naming every absent table, and only
    then with :class:`SchemaMismatchError` when a header differs from the
    declared columns. Both are checked on every call. Only file listings and
    footers are read here; the data stays lazy.
    """
    names = list(names)

    def columns_of(name: str) -> list[str] | None:
        """The columns that the files have; None without files."""
        try:
            return _open(spark, name, table_path(root, name, fmt), fmt, None if check else TABLE_SCHEMAS[name]).columns
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
                return None
            raise

    # Reading a header is a small job of its own; side by side they take as long as one.
    with ThreadPoolExecutor(max_workers=max(1, len(names))) as pool:
        columns = dict(zip(names, pool.map(columns_of, names)))
    missing = [name for name in names if columns[name] is None]
    if missing:
        raise MissingTablesError(missing, root)
    for name in names:
        _checked_columns(name, table_path(root, name, fmt), columns[name])
    return {name: read_table(spark, root, name, fmt, check=False) for name in names}


def load_table_summary(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """One row per raw table: ``table_name``, ``row_count`` and declared ``column_count``.

    Counts come from one small aggregate per table, unioned into a single job.
    """
    from pyspark.sql import functions as F

    tables = load_tables(spark, root, fmt)
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"),
            F.col("row_count"),
            F.lit(len(df.columns)).cast("int").alias("column_count"),
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
