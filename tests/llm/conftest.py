import pytest
from pyspark.sql import DataFrame, SparkSession


@pytest.fixture
def documents(spark: SparkSession) -> DataFrame:
    """Made-up documents with every oddity: NULLs, repeats, no words, a very long text, extra columns."""
    long = " ".join(f"word{i}" for i in range(30_000))
    rows = [
        (1, "the quick brown fox jumps over the lazy dog near the river bank", "x"),
        (1, "the quick brown fox jumps over the lazy dog near the river bank", "x"),
        (2, None, None),
        (3, "", "x"),
        (4, " \t\n ", "x"),
        (None, "a text whose row has no id at all", None),
        (None, None, None),
        (5, long, "x"),
        (6, "naïve café ☃ 😀  two  spaces\r\nand\ttabs ", "x"),
        (7, "The QUICK brown fox jumps over the lazy dog near the river bank", "x"),
    ]
    # The extra columns have names that operators use themselves.
    return spark.createDataFrame(rows, "doc_id long, text string, fingerprint string").selectExpr(
        "*", "1 AS n_words", "'a' AS root", "0 AS counts", "7L AS ids"
    )
