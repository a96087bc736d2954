"""DataFrame operators: cleaning, the order fact, reports, ranking, profiling, features and clustering.

Each module holds lazy DataFrame -> DataFrame functions and, next to them,
DuckDB statements (``*_SQL``) that state the same results over the raw
tables.
"""
