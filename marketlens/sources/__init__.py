"""Reading the raw marketplace tables with declared schemas, and writing CSV and Parquet outputs."""
