"""Storage for results and pipeline state: Parquet tables, scratch space and a JDBC database."""
