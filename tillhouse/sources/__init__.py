"""Readers and writers for sales CSV files, Parquet directories, the catalog, JDBC and SQL scripts."""
