"""Scans, sources and sinks: Parquet and JDBC tables, headed CSV files."""
