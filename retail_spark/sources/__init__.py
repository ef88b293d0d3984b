"""Readers and writers for the raw shop extracts (Parquet, CSV, JDBC) and the load job."""
