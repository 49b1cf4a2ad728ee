"""Data sources and sinks: Parquet tables, CSV and XML files, databases and the store."""
