"""Predefined queries. Each takes a SparkSession and a folder of input tables and returns a DataFrame.

The queries run the library's jobs and reports with default settings and serve as end-to-end
examples. Queries that load data write to a new scratch store and return its contents.
Each module has a companion ``_sql`` module with equivalent DuckDB SQL, used as a reference in tests.
"""
