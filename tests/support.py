"""Helpers for building test DataFrames and comparing results."""

from __future__ import annotations

import io
import math
import os
from collections.abc import Iterable, Mapping, Sequence
from contextlib import redirect_stdout
from functools import cache
from pathlib import Path

import duckdb
from pyspark.sql import Column, DataFrame, SparkSession

from costloom.operators.frames import create_literal_df
from costloom.sources.table import Table


def get_data_dir(name: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def make_table(
    spark: SparkSession,
    table: Table,
    rows: Iterable[Mapping[str, object]],
    **defaults: object,
) -> DataFrame:
    """Create a DataFrame with the table's schema. Columns missing from a row fall back to ``defaults``, then null.

    A leading bigint column (``line_no`` or an ID) auto-increments unless provided. Strings are cast to the column type.
    """
    first_column = next(iter(table.columns))
    auto_increment = table.columns[first_column] == "bigint"
    records = [
        {**({first_column: i} if auto_increment else {}), **defaults, **row}
        for i, row in enumerate(rows, 1)
    ]
    assert all(row.keys() <= table.columns.keys() for row in records)
    string_rows = [
        [None if row.get(name) is None else str(row[name]) for name in table.columns]
        for row in records
    ]
    string_df = create_literal_df(
        spark, ", ".join(f"{name} string" for name in table.columns), string_rows
    )
    return string_df.selectExpr(
        *(f"CAST({name} AS {dtype}) AS {name}" for name, dtype in table.columns.items())
    )


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, optionally selecting only the given columns or SQL expressions."""
    return _sort_rows(
        map(tuple, (df.selectExpr(*columns) if columns else df).collect())
    )


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        floats = [value for value in row if isinstance(value, float)]
        return [
            (value is not None, 0 if isinstance(value, float) else value)
            for value in row
        ], floats

    return sorted(rows, key=sort_key)


def _close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-7)
    return left == right and type(left) is type(right)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match in value and Python type, ignoring row order and comparing floats with a tolerance."""
    actual, expected = _sort_rows(map(tuple, actual)), _sort_rows(map(tuple, expected))
    mismatches = [
        (left, right)
        for left, right in zip(actual, expected)
        if not all(map(_close, left, right))
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} of {len(expected)} rows differ, first: {mismatches[0]}"
    assert len(actual) == len(expected)


@cache
def _connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def run_sql(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the input tables in ``folder`` and return its column names and rows."""
    result = _connect_duckdb(folder).execute(sql)
    return [column[0] for column in result.description], result.fetchall()


def assert_matches_sql(df: DataFrame, sql: str, folder: str) -> None:
    columns, rows = run_sql(sql, folder)
    assert df.columns == columns
    assert_same_rows(df.collect(), rows)


def count_file_scans(df: DataFrame, path: str) -> int:
    """Count the file scans in the query plan whose location contains ``path``."""
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    return sum(
        line.startswith("Location:") and path in line
        for line in plan.getvalue().splitlines()
    )


def evaluate(
    spark: SparkSession,
    expression: Column,
    values: Sequence[object],
    dtype: str = "string",
) -> list:
    """Evaluate an expression on a ``value`` column built from ``values`` and return the results in input order."""
    df = create_literal_df(spark, f"position int, value {dtype}", enumerate(values))
    return [result for _, result in sorted(df.select("position", expression).collect())]


def write_text(path: Path, text: str, encoding: str = "utf-8") -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode(encoding))
    return str(path)
