"""DataFrame utilities shared across jobs."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from costloom.errors import SourceError
from costloom.functions.numbers import to_double


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def create_literal_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence[object]] = ()
) -> DataFrame:
    """Create a small DataFrame from literal rows and a DDL ``schema``.

    Unlike ``createDataFrame``, this starts no Python workers, and the planner knows that it is small.
    """
    column_names = StructType.fromDDL(schema).names
    records = [dict(zip(column_names, row, strict=True)) for row in rows]
    records_array = F.from_json(
        F.lit(json.dumps(records, default=str)),
        f"array<struct<{schema}>>",
        {"mode": "FAILFAST"},
    )
    df = spark.range(1, numPartitions=1).select(F.inline(records_array))
    return df if records else df.limit(0)


def cross_join_periods(df: DataFrame, periods: DataFrame) -> DataFrame:
    """Cross join ``df`` with the distinct ``period_id`` values in ``periods`` (at most 13 per year)."""
    period_ids = periods.select("period_id").distinct().agg(F.collect_list("period_id"))
    return df.withColumn("period_id", period_ids.scalar()).withColumn(
        "period_id", F.explode("period_id")
    )


def decimal_columns(df: DataFrame) -> list[str]:
    return [name for name, dtype in df.dtypes if dtype.startswith("decimal")]


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double. Intended as the final step before display."""
    return df.withColumns({name: to_double(name) for name in decimal_columns(df)})


def require_columns(df: DataFrame, columns: Iterable[str], source: str) -> None:
    """Raise ``SourceError`` if ``df`` is missing any of ``columns``, ignoring case."""
    missing = sorted(
        {name.lower() for name in columns} - {name.lower() for name in df.columns}
    )
    if missing:
        raise SourceError(f"{source} lacks required columns: {', '.join(missing)}")


def malformed_row_conditions(df: DataFrame) -> dict[str, Column]:
    """Return the condition that flags CSV rows with more fields than the header, as their values may be misaligned."""
    return (
        {"SURPLUS_CELLS": F.col("has_surplus_cells")}
        if "has_surplus_cells" in df.columns
        else {}
    )
