"""Helpers for conditional expressions and literal map lookups."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return F.col(column) if isinstance(column, str) else column


def is_true(condition: Column) -> Column:
    """Treat a null condition as false, so that negating the result also matches nulls."""
    return condition.eqNullSafe(True)


def first_matching_condition(conditions: Mapping[str, Column]) -> Column:
    """Return the name of the first true condition, or null if none match."""
    return F.coalesce(
        *(F.when(condition, name) for name, condition in conditions.items())
    )


def map_lookup(key: ColumnOrName, mapping: Mapping[object, object]) -> Column:
    """Look up ``key`` in a small dictionary, returning null if it is missing."""
    entries = [F.lit(element) for entry in mapping.items() for element in entry]
    return F.try_element_at(F.create_map(entries), key)
