"""Table definition: schema, natural key and partitioning."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from costloom.functions.periods import year_of
from costloom.operators.frames import require_columns


@dataclass(frozen=True, eq=False)
class Table:
    """A table whose schema is defined by ``ddl``.

    ``year_from`` names a column whose values start with a year; the store partitions by that year.
    ``split_by`` names a low-cardinality partition column, so a scan for one value skips the other
    files. ``grows`` marks a table that grows with transaction volume; upserts never rewrite it.
    """

    name: str
    ddl: str
    key: Sequence[str] = ()
    year_from: str | None = None
    split_by: str | None = None
    grows: bool = False

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    @cached_property
    def columns(self) -> dict[str, str]:
        """Column names mapped to their data types, in schema order."""
        return {field.name: field.dataType.simpleString() for field in self.schema}

    def year(self) -> Column:
        return year_of(F.col(self.year_from).cast("string"))

    def filing(self) -> dict[str, Column]:
        """Return partition expressions by column name, or an empty dict if the table is unpartitioned."""
        if self.year_from:
            return {"year": self.year()}
        return {"part": F.col(self.split_by)} if self.split_by else {}

    def typed(self, df: DataFrame) -> DataFrame:
        """Select, reorder and cast columns to match the table's schema. ``df`` must contain all of them."""
        require_columns(df, self.columns, f"The input for {self.name}")
        return df.to(self.schema)

    def padded(self, df: DataFrame) -> DataFrame:
        """Like ``typed``, but fill columns missing from ``df`` with nulls."""
        existing_columns = {name.lower() for name in df.columns}
        null = F.lit(None)
        return self.typed(
            df.withColumns(
                {name: null for name in self.columns if name not in existing_columns}
            )
        )
