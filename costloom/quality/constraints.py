"""Validate constraints that Parquet does not enforce: foreign keys, check constraints and unique keys.

Constraints are plain dataclasses. Each check looks up its tables by name in a mapping of DataFrames.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costloom.functions.columns import is_true
from costloom.functions.numbers import parse_decimal
from costloom.functions.periods import is_month
from costloom.operators.frames import union_all
from costloom.operators.mappings import NATURES
from costloom.settings import DEFAULTS, Settings

MASTER_KEYS = {
    "cost_centres": "centre_code",
    "service_lines": "service_code",
    "reporting_periods": "period_id",
}


@dataclass(frozen=True)
class ForeignKey:
    """Require ``column`` to be null or a key of ``master`` in ``table`` rows matching the SQL predicate ``where``."""

    table: str
    column: str
    master: str
    where: str = "true"


@dataclass(frozen=True, eq=False)
class CheckConstraint:
    """Require ``condition`` in ``table`` rows matching the SQL predicate ``where``. A null result is a violation."""

    name: str
    table: str
    condition: Column
    where: str = "true"


@dataclass(frozen=True)
class SourceKey:
    """Require a table's ``source_row_id`` to be unique within each source system.

    ``value`` is the column that may change when a row is redelivered. ``system`` sets the source
    system for a table without a ``source_system`` column.
    """

    table: str
    value: str
    system: str | None = None


Constraint = TypeVar("Constraint", ForeignKey, CheckConstraint)

_CENTRE_FACT_FILTER = "fact_type IN ('COST', 'COST_BUDGET')"
_SERVICE_FACT_FILTER = "fact_type NOT IN ('COST', 'COST_BUDGET')"

INPUT_FOREIGN_KEYS = (
    ForeignKey("booked_facts", "entity_code", "cost_centres", _CENTRE_FACT_FILTER),
    ForeignKey("booked_facts", "entity_code", "service_lines", _SERVICE_FACT_FILTER),
    ForeignKey("activity_lines", "service_code", "service_lines"),
    ForeignKey("allocation_rules", "source_code", "cost_centres"),
    ForeignKey("allocation_rules", "destination_code", "cost_centres", "phase = 1"),
    ForeignKey("allocation_rules", "destination_code", "service_lines", "phase = 2"),
    ForeignKey(
        "ledger_mappings", "target_code", "cost_centres", "mapping_kind = 'CENTRE'"
    ),
    ForeignKey(
        "ledger_mappings", "target_code", "service_lines", "mapping_kind = 'SERVICE'"
    ),
    ForeignKey("cost_centres", "parent_code", "cost_centres"),
)


def input_check_constraints() -> tuple[CheckConstraint, ...]:
    has_valid_nature = F.upper("target_nature").isin(*NATURES)
    is_cost_category = F.col("category_type").isin("DIRECT_COST", "INDIRECT_COST")
    return (
        CheckConstraint("rate_positive", "fx_quotes", F.col("rate") > 0),
        CheckConstraint(
            "volume_not_negative", "activity_lines", parse_decimal("volume_units") >= 0
        ),
        CheckConstraint("activity_month", "activity_lines", is_month("period_id")),
        CheckConstraint("budget_month", "budget_lines", is_month("period_id")),
        CheckConstraint(
            "budget_amount", "budget_lines", parse_decimal("amount_source").isNotNull()
        ),
        CheckConstraint(
            "mapping_nature",
            "ledger_mappings",
            has_valid_nature,
            "mapping_kind = 'ACCOUNT'",
        ),
        CheckConstraint(
            "cost_not_negative",
            "booked_facts",
            F.col("amount") >= 0,
            "fact_type = 'COST'",
        ),
        CheckConstraint(
            "cost_category_type", "booked_facts", is_cost_category, _CENTRE_FACT_FILTER
        ),
    )


def input_keys(settings: Settings = DEFAULTS) -> tuple[SourceKey, ...]:
    return (
        SourceKey("ledger_entries", "amount_source", settings.ledger_system),
        SourceKey("budget_lines", "amount_source"),
        SourceKey("activity_lines", "volume_units"),
    )


def _group_by_table(
    constraints: Iterable[Constraint],
) -> Iterable[tuple[str, list[Constraint]]]:
    groups = defaultdict(list)
    for constraint in constraints:
        groups[constraint.table].append(constraint)
    return groups.items()


def find_orphan_keys(
    tables: Mapping[str, DataFrame], foreign_keys: Sequence[ForeignKey]
) -> DataFrame:
    """Return foreign key values missing from their master tables, with row counts. Each table is scanned once."""

    def build_reference_struct(key: ForeignKey) -> Column:
        return F.struct(
            F.lit(key.table).alias("child_table"),
            F.lit(key.column).alias("child_column"),
            F.lit(key.master).alias("parent_table"),
            F.when(F.expr(key.where), F.col(key.column)).alias("missing_code"),
        )

    def select_master_keys(master: str) -> DataFrame:
        return tables[master].select(
            F.lit(master).alias("master"),
            F.col(MASTER_KEYS[master]).alias("known_code"),
        )

    references = union_all(
        tables[table].select(F.inline(F.array(*map(build_reference_struct, keys))))
        for table, keys in _group_by_table(foreign_keys)
    )
    reference_counts = (
        references.filter("missing_code IS NOT NULL")
        .groupBy(references.columns)
        .agg(F.count("*").alias("row_count"))
    )
    master_keys = union_all(
        map(select_master_keys, sorted({key.master for key in foreign_keys}))
    )
    # An anti join would be pushed below the aggregation, joining every row instead of each distinct code.
    joined_df = reference_counts.join(
        master_keys,
        F.expr("master = parent_table AND known_code = missing_code"),
        "left",
    )
    return joined_df.filter("known_code IS NULL").select(reference_counts.columns)


def count_check_violations(
    tables: Mapping[str, DataFrame], constraints: Sequence[CheckConstraint]
) -> DataFrame:
    """Count the checked and failed rows for each constraint. Each table is scanned once."""

    def build_counts_struct(constraint: CheckConstraint) -> Column:
        is_applicable = F.expr(constraint.where)
        return F.struct(
            F.lit(constraint.table).alias("table_name"),
            F.lit(constraint.name).alias("check_name"),
            F.count_if(is_applicable).alias("rows_checked"),
            F.count_if(is_applicable & ~is_true(constraint.condition)).alias(
                "rows_failed"
            ),
        )

    table_results = (
        tables[table].agg(F.array(*map(build_counts_struct, checks)).alias("results"))
        for table, checks in _group_by_table(constraints)
    )
    return union_all(table_results).select(F.inline("results"))


def find_duplicate_keys(
    tables: Mapping[str, DataFrame], keys: Sequence[SourceKey]
) -> DataFrame:
    """Return duplicate source row IDs with their row counts and distinct value counts."""
    id_as_string = F.col("source_row_id").cast("string")

    def find_table_duplicates(key: SourceKey) -> DataFrame:
        df = tables[key.table]
        if key.system is not None:
            df = df.withColumn("source_system", F.lit(key.system))
        return (
            df.filter(F.isnotnull("source_system") & (id_as_string != ""))
            .groupBy("source_row_id", "source_system", key.value)
            .count()
            .groupBy("source_row_id", "source_system")
            .agg(
                F.sum("count").alias("row_count"), F.count("*").alias("distinct_values")
            )
            .filter("row_count > 1")
            .select(
                F.lit(key.table).alias("table_name"),
                "source_system",
                id_as_string,
                "row_count",
                "distinct_values",
            )
        )

    return union_all(map(find_table_duplicates, keys))
