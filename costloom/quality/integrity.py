"""Validate the store's tables for key uniqueness, referential integrity and consistent totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costloom.functions.numbers import is_within_tolerance
from costloom.operators.frames import create_literal_df, union_all
from costloom.quality.constraints import (
    CheckConstraint,
    ForeignKey,
    count_check_violations,
    find_orphan_keys,
)
from costloom.settings import SEVERITIES
from costloom.sources.outputs import (
    ALL_TABLES,
    LOADED_TABLES,
    RESULT_TABLES,
    VIEW_FACTS,
)
from costloom.sources.store import Store
from costloom.sources.table import Table

_CENTRE_COLUMNS = {
    "cost_centres": ["parent_code"],
    "cost_facts": ["entity_code"],
    "cost_budgets": ["entity_code"],
    "view_facts": ["centre_code"],
    "shared_allocation": ["source_ssc", "destination_occ"],
    "service_allocation": ["source_occ"],
    "centre_indicators": ["centre_code"],
}
_SERVICE_COLUMNS = {
    "revenue_facts": ["entity_code"],
    "revenue_budgets": ["entity_code"],
    "activity_volumes": ["service_code"],
    "view_facts": ["service_code"],
    "service_allocation": ["destination_psl"],
    "service_indicators": ["service_code"],
}
_PERIOD_COLUMNS = {
    table.name: ["period_id"] for table in (*LOADED_TABLES, VIEW_FACTS, *RESULT_TABLES)
}
_FOREIGN_KEY_COLUMNS = {
    "cost_centres": _CENTRE_COLUMNS,
    "service_lines": _SERVICE_COLUMNS,
    "reporting_periods": _PERIOD_COLUMNS,
}
STORE_FOREIGN_KEYS = tuple(
    ForeignKey(table, column, master)
    for master, tables in _FOREIGN_KEY_COLUMNS.items()
    for table, columns in tables.items()
    for column in columns
)


def store_check_constraints() -> tuple[CheckConstraint, ...]:
    allocated_cost = F.col("direct_allocated_cost") + F.col("indirect_allocated_cost")
    centre_cost = F.col("total_direct_cost") + F.col("allocated_ssc_cost")
    is_valid_month = F.when(
        F.col("granularity") == "YEAR", F.isnull("month")
    ).otherwise(F.col("month").between(1, 12))
    return (
        CheckConstraint(
            "known_tier", "cost_centres", F.col("tier").isin("SSC", "OCC", "POOL")
        ),
        CheckConstraint(
            "known_centre_type",
            "cost_centres",
            F.col("centre_type").isin("SUPPORT", "OPERATIONAL", "POOL"),
        ),
        CheckConstraint(
            "percentage_in_range",
            "allocation_rules",
            F.expr("allocation_pct > 0 AND allocation_pct <= 100"),
        ),
        CheckConstraint("rate_positive", "fx_rates", F.col("rate") > 0),
        CheckConstraint("month_fits_granularity", "reporting_periods", is_valid_month),
        CheckConstraint("cost_not_negative", "cost_facts", F.col("amount_base") >= 0),
        CheckConstraint(
            "volume_not_negative", "activity_volumes", F.col("volume_units") >= 0
        ),
        CheckConstraint(
            "view_cost_not_negative",
            "view_facts",
            F.col("amount_base") >= 0,
            "measure_type <> 'SERVICE_REVENUE'",
        ),
        CheckConstraint(
            "allocation_adds_up",
            "service_allocation",
            is_within_tolerance("total_allocated_cost", allocated_cost),
        ),
        CheckConstraint(
            "centre_adds_up",
            "centre_indicators",
            is_within_tolerance("total_occ_cost", centre_cost),
        ),
        CheckConstraint(
            "net_adds_up",
            "service_indicators",
            is_within_tolerance(
                "service_net_position", F.col("actual_revenue") - allocated_cost
            ),
        ),
        CheckConstraint(
            "known_severity", "alerts", F.col("severity").isin(*SEVERITIES)
        ),
    )


def _count_duplicate_rows(table: Table, df: DataFrame) -> DataFrame:
    duplicate_counts = (
        df.groupBy(*table.key)
        .agg((F.count("*") - 1).alias("rows_failed"))
        .filter("rows_failed > 0")
    )
    return duplicate_counts.select(
        F.lit(table.name).alias("table_name"),
        F.lit("unique_key").alias("check_name"),
        "rows_failed",
    )


def check_store(store: Store) -> DataFrame:
    """Return the failed row count for each check on every non-empty table.

    If a master table is empty, all rows that reference it fail the foreign key check.
    """
    non_empty_tables = [table for table in ALL_TABLES if not store.is_empty(table)]
    table_dfs = {table.name: store.read(table) for table in non_empty_tables}
    keyed_tables = [table for table in non_empty_tables if table.key]
    foreign_keys = [key for key in STORE_FOREIGN_KEYS if key.table in table_dfs]
    check_constraints = [
        constraint
        for constraint in store_check_constraints()
        if constraint.table in table_dfs
    ]

    default_counts = [(table.name, "unique_key", 0) for table in keyed_tables]
    default_counts += [(key.table, f"known_{key.column}", 0) for key in foreign_keys]
    results = [
        create_literal_df(
            store.spark,
            "table_name string, check_name string, rows_failed bigint",
            default_counts,
        )
    ]
    results += [
        _count_duplicate_rows(table, table_dfs[table.name]) for table in keyed_tables
    ]
    if foreign_keys:
        master_dfs = {
            table.name: store.read(table)
            for table in ALL_TABLES
            if table.name in _FOREIGN_KEY_COLUMNS
        }
        orphan_counts = find_orphan_keys(table_dfs | master_dfs, foreign_keys).select(
            F.col("child_table").alias("table_name"),
            F.concat(F.lit("known_"), "child_column").alias("check_name"),
            F.col("row_count").alias("rows_failed"),
        )
        results.append(orphan_counts)
    if check_constraints:
        results.append(count_check_violations(table_dfs, check_constraints))
    return (
        union_all(results)
        .groupBy("table_name", "check_name")
        .agg(F.sum("rows_failed").alias("rows_failed"))
    )
