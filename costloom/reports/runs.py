"""Control totals and restatements for analytical runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costloom.functions.numbers import sum_money_columns
from costloom.operators.frames import union_all


def compute_result_control_totals(
    shared_allocation: DataFrame,
    service_allocation: DataFrame,
    centres: DataFrame,
    services: DataFrame,
    alerts: DataFrame,
) -> DataFrame:
    """Compute per-period row counts for the five result tables, plus cost and revenue totals from the indicators.

    Each table's rows are counted using a key column that appears in no other table.
    """
    return (
        union_all([shared_allocation, service_allocation, centres, services, alerts])
        .groupBy("period_id")
        .agg(
            F.count("source_ssc").alias("phase1_rows"),
            F.count("source_occ").alias("phase2_rows"),
            F.count("centre_code").alias("centre_rows"),
            F.count("service_code").alias("service_rows"),
            F.count("rule_name").alias("alert_rows"),
            *sum_money_columns(
                "total_occ_cost", "total_attributed_cost", "actual_revenue"
            ),
        )
    )


def compute_restatements(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare net position and budget achievement for each service and period in ``after`` with the previous values."""
    join_keys = ["service_code", "period_id"]
    previous = before.withColumn("was_stored", F.lit(True))
    return (
        after.alias("after")
        .join(previous.alias("before"), join_keys, "left")
        .select(
            *join_keys,
            F.isnull("was_stored").alias("is_new"),
            F.col("before.service_net_position").alias("net_before"),
            F.col("after.service_net_position").alias("net_after"),
            F.col("before.revenue_budget_achievement_ytd").alias(
                "achievement_ytd_before"
            ),
            F.col("after.revenue_budget_achievement_ytd").alias(
                "achievement_ytd_after"
            ),
        )
    )
