"""Variance, margin, recovery and year-to-date indicators per centre or service and period."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costloom.functions.numbers import (
    to_money,
    percent,
    safe_divide,
    sum_money,
    sum_money_columns,
)
from costloom.functions.periods import year_of
from costloom.operators.frames import union_all

# Measures are additive across periods. Ratios are not, and must be recomputed from the summed measures.
CENTRE_MEASURES = (
    "total_direct_cost",
    "allocated_ssc_cost",
    "total_occ_cost",
    "budget_direct",
    "cost_variance_abs",
)
SERVICE_MONEY = (
    "direct_allocated_cost",
    "indirect_allocated_cost",
    "total_attributed_cost",
    "actual_revenue",
    "budgeted_revenue",
)
SERVICE_MEASURES = (*SERVICE_MONEY, "activity_volume", "service_net_position")


def centre_ratios() -> dict[str, Column]:
    """Return the ratios derived from ``CENTRE_MEASURES``; each is null when its denominator is zero."""
    return {
        "cost_variance_pct": percent("cost_variance_abs", "budget_direct"),
        "overhead_share_pct": percent("allocated_ssc_cost", "total_occ_cost"),
    }


def profitability_ratios() -> dict[str, Column]:
    """Return the ratios derived from service cost and revenue alone; each is null when its denominator is zero."""
    return {
        "analytical_margin_pct": percent("service_net_position", "actual_revenue"),
        "cost_recovery_ratio": safe_divide("actual_revenue", "total_attributed_cost"),
    }


def service_ratios() -> dict[str, Column]:
    """Return all ratios derived from ``SERVICE_MEASURES``."""
    return {
        **profitability_ratios(),
        "revenue_variance_pct": percent(
            F.col("actual_revenue") - F.col("budgeted_revenue"), "budgeted_revenue"
        ),
        "cost_efficiency_index": safe_divide(
            "total_attributed_cost", "activity_volume"
        ),
    }


def _ytd_budget_ratio(actual_col: str, budget_col: str, entity_col: str) -> Column:
    """Divide year-to-date actuals by year-to-date budget for each entity."""
    year_window = Window.partitionBy(entity_col, year_of("period_id")).orderBy(
        "period_id"
    )
    ytd_window = year_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return safe_divide(
        F.sum(actual_col).over(ytd_window), F.sum(budget_col).over(ytd_window)
    )


def centre_indicators(centre_costs: DataFrame) -> DataFrame:
    """Return budget variance, overhead share, budget consumption and cost concentration per centre and period.

    Expects the output of ``compute_operating_costs``.
    """
    variance = to_money(F.col("total_direct_cost") - F.col("budget_direct"))
    return centre_costs.withColumn("cost_variance_abs", variance).select(
        "centre_code",
        "period_id",
        *CENTRE_MEASURES,
        *(expr.alias(name) for name, expr in centre_ratios().items()),
        _ytd_budget_ratio("total_direct_cost", "budget_direct", "centre_code").alias(
            "budget_consumption_ytd"
        ),
        "top_cost_category_share",
    )


def service_indicators(totals: DataFrame, service_allocation: DataFrame) -> DataFrame:
    """Compute profitability for each service and period with allocated cost or revenue.

    A budget or volume alone does not produce a row.
    """
    service_totals = totals.filter(
        "coalesce(revenue, revenue_budget, volume) IS NOT NULL"
    )
    allocated_costs = service_allocation.withColumnRenamed(
        "destination_psl", "entity_code"
    )
    cost = to_money(F.col("direct_allocated_cost") + F.col("indirect_allocated_cost"))
    return (
        union_all([service_totals, allocated_costs])
        .groupBy(F.col("entity_code").alias("service_code"), "period_id")
        .agg(
            *sum_money_columns("direct_allocated_cost", "indirect_allocated_cost"),
            sum_money("revenue").alias("actual_revenue"),
            sum_money("revenue_budget").alias("budgeted_revenue"),
            sum_money("volume").alias("activity_volume"),
            (F.count("source_occ") + F.count("revenue")).alias("cost_or_revenue_rows"),
        )
        .filter("cost_or_revenue_rows > 0")
        .withColumns(
            {
                "total_attributed_cost": cost,
                "service_net_position": to_money(F.col("actual_revenue") - cost),
            }
        )
        .select(
            "service_code",
            "period_id",
            *SERVICE_MEASURES,
            *(expr.alias(name) for name, expr in service_ratios().items()),
            _ytd_budget_ratio(
                "actual_revenue", "budgeted_revenue", "service_code"
            ).alias("revenue_budget_achievement_ytd"),
        )
    )
