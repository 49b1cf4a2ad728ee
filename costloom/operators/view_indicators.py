"""Build the result tables for view facts. Costs are pre-allocated by the source, so these are simple sums.

Views have no budgets, volumes or shared services; columns that depend on those are omitted
here and stored as null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costloom.functions.numbers import to_double
from costloom.operators.indicators import profitability_ratios
from costloom.operators.view_facts import POOL_CODE
from costloom.operators.views import (
    COST_CENTRE_COST,
    DIRECT_ALLOCATION,
    INDIRECT_ALLOCATION,
    SERVICE_REVENUE,
    View,
    is_in_views,
)

PREALLOCATED = "PREALLOCATED_VIEW"

_ALLOCATIONS = (DIRECT_ALLOCATION, INDIRECT_ALLOCATION)


def _amount_for_views(*views: View) -> Column:
    return F.when(is_in_views(views), F.col("amount_source")).otherwise(0)


def sum_in_base_currency(
    facts: DataFrame, keys: Sequence[str], **amounts: Column
) -> DataFrame:
    """Sum source amounts exactly per exchange rate, then convert to base currency and total by ``keys``.

    Converting each fact first would leave floating-point residuals where amounts cancel, and a
    residual in a net position or a divisor raises false alerts.
    """
    per_rate = facts.groupBy(*keys, "fx_rate").agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )
    return per_rate.groupBy(*keys).agg(
        *(F.sum(to_double(name) * F.col("fx_rate")).alias(name) for name in amounts)
    )


def view_centre_indicators(facts: DataFrame) -> DataFrame:
    """Compute the total cost per centre and year."""
    costs = facts.filter(is_in_views([COST_CENTRE_COST]))
    totals = sum_in_base_currency(
        costs, ["centre_code", "period_id"], total_direct_cost=F.col("amount_source")
    )
    return totals.withColumns(
        {"allocated_ssc_cost": F.lit(0.0), "total_occ_cost": F.col("total_direct_cost")}
    )


def view_allocations(facts: DataFrame) -> DataFrame:
    """Aggregate the source's allocations into centre-to-service rows, attributing indirect ones to the cost pool."""
    allocations = facts.filter(is_in_views(_ALLOCATIONS)).withColumns(
        {
            "source_occ": F.coalesce("centre_code", F.lit(POOL_CODE)),
            "destination_psl": F.col("service_code"),
        }
    )
    totals = sum_in_base_currency(
        allocations,
        ["source_occ", "destination_psl", "period_id"],
        direct_allocated_cost=_amount_for_views(DIRECT_ALLOCATION),
        indirect_allocated_cost=_amount_for_views(INDIRECT_ALLOCATION),
        total_allocated_cost=F.col("amount_source"),
    )
    return totals.withColumns(
        {"driver_code": F.lit(PREALLOCATED), "allocation_pct": F.lit(100)}
    )


def view_service_indicators(facts: DataFrame) -> DataFrame:
    """Compute cost, revenue, margin and cost recovery per service and year."""
    amount = F.col("amount_source")
    totals = sum_in_base_currency(
        facts.filter(is_in_views([*_ALLOCATIONS, SERVICE_REVENUE])),
        ["service_code", "period_id"],
        direct_allocated_cost=_amount_for_views(DIRECT_ALLOCATION),
        indirect_allocated_cost=_amount_for_views(INDIRECT_ALLOCATION),
        total_attributed_cost=_amount_for_views(*_ALLOCATIONS),
        actual_revenue=_amount_for_views(SERVICE_REVENUE),
        service_net_position=F.when(is_in_views([SERVICE_REVENUE]), amount).otherwise(
            -amount
        ),
    )
    return totals.withColumns(profitability_ratios())
