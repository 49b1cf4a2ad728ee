"""Two-phase cost allocation: shared-service centres to operating centres, then operating centres to services.

Facts are aggregated first. Every step after ``aggregate_period_totals`` works on one row per entity
and period, regardless of fact volume or skew.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costloom.functions.columns import ColumnOrName
from costloom.functions.numbers import (
    to_money,
    percent_or_zero,
    sum_money,
    sum_money_or_null,
)
from costloom.operators.frames import union_all

ACTIVE = "ACTIVE"

# Maximum deviation of a source's total allocation from 100, in percentage points.
BALANCE_TOLERANCE = Decimal("0.001")


def find_unbalanced_sources(rules: DataFrame) -> DataFrame:
    """Return the sources whose percentages do not sum to 100 within a rule set and phase."""
    return (
        rules.groupBy("rule_set", "phase", "source_code")
        .agg(
            F.count("*").alias("rule_count"), F.sum("allocation_pct").alias("total_pct")
        )
        .filter(F.abs(F.col("total_pct") - 100) > BALANCE_TOLERANCE)
    )


def get_phase_rules(rules: DataFrame, rule_set: str, phase: int) -> DataFrame:
    """Return one phase of a rule set, adding each percentage as an exact decimal fraction in ``share``."""
    share = (F.col("allocation_pct") / 100).cast("decimal(7,6)")
    phase_rules = rules.filter(
        (F.col("rule_set") == rule_set) & (F.col("phase") == phase)
    )
    return phase_rules.select(
        "source_code",
        "destination_code",
        "driver_code",
        "allocation_pct",
        share.alias("share"),
    )


def _apply_share(amount_col: str) -> Column:
    return to_money(F.col(amount_col) * F.col("share"))


def _value_for_fact_type(fact_type: str, value_col: str = "amount") -> Column:
    return F.when(F.col("fact_type") == fact_type, F.col(value_col))


def aggregate_direct_cost_and_budget(
    facts: DataFrame, period: ColumnOrName = "period_id"
) -> DataFrame:
    """Sum ``actual`` direct cost and its ``budget`` per centre and ``period``. Supports batch and streaming input."""
    return (
        facts.filter(
            "category_type = 'DIRECT_COST' AND fact_type IN ('COST', 'COST_BUDGET')"
        )
        .groupBy(F.col("entity_code").alias("centre_code"), period)
        .agg(
            sum_money(_value_for_fact_type("COST")).alias("actual"),
            sum_money(_value_for_fact_type("COST_BUDGET")).alias("budget"),
        )
    )


def aggregate_period_totals(
    facts: DataFrame, centres: DataFrame, concentration: bool = True
) -> DataFrame:
    """Aggregate measures per centre or service and period, and add the centre ``tier``.

    A measure with no facts is null. Facts are aggregated by type before pivoting, so each fact
    updates two sums instead of six. The top category's cost share also requires grouping by
    category; if ``concentration`` is false, that grouping is skipped and the share is null.
    """
    cost = _value_for_fact_type("COST")
    category_keys = (
        [_value_for_fact_type("COST", "category_code")] if concentration else []
    )
    top_share = (
        percent_or_zero(F.max(cost), F.sum(cost))
        if concentration
        else F.lit(None).cast("double")
    )
    totals_by_type = facts.groupBy(
        "entity_code", "period_id", "fact_type", *category_keys
    ).agg(
        F.sum("amount").alias("amount"),
        F.sum(F.when(F.col("category_type") == "DIRECT_COST", F.col("amount"))).alias(
            "direct_amount"
        ),
    )
    totals = totals_by_type.groupBy("entity_code", "period_id").agg(
        sum_money_or_null(cost).alias("cost"),
        sum_money_or_null(_value_for_fact_type("COST", "direct_amount")).alias(
            "direct_cost"
        ),
        sum_money_or_null(_value_for_fact_type("COST_BUDGET", "direct_amount")).alias(
            "direct_budget"
        ),
        sum_money_or_null(_value_for_fact_type("REVENUE")).alias("revenue"),
        sum_money_or_null(_value_for_fact_type("REVENUE_BUDGET")).alias(
            "revenue_budget"
        ),
        sum_money_or_null(_value_for_fact_type("VOLUME")).alias("volume"),
        top_share.alias("top_cost_category_share"),
    )
    return totals.join(
        centres.select(F.col("centre_code").alias("entity_code"), "tier"),
        "entity_code",
        "left",
    )


def allocate_shared_costs(totals: DataFrame, rules: DataFrame) -> DataFrame:
    """Phase 1: allocate each shared-service centre's total cost using rules from ``get_phase_rules``."""
    shared_costs = totals.filter("tier = 'SSC' AND cost IS NOT NULL")
    return shared_costs.join(
        rules, F.col("entity_code") == F.col("source_code")
    ).select(
        F.col("source_code").alias("source_ssc"),
        F.col("destination_code").alias("destination_occ"),
        "period_id",
        "driver_code",
        "allocation_pct",
        F.col("cost").alias("source_ssc_cost"),
        _apply_share("cost").alias("allocated_indirect_cost"),
    )


def compute_operating_costs(
    totals: DataFrame, shared_allocation: DataFrame
) -> DataFrame:
    """Sum direct and allocated cost for each operating centre and period that has direct cost or budget."""
    direct_costs = totals.filter(
        "tier = 'OCC' AND coalesce(direct_cost, direct_budget) IS NOT NULL"
    )
    allocated_costs = shared_allocation.withColumnRenamed(
        "destination_occ", "entity_code"
    )
    return (
        union_all([direct_costs, allocated_costs])
        .groupBy(F.col("entity_code").alias("centre_code"), "period_id")
        .agg(
            sum_money("direct_cost").alias("total_direct_cost"),
            sum_money("allocated_indirect_cost").alias("allocated_ssc_cost"),
            sum_money("direct_budget").alias("budget_direct"),
            F.max("top_cost_category_share").alias("top_cost_category_share"),
            F.count("tier").alias("own_rows"),
        )
        .filter("own_rows > 0")
        .withColumn(
            "total_occ_cost",
            to_money(F.col("total_direct_cost") + F.col("allocated_ssc_cost")),
        )
        .drop("own_rows")
    )


def allocate_to_services(centre_costs: DataFrame, rules: DataFrame) -> DataFrame:
    """Phase 2: allocate each operating centre's direct and indirect cost using rules from ``get_phase_rules``."""
    direct = _apply_share("total_direct_cost")
    indirect = _apply_share("allocated_ssc_cost")
    return centre_costs.join(
        rules, F.col("centre_code") == F.col("source_code")
    ).select(
        F.col("source_code").alias("source_occ"),
        F.col("destination_code").alias("destination_psl"),
        "period_id",
        "driver_code",
        "allocation_pct",
        direct.alias("direct_allocated_cost"),
        indirect.alias("indirect_allocated_cost"),
        to_money(direct + indirect).alias("total_allocated_cost"),
    )
