"""Cost allocation reports: source-to-destination flows, reconciliation and rule set comparison."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costloom.functions.numbers import (
    is_within_tolerance,
    to_money,
    percent,
    safe_divide,
    sum_money,
    sum_money_columns,
)
from costloom.functions.periods import reporting_year
from costloom.operators.allocation import get_phase_rules
from costloom.operators.cost_model import CostModel
from costloom.operators.frames import union_all
from costloom.reports.scope import (
    ENGLISH,
    FRENCH,
    get_centre_labels,
    get_service_labels,
)

_ALLOCATED_COST_COLUMNS = (
    "direct_allocated_cost",
    "indirect_allocated_cost",
    "total_allocated_cost",
)


def _cost_sums() -> list[Column]:
    return [
        sum_money(name).alias(name.replace("_allocated", ""))
        for name in _ALLOCATED_COST_COLUMNS
    ]


def label_shared_allocation(
    shared_allocation: DataFrame, centres: DataFrame, language: str = FRENCH
) -> DataFrame:
    """Add source and destination centre names to phase-1 rows; null for centres missing from the master data."""
    centre_labels = get_centre_labels(centres, language)
    return (
        shared_allocation.join(
            centre_labels.toDF("source_ssc", "source_name"), "source_ssc", "left"
        )
        .join(
            centre_labels.toDF("destination_occ", "destination_name"),
            "destination_occ",
            "left",
        )
        .select(
            "source_ssc",
            "destination_occ",
            "period_id",
            "source_name",
            "destination_name",
            "driver_code",
            "allocation_pct",
            "source_ssc_cost",
            "allocated_indirect_cost",
        )
    )


def label_service_allocation(
    service_allocation: DataFrame,
    centres: DataFrame,
    services: DataFrame,
    language: str = ENGLISH,
) -> DataFrame:
    """Add centre and service labels to phase-2 rows, dropping rows with an unknown centre or service."""
    sources = get_centre_labels(centres, language).withColumnRenamed(
        "centre_code", "source_occ"
    )
    destinations = get_service_labels(services, language).withColumnRenamed(
        "service_code", "destination_psl"
    )
    labelled_allocation = service_allocation.join(destinations, "destination_psl").join(
        sources, "source_occ"
    )
    label_cols = (*sources.columns, *destinations.columns)
    return labelled_allocation.select(
        *label_cols,
        "period_id",
        "driver_code",
        "allocation_pct",
        *_ALLOCATED_COST_COLUMNS,
    )


def allocation_mix(
    service_allocation: DataFrame, services: DataFrame, language: str = FRENCH
) -> DataFrame:
    """Break down each service's annual cost into direct and indirect amounts and percentages."""
    return (
        service_allocation.groupBy(
            reporting_year(), F.col("destination_psl").alias("service_code")
        )
        .agg(*_cost_sums())
        .join(get_service_labels(services, language), "service_code")
        .select(
            "reporting_year",
            "service_code",
            "service_category",
            "service_name",
            "direct_cost",
            "indirect_cost",
            "total_cost",
            percent("direct_cost", "total_cost").alias("direct_pct"),
            percent("indirect_cost", "total_cost").alias("indirect_pct"),
        )
    )


def build_allocation_matrix(labelled_allocation: DataFrame) -> DataFrame:
    """Sum direct, indirect and total cost from ``label_service_allocation`` by category and service name."""
    return labelled_allocation.groupBy("service_category", "service_name").agg(
        *_cost_sums()
    )


def build_flow_links(
    labelled_allocation: DataFrame,
    measure: str = "total_allocated_cost",
    root: str = "Total Allocated Cost",
) -> DataFrame:
    """Build flow links (total -> centre -> category -> service) from ``label_service_allocation`` output."""
    centre, category, service = node_cols = (
        "centre_name",
        "service_category",
        "service_name",
    )
    links = labelled_allocation.groupingSets(
        [[centre], [centre, category], [category, service]], *node_cols
    ).agg(
        (3 - F.grouping(category) - F.grouping(service)).alias("level"),
        sum_money(measure).alias("value"),
    )
    path = F.array(F.lit(root), *node_cols)
    level = F.col("level")
    return links.select(
        level, path[level - 1].alias("source"), path[level].alias("target"), "value"
    )


def trace_indirect_costs(model: CostModel) -> DataFrame:
    """Trace each service's annual indirect cost back through both phases to the shared-service centres.

    Phase-1 allocations are aggregated by year before the join to the phase-2 rules, so the join
    size depends on the number of allocation paths rather than the number of facts or months.
    """
    centre_periods = model.centre_costs.select(
        F.col("centre_code").alias("destination_occ"), "period_id"
    )
    service_total = F.sum("indirect_cost").over(
        Window.partitionBy("reporting_year", "service_code")
    )
    return (
        model.shared_allocation.join(
            centre_periods, centre_periods.columns, "left_semi"
        )
        .groupBy(
            reporting_year(),
            "source_ssc",
            F.col("destination_occ").alias("source_code"),
        )
        .agg(sum_money("allocated_indirect_cost").alias("received"))
        .join(get_phase_rules(model.rules, model.rule_set, 2), "source_code")
        .groupBy(
            "reporting_year",
            F.col("destination_code").alias("service_code"),
            "source_ssc",
        )
        .agg(
            sum_money(to_money(F.col("received") * F.col("share"))).alias(
                "indirect_cost"
            )
        )
        .withColumn("share_pct", percent("indirect_cost", service_total))
    )


def reconcile_allocation_stages(model: CostModel) -> DataFrame:
    """Sum the cost at each allocation stage per period and flag whether the stages reconcile within tolerance."""
    tier, booked_cost = F.col("tier"), F.col("cost")
    shared_cost = F.when(tier == "SSC", booked_cost).otherwise(0)
    direct_cost = F.when(tier == "OCC", F.zeroifnull("direct_cost")).otherwise(0)
    stages = union_all(
        [
            model.totals,
            model.shared_allocation,
            model.centre_costs,
            model.service_allocation,
        ]
    )
    period_totals = stages.groupBy("period_id").agg(
        F.sum(booked_cost).alias("booked_cost"),
        sum_money(shared_cost).alias("ssc_cost"),
        sum_money(direct_cost).alias("direct_cost"),
        sum_money(booked_cost - shared_cost - direct_cost).alias("excluded_cost"),
        sum_money("allocated_indirect_cost").alias("phase1_sent"),
        sum_money("allocated_ssc_cost").alias("phase1_received"),
        sum_money("total_occ_cost").alias("centre_total"),
        sum_money("total_allocated_cost").alias("service_total"),
    )
    return period_totals.filter("booked_cost IS NOT NULL").withColumns(
        {
            "all_sent": is_within_tolerance("ssc_cost", "phase1_sent"),
            "all_received": is_within_tolerance("phase1_sent", "phase1_received"),
            "all_attributed": is_within_tolerance("centre_total", "service_total"),
        }
    )


def compare_rule_sets(model: CostModel, proposed_rule_set: str) -> DataFrame:
    """Compare each service's annual cost and recovery ratio under the model's rule set and ``proposed_rule_set``."""

    def rename_columns(cost_col: str, allocation: DataFrame) -> DataFrame:
        return allocation.withColumnsRenamed(
            {"destination_psl": "service_code", "total_allocated_cost": cost_col}
        )

    revenue = F.col("actual_revenue")
    active_cost = F.col("cost_active")
    proposed_cost = F.col("cost_proposed")
    amount_dfs = [
        model.revenue_facts.withColumnsRenamed(
            {"entity_code": "service_code", "amount": "actual_revenue"}
        ),
        rename_columns("cost_active", model.service_allocation),
        rename_columns(
            "cost_proposed", model.under(proposed_rule_set).service_allocation
        ),
    ]
    return (
        union_all(amount_dfs)
        .groupBy("service_code", reporting_year())
        .agg(*sum_money_columns("actual_revenue", "cost_active", "cost_proposed"))
        .withColumns(
            {
                "recovery_active": safe_divide(revenue, active_cost),
                "recovery_proposed": safe_divide(revenue, proposed_cost),
                "turns_to_deficit": (revenue >= active_cost)
                & (revenue < proposed_cost),
            }
        )
    )
