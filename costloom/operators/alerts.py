"""Threshold alerts on centre and service indicators, with all rules evaluated in a single pass."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costloom.functions.numbers import to_double, percent
from costloom.operators.frames import create_literal_df
from costloom.settings import DEFAULT_THRESHOLDS, Threshold

# Relative tolerance: floating-point division can push a ratio that equals its threshold slightly past it.
_DIVISION_EPSILON = 1e-14

ALERT_SCHEMA = """
    entity_type string, entity_code string, period_id string, rule_name string,
    indicator_value double, threshold_value double, severity string, description string
"""


def is_above(value: Column, threshold: Threshold) -> Column:
    return value > threshold.value + abs(threshold.value) * _DIVISION_EPSILON


def is_below(value: Column, threshold: Threshold) -> Column:
    return value < threshold.value - abs(threshold.value) * _DIVISION_EPSILON


@dataclass(frozen=True)
class AlertRule:
    """An alert's trigger condition, description and recommended action.

    The rule fires on rows that match the SQL predicate ``applies`` and whose ``indicator`` column
    ``breaches`` the rule's threshold. If ``breaches`` is None, only ``applies`` is evaluated.
    """

    name: str
    indicator: str | None
    breaches: Callable[[Column, Threshold], Column] | None
    description: str
    priority_class: str
    action: str
    applies: str = "true"


INCOMPLETE_ROW_RULE = AlertRule(
    "data_quality",
    indicator=None,
    breaches=None,
    description="Total cost is missing, so no other rule was tested",
    priority_class="Fix",
    action="Complete the source data or the mappings, then compute the indicators again",
)

CENTRE_RULES = (
    AlertRule(
        "cost_overrun",
        indicator="cost_variance_abs",
        breaches=is_above,
        applies="budget_direct <> 0",
        description="Direct cost is over budget",
        priority_class="Monitor",
        action="Ask the centre's manager to explain the overrun and list open commitments",
    ),
    AlertRule(
        "material_variance",
        indicator="cost_variance_pct",
        breaches=is_above,
        applies="budget_direct <> 0",
        description="The overrun is large for the size of the budget",
        priority_class="Investigate",
        action="Trace the overrun to its cost categories and revise the outlook for the year",
    ),
    AlertRule(
        "budget_ahead",
        indicator="budget_consumption_ytd",
        breaches=is_above,
        applies="budget_direct <> 0",
        description="Spending since January runs ahead of the budget",
        priority_class="Monitor",
        action="Work out when the annual budget runs out at this pace",
    ),
    AlertRule(
        "high_overhead",
        indicator="overhead_share_pct",
        breaches=is_above,
        description="Shared services make up a large part of the centre's cost",
        priority_class="Review",
        action="Check that the phase-1 percentages still reflect the centre's use of shared services",
    ),
)

SERVICE_RULES = (
    AlertRule(
        "missing_revenue",
        indicator="actual_revenue",
        breaches=None,
        applies="coalesce(actual_revenue, 0) = 0 AND total_attributed_cost > 0",
        description="The service bears cost but shows no revenue",
        priority_class="Fix",
        action="Look for undelivered or unmapped revenue before drawing conclusions",
    ),
    AlertRule(
        "service_deficit",
        indicator="service_net_position",
        breaches=is_below,
        description="The service costs more than it earns",
        priority_class="Review",
        action="Decide whether the deficit is intended; if not, look at tariffs and costs",
    ),
    AlertRule(
        "negative_margin",
        indicator="analytical_margin_pct",
        breaches=is_below,
        description="The service's margin is below zero",
        priority_class="Investigate",
        action="Find out whether price, volume or cost moved the margin",
    ),
    AlertRule(
        "low_cost_recovery",
        indicator="cost_recovery_ratio",
        breaches=is_below,
        description="Revenue covers too little of the service's cost",
        priority_class="Review",
        action="Set the tariff against the unit cost and check the phase-2 percentages",
    ),
    AlertRule(
        "critical_deficit",
        indicator="cost_recovery_ratio",
        breaches=is_below,
        description="Revenue falls far short of the service's cost",
        priority_class="Escalate",
        action="Bring options on price, cost and subsidy to senior management",
    ),
    AlertRule(
        "high_indirect_share",
        indicator="indirect_share_pct",
        breaches=is_above,
        applies="total_attributed_cost > 0",
        description="Most of the service's cost is indirect",
        priority_class="Review",
        action="Check which centres pass overhead to the service, and why",
    ),
    AlertRule(
        "revenue_shortfall",
        indicator="revenue_variance_pct",
        breaches=is_below,
        description="Revenue is clearly under budget",
        priority_class="Monitor",
        action="Compare volumes and prices with the plan and look for late postings",
    ),
)

ALERT_RULES = (*CENTRE_RULES, *SERVICE_RULES, INCOMPLETE_ROW_RULE)


def _build_alert_struct(
    rule: AlertRule, threshold: Threshold, precondition: Column
) -> Column:
    """Return a struct of alert fields where the rule fires, and null otherwise."""
    null_double = F.lit(None).cast("double")
    # Replace NaN with null, because Spark treats NaN as greater than any number.
    value = (
        F.nanvl(to_double(rule.indicator), null_double)
        if rule.indicator
        else null_double
    )
    is_triggered = precondition & F.expr(rule.applies)
    if rule.breaches is not None:
        is_triggered &= rule.breaches(value, threshold)
    alert = F.struct(
        F.lit(rule.name).alias("rule_name"),
        value.alias("indicator_value"),
        F.lit(float(threshold.value)).alias("threshold_value"),
        F.lit(threshold.severity).alias("severity"),
        F.lit(rule.description).alias("description"),
    )
    return F.when(is_triggered, alert)


def _generate_alerts(
    indicators: DataFrame,
    entity_type: str,
    entity_code_col: str,
    total_cost_col: str,
    rules: Sequence[AlertRule],
    thresholds: Mapping[str, Threshold],
) -> DataFrame:
    is_complete = F.isnotnull(total_cost_col)
    checks = [
        (INCOMPLETE_ROW_RULE, ~is_complete),
        *((rule, is_complete) for rule in rules),
    ]
    alerts = [
        _build_alert_struct(rule, thresholds[rule.name], precondition)
        for rule, precondition in checks
        if rule.name in thresholds
    ]
    if not alerts:
        return create_literal_df(indicators.sparkSession, ALERT_SCHEMA)
    triggered_alerts = indicators.withColumn(
        "alert", F.explode(F.array(alerts))
    ).filter("alert IS NOT NULL")
    return triggered_alerts.select(
        F.lit(entity_type).alias("entity_type"),
        F.col(entity_code_col).alias("entity_code"),
        "period_id",
        "alert.*",
    )


def generate_centre_alerts(
    indicators: DataFrame, thresholds: Mapping[str, Threshold] = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return one row per centre, period and triggered rule. Rules without a threshold are skipped."""
    return _generate_alerts(
        indicators, "OCC", "centre_code", "total_occ_cost", CENTRE_RULES, thresholds
    )


def generate_service_alerts(
    indicators: DataFrame, thresholds: Mapping[str, Threshold] = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return one row per service, period and triggered rule. Rules without a threshold are skipped."""
    enriched_indicators = indicators.withColumn(
        "indirect_share_pct",
        percent("indirect_allocated_cost", "total_attributed_cost"),
    )
    return _generate_alerts(
        enriched_indicators,
        "PSL",
        "service_code",
        "total_attributed_cost",
        SERVICE_RULES,
        thresholds,
    )


def generate_all_alerts(
    centre_indicators: DataFrame,
    service_indicators: DataFrame,
    thresholds: Mapping[str, Threshold] = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return the union of centre and service alerts."""
    return generate_centre_alerts(centre_indicators, thresholds).unionByName(
        generate_service_alerts(service_indicators, thresholds)
    )
