"""Alert reports: active rules, worklists, cases and summary counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from costloom.functions.columns import map_lookup
from costloom.functions.periods import period_to_month_index, reporting_year
from costloom.operators.alerts import ALERT_RULES
from costloom.operators.frames import create_literal_df
from costloom.operators.ranking import add_row_number_by_range
from costloom.reports.scope import filter_to_scope
from costloom.settings import DEFAULTS, SEVERITIES, Settings

_RULE_COLUMNS = """
    rule_name string, threshold_value double, severity string,
    description string, priority_class string, recommended_action string
"""


def get_active_rules(spark: SparkSession, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the alert rules that have a configured threshold, with their descriptions and recommended actions."""
    rows = [
        (
            rule.name,
            threshold.value,
            threshold.severity,
            rule.description,
            rule.priority_class,
            rule.action,
        )
        for rule in ALERT_RULES
        if (threshold := settings.thresholds.get(rule.name))
    ]
    return create_literal_df(spark, _RULE_COLUMNS, rows)


def alert_worklist(
    alerts: DataFrame, year: int, period_id: str | None = None
) -> DataFrame:
    """Rank the alerts for a year or period, most severe first, and add their priority class and recommended action."""
    scoped_alerts = filter_to_scope(alerts, year, period_id).drop("description")
    severity_rank = map_lookup(
        "severity", {severity: rank for rank, severity in enumerate(SEVERITIES)}
    )
    order_by = [severity_rank.asc_nulls_last(), "period_id", "entity_code", "rule_name"]
    return add_row_number_by_range(
        scoped_alerts.select("*", reporting_year()), ["reporting_year"], order_by
    ).select(
        "position",
        *scoped_alerts.columns,
        map_lookup(
            "rule_name", {rule.name: rule.priority_class for rule in ALERT_RULES}
        ).alias("priority_class"),
        map_lookup("rule_name", {rule.name: rule.action for rule in ALERT_RULES}).alias(
            "recommended_action"
        ),
    )


def with_escalation(alerts: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add each alert's escalation path and response timeframe, or nulls if its rule has no escalation configured."""
    paths = {rule: escalation.path for rule, escalation in settings.escalations.items()}
    response_times = {
        rule: escalation.response_time
        for rule, escalation in settings.escalations.items()
    }
    lookups = {"escalation_path": paths, "response_timeframe": response_times}
    null_string = F.lit(None).cast("string")
    return alerts.withColumns(
        {
            name: map_lookup("rule_name", mapping) if mapping else null_string
            for name, mapping in lookups.items()
        }
    )


def alert_cases(
    alerts: DataFrame, periods: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Group alerts for the same rule and entity in consecutive months into cases. Each annual alert is its own case.

    A case is open if its last period is the maximum ``period_id`` in ``periods``.
    """
    group_keys = ["entity_type", "entity_code", "rule_name"]
    month_index = period_to_month_index("period_id")
    # Gaps and islands: month index minus row number is constant across consecutive months.
    island_id = (
        month_index
        - F.row_number().over(Window.partitionBy(group_keys).orderBy(month_index))
    ).cast("string")
    cases = alerts.withColumn("run", F.coalesce(island_id, "period_id")).groupBy(
        *group_keys, "run"
    )
    cases = cases.agg(
        F.min("period_id").alias("first_period"),
        F.max("period_id").alias("last_period"),
        F.count("*").alias("alert_count"),
        F.max("severity").alias("severity"),
    )
    is_open = F.col("last_period") == periods.agg(F.max("period_id")).scalar()
    return with_escalation(cases.drop("run").withColumn("is_open", is_open), settings)


def summarise_alerts(alerts: DataFrame) -> DataFrame:
    """Count alerts and the distinct centres and services affected, per year and severity."""
    return (
        alerts.groupBy(reporting_year(), "severity", "entity_type", "entity_code")
        .count()
        .groupBy("reporting_year", "severity")
        .agg(
            F.sum("count").alias("alert_count"),
            F.count_if(F.col("entity_type") == "OCC").alias("centre_count"),
            F.count_if(F.col("entity_type") == "PSL").alias("service_count"),
        )
    )
