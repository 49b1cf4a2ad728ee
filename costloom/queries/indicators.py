"""Queries over allocation, indicators and alerts."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costloom.operators import alerts
from costloom.operators.allocation import find_unbalanced_sources
from costloom.operators.centre_tree import subtree_costs
from costloom.operators.frames import cast_decimals_to_double
from costloom.operators.reciprocal import allocate_reciprocal_costs
from costloom.plans.full_run import run_from_sources
from costloom.plans.indicators import refresh_indicators, run_indicators, store_results
from costloom.queries.common import (
    REPORT_YEAR,
    centre_model,
    cost_model,
    logging_refusals,
    report_year_model,
)
from costloom.reports import alerts as alert_reports
from costloom.reports import allocations, closing, runs
from costloom.sources.inputs import Delivery
from costloom.sources.outputs import RESULT_TABLES, SERVICE_INDICATORS
from costloom.sources.store import Store

# Facts loaded at or after this timestamp are treated as late-arriving.
MID_YEAR_CLOSE = datetime(2026, 7, 1, tzinfo=UTC)


def _facts_centres_rules(tables: Delivery) -> tuple[DataFrame, DataFrame, DataFrame]:
    return tables["booked_facts"], tables["cost_centres"], tables["allocation_rules"]


def allocation_rule_check(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sources in each rule set whose allocation percentages do not sum to 100."""
    return cast_decimals_to_double(
        find_unbalanced_sources(Delivery(spark, folder)["allocation_rules"])
    )


def shared_cost_allocation(spark: SparkSession, folder: str) -> DataFrame:
    """Return the phase 1 cost allocation from shared-service centres to operating centres."""
    tables = Delivery(spark, folder)
    shared_allocation = centre_model(tables).shared_allocation
    return cast_decimals_to_double(
        allocations.label_shared_allocation(shared_allocation, tables["cost_centres"])
    )


def service_cost_allocation(spark: SparkSession, folder: str) -> DataFrame:
    """Return the phase 2 cost allocation from operating centres to services."""
    return cast_decimals_to_double(
        centre_model(Delivery(spark, folder)).service_allocation
    )


def centre_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Compute cost, variance, overhead and budget consumption per operating centre and period."""
    return cast_decimals_to_double(
        centre_model(Delivery(spark, folder), concentration=True).centre_indicators
    )


def service_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Compute cost, revenue, margin and cost recovery per service and period."""
    return cast_decimals_to_double(
        cost_model(Delivery(spark, folder)).service_indicators
    )


def centre_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Generate centre alerts for budget overruns and high overhead."""
    return alerts.generate_centre_alerts(
        centre_model(Delivery(spark, folder)).centre_indicators
    )


def service_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Generate service alerts for deficits, low cost recovery, missing revenue and revenue shortfalls."""
    return alerts.generate_service_alerts(
        cost_model(Delivery(spark, folder)).service_indicators
    )


def alert_worklist(spark: SparkSession, folder: str) -> DataFrame:
    """Return the report year's alerts ranked by severity, with recommended actions."""
    model = report_year_model(Delivery(spark, folder))
    all_alerts = alerts.generate_all_alerts(
        model.centre_indicators, model.service_indicators
    )
    return alert_reports.alert_worklist(all_alerts, REPORT_YEAR)


def alert_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count alerts by year and severity."""
    model = cost_model(Delivery(spark, folder))
    return alert_reports.summarise_alerts(
        alerts.generate_all_alerts(model.centre_indicators, model.service_indicators)
    )


def alert_escalation_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Group alerts in consecutive months into cases, with escalation path, response timeframe and open status."""
    model = cost_model(Delivery(spark, folder))
    return alert_reports.alert_cases(
        alerts.generate_all_alerts(model.centre_indicators, model.service_indicators),
        model.totals,
    )


def variance_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Break down material budget overruns by category, with the largest posting in each category."""
    tables = Delivery(spark, folder)
    return cast_decimals_to_double(
        closing.variance_drivers(tables["booked_facts"], tables["cost_centres"])
    )


def allocation_conservation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile booked cost across allocation stages per period to show where cost is left unallocated."""
    return cast_decimals_to_double(
        allocations.reconcile_allocation_stages(cost_model(Delivery(spark, folder)))
    )


def allocation_rule_what_if(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each service's annual cost and cost recovery under the active and proposed rule sets."""
    return cast_decimals_to_double(
        allocations.compare_rule_sets(cost_model(Delivery(spark, folder)), "PROPOSED")
    )


def service_cost_origins(spark: SparkSession, folder: str) -> DataFrame:
    """Break down each service's annual indirect cost by originating shared-service centre."""
    return cast_decimals_to_double(
        allocations.trace_indirect_costs(centre_model(Delivery(spark, folder)))
    )


def reciprocal_allocation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each centre's full cost, including reciprocal charges between shared-service centres."""
    return allocate_reciprocal_costs(*_facts_centres_rules(Delivery(spark, folder)))


def centre_hierarchy_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up annual cost through the cost centre hierarchy."""
    tables = Delivery(spark, folder)
    return cast_decimals_to_double(
        subtree_costs(tables["booked_facts"], tables["cost_centres"])
    )


def indicator_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the indicator pipeline and return control totals for its five tables (empty if the rules are unbalanced)."""
    store = Store.scratch(spark)
    with logging_refusals():
        run_indicators(store, *_facts_centres_rules(Delivery(spark, folder)))
    return cast_decimals_to_double(
        runs.compute_result_control_totals(*map(store.read, RESULT_TABLES))
    )


def indicator_late_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Compare service indicators stored at the mid-year close with those refreshed for late-arriving facts."""
    tables = Delivery(spark, folder)
    store = Store.scratch(spark)
    facts, centres, rules = _facts_centres_rules(tables)
    model_at_close = cost_model(
        tables, facts.filter(F.col("loaded_at") < MID_YEAR_CLOSE)
    )
    store_results(store, model_at_close, tables=[SERVICE_INDICATORS])
    indicators_at_close = store.read(SERVICE_INDICATORS)
    refresh_indicators(store, facts, centres, rules, since=MID_YEAR_CLOSE)
    return cast_decimals_to_double(
        runs.compute_restatements(indicators_at_close, store.read(SERVICE_INDICATORS))
    )


def sources_to_indicators_run(spark: SparkSession, folder: str) -> DataFrame:
    """Load the ledger, budgets and volumes and return service indicators (empty if the rules are unbalanced)."""
    store = Store.scratch(spark)
    with logging_refusals():
        run_from_sources(store, Delivery(spark, folder))
    return cast_decimals_to_double(store.read(SERVICE_INDICATORS))
