"""Queries for loading and analysing the pre-allocated views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costloom.operators import labels, view_indicators
from costloom.operators.frames import cast_decimals_to_double
from costloom.operators.indicators import CENTRE_MEASURES
from costloom.operators.view_facts import services_of
from costloom.operators.views import (
    COST_CENTRE_COST,
    VIEW_FACT_KEY,
    extract_view,
    normalise_views,
    substitute_distributed_costs,
)
from costloom.plans import views
from costloom.plans.lookups import load_rates
from costloom.quality.reconciliation import (
    reconcile_cost_views,
    count_facts_by_fingerprint,
)
from costloom.queries.common import (
    REPORT_YEAR,
    logging_refusals,
    build_rate_lookup,
    commit_and_read,
)
from costloom.reports.centres import aggregate_costs_by_family
from costloom.reports.revenue import build_revenue_tree, get_view_revenue
from costloom.reports.scope import ENGLISH, filter_to_scope
from costloom.session import run_concurrently
from costloom.settings import DEFAULTS
from costloom.sources import outputs
from costloom.sources.inputs import COST_CENTRES, SERVICE_LINES, Delivery
from costloom.sources.store import Replace, Store
from costloom.sources.table import Table

_OPEN_YEARS = (DEFAULTS.first_year, DEFAULTS.last_year)


def _build_view_batch(tables: Delivery) -> views.ViewBatch:
    return views.ViewBatch(tables["view_rows"], build_rate_lookup(tables))


def _load_labels(tables: Delivery) -> DataFrame:
    return labels.current_labels(tables["label_mappings"])


def _load_batch_and_labels(tables: Delivery) -> tuple[views.ViewBatch, DataFrame]:
    return run_concurrently(
        tables.spark, lambda: _build_view_batch(tables), lambda: _load_labels(tables)
    )


def _build_view_facts(tables: Delivery) -> DataFrame:
    batch, current_labels = _load_batch_and_labels(tables)
    return batch.facts(current_labels)


def _round_trip_result(table: Table, rows: DataFrame) -> DataFrame:
    return cast_decimals_to_double(commit_and_read(Replace(table, table.padded(rows))))


def _create_store_with_master(tables: Delivery, master: Table) -> Store:
    store = Store.scratch(tables.spark)
    store.commit(Replace(master, tables[master.name]))
    return store


def view_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the raw centre costs for the crew family from 2023 to 2025."""
    view_rows = Delivery(spark, folder)["view_rows"]
    return cast_decimals_to_double(
        extract_view(view_rows, "COST_CENTRE_COST", 2023, 2025, {"family": "Équipages"})
    )


def view_normalise(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the valid rows of the four measures by their dimensions."""
    return cast_decimals_to_double(
        normalise_views(Delivery(spark, folder)["view_rows"])
    )


def view_source_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the two centre cost views by year and currency."""
    return cast_decimals_to_double(
        reconcile_cost_views(Delivery(spark, folder)["view_rows"])
    )


def view_code_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Return the internal code assigned to each source centre and product."""
    tables = Delivery(spark, folder)
    return labels.code_assignments(
        normalise_views(tables["view_rows"], _OPEN_YEARS), _load_labels(tables)
    )


def view_label_translation(spark: SparkSession, folder: str) -> DataFrame:
    """Return the French and English labels for each family, subfamily and account."""
    tables = Delivery(spark, folder)
    return labels.label_coverage(
        normalise_views(tables["view_rows"], _OPEN_YEARS), _load_labels(tables)
    )


def view_load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return the load audit record for each measure."""
    store = Store.scratch(spark)
    store.commit(*_build_view_batch(Delivery(spark, folder)).records(store, batch_no=1))
    return store.read(outputs.VIEW_LOAD_RUNS).drop("batch_no", "filters")


def view_fact_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load and return the view facts. The result is empty if an FX rate is missing."""
    tables = Delivery(spark, folder)
    store = Store.scratch(spark)
    with logging_refusals():
        views.load_view_batch(
            store, _build_view_batch(tables), tables["label_mappings"]
        )
    translation_cols = ("category_name_en", "account_en", "family_en", "subfamily_en")
    return cast_decimals_to_double(
        store.read(outputs.VIEW_FACTS).drop(
            *translation_cols, "source_row_hash", "batch_no"
        )
    )


def view_partial_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Run three loads that each overwrite only their own scope, and return the view facts with their load numbers."""
    tables = Delivery(spark, folder)
    store = Store.scratch(spark)
    load_rates(store, tables["fx_quotes"])
    historical_load = substitute_distributed_costs(tables["view_rows"]), (2020, 2025)
    incremental_load = tables["view_rows"], (2026, 2026)
    centre_cost_correction = tables["view_rows"], (2023, 2025, COST_CENTRE_COST.measure)
    for view_rows, scope in (historical_load, incremental_load, centre_cost_correction):
        with logging_refusals():
            views.reload_views(store, view_rows, tables["label_mappings"], *scope)
    facts = store.read(outputs.VIEW_FACTS).withColumn(
        "load_no", F.col("batch_no").cast("int")
    )
    value_cols = (
        "centre_code",
        "service_code",
        "amount_source",
        "amount_base",
        "load_no",
    )
    return cast_decimals_to_double(facts.select(*VIEW_FACT_KEY, *value_cols))


def view_fact_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Count the view facts by fingerprint."""
    return count_facts_by_fingerprint(_build_view_facts(Delivery(spark, folder)))


def view_centre_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert centres from the views into the cost centre dimension and return the updated table."""
    tables = Delivery(spark, folder)
    store, facts = run_concurrently(
        spark,
        lambda: _create_store_with_master(tables, COST_CENTRES),
        lambda: _build_view_facts(tables),
    )
    store.commit(views.upsert_centres(facts))
    return store.read(COST_CENTRES)


def view_service_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert products from the views into the service dimension and return the updated table."""
    tables = Delivery(spark, folder)
    store, facts = run_concurrently(
        spark,
        lambda: _create_store_with_master(tables, SERVICE_LINES),
        lambda: _build_view_facts(tables),
    )
    store.commit(views.upsert_services(facts))
    return store.read(SERVICE_LINES)


def view_centre_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Return the centre indicator table populated from the views."""
    indicators = view_indicators.view_centre_indicators(
        _build_view_facts(Delivery(spark, folder))
    )
    stored_indicators = _round_trip_result(outputs.CENTRE_INDICATORS, indicators)
    return stored_indicators.select(
        "centre_code", "period_id", *CENTRE_MEASURES, "overhead_share_pct"
    )


def view_allocation_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Return the phase-2 allocation table populated from the views."""
    allocations = view_indicators.view_allocations(
        _build_view_facts(Delivery(spark, folder))
    )
    return _round_trip_result(outputs.SERVICE_ALLOCATION, allocations)


def view_service_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Return the service indicator table populated from the views."""
    indicators = view_indicators.view_service_indicators(
        _build_view_facts(Delivery(spark, folder))
    )
    return _round_trip_result(outputs.SERVICE_INDICATORS, indicators).select(
        *indicators.columns
    )


def view_analytics_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full pre-allocated pipeline and return its alerts. The result is empty if the load fails."""
    tables = Delivery(spark, folder)
    store = Store.scratch(spark)
    with logging_refusals():
        views.analyse_view_batch(
            store, _build_view_batch(tables), tables["label_mappings"]
        )
    return store.read(outputs.ALERTS).drop("description")


def family_cost_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate centre costs by year, family and subfamily, using English labels."""
    batch, current_labels = _load_batch_and_labels(Delivery(spark, folder))
    return cast_decimals_to_double(
        aggregate_costs_by_family(
            labels.with_translations(batch.valid_rows(), current_labels)
        )
    )


def view_revenue_hierarchy(spark: SparkSession, folder: str) -> DataFrame:
    """Return the reporting year's view revenue as a category, product and account hierarchy with English labels."""
    batch, current_labels = _load_batch_and_labels(Delivery(spark, folder))
    facts = batch.facts(current_labels)
    revenue = get_view_revenue(
        labels.with_translations(filter_to_scope(facts, REPORT_YEAR), current_labels)
    )
    return cast_decimals_to_double(
        build_revenue_tree(revenue, services_of(facts), language=ENGLISH)
    )
