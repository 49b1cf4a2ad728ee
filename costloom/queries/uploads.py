"""Queries over uploaded budget and activity files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from costloom.operators.uploads import (
    budget_audit,
    checked_activity_lines,
    checked_budget_lines,
    file_audit,
)
from costloom.plans.uploads import load_activity, store_budgets, stored_budgets
from costloom.queries.common import build_mapping_lookup, build_rate_lookup
from costloom.session import run_concurrently
from costloom.sources.inputs import Delivery
from costloom.sources.outputs import ACTIVITY_VOLUMES
from costloom.sources.store import Store


def _validate_budgets(tables: Delivery) -> DataFrame:
    lookups = run_concurrently(
        tables.spark,
        lambda: build_mapping_lookup(tables),
        lambda: build_rate_lookup(tables).prepared(),
    )
    return checked_budget_lines(tables["budget_lines"], *lookups)


def budget_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return each budget file's validation status and first error, if any."""
    return budget_audit(_validate_budgets(Delivery(spark, folder))).drop("lines_loaded")


def budget_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the budget files and return the stored cost and revenue budgets."""
    store = Store.scratch(spark)
    store_budgets(store, _validate_budgets(Delivery(spark, folder)))
    return stored_budgets(store).drop("category_type")


def activity_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return each activity file's validation status and first error, if any."""
    tables = Delivery(spark, folder)
    return file_audit(
        checked_activity_lines(tables["activity_lines"], tables["service_lines"])
    )


def activity_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the activity files and return the stored activity volumes."""
    tables = Delivery(spark, folder)
    store = Store.scratch(spark)
    load_activity(store, tables["activity_lines"], tables["service_lines"])
    return store.read(ACTIVITY_VOLUMES).drop("loaded_at")
