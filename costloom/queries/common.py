"""Shared helpers for the predefined queries."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costloom.errors import EmptyLoadError, MissingRateError, UnbalancedRulesError
from costloom.operators.conversion import RateLookup
from costloom.operators.cost_model import CostModel
from costloom.operators.mappings import (
    MappingLookup,
    validate_mappings,
    current_mappings,
)
from costloom.operators.rates import current_rates
from costloom.reports.scope import filter_to_scope
from costloom.sources.inputs import Delivery
from costloom.sources.store import Change, Store

log = logging.getLogger(__name__)

# Reporting year for single-year reports.
REPORT_YEAR = 2025
DISPLAY_CURRENCY = "EUR"


def build_rate_lookup(tables: Delivery) -> RateLookup:
    return RateLookup(current_rates(tables["fx_quotes"]))


def build_mapping_lookup(tables: Delivery) -> MappingLookup:
    return MappingLookup(current_mappings(validate_mappings(tables["ledger_mappings"])))


def late_lines(tables: Delivery, table_name: str) -> DataFrame:
    """Read a late-arriving table with its own file name, so its line numbers don't collide with the first batch's."""
    return tables[table_name].withColumn("file_name", F.lit(table_name))


def cost_model(
    tables: Delivery, facts: DataFrame | None = None, concentration: bool = False
) -> CostModel:
    """Build a cost model for the periods in ``facts``, defaulting to all booked facts."""
    booked_facts = tables["booked_facts"] if facts is None else facts
    return CostModel.of_facts(
        booked_facts, tables["cost_centres"], tables["allocation_rules"], concentration
    )


def centre_model(
    tables: Delivery, year: int | None = None, concentration: bool = False
) -> CostModel:
    """Build a model for centre and allocation queries, without revenue or volume facts, optionally for one ``year``."""
    cost_facts = tables["booked_facts"].filter("fact_type IN ('COST', 'COST_BUDGET')")
    return cost_model(
        tables,
        cost_facts if year is None else filter_to_scope(cost_facts, year),
        concentration,
    )


def report_year_model(tables: Delivery) -> CostModel:
    """Build a cost model from ``REPORT_YEAR`` facts only, since no indicator depends on other years."""
    return cost_model(tables, filter_to_scope(tables["booked_facts"], REPORT_YEAR))


def commit_and_read(change: Change) -> DataFrame:
    """Commit one change to a new store and read its table back."""
    store = Store.scratch(change.rows.sparkSession)
    store.commit(change)
    return store.read(change.table)


@contextmanager
def logging_refusals() -> Iterator[None]:
    """Log and suppress a job's precondition errors so the query returns the store's current contents."""
    try:
        yield
    except (EmptyLoadError, MissingRateError, UnbalancedRulesError) as error:
        log.error("%s", error)
