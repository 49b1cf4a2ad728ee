"""End-to-end pipeline from raw inputs to indicators and alerts."""

from __future__ import annotations

from costloom.plans.indicators import run_stored_indicators
from costloom.plans.ledger import load_ledger
from costloom.plans.lookups import load_lookups, load_masters
from costloom.plans.maintenance import prepare_store
from costloom.plans.uploads import load_activity, load_budgets
from costloom.session import run_concurrently
from costloom.settings import DEFAULTS, Settings
from costloom.sources.inputs import SERVICE_LINES, Delivery
from costloom.sources.store import Store


def run_from_sources(
    store: Store, dataset: Delivery, settings: Settings = DEFAULTS
) -> dict[str, int]:
    """Load lookups, then ledger, budgets and volumes, then compute the result tables. Returns their row counts.

    Rejected lines, failed batches and failed files are recorded and do not stop the run.
    Unbalanced rules raise ``UnbalancedRulesError`` after the loads complete.
    """
    prepare_store(store, settings)
    run_concurrently(
        store.spark,
        lambda: load_masters(store, dataset),
        lambda: load_lookups(store, dataset),
    )
    run_concurrently(
        store.spark,
        lambda: load_ledger(
            store, dataset.as_found("ledger_entries"), settings=settings
        ),
        lambda: load_budgets(store, dataset["budget_lines"], settings),
        lambda: load_activity(
            store, dataset["activity_lines"], store.read(SERVICE_LINES), settings
        ),
    )
    return run_stored_indicators(store, settings)
