"""Queries over the general ledger and its load pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costloom.operators.booking import with_account_mapping
from costloom.operators.conversion import RateLookup
from costloom.operators.ledger import (
    LINE_COLUMNS,
    LedgerExtract,
    batch_outcomes,
    conform_lines,
    build_ledger_facts,
    rejected_lines,
)
from costloom.operators.lineage import checkpointed, written_out
from costloom.operators.mappings import (
    CENTRE,
    SERVICE,
    MappingLookup,
    validate_mappings,
    current_mappings,
)
from costloom.plans import corrections, ledger
from costloom.plans.issues import record_issues
from costloom.plans.lookups import (
    load_categories,
    load_lookups,
    load_mappings,
    load_rates,
    stored_mappings,
)
from costloom.queries.common import (
    late_lines,
    build_mapping_lookup,
    build_rate_lookup,
    commit_and_read,
)
from costloom.reports import closing, loads
from costloom.session import run_concurrently
from costloom.sources.inputs import Delivery
from costloom.sources.outputs import LEDGER_BATCHES, LEDGER_STAGING, REMAP_JOURNAL
from costloom.sources.store import Replace, Store


def staged_with_mappings(tables: Delivery) -> tuple[DataFrame, MappingLookup]:
    """Build the staged ledger lines and the mapping lookup concurrently."""
    return run_concurrently(
        tables.spark,
        LedgerExtract(tables["ledger_entries"]).staged,
        lambda: build_mapping_lookup(tables),
    )


def staged_with_lookups(
    tables: Delivery, batch_checks: DataFrame | None = None
) -> tuple[DataFrame, MappingLookup, RateLookup]:
    """Build the staged ledger lines, the mapping lookup and the exchange rate lookup concurrently."""
    return run_concurrently(
        tables.spark,
        lambda: LedgerExtract(tables["ledger_entries"]).staged(batch_checks),
        lambda: build_mapping_lookup(tables),
        lambda: build_rate_lookup(tables).prepared(),
    )


def _conform_staged_lines(
    tables: Delivery, batch_checks: DataFrame | None = None
) -> DataFrame:
    return conform_lines(*staged_with_lookups(tables, batch_checks))


def _look_up_targets(tables: Delivery, kind: str, name: str) -> DataFrame:
    lines, mappings = staged_with_mappings(tables)
    output_columns = {name: "target_code", "mapping_line": "line_no"}
    return mappings.look_up(lines, kind, "transaction_date", **output_columns).select(
        "batch_no", "source_row_id", *output_columns
    )


def mapping_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the account, centre and service mappings and return the stored result."""
    store = Store.scratch(spark)
    load_mappings(store, Delivery(spark, folder)["ledger_mappings"])
    return stored_mappings(store)


def ledger_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the actuals for open calendar periods in the canonical schema."""
    return (
        LedgerExtract(Delivery(spark, folder)["ledger_entries"])
        .lines()
        .select(*LINE_COLUMNS)
    )


def ledger_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the staging table, keeping the latest version of each line in every valid batch."""
    extract = LedgerExtract(Delivery(spark, folder).as_found("ledger_entries"))
    return commit_and_read(Replace(LEDGER_STAGING, extract.staged())).drop(
        "source_system"
    )


def ledger_account_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each staged line's account category, nature and magnitude."""
    mapped = with_account_mapping(
        *staged_with_mappings(Delivery(spark, folder)), "transaction_date"
    )
    return mapped.select(
        "batch_no",
        "source_row_id",
        "category_code",
        "nature",
        "category_type",
        "magnitude",
    )


def ledger_centre_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Look up each staged line's cost centre and the line number of the matching mapping."""
    return _look_up_targets(Delivery(spark, folder), CENTRE, "centre_code")


def ledger_service_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Look up each staged line's service and the line number of the matching mapping."""
    return _look_up_targets(Delivery(spark, folder), SERVICE, "service_code")


def ledger_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Record and return the data quality issues for rejected staged lines."""
    store = Store.scratch(spark)
    store.commit(
        record_issues(
            ledger.reject_issues(_conform_staged_lines(Delivery(spark, folder)))
        )
    )
    return ledger.stored_rejects(store)


def ledger_batch_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return an audit record for each batch with its validation results, status and line counts."""
    tables = Delivery(spark, folder)
    extract = LedgerExtract(tables["ledger_entries"])
    batch_checks = checkpointed(extract.batch_checks())
    records = commit_and_read(
        ledger.record_batches(
            batch_outcomes(batch_checks, _conform_staged_lines(tables, batch_checks)),
            extract,
        )
    )
    return records.select(records.columns[: records.columns.index("source_system")])


def ledger_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load all batches and return the cost and revenue facts."""
    store = Store.scratch(spark)
    ledger.load_delivered_ledger(store, Delivery(spark, folder))
    return ledger.stored_ledger_facts(store).drop(
        "source_system", "category_type", "batch_no"
    )


def ledger_load_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Post half of the batches, restart the load and return monthly control totals."""
    tables = Delivery(spark, folder)
    store = Store.scratch(spark)
    extract = LedgerExtract(tables["ledger_entries"])
    run_concurrently(
        spark,
        lambda: load_lookups(store, tables),
        lambda: ledger.stage_batches(store, extract),
    )
    (midpoint_batch_no,) = (
        store.read(LEDGER_BATCHES).agg(F.percentile_approx("batch_no", 0.5) - 1).first()
    )
    ledger.post_batches(store, through_batch=midpoint_batch_no)

    reopened_store = Store(spark, store.root)
    ledger.load_ledger(reopened_store, tables["ledger_entries"])
    return loads.compute_ledger_control_totals(
        ledger.stored_ledger_facts(reopened_store),
        ledger.stored_rejects(reopened_store),
    )


def ledger_reject_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Replay rejected lines with late-arriving mappings and exchange rates and return each line's outcome."""
    tables = Delivery(spark, folder)
    store = Store.scratch(spark)
    ledger.load_delivered_ledger(store, tables)

    def load_late_mappings() -> None:
        load_categories(store, tables["account_categories"])
        load_mappings(store, late_lines(tables, "late_mappings"))

    run_concurrently(
        spark,
        load_late_mappings,
        lambda: load_rates(store, late_lines(tables, "late_fx_quotes")),
    )
    corrections.replay_rejects(store)
    return corrections.reject_outcomes(store).drop("source_system")


def ledger_remap_journal(spark: SparkSession, folder: str) -> DataFrame:
    """Return the reversal and rebooking entries required by late-arriving mappings."""
    tables = Delivery(spark, folder)
    store = Store.scratch(spark)
    ledger.load_delivered_ledger(store, tables)
    load_mappings(store, late_lines(tables, "late_mappings"))
    corrections.write_remap_journal(store)
    return store.read(REMAP_JOURNAL).drop("source_system")


def ledger_trial_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly debits, credits and balances per company, account and currency from the latest line versions."""
    return closing.build_trial_balance(
        LedgerExtract(Delivery(spark, folder)["ledger_entries"]).newest()
    )


def recent_load_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 most recent batches and the 100 most recent rejected lines."""
    tables = Delivery(spark, folder)
    batch_checks = checkpointed(LedgerExtract(tables["ledger_entries"]).batch_checks())
    rejects = rejected_lines(_conform_staged_lines(tables, batch_checks))
    rejects = written_out(
        rejects.select("batch_no", "arrival_no", "source_row_id", "issue_type")
    )
    return loads.get_recent_activity(batch_outcomes(batch_checks, rejects), rejects)


def unmapped_key_worklist(spark: SparkSession, folder: str) -> DataFrame:
    """List missing mappings and exchange rates by the number of lines they block from loading."""
    return loads.find_unmapped_keys(_conform_staged_lines(Delivery(spark, folder)))


def ledger_row_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile monthly extracted row counts by outcome: failed batch, superseded, rejected or loaded as a fact."""
    tables = Delivery(spark, folder)
    extract = LedgerExtract(tables["ledger_entries"])
    batch_checks = checkpointed(extract.batch_checks())
    return loads.reconcile_row_counts(
        extract.lines(), batch_checks, _conform_staged_lines(tables, batch_checks)
    )


def recoded_line_check(spark: SparkSession, folder: str) -> DataFrame:
    """Find stale facts that are double-counted because a later batch recoded their source line."""
    facts = build_ledger_facts(_conform_staged_lines(Delivery(spark, folder)))
    return loads.find_stale_facts(written_out(facts.drop("description")))


def mapping_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Count the staged lines resolved by each ledger mapping."""
    tables = Delivery(spark, folder)
    extract = LedgerExtract(tables["ledger_entries"])
    ledger_mappings = tables["ledger_mappings"].filter(
        F.col("source_system") == extract.settings.ledger_system
    )
    return loads.summarise_mapping_usage(
        extract.staged(), current_mappings(validate_mappings(ledger_mappings))
    )
