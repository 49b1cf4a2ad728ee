"""Correction jobs for late-arriving mappings and rates. Both run from the store, without a new ledger extract."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costloom.functions.columns import is_true
from costloom.operators.joins import (
    broadcast_if_small,
    broadcast_within_limit,
    fits_broadcast,
    estimate_size_bytes,
)
from costloom.operators.ledger import FACT_KEY, to_staged_lines, conform_lines
from costloom.operators.lineage import (
    checkpoint_with_metrics,
    write_with_metrics,
    written_out,
)
from costloom.operators.mappings import MappingLookup
from costloom.operators.remapping import build_remap_journal
from costloom.plans.issues import LEDGER
from costloom.plans.ledger import rebooking, stored_ledger_facts
from costloom.plans.lookups import stored_lookups, stored_mappings
from costloom.settings import DEFAULTS, Settings
from costloom.sources.inputs import ACCOUNT_CATEGORIES
from costloom.sources.outputs import LEDGER_LINES, QUALITY_ISSUES, REMAP_JOURNAL
from costloom.sources.store import Replace, Store


def replay_rejects(store: Store, settings: Settings = DEFAULTS) -> dict[str, int]:
    """Reprocess rejected ledger lines against the store's current mappings and rates.

    A line that now passes is merged into the facts under its original batch, so it never overwrites a
    later batch's amounts, and its issue is closed. If a line fails for a different reason, its issue
    stays open with the new reason. Batch records are not updated. Returns the number of rows written
    per table; nothing is written if no line changes.
    """
    lines = store.read(LEDGER_LINES).filter(
        F.col("source_system") == settings.ledger_system
    )
    rejected = lines.filter("outcome = 'REJECTED'").withColumn(
        "former_issue", F.col("issue_type")
    )
    revalidated = conform_lines(
        to_staged_lines(rejected),
        *stored_lookups(store, settings),
        carried=["former_issue"],
    )
    is_unchanged = is_true(
        F.expr(
            "issue_type = former_issue AND source_row_id IS NOT NULL AND batch_no IS NOT NULL"
        )
    )
    changed, metrics = write_with_metrics(
        revalidated.filter(~is_unchanged).drop("former_issue"), lines=F.count("*")
    )
    if not metrics["lines"]:
        return {}
    _, changes = rebooking(store, changed, settings)
    return store.commit(*changes)


def _join_stored_facts(store: Store, lines: DataFrame) -> DataFrame:
    """Join loaded lines to their stored facts. ``batch_no`` is the line's batch, ``fact_batch_no`` the fact's latest."""
    keys, sizes = checkpoint_with_metrics(
        lines.select("batch_no", "nature", *FACT_KEY),
        keys=estimate_size_bytes(),
        ids=estimate_size_bytes(["source_row_id"]),
    )
    # Pre-filter by ID only if the IDs can be broadcast; otherwise the filter would add an extra shuffle join.
    ids = (
        F.broadcast(keys.select("source_row_id"))
        if fits_broadcast(sizes["ids"])
        else None
    )
    facts = (
        stored_ledger_facts(store, ids)
        .withColumnRenamed("batch_no", "fact_batch_no")
        .drop("category_type")
    )
    return facts.join(
        broadcast_within_limit(keys, sizes["keys"]), ["nature", *FACT_KEY]
    )


def reject_outcomes(store: Store) -> DataFrame:
    """Return every line ever rejected, with its original issue and either its open issue or its resulting fact."""
    line_key = list(LEDGER_LINES.key)
    is_open = F.col("status") == "OPEN"
    issues = store.read(
        QUALITY_ISSUES, wanted=(F.col("source") == LEDGER) & (F.col("item") != "")
    )
    issues = written_out(
        issues.select(
            "batch_no",
            F.col("source_row_id").cast("bigint"),
            F.col("scope").alias("source_system"),
            F.col("first_issue_type").alias("first_issue"),
            "status",
            F.when(is_open, F.col("issue_type")).alias("open_issue"),
        )
    )
    loaded_lines = store.read(
        LEDGER_LINES,
        wanted=broadcast_if_small(issues.filter(~is_open).select(line_key)),
    )
    joined = issues.join(_join_stored_facts(store, loaded_lines), line_key, "left")
    enriched = joined.join(store.read(ACCOUNT_CATEGORIES), "category_code", "left")
    fact_cols = (
        "nature",
        "entity_code",
        "category_code",
        "category_type",
        "period_id",
        "amount_base",
        "fact_batch_no",
    )
    return enriched.select(*issues.columns, *fact_cols)


def write_remap_journal(store: Store) -> dict[str, int]:
    """Rebuild and overwrite the remap journal using the store's current mappings. Facts are not modified."""
    journal = build_remap_journal(
        stored_ledger_facts(store),
        store.read(LEDGER_LINES),
        MappingLookup(stored_mappings(store)),
    )
    return store.commit(Replace(REMAP_JOURNAL, journal))
