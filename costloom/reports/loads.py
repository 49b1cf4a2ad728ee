"""Operational reports for monitoring loads and maintaining mappings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costloom.functions.periods import month_period
from costloom.operators.booking import entity_mapping_kind
from costloom.operators.frames import union_all
from costloom.operators.ledger import FACT_KEY
from costloom.operators.lineage import written_out
from costloom.operators.mappings import ACCOUNT, MAPPING_KEY, MappingLookup
from costloom.operators.ranking import (
    add_row_number,
    add_row_number_by_range,
    top_n_per_group,
)


def get_recent_activity(
    batches: DataFrame,
    rejects: DataFrame,
    batch_count: int = 20,
    issue_count: int = 100,
) -> DataFrame:
    """Return the latest batches and rejected lines, with each kind numbered separately."""
    latest_first = [F.desc("batch_no"), F.desc("arrival_no")]
    latest_batches = (
        batches.orderBy(F.desc("batch_no"))
        .limit(batch_count)
        .withColumns({"kind": F.lit("BATCH"), "detail": F.col("status")})
    )
    latest_issues = (
        rejects.orderBy(latest_first)
        .limit(issue_count)
        .withColumns(
            {
                "kind": F.lit("ISSUE"),
                "detail": F.col("issue_type"),
                "rows_rejected": F.lit(1),
            }
        )
    )
    activity = add_row_number(
        union_all([latest_batches, latest_issues]), ["kind"], latest_first
    )
    return activity.select(
        "kind", "position", "batch_no", "source_row_id", "detail", "rows_rejected"
    )


def compute_ledger_control_totals(facts: DataFrame, rejects: DataFrame) -> DataFrame:
    """Aggregate fact counts, amounts and issue counts per month to detect dropped or duplicated lines."""
    issues = rejects.select(
        month_period("transaction_date").alias("period_id"), "issue_type"
    )
    is_cost = F.col("nature") == "COST"
    is_revenue = F.col("nature") == "REVENUE"
    amount = F.col("amount_base")
    return (
        union_all([facts, issues])
        .groupBy("period_id")
        .agg(
            F.count_if(is_cost).alias("cost_rows"),
            F.count_if(is_revenue).alias("revenue_rows"),
            F.sum(F.when(is_cost, amount).otherwise(0)).alias("cost_base"),
            F.sum(F.when(is_revenue, amount).otherwise(0)).alias("revenue_base"),
            F.count("issue_type").alias("issue_rows"),
        )
    )


def find_unmapped_keys(conformed: DataFrame) -> DataFrame:
    """Return the lookup keys of missing mappings and rates, ranked by the number of ledger lines they block.

    ``never_loaded_lines`` excludes lines for which another version loaded successfully, so it counts
    only the lines that are actually missing from the facts.
    """
    outcomes = written_out(
        conformed.select(
            "source_row_id", "issue_type", "lookup_key", "transaction_date"
        )
    )
    loaded_ids = (
        outcomes.filter("issue_type IS NULL")
        .select("source_row_id", F.lit(True).alias("has_loaded"))
        .distinct()
    )
    blocked_lines = (
        outcomes.filter("issue_type IS NOT NULL")
        .groupBy("issue_type", "lookup_key", "source_row_id")
        .agg(
            F.count("*").alias("rejected_rows"),
            F.min("transaction_date").alias("first_date"),
            F.max("transaction_date").alias("last_date"),
        )
    )
    unmapped_keys = (
        blocked_lines.join(loaded_ids, "source_row_id", "left")
        .groupBy("issue_type", "lookup_key")
        .agg(
            F.sum("rejected_rows").alias("rejected_rows"),
            F.count("*").alias("blocked_lines"),
            F.count_if(F.isnull("has_loaded")).alias("never_loaded_lines"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
    )
    return add_row_number_by_range(
        unmapped_keys, ["issue_type"], [F.desc("blocked_lines"), "lookup_key"]
    )


def reconcile_row_counts(
    extracted: DataFrame, checks: DataFrame, conformed: DataFrame
) -> DataFrame:
    """Break down each month's ``extracted`` ledger row count into five outcomes that sum to it.

    A row is dropped with a failed batch, is superseded within its batch, is rejected, updates a fact
    from an earlier batch, or creates a new fact. Each row is counted in its own transaction month.
    """
    batch_counts = extracted.groupBy(
        "batch_no", month_period("transaction_date").alias("period_id")
    ).count()
    extracted_counts = batch_counts.join(
        checks.select("batch_no", "is_valid"), "batch_no"
    )
    fact_key = [*FACT_KEY, "nature"]
    staged = written_out(
        conformed.select(*fact_key, "batch_no", "period_id", "issue_type")
    )
    facts = top_n_per_group(
        staged.filter("issue_type IS NULL"), fact_key, ["batch_no"], 1, "fact"
    ).select("period_id", "fact")

    valid_batch_rows = F.sum(F.when(F.col("is_valid"), F.col("count")).otherwise(0))
    staged_rows = F.count("source_row_id")
    rejected_rows = F.count("issue_type")
    fact_rows = F.count("fact")
    return (
        union_all([extracted_counts, staged, facts])
        .groupBy("period_id")
        .agg(
            F.sum("count").alias("rows_extracted"),
            (F.sum("count") - valid_batch_rows).alias("in_failed_batches"),
            (valid_batch_rows - staged_rows).alias("superseded"),
            rejected_rows.alias("rejected"),
            (staged_rows - rejected_rows - fact_rows).alias("revisions"),
            fact_rows.alias("facts"),
        )
    )


def find_stale_facts(facts: DataFrame) -> DataFrame:
    """Return facts whose ledger line a later batch recoded to another entity or category, with the current codes.

    The load keeps both bookings, so these amounts are double-counted until they are reversed.
    """
    line_key = ["source_row_id", "source_system"]
    booking = F.struct("batch_no", "entity_code", "category_code")
    latest_bookings = facts.groupBy(line_key).agg(
        F.count("*").alias("bookings"), F.max(booking).alias("newest")
    )
    stale_facts = facts.join(latest_bookings.filter("bookings > 1"), line_key).filter(
        "batch_no < newest.batch_no"
    )
    return stale_facts.select(
        "source_row_id",
        "batch_no",
        "nature",
        "entity_code",
        "category_code",
        "period_id",
        "amount_base",
        F.col("newest.batch_no").alias("current_batch_no"),
        F.col("newest.entity_code").alias("current_entity_code"),
        F.col("newest.category_code").alias("current_category_code"),
    )


def summarise_mapping_usage(lines: DataFrame, mappings: DataFrame) -> DataFrame:
    """Return each mapping with the count and date range of the ledger lines that resolve to it.

    A mapping with no lines may be obsolete or shadowed by another. ``mappings`` must be the current
    mappings from a single load, so that kind and line number form a unique key.
    """
    lookup = MappingLookup(mappings)
    mapped = lookup.look_up(
        lines,
        ACCOUNT,
        "transaction_date",
        account_line="line_no",
        nature="target_nature",
    )
    mapped = lookup.look_up(
        mapped, entity_mapping_kind(), "transaction_date", owner_line="line_no"
    )
    stacked_lookups = F.stack(
        F.lit(2), F.lit(ACCOUNT), "account_line", entity_mapping_kind(), "owner_line"
    )
    usage = (
        mapped.select(
            stacked_lookups.alias("mapping_kind", "line_no"), "transaction_date"
        )
        .groupBy("mapping_kind", "line_no")
        .agg(
            F.count("*").alias("lines_decided"),
            F.min("transaction_date").alias("first_date"),
            F.max("transaction_date").alias("last_date"),
        )
    )
    mappings_with_usage = mappings.join(
        usage, ["mapping_kind", "line_no"], "left"
    ).fillna({"lines_decided": 0})
    return mappings_with_usage.select(
        "line_no",
        *MAPPING_KEY,
        "target_code",
        "lines_decided",
        "first_date",
        "last_date",
    )
