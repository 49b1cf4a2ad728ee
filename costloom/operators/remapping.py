"""Build the journal that reclassifies booked facts after mapping changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costloom.operators.booking import with_entity_mapping
from costloom.operators.joins import broadcast_if_small
from costloom.operators.ledger import to_staged_lines
from costloom.operators.mappings import MappingLookup

_LINE_KEY = ["source_row_id", "batch_no", "source_system"]
_CODES = ("nature", "entity_code", "category_code")


def _journal_entry(entry_type: Column, codes: Column, amount: Column) -> Column:
    return F.struct(
        entry_type.alias("entry"),
        *(codes[code].alias(code) for code in _CODES),
        amount.alias("amount_base"),
    )


def build_remap_journal(
    facts: DataFrame, lines: DataFrame, mappings: MappingLookup
) -> DataFrame:
    """Return two journal entries for each fact whose latest line is booked differently under ``mappings``.

    A REVERSAL offsets the fact in its period. A REBOOKING posts it under the new codes at the
    original exchange rate; a line that is now unmapped is posted to SUSPENSE instead. Mappings are
    applied directly to the lines, so only the affected lines are joined to the facts.
    """
    old_booking = F.struct(*_CODES, F.col("amount_source").alias("magnitude"))
    booked = lines.filter("outcome <> 'REJECTED'").withColumn("old", old_booking)
    remapped = with_entity_mapping(
        to_staged_lines(booked), mappings, "transaction_date"
    )
    new_booking = F.when(F.isnotnull("entity_code"), F.struct(*_CODES, "magnitude"))
    changed_lines = remapped.filter(~new_booking.eqNullSafe(F.col("old"))).select(
        *_LINE_KEY, new_booking.alias("new")
    )

    reversal = _journal_entry(
        F.lit("REVERSAL"), F.struct(*_CODES), -F.col("amount_base")
    )
    correction = _journal_entry(
        F.when(F.isnull("new"), "SUSPENSE").otherwise("REBOOKING"),
        F.col("new"),
        F.coalesce(F.col("new.magnitude") * F.col("fx_rate"), "amount_base"),
    )
    affected_facts = facts.join(broadcast_if_small(changed_lines), _LINE_KEY)
    return affected_facts.select(
        *_LINE_KEY, "period_id", F.inline(F.array(reversal, correction))
    )
