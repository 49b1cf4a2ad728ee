"""Transforms raw general-ledger entries into cost and revenue facts and rejected lines."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costloom.errors import ConfigurationError
from costloom.functions.columns import first_matching_condition, map_lookup
from costloom.functions.periods import date_code, date_from_julian, month_period
from costloom.functions.text import normalise_currency, trim_whitespace
from costloom.operators.booking import enrich_lines, lookup_failure_conditions
from costloom.operators.conversion import RateLookup
from costloom.operators.frames import require_columns, union_all
from costloom.operators.joins import filter_by_group
from costloom.operators.mappings import MappingLookup
from costloom.operators.versions import merge_first_and_last, get_latest_records
from costloom.settings import DEFAULTS, Settings

LINE_COLUMNS = (
    "arrival_no",
    "batch_no",
    "source_row_id",
    "company_code",
    "document_number",
    "document_type",
    "business_unit",
    "object_account",
    "subsidiary",
    "transaction_date",
    "amount_source",
    "source_currency",
    "ledger_type",
    "description",
)
REQUIRED_COLUMNS = tuple(
    "date_code" if name == "transaction_date" else name for name in LINE_COLUMNS
)

FACT_KEY = ("source_row_id", "source_system", "entity_code", "category_code")
IMMUTABLE_COLUMNS = ("transaction_date", "period_id", "category_type")
_UPDATABLE_COLUMNS = (
    "amount_source",
    "source_currency",
    "fx_rate",
    "fx_rate_date",
    "amount_base",
    "description",
)
_FACT_COLUMNS = (
    "nature",
    *FACT_KEY,
    *IMMUTABLE_COLUMNS,
    *_UPDATABLE_COLUMNS,
    "batch_no",
)

# Columns needed to reprocess a line, in addition to its key, date and currency.
_LOOKUP_COLUMNS = (
    "company_code",
    "business_unit",
    "object_account",
    "subsidiary",
    "signed_amount",
)

# The arrival number identifies a row's full content. The other columns distinguish extracts of a live ledger.
_CHECKSUM_COLUMNS = ("arrival_no", "source_row_id", "date_code", "amount_source")

_TEXT_COLUMNS = (
    "company_code",
    "document_type",
    "business_unit",
    "object_account",
    "subsidiary",
    "description",
)

# Lookup key columns and error message labels for each rejection reason.
_LOOKUP_KEYS = {
    "UNMAPPED_ACCOUNT": ("company_code", "object_account", "subsidiary"),
    "FX_RATE_MISSING": ("source_currency",),
    "UNMAPPED_COST_CENTRE": ("company_code", "business_unit"),
    "UNMAPPED_SERVICE": (
        "company_code",
        "business_unit",
        "object_account",
        "subsidiary",
    ),
}
_LOOKUP_LABELS = {
    "UNMAPPED_ACCOUNT": "account mapping",
    "FX_RATE_MISSING": "usable exchange rate",
    "UNMAPPED_COST_CENTRE": "centre mapping",
    "UNMAPPED_SERVICE": "service mapping",
}


def invalid_line_conditions(settings: Settings) -> dict[str, Column]:
    """Return the conditions that make an extracted line invalid, regardless of mappings."""
    return {
        "null_ids": F.isnull("source_row_id"),
        "null_amounts": F.isnull("amount_source"),
        "outside_periods": ~F.col("transaction_date").between(
            settings.first_day, settings.last_day
        ),
    }


def _scaled_amount(settings: Settings) -> Column:
    """Scale the amount to major currency units. Fails the job instead of rounding if scaling leaves fractional cents."""
    amount = F.col("amount_source")
    if settings.ledger_amount_multiplier == settings.ledger_amount_divisor:
        return amount.cast("decimal(18,2)")
    exact = amount * settings.ledger_amount_multiplier / settings.ledger_amount_divisor
    rounded = exact.cast("decimal(18,2)")
    error_message = F.format_string(
        "ledger_amount_divisor leaves a fraction of a cent of %s", amount.cast("string")
    )
    return F.when(rounded != exact, F.raise_error(error_message)).otherwise(rounded)


class LedgerExtract:
    """Extracts actuals from raw ledger entries for a date range, defaulting to all open periods.

    The range filter uses the raw date code so it can be pushed down to the scan or database.
    Columns beyond the required ones are passed through.
    """

    def __init__(
        self,
        entries: DataFrame,
        settings: Settings = DEFAULTS,
        start: date | None = None,
        end: date | None = None,
    ):
        require_columns(entries, REQUIRED_COLUMNS, "The ledger")
        self.entries, self.settings = entries, settings
        self.start = start or settings.first_day
        self.end = end or settings.last_day
        if self.start > self.end:
            raise ConfigurationError(
                f"The start date {self.start} lies after the end date {self.end}"
            )
        # Most entries are not padded and pass the first, cheaper comparison.
        is_actual = (F.col("ledger_type") == settings.ledger_type) | (
            trim_whitespace("ledger_type") == settings.ledger_type
        )
        self._is_selected = (
            F.col("date_code").between(date_code(self.start), date_code(self.end))
            & is_actual
        )

    def lines(self) -> DataFrame:
        """Return all selected entries in the canonical schema, including duplicates."""
        settings = self.settings
        return self.entries.filter(self._is_selected).withColumns(
            {
                **{
                    name: F.coalesce(trim_whitespace(name), F.lit(""))
                    for name in _TEXT_COLUMNS
                },
                "transaction_date": date_from_julian("date_code"),
                "amount_source": _scaled_amount(settings),
                "source_currency": normalise_currency(
                    "source_currency", settings.ledger_currency
                ),
                "ledger_type": F.lit(settings.ledger_type),
                "source_system": F.lit(settings.ledger_system),
            }
        )

    def batch_checks(self) -> DataFrame:
        """Return each batch's extracted row count, failure count per check, checksum and ``is_valid`` flag."""
        dated_df = self.entries.withColumn(
            "transaction_date", F.when(self._is_selected, date_from_julian("date_code"))
        )
        is_extracted = F.isnotnull("transaction_date")
        invalid_conditions = invalid_line_conditions(self.settings)
        counts = dated_df.groupBy("batch_no").agg(
            F.count("transaction_date").alias("rows_extracted"),
            *(
                F.count_if(is_extracted & condition).alias(name)
                for name, condition in invalid_conditions.items()
            ),
            F.sum(F.when(is_extracted, F.hash(*_CHECKSUM_COLUMNS))).alias("checksum"),
        )
        return counts.withColumn("is_valid", F.greatest(*invalid_conditions) == 0)

    def staged(
        self, checks: DataFrame | None = None, batch_filter: Column | None = None
    ) -> DataFrame:
        """Return the latest version of each line within its batch, skipping batches with any invalid line.

        Pass precomputed ``batch_checks`` output as ``checks`` to avoid a scan. ``batch_filter`` is a
        condition on those checks that limits which batches are staged.
        """
        valid_dfs = self._sound_lines(checks, batch_filter)
        return union_all(
            get_latest_records(df, ["source_row_id", "batch_no"], "arrival_no")
            for df in valid_dfs
        )

    def newest(self) -> DataFrame:
        """Return the latest version of each line across all valid batches."""
        return get_latest_records(
            union_all(self._sound_lines()), ["source_row_id"], "batch_no", "arrival_no"
        )

    def _sound_lines(
        self, checks: DataFrame | None = None, batch_filter: Column | None = None
    ) -> list[DataFrame]:
        checks = self.batch_checks() if checks is None else checks
        predicate = (
            F.col("is_valid")
            if batch_filter is None
            else F.col("is_valid") & batch_filter
        )
        return filter_by_group(
            self.lines(), checks, "batch_no", "rows_extracted", predicate
        )


def conform_lines(
    lines: DataFrame,
    mappings: MappingLookup,
    rates: RateLookup,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Conform canonical lines to the fact schema, with ``amount_source`` as an absolute amount.

    A line that fails a lookup gets its first ``issue_type`` and the unmatched ``lookup_key``.
    ``outcome`` is REJECTED for those lines and the line's nature otherwise. The ``carried``
    columns of ``lines`` are passed through.
    """
    enriched_df = enrich_lines(lines, mappings, rates, "transaction_date").withColumns(
        {
            "period_id": month_period("transaction_date"),
            "signed_amount": F.col("amount_source"),
            "amount_source": F.col("magnitude"),
            "issue_type": first_matching_condition(lookup_failure_conditions()),
        }
    )
    issue_type = F.col("issue_type")
    lookup_keys = (
        F.when(issue_type == issue, F.concat_ws("/", *columns))
        for issue, columns in _LOOKUP_KEYS.items()
    )
    outcome = F.when(issue_type.isNull(), F.col("nature")).otherwise("REJECTED")
    validation_columns = (
        issue_type,
        F.coalesce(*lookup_keys).alias("lookup_key"),
        outcome.alias("outcome"),
    )
    return enriched_df.select(
        *_FACT_COLUMNS, *_LOOKUP_COLUMNS, "arrival_no", *validation_columns, *carried
    )


def to_staged_lines(conformed_df: DataFrame) -> DataFrame:
    """Restore the signed amounts of conformed lines so they can be reprocessed."""
    return conformed_df.withColumn("amount_source", F.col("signed_amount"))


def rejected_lines(conformed_df: DataFrame) -> DataFrame:
    """Return the rejected lines as data quality issues."""
    lookup_label = map_lookup("issue_type", _LOOKUP_LABELS)
    date_str = F.col("transaction_date").cast("string")
    return conformed_df.filter("issue_type IS NOT NULL").select(
        "batch_no",
        "source_row_id",
        "arrival_no",
        "transaction_date",
        "issue_type",
        "lookup_key",
        F.lit("ERROR").alias("severity"),
        F.concat_ws(
            " ",
            F.lit("No"),
            lookup_label,
            F.lit("for"),
            "lookup_key",
            F.lit("on"),
            date_str,
        ).alias("description"),
    )


def build_ledger_facts(conformed_df: DataFrame) -> DataFrame:
    """Build one fact per line, entity and category.

    ``IMMUTABLE_COLUMNS`` come from the earliest batch and all other values from the latest.
    """
    versions = conformed_df.filter("issue_type IS NULL").select(*_FACT_COLUMNS)
    return merge_first_and_last(
        versions, [*FACT_KEY, "nature"], "batch_no", IMMUTABLE_COLUMNS
    )


def batch_outcomes(checks: DataFrame, conformed_df: DataFrame) -> DataFrame:
    """Add each batch's final status and its staged, loaded and rejected line counts to the batch checks."""
    counts = conformed_df.groupBy("batch_no").agg(
        F.count("*").alias("staged"), F.count("issue_type").alias("rejected")
    )
    staged_count = F.zeroifnull("staged")
    rejected_count = F.zeroifnull("rejected")
    outcome_columns = {
        "status": F.when(F.col("is_valid"), "COMPLETED").otherwise("FAILED"),
        "rows_staged": staged_count,
        "rows_loaded": staged_count - rejected_count,
        "rows_rejected": rejected_count,
    }
    return (
        checks.join(counts, "batch_no", "left")
        .withColumns(outcome_columns)
        .drop("is_valid", "staged", "rejected")
    )
