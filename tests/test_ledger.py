from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from costloom.errors import SPARK_ERRORS, ConfigurationError, SourceError
from costloom.operators.ledger import LedgerExtract
from costloom.reports import loads
from costloom.settings import Settings
from tests.books import entries, make_ledger_entry
from tests.support import collect_sorted

INPUT_ENTRIES = (
    make_ledger_entry(1, 10, 100, description="first"),
    make_ledger_entry(1, 11, -50, object_account="700"),
    make_ledger_entry(1, 12, 5),
    make_ledger_entry(
        2, 10, 200, "2025-01-15", source_currency="eur", description="revised"
    ),
    make_ledger_entry(2, 11, -60, object_account="999"),
    make_ledger_entry(2, 12, 6, business_unit="U2"),
    make_ledger_entry(3, 10, 999),
    make_ledger_entry(3, None, 1),
    make_ledger_entry(4, 13, 1, ledger_type="BA"),
)
FACT_COLUMNS = (
    "source_row_id",
    "entity_code",
    "nature",
    "period_id",
    "description",
    "amount_base",
)
EXPECTED_FACTS = [
    (10, "C1", "COST", "2024-03", "revised", 180.0),
    (11, "P1", "REVENUE", "2024-03", "", 50.0),
    (12, "C1", "COST", "2024-03", "", 5.0),
    (12, "C2", "COST", "2024-03", "", 6.0),
]
BATCH_COLUMNS = (
    "batch_no",
    "status",
    "rows_extracted",
    "rows_loaded",
    "rows_rejected",
    "error IS NOT NULL",
)
EXPECTED_BATCHES = [
    (1, "COMPLETED", 3, 3, 0, False),
    (2, "COMPLETED", 3, 2, 1, False),
    (3, "FAILED", 2, 0, 0, True),
    (4, "COMPLETED", 0, 0, 0, False),
]


def test_extract_filters_to_actuals_in_date_range_and_normalises_values(spark):
    raw_entries = entries(
        spark,
        make_ledger_entry(
            1,
            1,
            1250,
            ledger_type="\tAA ",
            business_unit="  007\xa0",
            source_currency=" usd",
        ),
        make_ledger_entry(1, 2, None, "2024-12-31", source_currency=" "),
        make_ledger_entry(1, 3, 1, ledger_type="aa"),
        make_ledger_entry(1, 4, 1, "2025-01-01"),
        make_ledger_entry(1, 5, 1, date_code=None),
    )
    extract = LedgerExtract(
        raw_entries,
        Settings(ledger_amount_divisor=100),
        date(2024, 1, 1),
        date(2024, 12, 31),
    )
    result = collect_sorted(
        extract.lines(),
        "source_row_id",
        "business_unit",
        "subsidiary",
        "source_currency",
        "amount_source",
    )
    assert result == [
        (1, "007", "", "USD", Decimal("12.50")),
        (2, "U1", "", "GBP", None),
    ]


def test_extract_rejects_missing_columns_and_invalid_date_range(spark):
    with pytest.raises(SourceError, match="date_code, subsidiary"):
        LedgerExtract(entries(spark).drop("subsidiary", "date_code"))
    with pytest.raises(ConfigurationError):
        LedgerExtract(entries(spark), start=date(2025, 1, 2), end=date(2025, 1, 1))


def test_batch_validation_runs_after_filtering_and_before_deduplication(spark):
    duplicate_entry = make_ledger_entry(1, 1, 20, arrival_no=50)
    raw_entries = entries(
        spark,
        *(duplicate_entry, duplicate_entry, make_ledger_entry(1, 1, 10)),
        *(
            make_ledger_entry(1, None, None, ledger_type="BA"),
            make_ledger_entry(1, 2, 1, date_code=2**31 - 1),
        ),
        *(make_ledger_entry(2, 1, None), make_ledger_entry(2, 1, 30)),
        *(make_ledger_entry(3, 1, 40), make_ledger_entry(3, 2, 1, date_code=125999)),
    )
    extract = LedgerExtract(raw_entries)
    for staged_df in (extract.staged(), extract.staged(extract.batch_checks())):
        assert collect_sorted(staged_df, "batch_no", "amount_source") == [
            (1, Decimal(20))
        ]


def test_extract_raises_when_divisor_produces_fractional_cents(spark):
    extract = LedgerExtract(
        entries(spark, make_ledger_entry(1, 1, 12.5)),
        Settings(ledger_amount_divisor=100),
    )
    with pytest.raises(SPARK_ERRORS, match="fraction of a cent"):
        extract.lines().collect()
