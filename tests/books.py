"""Builders for a small synthetic accounting dataset, with shorthand row formats for tests."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from costloom.functions.periods import date_code
from costloom.operators.conversion import RateLookup
from costloom.operators.rates import current_rates
from costloom.settings import DEFAULTS, Settings
from costloom.sources import inputs
from costloom.sources.table import Table
from tests.support import make_table


def _make_table(
    spark: SparkSession,
    table: Table,
    columns: str,
    rows: tuple[tuple, ...],
    **defaults: object,
) -> DataFrame:
    return make_table(
        spark, table, [dict(zip(columns.split(), row)) for row in rows], **defaults
    )


def make_quotes(spark: SparkSession, *rows: tuple) -> DataFrame:
    columns = "rate_date from_currency rate provider to_currency is_estimated"
    return _make_table(
        spark, inputs.FX_QUOTES, columns, rows, to_currency="GBP", provider="DESK"
    )


def make_rate_book(
    spark: SparkSession, *rows: tuple, settings: Settings = DEFAULTS
) -> RateLookup:
    return RateLookup(current_rates(make_quotes(spark, *rows)), settings)


def facts(spark: SparkSession, *rows: tuple) -> DataFrame:
    columns = (
        "fact_type entity_code period_id amount category_code category_type loaded_at"
    )
    defaults = {
        "category_code": "WAGES",
        "category_type": "DIRECT_COST",
        "loaded_at": "2026-01-01 00:00:00Z",
    }
    return _make_table(spark, inputs.BOOKED_FACTS, columns, rows, **defaults)


def centres(spark: SparkSession, *rows: tuple) -> DataFrame:
    rows = rows or (("S1", "SSC"), ("S2", "SSC"), ("C1", "OCC"), ("C2", "OCC"))
    defaults = {"centre_name": "Quai", "centre_type": "OPERATIONAL"}
    return _make_table(
        spark, inputs.COST_CENTRES, "centre_code tier parent_code", rows, **defaults
    )


def services(spark: SparkSession, *rows: tuple) -> DataFrame:
    rows = rows or (("P1", "Pilotage", "Nautique"), ("P2", "Remorquage", "Nautique"))
    columns = (
        "service_code service_name service_category service_name_en service_category_en"
    )
    return _make_table(
        spark,
        inputs.SERVICE_LINES,
        columns,
        rows,
        revenue_type="Toll",
        primary_driver="calls",
    )


def rules(spark: SparkSession, *rows: tuple) -> DataFrame:
    rows = rows or (
        (1, "S1", "C1", 60),
        (1, "S1", "C2", 40),
        (2, "C1", "P1", 100),
        (2, "C2", "P2", 100),
    )
    columns = "phase source_code destination_code allocation_pct rule_set"
    return _make_table(
        spark,
        inputs.ALLOCATION_RULES,
        columns,
        rows,
        rule_set="ACTIVE",
        driver_code="HEADS",
    )


def make_ledger_entry(
    batch_no: int,
    source_row_id: int | None,
    amount: float | None,
    day: str = "2024-03-10",
    **overrides,
) -> dict:
    code = date_code(date.fromisoformat(day))
    return {
        "batch_no": batch_no,
        "source_row_id": source_row_id,
        "amount_source": amount,
        "date_code": code,
        **overrides,
    }


def entries(spark: SparkSession, *rows: dict) -> DataFrame:
    """Build ledger entries, defaulting to the wages account and business unit U1."""
    defaults = {
        "company_code": "001",
        "business_unit": "U1",
        "object_account": "600",
        "ledger_type": "AA",
    }
    return make_table(spark, inputs.LEDGER_ENTRIES, rows, **defaults)


def make_lookups(spark: SparkSession) -> dict[str, DataFrame]:
    """Build the ledger mapping and FX quote lookup tables.

    Account 600 maps to wages and 700 to revenue for P1. Units U1 and U2 map to centres C1 and C2.
    The EUR rate is 0.8 from January 2024 and 0.9 from June 2024.
    """
    account_defaults = {"mapping_kind": "ACCOUNT", "category_type": "DIRECT_COST"}
    mappings = [
        {
            **account_defaults,
            "object_account": "600",
            "target_code": "WAGES",
            "target_nature": "cost",
        },
        {
            **account_defaults,
            "object_account": "700",
            "target_code": "DUES",
            "target_nature": "REVENUE",
            "sign_multiplier": -1,
        },
        {
            **account_defaults,
            "object_account": "701",
            "target_code": "DUES",
            "target_nature": "REVENUE",
        },
        {"mapping_kind": "CENTRE", "business_unit": "U1", "target_code": "C1"},
        {"mapping_kind": "CENTRE", "business_unit": "U2", "target_code": "C2"},
        {"mapping_kind": "SERVICE", "object_account": "700", "target_code": "P1"},
    ]
    return {
        "ledger_mappings": make_table(
            spark,
            inputs.LEDGER_MAPPINGS,
            mappings,
            source_system="ERP",
            company_code="*",
        ),
        "fx_quotes": make_quotes(
            spark, ("2024-01-01", "EUR", 0.8), ("2024-06-01", "EUR", 0.9)
        ),
    }
