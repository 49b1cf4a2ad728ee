"""Test the built-in queries on a synthetic accounting dataset against hand-calculated results.

In January 2025, S1 costs 100 and allocates 60 to C1 and 40 to C2. C1 (direct cost 200, budget 160)
allocates equally to P1 and P2, C2 (direct cost 220) to P3, and C3 (budget 0) to P9, which is missing
from the master data. In February, C1 and C2 each have a credit of 20, so the centres tie at 240.

| service | direct | indirect | total | revenue | net  |
| ------- | ------ | -------- | ----- | ------- | ---- |
| P1      | 90     | 30       | 120   | 300     | 180  |
| P2      | 90     | 30       | 120   | 300     | 180  |
| P3      | 200    | 40       | 240   | 0       | -240 |
| P4      | 0      | 0        | 0     | -40     | -40  |

P9 has revenue of 200. In 2024, revenue is 10 for P1 and -10 for P2, and there are no costs.
"""

from __future__ import annotations

from datetime import date
from functools import partial

import pytest
from pyspark.sql import functions as F

from costloom.queries import currencies
from costloom.reports import alerts, closing
from costloom.session import run_concurrently
from costloom.settings import Escalation, Settings
from costloom.sources import inputs
from costloom.sources.outputs import ALERTS
from tests import books
from tests.books import make_ledger_entry
from tests.support import collect_sorted, make_table

FACTS = (
    ("COST", "S1", "2025-01", 100),
    ("COST", "C1", "2025-01", 150),
    ("COST", "C1", "2025-01", 50, "FUEL"),
    ("COST_BUDGET", "C1", "2025-01", 160),
    ("COST", "C2", "2025-01", 220),
    ("COST_BUDGET", "C3", "2025-01", 0),
    ("COST", "C1", "2025-02", -20),
    ("COST", "C2", "2025-02", -20),
    ("REVENUE", "P1", "2025-01", 100),
    ("REVENUE", "P1", "2025-01", 200),
    ("REVENUE", "P2", "2025-01", 300),
    ("REVENUE", "P4", "2025-01", -40),
    ("REVENUE", "P9", "2025-01", 200),
    ("REVENUE", "P1", "2024-06", 10),
    ("REVENUE", "P2", "2024-06", -10),
)
SERVICES = (
    ("P1", "Pilotage", "Mer", "Piloting", "Sea"),
    ("P2", "Lamanage ", "Mer", "Piloting", "Sea"),
    ("P3", "Grues", "Quai", "", None),
    ("P4", "Eau", "Quai", "Water", ""),
)
RULES = (
    *((1, "S1", "C1", 60), (1, "S1", "C2", 40)),
    *(
        (2, "C1", "P1", 50),
        (2, "C1", "P2", 50),
        (2, "C2", "P3", 100),
        (2, "C3", "P9", 100),
    ),
    *(
        (1, "S1", "C1", 100, "PROPOSED"),
        (2, "C1", "P1", 100, "PROPOSED"),
        (2, "C2", "P1", 100, "PROPOSED"),
    ),
)
ENTRIES = (
    *(
        make_ledger_entry(1, 1, 5, "2024-10-01"),
        make_ledger_entry(1, 2, 7, "2024-01-01", business_unit="U9"),
    ),
    *(
        make_ledger_entry(1, 3, 1, "2024-12-01", business_unit="U8"),
        make_ledger_entry(1, 4, -3, "2025-12-31", source_currency="MGA"),
    ),
    *(
        make_ledger_entry(2, 1, 6, "2024-10-02", business_unit="U9"),
        make_ledger_entry(2, 2, -8, "2024-10-03", business_unit="U9"),
    ),
    *(make_ledger_entry(3, 1, 999), make_ledger_entry(3, None, 1)),
)
MAPPINGS = (
    {
        "mapping_kind": "ACCOUNT",
        "object_account": "600",
        "target_code": "WAGES",
        "target_nature": "COST",
    },
    {"mapping_kind": "CENTRE", "business_unit": "U1", "target_code": "C1"},
)
VIEW_ROWS = (
    ("COST_CENTRE_COST", "2025", "GBP", "-10", "Eau"),
    ("COST_CENTRE_COST", "2025.0", " gbp", "4", "EAU"),
    ("COST_CENTRE_COST", "2025", "EUR", "-28", "Gaz", "Ville"),
    ("COST_CENTRE_COST", "2025", "GBP", "-99", None),
    ("COST_CENTRE_COST", "2019", "EUR", "-1", "Eau"),
    ("DISTRIBUTED_COST", "2025", "GBP", "-105", "Eau"),
    ("DISTRIBUTED_COST", "2025", "EUR", "-28.01", "Gaz"),
    ("DISTRIBUTED_COST", "FY25", None, "#REF", "Gaz"),
)


@pytest.fixture(scope="module")
def small_books(spark, tmp_path_factory) -> str:
    def make_df(table, columns: str, rows, **defaults):
        return make_table(
            spark, table, [dict(zip(columns.split(), row)) for row in rows], **defaults
        )

    mapping_defaults = {"source_system": "ERP", "company_code": "*"}
    view_columns = (
        "measure_type reporting_year source_currency amount_source family subfamily"
    )
    budgets = [
        ("B1", "5"),
        ("B1", "5"),
        ("B1", "5.0"),
        ("B1", None),
        ("", "1"),
        ("", "1"),
    ]
    categories = [("WAGES", "Wages", "INDIRECT_COST"), ("RENT", "Rent", "DIRECT_COST")]
    late_mapping = {**MAPPINGS[0], "object_account": "700", "target_nature": "revenue"}
    tables = {
        "booked_facts": books.facts(spark, *FACTS),
        "cost_centres": books.centres(
            spark, ("S1", "SSC"), ("C1", "OCC"), ("C2", "OCC"), ("C3", "OCC")
        ),
        "service_lines": books.services(spark, *SERVICES),
        "allocation_rules": books.rules(spark, *RULES),
        "fx_quotes": books.make_quotes(spark, ("2025-01-15", "EUR", 0.5)),
        "ledger_entries": books.entries(spark, *ENTRIES),
        "ledger_mappings": make_table(
            spark, inputs.LEDGER_MAPPINGS, MAPPINGS, **mapping_defaults
        ),
        "late_mappings": make_table(
            spark, inputs.LATE_MAPPINGS, [late_mapping], **mapping_defaults
        ),
        "account_categories": make_df(
            inputs.ACCOUNT_CATEGORIES,
            "category_code category_name category_type",
            categories,
        ),
        "budget_lines": make_df(
            inputs.BUDGET_LINES,
            "source_row_id amount_source",
            budgets,
            source_system="PLAN",
        ),
        "activity_lines": make_df(
            inputs.ACTIVITY_LINES, "source_row_id", [["V1"], ["V1"]]
        ),
        "view_rows": make_df(
            inputs.VIEW_ROWS, view_columns, VIEW_ROWS, source_centre="Q1"
        ),
        "label_mappings": make_df(
            inputs.LABEL_MAPPINGS,
            "label_kind source_value label_en",
            [("FAMILY", "eau", "Water")],
        ),
    }
    folder = tmp_path_factory.mktemp("books")
    run_concurrently(
        spark,
        *(
            partial(df.write.parquet, f"{folder}/{name}.parquet")
            for name, df in tables.items()
        ),
    )
    return str(folder)


def test_close_check_flags_unknown_empty_and_misdated_periods_and_entities_without_postings(
    spark,
):
    entities_by_period = {
        "2023-12": "A B",
        "2024-01": "A",
        "2024-02": "A A a",
        "2024-03": "A a",
        "2024-12": "A",
        "2024-ANNUAL": "B",
    }
    facts_df = books.facts(
        spark,
        *(
            ("COST", code, period, 0)
            for period, codes in entities_by_period.items()
            for code in codes.split()
        ),
    )
    dated_facts_df = facts_df.withColumn(
        "transaction_date",
        F.when(F.col("period_id") >= "2024-02", F.lit(date(2024, 2, 29))),
    )
    report_df = closing.close_check(
        dated_facts_df, Settings(first_year=2024, last_year=2024)
    )
    assert report_df.count() == 14 * 5
    assert collect_sorted(
        report_df.filter("fact_rows + silent_entities > 0").drop("fact_type")
    ) == [
        ("2023-12", 2, 2, 0, 0, "UNKNOWN_PERIOD"),
        ("2024-01", 1, 1, 0, 1, "GAPS"),
        ("2024-02", 3, 2, 0, 0, "READY"),
        ("2024-03", 2, 2, 2, 0, "MISDATED"),
        ("2024-04", 0, 0, 0, 2, "EMPTY"),
        ("2024-12", 1, 1, 1, 0, "MISDATED"),
        ("2024-ANNUAL", 1, 1, 0, 0, "UNKNOWN_PERIOD"),
    ]


def test_alert_cases_span_year_boundaries_but_not_gaps_or_annual_periods(spark):
    periods = ["2023-ANNUAL", "2024-11", "2024-12", "2024-ANNUAL", "2025-01", "2025-03"]
    rows = [
        *({"period_id": period} for period in periods),
        {"period_id": "2025-02", "rule_name": "high_overhead"},
    ]
    alerts_df = make_table(
        spark,
        ALERTS,
        rows,
        entity_type="OCC",
        entity_code="C1",
        rule_name="cost_overrun",
    )
    cases_df = alerts.alert_cases(
        alerts_df,
        alerts_df,
        Settings(escalations={"cost_overrun": Escalation("Clerk", "Today")}),
    )
    assert collect_sorted(
        cases_df,
        "first_period",
        "last_period",
        "alert_count",
        "is_open",
        "escalation_path",
    ) == [
        ("2023-ANNUAL", "2023-ANNUAL", 1, False, "Clerk"),
        ("2024-11", "2025-01", 3, False, "Clerk"),
        ("2024-ANNUAL", "2024-ANNUAL", 1, False, "Clerk"),
        ("2025-02", "2025-02", 1, False, None),
        ("2025-03", "2025-03", 1, True, "Clerk"),
    ]


def test_variance_drivers_excludes_exact_ten_percent_overrun_and_breaks_ties_by_lowest_code_and_id(
    spark,
):
    tied_facts = [
        ("COST", "C1", "2025-01", amount, code)
        for amount, code in ((5, None), (2.5, "FUEL"), (2.5, "FUEL"))
    ]
    other_facts = [
        ("COST_BUDGET", "C1", "2025-01", 1),
        ("COST", "C2", "2025-01", 1.21),
        ("COST_BUDGET", "C2", "2025-01", 1.1),
    ]
    drivers_df = closing.variance_drivers(
        books.facts(spark, *tied_facts, *other_facts), books.centres(spark)
    )
    assert collect_sorted(
        drivers_df, "position", "category_code", "largest_fact_id"
    ) == [
        (1, "FUEL", 2),
        (2, None, 1),
        (3, "WAGES", None),
    ]
