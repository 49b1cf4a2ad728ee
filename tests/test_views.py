from __future__ import annotations

import hashlib
from decimal import Decimal

import pytest

from costloom.errors import ConfigurationError
from costloom.operators.views import extract_view, normalise_views
from costloom.plans.serving import Selection, build_report
from costloom.settings import Settings
from costloom.sources.inputs import (
    COST_CENTRES,
    LABEL_MAPPINGS,
    SERVICE_LINES,
    VIEW_ROWS,
)
from tests.support import collect_sorted, make_table

DIRECT = {
    "measure_type": "DIRECT_ALLOCATION",
    "source_centre": "q1",
    "source_service": "Pilotage",
}
INDIRECT_ALLOCATION_ROW = {
    "measure_type": "INDIRECT_ALLOCATION",
    "source_service": "Pilotage",
}
COST = {"measure_type": "COST_CENTRE_COST", "source_centre": "Q1"}
REVENUE = {"measure_type": "SERVICE_REVENUE", "source_service": "Pilotage"}


def view_rows(spark, *rows: dict):
    return make_table(
        spark, VIEW_ROWS, rows, reporting_year="2024", amount_source="-10"
    )


def label_lines(spark, *rows: dict):
    return make_table(spark, LABEL_MAPPINGS, rows)


def test_normalise_views_sums_absolute_costs_and_signed_revenue(spark):
    df = view_rows(
        spark,
        INDIRECT_ALLOCATION_ROW,
        {
            **INDIRECT_ALLOCATION_ROW,
            "amount_source": "4",
            "reporting_year": " 2024.7",
            "source_currency": "xof",
            "family": "unused",
        },
        REVENUE,
        {**REVENUE, "amount_source": "4", "service_category": "\t"},
        {**REVENUE, "amount_source": "NaN"},
        {**DIRECT, "source_centre": " "},
        {**COST, "reporting_year": "FY24"},
    )
    assert collect_sorted(
        normalise_views(df),
        "measure_type",
        "service_category",
        "family",
        "amount_source",
    ) == [
        ("INDIRECT_ALLOCATION", "Uncategorised", None, Decimal(14)),
        ("SERVICE_REVENUE", "Uncategorised", None, Decimal(-6)),
    ]


def test_extract_view_filters_on_raw_values_and_rejects_unknown_columns_and_views(
    spark,
):
    df = view_rows(
        spark,
        {**COST, "family": "Eau"},
        {**COST, "family": "Eau "},
        {**COST, "reporting_year": "2019"},
        REVENUE,
    )
    assert (
        extract_view(
            df, "cout_par_fcc", 2024, 2024, {"family": "Eau", "subfamily": ""}
        ).count()
        == 1
    )
    assert extract_view(df, "COST_CENTRE_COST", 2019, 2024, limit=2).count() == 2
    with pytest.raises(ConfigurationError, match="account"):
        extract_view(df, "COST_CENTRE_COST", 2024, 2024, {"account": "Dues"})
    with pytest.raises(ConfigurationError, match="Unknown view"):
        extract_view(df, "PROFIT", 2024, 2024)


def test_padded_values_stay_distinct_when_trimming_is_disabled(spark):
    df = view_rows(
        spark, COST, {**COST, "source_centre": "Q1 "}, {**COST, "source_centre": " "}
    )
    assert collect_sorted(
        normalise_views(df, settings=Settings(trim_view_texts=False)), "source_centre"
    ) == [("Q1",), ("Q1 ",)]
