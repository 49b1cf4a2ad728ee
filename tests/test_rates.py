from __future__ import annotations

import random
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from costloom.errors import ConfigurationError
from costloom.operators.frames import create_literal_df
from costloom.operators.rates import annual_averages, current_rates
from costloom.reports.currencies import revalue_transactions
from costloom.settings import Settings
from costloom.sources.inputs import BOOKED_FACTS
from tests import books
from tests.support import assert_same_rows, collect_sorted, make_table

RATE_LOOKUP_SCHEMA = "currency string, day date"


@pytest.mark.parametrize("max_age", [0, 40, 400])
def test_as_of_rates_match_brute_force_search(spark, max_age):
    rng = random.Random(max_age)
    start = date(2022, 1, 1)
    days = [start + timedelta(rng.randrange(300)) for _ in range(12)]
    quotes = [
        (rng.choice(days), rng.choice(["EUR", "USD"]), line_no, f"P{line_no}")
        for line_no in range(1, 30)
    ]
    lookup_keys = [
        (currency, start + timedelta(offset))
        for currency in ("EUR", "MGA")
        for offset in range(-2, 720)
    ]

    def get_expected_rate(currency: str, day: date) -> tuple:
        candidates = [
            (quote_date, line_no)
            for quote_date, source_currency, line_no, _ in quotes
            if source_currency == currency and quote_date <= day
        ]
        if not candidates:
            return "MISSING", None, None
        quote_date, line_no = max(candidates)
        return (
            ("OK", quote_date, float(line_no))
            if (day - quote_date).days <= max_age
            else ("STALE", None, None)
        )

    rates = books.make_rate_book(
        spark, *quotes, settings=Settings(max_rate_age_days=max_age)
    )
    result_df = rates.with_status(
        rates.on_date(
            create_literal_df(spark, RATE_LOOKUP_SCHEMA, lookup_keys), "currency", "day"
        ),
        "currency",
        "day",
    )
    result = collect_sorted(
        result_df, "currency", "day", "status", "fx_rate_date", "fx_rate"
    )
    assert_same_rows(result, [(*key, *get_expected_rate(*key)) for key in lookup_keys])


def test_cross_rates_are_triangulated_through_base_currency(spark):
    quotes = [
        ("2024-03-01", "EUR", 0.8, "E"),
        ("2024-02-01", "USD", 0.6, "U"),
        ("2024-01-01", "GBP", 2, "WRONG"),
    ]
    rates = books.make_rate_book(
        spark, *quotes, ("2024-01-01", "CHF", 1.1, "DIRECT", "EUR")
    )
    lookup_keys = [
        (currency, "2024-03-10") for currency in ("EUR", "GBP", "USD", "CHF", None)
    ] + [("EUR", None)]
    result_df = rates.on_date(
        create_literal_df(spark, RATE_LOOKUP_SCHEMA, lookup_keys),
        "currency",
        "day",
        F.lit("EUR"),
    )
    assert_same_rows(
        collect_sorted(result_df, "currency", "fx_rate_date", "fx_provider", "fx_rate"),
        [
            ("EUR", date(2024, 3, 10), "IDENTITY", 1.0),
            ("GBP", date(2024, 3, 1), "E", 1.25),
            ("USD", date(2024, 2, 1), "U|E", 0.75),
            *((currency, None, None, None) for currency in ("CHF", None, "EUR")),
        ],
    )


def test_annual_rates_follow_selected_policy(spark):
    quotes = [
        ("2024-01-31", "EUR", 0.5, "B"),
        ("2024-01-31", "EUR", 0.7, "B"),
        ("2024-11-30", "EUR", 0.9, "A", "GBP", "1"),
    ]
    averages = annual_averages(current_rates(books.make_quotes(spark, *quotes)))
    assert collect_sorted(averages, "observations", "is_estimated", "provider") == [
        (2, True, "ANNUAL_AVERAGE[A,B]")
    ]

    rates = books.make_rate_book(spark, *quotes)
    years = create_literal_df(spark, "year int", [[2024], [2025], [2026]])
    for policy, expected in {
        "ANNUAL_AVERAGE": [0.8, None, None],
        "YEAR_END": [0.9, 0.9, None],
    }.items():
        result_df = rates.for_year(years, F.lit("EUR"), "year", policy=policy)
        assert [
            rate for _, rate in collect_sorted(result_df, "year", "fx_rate")
        ] == expected
    with pytest.raises(ConfigurationError):
        rates.for_year(years, F.lit("EUR"), "year", policy="MEDIAN")


def test_display_falls_back_to_base_currency(spark):
    input_df = create_literal_df(
        spark,
        RATE_LOOKUP_SCHEMA,
        [("EUR", "2024-12-31"), ("EUR", "2026-12-31"), ("GBP", "2026-12-31")],
    )
    display_rates = books.make_rate_book(spark, ("2024-01-01", "EUR", 0.8)).for_display(
        input_df, "currency", "day"
    )
    assert [row[2:] for row in collect_sorted(display_rates)] == [
        ("EUR", 1.25, False),
        ("GBP", 1.0, True),
        ("GBP", 1.0, False),
    ]


def test_revaluation_preserves_unconvertible_amounts_and_needs_no_date_for_base_currency(
    spark,
):
    rows = [
        {"source_currency": " eur", "transaction_date": "2024-03-01"},
        {
            "source_currency": "EUR",
            "transaction_date": "2024-03-01",
            "amount_source": None,
        },
        {"source_currency": "EUR"},
        {"source_currency": "GBP"},
        {},
    ]
    facts = make_table(
        spark,
        BOOKED_FACTS,
        rows,
        fact_type="COST",
        period_id="2024-03",
        amount=7,
        amount_source=10,
    )
    revalued_df = revalue_transactions(
        facts, books.make_rate_book(spark, ("2024-01-01", "EUR", 0.8))
    )
    result = collect_sorted(
        revalued_df,
        "source_currency",
        "fact_rows",
        "unconverted_rows",
        "restated_amount",
    )
    assert result == [("", 1, 1, 7.0), ("EUR", 3, 2, 22.0), ("GBP", 1, 0, 10.0)]
