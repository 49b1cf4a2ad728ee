from __future__ import annotations

import pytest

from costloom.errors import ConfigurationError
from costloom.quality.reconciliation import warn_on_total_mismatch
from costloom.reports import centres, revenue, services, trends
from costloom.sources.outputs import SERVICE_INDICATORS
from tests import books
from tests.support import collect_sorted, make_table


def make_indicators(spark, *rows: tuple):
    columns = ("service_code", "period_id", "service_net_position", "actual_revenue")
    return make_table(
        spark,
        SERVICE_INDICATORS,
        [dict(zip(columns, row)) for row in rows],
        total_attributed_cost=1,
    )


def test_rollup_computes_ratios_from_sums_and_localises_labels(spark):
    services_df = books.services(spark, ("P1", "Pilotage ", "Nautique", "", "Marine"))
    indicators = make_indicators(
        spark,
        ("P1", "2024-01", 10, 10),
        ("P1", "2024-02", 0, 90),
        ("P1", "2023-01", 5, 5),
        ("X", "2024-01", 1, 1),
    )
    columns = (
        "service_name",
        "service_category",
        "budgeted_revenue",
        "analytical_margin_pct",
    )
    assert collect_sorted(
        services.service_rollup(indicators, services_df, 2024), *columns
    ) == [("Pilotage ", "Marine", None, 10.0)]
    january_rollup = services.service_rollup(
        indicators, services_df, 2024, "2024-01", "fr"
    )
    assert collect_sorted(january_rollup, *columns) == [
        ("Pilotage ", "Nautique", None, 100.0)
    ]
    assert (
        services.build_result_matrix(
            services.service_rollup(indicators, services_df, 2020)
        ).count()
        == 0
    )
    with pytest.raises(ConfigurationError):
        services.service_rollup(indicators, services_df, 2024, language="de")


def test_top_series_are_ranked_across_years_and_category_named_others_stays_separate(
    spark,
):
    services_df = books.services(
        spark,
        ("A", "a", "Others"),
        ("B", "b", " "),
        ("C", "c", "Froid"),
        ("D", "d", "Vrac"),
    )
    indicators = make_indicators(
        spark,
        *(
            ("A", "2023-07", 100),
            ("B", "2023-07", 30),
            ("C", "2024-07", 20),
            ("D", "2024-07", -5),
        ),
        *(("C", "2024-08", 500), ("C", "2024-ANNUAL", 500), ("C", "2025-07", 500)),
    )
    series = trends.build_annual_series(
        indicators, services_df, "service_net_position", 2024, "2024-07"
    )
    assert collect_sorted(trends.group_top_series(series, 2)) == [
        (2023, "Not specified", False, 30),
        (2023, "Others", False, 100),
        (2024, "Others", True, 15),
    ]
    names = ["Others", "Not specified"]
    expected = [(2023, names, 100, 30, 0, 130), (2024, names, 0, 0, 15, 15)]
    assert collect_sorted(trends.build_trend_matrix(series, "net", 2)) == expected


def test_trend_change_uses_absolute_first_year_value_and_ties_resolve_to_earliest_year(
    spark,
):
    indicators = make_indicators(
        spark, ("P1", "2021-01", -10), ("P1", "2022-01", 5), ("P1", "2024-01", 5)
    )
    summary = trends.summarise_trends(indicators, books.services(spark))
    result = collect_sorted(
        summary, "measure", "best_year", "worst_year", "variation_pct"
    )
    assert result == [("CHARGES", 2021, 2021, 0.0), ("RESULT", 2022, 2021, 150.0)]


def test_revenue_tree_aggregates_exact_remainder_into_leaf_node(spark, caplog):
    services_df = books.services(
        spark, ("A", "Quai", "Mer"), ("B", "Others", "Mer"), ("C", "Silo", "Vrac")
    )
    revenue_rows = [
        ("A", 10, "DUES"),
        ("B", 50, "DUES"),
        ("B", -20, " "),
        ("C", 7, "DUES"),
        ("GONE", -9, "DUES"),
    ]
    facts = books.facts(
        spark,
        *(
            ("REVENUE", code, "2024-01", amount, account)
            for code, amount, account in revenue_rows
        ),
    )
    assert collect_sorted(
        revenue.build_revenue_tree(facts, services_df, count=1),
        "node_id",
        "is_other",
        "value",
        "signed_value",
    ) == [
        ("Revenue", False, 38, 38),
        ("Revenue / Mer", False, 40, 40),
        ("Revenue / Mer / Others", False, 30, 30),
        ("Revenue / Mer / Others", True, 10, 10),
        ("Revenue / Mer / Others / DUES", False, 50, 50),
        ("Revenue / Mer / Others / Others", True, 0, -20),
        ("Revenue / Others", True, 0, -2),
    ]
    assert collect_sorted(
        revenue.build_revenue_tree(books.facts(spark), services_df),
        "node_id",
        "signed_value",
    ) == [("Revenue", 0)]
    assert not caplog.records


def test_total_mismatch_above_one_cent_warns_without_raising(spark, caplog):
    source_df, within_tolerance_df, mismatched_df = (
        books.facts(spark, ("REVENUE", "P1", "2024-01", amount))
        for amount in ("1.00", "1.01", "1.02")
    )
    assert warn_on_total_mismatch(
        "The report", within_tolerance_df, source_df, "amount"
    )
    assert not warn_on_total_mismatch(
        "The report", mismatched_df, source_df, "amount", ["period_id"]
    )
    assert len(caplog.records) == 1 and "2024-01" in caplog.text


def test_budget_vs_actual_warns_when_budgets_are_missing(spark, caplog):
    report = centres.budget_vs_actual(
        books.facts(spark, ("COST", "C1", "2024-01", 5)), books.centres(spark), 2024
    )
    assert collect_sorted(report, "position", "level", "consumption") == [
        (0, "TOTAL", 0.0),
        (1, "CENTRE", None),
    ]
    assert "no cost budgets" in caplog.text


def test_budget_outlook_adds_remaining_budget_to_ytd_actuals(spark):
    budgets = [("COST_BUDGET", "C1", period, 50) for period in ("2024-01", "2024-02")]
    costs = [
        ("COST", "C1", "2024-01", 60),
        ("COST", "C1", "2024-02", 45),
        ("COST", "C1", "2025-01", 7),
    ]
    outlook = centres.budget_outlook(
        books.facts(spark, *budgets, *costs), books.centres(spark)
    )
    assert collect_sorted(
        outlook, "period_id", "outlook", "is_exhausted", "outlook_variance_pct"
    ) == [
        ("2024-01", 110, False, 10.0),
        ("2024-02", 105, True, 5.0),
        ("2025-01", 7, False, None),
    ]


def test_price_volume_bridge_reconciles_for_new_paused_and_discontinued_services(spark):
    annual_totals = {2020: (100, 10), 2021: (180, 15), 2022: (90, 0), 2024: (50, 5)}
    revenue_rows = [
        ("REVENUE", "P1", f"{year}-01", amount)
        for year, (amount, _) in annual_totals.items()
    ]
    volume_rows = [
        ("VOLUME", "P1", f"{year}-02", units)
        for year, (_, units) in annual_totals.items()
    ]
    bridge = revenue.price_volume_bridge(
        books.facts(
            spark, *revenue_rows, *volume_rows, ("REVENUE", "P2", "2021-ANNUAL", 7)
        )
    )
    assert collect_sorted(bridge) == [
        ("P1", 2021, 100, 50, 30, 0, 180),
        ("P1", 2022, 180, 0, 0, -90, 90),
        ("P1", 2023, 90, 0, 0, -90, 0),
        ("P1", 2024, 0, 0, 0, 50, 50),
        ("P2", 2021, 0, 0, 0, 7, 7),
        ("P2", 2022, 7, 0, 0, -7, 0),
    ]
