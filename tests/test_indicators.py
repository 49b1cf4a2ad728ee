from __future__ import annotations

import random
from datetime import UTC, datetime
from decimal import Decimal

import pytest

from costloom.errors import UnbalancedRulesError
from costloom.operators.alerts import (
    generate_all_alerts,
    generate_centre_alerts,
    generate_service_alerts,
)
from costloom.operators.allocation import find_unbalanced_sources
from costloom.operators.centre_tree import resolve_ancestors, subtree_costs
from costloom.operators.cost_model import CostModel
from costloom.operators.reciprocal import allocate_reciprocal_costs
from costloom.plans.indicators import refresh_indicators, run_indicators
from costloom.reports.allocations import (
    reconcile_allocation_stages,
    trace_indirect_costs,
)
from costloom.settings import Threshold
from costloom.sources.outputs import (
    ALERTS,
    CENTRE_INDICATORS,
    RESULT_TABLES,
    SERVICE_INDICATORS,
)
from costloom.sources.store import Store
from tests import books
from tests.support import assert_same_rows, collect_sorted, make_table


def make_cost_model(spark, *facts: tuple) -> CostModel:
    return CostModel.of_facts(
        books.facts(spark, *facts), books.centres(spark), books.rules(spark)
    )


def test_rule_percentages_must_sum_to_100_within_tolerance(spark):
    rules = books.rules(
        spark,
        (1, "LOW", "A", "99.999"),
        (1, "OFF", "A", "99.9989"),
        (2, "HIGH", "A", 100),
        (2, "HIGH", "B", "0.001"),
    )
    assert collect_sorted(find_unbalanced_sources(rules), "source_code") == [("OFF",)]


def test_allocates_both_phases_and_reconciliation_flags_unallocated_cost(spark):
    model = make_cost_model(
        spark,
        ("COST", "S1", "2024-01", 100, "RENT", "INDIRECT_COST"),
        ("COST", "S2", "2024-01", 7),
        ("COST", "C1", "2024-01", 30),
        ("COST", "C1", "2024-01", 90, None, None),
        ("COST", "GONE", "2024-01", 5),
        ("REVENUE", "P9", "2024-01", 10),
        ("REVENUE_BUDGET", "P2", "2024-01", 10),
    )
    centre_columns = (
        "centre_code",
        "total_direct_cost",
        "allocated_ssc_cost",
        "cost_variance_pct",
        "top_cost_category_share",
    )
    assert collect_sorted(model.centre_indicators, *centre_columns) == [
        ("C1", 30, 60, None, 75.0)
    ]
    service_columns = (
        "service_code",
        "total_attributed_cost",
        "analytical_margin_pct",
        "cost_recovery_ratio",
    )
    assert collect_sorted(model.service_indicators, *service_columns) == [
        ("P1", 90, None, 0.0),
        ("P9", 0, 100.0, None),
    ]
    assert collect_sorted(reconcile_allocation_stages(model)) == [
        ("2024-01", 232, 107, 30, 95, 100, 60, 90, 90, False, False, True)
    ]


def test_indirect_cost_is_traced_only_through_centres_that_absorbed_it(spark):
    shared_costs = [("COST", "S1", period, 100) for period in ("2024-01", "2024-02")]
    model = make_cost_model(spark, *shared_costs, ("COST", "C1", "2024-01", 1))
    assert collect_sorted(trace_indirect_costs(model)) == [
        (2024, "P1", "S1", 60, 100.0)
    ]


def test_ytd_totals_reset_each_year_and_skip_missing_periods(spark):
    revenue_rows = [("2023-12", 50, 100), ("2024-01", 120, 100), ("2024-03", 60, 100)]
    model = make_cost_model(
        spark,
        *(("REVENUE", "P1", period, actual) for period, actual, _ in revenue_rows),
        *(
            ("REVENUE_BUDGET", "P1", period, budget)
            for period, _, budget in [*revenue_rows, ("2024-02", None, 999)]
        ),
    )
    result = collect_sorted(
        model.service_indicators, "period_id", "revenue_budget_achievement_ytd"
    )
    assert result == [("2023-12", 0.5), ("2024-01", 1.2), ("2024-03", 0.9)]


def test_offsetting_revenue_sums_to_exact_zero_and_margin_is_null(spark):
    model = make_cost_model(
        spark,
        *(("REVENUE", "P1", "2024-01", amount) for amount in ("0.10", "0.20", "-0.30")),
    )
    assert collect_sorted(
        model.service_indicators, "actual_revenue", "analytical_margin_pct"
    ) == [(Decimal(0), None)]


def test_alert_fires_only_when_threshold_is_strictly_exceeded(spark):
    model = make_cost_model(
        spark,
        *(("COST_BUDGET", "C1", period, "0.70") for period in ("2023-01", "2024-01")),
        ("COST", "C1", "2023-01", "0.77"),
        ("COST", "C1", "2024-01", "0.78"),
    )
    assert collect_sorted(
        generate_centre_alerts(model.centre_indicators), "period_id", "rule_name"
    ) == [
        ("2023-01", "cost_overrun"),
        ("2024-01", "cost_overrun"),
        ("2024-01", "material_variance"),
    ]


def test_thresholds_are_configurable_and_null_cost_triggers_only_data_quality_alert(
    spark,
):
    rows = [{"service_code": "P1", "total_attributed_cost": 10}, {"service_code": "P2"}]
    services = make_table(
        spark, SERVICE_INDICATORS, rows, actual_revenue=5, cost_recovery_ratio=0.5
    )
    rows = [
        {"centre_code": "C1", "overhead_share_pct": 99},
        {"total_occ_cost": 1, "overhead_share_pct": "NaN"},
    ]
    centres = make_table(spark, CENTRE_INDICATORS, rows)
    assert collect_sorted(
        generate_all_alerts(centres, services), "entity_code", "rule_name"
    ) == [
        ("C1", "data_quality"),
        ("P1", "critical_deficit"),
        ("P1", "low_cost_recovery"),
        ("P2", "data_quality"),
    ]
    custom_alerts = generate_service_alerts(
        services, {"low_cost_recovery": Threshold(0.6, "CRITICAL")}
    )
    assert collect_sorted(
        custom_alerts, "rule_name", "severity", "threshold_value"
    ) == [("low_cost_recovery", "CRITICAL", 0.6)]
    assert generate_service_alerts(services, {}).count() == 0


def test_full_run_overwrites_previous_results_unless_rules_are_unbalanced(spark, store):
    centres = books.centres(spark)
    rules = books.rules(spark)
    run_indicators(
        store, books.facts(spark, ("COST", "C1", "2023-01", 1)), centres, rules
    )
    new_facts = books.facts(spark, ("COST", "C1", "2024-01", 1))
    with pytest.raises(UnbalancedRulesError, match="phase 2 C1 gives 90"):
        run_indicators(
            store, new_facts, centres, books.rules(spark, (2, "C1", "P1", 90))
        )
    assert collect_sorted(store.read(CENTRE_INDICATORS), "period_id") == [("2023-01",)]
    run_indicators(store, new_facts, centres, rules)
    assert set(collect_sorted(store.read(ALERTS), "period_id")) == {("2024-01",)}


def test_incremental_refresh_matches_full_run_and_preserves_unaffected_partitions(
    spark, store, tmp_path
):
    watermark = datetime(2026, 7, 1, tzinfo=UTC)
    late_fields = ("WAGES", "DIRECT_COST", "2026-07-01 00:00:00Z")
    initial_rows = [
        ("COST", "C1", period, 10) for period in ("2023-05", "2024-01", "2024-02")
    ]
    all_facts = books.facts(
        spark,
        *initial_rows,
        ("COST", "S1", "2024-01", 50, *late_fields),
        ("COST", "C2", "2025-01", 5, *late_fields),
    )
    master_data = books.centres(spark), books.rules(spark)
    run_indicators(store, books.facts(spark, *initial_rows), *master_data)
    original_partitions = [store.folders(table, [2023]) for table in RESULT_TABLES]

    assert refresh_indicators(store, all_facts, *master_data, since=watermark) == [
        2024,
        2025,
    ]
    assert [
        store.folders(table, [2023]) for table in RESULT_TABLES
    ] == original_partitions
    full_run_store = Store(spark, str(tmp_path / "in_full"))
    run_indicators(full_run_store, all_facts, *master_data)
    for table in RESULT_TABLES:
        assert collect_sorted(store.read(table)) == collect_sorted(
            full_run_store.read(table)
        )


def test_ancestors_match_reference_traversal_with_cycles_and_deep_hierarchy(spark):
    rng = random.Random(3)
    parents = {
        f"N{index}": rng.choice([None, "GONE", *(f"N{other}" for other in range(40))])
        for index in range(40)
    }
    parents |= {f"L{index}": f"L{index + 1}" for index in range(150)}
    parents |= {"SELF": "SELF", "A": "B", "B": "A", "L150": "A"}

    def get_expected_ancestors(code: str) -> list[str]:
        visited = [code]
        while (parent := parents[visited[-1]]) in parents and parent not in visited:
            visited.append(parent)
        return visited[1:]

    centres = books.centres(
        spark, *((code, "OCC", parent) for code, parent in parents.items())
    )
    assert dict(resolve_ancestors(centres).collect()) == {
        code: get_expected_ancestors(code) for code in parents
    }


def test_subtrees_count_centres_without_cost_and_ignore_unknown_centres(spark):
    centres = books.centres(
        spark,
        ("ROOT", "POOL"),
        ("A", "OCC", "ROOT"),
        ("B", "OCC", "A"),
        ("IDLE", "OCC", "A"),
    )
    facts = books.facts(
        spark,
        ("COST", "A", "2024-01", 1),
        ("COST", "B", "2024-ANNUAL", 2),
        ("COST", "X", "2024-01", 4),
    )
    expected = [
        ("A", 2024, 1, 3, 1, 3),
        ("B", 2024, 2, 1, 2, 2),
        ("ROOT", 2024, 0, 4, 0, 3),
    ]
    assert collect_sorted(subtree_costs(facts, centres)) == expected


def test_reciprocal_allocation_matches_linear_system_solution(spark):
    charges = [
        ("S1", "S2", 20),
        ("S1", "C1", 80),
        ("S2", "S1", 50),
        ("S2", "C2", 50),
        ("C1", "C2", 100),
    ]
    rules = books.rules(spark, *((1, *charge, "MUTUAL") for charge in charges))
    facts = books.facts(
        spark, ("COST", "S1", "2024-01", 90), ("COST", "C1", "2024-02", 5)
    )
    allocated_df = allocate_reciprocal_costs(facts, books.centres(spark), rules)
    expected = [
        ("C1", 0.0, 80.0),
        ("C2", 0.0, 10.0),
        ("S1", 90.0, 100.0),
        ("S2", 0.0, 20.0),
    ]
    assert_same_rows(
        collect_sorted(allocated_df, "centre_code", "own_cost", "full_cost"), expected
    )

    no_rules_df = allocate_reciprocal_costs(
        facts, books.centres(spark), books.rules(spark)
    )
    assert collect_sorted(no_rules_df, "received_cost") == [(0.0,)] * 4
