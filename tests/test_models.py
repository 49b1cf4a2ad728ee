from __future__ import annotations

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F
from costloom.models.categories import suggest_categories
from costloom.models.planning import cost_by_volume, forecast_revenue
from costloom.operators.frames import create_literal_df
from costloom.sources.outputs import SERVICE_INDICATORS
from tests import books
from tests.support import assert_same_rows, collect_sorted, make_table


def test_forecast_matches_numpy_least_squares_fit(spark):
    revenue = np.random.default_rng(1).integers(-50, 500, 36) * (np.arange(36) % 5 > 0)
    months = [
        f"{year}-{month:02d}" for year in range(2021, 2024) for month in range(1, 13)
    ]
    history = [
        ("REVENUE", "P1", month, amount)
        for month, amount in zip(months, revenue)
        if amount
    ]
    non_training_rows = [
        ("REVENUE", "P1", "2022-ANNUAL", 999),
        ("REVENUE", "P1", "2024-02", 77),
        ("REVENUE", "P2", "2024-01", 1),
    ]
    design_matrix = np.column_stack([np.tile(np.eye(12), (4, 1)), np.arange(48)])
    weights = np.linalg.lstsq(design_matrix[:36], revenue)[0]

    forecast = forecast_revenue(
        books.facts(spark, *history, *non_training_rows),
        books.services(spark),
        2021,
        2024,
    )
    expected = [
        (
            "P1",
            f"2024-{month:02d}",
            float(weights[-1]),
            float(value),
            77.0 if month == 2 else 0.0,
        )
        for month, value in enumerate(design_matrix[36:] @ weights, 1)
    ]
    assert_same_rows(forecast.collect(), expected)


def test_cost_regression_requires_three_months_and_two_distinct_volumes(spark):
    observations = {
        "LINE": [(1, 12), (2, 14), (4, 18), (0, 999)],
        "FLAT": [(1, "0.1"), (2, "0.1"), (3, "0.1")],
        "SHORT": [(1, 1), (2, 2)],
        "STEADY": [(5, 1), (5, 2), (5, 3)],
    }
    rows = [
        {
            "service_code": code,
            "period_id": f"2024-0{month}",
            "activity_volume": volume,
            "total_attributed_cost": cost,
        }
        for code, points in observations.items()
        for month, (volume, cost) in enumerate(points, 1)
    ]
    regression_df = cost_by_volume(make_table(spark, SERVICE_INDICATORS, rows))
    assert_same_rows(
        regression_df.collect(),
        [("FLAT", 3, 0.1, 0.0, None), ("LINE", 3, 10.0, 2.0, 1.0)],
    )


def test_category_suggestions_ignore_case_handle_unseen_text_and_require_training_data(
    spark,
):
    training_rows = [
        ("diesel fuel", "FUEL"),
        ("fuel 2024", "FUEL"),
        ("Maß überprüft", "REPAIR"),
    ]
    unlabelled_rows = [("MASS", None), ("maß", None), ("", None), ("unheard of", None)]
    schema = "source_row_id int, description string, category_code string"
    lines = create_literal_df(
        spark,
        schema,
        [(row_id, *row) for row_id, row in enumerate(unlabelled_rows + training_rows)],
    )
    lines = lines.withColumns(
        {"batch_no": F.lit(1), "transaction_date": F.lit(date(2024, 1, 1))}
    )
    suggestions = collect_sorted(
        suggest_categories(lines, date(2025, 1, 1)),
        "source_row_id",
        "suggested_category",
    )
    assert [category for _, category in suggestions][:3] == ["REPAIR", "REPAIR", "FUEL"]
    assert suggestions[3][1] in ("FUEL", "REPAIR")
    assert suggest_categories(lines, date(2020, 1, 1)).count() == 0

    single_category_df = lines.filter("category_code IS DISTINCT FROM 'REPAIR'")
    result = collect_sorted(
        suggest_categories(single_category_df, date(2025, 1, 1)),
        "suggested_category",
        "confidence",
    )
    assert result == [("FUEL", 1.0)] * len(unlabelled_rows)
