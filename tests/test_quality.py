from __future__ import annotations

import json

import pytest
from costloom.quality.integrity import check_store
from costloom.quality.profiles import ledger_cardinalities, profile_views
from costloom.sources.inputs import SERVICE_LINES, VIEW_ROWS
from costloom.sources.outputs import ACTIVITY_VOLUMES
from costloom.sources.store import Append, Replace
from tests import books
from tests.support import collect_sorted, make_table


def test_view_profile_includes_measures_without_rows(spark):
    rows = [{"source_service": name} for name in (" b", "b", "É", "a", "\t")]
    profile_df = profile_views(
        make_table(
            spark,
            VIEW_ROWS,
            rows,
            measure_type="SERVICE_REVENUE",
            reporting_year="2025.0",
        ),
        2025,
        2,
    )
    result = {row[:2]: row[2:] for row in profile_df.collect()}
    assert len(result) == 16
    assert result["SERVICE_REVENUE", "source_service"] == (5, 1, 3, ["a", "b"])
    assert result["COST_CENTRE_COST", "source_centre"] == (0, 0, 0, [])


def test_check_store_detects_duplicate_keys_unknown_codes_and_invalid_values(
    spark, store
):
    assert check_store(store).count() == 0
    rows = [
        {"service_code": "P1", "volume_units": 1},
        {"service_code": "P9", "volume_units": -1},
    ]
    volumes = make_table(
        spark,
        ACTIVITY_VOLUMES,
        rows,
        source_system="GATE",
        source_row_id="V1",
        period_id="2024-01",
    )
    store.commit(
        Replace(SERVICE_LINES, books.services(spark)), Append(ACTIVITY_VOLUMES, volumes)
    )
    assert collect_sorted(check_store(store)) == [
        ("activity_volumes", "known_period_id", 2),
        ("activity_volumes", "known_service_code", 1),
        ("activity_volumes", "unique_key", 1),
        ("activity_volumes", "volume_not_negative", 1),
        ("service_lines", "unique_key", 0),
    ]
    store.commit(Replace(SERVICE_LINES))
    assert ("activity_volumes", "known_service_code", 2) in collect_sorted(
        check_store(store)
    )


def test_high_cardinality_estimates_are_independent_of_duplicates_and_partitioning(
    spark,
):
    def estimate_cardinalities(num_rows: int, num_partitions: int) -> tuple:
        lines = spark.range(num_rows, numPartitions=num_partitions).selectExpr(
            "id % 200000 AS source_row_id",
            "CAST(NULL AS BIGINT) AS document_number",
            "DATE '2024-01-01' AS transaction_date",
            "CAST(id % 1000 AS STRING) AS subsidiary",
            *(
                f"'' AS {name}"
                for name in ("company_code", "business_unit", "object_account")
            ),
        )
        return ledger_cardinalities(lines).first()[3:]

    assert (
        estimate_cardinalities(200_000, 1)
        == estimate_cardinalities(600_000, 7)
        == pytest.approx((200_000, 0, 1000), rel=0.05)
    )
