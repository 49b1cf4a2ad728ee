"""End-to-end pipeline tests on input that is empty or has many missing and malformed values."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from costloom.queries import currencies, indicators, ledger, reports, views
from costloom.sources.inputs import INPUT_TABLES
from tests.support import get_data_dir

# Corruption rate and target columns per table. A single invalid value causes a whole budget file to be rejected.
CORRUPTION_SPECS = {
    "ledger_entries": (
        0.05,
        "company_code business_unit object_account subsidiary source_currency ledger_type",
    ),
    "budget_lines": (
        0.002,
        "source_row_id company_code subsidiary period_id amount_source source_currency",
    ),
    "booked_facts": (
        0.1,
        "category_code category_type transaction_date amount_source source_currency",
    ),
    "view_rows": (
        0.1,
        "reporting_year source_centre source_centre_name service_category source_service amount_source",
    ),
    "fx_quotes": (0.02, "rate_date from_currency to_currency provider rate"),
    "ledger_mappings": (
        0.02,
        "company_code business_unit subsidiary target_nature valid_from valid_to",
    ),
    "label_mappings": (
        0.2,
        "source_category source_value target_code label_fr label_en category_fr",
    ),
}


def corrupt_value(value: object, rng: random.Random) -> object:
    """Return a synthetically corrupted version of a value. Non-string values become null."""
    if not isinstance(value, str):
        return None
    return rng.choice(
        [
            None,
            "",
            "\t",
            "*",
            f"\xa0{value}\N{NARROW NO-BREAK SPACE}",
            f"{value}\n",
            value.lower(),
        ]
    )


def read_sample_table(name: str) -> pa.Table:
    return pq.read_table(Path(get_data_dir("sf0.001"), f"{name}.parquet"))


@pytest.fixture(scope="module")
def spoiled_folder(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("spoiled")
    for name in INPUT_TABLES:
        table, (rate, columns) = read_sample_table(name), CORRUPTION_SPECS.get(
            name, (0, "")
        )
        rows = table.to_pylist()
        for row in rows:
            # Seed with the row's contents so that exact duplicates are corrupted identically.
            rng = random.Random(repr(row))
            row.update(
                {
                    column: corrupt_value(row[column], rng)
                    for column in columns.split()
                    if rng.random() < rate
                }
            )
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), folder / f"{name}.parquet"
        )
    return str(folder)


@pytest.fixture(scope="module")
def empty_folder(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("empty")
    for name in INPUT_TABLES:
        pq.write_table(
            read_sample_table(name).schema.empty_table(), folder / f"{name}.parquet"
        )
    return str(folder)


@pytest.mark.parametrize(
    "query",
    [
        indicators.sources_to_indicators_run,
        views.view_analytics_run,
        reports.result_trend,
        ledger.ledger_reject_replay,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_folder, query):
    assert query(spark, empty_folder).collect() == []
