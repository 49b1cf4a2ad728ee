from __future__ import annotations

import random
from datetime import date
from itertools import product

import pytest
from costloom.operators.frames import create_literal_df
from costloom.operators.mappings import (
    SERVICE,
    MappingLookup,
    validate_mappings,
    current_mappings,
)
from costloom.sources.inputs import LEDGER_MAPPINGS
from tests.support import collect_sorted, make_table

CODE_COLUMNS = (
    "source_system",
    "company_code",
    "business_unit",
    "object_account",
    "subsidiary",
)
LINE = f"id int, {' string, '.join(CODE_COLUMNS)} string, day date"

# For each mapping kind: the exact-match join key, and the wildcard keys in priority order.
JOIN_KEYS_BY_KIND = {
    "ACCOUNT": ("object_account", ["company_code", "subsidiary"]),
    "CENTRE": ("business_unit", ["company_code"]),
    "SERVICE": ("object_account", ["company_code", "business_unit", "subsidiary"]),
}


def test_validation_applies_defaults_and_flags_invalid_mappings(spark):
    mapping_rows = [
        {"mapping_kind": "ACCOUNT", "subsidiary": " ", "target_nature": "cost"},
        {
            "mapping_kind": "SERVICE",
            "business_unit": None,
            "subsidiary": " A1 ",
            "sign_multiplier": 2,
        },
        {"mapping_kind": "CENTRE", "business_unit": " U1"},
        {"mapping_kind": "CENTRE", "business_unit": "\t"},
        {"mapping_kind": "ACCOUNT", "target_nature": " COST"},
        {"mapping_kind": "SERVICE", "target_code": ""},
        {"mapping_kind": "SERVICE", "company_code": None},
    ]
    common_fields = {
        "source_system": "ERP",
        "company_code": "*",
        "business_unit": "U",
        "object_account": "6",
        "target_code": "T",
    }
    validated_df = validate_mappings(
        make_table(spark, LEDGER_MAPPINGS, mapping_rows, **common_fields)
    )
    result = collect_sorted(
        validated_df,
        "line_no",
        "fault",
        "business_unit",
        "object_account",
        "subsidiary",
        "sign_multiplier",
    )
    assert result[:3] == [
        (1, None, None, "6", "*", 1.0),
        (2, None, "*", "6", "A1", None),
        (3, None, " U1", None, None, None),
    ]
    assert [row[1] for row in result[3:]] == [
        "MISSING_MATCH_FIELD",
        "BAD_NATURE",
        "MISSING_TARGET",
        "MISSING_SOURCE",
    ]


def test_exact_company_match_takes_precedence_over_unit_and_subsidiary_while_valid(
    spark,
):
    mapping_rows = [
        {
            "company_code": "*",
            "business_unit": "U1",
            "subsidiary": "A",
            "target_code": "BY_UNIT",
        },
        {"company_code": "001", "valid_to": "2024-06-30", "target_code": "BY_COMPANY"},
    ]
    mappings = make_table(
        spark,
        LEDGER_MAPPINGS,
        mapping_rows,
        mapping_kind="SERVICE",
        source_system="ERP",
        object_account="7",
    )
    days = [date(2024, 6, 30), date(2024, 7, 1)]
    input_df = create_literal_df(
        spark,
        LINE,
        [(index, "ERP", "001", "U1", "7", "A", day) for index, day in enumerate(days)],
    )
    lookup = MappingLookup(current_mappings(validate_mappings(mappings)))
    mapped_df = lookup.look_up(input_df, SERVICE, "day", target="target_code")
    assert collect_sorted(mapped_df, "id", "target") == [
        (0, "BY_COMPANY"),
        (1, "BY_UNIT"),
    ]


@pytest.mark.parametrize("kind", JOIN_KEYS_BY_KIND)
def test_lookup_matches_brute_force_search(spark, kind):
    rng, (exact_key, wildcard_keys) = random.Random(7), JOIN_KEYS_BY_KIND[kind]
    bounds = [
        None,
        date(1960, 1, 1),
        date(2023, 1, 1),
        date(2024, 1, 1),
        date(2025, 1, 1),
    ]
    mapping_rows = [
        {
            **{name: rng.choice(["a", "b", "*"]) for name in CODE_COLUMNS},
            "valid_from": rng.choice(bounds),
            "valid_to": rng.choice([None, *bounds]),
        }
        for _ in range(200)
    ]
    common_fields = {"mapping_kind": kind, "target_code": "T", "target_nature": "COST"}
    mappings = current_mappings(
        validate_mappings(
            make_table(spark, LEDGER_MAPPINGS, mapping_rows, **common_fields)
        )
    )
    days = [date(2023, 12, 31), date(2024, 1, 1), date(2026, 1, 1)]
    combinations = product(["a", "b"], *[["a", "b", "*", None]] * 4, days)
    input_rows = [
        dict(zip(("id", *CODE_COLUMNS, "day"), (index, *values)))
        for index, values in enumerate(combinations)
    ]
    candidates = mappings.collect()

    def find_best_match(line: dict) -> int | None:
        matches = [
            (
                [mapping[name] != "*" for name in wildcard_keys],
                mapping.valid_from or date.min,
                mapping.line_no,
            )
            for mapping in candidates
            if all(mapping[name] == line[name] for name in ("source_system", exact_key))
            and all(mapping[name] in ("*", line[name]) for name in wildcard_keys)
            and (mapping.valid_from or date.min)
            <= line["day"]
            <= (mapping.valid_to or date.max)
        ]
        return max(matches)[-1] if matches else None

    input_df = create_literal_df(
        spark, LINE, [list(line.values()) for line in input_rows]
    )
    expected = [(line["id"], find_best_match(line)) for line in input_rows]
    assert (
        collect_sorted(
            MappingLookup(mappings).look_up(input_df, kind, "day", chosen="line_no"),
            "id",
            "chosen",
        )
        == expected
    )
    assert len({line_no for _, line_no in expected}) > 5
