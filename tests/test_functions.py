from __future__ import annotations

import hashlib
import random
import unicodedata
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Context, Decimal, InvalidOperation

import pytest

from costloom.errors import ConfigurationError
from costloom.functions import numbers, periods, text
from costloom.operators.frames import create_literal_df
from costloom.settings import Settings, Threshold
from tests.support import evaluate, write_text

VALID_NUMBERS = {
    "-100758179": "-100758179",
    "\t+12.50\xa0": "12.5",
    ".5": "0.5",
    "5.": "5",
    "1.25E+3": "1250",
    "125e-0002": "1.25",
    "999999999999999.99": "999999999999999.99",
    "1e-999999999": "0",
    "0e999": "0",
}
INVALID_NUMBERS = [
    None,
    "",
    " ",
    "-",
    ".",
    "NaN",
    "Infinity",
    "(300)",
    "1 250,75",
    "1e",
    "1d",
    "0x10",
    "1_0",
    "１２",
]
OUT_OF_RANGE_NUMBERS = ["1e15", "1e1000"]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_decimal_is_exact_and_returns_null_for_invalid_input(
    spark, set_option, ansi
):
    set_option("spark.sql.ansi.enabled", ansi)
    assert evaluate(spark, numbers.parse_decimal("value"), list(VALID_NUMBERS)) == list(
        map(Decimal, VALID_NUMBERS.values())
    )
    invalid_values = INVALID_NUMBERS + OUT_OF_RANGE_NUMBERS
    assert evaluate(spark, numbers.parse_decimal("value"), invalid_values) == [
        None
    ] * len(invalid_values)


def test_parse_decimal_matches_python_decimal_on_random_strings(spark):
    def parse_with_python(candidate: str) -> Decimal | None:
        try:
            value = Decimal(candidate)
        except InvalidOperation:
            return None
        return (
            value.quantize(Decimal("1e-18"), ROUND_HALF_UP, Context(38))
            if value.copy_abs() < 10**15
            else None
        )

    rng = random.Random(11)
    inputs = [
        "".join(rng.choices("0011259..eE+- \t,", k=rng.randrange(9)))
        for _ in range(5000)
    ]
    actual = evaluate(spark, numbers.parse_decimal("value"), inputs)
    assert actual == list(map(parse_with_python, inputs))
    assert sum(value is not None for value in actual) > 500


def test_parse_year_truncates_decimals_and_returns_null_for_invalid_years(spark):
    valid_cases = {
        "2026": 2026,
        " 2026.0\t": 2026,
        "2024.7": 2024,
        "2.025e3": 2025,
        "1": 1,
        "9999.9": 9999,
    }
    invalid_cases = dict.fromkeys(
        [None, "", "FY24", "2022/23", "NaN", "0.9", "0000", "-2024", "10000", "1e14"]
    )
    cases = valid_cases | invalid_cases
    assert evaluate(spark, numbers.parse_year("value"), list(cases)) == list(
        cases.values()
    )


def test_trim_removes_only_leading_and_trailing_unicode_whitespace(spark):
    padded = [
        f"{space}{word}{space}{word} {space}"
        for space in text.WHITE_SPACE
        for word in ("a", "é")
    ]
    assert evaluate(spark, text.trim_whitespace("value"), padded) == [
        value.strip() for value in padded
    ]
    assert (
        evaluate(spark, text.is_blank("value"), [None, "", text.WHITE_SPACE, " a", "​"])
        == [True] * 3 + [False] * 2
    )


def test_create_literal_df_preserves_special_characters(spark):
    # The injection-style strings are synthetic test data.
    special_strings = [
        "it's",
        "back\\slash\\",
        "' OR 1=1 --",
        "${spark.app.name}",
        "line\nbreak",
        "倉庫",
        r"A",
        "100%",
    ]
    assert (
        create_literal_df(spark, "texts array<string>", [[special_strings]])
        .first()
        .texts
        == special_strings
    )


def test_julian_date_codes_round_trip(spark):
    dates = [date(1999, 12, 25) + timedelta(step * 37) for step in range(300)]
    assert periods.date_code(date(2024, 2, 29)) == 124060
    assert (
        evaluate(
            spark,
            periods.date_from_julian("value"),
            list(map(periods.date_code, dates)),
            "int",
        )
        == dates
    )


def test_out_of_range_day_of_year_rolls_over(spark):
    decoded = evaluate(
        spark, periods.date_from_julian("value"), [121000, 123366, 125999], "int"
    )
    assert decoded == [date(2020, 12, 31), date(2024, 1, 1), date(2027, 9, 26)]


def test_period_end_returns_last_day_and_parse_month_start_validates_format_and_range(
    spark,
):
    end_dates = [date(2024, 2, 29), date(2019, 12, 31)]
    assert (
        evaluate(spark, periods.period_end("value"), ["2024-02", "2019-ANNUAL"])
        == end_dates
    )
    period_ids = ["2026-12", "2027-01", "2024-13", "2024-1", "2024-01\n"]
    start_dates = evaluate(
        spark, periods.parse_month_start("value", 2020, 2026), period_ids
    )
    assert start_dates == [date(2026, 12, 1), None, None, None, None]


def test_utc_day_ignores_session_time_zone(spark, set_option):
    set_option("spark.sql.session.timeZone", "Asia/Tokyo")
    assert evaluate(
        spark, periods.utc_day("value"), ["2024-03-01 23:30:00Z"], "timestamp"
    ) == [date(2024, 3, 1)]


def test_settings_are_loaded_from_toml_and_validated(tmp_path):
    content = 'base_currency = "EUR"\n[thresholds]\nhigh_overhead = { value = 50, severity = "CRITICAL" }'
    settings = Settings.from_toml(write_text(tmp_path / "good.toml", content))
    assert (settings.base_currency, settings.thresholds) == (
        "EUR",
        {"high_overhead": Threshold(50, "CRITICAL")},
    )
    for i, invalid_config in enumerate(
        ['annual_rate_policy = "MEDIAN"', "first_year = 2030", "colour = 1"]
    ):
        with pytest.raises(ConfigurationError):
            Settings.from_toml(write_text(tmp_path / f"bad{i}.toml", invalid_config))
