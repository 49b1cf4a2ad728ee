"""Shared report helpers for period filtering, label localisation and display currency conversion."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costloom.errors import ConfigurationError
from costloom.functions.numbers import to_double
from costloom.functions.periods import in_years, period_end
from costloom.functions.text import trim_or_default, null_if_empty
from costloom.operators.conversion import RateLookup
from costloom.operators.frames import create_literal_df

FRENCH, ENGLISH = "fr", "en"

WHOLE_YEAR = "ALL"
NOT_SPECIFIED = "Not specified"
OTHERS = "Others"


def filter_to_scope(
    df: DataFrame, year: int, period_id: str | None = None
) -> DataFrame:
    """Filter to one year, or to a single period within it."""
    year_df = df.filter(in_years("period_id", [year]))
    return (
        year_df
        if period_id in (None, WHOLE_YEAR)
        else year_df.filter(F.col("period_id") == period_id)
    )


def filter_through_year(
    df: DataFrame, year: int, period_id: str | None = None
) -> DataFrame:
    """Filter to years up to and including ``year``. If a period is given, keep only that month in each year."""
    filtered = df.filter(F.col("period_id") <= f"{year:04d}-ANNUAL")
    if period_id in (None, WHOLE_YEAR):
        return filtered
    return filtered.filter(F.col("period_id").endswith(period_id[4:]))


def localise_label(column: str, language: str) -> Column:
    """Return the label in ``language``. English uses the ``_en`` column, falling back to French if null or empty."""
    if language not in (FRENCH, ENGLISH):
        raise ConfigurationError(
            f"Unknown language {language!r}; use {FRENCH} or {ENGLISH}"
        )
    return (
        F.coalesce(null_if_empty(f"{column}_en"), column)
        if language == ENGLISH
        else F.col(column)
    )


def clean_label(column: str) -> Column:
    """Trim a label for grouping, replacing blanks with ``NOT_SPECIFIED``."""
    return trim_or_default(column, NOT_SPECIFIED)


def get_service_labels(services: DataFrame, language: str) -> DataFrame:
    labels = (
        localise_label(column, language).alias(column)
        for column in ("service_name", "service_category")
    )
    return services.select("service_code", *labels)


def get_centre_labels(centres: DataFrame, language: str) -> DataFrame:
    return centres.select(
        "centre_code", localise_label("centre_name", language).alias("centre_name")
    )


def filter_services(
    services: DataFrame,
    language: str,
    category: str | None = None,
    service: str | None = None,
) -> DataFrame:
    """Filter the service master by category and name in ``language``. The result can be used to scope any report."""
    for column, value in (("service_category", category), ("service_name", service)):
        if value is not None:
            services = services.filter(localise_label(column, language) == value)
    return services


def filter_to_known_services(df: DataFrame, services: DataFrame) -> DataFrame:
    return df.join(services.select("service_code"), "service_code")


def convert_to_display_currency(
    report: DataFrame,
    amount_columns: Sequence[str],
    rates: RateLookup,
    currency: str,
    year: int,
    period_id: str | None = None,
) -> DataFrame:
    """Convert a finished report's ``amount_columns`` at the rate in effect on the last day of the year or period."""
    if currency not in rates.settings.display_currencies:
        raise ConfigurationError(
            f"{currency} is not among the display currencies {rates.settings.display_currencies}"
        )
    last_period = f"{year:04d}-12" if period_id in (None, WHOLE_YEAR) else period_id
    rate_request = create_literal_df(
        report.sparkSession,
        "currency string, period_id string",
        [(currency, last_period)],
    )
    rate_row = (
        rates.only(currency)
        .for_display(rate_request, "currency", period_end("period_id"))
        .first()
    )
    return report.withColumns(
        {
            **{
                name: to_double(name) * rate_row.display_rate for name in amount_columns
            },
            "display_currency": F.lit(rate_row.display_currency),
            "display_rate": F.lit(rate_row.display_rate),
        }
    )
