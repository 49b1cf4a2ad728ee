"""Parse, validate and aggregate annual views whose costs are pre-allocated by the source."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costloom.errors import ConfigurationError
from costloom.functions.numbers import PARSED_NUMBER_TYPE, parse_decimal, parse_year
from costloom.functions.text import trim_to_null, normalise_currency, is_blank
from costloom.operators.frames import create_literal_df, union_all
from costloom.settings import DEFAULTS, Settings

UNCATEGORISED = "Uncategorised"

DIMENSIONS = (
    "source_centre",
    "source_centre_name",
    "service_category",
    "source_service",
    "account",
    "family",
    "subfamily",
)
VIEW_FACT_KEY = ("measure_type", "reporting_year", "source_currency", *DIMENSIONS)


@dataclass(frozen=True)
class View:
    """A source view definition: its measure, its name in the source database and its dimensions."""

    measure: str
    source_name: str
    dimensions: tuple[str, ...]


_CENTRE_DIMENSIONS = ("source_centre", "source_centre_name", "family", "subfamily")

# The five views, with their names in the source database.
DIRECT_ALLOCATION = View(
    "DIRECT_ALLOCATION",
    "ADIRECTE_COUT",
    ("source_centre", "service_category", "source_service"),
)
INDIRECT_ALLOCATION = View(
    "INDIRECT_ALLOCATION", "AINDIRECTE_COUT", ("service_category", "source_service")
)
COST_CENTRE_COST = View("COST_CENTRE_COST", "COUT_PAR_FCC", _CENTRE_DIMENSIONS)
DISTRIBUTED_COST = View("DISTRIBUTED_COST", "CHARGES_REPARTIES", _CENTRE_DIMENSIONS)
SERVICE_REVENUE = View(
    "SERVICE_REVENUE", "RECETTE_PF", ("service_category", "source_service", "account")
)

# Distributed cost is only used to reconcile centre cost; loading both would double-count those costs.
MEASURES = (DIRECT_ALLOCATION, INDIRECT_ALLOCATION, COST_CENTRE_COST, SERVICE_REVENUE)
VIEWS = (*MEASURES, DISTRIBUTED_COST)

# Maps each missing-value audit metric to the required column it checks.
REQUIRED_VALUES = {
    "missing_year": "reporting_year",
    "missing_amount": "amount_source",
    "missing_centre": "source_centre",
    "missing_service": "source_service",
}


def find_view(name: str, views: Sequence[View] = VIEWS) -> View:
    """Look up a view by measure or source name, case-insensitively."""
    for view in views:
        if name.upper() in (view.measure, view.source_name):
            return view
    raise ConfigurationError(
        f"Unknown view {name!r}; use one of {', '.join(view.measure for view in views)}"
    )


def is_in_views(views: Sequence[View]) -> Column:
    return F.col("measure_type").isin([view.measure for view in views])


def _has_dimension(dimension: str) -> Column:
    return is_in_views([view for view in VIEWS if dimension in view.dimensions])


def _is_missing(column: str) -> Column:
    """Return true where the column is null and applies to the row's view."""
    return (
        F.isnull(column) & _has_dimension(column)
        if column in DIMENSIONS
        else F.isnull(column)
    )


def _year_in_range(year: Column, first_year: int, last_year: int) -> Column:
    """Check the inclusive range with IN, so a pushed-down filter parses the year once rather than once per bound."""
    return year.isin(*range(first_year, last_year + 1))


def _parse_amount(settings: Settings) -> Column:
    amount = parse_decimal("amount_source")
    if settings.view_amount_multiplier == 1:
        return amount
    return (amount * settings.view_amount_multiplier).cast(PARSED_NUMBER_TYPE)


def _clean_text(column: str, settings: Settings) -> Column:
    return (
        trim_to_null(column)
        if settings.trim_view_texts
        else F.when(~is_blank(column), F.col(column))
    )


def substitute_distributed_costs(df: DataFrame) -> DataFrame:
    """Replace the centre cost rows with the distributed cost rows, relabelled as centre cost."""
    measure_type = F.when(
        is_in_views([DISTRIBUTED_COST]), COST_CENTRE_COST.measure
    ).otherwise(F.col("measure_type"))
    return df.filter(~is_in_views([COST_CENTRE_COST])).withColumn(
        "measure_type", measure_type
    )


def extract_view(
    df: DataFrame,
    name: str,
    first_year: int,
    last_year: int,
    filters: Mapping[str, str | None] | None = None,
    limit: int | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Extract one view's rows for a range of years, parsed and trimmed but not validated.

    ``filters`` compare raw dimension values to allow predicate pushdown; empty values are ignored.
    """
    view, filters = find_view(name), filters or {}
    if unknown := sorted(set(filters) - set(view.dimensions)):
        raise ConfigurationError(
            f"{view.measure} cannot be filtered by {', '.join(unknown)}"
        )
    predicate = is_in_views([view])
    for column, value in filters.items():
        if value:
            predicate &= F.col(column) == value
    parsed = df.filter(predicate).select(
        parse_year("reporting_year").alias("reporting_year"),
        *(_clean_text(column, settings).alias(column) for column in view.dimensions),
        _parse_amount(settings).alias("amount_source"),
        normalise_currency("source_currency", settings.view_currency).alias(
            "source_currency"
        ),
    )
    extracted = parsed.filter(
        _year_in_range(F.col("reporting_year"), first_year, last_year)
    )
    return extracted if limit is None else extracted.limit(limit)


def parse_view_rows(
    df: DataFrame, views: Sequence[View] = MEASURES, settings: Settings = DEFAULTS
) -> DataFrame:
    """Parse the rows of ``views`` and apply defaults. Unparseable values become null."""

    def parse_dimension(column: str) -> Column:
        value = F.coalesce(
            _clean_text(column, settings),
            F.lit(UNCATEGORISED if column == "service_category" else None),
        )
        return F.when(_has_dimension(column), value).alias(column)

    return df.filter(is_in_views(views)).select(
        "measure_type",
        parse_year("reporting_year").alias("reporting_year"),
        normalise_currency("source_currency", settings.view_currency).alias(
            "source_currency"
        ),
        *map(parse_dimension, DIMENSIONS),
        _parse_amount(settings).alias("amount_source"),
    )


def filter_year_range(parsed: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Filter to an inclusive year range. Rows with a null year are kept because they might belong to it."""
    return parsed.filter(
        _year_in_range(
            F.coalesce("reporting_year", F.lit(first_year)), first_year, last_year
        )
    )


def aggregate_view_rows(parsed: DataFrame) -> DataFrame:
    """Sum and count parsed rows by measure, year, currency and dimensions, including invalid rows.

    This is the only scan of the raw rows: both the facts and the audit are derived from it. Costs
    are converted to absolute values before aggregation; revenue keeps its sign.
    """
    amount = F.col("amount_source")
    aggregated = parsed.groupBy(*VIEW_FACT_KEY).agg(
        F.sum(
            F.when(is_in_views([SERVICE_REVENUE]), amount).otherwise(F.abs(amount))
        ).alias("amount_source"),
        F.count("*").alias("row_count"),
        F.count(amount).alias("rows_with_amount"),
    )
    is_invalid = reduce(or_, map(_is_missing, REQUIRED_VALUES.values()))
    return aggregated.withColumn(
        "valid_rows", F.when(is_invalid, 0).otherwise(F.col("rows_with_amount"))
    )


def normalise_views(
    df: DataFrame,
    year_range: tuple[int, int] | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Clean, validate and sum the raw rows of the four measures, optionally within an inclusive year range."""
    parsed = parse_view_rows(df, MEASURES, settings)
    aggregated = aggregate_view_rows(
        filter_year_range(parsed, *year_range) if year_range else parsed
    )
    return aggregated.filter("valid_rows > 0").select(*VIEW_FACT_KEY, "amount_source")


def measure_audit(
    aggregated: DataFrame, views: Sequence[View], failed: bool
) -> DataFrame:
    """Return row, missing-value and fact counts and a status per measure, including measures with no data."""
    row_count = F.col("row_count")
    valid_count = F.col("valid_rows")
    counts = {
        "rows_extracted": row_count,
        "missing_year": F.when(_is_missing("reporting_year"), row_count),
        "missing_amount": row_count - F.col("rows_with_amount"),
        "missing_centre": F.when(_is_missing("source_centre"), row_count),
        "missing_service": F.when(_is_missing("source_service"), row_count),
        "rows_valid": valid_count,
        "rows_rejected": row_count - valid_count,
        "facts_loaded": F.when(valid_count > 0, 0 if failed else 1),
    }
    expected_measures = create_literal_df(
        aggregated.sparkSession,
        "measure_type string",
        [[view.measure] for view in views],
    )
    status = F.when(F.col("rows_rejected") == 0, "SUCCESS").otherwise("PARTIAL_SUCCESS")
    return (
        union_all([aggregated, expected_measures])
        .groupBy("measure_type")
        .agg(
            *(F.zeroifnull(F.sum(count)).alias(name) for name, count in counts.items())
        )
        .withColumn("status", F.lit("FAILED") if failed else status)
    )


def control_totals(aggregated: DataFrame) -> DataFrame:
    """Total the valid rows, facts and amounts per measure, year and currency for source reconciliation."""
    return (
        aggregated.filter("valid_rows > 0")
        .groupBy("measure_type", "reporting_year", "source_currency")
        .agg(
            F.sum("valid_rows").alias("valid_rows"),
            F.count("*").alias("fact_rows"),
            F.sum("amount_source").alias("amount_source"),
        )
    )
