"""Build the exchange-rate table from rate files and compute annual averages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costloom.functions.columns import first_matching_condition, is_true
from costloom.functions.numbers import to_double
from costloom.functions.periods import year_end
from costloom.functions.text import folded, is_blank, null_if_empty, trim_whitespace
from costloom.operators.frames import malformed_row_conditions
from costloom.operators.versions import get_latest_records

RATE_KEY = ("rate_date", "from_currency", "to_currency", "provider")
DEFAULT_PROVIDER = "MANUAL_CSV"

# Values of is_estimated that mark a rate as an estimate.
ESTIMATE_FLAGS = ("1", "true", "TRUE")


def _validation_error(quotes: DataFrame) -> Column:
    return first_matching_condition(
        {
            **malformed_row_conditions(quotes),
            "MISSING_DATE": F.isnull("rate_date"),
            "MISSING_CURRENCY": is_blank("from_currency") | is_blank("to_currency"),
            "BAD_RATE": ~is_true(F.col("rate") > 0),
        }
    )


def rejected_quotes(quotes: DataFrame) -> DataFrame:
    """Return the quotes that fail validation, with the error code in ``fault``."""
    return quotes.withColumn("fault", _validation_error(quotes)).filter(
        "fault IS NOT NULL"
    )


def current_rates(quotes: DataFrame, load_no: int = 0) -> DataFrame:
    """Return the latest valid rate per date, currency pair and provider.

    ``load_no`` and ``line_no`` together define the load order, which breaks ties between
    providers that quote the same date.
    """
    valid_quotes = quotes.filter(_validation_error(quotes).isNull()).select(
        "rate_date",
        folded("from_currency").alias("from_currency"),
        folded("to_currency").alias("to_currency"),
        F.coalesce(null_if_empty("provider"), F.lit(DEFAULT_PROVIDER)).alias(
            "provider"
        ),
        to_double("rate").alias("rate"),
        is_true(trim_whitespace("is_estimated").isin(*ESTIMATE_FLAGS)).alias(
            "is_estimated"
        ),
        "line_no",
    )
    return get_latest_records(valid_quotes, RATE_KEY, "line_no").withColumn(
        "load_no", F.lit(load_no)
    )


def annual_averages(rates: DataFrame) -> DataFrame:
    """Compute the unweighted mean rate per currency pair and year, listing the contributing providers.

    Rates are summed as decimals to keep the mean deterministic across runs.
    """
    providers = F.array_join(F.sort_array(F.collect_set("provider")), ",")
    return (
        rates.filter("from_currency <> to_currency")
        .groupBy("from_currency", "to_currency", F.year("rate_date").alias("rate_year"))
        .agg(
            (
                to_double(F.sum(F.col("rate").cast("decimal(38,22)"))) / F.count("*")
            ).alias("rate"),
            F.count("*").alias("observations"),
            F.bool_or("is_estimated").alias("is_estimated"),
            F.format_string("ANNUAL_AVERAGE[%s]", providers).alias("provider"),
        )
        .withColumn("rate_date", year_end("rate_year"))
    )
