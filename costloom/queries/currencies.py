"""Exchange rate and currency conversion queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costloom.functions.numbers import to_double
from costloom.operators.frames import cast_decimals_to_double
from costloom.operators.ledger import LedgerExtract
from costloom.operators.rates import annual_averages, current_rates
from costloom.operators.view_facts import rate_coverage
from costloom.operators.views import normalise_views
from costloom.plans.lookups import load_bulletins, load_rates
from costloom.queries.common import build_rate_lookup
from costloom.reports import currencies
from costloom.session import run_concurrently
from costloom.settings import DEFAULTS
from costloom.sources.inputs import Delivery
from costloom.sources.outputs import FX_RATES
from costloom.sources.store import Store


def fx_rate_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the FX quotes and return the resulting rate table."""
    store = Store.scratch(spark)
    load_rates(store, Delivery(spark, folder)["fx_quotes"])
    return store.read(FX_RATES).drop("load_no")


def fx_bulletin_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the central bank bulletins and return the resulting rate table."""
    store = Store.scratch(spark)
    load_bulletins(store, Delivery(spark, folder)["fx_bulletins"])
    rates = store.read(FX_RATES).withColumnRenamed("line_no", "bulletin_no")
    return rates.select(
        "rate_date",
        "from_currency",
        "to_currency",
        "rate",
        "provider",
        "is_estimated",
        "bulletin_no",
    )


def fx_annual_average(spark: SparkSession, folder: str) -> DataFrame:
    """Return the average rate per currency pair and year."""
    return annual_averages(current_rates(Delivery(spark, folder)["fx_quotes"]))


def fx_asof_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Convert staged ledger lines to the base currency, with a status explaining any missing rate."""
    tables = Delivery(spark, folder)
    staged_lines, rates = run_concurrently(
        spark,
        LedgerExtract(tables["ledger_entries"]).staged,
        build_rate_lookup(tables).prepared,
    )
    lookup_columns = ("source_currency", "transaction_date")
    converted_df = rates.on_date(staged_lines, *lookup_columns)
    return rates.with_status(converted_df, *lookup_columns).select(
        "batch_no",
        "source_row_id",
        "source_currency",
        "status",
        "fx_rate",
        "fx_rate_date",
        F.col("fx_provider").alias("provider"),
        (to_double("amount_source") * F.col("fx_rate")).alias("amount_base"),
    )


def fx_cross_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Convert each booked transaction to euros."""
    tables = Delivery(spark, folder)
    converted_df = currencies.convert_transactions(
        tables["booked_facts"], build_rate_lookup(tables), "EUR"
    )
    renamed_df = converted_df.withColumnsRenamed(
        {"fx_provider": "provider", "amount_target": "amount_eur"}
    )
    return renamed_df.select(
        "fact_id", "fx_rate", "fx_rate_date", "provider", "amount_eur"
    )


def fx_fact_revaluation(spark: SparkSession, folder: str) -> DataFrame:
    """Return costs and revenue per period and currency, both as booked and revalued at the approved rates."""
    tables = Delivery(spark, folder)
    return cast_decimals_to_double(
        currencies.revalue_transactions(
            tables["booked_facts"], build_rate_lookup(tables)
        )
    )


def fx_display_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the display rate for each booked period and quoted currency."""
    tables = Delivery(spark, folder)
    return currencies.get_display_rates(
        tables["booked_facts"], build_rate_lookup(tables)
    )


def fx_annual_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Convert annual view totals to each display currency at both annual average and year-end rates."""
    tables = Delivery(spark, folder)
    return currencies.convert_annual_totals(
        normalise_views(tables["view_rows"]), build_rate_lookup(tables)
    )


def fx_coverage_check(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether a rate exists for each year and currency in the views."""
    tables = Delivery(spark, folder)
    return rate_coverage(
        normalise_views(tables["view_rows"]),
        build_rate_lookup(tables),
        DEFAULTS.first_year,
        DEFAULTS.last_year,
    )
