"""Currency conversion and FX revaluation reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costloom.functions.numbers import to_double
from costloom.functions.periods import period_end
from costloom.functions.text import folded
from costloom.operators.conversion import RateLookup
from costloom.operators.frames import cross_join_periods, union_all
from costloom.operators.lineage import checkpointed
from costloom.settings import RATE_POLICIES

_IS_TRANSACTION = "fact_type IN ('COST', 'REVENUE')"


def convert_transactions(
    facts: DataFrame, rates: RateLookup, target_currency: str
) -> DataFrame:
    """Return cost and revenue facts with their source amounts converted to ``target_currency`` as ``amount_target``."""
    transactions = facts.filter(_IS_TRANSACTION).withColumn(
        "source_currency", folded("source_currency")
    )
    with_rates = rates.on_date(
        transactions, "source_currency", "transaction_date", F.lit(target_currency)
    )
    return with_rates.withColumn(
        "amount_target", to_double("amount_source") * F.col("fx_rate")
    )


def revalue_transactions(facts: DataFrame, rates: RateLookup) -> DataFrame:
    """Sum costs and revenue as booked and at approved rates. Facts that cannot be converted keep their booked amount.

    Facts with the same date and currency share a rate, so they are aggregated before the rate lookup.
    Base-currency facts need no rate and therefore no transaction date.
    """
    group_keys = ["fact_type", "period_id", "source_currency"]
    daily_totals = (
        facts.filter(_IS_TRANSACTION)
        .groupBy(
            *group_keys,
            "transaction_date",
            F.isnull("amount_source").alias("lacks_amount"),
        )
        .agg(
            F.count("*").alias("fact_rows"),
            F.sum("amount").alias("booked"),
            F.sum("amount_source").alias("original"),
        )
        .withColumn("source_currency", F.coalesce(folded("source_currency"), F.lit("")))
    )
    rate = F.when(
        F.col("source_currency") == rates.settings.base_currency, 1.0
    ).otherwise(F.col("fx_rate"))
    restated_amount = to_double("original") * rate
    return (
        rates.on_date(daily_totals, "source_currency", "transaction_date")
        .groupBy(group_keys)
        .agg(
            F.sum("fact_rows").alias("fact_rows"),
            F.sum(
                F.when(restated_amount.isNull(), F.col("fact_rows")).otherwise(0)
            ).alias("unconverted_rows"),
            F.sum("booked").alias("booked_amount"),
            F.sum(F.coalesce(restated_amount, to_double("booked"))).alias(
                "restated_amount"
            ),
        )
    )


def convert_annual_totals(normalised_rows: DataFrame, rates: RateLookup) -> DataFrame:
    """Convert view totals per measure, year and currency to each display currency under each annual rate policy."""
    group_keys = ["measure_type", "reporting_year", "source_currency"]
    totals = checkpointed(
        normalised_rows.groupBy(group_keys).agg(
            to_double(F.sum("amount_source")).alias("amount_source")
        )
    )
    rate_requests = totals.withColumn(
        "target_currency", F.explode(F.lit(list(rates.settings.display_currencies)))
    )
    return union_all(
        rates.for_year(
            rate_requests,
            "source_currency",
            "reporting_year",
            "target_currency",
            policy,
        ).select(
            *group_keys,
            "target_currency",
            F.lit(policy).alias("policy"),
            "amount_source",
            "fx_rate",
            (F.col("amount_source") * F.col("fx_rate")).alias("amount_target"),
        )
        for policy in RATE_POLICIES
    )


def get_display_rates(periods: DataFrame, rates: RateLookup) -> DataFrame:
    """Return the display rate from the base currency to each quoted currency for every period."""
    rate_requests = cross_join_periods(
        rates.currencies.toDF("requested_currency"), periods
    ).select(
        "period_id", "requested_currency", period_end("period_id").alias("period_end")
    )
    return rates.for_display(rate_requests, "requested_currency", "period_end")
