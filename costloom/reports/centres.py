"""Cost centre reports: roll-ups, rankings, budget control and cost families."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costloom.functions.numbers import (
    to_money,
    percent,
    percent_or_zero,
    safe_divide,
    sum_money,
    sum_money_or_null,
    sum_money_columns,
)
from costloom.functions.periods import reporting_year, year_of
from costloom.operators.allocation import aggregate_direct_cost_and_budget
from costloom.operators.indicators import CENTRE_MEASURES, centre_ratios
from costloom.operators.joins import broadcast_if_small
from costloom.operators.lineage import checkpointed
from costloom.operators.ranking import add_row_number, add_row_number_by_range
from costloom.operators.view_indicators import sum_in_base_currency
from costloom.reports.scope import (
    ENGLISH,
    get_centre_labels,
    filter_to_scope,
    localise_label,
)

log = logging.getLogger(__name__)

UNNAMED_SUBFAMILY = "Sub-family"


def _aggregate_with_totals(
    df: DataFrame, group_key: str, *agg_exprs: Column
) -> DataFrame:
    """Aggregate by ``group_key`` per centre (``level`` CENTRE) and overall (TOTAL, with an empty centre code)."""
    level = F.when(F.grouping("centre_code") == 1, "TOTAL").otherwise("CENTRE")
    grouped = df.groupingSets(
        [[group_key, "centre_code"], [group_key]], group_key, "centre_code"
    )
    return grouped.agg(level.alias("level"), *agg_exprs).fillna({"centre_code": ""})


def centre_mart(
    indicators: DataFrame, centres: DataFrame, language: str = ENGLISH
) -> DataFrame:
    """Enrich indicators with centre name, tier and type for reporting tools, dropping unknown centres."""
    centre_name = localise_label("centre_name", language).alias("centre_name")
    return indicators.join(
        centres.select("centre_code", centre_name, "tier", "centre_type"), "centre_code"
    )


def centre_rollup(
    indicators: DataFrame,
    centres: DataFrame,
    year: int,
    period_id: str | None = None,
    language: str = ENGLISH,
) -> DataFrame:
    """Aggregate indicators to one row per centre for a year or period. All-null measures stay null."""
    return (
        filter_to_scope(indicators, year, period_id)
        .groupBy("centre_code")
        .agg(*(sum_money_or_null(name).alias(name) for name in CENTRE_MEASURES))
        .join(get_centre_labels(centres, language), "centre_code")
        .select("centre_code", "centre_name", *CENTRE_MEASURES)
        .withColumns(
            {
                **centre_ratios(),
                "budget_consumption": safe_divide("total_direct_cost", "budget_direct"),
            }
        )
    )


def compute_cost_kpis(indicators: DataFrame) -> DataFrame:
    """Compute each year's direct, indirect and total cost, centre count and average cost per centre."""
    year_totals = indicators.groupBy(reporting_year()).agg(
        sum_money("total_direct_cost").alias("direct_cost"),
        sum_money("allocated_ssc_cost").alias("indirect_cost"),
        sum_money("total_occ_cost").alias("total_cost"),
        F.count_distinct("centre_code").alias("centre_count"),
    )
    return year_totals.withColumn(
        "average_cost", to_money(safe_divide("total_cost", "centre_count"))
    )


def rank_centres_by_cost(indicators: DataFrame) -> DataFrame:
    """Rank centres by descending cost within each year, adding their cost share and the year's total and average."""
    costs = indicators.groupBy(reporting_year(), "centre_code").agg(
        sum_money("total_occ_cost").alias("total_cost")
    )
    ranked = add_row_number_by_range(
        checkpointed(costs), ["reporting_year"], [F.desc("total_cost"), "centre_code"]
    )
    year_totals = ranked.groupBy("reporting_year").agg(
        F.sum("total_cost").alias("year_total"), F.count("*").alias("centre_count")
    )
    return ranked.join(broadcast_if_small(year_totals), "reporting_year").select(
        "reporting_year",
        "centre_code",
        F.col("position").cast("int"),
        "total_cost",
        percent_or_zero("total_cost", "year_total").alias("share_pct"),
        "year_total",
        "centre_count",
        to_money(safe_divide("year_total", "centre_count")).alias("average_cost"),
    )


def split_by_cost_type(rollup: DataFrame) -> DataFrame:
    """Unpivot a ``centre_rollup`` into direct and indirect rows per centre, plus positive totals with their shares."""
    cost_types = [
        F.col("total_direct_cost").alias("DIRECT"),
        F.col("allocated_ssc_cost").alias("INDIRECT"),
    ]
    unpivoted = rollup.unpivot("centre_code", cost_types, "cost_type", "amount")
    aggregated = _aggregate_with_totals(
        unpivoted, "cost_type", *sum_money_columns("amount")
    )
    total_cost = F.sum("amount").over(Window.partitionBy("level", "centre_code"))
    share = F.when(F.col("level") == "TOTAL", percent("amount", total_cost))
    filtered = aggregated.filter("level = 'CENTRE' OR amount > 0")
    return filtered.select(
        "level", "centre_code", "cost_type", "amount", share.alias("share_pct")
    )


def budget_vs_actual(
    facts: DataFrame, centres: DataFrame, year: int, period_id: str | None = None
) -> DataFrame:
    """Compare direct cost to budget per operating centre, ranked by descending variance with the total at position 0.

    Logs a warning if the facts contain no cost budgets, because every variance would then be misleading.
    """
    if facts.filter("fact_type = 'COST_BUDGET'").isEmpty():
        log.warning(
            "The source has no cost budgets at all; variances equal the actual cost"
        )
    centre_costs = aggregate_direct_cost_and_budget(
        filter_to_scope(facts, year, period_id), reporting_year()
    )
    operating_costs = centre_costs.join(centres.filter("tier = 'OCC'"), "centre_code")
    aggregated = _aggregate_with_totals(
        operating_costs, "reporting_year", *sum_money_columns("actual", "budget")
    )

    is_total = F.col("level") == "TOTAL"
    variance = F.col("actual") - F.col("budget")
    return add_row_number(
        aggregated,
        ["reporting_year"],
        [is_total.desc(), variance.desc(), "centre_code"],
    ).select(
        "level",
        "centre_code",
        (F.col("position") - 1).alias("position"),
        "actual",
        "budget",
        variance.alias("variance"),
        F.coalesce(safe_divide("actual", "budget"), F.when(is_total, 0.0)).alias(
            "consumption"
        ),
    )


def budget_outlook(facts: DataFrame, centres: DataFrame) -> DataFrame:
    """Forecast full-year direct cost per operating centre and period as year-to-date actuals plus remaining budget."""
    year_window = Window.partitionBy("centre_code", year_of("period_id"))
    ytd_window = year_window.orderBy("period_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ytd_actual = F.sum("actual").over(ytd_window)
    annual_budget = F.sum("budget").over(year_window)
    ytd_variance = to_money(ytd_actual) - to_money(F.sum("budget").over(ytd_window))
    operating_costs = aggregate_direct_cost_and_budget(facts).join(
        centres.filter("tier = 'OCC'"), "centre_code"
    )
    return operating_costs.select(
        "centre_code",
        "period_id",
        ytd_actual.alias("actual_to_date"),
        annual_budget.alias("annual_budget"),
        (to_money(annual_budget) + ytd_variance).alias("outlook"),
        percent(ytd_variance, annual_budget).alias("outlook_variance_pct"),
        ((annual_budget > 0) & (ytd_actual > annual_budget)).alias("is_exhausted"),
    )


def aggregate_costs_by_family(
    view_facts: DataFrame, language: str = ENGLISH
) -> DataFrame:
    """Sum centre costs from the views by year, family and subfamily, ranked by descending amount within each year.

    Labels are translated before grouping, so source values with the same translation are merged.
    """
    labelled = view_facts.filter(
        "measure_type = 'COST_CENTRE_COST' AND family IS NOT NULL"
    ).withColumns(
        {
            "family": localise_label("family", language),
            "subfamily": F.coalesce(
                localise_label("subfamily", language), F.lit(UNNAMED_SUBFAMILY)
            ),
        }
    )
    totals = sum_in_base_currency(
        labelled,
        ["reporting_year", "family", "subfamily"],
        amount=F.col("amount_source"),
    )
    ranked = add_row_number_by_range(
        totals, ["reporting_year"], [F.desc("amount"), "family", "subfamily"]
    )
    return ranked.withColumns(
        {"amount": to_money("amount"), "position": F.col("position").cast("int")}
    )
