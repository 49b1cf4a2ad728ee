"""Service profitability reports: roll-ups, KPIs, the result matrix and its bridges.

Services missing from the service master have no labels and are excluded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costloom.functions.numbers import (
    to_double,
    percent,
    percent_or_zero,
    sum_money,
    sum_money_or_null,
    sum_money_columns,
)
from costloom.functions.periods import period_end, reporting_year, year_end
from costloom.operators.conversion import RateLookup
from costloom.operators.indicators import SERVICE_MEASURES, service_ratios
from costloom.operators.ranking import add_row_number, top_n_per_group
from costloom.reports.scope import (
    ENGLISH,
    FRENCH,
    WHOLE_YEAR,
    filter_to_scope,
    localise_label,
    filter_to_known_services,
    get_service_labels,
)

# Maps each KPI to the indicator column it sums.
KPI_COLUMNS = {
    "revenue": "actual_revenue",
    "direct_cost": "direct_allocated_cost",
    "indirect_cost": "indirect_allocated_cost",
    "total_cost": "total_attributed_cost",
    "net": "service_net_position",
}


def _kpi_sums() -> list[Column]:
    return [sum_money(indicator).alias(name) for name, indicator in KPI_COLUMNS.items()]


def service_mart(
    indicators: DataFrame, services: DataFrame, language: str = ENGLISH
) -> DataFrame:
    """Enrich indicator rows with service labels, revenue type and primary driver for reporting tools."""
    labels = (
        localise_label(column, language).alias(column)
        for column in ("service_name", "service_category")
    )
    return indicators.join(
        services.select("service_code", *labels, "revenue_type", "primary_driver"),
        "service_code",
    )


def service_rollup(
    indicators: DataFrame,
    services: DataFrame,
    year: int,
    period_id: str | None = None,
    language: str = ENGLISH,
) -> DataFrame:
    """Aggregate indicators to one row per service for a year or period. An all-null measure stays null."""
    return (
        filter_to_scope(indicators, year, period_id)
        .groupBy(reporting_year(), "service_code")
        .agg(*(sum_money_or_null(name).alias(name) for name in SERVICE_MEASURES))
        .join(get_service_labels(services, language), "service_code")
        .select(
            "reporting_year",
            "service_code",
            "service_name",
            "service_category",
            *SERVICE_MEASURES,
        )
        .withColumns(service_ratios())
    )


def executive_summary(
    indicators: DataFrame, services: DataFrame, rates: RateLookup, currency: str
) -> DataFrame:
    """Compute KPIs for each period and full year, converted at the display rate in effect on its last day."""
    scope_totals = (
        filter_to_known_services(indicators, services)
        .withColumn("scope", F.explode(F.array("period_id", F.lit(WHOLE_YEAR))))
        .groupBy(reporting_year(), "scope", "service_code")
        .agg(*_kpi_sums())
        .groupBy("reporting_year", "scope")
        .agg(
            *sum_money_columns(*KPI_COLUMNS),
            F.count("*").alias("service_count"),
            F.bool_or(F.least("direct_cost", "indirect_cost", "total_cost") < 0).alias(
                "has_negative_cost"
            ),
        )
    )
    scope = F.col("scope")
    last_day = F.when(scope == WHOLE_YEAR, year_end("reporting_year")).otherwise(
        period_end(scope)
    )
    with_rates = rates.only(currency).for_display(
        scope_totals.withColumn("last_day", last_day), F.lit(currency), "last_day"
    )
    return with_rates.select(
        "reporting_year",
        scope.alias("period_id"),
        "display_currency",
        "display_rate",
        *(
            (to_double(name) * F.col("display_rate")).alias(name)
            for name in KPI_COLUMNS
        ),
        percent_or_zero("net", "revenue").alias("margin_pct"),
        "service_count",
        "has_negative_cost",
    )


def trailing_periods(
    indicators: DataFrame, services: DataFrame, count: int = 12, language: str = FRENCH
) -> DataFrame:
    """Compute KPIs for the last ``count`` periods with data, overall and per category, numbered oldest first."""
    scope = F.when(F.grouping("service_category") == 1, "ALL").otherwise("CATEGORY")
    totals = (
        indicators.join(get_service_labels(services, language), "service_code")
        .groupingSets(
            [["period_id", "service_category"], ["period_id"]],
            "period_id",
            "service_category",
        )
        .agg(scope.alias("scope"), *_kpi_sums())
        .fillna({"service_category": ""})
    )
    series_keys = ["scope", "service_category"]
    latest_periods = top_n_per_group(
        totals, series_keys, [F.desc("period_id")], count, "age"
    )
    margin = percent_or_zero("net", "revenue").alias("margin_pct")
    return add_row_number(latest_periods, series_keys, ["period_id"]).select(
        *series_keys, "period_id", "position", *KPI_COLUMNS, margin
    )


def build_result_matrix(rollup: DataFrame) -> DataFrame:
    """Arrange a ``service_rollup`` as category subtotals, each followed by its services by descending net, then a total."""
    year_keys = ["reporting_year"]
    category_keys = [*year_keys, "service_category"]
    service_keys = [*category_keys, "service_code", "service_name"]
    level = (
        F.when(F.grouping("service_category") == 1, "TOTAL")
        .when(F.grouping("service_code") == 1, "CATEGORY")
        .otherwise("SERVICE")
    )
    totals = rollup.groupingSets(
        [service_keys, category_keys, year_keys], *service_keys
    ).agg(level.alias("level"), *_kpi_sums())

    is_total = F.col("level") == "TOTAL"
    is_service = F.col("level") == "SERVICE"
    return add_row_number(
        totals,
        year_keys,
        [is_total, "service_category", is_service, F.desc("net"), "service_code"],
    ).select(
        "position",
        "level",
        "service_category",
        "service_code",
        "service_name",
        "revenue",
        "direct_cost",
        "indirect_cost",
        "net",
        F.coalesce(percent("net", "revenue"), F.when(~is_service, 0.0)).alias(
            "margin_pct"
        ),
    )


def build_result_waterfall(indicators: DataFrame, services: DataFrame) -> DataFrame:
    """Build each year's waterfall chart steps: revenue, direct cost, indirect cost and net result."""

    def build_step(name: str, amount: Column, measure: str = "relative") -> Column:
        return F.struct(
            F.lit(name).alias("step"),
            F.lit(measure).alias("measure"),
            amount.alias("amount"),
        )

    steps = F.array(
        build_step("REVENUE", F.col("revenue")),
        build_step("DIRECT", -F.col("direct_cost")),
        build_step("INDIRECT", -F.col("indirect_cost")),
        build_step("NET", F.col("net"), "total"),
    )
    return (
        filter_to_known_services(indicators, services)
        .groupBy(reporting_year())
        .agg(*_kpi_sums())
        .select("reporting_year", F.posexplode(steps).alias("index", "bar"))
        .select("reporting_year", (F.col("index") + 1).alias("position"), "bar.*")
    )


def build_decomposition_links(
    rollup: DataFrame,
    measure: str = "service_net_position",
    root_name: str = "Net result",
) -> DataFrame:
    """Build Sankey links for a ``service_rollup`` measure, from the total to categories and from categories to services.

    A link cannot have a negative width, so ``value`` is floored at 0 and ``signed_value`` holds the actual sum.
    """
    hierarchy_columns = ["service_category", "service_name"]
    totals = rollup.groupingSets(
        [hierarchy_columns, ["service_category"]], *hierarchy_columns
    ).agg(
        (2 - F.grouping("service_name")).alias("level"),
        sum_money(measure).alias("signed_value"),
    )
    path = F.array(F.lit(root_name), *hierarchy_columns)
    level = F.col("level")
    return totals.select(
        level,
        path[level - 1].alias("source"),
        path[level].alias("target"),
        F.greatest("signed_value", F.lit(0)).alias("value"),
        "signed_value",
    )


def get_filter_options(
    indicators: DataFrame, services: DataFrame, language: str = ENGLISH
) -> DataFrame:
    """Return the categories that have data in each year, with their service names from the service master."""
    options = (
        indicators.join(get_service_labels(services, language), "service_code")
        .groupBy(reporting_year(), "service_category")
        .agg(F.sort_array(F.collect_set("service_name")).alias("service_names"))
    )
    numbered_options = add_row_number(options, ["reporting_year"], ["service_category"])
    return numbered_options.select(
        "reporting_year", "service_category", "position", "service_names"
    )
