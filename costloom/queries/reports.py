"""Management report queries over the booked facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from costloom.operators.calendar import distinct_periods
from costloom.operators.cost_model import CostModel
from costloom.operators.frames import cast_decimals_to_double
from costloom.operators.indicators import SERVICE_MONEY
from costloom.queries.common import (
    DISPLAY_CURRENCY,
    REPORT_YEAR,
    centre_model,
    cost_model,
    build_rate_lookup,
    report_year_model,
)
from costloom.reports import allocations, centres, revenue, services, trends
from costloom.reports.scope import (
    convert_to_display_currency,
    filter_to_scope,
    filter_through_year,
)
from costloom.sources.inputs import Delivery


def _indicators_and_services(tables: Delivery) -> tuple[DataFrame, DataFrame]:
    return cost_model(tables).service_indicators, tables["service_lines"]


def _facts_and_services(tables: Delivery) -> tuple[DataFrame, DataFrame]:
    return tables["booked_facts"], tables["service_lines"]


def _service_rollup(tables: Delivery) -> DataFrame:
    return services.service_rollup(
        report_year_model(tables).service_indicators,
        tables["service_lines"],
        REPORT_YEAR,
    )


def _centre_rollup(tables: Delivery) -> DataFrame:
    return centres.centre_rollup(
        centre_model(tables, REPORT_YEAR).centre_indicators,
        tables["cost_centres"],
        REPORT_YEAR,
    )


def _named_allocation(tables: Delivery, model: CostModel) -> DataFrame:
    master_tables = tables["cost_centres"], tables["service_lines"]
    return allocations.label_service_allocation(
        model.service_allocation, *master_tables
    )


def _revenue_summary(tables: Delivery) -> DataFrame:
    model = cost_model(tables)
    return revenue.revenue_summary(
        model.revenue_facts, model.service_indicators, tables["service_lines"]
    )


def _series(
    tables: Delivery,
    measure: str,
    period_id: str | None = None,
    category: str | None = None,
) -> DataFrame:
    indicators = cost_model(
        tables, filter_through_year(tables["booked_facts"], REPORT_YEAR, period_id)
    ).service_indicators
    return trends.build_annual_series(
        indicators, tables["service_lines"], measure, REPORT_YEAR, period_id, category
    )


def reporting_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct periods in the booked facts, with their labels and end dates."""
    return distinct_periods(Delivery(spark, folder)["booked_facts"])


def service_indicator_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Return indicators per known service and period, with English labels."""
    return cast_decimals_to_double(
        services.service_mart(*_indicators_and_services(Delivery(spark, folder)))
    )


def centre_indicator_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Return indicators per operating centre and period, with English centre names."""
    tables = Delivery(spark, folder)
    indicators = centre_model(tables, concentration=True).centre_indicators
    return cast_decimals_to_double(
        centres.centre_mart(indicators, tables["cost_centres"])
    )


def service_scope_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate indicators by service for the report year."""
    return cast_decimals_to_double(
        _service_rollup(Delivery(spark, folder)).drop("reporting_year")
    )


def service_rollup_in_euros(spark: SparkSession, folder: str) -> DataFrame:
    """Return the report year's service rollup, with amounts converted to euros at the 31 December rate."""
    tables = Delivery(spark, folder)
    rollup = _service_rollup(tables).drop("reporting_year")
    amount_cols = (*SERVICE_MONEY, "service_net_position")
    return cast_decimals_to_double(
        convert_to_display_currency(
            rollup,
            amount_cols,
            build_rate_lookup(tables),
            DISPLAY_CURRENCY,
            REPORT_YEAR,
        )
    )


def executive_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return KPIs for each period and year in the display currency."""
    tables = Delivery(spark, folder)
    return services.executive_summary(
        *_indicators_and_services(tables), build_rate_lookup(tables), DISPLAY_CURRENCY
    )


def last_twelve_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue, cost and margin for the trailing twelve periods, overall and per category."""
    return cast_decimals_to_double(
        services.trailing_periods(*_indicators_and_services(Delivery(spark, folder)))
    )


def result_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the report year's net result by category and service, with subtotals."""
    return cast_decimals_to_double(
        services.build_result_matrix(_service_rollup(Delivery(spark, folder)))
    )


def result_waterfall(spark: SparkSession, folder: str) -> DataFrame:
    """Build the waterfall from revenue to net result for each year."""
    return cast_decimals_to_double(
        services.build_result_waterfall(
            *_indicators_and_services(Delivery(spark, folder))
        )
    )


def result_decomposition_links(spark: SparkSession, folder: str) -> DataFrame:
    """Build flow links that break down the report year's net result by category and service."""
    return cast_decimals_to_double(
        services.build_decomposition_links(_service_rollup(Delivery(spark, folder)))
    )


def filter_options(spark: SparkSession, folder: str) -> DataFrame:
    """Return the categories and services available as report filters for each year."""
    return services.get_filter_options(
        *_indicators_and_services(Delivery(spark, folder))
    )


def result_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return annual net result through the report year for the top six categories and all others combined."""
    trend = trends.group_top_series(
        _series(Delivery(spark, folder), "service_net_position")
    )
    return cast_decimals_to_double(trend.withColumnRenamed("amount", "net"))


def category_drilldown_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return annual cost through the report year for the top services in the locks and channels category."""
    series = _series(
        Delivery(spark, folder), "total_attributed_cost", category="Écluses & chenaux"
    )
    return cast_decimals_to_double(
        trends.group_top_series(series).withColumnRenamed("amount", "cost")
    )


def cost_trend_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Return July cost by year for the top six categories, in wide format."""
    series = _series(
        Delivery(spark, folder), "total_attributed_cost", period_id=f"{REPORT_YEAR}-07"
    )
    return cast_decimals_to_double(trends.build_trend_matrix(series, "cost"))


def trend_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise net result and cost trends across all years, with one row per measure."""
    return cast_decimals_to_double(
        trends.summarise_trends(*_indicators_and_services(Delivery(spark, folder)))
    )


def revenue_fact_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Return all revenue facts with English service labels."""
    return revenue.build_revenue_mart(
        *_facts_and_services(Delivery(spark, folder))
    ).select(
        "fact_id",
        "reporting_year",
        "period_id",
        "service_code",
        "service_name",
        "service_category",
        "account",
        "amount_base",
        "amount_source",
        "source_currency",
    )


def top_services(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten services by revenue for each year."""
    return cast_decimals_to_double(
        revenue.get_top_services(*_facts_and_services(Delivery(spark, folder)))
    )


def category_revenue_share(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each category's share of annual revenue."""
    return cast_decimals_to_double(
        revenue.compute_category_shares(*_facts_and_services(Delivery(spark, folder)))
    )


def product_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each product's share of its category's annual revenue."""
    return cast_decimals_to_double(
        revenue.compute_product_mix(*_facts_and_services(Delivery(spark, folder)))
    )


def revenue_hierarchy(spark: SparkSession, folder: str) -> DataFrame:
    """Build the report year's revenue hierarchy by category, product and account."""
    tables = Delivery(spark, folder)
    return cast_decimals_to_double(
        revenue.build_revenue_tree(
            filter_to_scope(tables["booked_facts"], REPORT_YEAR),
            tables["service_lines"],
        )
    )


def revenue_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each category's annual revenue with the cost of its revenue-generating services."""
    return cast_decimals_to_double(_revenue_summary(Delivery(spark, folder)))


def revenue_headlines(spark: SparkSession, folder: str) -> DataFrame:
    """Return annual revenue, attributed cost and counts of revenue-generating categories and services."""
    return cast_decimals_to_double(
        revenue.compute_revenue_kpis(_revenue_summary(Delivery(spark, folder)))
    )


def revenue_price_volume_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Decompose each service's year-over-year revenue change into volume and price effects."""
    return cast_decimals_to_double(
        revenue.price_volume_bridge(Delivery(spark, folder)["booked_facts"])
    )


def cost_headlines(spark: SparkSession, folder: str) -> DataFrame:
    """Return total annual cost across operating centres and the average per centre."""
    return cast_decimals_to_double(
        centres.compute_cost_kpis(
            centre_model(Delivery(spark, folder)).centre_indicators
        )
    )


def centre_scope_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate indicators by operating centre for the report year."""
    return cast_decimals_to_double(_centre_rollup(Delivery(spark, folder)))


def centre_cost_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank operating centres by total cost within each year."""
    return cast_decimals_to_double(
        centres.rank_centres_by_cost(
            centre_model(Delivery(spark, folder)).centre_indicators
        )
    )


def cost_type_split(spark: SparkSession, folder: str) -> DataFrame:
    """Return the report year's direct and indirect cost, per centre and overall."""
    return cast_decimals_to_double(
        centres.split_by_cost_type(_centre_rollup(Delivery(spark, folder)))
    )


def budget_vs_actual(spark: SparkSession, folder: str) -> DataFrame:
    """Compare actual direct cost with budget for June of the report year."""
    tables = Delivery(spark, folder)
    period_id = f"{REPORT_YEAR}-06"
    return cast_decimals_to_double(
        centres.budget_vs_actual(
            tables["booked_facts"], tables["cost_centres"], REPORT_YEAR, period_id
        )
    )


def budget_outlook(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each operating centre's full-year direct cost as of each period."""
    tables = Delivery(spark, folder)
    return cast_decimals_to_double(
        centres.budget_outlook(tables["booked_facts"], tables["cost_centres"])
    )


def allocation_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Split each service's annual cost into direct and indirect components."""
    tables = Delivery(spark, folder)
    return cast_decimals_to_double(
        allocations.allocation_mix(
            centre_model(tables).service_allocation, tables["service_lines"]
        )
    )


def service_allocation_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Return all phase-2 allocation rows between known centres and services, with English labels."""
    tables = Delivery(spark, folder)
    return cast_decimals_to_double(_named_allocation(tables, centre_model(tables)))


def allocation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the report year's direct and indirect allocated cost by category and service name."""
    tables = Delivery(spark, folder)
    return cast_decimals_to_double(
        allocations.build_allocation_matrix(
            _named_allocation(tables, centre_model(tables, REPORT_YEAR))
        )
    )


def allocation_flow_links(spark: SparkSession, folder: str) -> DataFrame:
    """Build flow links that trace the report year's allocated cost to centres, categories and services."""
    tables = Delivery(spark, folder)
    return cast_decimals_to_double(
        allocations.build_flow_links(
            _named_allocation(tables, centre_model(tables, REPORT_YEAR))
        )
    )
