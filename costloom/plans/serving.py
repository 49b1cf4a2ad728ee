"""Serve management reports from the store's result tables without recomputing the allocation."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costloom.errors import ConfigurationError
from costloom.functions.periods import in_years
from costloom.operators.frames import (
    decimal_columns,
    union_all,
    cast_decimals_to_double,
)
from costloom.plans.indicators import read_stored_facts
from costloom.plans.lookups import stored_rates
from costloom.reports import (
    alerts,
    allocations,
    centres,
    closing,
    revenue,
    services,
    trends,
)
from costloom.reports.scope import (
    ENGLISH,
    WHOLE_YEAR,
    filter_services,
    convert_to_display_currency,
    filter_to_scope,
    filter_to_known_services,
    filter_through_year,
)
from costloom.settings import DEFAULTS, Settings
from costloom.sources import outputs
from costloom.sources.inputs import COST_CENTRES, SERVICE_LINES
from costloom.sources.store import Store
from costloom.sources.table import Table

# All other decimal columns in a report are treated as monetary amounts.
_NON_MONETARY_COLUMNS = ("activity_volume", "allocation_pct")


@dataclass(frozen=True)
class Selection:
    """Report filters and display options. ``category`` and ``service`` are display labels in ``language``.

    Pass ``booked_facts`` if the stored results were computed from facts outside the store.
    """

    store: Store
    year: int
    period_id: str | None = None
    language: str = ENGLISH
    category: str | None = None
    service: str | None = None
    currency: str | None = None
    settings: Settings = DEFAULTS
    booked_facts: DataFrame | None = None

    def scoped(self, table: Table) -> DataFrame:
        """Read the selected periods of a table without listing other years' partitions."""
        return filter_to_scope(
            self.store.read(table, [self.year]), self.year, self.period_id
        )

    def centres(self) -> DataFrame:
        return self.store.read(COST_CENTRES)

    def services(self) -> DataFrame:
        return filter_services(
            self.store.read(SERVICE_LINES), self.language, self.category, self.service
        )

    def history(self) -> tuple[DataFrame, DataFrame]:
        """Return the service indicators for all years, along with the selected services."""
        return self.store.read(outputs.SERVICE_INDICATORS), self.services()

    def facts(self, *years: int) -> DataFrame:
        """Return the facts for the given years. A store holds either ledger facts or view facts."""
        if self.booked_facts is not None:
            return self.booked_facts.filter(in_years("period_id", years))
        stored_facts = read_stored_facts(self.store, years)
        if not self.store.is_empty(outputs.FACT_TABLES["REVENUE"]):
            return stored_facts
        return union_all(
            [
                stored_facts,
                revenue.get_view_revenue(
                    self.store.read(outputs.VIEW_FACTS, years), self.language
                ),
            ]
        )

    def revenue(self) -> tuple[DataFrame, DataFrame]:
        """Return the facts filtered to the selected periods and services, along with those services."""
        facts = filter_to_scope(self.facts(self.year), self.year, self.period_id)
        if (self.category, self.service) != (None, None):
            facts = facts.join(
                self.services(),
                F.col("entity_code") == F.col("service_code"),
                "left_semi",
            )
        return facts, self.services()

    def service_rollup(self) -> DataFrame:
        indicators = self.scoped(outputs.SERVICE_INDICATORS)
        return services.service_rollup(
            indicators, self.services(), self.year, language=self.language
        )

    def centre_rollup(self) -> DataFrame:
        indicators = self.scoped(outputs.CENTRE_INDICATORS)
        return centres.centre_rollup(
            indicators, self.centres(), self.year, language=self.language
        )

    def allocation(self) -> DataFrame:
        allocation_df = self.scoped(outputs.SERVICE_ALLOCATION)
        return allocations.label_service_allocation(
            allocation_df, self.centres(), self.services(), self.language
        )

    def so_far(self, table: Table) -> DataFrame:
        """Read all periods of a table up to and including the selected year or period."""
        df = filter_through_year(self.store.read(table), self.year)
        return (
            df
            if self.period_id in (None, WHOLE_YEAR)
            else df.filter(F.col("period_id") <= self.period_id)
        )

    def trailing_periods(self) -> DataFrame:
        return services.trailing_periods(
            self.so_far(outputs.SERVICE_INDICATORS),
            self.services(),
            language=self.language,
        )

    def alert_worklist(self) -> DataFrame:
        return alerts.with_escalation(
            alerts.alert_worklist(self.scoped(outputs.ALERTS), self.year), self.settings
        )

    def alert_cases(self) -> DataFrame:
        periods = union_all(
            map(self.so_far, (outputs.CENTRE_INDICATORS, outputs.SERVICE_INDICATORS))
        )
        return alerts.alert_cases(self.so_far(outputs.ALERTS), periods, self.settings)

    def variance_drivers(self) -> DataFrame:
        facts = filter_to_scope(
            self.facts(self.year), self.year, self.period_id
        ).withColumnRenamed("source_row_id", "fact_id")
        return closing.variance_drivers(facts, self.centres(), self.settings)

    def close_check(self) -> DataFrame:
        return filter_to_scope(
            closing.close_check(self.facts(self.year - 1, self.year), self.settings),
            self.year,
            self.period_id,
        )

    def trend(self, measure: str) -> DataFrame:
        selection_args = (
            self.year,
            self.period_id,
            self.category,
            self.service,
            self.language,
        )
        return trends.group_top_series(
            trends.build_annual_series(*self.history(), measure, *selection_args)
        )

    def revenue_summary(self) -> DataFrame:
        facts, selected_services = self.revenue()
        return revenue.revenue_summary(
            facts,
            self.scoped(outputs.SERVICE_INDICATORS),
            selected_services,
            self.language,
        )

    def budget_vs_actual(self) -> DataFrame:
        return centres.budget_vs_actual(
            self.facts(self.year), self.centres(), self.year, self.period_id
        )

    def budget_outlook(self) -> DataFrame:
        outlook = centres.budget_outlook(self.facts(self.year), self.centres())
        return filter_to_scope(outlook, self.year, self.period_id)

    def price_volume_bridge(self) -> DataFrame:
        facts = filter_through_year(
            self.facts(self.year - 1, self.year), self.year, self.period_id
        )
        return filter_to_known_services(
            revenue.price_volume_bridge(facts), self.services()
        )

    def centre_mart(self) -> DataFrame:
        return centres.centre_mart(
            self.scoped(outputs.CENTRE_INDICATORS), self.centres(), self.language
        )

    def service_mart(self) -> DataFrame:
        return services.service_mart(
            self.scoped(outputs.SERVICE_INDICATORS), self.services(), self.language
        )

    def shared_allocation(self) -> DataFrame:
        allocation_df = self.scoped(outputs.SHARED_ALLOCATION)
        return allocations.label_shared_allocation(
            allocation_df, self.centres(), self.language
        )

    def allocation_mix(self) -> DataFrame:
        return allocations.allocation_mix(
            self.scoped(outputs.SERVICE_ALLOCATION), self.services(), self.language
        )

    def executive_summary(self) -> DataFrame:
        rates = stored_rates(self.store, self.settings)
        currency = self.currency or self.settings.base_currency
        summary = services.executive_summary(
            self.scoped(outputs.SERVICE_INDICATORS), self.services(), rates, currency
        )
        return summary.filter(F.col("period_id") == (self.period_id or WHOLE_YEAR))


REPORTS: dict[str, Callable[[Selection], DataFrame]] = {
    "executive-summary": Selection.executive_summary,
    "trailing-periods": Selection.trailing_periods,
    "filter-options": lambda selection: services.get_filter_options(
        *selection.history(), selection.language
    ),
    "services": Selection.service_rollup,
    "service-periods": Selection.service_mart,
    "result-matrix": lambda selection: services.build_result_matrix(
        selection.service_rollup()
    ),
    "result-links": lambda selection: services.build_decomposition_links(
        selection.service_rollup()
    ),
    "waterfall": lambda selection: services.build_result_waterfall(
        selection.scoped(outputs.SERVICE_INDICATORS), selection.services()
    ),
    "result-trend": lambda selection: selection.trend("service_net_position"),
    "cost-trend": lambda selection: selection.trend("total_attributed_cost"),
    "trend-summary": lambda selection: trends.summarise_trends(*selection.history()),
    "revenue-headlines": lambda selection: revenue.compute_revenue_kpis(
        selection.revenue_summary()
    ),
    "revenue-summary": Selection.revenue_summary,
    "revenue-tree": lambda selection: revenue.build_revenue_tree(
        *selection.revenue(), language=selection.language
    ),
    "top-services": lambda selection: revenue.get_top_services(
        *selection.revenue(), language=selection.language
    ),
    "category-shares": lambda selection: revenue.compute_category_shares(
        *selection.revenue(), selection.language
    ),
    "product-mix": lambda selection: revenue.compute_product_mix(
        *selection.revenue(), selection.language
    ),
    "price-volume": Selection.price_volume_bridge,
    "centres": Selection.centre_rollup,
    "centre-periods": Selection.centre_mart,
    "cost-headlines": lambda selection: centres.compute_cost_kpis(
        selection.scoped(outputs.CENTRE_INDICATORS)
    ),
    "cost-ranking": lambda selection: centres.rank_centres_by_cost(
        selection.scoped(outputs.CENTRE_INDICATORS)
    ),
    "cost-types": lambda selection: centres.split_by_cost_type(
        selection.centre_rollup()
    ),
    "cost-families": lambda selection: centres.aggregate_costs_by_family(
        selection.scoped(outputs.VIEW_FACTS), selection.language
    ),
    "budget-vs-actual": Selection.budget_vs_actual,
    "variance-drivers": Selection.variance_drivers,
    "close-check": Selection.close_check,
    "budget-outlook": Selection.budget_outlook,
    "shared-allocation": Selection.shared_allocation,
    "allocation-detail": Selection.allocation,
    "allocation-mix": Selection.allocation_mix,
    "allocation-matrix": lambda selection: allocations.build_allocation_matrix(
        selection.allocation()
    ),
    "allocation-links": lambda selection: allocations.build_flow_links(
        selection.allocation()
    ),
    "alerts": Selection.alert_worklist,
    "alert-cases": Selection.alert_cases,
    "alert-summary": lambda selection: alerts.summarise_alerts(
        selection.scoped(outputs.ALERTS)
    ),
    "alert-rules": lambda selection: alerts.get_active_rules(
        selection.store.spark, selection.settings
    ),
}


def build_report(name: str, selection: Selection) -> DataFrame:
    """Build a report from ``REPORTS``. Labels are translated before aggregation; currency is converted after."""
    if name not in REPORTS:
        raise ConfigurationError(
            f"Unknown report {name!r}; use one of {', '.join(REPORTS)}"
        )
    report = REPORTS[name](selection)
    amount_columns = [
        column
        for column in decimal_columns(report)
        if column not in _NON_MONETARY_COLUMNS
    ]
    if selection.currency and amount_columns:
        rates = stored_rates(selection.store, selection.settings)
        report = convert_to_display_currency(
            report,
            amount_columns,
            rates,
            selection.currency,
            selection.year,
            selection.period_id,
        )
    return cast_decimals_to_double(report)
