"""Revenue reports, built from revenue facts rather than indicators so that no booked amount is dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costloom.functions.columns import ColumnOrName
from costloom.functions.numbers import (
    to_double,
    to_money,
    percent,
    percent_or_zero,
    safe_divide,
    sum_money,
    sum_money_columns,
)
from costloom.functions.periods import reporting_year
from costloom.operators.frames import union_all
from costloom.operators.lineage import checkpointed
from costloom.operators.ranking import top_n_per_group
from costloom.quality.reconciliation import warn_on_total_mismatch
from costloom.reports.scope import (
    ENGLISH,
    FRENCH,
    OTHERS,
    localise_label,
    filter_to_known_services,
    get_service_labels,
    clean_label,
)

_TREE_LEVELS = ("service_category", "service_name", "account")


def _get_revenue_facts(facts: DataFrame) -> DataFrame:
    renames = {
        "entity_code": "service_code",
        "category_code": "account",
        "amount": "amount_base",
    }
    return facts.filter("fact_type = 'REVENUE'").withColumnsRenamed(renames)


def _aggregate_revenue_by(facts: DataFrame, group_key: ColumnOrName) -> DataFrame:
    return (
        _get_revenue_facts(facts)
        .groupBy(group_key, "service_code")
        .agg(sum_money("amount_base").alias("revenue"))
    )


def _with_clean_labels(
    totals: DataFrame, services: DataFrame, language: str
) -> DataFrame:
    labelled = totals.join(
        get_service_labels(services, language), "service_code", "left"
    )
    return labelled.withColumns(
        {name: clean_label(name) for name in ("service_category", "service_name")}
    )


def get_view_revenue(view_facts: DataFrame, language: str = ENGLISH) -> DataFrame:
    """Project the revenue rows of ``view_facts`` onto the fact schema expected by the reports in this module."""
    return view_facts.filter("measure_type = 'SERVICE_REVENUE'").select(
        F.lit("REVENUE").alias("fact_type"),
        F.col("service_code").alias("entity_code"),
        "period_id",
        localise_label("account", language).alias("category_code"),
        to_money("amount_base").alias("amount"),
    )


def build_revenue_mart(
    facts: DataFrame, services: DataFrame, language: str = ENGLISH
) -> DataFrame:
    """Return one row per revenue fact with its service labels, which are null for unknown services."""
    labelled = _get_revenue_facts(facts).join(
        get_service_labels(services, language), "service_code", "left"
    )
    return labelled.withColumn("reporting_year", reporting_year()).drop("fact_type")


def get_top_services(
    facts: DataFrame, services: DataFrame, count: int = 10, language: str = ENGLISH
) -> DataFrame:
    """Return the top ``count`` services by revenue for each year, excluding unknown services."""
    annual_revenue = _aggregate_revenue_by(facts, reporting_year()).join(
        get_service_labels(services, language), "service_code"
    )
    top_services = top_n_per_group(
        annual_revenue, ["reporting_year"], [F.desc("revenue"), "service_code"], count
    )
    return top_services.select(
        "reporting_year", "position", "service_code", "service_name", "revenue"
    )


def compute_category_shares(
    facts: DataFrame, services: DataFrame, language: str = FRENCH
) -> DataFrame:
    """Compute each category's share of annual revenue, considering only categories with positive revenue."""
    return (
        _with_clean_labels(
            _aggregate_revenue_by(facts, reporting_year()), services, language
        )
        .groupBy("reporting_year", "service_category")
        .agg(*sum_money_columns("revenue"))
        .filter("revenue > 0")
        .withColumn(
            "share_pct",
            percent(
                "revenue", F.sum("revenue").over(Window.partitionBy("reporting_year"))
            ),
        )
    )


def compute_product_mix(
    facts: DataFrame, services: DataFrame, language: str = FRENCH
) -> DataFrame:
    """Compute each product's share of its category's annual revenue."""
    return (
        _with_clean_labels(
            _aggregate_revenue_by(facts, reporting_year()), services, language
        )
        .groupBy("reporting_year", "service_category", "service_name")
        .agg(*sum_money_columns("revenue"))
        .withColumn(
            "category_revenue",
            F.sum("revenue").over(
                Window.partitionBy("reporting_year", "service_category")
            ),
        )
        .withColumn("share_pct", percent("revenue", "category_revenue"))
    )


def revenue_summary(
    facts: DataFrame, indicators: DataFrame, services: DataFrame, language: str = FRENCH
) -> DataFrame:
    """Compare each category's annual revenue with the cost of only the services that earned it, joined by service code.

    Logs a warning if a year's category totals do not reconcile with its booked revenue.
    """
    annual_revenue = checkpointed(_aggregate_revenue_by(facts, reporting_year()))
    annual_costs = (
        filter_to_known_services(indicators, services)
        .groupBy(reporting_year(), "service_code")
        .agg(F.sum("total_attributed_cost").alias("allocated_cost"))
    )
    summary = checkpointed(
        _with_clean_labels(annual_revenue, services, language)
        .join(annual_costs, ["reporting_year", "service_code"], "left")
        .groupBy("reporting_year", "service_category")
        .agg(
            *sum_money_columns("revenue", "allocated_cost"),
            (sum_money("revenue") - sum_money("allocated_cost")).alias("net"),
            F.count("*").alias("service_count"),
        )
    )
    warn_on_total_mismatch(
        "Revenue by category", summary, annual_revenue, "revenue", ["reporting_year"]
    )
    return summary


def compute_revenue_kpis(summary: DataFrame) -> DataFrame:
    """Aggregate a ``revenue_summary`` into annual revenue, allocated cost, net result and margin."""
    totals = summary.groupBy("reporting_year").agg(
        *sum_money_columns("revenue", "allocated_cost", "net"),
        F.count("*").alias("category_count"),
        F.sum("service_count").alias("service_count"),
    )
    return totals.withColumn("margin_pct", percent_or_zero("net", "revenue"))


def price_volume_bridge(facts: DataFrame) -> DataFrame:
    """Decompose each service's year-over-year revenue change into additive volume, price and unexplained effects.

    The volume effect is the change in volume times the prior year's revenue per unit, and the price
    effect is the remainder. Unless volume is positive in both years, the whole change is unexplained.
    A year with no facts for a service is treated as 0, so services that start, pause or stop still
    get rows. The earliest year in the data is excluded because it has no prior year to compare with.
    """
    fact_type = F.col("fact_type")
    amount = F.col("amount")
    year = F.col("reporting_year")
    annual_totals = checkpointed(
        facts.filter(fact_type.isin("REVENUE", "VOLUME"))
        .groupBy(F.col("entity_code").alias("service_code"), reporting_year())
        .agg(
            sum_money(F.when(fact_type == "REVENUE", amount)).alias("revenue"),
            sum_money(F.when(fact_type == "VOLUME", amount)).alias("volume"),
        )
    )
    previous_totals = annual_totals.withColumnsRenamed(
        {"revenue": "previous_revenue", "volume": "previous_volume"}
    )
    first_year, last_year = (
        annual_totals.agg(agg_func(year)).scalar() for agg_func in (F.min, F.max)
    )
    year_over_year = (
        union_all(
            [annual_totals, previous_totals.withColumn("reporting_year", year + 1)]
        )
        .filter((year > first_year) & (year <= last_year))
        .groupBy("service_code", "reporting_year")
        .agg(
            *sum_money_columns(
                "revenue", "volume", "previous_revenue", "previous_volume"
            )
        )
    )

    revenue_change = F.col("revenue") - F.col("previous_revenue")
    has_volumes = F.least("volume", "previous_volume") > 0
    volume_growth = safe_divide(
        F.col("volume") - F.col("previous_volume"), "previous_volume"
    )
    volume_effect = to_money(
        F.when(has_volumes, to_double("previous_revenue") * volume_growth).otherwise(0)
    )
    return year_over_year.select(
        "service_code",
        "reporting_year",
        "previous_revenue",
        volume_effect.alias("volume_effect"),
        F.when(has_volumes, revenue_change - volume_effect)
        .otherwise(0)
        .alias("price_effect"),
        F.when(has_volumes, 0).otherwise(revenue_change).alias("unexplained_effect"),
        "revenue",
    )


def _build_tree_nodes(leaves: DataFrame, count: int) -> DataFrame:
    """Build the non-root nodes, each with its ``parent`` path, label and total revenue.

    A node's rank among its siblings does not depend on its parent's rank, so all levels are
    aggregated and ranked at once. A node is kept only if every ancestor is in the top ``count`` of
    its siblings, and is merged into "Others" unless it is in the top ``count`` itself.
    """
    path = F.col("path")
    nodes = checkpointed(
        leaves.rollup(*_TREE_LEVELS)
        .agg(*sum_money_columns("revenue"))
        .select(F.array_compact(F.array(*_TREE_LEVELS)).alias("path"), "revenue")
        .filter(F.size(path) > 0)
        .withColumns(
            {
                "parent": F.slice(path, 1, F.size(path) - 1),
                "label": F.element_at(path, -1),
            }
        )
    )
    top_nodes = top_n_per_group(
        nodes, ["parent"], [F.desc("revenue"), "label"], count
    ).select(path.alias("step"), "position")
    path_prefixes = F.transform(path, lambda _, index: F.slice(path, 1, index + 1))
    is_outside_top_n = F.isnull("position")
    flagged_nodes = (
        nodes.withColumn("step", F.explode(path_prefixes))
        .join(top_nodes, "step", "left")
        .groupBy("parent", "label", "revenue")
        .agg(
            F.bool_or(is_outside_top_n & (F.col("step") != path)).alias("is_hidden"),
            F.bool_or(is_outside_top_n).alias("is_other"),
        )
    )
    return (
        flagged_nodes.filter("NOT is_hidden")
        .withColumn(
            "label", F.when(F.col("is_other"), OTHERS).otherwise(F.col("label"))
        )
        .groupBy("parent", "label", "is_other")
        .agg(*sum_money_columns("revenue"))
    )


def build_revenue_tree(
    facts: DataFrame,
    services: DataFrame,
    count: int = 5,
    root_name: str = "Revenue",
    language: str = FRENCH,
) -> DataFrame:
    """Build a revenue tree of categories, products and accounts.

    Each node keeps its top ``count`` children and groups the exact remainder under "Others".
    Logs a warning if the root, summed from its children, differs from the booked revenue.
    """
    booked_revenue = checkpointed(_aggregate_revenue_by(facts, "account"))
    root_label = F.lit(root_name)
    leaves = _with_clean_labels(booked_revenue, services, language).withColumn(
        "account", clean_label("account")
    )
    descendants = checkpointed(_build_tree_nodes(leaves, count)).select(
        F.concat_ws(" / ", root_label, "parent", "label").alias("node_id"),
        F.concat_ws(" / ", root_label, "parent").alias("parent_id"),
        F.coalesce(F.get("parent", 0), "label").alias("branch"),
        "label",
        (F.size("parent") + 1).alias("depth"),
        "is_other",
        "revenue",
    )
    root_node = descendants.filter("depth = 1").agg(
        root_label.alias("node_id"),
        F.lit("").alias("parent_id"),
        F.lit("").alias("branch"),
        root_label.alias("label"),
        F.lit(0).alias("depth"),
        F.lit(False).alias("is_other"),
        *sum_money_columns("revenue"),
    )
    warn_on_total_mismatch("The revenue tree", root_node, booked_revenue, "revenue")
    value_columns = {
        "value": F.greatest("revenue", F.lit(0)),
        "signed_value": F.col("revenue"),
    }
    return root_node.unionByName(descendants).withColumns(value_columns).drop("revenue")
