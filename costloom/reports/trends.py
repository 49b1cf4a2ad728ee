"""Multi-year trends. The top series are selected once over the whole range, so they are comparable across years."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costloom.functions.numbers import percent_or_zero, sum_money, sum_money_columns
from costloom.functions.periods import reporting_year
from costloom.operators.lineage import checkpointed
from costloom.reports.scope import (
    FRENCH,
    OTHERS,
    filter_services,
    filter_to_known_services,
    get_service_labels,
    clean_label,
    filter_through_year,
)

TOP_SERIES_COUNT = 6


def build_annual_series(
    indicators: DataFrame,
    services: DataFrame,
    measure: str,
    year: int,
    period_id: str | None = None,
    category: str | None = None,
    service: str | None = None,
    language: str = FRENCH,
) -> DataFrame:
    """Sum a service indicator into ``amount`` by year and ``series``, up to and including ``year``.

    There is one series per category, or one per service in ``category`` if it is given.
    """
    labels = get_service_labels(
        filter_services(services, language, category, service), language
    )
    series_labels = labels.withColumn(
        "series",
        clean_label("service_category" if category is None else "service_name"),
    )
    scoped_indicators = filter_through_year(indicators, year, period_id).join(
        series_labels, "service_code"
    )
    return scoped_indicators.groupBy(reporting_year(), "series").agg(
        sum_money(measure).alias("amount")
    )


def _with_series_rank(series: DataFrame, count: int) -> DataFrame:
    """Add ``series_names`` (the top ``count`` series in rank order) and ``rank`` (0 for all other series)."""
    series = checkpointed(series)
    top_series = (
        series.groupBy("series")
        .agg(*sum_money_columns("amount"))
        .orderBy(F.desc("amount"), "series")
        .take(count)
    )
    top_names = F.lit([row.series for row in top_series]).cast("array<string>")
    return series.withColumns(
        {
            "series_names": top_names,
            "rank": F.array_position(top_names, F.col("series")),
        }
    )


def group_top_series(series: DataFrame, count: int = TOP_SERIES_COUNT) -> DataFrame:
    """Keep the top ``count`` series from ``build_annual_series`` and group the rest under "Others".

    ``is_other`` distinguishes that group from a real series with the same name.
    """
    is_other = F.col("rank") == 0
    return (
        _with_series_rank(series, count)
        .withColumns(
            {
                "series": F.when(is_other, OTHERS).otherwise(F.col("series")),
                "is_other": is_other,
            }
        )
        .groupBy("reporting_year", "series", "is_other")
        .agg(*sum_money_columns("amount"))
    )


def build_trend_matrix(
    series: DataFrame, measure_name: str, count: int = TOP_SERIES_COUNT
) -> DataFrame:
    """Pivot ``build_annual_series`` output to one row per year, with columns for each top series, the rest and the total."""
    rank_by_column = {
        f"{measure_name}_{rank}": rank for rank in range(1, count + 1)
    } | {f"other_{measure_name}": 0}
    agg_exprs = [
        sum_money(F.when(F.col("rank") == rank, F.col("amount"))).alias(column)
        for column, rank in rank_by_column.items()
    ]
    grouped_by_year = _with_series_rank(series, count).groupBy(
        "reporting_year", "series_names"
    )
    return grouped_by_year.agg(
        *agg_exprs, sum_money("amount").alias(f"total_{measure_name}")
    )


def summarise_trends(indicators: DataFrame, services: DataFrame) -> DataFrame:
    """Summarise net result and cost across all years: total, mean, percentage change, and best and worst year."""
    amount = F.col("amount")
    year = F.col("reporting_year")
    score = F.when(F.col("measure") == "RESULT", amount).otherwise(-amount)
    first_amount = F.min_by(amount, year)
    last_amount = F.max_by(amount, year)
    return (
        filter_to_known_services(indicators, services)
        .groupBy(reporting_year())
        .agg(
            sum_money("service_net_position").alias("RESULT"),
            sum_money("total_attributed_cost").alias("CHARGES"),
        )
        .unpivot("reporting_year", ["RESULT", "CHARGES"], "measure", "amount")
        .groupBy("measure")
        .agg(
            F.sum(amount).alias("total"),
            F.avg(amount).alias("yearly_mean"),
            F.min(year).alias("first_year"),
            F.max(year).alias("last_year"),
            percent_or_zero(last_amount - first_amount, F.abs(first_amount)).alias(
                "variation_pct"
            ),
            F.min_by(year, F.struct(-score, year)).alias("best_year"),
            F.min_by(year, F.struct(score, year)).alias("worst_year"),
        )
    )
