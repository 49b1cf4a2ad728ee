"""Per-service least-squares models, solved in closed form with aggregations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costloom.errors import ConfigurationError
from costloom.functions.numbers import to_double
from costloom.functions.periods import month_of, year_of

_MONTHS = range(1, 13)


def forecast_revenue(
    facts: DataFrame, services: DataFrame, first_year: int, year: int
) -> DataFrame:
    """Forecast each known service's monthly revenue for ``year``, fitting on ``first_year`` to ``year - 1``.

    The model has one intercept per calendar month and a shared linear trend. Months without facts
    count as 0, so every month has the same number of observations. The trend then reduces to a weighted
    sum of revenue, and each month's forecast is its historical mean extrapolated along that trend.
    """
    history_years = range(first_year, year)
    if len(history_years) < 2:
        raise ConfigurationError("A trend needs at least two years of history")
    mean_year = sum(history_years) / len(history_years)
    sum_of_squares = len(_MONTHS) * sum(
        (12 * (past_year - mean_year)) ** 2 for past_year in history_years
    )

    monthly_revenue = (
        facts.filter("fact_type = 'REVENUE'")
        .filter(F.col("period_id").between(f"{first_year:04d}-01", f"{year:04d}-12"))
        .groupBy(F.col("entity_code").alias("service_code"), "period_id")
        .agg(to_double(F.sum("amount")).alias("revenue"))
        .withColumns({"year": year_of("period_id"), "month": month_of("period_id")})
        .filter("month IS NOT NULL")
        .join(services, "service_code")
    )
    revenue = F.col("revenue")
    is_historical = F.col("year") < year
    centred_months = (F.col("year") - mean_year) * 12
    month_filters = [F.col("month") == month for month in _MONTHS]

    def sum_revenue_by_month(year_filter: Column) -> Column:
        return F.array(
            [
                F.sum(F.when(year_filter & month_filter, revenue).otherwise(0.0))
                for month_filter in month_filters
            ]
        )

    fitted = monthly_revenue.groupBy("service_code").agg(
        (F.sum(F.when(is_historical, centred_months * revenue)) / sum_of_squares).alias(
            "trend_per_month"
        ),
        sum_revenue_by_month(is_historical).alias("past"),
        sum_revenue_by_month(~is_historical).alias("actuals"),
    )
    forecast = F.get("past", "index") / len(history_years) + F.col(
        "trend_per_month"
    ) * 12 * (year - mean_year)
    return (
        fitted.filter("trend_per_month IS NOT NULL")
        .select("*", F.posexplode("actuals").alias("index", "actual"))
        .select(
            "service_code",
            F.format_string(f"{year:04d}-%02d", F.col("index") + 1).alias("period_id"),
            "trend_per_month",
            forecast.alias("forecast"),
            "actual",
        )
    )


def cost_by_volume(indicators: DataFrame, min_observations: int = 3) -> DataFrame:
    """Estimate each service's fixed monthly cost and unit cost by linear regression over months with activity."""
    cost = to_double("total_attributed_cost")
    volume = to_double("activity_volume")
    slope = F.regr_slope(cost, volume)
    r_squared = F.try_divide(slope * F.regr_sxy(cost, volume), F.regr_syy(cost, volume))
    return (
        indicators.filter((volume > 0) & month_of("period_id").isNotNull())
        .groupBy("service_code")
        .agg(
            F.count("*").alias("observations"),
            F.regr_intercept(cost, volume).alias("fixed_cost"),
            slope.alias("cost_per_unit"),
            F.when(F.min(cost) < F.max(cost), r_squared).alias("r_squared"),
            (F.min(volume) < F.max(volume)).alias("volume_varies"),
        )
        .filter((F.col("observations") >= min_observations) & F.col("volume_varies"))
        .drop("volume_varies")
    )
