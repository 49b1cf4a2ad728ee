"""The reporting period dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costloom.functions.periods import month_of, period_end, reporting_year
from costloom.operators.frames import create_literal_df
from costloom.settings import DEFAULTS, Settings


def _with_period_attributes(periods: DataFrame) -> DataFrame:
    month = month_of("period_id")
    last_day = period_end("period_id")
    label_prefix = F.when(month.isNull(), "Year").otherwise(F.monthname(last_day))
    return periods.select(
        "period_id",
        reporting_year(),
        month.alias("month"),
        F.when(month.isNull(), "YEAR").otherwise("MONTH").alias("granularity"),
        last_day.alias("period_end"),
        F.concat_ws(" ", label_prefix, F.substring("period_id", 1, 4)).alias("label"),
        F.lit(False).alias("is_closed"),
    )


def distinct_periods(df: DataFrame) -> DataFrame:
    """Return one open period row per distinct ``period_id`` in ``df``."""
    return _with_period_attributes(df.select("period_id").distinct())


def build_open_periods(spark: SparkSession, settings: Settings = DEFAULTS) -> DataFrame:
    """Build a period row for each month that is open for loading."""
    years = range(settings.first_year, settings.last_year + 1)
    months = [[f"{year:04d}-{month:02d}"] for year in years for month in range(1, 13)]
    return _with_period_attributes(create_literal_df(spark, "period_id string", months))
