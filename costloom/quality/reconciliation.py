"""Reconcile independently computed totals."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costloom.functions.numbers import is_within_tolerance, sum_money_columns
from costloom.operators.frames import union_all
from costloom.operators.views import (
    COST_CENTRE_COST,
    DISTRIBUTED_COST,
    is_in_views,
    parse_view_rows,
)
from costloom.settings import DEFAULTS, Settings

log = logging.getLogger(__name__)


def warn_on_total_mismatch(
    title: str,
    report: DataFrame,
    source: DataFrame,
    amount_column: str,
    group_keys: Sequence[str] = (),
) -> bool:
    """Log a warning for each group whose report and source totals differ. Return whether all are within tolerance.

    ``group_keys`` must be low-cardinality (e.g. year or period), as mismatches are collected to the driver.
    """
    report_amounts = report.withColumnRenamed(amount_column, "shown")
    source_amounts = source.withColumnRenamed(amount_column, "booked")
    combined_df = union_all(
        [
            report_amounts.select(*group_keys, "shown"),
            source_amounts.select(*group_keys, "booked"),
        ]
    )
    totals = combined_df.groupBy(*group_keys).agg(*sum_money_columns("shown", "booked"))
    mismatches = totals.filter(~is_within_tolerance("shown", "booked")).collect()
    for mismatch in mismatches:
        log.warning("%s does not add up: %s", title, mismatch.asDict())
    return not mismatches


def reconcile_cost_views(
    view_rows: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare row counts and signed totals between the two centre cost views, per year and currency."""
    view_filters = {
        "main": is_in_views([COST_CENTRE_COST]),
        "alternate": is_in_views([DISTRIBUTED_COST]),
    }
    amount = F.zeroifnull("amount_source")
    return (
        parse_view_rows(view_rows, [COST_CENTRE_COST, DISTRIBUTED_COST], settings)
        .groupBy("reporting_year", "source_currency")
        .agg(
            *(
                F.count_if(condition).alias(f"{view}_rows")
                for view, condition in view_filters.items()
            ),
            *(
                F.sum(F.when(condition, amount).otherwise(0)).alias(f"{view}_total")
                for view, condition in view_filters.items()
            ),
        )
        .withColumn(
            "agrees",
            (F.col("main_rows") == F.col("alternate_rows"))
            & is_within_tolerance("main_total", "alternate_total"),
        )
    )


def count_facts_by_fingerprint(view_facts: DataFrame) -> DataFrame:
    """Count view facts per source row hash, measure and year."""
    return view_facts.groupBy("source_row_hash", "measure_type", "reporting_year").agg(
        F.count("*").alias("fact_rows")
    )


def dimension_coverage(view_facts: DataFrame) -> DataFrame:
    """Return row counts, total amounts and non-null counts of optional dimensions per measure, year and currency."""
    return view_facts.groupBy("measure_type", "reporting_year", "source_currency").agg(
        F.count("*").alias("fact_rows"),
        F.sum("amount_source").alias("amount_source"),
        *(
            F.count(column).alias(f"with_{column}")
            for column in ("account", "family", "subfamily")
        ),
    )
