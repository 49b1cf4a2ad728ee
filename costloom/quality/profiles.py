"""Profile source data before loading it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costloom.functions.numbers import to_double, parse_year
from costloom.functions.periods import reporting_year
from costloom.functions.text import trim_to_null
from costloom.operators.frames import create_literal_df, union_all
from costloom.operators.lineage import checkpointed
from costloom.operators.ranking import top_n_per_group
from costloom.operators.views import MEASURES, is_in_views

PROFILED_COLUMNS = (
    "service_category",
    "source_service",
    "source_centre",
    "source_currency",
)

# 2^14 registers give a standard error of 0.8% in 16 KB per sketch.
_SKETCH_BITS = 14

# The quantile rank error is at most 1/10,000 of a group's row count.
_QUANTILE_ACCURACY = 10_000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def profile_views(view_rows: DataFrame, year: int, limit: int = 20) -> DataFrame:
    """Return one year's row, blank and distinct counts and first ``limit`` values per measure and profiled column."""
    group_keys = ["measure_type", "column_name"]
    value_counts = checkpointed(
        view_rows.filter(is_in_views(MEASURES) & (parse_year("reporting_year") == year))
        .unpivot("measure_type", list(PROFILED_COLUMNS), "column_name", "text")
        .groupBy(*group_keys, trim_to_null("text").alias("value"))
        .count()
    )
    first_values = top_n_per_group(
        value_counts.filter("value IS NOT NULL"), group_keys, ["value"], limit
    )
    measure_column_pairs = [
        (view.measure, column) for view in MEASURES for column in PROFILED_COLUMNS
    ]
    expected_groups = create_literal_df(
        view_rows.sparkSession,
        "measure_type string, column_name string",
        measure_column_pairs,
    )
    return (
        union_all(
            [
                value_counts,
                first_values.select(*group_keys, F.col("value").alias("listed_value")),
                expected_groups,
            ]
        )
        .groupBy(group_keys)
        .agg(
            F.zeroifnull(F.sum("count")).alias("row_count"),
            F.zeroifnull(F.sum(F.when(F.isnull("value"), F.col("count")))).alias(
                "blank_rows"
            ),
            F.count("value").alias("distinct_values"),
            F.sort_array(F.collect_list("listed_value")).alias("first_values"),
        )
    )


def ledger_cardinalities(ledger_lines: DataFrame) -> DataFrame:
    """Estimate distinct counts of lines, documents and account combinations per company and year."""
    sketch_inputs = {
        "approx_lines": F.col("source_row_id"),
        "approx_documents": F.col("document_number"),
        "approx_account_keys": F.xxhash64(
            "business_unit", "object_account", "subsidiary"
        ),
    }
    sketches = ledger_lines.groupBy(
        "company_code", F.year("transaction_date").alias("reporting_year")
    ).agg(
        F.count("*").alias("row_count"),
        *(
            F.hll_sketch_agg(column, _SKETCH_BITS).alias(name)
            for name, column in sketch_inputs.items()
        ),
    )
    # An unmerged HLL sketch's estimate depends on input order; a self-union makes it order-independent.
    return sketches.withColumns(
        {name: F.hll_sketch_estimate(F.hll_union(name, name)) for name in sketch_inputs}
    )


def cost_quantiles(facts: DataFrame) -> DataFrame:
    """Compute approximate cost quantiles (from mergeable summaries) and the maximum per category and year."""
    quantiles = F.percentile_approx(
        to_double("amount"), list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        facts.filter("fact_type = 'COST'")
        .groupBy("category_code", reporting_year())
        .agg(
            F.count("*").alias("fact_rows"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
            to_double(F.max("amount")).alias("max_amount"),
        )
    )
