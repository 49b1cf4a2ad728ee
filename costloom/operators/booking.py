"""Enrichment shared by ledger and budget lines: account, exchange rate and centre or service lookups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costloom.functions.numbers import to_double
from costloom.operators.conversion import RateLookup
from costloom.operators.mappings import ACCOUNT, CENTRE, SERVICE, MappingLookup


def with_account_mapping(
    lines: DataFrame, mappings: MappingLookup, date_col: str
) -> DataFrame:
    """Add the account's category and nature, plus ``magnitude``, the absolute amount used for cost and revenue."""
    mapped_df = mappings.look_up(
        lines,
        ACCOUNT,
        date_col,
        category_code="target_code",
        nature="target_nature",
        category_type="category_type",
        sign_multiplier="sign_multiplier",
    )
    return mapped_df.withColumn(
        "magnitude", F.abs(to_double("amount_source") * F.col("sign_multiplier"))
    )


def entity_mapping_kind() -> Column:
    """Return the mapping kind that resolves a line's entity: centre for cost, service for revenue."""
    nature = F.col("nature")
    return F.when(nature == "COST", CENTRE).when(nature == "REVENUE", SERVICE)


def with_entity_mapping(
    lines: DataFrame, mappings: MappingLookup, date_col: str
) -> DataFrame:
    """Apply ``with_account_mapping`` and add the centre or service as ``entity_code``."""
    return mappings.look_up(
        with_account_mapping(lines, mappings, date_col),
        entity_mapping_kind(),
        date_col,
        entity_code="target_code",
    )


def enrich_lines(
    lines: DataFrame, mappings: MappingLookup, rates: RateLookup, date_col: str
) -> DataFrame:
    """Add the fact columns, including ``entity_code`` and ``amount_base``; values are null where a lookup fails."""
    with_rates_df = rates.on_date(
        with_entity_mapping(lines, mappings, date_col), "source_currency", date_col
    )
    return with_rates_df.withColumn(
        "amount_base", F.col("magnitude") * F.col("fx_rate")
    )


def lookup_failure_conditions() -> dict[str, Column]:
    """Return the rejection conditions for ``enrich_lines`` output, keyed by issue type in reporting order."""
    return {
        "UNMAPPED_ACCOUNT": F.isnull("nature"),
        "FX_RATE_MISSING": F.isnull("fx_rate"),
        "UNMAPPED_COST_CENTRE": F.expr("nature = 'COST' AND entity_code IS NULL"),
        "UNMAPPED_SERVICE": F.expr("nature = 'REVENUE' AND entity_code IS NULL"),
    }
