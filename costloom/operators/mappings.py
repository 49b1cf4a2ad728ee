"""Date-effective mappings with wildcards, from source codes to categories, centres and services."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costloom.functions.columns import first_matching_condition, is_true
from costloom.functions.text import trim_or_default, is_blank
from costloom.operators.frames import malformed_row_conditions
from costloom.operators.joins import broadcast_if_small
from costloom.operators.versions import get_latest_records

ACCOUNT = "ACCOUNT"
CENTRE = "CENTRE"
SERVICE = "SERVICE"
KINDS = (ACCOUNT, CENTRE, SERVICE)
NATURES = ("COST", "REVENUE")
WILDCARD = "*"

MAPPING_KEY = (
    "mapping_kind",
    "source_system",
    "company_code",
    "business_unit",
    "object_account",
    "subsidiary",
    "valid_from",
)

# Fields that may hold a wildcard. An exact match on one outranks exact matches on all later ones.
_WILDCARD_FIELDS = ("company_code", "business_unit", "subsidiary")
_RESULT_FIELDS = (
    "line_no",
    "target_code",
    "target_nature",
    "category_type",
    "sign_multiplier",
)


def _exact_match_key(kind: Column) -> Column:
    """Return the code that must match exactly for the given mapping kind."""
    return F.when(kind == CENTRE, F.col("business_unit")).otherwise(
        F.col("object_account")
    )


def validate_mappings(lines: DataFrame) -> DataFrame:
    """Apply defaults to mapping lines and add a ``fault`` column with the validation error, if any.

    Fields that a mapping kind does not use are set to null; blank optional match fields default to the wildcard.
    """
    kind = F.col("mapping_kind")
    is_account = kind == ACCOUNT
    is_centre = kind == CENTRE
    is_service = kind == SERVICE
    unit = F.when(is_centre, F.col("business_unit")).when(
        is_service, trim_or_default("business_unit", WILDCARD)
    )
    with_defaults = lines.withColumns(
        {
            "business_unit": unit,
            "object_account": F.when(~is_centre, F.col("object_account")),
            "subsidiary": F.when(~is_centre, trim_or_default("subsidiary", WILDCARD)),
            "target_nature": F.when(is_account, F.upper("target_nature")),
            "category_type": F.when(is_account, F.col("category_type")),
            "sign_multiplier": F.when(
                is_account, F.coalesce("sign_multiplier", F.lit(1)).cast("double")
            ),
        }
    )
    error_conditions = {
        **malformed_row_conditions(lines),
        "MISSING_SOURCE": is_blank("source_system") | is_blank("company_code"),
        "MISSING_MATCH_FIELD": is_blank(_exact_match_key(kind)),
        "MISSING_TARGET": is_blank("target_code"),
        "BAD_NATURE": is_account & ~is_true(F.col("target_nature").isin(*NATURES)),
    }
    return with_defaults.withColumn("fault", first_matching_condition(error_conditions))


def current_mappings(validated: DataFrame) -> DataFrame:
    """Return the latest valid mapping per natural key from the output of ``validate_mappings``."""
    return get_latest_records(
        validated.filter("fault IS NULL").drop("fault"), MAPPING_KEY, "line_no"
    )


class MappingLookup:
    """Lookup table for joining the current mappings to lines.

    Mappings are grouped by kind, source system and exact-match code, with each group's candidates
    sorted from most to least specific. A lookup is then a single equi-join with no fan-out or
    re-aggregation. The manually maintained mapping files bound the number and size of the groups.
    """

    def __init__(self, mappings: DataFrame):
        precedence = F.struct(
            *(F.col(name) != WILDCARD for name in _WILDCARD_FIELDS), "valid_from"
        )
        match_cols = [
            F.nullif(name, F.lit(WILDCARD)).alias(name) for name in _WILDCARD_FIELDS
        ]
        candidate = F.struct(
            precedence.alias("precedence"),
            *match_cols,
            "valid_from",
            "valid_to",
            *_RESULT_FIELDS,
        )
        entries = mappings.groupBy(
            F.col("mapping_kind").alias("_kind"),
            F.col("source_system").alias("_system"),
            _exact_match_key(F.col("mapping_kind")).alias("_code"),
        ).agg(F.sort_array(F.collect_list(candidate), asc=False).alias("_candidates"))
        self._entries = broadcast_if_small(entries)

    def look_up(
        self, lines: DataFrame, kind: Column | str, date_col: str, **output_cols: str
    ) -> DataFrame:
        """Enrich each line from the most specific mapping valid on ``date_col``, with nulls if none matches.

        ``kind`` is one of ``KINDS``, or a column holding the kind for each line. ``output_cols``
        maps each new column name to its source column in the mapping.
        """
        kind, as_of_date = F.lit(kind), F.col(date_col)

        def is_match(candidate: Column) -> Column:
            condition = ~is_true(
                (as_of_date < candidate.valid_from) | (as_of_date > candidate.valid_to)
            )
            for name in _WILDCARD_FIELDS:
                condition &= candidate[name].isNull() | (candidate[name] == F.col(name))
            return condition

        join_condition = [
            F.col("_kind") == kind,
            F.col("_system") == F.col("source_system"),
            F.col("_code") == _exact_match_key(kind),
        ]
        return (
            lines.join(self._entries, join_condition, "left")
            .withColumn("_best", F.get(F.filter("_candidates", is_match), 0))
            .withColumns(
                {name: F.col(f"_best.{field}") for name, field in output_cols.items()}
            )
            .drop(*self._entries.columns, "_best")
        )
