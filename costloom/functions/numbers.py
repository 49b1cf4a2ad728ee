"""Numeric parsing, exact monetary arithmetic and ratios.

Monetary amounts are summed as decimals, so totals are independent of row order and offsetting
amounts net to exactly zero. Ratios are computed as doubles from those exact sums.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from costloom.functions.columns import ColumnOrName, as_column
from costloom.functions.text import null_if_empty

# A scale of 14 keeps cent amounts exact after two allocations by percentages with four decimal places.
MONEY_TYPE = "decimal(34,14)"
PARSED_NUMBER_TYPE = "decimal(38,18)"

# Maximum absolute difference at which two totals are considered equal.
MONEY_TOLERANCE = Decimal("0.01")

# Exponent digits beyond the third are matched but not captured: they cannot bring a value back into
# range, and rescaling by such a large exponent would hang.
_MANTISSA_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_NUMBER_PATTERN = (
    rf"(?U)\A\s*+({_MANTISSA_PATTERN}(?:[eE][+-]?0*[0-9]{{1,3}})?+)[0-9]*+\s*+\z"
)
_ZERO_WITH_EXPONENT_PATTERN = r"(?U)\A\s*+[+-]?(0++\.?0*+|\.0++)[eE][+-]?[0-9]++\s*+\z"
_PLAIN_YEAR_PATTERN = r"\A *+[1-9][0-9]{3} *+\z"


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse ASCII digits with an optional sign, point and exponent as a decimal of magnitude below 10^15.

    Surrounding whitespace is ignored. Anything else, including ``NaN``, ``Infinity`` and locale formats, returns null.
    """
    text = as_column(text)
    parsed = null_if_empty(F.regexp_extract(text, _NUMBER_PATTERN, 1)).try_cast(
        "decimal(33,18)"
    )
    return F.coalesce(parsed, F.when(text.rlike(_ZERO_WITH_EXPONENT_PATTERN), 0))


def parse_year(text: ColumnOrName) -> Column:
    """Parse and truncate a number to a year (1-9999), or return null. Plain four-digit years skip decimal parsing."""
    text = as_column(text)
    truncated = (
        F.regexp_extract(text, _NUMBER_PATTERN, 1)
        .try_cast("decimal(22,18)")
        .cast("int")
    )
    positive_year = F.nullifzero(F.greatest(truncated, F.lit(0)))
    return F.when(text.rlike(_PLAIN_YEAR_PATTERN), text.try_cast("int")).otherwise(
        positive_year
    )


def to_money(amount: ColumnOrName) -> Column:
    return as_column(amount).cast(MONEY_TYPE)


def to_double(amount: ColumnOrName) -> Column:
    return as_column(amount).cast("double")


def sum_money(amount: ColumnOrName) -> Column:
    """Return the exact sum of monetary amounts, or 0 if there are no non-null values."""
    return to_money(F.zeroifnull(F.sum(amount)))


def sum_money_or_null(amount: ColumnOrName) -> Column:
    """Return the exact sum of monetary amounts, or null if there are no non-null values."""
    return to_money(F.sum(amount))


def sum_money_columns(*column_names: str) -> list[Column]:
    """Apply ``sum_money`` to each column, preserving its name."""
    return [sum_money(name).alias(name) for name in column_names]


def is_within_tolerance(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return true if two totals differ by at most ``MONEY_TOLERANCE``."""
    return F.abs(as_column(left) - as_column(right)) <= MONEY_TOLERANCE


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the quotient as a double, or null if the denominator is zero."""
    return F.try_divide(to_double(numerator), to_double(denominator))


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null if the denominator is zero."""
    return safe_divide(as_column(numerator) * 100, denominator)


def percent_or_zero(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return a percentage with null replaced by 0, for use in headline figures."""
    return F.zeroifnull(percent(numerator, denominator))
