"""String cleaning helpers for padded columns and manually maintained files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from costloom.functions.columns import ColumnOrName, as_column, is_true

# All characters with the Unicode property White_Space.
ASCII_WHITE_SPACE = " \t\n\v\f\r"
WHITE_SPACE = ASCII_WHITE_SPACE + (
    "\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)


def trim_whitespace(text: ColumnOrName) -> Column:
    """Strip leading and trailing whitespace, including the tabs and no-break spaces that Spark's ``trim`` leaves.

    ``btrim`` gets slower as its character list grows, so ASCII text uses the shorter list.
    """
    text = as_column(text)
    is_ascii = F.length(text) == F.octet_length(text)
    return F.btrim(
        F.trim(text), F.when(is_ascii, ASCII_WHITE_SPACE).otherwise(WHITE_SPACE)
    )


def null_if_empty(text: ColumnOrName) -> Column:
    return F.nullif(text, F.lit(""))


def trim_to_null(text: ColumnOrName) -> Column:
    """Trim whitespace, returning null if the result is empty."""
    return null_if_empty(trim_whitespace(text))


def trim_or_default(text: ColumnOrName, default: str) -> Column:
    """Trim whitespace, returning the literal ``default`` for null or blank text."""
    return F.coalesce(trim_to_null(text), F.lit(default))


def is_blank(text: ColumnOrName) -> Column:
    """Return true for null, empty or whitespace-only text."""
    return ~is_true(as_column(text).rlike(r"(?U)\S"))


def is_empty(text: ColumnOrName) -> Column:
    """Return true for null or empty text. Whitespace-only text is not considered empty."""
    return ~is_true(as_column(text) != "")


def folded(text: ColumnOrName) -> Column:
    """Trim and upper-case text to normalise currency codes and label keys for comparison."""
    return F.upper(trim_whitespace(text))


def normalise_currency(text: ColumnOrName, default: str) -> Column:
    """Trim and upper-case a currency code, falling back to ``default`` if it is null or blank."""
    return F.upper(trim_or_default(text, default))
