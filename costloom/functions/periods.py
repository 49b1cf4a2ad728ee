"""Helpers for accounting periods (``YYYY-MM`` or ``YYYY-ANNUAL``) and the ledger's CYYDDD Julian dates."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from costloom.functions.columns import ColumnOrName, as_column

_MONTH_PATTERN = r"\A[0-9]{4}-(0[1-9]|1[0-2])\z"
_SECONDS_PER_DAY = 86_400


def year_of(period: ColumnOrName) -> Column:
    return F.substring(period, 1, 4).cast("int")


def reporting_year() -> Column:
    """Return the year of ``period_id``, aliased as ``reporting_year``."""
    return year_of("period_id").alias("reporting_year")


def month_of(period: ColumnOrName) -> Column:
    """Return the month number, or null for an annual period."""
    return F.substring(period, 6, 2).try_cast("int")


def period_to_month_index(period: ColumnOrName) -> Column:
    """Return a consecutive month index (months since year 0), or null for an annual period."""
    return year_of(period) * 12 + month_of(period) - 1


def month_index_to_period(index: Column) -> Column:
    """Convert an index from ``period_to_month_index`` back to a ``YYYY-MM`` period."""
    return F.when(
        index.isNotNull(),
        F.format_string("%04d-%02d", F.floor(index / 12), index % 12 + 1),
    )


def in_years(period: ColumnOrName, years: Iterable[int]) -> Column:
    """Return true for periods in the given years, using a predicate that can be pushed down to Parquet scans."""
    period = as_column(period)
    return reduce(
        or_, (period.startswith(f"{year:04d}-") for year in years), F.lit(False)
    )


def month_period(day: ColumnOrName) -> Column:
    return F.substring(as_column(day).cast("string"), 1, 7)


def annual_period(year: ColumnOrName) -> Column:
    return F.concat(F.lpad(as_column(year).cast("string"), 4, "0"), F.lit("-ANNUAL"))


def year_end(year: ColumnOrName) -> Column:
    return F.make_date(year, F.lit(12), F.lit(31))


def period_end(period: ColumnOrName) -> Column:
    """Return the last day of the month, or 31 December for an annual period."""
    return F.last_day(
        F.make_date(year_of(period), F.coalesce(month_of(period), F.lit(12)), F.lit(1))
    )


def is_month(period: ColumnOrName) -> Column:
    """Return true if the period exactly matches ``YYYY-MM`` with a month from 01 to 12."""
    return as_column(period).rlike(_MONTH_PATTERN)


def parse_month_start(period: ColumnOrName, first_year: int, last_year: int) -> Column:
    """Return the first day of a ``YYYY-MM`` period, or null if it is invalid or outside the year range."""
    period = as_column(period)
    is_in_range = period.between(f"{first_year:04d}-01", f"{last_year:04d}-12")
    return F.when(is_in_range & is_month(period), period.try_cast("date"))


def months_apart(start_date: ColumnOrName, end_date: ColumnOrName) -> Column:
    """Return the number of calendar months from ``start_date`` to ``end_date``, ignoring the day of month."""
    return (
        (F.year(end_date) - F.year(start_date)) * 12
        + F.month(end_date)
        - F.month(start_date)
    )


def utc_day(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def year_from_julian(code: ColumnOrName) -> Column:
    """Extract the year from a CYYDDD code."""
    return (as_column(code) / 1000).cast("int") + 1900


def date_from_julian(code: ColumnOrName) -> Column:
    """Convert a CYYDDD code to a date. Day 0, or a day past year end, rolls over into another year."""
    code = as_column(code)
    return F.date_add(
        F.make_date(year_from_julian(code), F.lit(1), F.lit(1)),
        (code % 1000).cast("int") - 1,
    )


def date_code(day: date) -> int:
    """Convert a Python date to a CYYDDD code, for filtering on the raw column."""
    return (day.year - 1900) * 1000 + day.timetuple().tm_yday
