"""Exchange rate lookups by date or year that avoid shuffling the input rows.

All conversions go through the base currency. The rate side of each join scales with the number of
currencies and dates, not with the input row count.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costloom.errors import ConfigurationError
from costloom.functions.columns import ColumnOrName, as_column
from costloom.functions.periods import year_end
from costloom.operators.frames import create_literal_df
from costloom.operators.joins import broadcast_if_small
from costloom.operators.rates import annual_averages
from costloom.settings import ANNUAL_AVERAGE, DEFAULTS, YEAR_END, Settings

IDENTITY = "IDENTITY"


def _key_rates_by_day(rates: DataFrame, date_col: Column) -> DataFrame:
    quote = F.struct("rate", "rate_date", "provider")
    return rates.select(
        F.col("from_currency").alias("_currency"),
        date_col.alias("_day"),
        quote.alias("_quote"),
    )


def _with_quote(
    df: DataFrame,
    quotes: DataFrame,
    currency: Column,
    date_col: Column,
    output_col: str,
) -> DataFrame:
    joined_df = df.join(
        quotes, [F.col("_currency") == currency, F.col("_day") == date_col], "left"
    )
    return joined_df.drop("_currency", "_day").withColumnRenamed("_quote", output_col)


class RateLookup:
    """Joins exchange rates onto DataFrames.

    Lookups preserve the input rows one-to-one and add ``fx_rate``, ``fx_rate_date`` and
    ``fx_provider``, all null where no usable rate exists.
    """

    def __init__(self, rates: DataFrame, settings: Settings = DEFAULTS):
        self.settings = settings
        base = settings.base_currency
        self._into_base = rates.filter(
            (F.col("to_currency") == base) & (F.col("from_currency") != base)
        )
        self._daily: DataFrame | None = None

    def prepared(self) -> RateLookup:
        """Materialise the daily rate table now instead of on the first lookup by date.

        A rate is valid until it is superseded or expires. Exploding it to one row per valid day
        turns the as-of join into an equi-join with at most one match.
        """
        if self._daily is None:
            currency_window = Window.partitionBy("from_currency").orderBy(
                "rate_date", "load_no", "line_no"
            )
            day_before_next_rate = F.date_sub(
                F.lead("rate_date").over(currency_window), 1
            )
            expiry_date = F.date_add("rate_date", self.settings.max_rate_age_days)
            validity_ranges = self._into_base.withColumn(
                "last_day", F.least(day_before_next_rate, expiry_date)
            ).filter("rate_date <= last_day")
            self._daily = broadcast_if_small(
                _key_rates_by_day(
                    validity_ranges, F.explode(F.sequence("rate_date", "last_day"))
                )
            )
        return self

    @cached_property
    def averages(self) -> DataFrame:
        """Annual average rates to the base currency."""
        return annual_averages(self._into_base)

    @cached_property
    def currencies(self) -> DataFrame:
        """The base currency and all currencies quoted against it, in a ``currency`` column."""
        base_df = create_literal_df(
            self._into_base.sparkSession,
            "currency string",
            [[self.settings.base_currency]],
        )
        return base_df.union(self._into_base.select("from_currency").distinct())

    def only(self, *currencies: str) -> RateLookup:
        """Return a smaller lookup restricted to ``currencies``, for callers that need no others."""
        return RateLookup(
            self._into_base.filter(F.col("from_currency").isin(*currencies)),
            self.settings,
        )

    def on_date(
        self,
        df: DataFrame,
        currency: ColumnOrName,
        date_col: ColumnOrName,
        target: ColumnOrName | None = None,
    ) -> DataFrame:
        """Add the latest unexpired rate on or before ``date_col``, converting to ``target`` or the base currency."""
        return self._through_base(
            df, self.prepared()._daily, as_column(currency), as_column(date_col), target
        )

    def for_year(
        self,
        df: DataFrame,
        currency: ColumnOrName,
        year: ColumnOrName,
        target: ColumnOrName | None = None,
        policy: str | None = None,
    ) -> DataFrame:
        """Add the annual rate selected by ``policy``: the year's average or the rate effective on 31 December."""
        policy = policy or self.settings.annual_rate_policy
        if policy == YEAR_END:
            return self.on_date(df, currency, year_end(year), target)
        if policy == ANNUAL_AVERAGE:
            averages = _key_rates_by_day(self.averages, F.col("rate_date"))
            return self._through_base(
                df, averages, as_column(currency), year_end(year), target
            )
        raise ConfigurationError(f"Unknown annual rate policy {policy!r}")

    def with_status(
        self, df: DataFrame, currency: ColumnOrName, date_col: ColumnOrName
    ) -> DataFrame:
        """Add a rate ``status`` to ``on_date`` output: OK, STALE (expired) or MISSING (not yet quoted)."""
        first_quotes = self._into_base.groupBy(
            F.col("from_currency").alias("_currency")
        ).agg(F.min("rate_date").alias("_first_quoted"))
        was_quoted = F.col("_first_quoted") <= as_column(date_col)
        status = (
            F.when(F.isnotnull("fx_rate"), "OK")
            .when(was_quoted, "STALE")
            .otherwise("MISSING")
        )
        joined_df = df.join(
            first_quotes, F.col("_currency") == as_column(currency), "left"
        )
        return joined_df.withColumn("status", status).drop(*first_quotes.columns)

    def for_display(
        self, df: DataFrame, currency: ColumnOrName, date_col: ColumnOrName
    ) -> DataFrame:
        """Add ``display_currency``, ``display_rate`` (from the base currency) and ``fell_back``.

        Falls back to the base currency when no usable rate exists, so amounts do not become null.
        """
        is_rate_missing = F.isnull("fx_rate")
        display_columns = {
            "display_currency": F.when(
                is_rate_missing, self.settings.base_currency
            ).otherwise(as_column(currency)),
            "display_rate": F.when(is_rate_missing, 1.0).otherwise(
                1 / F.col("fx_rate")
            ),
            "fell_back": is_rate_missing,
        }
        return (
            self.on_date(df, currency, date_col)
            .withColumns(display_columns)
            .drop("fx_rate", "fx_rate_date", "fx_provider")
        )

    def _through_base(
        self,
        df: DataFrame,
        quotes: DataFrame,
        currency: Column,
        date_col: Column,
        target: ColumnOrName | None,
    ) -> DataFrame:
        """Add the cross rate: source-to-base divided by target-to-base. The base currency has a rate of 1."""
        base = self.settings.base_currency
        source_quote = F.col("_own")
        target_quote = F.col("_other")
        quoted_df = _with_quote(df, quotes, currency, date_col, "_own")
        if target is None:
            target = F.lit(base)
            rate = source_quote.rate
            rate_date = source_quote.rate_date
            provider = source_quote.provider
        else:
            target = as_column(target)
            quoted_df = _with_quote(quoted_df, quotes, target, date_col, "_other")
            source_rate = F.when(
                (currency == base) & date_col.isNotNull(), 1.0
            ).otherwise(source_quote.rate)
            rate = source_rate / F.when(target == base, 1.0).otherwise(
                target_quote.rate
            )
            rate_date = F.when(
                rate.isNotNull(),
                F.least(source_quote.rate_date, target_quote.rate_date),
            )
            provider = F.when(
                rate.isNotNull(),
                F.concat_ws("|", source_quote.provider, target_quote.provider),
            )
        is_identity = (currency == target) & date_col.isNotNull()
        return quoted_df.withColumns(
            {
                "fx_rate": F.when(is_identity, 1.0).otherwise(rate),
                "fx_rate_date": F.when(is_identity, date_col).otherwise(rate_date),
                "fx_provider": F.when(is_identity, IDENTITY).otherwise(provider),
            }
        ).drop("_own", "_other")
