"""DuckDB reference SQL for the exchange rate and currency conversion queries."""

from __future__ import annotations

from costloom.queries.common_sql import (
    ANNUAL_AVERAGES,
    RATE_TABLE,
    latest_rate,
    with_ctes,
    strip,
)
from costloom.queries.views_sql import NORMALISED_ROWS

_TRANSACTIONS = f"""
    SELECT *, upper({strip("source_currency")}) AS currency FROM booked_facts WHERE fact_type IN ('COST', 'REVENUE')
"""

TRANSACTIONS_IN_EUROS = with_ctes(
    f"""
    SELECT fact_id, used.rate AS fx_rate, used.day AS fx_rate_date, used.provider AS provider,
        amount_source * used.rate AS amount_eur
    FROM (
        SELECT fact_id, amount_source, CASE
            WHEN transaction_date IS NULL THEN NULL
            WHEN currency = 'EUR' THEN {{rate: 1::DOUBLE, day: transaction_date, provider: 'IDENTITY'}}
            WHEN currency = 'GBP' THEN {{rate: 1 / euro.rate, day: euro.rate_date, provider: euro.provider}}
            WHEN own.rate / euro.rate IS NOT NULL THEN {{rate: own.rate / euro.rate,
                day: least(own.rate_date, euro.rate_date), provider: own.provider || '|' || euro.provider}}
            END AS used
        FROM transactions t
        LEFT JOIN LATERAL {latest_rate("t.currency", "t.transaction_date")} own ON true
        LEFT JOIN LATERAL {latest_rate("'EUR'", "t.transaction_date")} euro ON true)
    """,
    transactions=_TRANSACTIONS,
    rates=RATE_TABLE,
)

REVALUATION = with_ctes(
    f"""
    SELECT fact_type, period_id, coalesce(currency, '') AS source_currency, count(*) AS fact_rows,
        count(*) - count(restated) AS unconverted_rows, sum(amount)::DOUBLE AS booked_amount,
        sum(coalesce(restated, amount)) AS restated_amount
    FROM (
        SELECT t.*, amount_source * if(currency = 'GBP', 1, fx.rate) AS restated
        FROM transactions t LEFT JOIN LATERAL {latest_rate("t.currency", "t.transaction_date")} fx ON true)
    GROUP BY 1, 2, 3
    """,
    transactions=_TRANSACTIONS,
    rates=RATE_TABLE,
)

DISPLAY_RATES = with_ctes(
    f"""
    SELECT period_id, requested_currency, period_end,
        if(fx.rate IS NULL, 'GBP', requested_currency) AS display_currency,
        coalesce(1 / fx.rate, 1) AS display_rate, fx.rate IS NULL AND requested_currency <> 'GBP' AS fell_back
    FROM (
        SELECT period_id, last_day((replace(period_id, 'ANNUAL', '12') || '-01')::DATE) AS period_end,
            unnest((SELECT list_distinct(list_append(list(from_currency), 'GBP')) FROM rates WHERE to_currency = 'GBP'))
                AS requested_currency
        FROM (SELECT DISTINCT period_id FROM booked_facts)) asked
    LEFT JOIN LATERAL {latest_rate("nullif(asked.requested_currency, 'GBP')", "asked.period_end")} fx ON true
    """,
    rates=RATE_TABLE,
)


def _annual_rate_sql(currency: str) -> str:
    return f"""CASE WHEN {currency} = 'GBP' THEN 1
        WHEN policy = 'YEAR_END' THEN (SELECT rate FROM {latest_rate(currency, "make_date(reporting_year, 12, 31)")})
        ELSE (SELECT rate FROM averages
            WHERE from_currency = {currency} AND to_currency = 'GBP' AND rate_year = reporting_year) END"""


CONVERTED_ANNUAL_TOTALS = with_ctes(
    f"""
    SELECT *, amount_source * fx_rate AS amount_target FROM (
        SELECT measure_type, reporting_year, source_currency, target_currency, policy, amount_source,
            if(source_currency = target_currency, 1,
                {_annual_rate_sql("source_currency")} / {_annual_rate_sql("target_currency")}) AS fx_rate
        FROM (
            SELECT *, unnest(['ANNUAL_AVERAGE', 'YEAR_END']) AS policy FROM (
                SELECT measure_type, reporting_year, source_currency, sum(amount_source) AS amount_source,
                    unnest(['GBP', 'EUR', 'USD', 'XOF']) AS target_currency
                FROM normalised GROUP BY 1, 2, 3)))
    """,
    normalised=NORMALISED_ROWS,
    rates=RATE_TABLE,
    averages=ANNUAL_AVERAGES,
)
