"""DuckDB SQL for the least-squares regression models."""

from __future__ import annotations

from costloom.queries.common_sql import with_ctes
from costloom.queries.indicators_sql import EXACT_SERVICES

REVENUE_FORECAST = with_ctes(
    """
    WITH panel AS (
        SELECT service_code, step % 12 + 1 AS month, step, coalesce(revenue, 0) AS revenue
        FROM (
            SELECT service_code, unnest(range(72)) AS step FROM service_lines
            WHERE service_code IN (SELECT service_code FROM monthly WHERE step BETWEEN 0 AND 71))
        LEFT JOIN monthly USING (service_code, step)
    ), levels AS (
        SELECT service_code, month, avg(step) AS mean_step, avg(revenue) AS mean_revenue FROM panel GROUP BY ALL
    ), slopes AS (
        SELECT service_code, regr_slope(revenue - mean_revenue, step - mean_step) AS trend_per_month
        FROM panel JOIN levels USING (service_code, month) GROUP BY ALL
    )
    SELECT service_code, printf('2026-%02d', month) AS period_id, trend_per_month,
        mean_revenue + trend_per_month * (step - mean_step) AS forecast, coalesce(revenue, 0) AS actual
    FROM (SELECT *, 71 + month AS step FROM levels) JOIN slopes USING (service_code)
    LEFT JOIN monthly USING (service_code, step)
    """,
    monthly="""
        SELECT entity_code AS service_code, 12 * (period_id[:4]::INT - 2020) + period_id[6:]::INT - 1 AS step,
            sum(amount)::DOUBLE AS revenue
        FROM booked_facts WHERE fact_type = 'REVENUE' AND period_id NOT LIKE '%ANNUAL' GROUP BY ALL
    """,
)

COST_BY_VOLUME = f"""
    SELECT service_code, count(*) AS observations, regr_intercept(cost, volume) AS fixed_cost,
        regr_slope(cost, volume) AS cost_per_unit,
        if(count(DISTINCT cost) > 1, corr(cost, volume) ** 2, NULL) AS r_squared
    FROM (SELECT *, total_attributed_cost AS cost, activity_volume AS volume FROM ({EXACT_SERVICES}))
    WHERE volume > 0 AND period_id NOT LIKE '%ANNUAL'
    GROUP BY 1 HAVING count(*) >= 3 AND count(DISTINCT volume) >= 2
"""
