"""DuckDB SQL queries for the management reports."""

from __future__ import annotations

from costloom.queries.common_sql import (
    RATE_TABLE,
    TREE_NODES,
    latest_rate,
    null_if_blank,
    with_ctes,
)
from costloom.queries.indicators_sql import (
    CENTRE_INDICATORS,
    EXACT_ALLOCATION,
    EXACT_CENTRES,
    EXACT_SERVICES,
    SERVICE_INDICATORS,
)

_YEAR = "period_id[:4]::INT AS reporting_year"


def _english_label(column: str) -> str:
    return f"coalesce(nullif({column}_en, ''), {column})"


def _label_or_default(column: str) -> str:
    return f"coalesce({null_if_blank(column)}, 'Not specified')"


_KNOWN_SERVICE_INDICATORS = (
    f"SELECT *, {_YEAR} FROM ({EXACT_SERVICES}) JOIN service_lines USING (service_code)"
)

_REVENUE = f"""
    SELECT *, {_YEAR}, {_label_or_default("service_category")} AS category, {_label_or_default("service_name")} AS product
    FROM booked_facts LEFT JOIN service_lines ON service_code = entity_code WHERE fact_type = 'REVENUE'
"""

SERVICE_ROLLUP = with_ctes(
    f"""
    SELECT service_code, {_english_label("service_name")} AS service_name, {_english_label("service_category")} AS service_category,
        sum(COLUMNS('_cost$|_revenue$|_volume$|_position$'))::DOUBLE,
        100 * sum(service_net_position) / nullif(sum(actual_revenue), 0) AS analytical_margin_pct,
        sum(actual_revenue) / nullif(sum(total_attributed_cost), 0) AS cost_recovery_ratio,
        100 * sum(actual_revenue - budgeted_revenue) / nullif(sum(budgeted_revenue), 0) AS revenue_variance_pct,
        sum(total_attributed_cost) / nullif(sum(activity_volume), 0) AS cost_efficiency_index
    FROM known WHERE reporting_year = 2025 GROUP BY 1, 2, 3
    """,
    known=_KNOWN_SERVICE_INDICATORS,
)

HEADLINE_FIGURES = with_ctes(
    f"""
    WITH per_service AS (
        SELECT reporting_year, coalesce(period_id, 'ALL') AS scope, sum(actual_revenue) AS earned,
            sum(direct_allocated_cost) AS direct, sum(indirect_allocated_cost) AS indirect
        FROM known GROUP BY reporting_year, service_code, ROLLUP (period_id)
    ), scopes AS (
        SELECT reporting_year, scope, sum(earned) AS earned, sum(direct) AS direct, sum(indirect) AS indirect,
            count(*) AS service_count, bool_or(direct < 0 OR indirect < 0) AS has_negative_cost,
            coalesce(last_day(try_cast(scope || '-01' AS DATE)), make_date(reporting_year, 12, 31)) AS ends
        FROM per_service GROUP BY 1, 2
    )
    SELECT reporting_year, scope AS period_id, if(fx.rate IS NULL, 'GBP', 'EUR') AS display_currency,
        coalesce(1 / fx.rate, 1) AS display_rate, earned * display_rate AS revenue,
        direct * display_rate AS direct_cost,
        indirect * display_rate AS indirect_cost, (direct + indirect) * display_rate AS total_cost,
        revenue - total_cost AS net, coalesce(100 * net / nullif(revenue, 0), 0) AS margin_pct,
        service_count, has_negative_cost
    FROM scopes LEFT JOIN LATERAL {latest_rate("'EUR'", "scopes.ends")} fx ON true
    """,
    known=_KNOWN_SERVICE_INDICATORS,
    rates=RATE_TABLE,
)

TRAILING_PERIODS = with_ctes(
    """
    SELECT scope, service_category, period_id,
        row_number() OVER (PARTITION BY scope, service_category ORDER BY period_id)::INT AS position,
        sum(actual_revenue)::DOUBLE AS revenue, sum(direct_allocated_cost)::DOUBLE AS direct_cost,
        sum(indirect_allocated_cost)::DOUBLE AS indirect_cost, sum(total_attributed_cost)::DOUBLE AS total_cost,
        revenue - total_cost AS net, coalesce(100 * net / nullif(revenue, 0), 0) AS margin_pct
    FROM (
        SELECT * FROM (
            SELECT 'CATEGORY' AS scope, * FROM known
            UNION ALL SELECT 'ALL', * REPLACE ('' AS service_category) FROM known)
        QUALIFY dense_rank() OVER (PARTITION BY scope, service_category ORDER BY period_id DESC) <= 12)
    GROUP BY 1, 2, 3
    """,
    known=_KNOWN_SERVICE_INDICATORS,
)

RESULT_MATRIX = with_ctes(
    """
    SELECT row_number() OVER (
        ORDER BY service_category NULLS LAST, service_code IS NOT NULL, net DESC, service_code)::INT AS position, *
    FROM (
        SELECT CASE WHEN service_category IS NULL THEN 'TOTAL' WHEN service_code IS NULL THEN 'CATEGORY'
                ELSE 'SERVICE' END AS level,
            service_category, service_code, service_name, sum(actual_revenue) AS revenue,
            sum(direct_allocated_cost) AS direct_cost, sum(indirect_allocated_cost) AS indirect_cost,
            sum(service_net_position) AS net,
            coalesce(100 * net / nullif(revenue, 0), if(service_code IS NULL, 0, NULL)) AS margin_pct
        FROM services GROUP BY ROLLUP (service_category, (service_code, service_name)) HAVING count(*) > 0)
    """,
    services=SERVICE_ROLLUP,
)

RESULT_WATERFALL = with_ctes(
    """
    SELECT reporting_year, unnest([1, 2, 3, 4]) AS position, unnest(['REVENUE', 'DIRECT', 'INDIRECT', 'NET']) AS step,
        unnest(['relative', 'relative', 'relative', 'total']) AS measure,
        unnest([sum(actual_revenue)::DOUBLE, -sum(direct_allocated_cost), -sum(indirect_allocated_cost),
            sum(service_net_position)]) AS amount
    FROM known GROUP BY 1
    """,
    known=_KNOWN_SERVICE_INDICATORS,
)

RESULT_LINKS = with_ctes(
    """
    SELECT level, source, target, greatest(sum(net), 0) AS value, sum(net) AS signed_value
    FROM (
        SELECT 1 AS level, 'Net result' AS source, service_category AS target, service_net_position AS net FROM services
        UNION ALL SELECT 2, service_category, service_name, service_net_position FROM services)
    GROUP BY ALL
    """,
    services=SERVICE_ROLLUP,
)

FILTER_OPTIONS = with_ctes(
    f"""
    SELECT reporting_year, category AS service_category,
        row_number() OVER (PARTITION BY reporting_year ORDER BY category)::INT AS position,
        list(DISTINCT product ORDER BY product) AS service_names
    FROM (SELECT *, {_english_label("service_category")} AS category, {_english_label("service_name")} AS product FROM known)
    GROUP BY reporting_year, category
    """,
    known=_KNOWN_SERVICE_INDICATORS,
)


def _ranked_series(label_col: str, measure_col: str, condition: str = "true") -> str:
    return f"""
        SELECT *, dense_rank() OVER (ORDER BY overall DESC, label) AS place FROM (
            SELECT reporting_year, {_label_or_default(label_col)} AS label, {measure_col} AS amount,
                sum({measure_col}) OVER (PARTITION BY {_label_or_default(label_col)}) AS overall
            FROM ({_KNOWN_SERVICE_INDICATORS}) WHERE reporting_year <= 2025 AND {condition})
    """


def _trend(amount_alias: str, ranked_sql: str) -> str:
    return f"""
        SELECT reporting_year, if(place > 6, 'Others', label) AS series, place > 6 AS is_other,
            sum(amount)::DOUBLE AS {amount_alias}
        FROM ({ranked_sql}) GROUP BY ALL
    """


RESULT_TREND = _trend("net", _ranked_series("service_category", "service_net_position"))

CATEGORY_COST_TREND = _trend(
    "cost",
    _ranked_series(
        "service_name",
        "total_attributed_cost",
        "service_category = 'Écluses & chenaux'",
    ),
)

COST_TREND_MATRIX = with_ctes(
    f"""
    SELECT reporting_year,
        (SELECT list(label ORDER BY place) FROM (SELECT DISTINCT label, place FROM ranked WHERE place <= 6))
            AS series_names,
        {", ".join(f"sum(if(place = {rank}, amount, 0))::DOUBLE AS cost_{rank}" for rank in range(1, 7))},
        sum(if(place > 6, amount, 0))::DOUBLE AS other_cost, sum(amount)::DOUBLE AS total_cost
    FROM ranked GROUP BY 1
    """,
    ranked=_ranked_series(
        "service_category", "total_attributed_cost", "period_id LIKE '%-07'"
    ),
)

TREND_SUMMARY = with_ctes(
    """
    SELECT measure, sum(amount)::DOUBLE AS total, avg(amount) AS yearly_mean, min(reporting_year) AS first_year,
        max(reporting_year) AS last_year,
        coalesce(100 * (last(amount ORDER BY reporting_year) - first(amount ORDER BY reporting_year))
            / nullif(abs(first(amount ORDER BY reporting_year)), 0), 0) AS variation_pct,
        first(reporting_year ORDER BY if(measure = 'RESULT', -amount, amount), reporting_year) AS best_year,
        first(reporting_year ORDER BY if(measure = 'RESULT', amount, -amount), reporting_year) AS worst_year
    FROM (
        SELECT 'RESULT' AS measure, reporting_year, sum(service_net_position) AS amount FROM known GROUP BY ALL
        UNION ALL SELECT 'CHARGES', reporting_year, sum(total_attributed_cost) FROM known GROUP BY ALL)
    GROUP BY 1
    """,
    known=_KNOWN_SERVICE_INDICATORS,
)

REVENUE_MART = f"""
    SELECT fact_id, reporting_year, period_id, entity_code AS service_code, {_english_label("service_name")} AS service_name,
        {_english_label("service_category")} AS service_category, category_code AS account, amount AS amount_base,
        amount_source, source_currency
    FROM ({_REVENUE})
"""

TOP_SERVICES = f"""
    SELECT reporting_year,
        row_number() OVER (PARTITION BY reporting_year ORDER BY sum(amount) DESC, service_code)::INT AS position,
        service_code, any_value({_english_label("service_name")}) AS service_name, sum(amount)::DOUBLE AS revenue
    FROM ({_REVENUE}) WHERE service_code IS NOT NULL GROUP BY reporting_year, service_code QUALIFY position <= 10
"""

CATEGORY_SHARES = f"""
    SELECT reporting_year, category AS service_category, sum(amount)::DOUBLE AS revenue,
        100 * sum(amount) / sum(sum(amount)) OVER (PARTITION BY reporting_year) AS share_pct
    FROM ({_REVENUE}) GROUP BY reporting_year, category HAVING sum(amount) > 0
"""

PRODUCT_MIX = f"""
    SELECT reporting_year, category AS service_category, product AS service_name, sum(amount)::DOUBLE AS revenue,
        (sum(sum(amount)) OVER (PARTITION BY reporting_year, category))::DOUBLE AS category_revenue,
        100 * revenue / nullif(category_revenue, 0) AS share_pct
    FROM ({_REVENUE}) GROUP BY reporting_year, category, product
"""

REVENUE_TREE = with_ctes(
    TREE_NODES,
    leaves=f"""
        SELECT ['Revenue', category, product, {_label_or_default("category_code")}] AS path, amount
        FROM ({_REVENUE}) WHERE reporting_year = 2025
    """,
)

REVENUE_AGAINST_COST = with_ctes(
    f"""
    SELECT reporting_year, category AS service_category, sum(earned)::DOUBLE AS revenue,
        coalesce(sum(cost), 0)::DOUBLE AS allocated_cost, revenue - allocated_cost AS net, count(*) AS service_count
    FROM (SELECT reporting_year, category, entity_code, sum(amount) AS earned FROM ({_REVENUE}) GROUP BY ALL)
    LEFT JOIN (SELECT reporting_year, service_code AS entity_code, sum(total_attributed_cost) AS cost
        FROM known GROUP BY ALL) USING (reporting_year, entity_code)
    GROUP BY 1, 2
    """,
    known=_KNOWN_SERVICE_INDICATORS,
)

CENTRE_ROLLUP = f"""
    SELECT centre_code, {_english_label("centre_name")} AS centre_name, sum(COLUMNS('_cost$|_direct$|_abs$'))::DOUBLE,
        100 * sum(cost_variance_abs) / nullif(sum(budget_direct), 0) AS cost_variance_pct,
        100 * sum(allocated_ssc_cost) / nullif(sum(total_occ_cost), 0) AS overhead_share_pct,
        sum(total_direct_cost) / nullif(sum(budget_direct), 0) AS budget_consumption
    FROM ({EXACT_CENTRES}) JOIN cost_centres USING (centre_code) WHERE period_id LIKE '2025-%' GROUP BY 1, 2
"""

CENTRE_RANKING = f"""
    SELECT reporting_year, centre_code, row_number() OVER (same_year ORDER BY cost DESC, centre_code)::INT AS position,
        cost::DOUBLE AS total_cost, coalesce(100 * cost / nullif(sum(cost) OVER same_year, 0), 0) AS share_pct,
        (sum(cost) OVER same_year)::DOUBLE AS year_total, count(*) OVER same_year AS centre_count,
        avg(cost) OVER same_year AS average_cost
    FROM (SELECT {_YEAR}, centre_code, sum(total_occ_cost) AS cost FROM ({EXACT_CENTRES}) GROUP BY ALL)
    WINDOW same_year AS (PARTITION BY reporting_year)
"""

COST_TYPE_SPLIT = with_ctes(
    """
    SELECT 'CENTRE' AS level, *, NULL::DOUBLE AS share_pct FROM parts
    UNION ALL
    SELECT 'TOTAL', '', cost_type, sum(amount), 100 * sum(amount) / sum(sum(amount)) OVER ()
    FROM parts GROUP BY cost_type HAVING sum(amount) > 0
    """,
    parts=f"""
        SELECT centre_code, unnest(['DIRECT', 'INDIRECT']) AS cost_type,
            unnest([total_direct_cost, allocated_ssc_cost]) AS amount
        FROM ({CENTRE_ROLLUP})
    """,
)

BUDGET_VARIANCES = """
    SELECT if(code IS NULL, 'TOTAL', 'CENTRE') AS level, coalesce(code, '') AS centre_code,
        (row_number() OVER (ORDER BY code IS NOT NULL, spent - planned DESC, code) - 1)::INT AS position,
        spent::DOUBLE AS actual, planned::DOUBLE AS budget, (spent - planned)::DOUBLE AS variance,
        coalesce(spent / nullif(planned, 0), if(code IS NULL, 0, NULL)) AS consumption
    FROM (
        SELECT entity_code AS code, sum(if(fact_type = 'COST', amount, 0)) AS spent,
            sum(if(fact_type = 'COST', 0, amount)) AS planned
        FROM booked_facts JOIN cost_centres ON centre_code = entity_code AND tier = 'OCC'
        WHERE period_id = '2025-06' AND category_type = 'DIRECT_COST' AND fact_type IN ('COST', 'COST_BUDGET')
        GROUP BY ROLLUP (entity_code) HAVING count(*) > 0)
"""

ALLOCATION_MIX = f"""
    SELECT {_YEAR}, service_code, service_category, service_name, sum(direct_allocated_cost)::DOUBLE AS direct_cost,
        sum(indirect_allocated_cost)::DOUBLE AS indirect_cost, sum(total_allocated_cost)::DOUBLE AS total_cost,
        100 * direct_cost / nullif(total_cost, 0) AS direct_pct,
        100 * indirect_cost / nullif(total_cost, 0) AS indirect_pct
    FROM ({EXACT_ALLOCATION}) JOIN service_lines ON service_code = destination_psl GROUP BY 1, 2, 3, 4
"""

ALLOCATION_LINKS = with_ctes(
    """
    SELECT level, source, target, sum(cost)::DOUBLE AS value
    FROM (
        SELECT 1 AS level, 'Total Allocated Cost' AS source, centre AS target, cost FROM flows
        UNION ALL SELECT 2, centre, category, cost FROM flows UNION ALL SELECT 3, category, product, cost FROM flows)
    GROUP BY ALL
    """,
    flows=f"""
        SELECT {_english_label("centre_name")} AS centre, {_english_label("service_category")} AS category,
            {_english_label("service_name")} AS product, total_allocated_cost AS cost
        FROM ({EXACT_ALLOCATION}) JOIN service_lines ON service_code = destination_psl
        JOIN cost_centres ON centre_code = source_occ WHERE period_id LIKE '2025-%'
    """,
)

NAMED_ALLOCATION = f"""
    SELECT source_occ, {_english_label("centre_name")} AS centre_name, destination_psl,
        {_english_label("service_name")} AS service_name, {_english_label("service_category")} AS service_category,
        period_id, driver_code, COLUMNS('_pct$|_cost$')::DOUBLE
    FROM ({EXACT_ALLOCATION}) JOIN service_lines ON service_code = destination_psl
    JOIN cost_centres ON centre_code = source_occ
"""

ALLOCATION_MATRIX = f"""
    SELECT service_category, service_name, sum(direct_allocated_cost) AS direct_cost,
        sum(indirect_allocated_cost) AS indirect_cost, sum(total_allocated_cost) AS total_cost
    FROM ({NAMED_ALLOCATION}) WHERE period_id LIKE '2025-%' GROUP BY ALL
"""

COST_HEADLINES = f"""
    SELECT {_YEAR}, sum(total_direct_cost)::DOUBLE AS direct_cost, sum(allocated_ssc_cost)::DOUBLE AS indirect_cost,
        direct_cost + indirect_cost AS total_cost, count(DISTINCT centre_code) AS centre_count,
        total_cost / centre_count AS average_cost
    FROM ({EXACT_CENTRES}) GROUP BY 1
"""

REVENUE_HEADLINES = f"""
    SELECT reporting_year, sum(COLUMNS('revenue|allocated_cost|net')), count(*) AS category_count,
        sum(service_count)::BIGINT AS service_count, coalesce(100 * sum(net) / nullif(sum(revenue), 0), 0) AS margin_pct
    FROM ({REVENUE_AGAINST_COST}) GROUP BY 1
"""

SERVICE_ROLLUP_IN_EUROS = with_ctes(
    f"""
    SELECT service_code, service_name, service_category, COLUMNS('_cost$|_revenue$') / coalesce(fx.rate, 1),
        activity_volume, service_net_position / coalesce(fx.rate, 1) AS service_net_position,
        COLUMNS('_pct$|_ratio$|_index$'), if(fx.rate IS NULL, 'GBP', 'EUR') AS display_currency,
        coalesce(1 / fx.rate, 1) AS display_rate
    FROM services LEFT JOIN {latest_rate("'EUR'", "DATE '2025-12-31'")} fx ON true
    """,
    services=SERVICE_ROLLUP,
    rates=RATE_TABLE,
)

PERIODS = f"""
    SELECT DISTINCT period_id, {_YEAR}, try_cast(period_id[6:] AS INT) AS month,
        if(month IS NULL, 'YEAR', 'MONTH') AS granularity,
        last_day(make_date(reporting_year, coalesce(month, 12), 1)) AS period_end,
        if(month IS NULL, 'Year ' || reporting_year, strftime(period_end, '%b %Y')) AS label, false AS is_closed
    FROM booked_facts
"""

LABELLED_SERVICE_INDICATORS = f"""
    SELECT indicators.*, {_english_label("service_name")} AS service_name, {_english_label("service_category")} AS service_category,
        revenue_type, primary_driver
    FROM ({SERVICE_INDICATORS}) indicators JOIN service_lines USING (service_code)
"""

LABELLED_CENTRE_INDICATORS = f"""
    SELECT indicators.*, {_english_label("centre_name")} AS centre_name, tier, centre_type
    FROM ({CENTRE_INDICATORS}) indicators JOIN cost_centres USING (centre_code)
"""

PRICE_AND_VOLUME_EFFECTS = with_ctes(
    """
    SELECT s.service_code, y::INT AS reporting_year, coalesce(prior.revenue, 0) AS previous_revenue,
        if(this.volume > 0 AND prior.volume > 0, (this.volume - prior.volume) * prior.price, 0) AS volume_effect,
        if(this.volume > 0 AND prior.volume > 0, (this.price - prior.price) * this.volume, 0) AS price_effect,
        if(this.volume > 0 AND prior.volume > 0, 0, coalesce(this.revenue, 0) - previous_revenue) AS unexplained_effect,
        coalesce(this.revenue, 0) AS revenue
    FROM (SELECT DISTINCT service_code FROM annual) s
    CROSS JOIN (SELECT unnest(generate_series(min(reporting_year) + 1, max(reporting_year))) AS y FROM annual)
    LEFT JOIN annual this ON this.service_code = s.service_code AND this.reporting_year = y
    LEFT JOIN annual prior ON prior.service_code = s.service_code AND prior.reporting_year = y - 1
    WHERE coalesce(this.revenue, prior.revenue) IS NOT NULL
    """,
    annual=f"""
        SELECT *, revenue / nullif(volume, 0) AS price FROM (
            SELECT entity_code AS service_code, {_YEAR},
                coalesce(sum(amount) FILTER (fact_type = 'REVENUE'), 0)::DOUBLE AS revenue,
                coalesce(sum(amount) FILTER (fact_type = 'VOLUME'), 0)::DOUBLE AS volume
            FROM booked_facts WHERE fact_type IN ('REVENUE', 'VOLUME') GROUP BY ALL)
    """,
)

BUDGET_OUTLOOK = with_ctes(
    """
    SELECT centre_code, seen.period_id,
        sum(if(other.period_id <= seen.period_id, other.actual, 0))::DOUBLE AS actual_to_date,
        sum(other.budget)::DOUBLE AS annual_budget,
        sum(if(other.period_id <= seen.period_id, other.actual, other.budget))::DOUBLE AS outlook,
        100 * (outlook - annual_budget) / nullif(annual_budget, 0) AS outlook_variance_pct,
        annual_budget > 0 AND actual_to_date > annual_budget AS is_exhausted
    FROM periods seen JOIN periods other USING (centre_code, reporting_year) GROUP BY 1, 2
    """,
    periods=f"""
        SELECT centre_code, period_id, {_YEAR}, sum(if(fact_type = 'COST', amount, 0)) AS actual,
            sum(if(fact_type = 'COST', 0, amount)) AS budget
        FROM booked_facts JOIN cost_centres ON centre_code = entity_code AND tier = 'OCC'
        WHERE fact_type IN ('COST', 'COST_BUDGET') AND category_type = 'DIRECT_COST' GROUP BY ALL
    """,
)
