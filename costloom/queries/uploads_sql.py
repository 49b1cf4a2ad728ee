"""DuckDB SQL queries over uploaded budget and activity files."""

from __future__ import annotations

from costloom.queries.common_sql import (
    MAPPING_TABLE,
    RATE_TABLE,
    as_number,
    latest_rate,
    mapping_joins,
    with_ctes,
    strip,
)

_IS_OPEN_MONTH = "regexp_full_match(period_id, '202[0-6]-(0[1-9]|1[0-2])')"

CHECKED_BUDGET_LINES = with_ctes(
    f"""
    SELECT line.*, account.target_nature AS nature, account.target_code AS category_code, account.category_type,
        if(nature = 'COST', centre.target_code, service.target_code) AS entity_code,
        abs(amount * account.sign_multiplier) AS magnitude,
        if(currency = 'GBP', 1, fx.rate) AS fx_rate, if(currency = 'GBP', first_day, fx.rate_date) AS fx_rate_date,
        CASE WHEN is_skipped THEN NULL WHEN first_day IS NULL THEN 'BAD_PERIOD'
            WHEN nature IS NULL THEN 'UNMAPPED_ACCOUNT' WHEN amount IS NULL THEN 'BAD_AMOUNT'
            WHEN fx_rate IS NULL THEN 'FX_RATE_MISSING'
            WHEN entity_code IS NULL THEN if(nature = 'COST', 'UNMAPPED_COST_CENTRE', 'UNMAPPED_SERVICE') END AS fault
    FROM lines line {mapping_joins("line.source_system", "line.first_day")}
    LEFT JOIN LATERAL {latest_rate("line.currency", "line.first_day")} fx ON true
    """,
    lines=f"""
        SELECT *, coalesce(source_row_id, '') = '' AS is_skipped, {as_number("amount_source")}::DOUBLE AS amount,
            upper({strip("source_currency")}) AS currency,
            CASE WHEN {_IS_OPEN_MONTH} THEN (period_id || '-01')::DATE END AS first_day
        FROM budget_lines
    """,
    mappings=MAPPING_TABLE,
    rates=RATE_TABLE,
)

BUDGET_FILE_OUTCOMES = with_ctes(
    """
    SELECT file_name, if(count(fault) > 0, 'FAILED', 'LOADED') AS status, count(*) AS lines_read,
        count(*) FILTER (is_skipped) AS lines_skipped, count(fault) AS lines_faulty,
        first(fault ORDER BY line_no) FILTER (fault IS NOT NULL) AS first_fault,
        if(status = 'FAILED', 0, count(*) FILTER (nature = 'COST' AND NOT is_skipped)) AS cost_lines,
        if(status = 'FAILED', 0, count(*) FILTER (nature = 'REVENUE' AND NOT is_skipped)) AS revenue_lines
    FROM checked GROUP BY 1
    """,
    checked=CHECKED_BUDGET_LINES,
)

BUDGETS_WITH_CATEGORY_TYPE = with_ctes(
    """
    SELECT nature, source_system, source_row_id, first(entity_code ORDER BY line_no) AS entity_code,
        CASE WHEN nature = 'COST' THEN first(category_code ORDER BY line_no) END AS category_code,
        first(period_id ORDER BY line_no) AS period_id, first(magnitude ORDER BY line_no) AS amount_source,
        first(currency ORDER BY line_no) AS source_currency, last(fx_rate ORDER BY line_no) AS fx_rate,
        last(fx_rate_date ORDER BY line_no) AS fx_rate_date, last(magnitude * fx_rate ORDER BY line_no) AS amount_base,
        first(category_type ORDER BY line_no) AS category_type
    FROM checked
    WHERE NOT is_skipped AND file_name NOT IN (SELECT file_name FROM checked WHERE fault IS NOT NULL)
    GROUP BY 1, 2, 3
    """,
    checked=CHECKED_BUDGET_LINES,
)

BUDGETS = with_ctes(
    "SELECT * EXCLUDE (category_type) FROM budgets", budgets=BUDGETS_WITH_CATEGORY_TYPE
)

VOLUMES = with_ctes(
    f"""
    SELECT source_system, source_row_id, first(service_code ORDER BY line_no) AS service_code,
        first(period_id ORDER BY line_no) AS period_id, last(volume ORDER BY line_no) AS volume_units,
        last(unit_name ORDER BY line_no) AS unit_name
    FROM lines
    WHERE file_name NOT IN (
        SELECT file_name FROM lines
        WHERE (source_system IS NOT NULL AND service_code IN (SELECT service_code FROM service_lines)
            AND {_IS_OPEN_MONTH} AND volume >= 0) IS NOT TRUE)
    GROUP BY 1, 2
    """,
    lines=f"SELECT *, {as_number('volume_units')}::DOUBLE AS volume FROM activity_lines WHERE source_row_id <> ''",
)

CHECKED_ACTIVITY_LINES = f"""
    SELECT *, coalesce(source_row_id, '') = '' AS is_skipped, CASE WHEN is_skipped THEN NULL
        WHEN source_system IS NULL THEN 'MISSING_SYSTEM'
        WHEN (service_code IN (SELECT service_code FROM service_lines)) IS NOT TRUE THEN 'UNKNOWN_SERVICE'
        WHEN {_IS_OPEN_MONTH} IS NOT TRUE THEN 'BAD_PERIOD'
        WHEN ({as_number("volume_units")} >= 0) IS NOT TRUE THEN 'BAD_VOLUME' END AS fault
    FROM activity_lines
"""

ACTIVITY_FILE_OUTCOMES = f"""
    SELECT file_name, if(count(fault) > 0, 'FAILED', 'LOADED') AS status, count(*) AS lines_read,
        count(*) FILTER (is_skipped) AS lines_skipped, count(fault) AS lines_faulty,
        first(fault ORDER BY line_no) FILTER (fault IS NOT NULL) AS first_fault,
        if(status = 'FAILED', 0, lines_read - lines_skipped) AS lines_loaded
    FROM ({CHECKED_ACTIVITY_LINES})
    GROUP BY 1
"""
