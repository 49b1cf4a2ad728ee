"""DuckDB SQL for the data quality checks and profiles that produce exact results."""

from __future__ import annotations

from costloom.queries.common_sql import (
    LATER_MAPPING_TABLE,
    as_number,
    as_year,
    null_if_blank,
    with_ctes,
)

VIEW_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{measure}' AS measure_type, '{column}' AS column_name, count(*) AS row_count,
        count(*) - count(value) AS blank_rows, count(DISTINCT value) AS distinct_values,
        coalesce(list_sort(list_distinct(list(value)))[:20], []) AS first_values
    FROM (SELECT {null_if_blank(column)} AS value FROM view_rows
        WHERE measure_type = '{measure}' AND {as_year("reporting_year")} = 2025)
    """
    for measure in (
        "DIRECT_ALLOCATION",
        "INDIRECT_ALLOCATION",
        "COST_CENTRE_COST",
        "SERVICE_REVENUE",
    )
    for column in (
        "service_category",
        "source_service",
        "source_centre",
        "source_currency",
    )
)

ORPHAN_KEYS = with_ctes(
    """
    SELECT *, count(*) AS row_count FROM uses
    WHERE missing_code IS NOT NULL AND if(parent_table = 'cost_centres',
        missing_code NOT IN (SELECT centre_code FROM cost_centres),
        missing_code NOT IN (SELECT service_code FROM service_lines))
    GROUP BY ALL
    """,
    uses="""
        SELECT 'booked_facts' AS child_table, 'entity_code' AS child_column,
            if(fact_type LIKE 'COST%', 'cost_centres', 'service_lines') AS parent_table, entity_code AS missing_code
        FROM booked_facts
        UNION ALL SELECT 'activity_lines', 'service_code', 'service_lines', service_code FROM activity_lines
        UNION ALL SELECT 'allocation_rules', 'source_code', 'cost_centres', source_code FROM allocation_rules
        UNION ALL SELECT 'allocation_rules', 'destination_code', if(phase = 1, 'cost_centres', 'service_lines'),
            destination_code FROM allocation_rules
        UNION ALL SELECT 'ledger_mappings', 'target_code', if(mapping_kind = 'CENTRE', 'cost_centres', 'service_lines'),
            target_code FROM ledger_mappings WHERE mapping_kind <> 'ACCOUNT'
        UNION ALL SELECT 'cost_centres', 'parent_code', 'cost_centres', parent_code FROM cost_centres
    """,
)

_IS_MONTH = "regexp_full_match(period_id, '[0-9]{4}-(0[1-9]|1[0-2])')"
_HAS_NATURE = "upper(target_nature) IN ('COST', 'REVENUE')"
_IS_COST_CATEGORY = "category_type IN ('DIRECT_COST', 'INDIRECT_COST')"

CHECK_VIOLATIONS = " UNION ALL ".join(
    f"""SELECT '{name}' AS check_name, count(*) AS rows_checked, count(*) - count(*) FILTER ({predicate}) AS rows_failed
    FROM {from_clause}"""
    for name, from_clause, predicate in (
        ("rate_positive", "fx_quotes", "rate > 0"),
        ("volume_not_negative", "activity_lines", f"{as_number('volume_units')} >= 0"),
        ("activity_month", "activity_lines", _IS_MONTH),
        ("budget_month", "budget_lines", _IS_MONTH),
        ("budget_amount", "budget_lines", f"{as_number('amount_source')} IS NOT NULL"),
        (
            "mapping_nature",
            "ledger_mappings WHERE mapping_kind = 'ACCOUNT'",
            _HAS_NATURE,
        ),
        ("cost_not_negative", "booked_facts WHERE fact_type = 'COST'", "amount >= 0"),
        (
            "cost_category_type",
            "booked_facts WHERE fact_type LIKE 'COST%'",
            _IS_COST_CATEGORY,
        ),
    )
)

DUPLICATE_KEYS = """
    SELECT table_name, source_system, source_row_id, count(*) AS row_count, count(DISTINCT [value]) AS distinct_values
    FROM (
        SELECT 'ledger_entries' AS table_name, 'ERP' AS source_system, source_row_id::VARCHAR AS source_row_id,
            amount_source::VARCHAR AS value FROM ledger_entries
        UNION ALL SELECT 'budget_lines', source_system, source_row_id, amount_source FROM budget_lines
        UNION ALL SELECT 'activity_lines', source_system, source_row_id, volume_units FROM activity_lines)
    WHERE source_system IS NOT NULL AND source_row_id <> '' GROUP BY ALL HAVING count(*) > 1
"""

CATEGORY_USAGE = with_ctes(
    """
    SELECT code.category_code, c.category_name, c.category_type,
        CASE WHEN c.category_code IS NULL THEN 'UNKNOWN' WHEN mapping_rows + fact_rows = 0 THEN 'UNUSED'
            ELSE 'USED' END AS status,
        mapping_rows, fact_rows, nature_conflicts, retyped_facts, direct_cost_booked, direct_cost_master
    FROM (SELECT category_code FROM account_categories UNION SELECT category_code FROM facts
        UNION SELECT target_code FROM accounts) code
    LEFT JOIN account_categories c ON c.category_code = code.category_code,
        LATERAL (SELECT count(*) AS mapping_rows,
                count(*) FILTER ((target_nature = 'REVENUE') <> (c.category_type = 'REVENUE')) AS nature_conflicts
            FROM accounts WHERE target_code = code.category_code),
        LATERAL (SELECT count(*) AS fact_rows,
                count(*) FILTER (f.category_type IS DISTINCT FROM c.category_type) AS retyped_facts,
                coalesce(sum(if(f.category_type = 'DIRECT_COST', cost, 0)), 0)::DOUBLE AS direct_cost_booked,
                coalesce(sum(if(c.category_type = 'DIRECT_COST', cost, 0)), 0)::DOUBLE AS direct_cost_master
            FROM facts f WHERE f.category_code IS NOT DISTINCT FROM code.category_code)
    """,
    accounts=f"FROM ({LATER_MAPPING_TABLE}) WHERE mapping_kind = 'ACCOUNT'",
    facts="""
        SELECT category_code, category_type, if(fact_type = 'COST' AND tier = 'OCC', amount, 0) AS cost
        FROM booked_facts LEFT JOIN cost_centres ON centre_code = entity_code
        WHERE fact_type IN ('COST', 'COST_BUDGET', 'REVENUE')
    """,
)

CLOSE_READINESS = with_ctes(
    """
    SELECT p.period_id, t.fact_type, fact_rows, entity_count, misdated_rows, silent_entities,
        CASE WHEN p.period_id NOT IN (FROM configured) THEN 'UNKNOWN_PERIOD' WHEN fact_rows = 0 THEN 'EMPTY'
            WHEN misdated_rows > 0 THEN 'MISDATED' WHEN silent_entities > 0 THEN 'GAPS' ELSE 'READY' END AS status
    FROM (FROM configured UNION SELECT period_id FROM booked_facts) p,
        (VALUES ('COST'), ('COST_BUDGET'), ('REVENUE'), ('REVENUE_BUDGET'), ('VOLUME')) t(fact_type),
        LATERAL (SELECT count(*) AS fact_rows, count(DISTINCT entity_code) AS entity_count,
                count(*) FILTER (NOT starts_with(transaction_date::VARCHAR, replace(f.period_id, 'ANNUAL', '')))
                    AS misdated_rows
            FROM booked_facts f WHERE f.period_id = p.period_id AND f.fact_type = t.fact_type),
        LATERAL (SELECT count(*) AS silent_entities FROM silent s
            WHERE s.period_id = p.period_id AND s.fact_type = t.fact_type)
    """,
    configured="""
        SELECT strftime(day, '%Y-%m') AS period_id
        FROM generate_series(DATE '2020-01-01', DATE '2026-12-01', INTERVAL 1 MONTH) days(day)
    """,
    silent="""
        SELECT fact_type, entity_code,
            strftime(try_cast(period_id || '-01' AS DATE) + INTERVAL 1 MONTH, '%Y-%m') AS period_id
        FROM booked_facts EXCEPT SELECT fact_type, entity_code, period_id FROM booked_facts
    """,
)
