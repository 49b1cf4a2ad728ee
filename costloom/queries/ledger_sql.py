"""DuckDB SQL for the general ledger queries."""

from __future__ import annotations

from costloom.queries.common_sql import (
    LATER_MAPPING_TABLE,
    LATER_RATE_TABLE,
    MAPPING_TABLE,
    RATE_TABLE,
    latest_rate,
    mapping_joins,
    null_if_blank,
    with_ctes,
    strip,
)


def _clean_text(column: str) -> str:
    return f"coalesce({strip(column)}, '') AS {column}"


EXTRACTED_LINES = f"""
    SELECT arrival_no, batch_no, source_row_id, {_clean_text("company_code")}, document_number, {_clean_text("document_type")},
        {_clean_text("business_unit")}, {_clean_text("object_account")}, {_clean_text("subsidiary")},
        make_date(1900 + date_code // 1000, 1, 1) + (date_code % 1000 - 1) AS transaction_date, amount_source,
        coalesce(upper({null_if_blank("source_currency")}), 'GBP') AS source_currency,
        {_clean_text("ledger_type")}, {_clean_text("description")}
    FROM ledger_entries
    WHERE {strip("ledger_entries.ledger_type")} = 'AA' AND date_code BETWEEN 120001 AND 126365
"""

_OUTSIDE_CALENDAR = "year(transaction_date) NOT BETWEEN 2020 AND 2026"
IS_INVALID = f"(source_row_id IS NULL OR amount_source IS NULL OR {_OUTSIDE_CALENDAR})"

STAGED_LINES = with_ctes(
    f"""
    SELECT batch_no, source_row_id, * EXCLUDE (batch_no, source_row_id) FROM extracted
    WHERE batch_no NOT IN (SELECT batch_no FROM extracted WHERE {IS_INVALID})
    QUALIFY row_number() OVER (PARTITION BY batch_no, source_row_id ORDER BY arrival_no DESC) = 1
    """,
    extracted=EXTRACTED_LINES,
)


def with_lookups(
    lines_sql: str, mappings_sql: str = MAPPING_TABLE, rates_sql: str = RATE_TABLE
) -> str:
    """Build SQL that enriches ledger lines with account, centre, service and FX lookups and derives the issue type."""
    return with_ctes(
        f"""
        SELECT *, if(nature = 'COST', centre_code, service_code) AS entity_code,
            strftime(transaction_date, '%Y-%m') AS period_id,
            CASE WHEN nature IS NULL THEN 'UNMAPPED_ACCOUNT' WHEN status <> 'OK' THEN 'FX_RATE_MISSING'
                WHEN nature = 'COST' AND centre_code IS NULL THEN 'UNMAPPED_COST_CENTRE'
                WHEN nature = 'REVENUE' AND service_code IS NULL THEN 'UNMAPPED_SERVICE' END AS issue_type
        FROM (
            SELECT line.*, account.target_code AS category_code, account.target_nature AS nature,
                account.category_type, abs(line.amount_source * account.sign_multiplier) AS magnitude,
                account.line_no AS account_line, centre.target_code AS centre_code, centre.line_no AS centre_line,
                service.target_code AS service_code, service.line_no AS service_line,
                line.source_currency = 'GBP' AS is_base,
                CASE WHEN is_base THEN 'OK' WHEN fx.rate IS NULL THEN 'MISSING'
                    WHEN line.transaction_date - fx.rate_date > 400 THEN 'STALE' ELSE 'OK' END AS status,
                CASE WHEN is_base THEN 1 WHEN status = 'OK' THEN fx.rate END AS fx_rate,
                CASE WHEN is_base THEN line.transaction_date WHEN status = 'OK' THEN fx.rate_date END AS fx_rate_date,
                CASE WHEN is_base THEN 'IDENTITY' WHEN status = 'OK' THEN fx.provider END AS provider
            FROM lines line {mapping_joins("'ERP'", "line.transaction_date")}
            LEFT JOIN LATERAL {latest_rate("line.source_currency", "line.transaction_date", None)} fx ON true)
        """,
        lines=lines_sql,
        mappings=mappings_sql,
        rates=rates_sql,
    )


_STAGED = with_lookups(STAGED_LINES)

ACCOUNTS_OF_LINES = with_ctes(
    "SELECT batch_no, source_row_id, category_code, nature, category_type, magnitude FROM staged",
    staged=_STAGED,
)

CENTRES_OF_LINES = with_ctes(
    "SELECT batch_no, source_row_id, centre_code, centre_line AS mapping_line FROM staged",
    staged=_STAGED,
)

SERVICES_OF_LINES = with_ctes(
    "SELECT batch_no, source_row_id, service_code, service_line AS mapping_line FROM staged",
    staged=_STAGED,
)

CONVERTED_LINES = with_ctes(
    """
    SELECT batch_no, source_row_id, source_currency, status, fx_rate, fx_rate_date, provider,
        amount_source * fx_rate AS amount_base
    FROM staged
    """,
    staged=_STAGED,
)

REJECTED_LINES = with_ctes(
    """
    SELECT batch_no, source_row_id, arrival_no, transaction_date, issue_type,
        CASE issue_type WHEN 'UNMAPPED_ACCOUNT' THEN company_code || '/' || object_account || '/' || subsidiary
            WHEN 'FX_RATE_MISSING' THEN source_currency
            WHEN 'UNMAPPED_COST_CENTRE' THEN company_code || '/' || business_unit
            ELSE company_code || '/' || business_unit || '/' || object_account || '/' || subsidiary END AS lookup_key,
        'ERROR' AS severity,
        'No ' || CASE issue_type WHEN 'UNMAPPED_ACCOUNT' THEN 'account mapping'
            WHEN 'FX_RATE_MISSING' THEN 'usable exchange rate' WHEN 'UNMAPPED_COST_CENTRE' THEN 'centre mapping'
            ELSE 'service mapping' END || ' for ' || lookup_key || ' on ' || transaction_date AS description
    FROM staged WHERE issue_type IS NOT NULL
    """,
    staged=_STAGED,
)

TYPED_FACTS = with_ctes(
    """
    SELECT nature, source_row_id, entity_code, category_code, first(period_id ORDER BY batch_no) AS period_id,
        first(transaction_date ORDER BY batch_no) AS transaction_date,
        last(magnitude ORDER BY batch_no) AS amount_source, last(source_currency ORDER BY batch_no) AS source_currency,
        last(fx_rate ORDER BY batch_no) AS fx_rate, last(fx_rate_date ORDER BY batch_no) AS fx_rate_date,
        last(magnitude * fx_rate ORDER BY batch_no) AS amount_base, last(description ORDER BY batch_no) AS description,
        first(category_type ORDER BY batch_no) AS category_type
    FROM staged WHERE issue_type IS NULL GROUP BY 1, 2, 3, 4
    """,
    staged=_STAGED,
)

LEDGER_FACTS = with_ctes(
    "SELECT * EXCLUDE (category_type) FROM facts", facts=TYPED_FACTS
)

MONTHLY_CONTROL_TOTALS = with_ctes(
    """
    SELECT period_id, count(*) FILTER (kind = 'COST') AS cost_rows, count(*) FILTER (kind = 'REVENUE') AS revenue_rows,
        coalesce(sum(amount) FILTER (kind = 'COST'), 0) AS cost_base,
        coalesce(sum(amount) FILTER (kind = 'REVENUE'), 0) AS revenue_base,
        count(*) FILTER (kind = 'ISSUE') AS issue_rows
    FROM (SELECT period_id, nature AS kind, amount_base AS amount FROM facts
        UNION ALL SELECT strftime(transaction_date, '%Y-%m'), 'ISSUE', NULL FROM rejects)
    GROUP BY 1
    """,
    facts=TYPED_FACTS,
    rejects=REJECTED_LINES,
)

BATCH_RECORDS = with_ctes(
    f"""
    SELECT batch_no, if(null_ids + null_amounts + outside_periods > 0, 'FAILED', 'COMPLETED') AS status,
        rows_extracted, null_ids, null_amounts, outside_periods,
        rows_staged, rows_staged - rows_rejected AS rows_loaded, rows_rejected
    FROM (SELECT DISTINCT batch_no FROM ledger_entries) batch,
        LATERAL (SELECT count(*) AS rows_extracted, count(*) - count(source_row_id) AS null_ids,
            count(*) - count(amount_source) AS null_amounts, count(*) FILTER ({_OUTSIDE_CALENDAR}) AS outside_periods
            FROM extracted WHERE extracted.batch_no = batch.batch_no),
        LATERAL (SELECT count(*) AS rows_staged, count(issue_type) AS rows_rejected
            FROM staged WHERE staged.batch_no = batch.batch_no)
    """,
    extracted=EXTRACTED_LINES,
    staged=_STAGED,
)

RECENT_ACTIVITY = with_ctes(
    """
    SELECT 'BATCH' AS kind, row_number() OVER (ORDER BY batch_no DESC)::INT AS position, batch_no,
        NULL::BIGINT AS source_row_id, status AS detail, rows_rejected
    FROM batches QUALIFY position <= 20
    UNION ALL
    SELECT 'ISSUE', row_number() OVER (ORDER BY batch_no DESC, arrival_no DESC)::INT AS position, batch_no,
        source_row_id, issue_type, 1
    FROM rejects QUALIFY position <= 100
    """,
    batches=BATCH_RECORDS,
    rejects=REJECTED_LINES,
)

UNMAPPED_KEYS = with_ctes(
    """
    SELECT *, row_number() OVER (PARTITION BY issue_type ORDER BY blocked_lines DESC, lookup_key) AS position
    FROM (
        SELECT issue_type, lookup_key, count(*) AS rejected_rows, count(DISTINCT source_row_id) AS blocked_lines,
            count(DISTINCT source_row_id) FILTER (source_row_id NOT IN (SELECT source_row_id FROM facts))
                AS never_loaded_lines,
            min(transaction_date) AS first_date, max(transaction_date) AS last_date
        FROM rejects GROUP BY 1, 2)
    """,
    rejects=REJECTED_LINES,
    facts=TYPED_FACTS,
)

ROW_OUTCOMES = with_ctes(
    f"""
    SELECT period_id, rows_extracted, in_failed_batches,
        rows_extracted - in_failed_batches - count(outcome) AS superseded,
        count(*) FILTER (outcome = 'REJECTED') AS rejected, count(*) FILTER (outcome = 'REVISION') AS revisions,
        count(*) FILTER (outcome = 'FACT') AS facts
    FROM (SELECT strftime(transaction_date, '%Y-%m') AS period_id, count(*) AS rows_extracted,
            count(*) FILTER (batch_no IN (SELECT batch_no FROM extracted WHERE {IS_INVALID})) AS in_failed_batches
        FROM extracted GROUP BY 1)
    LEFT JOIN (SELECT period_id, CASE WHEN issue_type IS NOT NULL THEN 'REJECTED'
            WHEN batch_no > min(batch_no) OVER versions THEN 'REVISION' ELSE 'FACT' END AS outcome
        FROM staged WINDOW versions AS (PARTITION BY issue_type, nature, source_row_id, entity_code, category_code))
        USING (period_id)
    GROUP BY 1, 2, 3
    """,
    extracted=EXTRACTED_LINES,
    staged=_STAGED,
)

OUTDATED_FACTS = with_ctes(
    """
    SELECT *, first(batch_no) OVER newest_first AS current_batch_no,
        first(entity_code) OVER newest_first AS current_entity_code,
        first(category_code) OVER newest_first AS current_category_code
    FROM (SELECT source_row_id, max(batch_no) AS batch_no, nature, entity_code, category_code,
            arg_min(period_id, batch_no) AS period_id, arg_max(magnitude * fx_rate, batch_no) AS amount_base
        FROM staged WHERE issue_type IS NULL GROUP BY ALL)
    WINDOW newest_first AS (PARTITION BY source_row_id ORDER BY batch_no DESC)
    QUALIFY batch_no < current_batch_no
    """,
    staged=_STAGED,
)

MAPPING_USES = with_ctes(
    """
    SELECT line_no, mapping_kind, source_system, company_code, business_unit, object_account, subsidiary, valid_from,
        target_code, count(transaction_date) AS lines_decided,
        min(transaction_date) AS first_date, max(transaction_date) AS last_date
    FROM current_mappings LEFT JOIN (
        SELECT account_line AS line_no, transaction_date FROM staged
        UNION ALL SELECT centre_line, transaction_date FROM staged WHERE nature = 'COST'
        UNION ALL SELECT service_line, transaction_date FROM staged WHERE nature = 'REVENUE') USING (line_no)
    WHERE source_system = 'ERP' GROUP BY ALL
    """,
    current_mappings=MAPPING_TABLE,
    staged=_STAGED,
)

_STAGED_WITH_LATER_LOOKUPS = with_lookups(
    STAGED_LINES, LATER_MAPPING_TABLE, LATER_RATE_TABLE
)

REPLAYED_REJECTS = with_ctes(
    """
    WITH replayed AS (
        SELECT later.*, staged.issue_type AS first_issue
        FROM staged JOIN later USING (batch_no, source_row_id) WHERE staged.issue_type IS NOT NULL
    ), facts AS (
        SELECT source_row_id, nature, entity_code, category_code, arg_min(period_id, batch_no) AS period_id,
            arg_max(magnitude * fx_rate, batch_no) AS amount_base, max(batch_no) AS fact_batch_no
        FROM (FROM staged UNION ALL BY NAME FROM replayed) WHERE issue_type IS NULL GROUP BY ALL
    )
    SELECT r.batch_no, r.source_row_id, first_issue, if(r.issue_type IS NULL, 'CLOSED', 'OPEN') AS status,
        r.issue_type AS open_issue, f.nature, f.entity_code, f.category_code, c.category_type, f.period_id,
        f.amount_base, f.fact_batch_no
    FROM replayed r
    LEFT JOIN facts f ON r.issue_type IS NULL AND f.source_row_id = r.source_row_id AND f.nature = r.nature
        AND f.entity_code = r.entity_code AND f.category_code = r.category_code
    LEFT JOIN account_categories c ON c.category_code = f.category_code
    """,
    staged=_STAGED,
    later=_STAGED_WITH_LATER_LOOKUPS,
)

REMAP_ENTRIES = with_ctes(
    """
    WITH facts AS (
        SELECT *, first(period_id) OVER (versions ORDER BY batch_no) AS first_period
        FROM staged WHERE issue_type IS NULL
        WINDOW versions AS (PARTITION BY source_row_id, nature, entity_code, category_code)
        QUALIFY batch_no = max(batch_no) OVER versions
    ), affected AS (
        SELECT batch_no, source_row_id, first_period AS period_id, facts AS was, later AS now
        FROM facts JOIN later USING (batch_no, source_row_id)
        WHERE (facts.nature, facts.entity_code, facts.category_code, facts.magnitude)
            IS DISTINCT FROM (later.nature, later.entity_code, later.category_code, later.magnitude)
    )
    SELECT batch_no, source_row_id, 'REVERSAL' AS entry, period_id, was.nature, was.entity_code, was.category_code,
        -was.magnitude * was.fx_rate AS amount_base
    FROM affected
    UNION ALL
    SELECT batch_no, source_row_id, 'REBOOKING', period_id, now.nature, now.entity_code, now.category_code,
        now.magnitude * was.fx_rate
    FROM affected WHERE now.nature IS NOT NULL AND now.entity_code IS NOT NULL
    UNION ALL
    SELECT batch_no, source_row_id, 'SUSPENSE', period_id, NULL, NULL, NULL, was.magnitude * was.fx_rate
    FROM affected WHERE now.nature IS NULL OR now.entity_code IS NULL
    """,
    staged=_STAGED,
    later=_STAGED_WITH_LATER_LOOKUPS,
)

TRIAL_BALANCE = with_ctes(
    """
    SELECT company_code, object_account, source_currency, printf('%04d-%02d', year(transaction_date), m) AS period_id,
        count(*) FILTER (month(transaction_date) = m) AS line_count,
        sum(if(month(transaction_date) < m, amount_source, 0)) AS opening_balance,
        sum(if(month(transaction_date) = m, greatest(amount_source, 0), 0)) AS debit,
        sum(if(month(transaction_date) = m, greatest(-amount_source, 0), 0)) AS credit,
        sum(amount_source) AS closing_balance
    FROM (FROM staged QUALIFY batch_no = max(batch_no) OVER (PARTITION BY source_row_id))
    JOIN generate_series(1, 12) months(m) ON m >= month(transaction_date)
    GROUP BY 1, 2, 3, 4
    """,
    staged=STAGED_LINES,
)
