"""DuckDB SQL queries for the final state of the streaming outputs after all input is processed."""

from __future__ import annotations

from costloom.queries.ledger_sql import EXTRACTED_LINES, IS_INVALID, with_lookups

_LATEST_VERSIONS = f"""
    SELECT * FROM ({EXTRACTED_LINES}) WHERE NOT {IS_INVALID}
    QUALIFY row_number() OVER (PARTITION BY source_row_id ORDER BY arrival_no DESC) = 1
"""

CURRENT_LINES = f"""
    SELECT source_row_id, arrival_no, period_id, coalesce(issue_type, 'LOADED') AS outcome,
        if(outcome = 'LOADED', nature, NULL) AS nature, if(outcome = 'LOADED', entity_code, NULL) AS entity_code,
        if(outcome = 'LOADED', category_code, NULL) AS category_code,
        if(outcome = 'LOADED', magnitude * fx_rate, NULL) AS amount_base
    FROM ({with_lookups(_LATEST_VERSIONS)})
"""

OPEN_BUDGET_ALERTS = """
    SELECT centre_code, period_id, spent::DOUBLE AS actual, planned::DOUBLE AS budget,
        100 * (spent - planned) / planned AS variance_pct,
        if(planned > 0 AND spent > 1.1 * planned, 'PRIORITY_REVIEW', 'WARNING') AS severity
    FROM (
        SELECT centre_code, period_id, sum(if(fact_type = 'COST', amount, 0)) AS spent,
            sum(if(fact_type = 'COST_BUDGET', amount, 0)) AS planned
        FROM booked_facts JOIN cost_centres ON centre_code = entity_code AND tier = 'OCC'
        WHERE category_type = 'DIRECT_COST' GROUP BY ALL)
    WHERE planned <> 0 AND spent > planned
"""

POSTING_DAYS = f"""
    SELECT posting_day, count(*) AS line_count,
        count(*) FILTER (datediff('month', transaction_date, posting_day) >= 2) AS late_count,
        max(posting_day - transaction_date)::INT AS max_lag_days
    FROM (SELECT DISTINCT arrival_no, transaction_date FROM ({EXTRACTED_LINES}))
    JOIN (SELECT DISTINCT arrival_no, make_timestamp(epoch_us(posted_at))::DATE AS posting_day FROM ledger_entries)
        USING (arrival_no)
    WHERE posting_day IS NOT NULL GROUP BY 1
"""
