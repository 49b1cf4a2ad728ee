"""Table definitions for the analytical store."""

from __future__ import annotations

from costloom.functions.numbers import MONEY_TYPE, PARSED_NUMBER_TYPE
from costloom.operators.alerts import ALERT_SCHEMA
from costloom.operators.ledger import FACT_KEY
from costloom.operators.mappings import KINDS, MAPPING_KEY
from costloom.operators.rates import RATE_KEY
from costloom.operators.uploads import UPLOAD_KEY
from costloom.operators.views import VIEW_FACT_KEY
from costloom.sources.inputs import ACCOUNT_CATEGORIES, MASTER_TABLES
from costloom.sources.table import Table

# Lookups

FX_RATES = Table(
    "fx_rates",
    """
    rate_date date, from_currency string, to_currency string, provider string,
    rate double, is_estimated boolean, line_no bigint, load_no bigint
    """,
    key=RATE_KEY,
)

_MAPPING_DDL = """
    line_no bigint, mapping_kind string, source_system string,
    company_code string, business_unit string, object_account string, subsidiary string,
    valid_from date, valid_to date,
    target_code string, target_nature string, category_type string, sign_multiplier double
"""
MAPPING_TABLES = {
    kind: Table(f"{kind.lower()}_mappings", _MAPPING_DDL, MAPPING_KEY) for kind in KINDS
}

REPORTING_PERIODS = Table(
    "reporting_periods",
    """
    period_id string, reporting_year int, month int, granularity string,
    period_end date, label string, is_closed boolean
    """,
    key=("period_id",),
)

LOOKUP_TABLES = (
    *MASTER_TABLES,
    ACCOUNT_CATEGORIES,
    FX_RATES,
    *MAPPING_TABLES.values(),
    REPORTING_PERIODS,
)

# Facts

_LEDGER_LINE_DDL = """
    batch_no bigint, source_row_id bigint, arrival_no bigint, company_code string,
    document_number bigint, document_type string, business_unit string, object_account string, subsidiary string,
    transaction_date date, amount_source decimal(18,2), source_currency string,
    ledger_type string, description string, source_system string
"""
LEDGER_STAGING = Table(
    "ledger_staging", _LEDGER_LINE_DDL, key=("source_row_id", "batch_no")
)

# Every posted line with its lookup keys and either its booking or its rejection reason.
LEDGER_LINES = Table(
    "ledger_lines",
    """
    source_row_id bigint, batch_no bigint, source_system string, arrival_no bigint,
    company_code string, business_unit string, object_account string, subsidiary string,
    transaction_date date, signed_amount decimal(18,2), source_currency string, description string,
    outcome string, issue_type string, lookup_key string,
    nature string, entity_code string, category_code string, category_type string, period_id string,
    amount_source double, fx_rate double, fx_rate_date date, amount_base double
    """,
    key=("source_row_id", "batch_no", "source_system"),
    split_by="outcome",
    grows=True,
)

_LEDGER_FACT_DDL = """
    source_system string, source_row_id bigint, entity_code string, category_code string, category_type string,
    period_id string, transaction_date date,
    amount_source double, source_currency string, fx_rate double, fx_rate_date date, amount_base double,
    description string, batch_no bigint, loaded_at timestamp
"""
FACT_TABLES = {
    "COST": Table(
        "cost_facts", _LEDGER_FACT_DDL, FACT_KEY, year_from="period_id", grows=True
    ),
    "REVENUE": Table(
        "revenue_facts", _LEDGER_FACT_DDL, FACT_KEY, year_from="period_id", grows=True
    ),
}

_BUDGET_DDL = """
    source_system string, source_row_id string, entity_code string, category_code string, category_type string,
    period_id string, amount_source double, source_currency string,
    fx_rate double, fx_rate_date date, amount_base double, loaded_at timestamp
"""
BUDGET_TABLES = {
    "COST": Table(
        "cost_budgets", _BUDGET_DDL, UPLOAD_KEY, year_from="period_id", grows=True
    ),
    "REVENUE": Table(
        "revenue_budgets", _BUDGET_DDL, UPLOAD_KEY, year_from="period_id", grows=True
    ),
}

ACTIVITY_VOLUMES = Table(
    "activity_volumes",
    """
    source_system string, source_row_id string, service_code string, period_id string,
    volume_units double, unit_name string, loaded_at timestamp
    """,
    key=UPLOAD_KEY,
    year_from="period_id",
    grows=True,
)

LOADED_TABLES = (*FACT_TABLES.values(), *BUDGET_TABLES.values(), ACTIVITY_VOLUMES)

# Periods that may have had facts deleted, and when. Deletions cannot be detected from the remaining facts.
REBOOKED_PERIODS = Table("rebooked_periods", "period_id string, loaded_at timestamp")

REMAP_JOURNAL = Table(
    "remap_journal",
    """
    batch_no bigint, source_row_id bigint, source_system string, entry string, period_id string,
    nature string, entity_code string, category_code string, amount_base double
    """,
    key=("source_row_id", "batch_no", "source_system", "entry"),
)

LEDGER_TABLES = (LEDGER_STAGING, LEDGER_LINES, REBOOKED_PERIODS, REMAP_JOURNAL)

VIEW_FACTS = Table(
    "view_facts",
    f"""
    measure_type string, reporting_year int, source_currency string, source_centre string, source_centre_name string,
    service_category string, source_service string, account string, family string, subfamily string,
    period_id string, centre_code string, service_code string, category_name string,
    amount_source {PARSED_NUMBER_TYPE}, fx_rate double, fx_rate_date date, fx_provider string, amount_base double,
    category_name_en string, account_en string, family_en string, subfamily_en string,
    source_row_hash string, batch_no bigint
    """,
    key=VIEW_FACT_KEY,
    year_from="reporting_year",
)

# Results

SHARED_ALLOCATION = Table(
    "shared_allocation",
    f"""
    source_ssc string, destination_occ string, period_id string, driver_code string, allocation_pct decimal(9,4),
    source_ssc_cost {MONEY_TYPE}, allocated_indirect_cost {MONEY_TYPE}
    """,
    key=("source_ssc", "destination_occ", "period_id"),
    year_from="period_id",
)

SERVICE_ALLOCATION = Table(
    "service_allocation",
    f"""
    source_occ string, destination_psl string, period_id string, driver_code string, allocation_pct decimal(9,4),
    direct_allocated_cost {MONEY_TYPE}, indirect_allocated_cost {MONEY_TYPE}, total_allocated_cost {MONEY_TYPE}
    """,
    key=("source_occ", "destination_psl", "period_id"),
    year_from="period_id",
)

CENTRE_INDICATORS = Table(
    "centre_indicators",
    f"""
    centre_code string, period_id string,
    total_direct_cost {MONEY_TYPE}, allocated_ssc_cost {MONEY_TYPE}, total_occ_cost {MONEY_TYPE},
    budget_direct {MONEY_TYPE}, cost_variance_abs {MONEY_TYPE},
    cost_variance_pct double, overhead_share_pct double, budget_consumption_ytd double, top_cost_category_share double
    """,
    key=("centre_code", "period_id"),
    year_from="period_id",
)

SERVICE_INDICATORS = Table(
    "service_indicators",
    f"""
    service_code string, period_id string,
    direct_allocated_cost {MONEY_TYPE}, indirect_allocated_cost {MONEY_TYPE}, total_attributed_cost {MONEY_TYPE},
    actual_revenue {MONEY_TYPE}, budgeted_revenue {MONEY_TYPE}, activity_volume {MONEY_TYPE}, service_net_position {MONEY_TYPE},
    analytical_margin_pct double, cost_recovery_ratio double, revenue_variance_pct double,
    cost_efficiency_index double, revenue_budget_achievement_ytd double
    """,
    key=("service_code", "period_id"),
    year_from="period_id",
)

ALERTS = Table(
    "alerts",
    ALERT_SCHEMA,
    key=("entity_type", "entity_code", "period_id", "rule_name"),
    year_from="period_id",
)

RESULT_TABLES = (
    SHARED_ALLOCATION,
    SERVICE_ALLOCATION,
    CENTRE_INDICATORS,
    SERVICE_INDICATORS,
    ALERTS,
)

# Load audit tables

LEDGER_BATCHES = Table(
    "ledger_batches",
    """
    batch_no bigint, status string, rows_extracted bigint, null_ids bigint, null_amounts bigint, outside_periods bigint,
    rows_staged bigint, rows_loaded bigint, rows_rejected bigint,
    source_system string, date_from date, date_to date, error string, started_at timestamp, finished_at timestamp,
    checksum bigint, is_resent boolean
    """,
    key=("batch_no", "source_system", "date_from", "date_to"),
    grows=True,
)

UPLOADED_FILES = Table(
    "uploaded_files",
    """
    source string, file_name string, status string,
    lines_read bigint, lines_skipped bigint, lines_faulty bigint, lines_loaded bigint,
    first_fault string, recorded_at timestamp
    """,
)

VIEW_BATCHES = Table(
    "view_batches",
    """
    batch_no bigint, status string, filters string, error string,
    rows_extracted bigint, rows_rejected bigint, facts_loaded bigint, started_at timestamp, finished_at timestamp
    """,
    key=("batch_no",),
)

VIEW_LOAD_RUNS = Table(
    "view_load_runs",
    """
    measure_type string, rows_extracted bigint,
    missing_year bigint, missing_amount bigint, missing_centre bigint, missing_service bigint,
    rows_valid bigint, rows_rejected bigint, facts_loaded bigint, status string, batch_no bigint, filters string
    """,
    key=("batch_no", "measure_type"),
)

QUALITY_ISSUES = Table(
    "quality_issues",
    """
    source string, batch_no bigint, file_name string, line_no bigint, source_row_id string, transaction_date date,
    issue_type string, lookup_key string, severity string, description string, recorded_at timestamp,
    scope string, load_unit string, item string, occurrences bigint, status string, first_issue_type string
    """,
    key=("item", "load_unit", "scope", "source"),
    grows=True,
)

AUDIT_TABLES = (
    LEDGER_BATCHES,
    UPLOADED_FILES,
    VIEW_BATCHES,
    VIEW_LOAD_RUNS,
    QUALITY_ISSUES,
)

# Tables maintained by streaming jobs

CURRENT_LINES = Table(
    "current_lines",
    """
    source_row_id bigint, arrival_no bigint, period_id string, outcome string,
    nature string, entity_code string, category_code string, amount_base double
    """,
    key=("source_row_id",),
    year_from="period_id",
    grows=True,
)

QUARANTINED_LINES = Table(
    "quarantined_lines",
    f"{_LEDGER_LINE_DDL}, defect string",
    key=("arrival_no",),
    grows=True,
)

OPEN_BUDGET_ALERTS = Table(
    "open_budget_alerts",
    f"centre_code string, period_id string, actual {MONEY_TYPE}, budget {MONEY_TYPE}, variance_pct double, severity string",
    key=("centre_code", "period_id"),
)

POSTING_DAYS = Table(
    "posting_days",
    "posting_day date, line_count bigint, late_count bigint, max_lag_days int",
    key=("posting_day",),
)

COUNTED_ARRIVALS = Table("counted_arrivals", "arrival_no bigint", key=("arrival_no",))

STREAM_TABLES = (
    CURRENT_LINES,
    QUARANTINED_LINES,
    OPEN_BUDGET_ALERTS,
    POSTING_DAYS,
    COUNTED_ARRIVALS,
)

ALL_TABLES = (
    *LOOKUP_TABLES,
    *LEDGER_TABLES,
    *LOADED_TABLES,
    VIEW_FACTS,
    *RESULT_TABLES,
    *AUDIT_TABLES,
    *STREAM_TABLES,
)
