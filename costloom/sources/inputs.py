"""Input table schemas and a reader for a folder of Parquet datasets."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from costloom.sources.folder import Folder
from costloom.sources.table import Table

LEDGER_ENTRIES = Table(
    "ledger_entries",
    """
    arrival_no bigint, batch_no bigint, source_row_id bigint, company_code string,
    document_number bigint, document_type string, business_unit string, object_account string, subsidiary string,
    date_code int, amount_source decimal(18,2), source_currency string,
    ledger_type string, description string, posted_at timestamp
    """,
)

BOOKED_FACTS = Table(
    "booked_facts",
    """
    fact_id bigint, fact_type string, entity_code string, period_id string, amount decimal(18,2),
    category_code string, category_type string, transaction_date date,
    amount_source decimal(18,2), source_currency string, loaded_at timestamp
    """,
)

VIEW_ROWS = Table(
    "view_rows",
    """
    measure_type string, reporting_year string, source_centre string, source_centre_name string,
    service_category string, source_service string, account string, family string, subfamily string,
    amount_source string, source_currency string
    """,
)

BUDGET_LINES = Table(
    "budget_lines",
    """
    line_no bigint, file_name string, source_system string, source_row_id string,
    company_code string, business_unit string, object_account string, subsidiary string,
    period_id string, amount_source string, source_currency string
    """,
)

ACTIVITY_LINES = Table(
    "activity_lines",
    """
    line_no bigint, file_name string, source_system string, source_row_id string,
    service_code string, period_id string, volume_units string, unit_name string
    """,
)

FX_QUOTES = Table(
    "fx_quotes",
    """
    line_no bigint, rate_date date, from_currency string, to_currency string,
    provider string, is_estimated string, rate decimal(18,10)
    """,
)

FX_BULLETINS = Table(
    "fx_bulletins", "bulletin_no bigint, fetched_at timestamp, body string"
)

LEDGER_MAPPINGS = Table(
    "ledger_mappings",
    """
    line_no bigint, mapping_kind string, source_system string,
    company_code string, business_unit string, object_account string, subsidiary string,
    target_code string, target_nature string, category_type string,
    valid_from date, valid_to date, sign_multiplier decimal(9,4)
    """,
)

LABEL_MAPPINGS = Table(
    "label_mappings",
    """
    line_no bigint, label_kind string, source_category string, source_value string, target_code string,
    label_fr string, label_en string, category_fr string, category_en string
    """,
)

COST_CENTRES = Table(
    "cost_centres",
    """
    centre_code string, centre_name string, centre_name_en string,
    tier string, centre_type string, parent_code string
    """,
    key=("centre_code",),
)

SERVICE_LINES = Table(
    "service_lines",
    """
    service_code string, service_name string, service_name_en string,
    service_category string, service_category_en string, revenue_type string, primary_driver string
    """,
    key=("service_code",),
)

ALLOCATION_RULES = Table(
    "allocation_rules",
    """
    rule_id bigint, rule_set string, phase int, source_code string, destination_code string,
    driver_code string, allocation_pct decimal(9,4)
    """,
    key=("rule_set", "phase", "source_code", "destination_code"),
)

ACCOUNT_CATEGORIES = Table(
    "account_categories",
    "category_code string, category_name string, category_type string",
    key=("category_code",),
)

# Late-arriving mappings and rates, delivered after the ledger was loaded.
LATE_MAPPINGS = Table("late_mappings", LEDGER_MAPPINGS.ddl)
LATE_FX_QUOTES = Table("late_fx_quotes", FX_QUOTES.ddl)

TRANSACTION_INPUTS = (
    LEDGER_ENTRIES,
    BOOKED_FACTS,
    VIEW_ROWS,
    BUDGET_LINES,
    ACTIVITY_LINES,
)
LOOKUP_INPUTS = (
    FX_QUOTES,
    FX_BULLETINS,
    LEDGER_MAPPINGS,
    LABEL_MAPPINGS,
    ACCOUNT_CATEGORIES,
    LATE_MAPPINGS,
    LATE_FX_QUOTES,
)
MASTER_TABLES = (COST_CENTRES, SERVICE_LINES, ALLOCATION_RULES)
INPUT_TABLES = {
    table.name: table for table in (*TRANSACTION_INPUTS, *LOOKUP_INPUTS, *MASTER_TABLES)
}


class Delivery(Mapping[str, DataFrame]):
    """Input tables keyed by name, each read from a ``<name>.parquet`` file or subfolder of ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def __getitem__(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        return self.spark.read.schema(INPUT_TABLES[name].ddl).parquet(self.path(name))

    def __iter__(self) -> Iterator[str]:
        return iter(INPUT_TABLES)

    def __len__(self) -> int:
        return len(INPUT_TABLES)

    def has(self, name: str) -> bool:
        """Return whether the table exists in the folder. A delivery may omit unchanged tables."""
        return Folder(self.spark, self.path(name)).exists()

    def as_found(self, name: str) -> DataFrame:
        """Read a dataset with the schema inferred from its files, for jobs that validate it."""
        return self.spark.read.parquet(self.path(name))

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def glob(self, name: str) -> str:
        """Return a glob for a table's files. Unlike a plain path, it also lets a stream read a single file."""
        return f"{self.folder}/{{{name}.parquet}}"
