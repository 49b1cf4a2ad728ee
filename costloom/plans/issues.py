"""Central log of data quality issues detected during loads.

An issue is keyed by its ``source``, the ``scope`` of the load that detected it (a source system or a
range of years), its ``load_unit`` (a batch, file or measure) and the ``item`` within that unit. It is
updated when detected again, and closed when a load no longer detects it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costloom.functions.columns import ColumnOrName, as_column
from costloom.operators.versions import upsert_rows
from costloom.sources.outputs import QUALITY_ISSUES
from costloom.sources.store import Store, Upsert

LEDGER = "LEDGER"
BUDGET = "BUDGET"
ACTIVITY = "ACTIVITY"
VIEWS = "VIEWS"
RATES = "RATES"
BULLETINS = "BULLETINS"
MAPPINGS = "MAPPINGS"
CATEGORIES = "CATEGORIES"

# Issues from these sources do not grow with ledger volume, so filtering on read is cheaper than reading the full log.
_LOOKUP_SOURCES = (RATES, BULLETINS, MAPPINGS, CATEGORIES)


def add_audit_columns(df: DataFrame, source: str) -> DataFrame:
    """Add the ``source`` and ``recorded_at`` audit columns."""
    return df.withColumns(
        {"source": F.lit(source), "recorded_at": F.current_timestamp()}
    )


def to_issues(
    findings: DataFrame,
    source: str,
    load_unit: ColumnOrName,
    item: ColumnOrName,
    scope: ColumnOrName | None = None,
) -> DataFrame:
    """Convert rows with an issue type, severity and description to open issues. ``occurrences`` defaults to 1."""

    def to_string(value: ColumnOrName | None) -> Column:
        return (
            F.lit("")
            if value is None
            else F.coalesce(as_column(value).cast("string"), F.lit(""))
        )

    keyed = findings.withColumns(
        {
            "scope": to_string(scope),
            "load_unit": to_string(load_unit),
            "item": to_string(item),
        }
    )
    open_issue_cols = {
        "occurrences": F.coalesce("occurrences", F.lit(1)),
        "status": F.lit("OPEN"),
        "first_issue_type": F.col("issue_type"),
    }
    return QUALITY_ISSUES.padded(add_audit_columns(keyed, source)).withColumns(
        open_issue_cols
    )


def validation_issues(
    validated: DataFrame, source: str, description_prefix: str
) -> DataFrame:
    """Create an ERROR issue for each line with a ``fault``, using the file name as the load unit if available."""
    findings = validated.filter("fault IS NOT NULL").withColumns(
        {
            "issue_type": F.col("fault"),
            "severity": F.lit("ERROR"),
            "description": F.concat(
                F.lit(f"{description_prefix}: "),
                F.lower(F.translate("fault", "_", " ")),
            ),
        }
    )
    return to_issues(
        findings,
        source,
        "file_name" if "file_name" in validated.columns else F.lit(""),
        "line_no",
    )


def read_open_issues(store: Store, source: str | None = None) -> DataFrame:
    """Read the open issues, optionally filtered by source."""
    source_filter = F.col("source") == source if source in _LOOKUP_SOURCES else None
    issues = store.read(QUALITY_ISSUES, wanted=source_filter).filter(
        "status IS DISTINCT FROM 'CLOSED'"
    )
    return issues if source is None else issues.filter(F.col("source") == source)


def record_issues(issues: DataFrame, rechecked: DataFrame | None = None) -> Upsert:
    """Build an upsert that records ``issues`` and closes any ``rechecked`` stored issues that did not recur."""
    if rechecked is not None:
        closed = rechecked.withColumns(
            {"status": F.lit("CLOSED"), "recorded_at": F.current_timestamp()}
        )
        issues = upsert_rows(
            QUALITY_ISSUES.typed(closed),
            QUALITY_ISSUES.typed(issues),
            QUALITY_ISSUES.key,
        )
    return Upsert(QUALITY_ISSUES, issues, fixed=["first_issue_type"])
