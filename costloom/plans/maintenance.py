"""Store initialisation, schema migration and table compaction."""

from __future__ import annotations

from pyspark.sql import DataFrame

from costloom.operators.calendar import build_open_periods
from costloom.settings import DEFAULTS, Settings
from costloom.sources.outputs import ALL_TABLES, REPORTING_PERIODS
from costloom.sources.store import Compact, Store, Upsert
from costloom.sources.table import Table


def add_periods(periods: DataFrame) -> Upsert:
    """Build an upsert that inserts missing periods and leaves existing ones unchanged."""
    return Upsert(REPORTING_PERIODS, periods, fixed=list(REPORTING_PERIODS.columns))


def prepare_store(store: Store, settings: Settings = DEFAULTS) -> dict[str, list[str]]:
    """Create missing tables, add missing columns and open the monthly periods. Returns the columns added."""
    added_cols = store.upgrade(ALL_TABLES)
    store.commit(add_periods(build_open_periods(store.spark, settings)))
    return added_cols


def compact_table(
    store: Store, table: Table, year: int | None = None
) -> dict[str, int]:
    """Compact the small files left by batch and streaming writes, for a whole table or a single year.

    The table's revisions are merged in regardless of the years they affect. A stream may write concurrently.
    """
    return store.commit(Compact(table, None if year is None else [year]))
