"""Streaming queries that run until all available files of an input table are processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from costloom.operators.frames import cast_decimals_to_double
from costloom.plans.lookups import load_lookups
from costloom.sources.inputs import Delivery
from costloom.sources.outputs import CURRENT_LINES, OPEN_BUDGET_ALERTS, POSTING_DAYS
from costloom.sources.store import Store
from costloom.streaming.budget_alerts import start_budget_alert_stream
from costloom.streaming.feed import Feed
from costloom.streaming.ledger import follow_ledger, follow_posting_days


def ledger_stream_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest version of each ledger line with its load outcome."""
    tables = Delivery(spark, folder)
    store = Store.scratch(spark)
    load_lookups(store, tables)
    follow_ledger(store, Feed(tables.glob("ledger_entries"))).awaitTermination()
    store.refresh()
    return store.read(CURRENT_LINES)


def budget_alert_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return the budget overrun alerts still open after all facts are processed."""
    tables = Delivery(spark, folder)
    store = Store.scratch(spark)
    start_budget_alert_stream(
        store, Feed(tables.glob("booked_facts")), tables["cost_centres"]
    ).awaitTermination()
    store.refresh()
    return cast_decimals_to_double(store.read(OPEN_BUDGET_ALERTS))


def late_posting_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return the total and late-posted ledger line counts for each posting day."""
    store = Store.scratch(spark)
    follow_posting_days(
        store, Feed(Delivery(spark, folder).glob("ledger_entries"))
    ).awaitTermination()
    store.refresh()
    return store.read(POSTING_DAYS)
