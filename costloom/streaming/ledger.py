"""Streaming queries over incoming ledger entries."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from costloom.functions.columns import first_matching_condition
from costloom.functions.periods import months_apart, utc_day
from costloom.operators.ledger import (
    LedgerExtract,
    conform_lines,
    invalid_line_conditions,
)
from costloom.operators.lineage import checkpointed, checkpoint_with_metrics
from costloom.operators.versions import get_latest_records
from costloom.plans.lookups import stored_lookups
from costloom.settings import DEFAULTS, Settings
from costloom.sources.inputs import LEDGER_ENTRIES
from costloom.sources.outputs import (
    COUNTED_ARRIVALS,
    CURRENT_LINES,
    POSTING_DAYS,
    QUARANTINED_LINES,
)
from costloom.sources.store import Append, Replace, Store, Upsert
from costloom.streaming.feed import Feed, start_foreach_batch_stream

LATE_AFTER_MONTHS = 2

_MAX_PROBE_RANGES = 64

_BOOKING_COLUMNS = ("nature", "entity_code", "category_code", "amount_base")


def _with_outcome(conformed_df: DataFrame) -> DataFrame:
    """Add ``outcome`` (``LOADED`` or the issue type) and null the booking columns of lines that failed to load."""
    is_loaded = F.isnull("issue_type")
    booking_columns = {
        name: F.when(is_loaded, F.col(name)) for name in _BOOKING_COLUMNS
    }
    return conformed_df.withColumns(
        {"outcome": F.coalesce("issue_type", F.lit("LOADED")), **booking_columns}
    )


def follow_ledger(
    store: Store, feed: Feed, settings: Settings = DEFAULTS
) -> StreamingQuery:
    """Upsert the latest version of each ledger line, mapped and currency-converted, into ``current_lines``.

    Invalid rows are written individually to ``quarantined_lines`` and never overwrite a current line.
    The stream is stateless: the upsert is versioned by arrival number, so an out-of-order older
    version is ignored. Each micro-batch reads the current mappings and rates from the store.
    """

    def commit_batch(batch_store: Store, batch_df: DataFrame) -> None:
        lines_df = (
            LedgerExtract(batch_df, settings)
            .lines()
            .withColumn(
                "defect", first_matching_condition(invalid_line_conditions(settings))
            )
        )
        latest_df = get_latest_records(
            lines_df.filter("defect IS NULL"), ["source_row_id"], "arrival_no"
        )
        outcomes_df = _with_outcome(
            conform_lines(latest_df, *stored_lookups(batch_store, settings))
        )
        batch_store.commit(
            Upsert(CURRENT_LINES, outcomes_df, version="arrival_no"),
            Upsert(QUARANTINED_LINES, lines_df.filter("defect IS NOT NULL").distinct()),
        )

    return start_foreach_batch_stream(
        store, CURRENT_LINES, feed, feed.read(store.spark, LEDGER_ENTRIES), commit_batch
    )


def _update_posting_days(
    posting_days_df: DataFrame, postings_df: DataFrame
) -> DataFrame:
    """Merge new postings into the daily aggregates of ``posting_days``."""
    is_late = months_apart("transaction_date", "posting_day") >= LATE_AFTER_MONTHS
    increments_df = postings_df.select(
        "posting_day",
        F.lit(1).alias("line_count"),
        is_late.cast("int").alias("late_count"),
        F.datediff("posting_day", "transaction_date").alias("max_lag_days"),
    )
    return (
        posting_days_df.unionByName(increments_df)
        .groupBy("posting_day")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.sum("late_count").alias("late_count"),
            F.max("max_lag_days").alias("max_lag_days"),
        )
    )


def compute_arrival_ranges(
    arrivals_df: DataFrame, first: int, last: int
) -> list[tuple[int, int]]:
    """Cover all arrival numbers with at most ``_MAX_PROBE_RANGES`` tight ranges. An old duplicate gets its own."""
    bucket = F.floor(
        (F.col("arrival_no").cast("double") - first)
        / ((last - first + 1) / (_MAX_PROBE_RANGES - 1))
    )
    bounds_df = arrivals_df.groupBy(bucket).agg(
        F.min("arrival_no"), F.max("arrival_no")
    )
    return sorted((low, high) for _, low, high in bounds_df.collect())


def _within_ranges(ranges: list[tuple[int, int]]) -> Column:
    return reduce(or_, (F.col("arrival_no").between(low, high) for low, high in ranges))


def follow_posting_days(
    store: Store, feed: Feed, settings: Settings = DEFAULTS
) -> StreamingQuery:
    """Maintain total and late posting counts per UTC day in ``posting_days``.

    Duplicates can arrive at any time and must not be counted, so no watermark could safely evict
    streaming state. Instead, counted arrival numbers are written to a table in the same commit as
    the counts. Lookups filter on the micro-batch's ranges, so Parquet statistics skip all other files.
    """

    def commit_batch(batch_store: Store, batch_df: DataFrame) -> None:
        arrivals_df, bounds = checkpoint_with_metrics(
            batch_df.distinct(), first=F.min("arrival_no"), last=F.max("arrival_no")
        )
        if bounds["first"] is None:
            return
        new_df = arrivals_df
        if not batch_store.is_empty(COUNTED_ARRIVALS):
            counted_df = batch_store.read(COUNTED_ARRIVALS).filter(
                _within_ranges(compute_arrival_ranges(arrivals_df, **bounds))
            )
            new_df = checkpointed(
                arrivals_df.join(counted_df, "arrival_no", "left_anti")
            )
        batch_store.commit(
            Append(COUNTED_ARRIVALS, new_df.sortWithinPartitions("arrival_no")),
            Replace(
                POSTING_DAYS,
                _update_posting_days(batch_store.read(POSTING_DAYS), new_df),
            ),
        )

    lines_df = LedgerExtract(feed.read(store.spark, LEDGER_ENTRIES), settings).lines()
    postings_df = lines_df.filter("posted_at IS NOT NULL").select(
        "arrival_no", "transaction_date", utc_day("posted_at").alias("posting_day")
    )
    return start_foreach_batch_stream(
        store, POSTING_DAYS, feed, postings_df, commit_batch
    )
