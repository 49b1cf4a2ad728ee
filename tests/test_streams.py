"""Streaming tests covering out-of-order input, query restarts and micro-batch replay."""

from __future__ import annotations

from collections.abc import Callable

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from costloom.operators.frames import cast_decimals_to_double
from costloom.queries import streams_sql
from costloom.sources.outputs import CURRENT_LINES, OPEN_BUDGET_ALERTS, POSTING_DAYS
from costloom.sources.store import Store
from costloom.streaming.budget_alerts import start_budget_alert_stream
from costloom.streaming.feed import Feed
from costloom.streaming.ledger import compute_arrival_ranges, follow_posting_days
from tests import books
from tests.books import entries, make_ledger_entry
from tests.support import assert_matches_sql, collect_sorted


@pytest.fixture
def deliver(store, tmp_path, monkeypatch):
    """Return a helper that appends input and runs a stream to completion, or crashes it right after its commit."""
    source = Feed(str(tmp_path / "arrivals"), files_per_batch=1)
    original_commit = Store.commit

    def commit_and_fail(self, *changes):
        original_commit(self, *changes)
        raise InterruptedError

    def run_stream(
        df: DataFrame,
        start_stream: Callable[[Store, Feed], StreamingQuery],
        fail_after_commit: bool = False,
    ) -> None:
        df.coalesce(1).write.mode("append").parquet(source.path)
        if fail_after_commit:
            with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
                patch.setattr(Store, "commit", commit_and_fail)
                start_stream(store, source).awaitTermination()
        else:
            start_stream(store, source).awaitTermination()
        store.refresh()

    return run_stream


def test_budget_alert_is_raised_downgraded_and_cleared(spark, store, deliver):
    def start_stream(store: Store, source: Feed) -> StreamingQuery:
        return start_budget_alert_stream(store, source, books.centres(spark))

    steps = [
        (
            [("COST", "C1", "2024-01", 110), ("COST_BUDGET", "C1", "2024-01", 50)],
            True,
            [(110, "PRIORITY_REVIEW")],
        ),
        (
            [("COST_BUDGET", "C1", "2024-01", 50), ("COST", "C2", "2024-01", 9)],
            False,
            [(110, "WARNING")],
        ),
        ([("COST", "C1", "2024-01", -10)], False, []),
    ]
    for facts, fail_after_commit, expected_alerts in steps:
        deliver(books.facts(spark, *facts), start_stream, fail_after_commit)
        assert (
            collect_sorted(store.read(OPEN_BUDGET_ALERTS), "actual", "severity")
            == expected_alerts
        )


def test_posting_counts_are_unaffected_by_arrival_order_restarts_and_duplicates(
    tables, store, deliver
):
    entries_df = tables["ledger_entries"]
    deliver(
        entries_df.filter("pmod(hash(arrival_no), 3) > 0"),
        follow_posting_days,
        fail_after_commit=True,
    )
    deliver(entries_df.filter("pmod(hash(arrival_no), 3) < 2"), follow_posting_days)
    assert_matches_sql(
        cast_decimals_to_double(store.read(POSTING_DAYS)),
        streams_sql.POSTING_DAYS,
        tables.folder,
    )


def test_old_duplicate_gets_separate_arrival_range(spark):
    batch_df = spark.range(201).selectExpr("IF(id = 0, 17, 5000000 + id) AS arrival_no")
    assert compute_arrival_ranges(batch_df, 17, 5_000_200) == [
        (17, 17),
        (5_000_001, 5_000_200),
    ]
