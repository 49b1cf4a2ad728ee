"""Streaming budget-overrun alerts, updated as facts arrive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from costloom.functions.numbers import percent
from costloom.operators.alerts import is_above
from costloom.operators.allocation import aggregate_direct_cost_and_budget
from costloom.settings import DEFAULTS, Settings
from costloom.sources.inputs import BOOKED_FACTS
from costloom.sources.outputs import OPEN_BUDGET_ALERTS
from costloom.sources.store import Replace, Store
from costloom.streaming.feed import Feed, start_foreach_batch_stream


def _severity(rule_name: str, value: Column, settings: Settings) -> Column:
    """Return the rule's severity if it has a threshold and ``value`` exceeds it, otherwise null."""
    threshold = settings.thresholds.get(rule_name)
    return (
        F.when(is_above(value, threshold), threshold.severity)
        if threshold
        else F.lit(None)
    )


def find_budget_overruns(
    totals_df: DataFrame, centres_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return operating centres and periods where ``actual`` exceeds ``budget``, escalating material overruns."""
    variance = F.col("actual") - F.col("budget")
    variance_pct = percent(variance, "budget")
    overrun_severity = _severity("cost_overrun", variance, settings)
    material_severity = _severity("material_variance", variance_pct, settings)
    return (
        totals_df.filter((F.col("budget") != 0) & overrun_severity.isNotNull())
        .join(centres_df.filter("tier = 'OCC'"), "centre_code", "left_semi")
        .withColumns(
            {
                "variance_pct": variance_pct,
                "severity": F.coalesce(material_severity, overrun_severity),
            }
        )
    )


def start_budget_alert_stream(
    store: Store, source: Feed, centres_df: DataFrame, settings: Settings = DEFAULTS
) -> StreamingQuery:
    """Start a stream that maintains ``open_budget_alerts``, clearing alerts that later facts resolve.

    State is limited to two sums per centre and period regardless of fact volume, so no watermark
    is needed and late facts are never dropped.
    """

    def commit_batch(batch_store: Store, totals_df: DataFrame) -> None:
        batch_store.commit(
            Replace(
                OPEN_BUDGET_ALERTS,
                find_budget_overruns(totals_df, centres_df, settings),
            )
        )

    totals_df = aggregate_direct_cost_and_budget(source.read(store.spark, BOOKED_FACTS))
    return start_foreach_batch_stream(
        store, OPEN_BUDGET_ALERTS, source, totals_df, commit_batch, "complete"
    )
