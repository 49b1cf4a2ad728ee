"""Tests for query plan properties that only affect performance at scale."""

from __future__ import annotations

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costloom.errors import ConfigurationError
from costloom.operators import cost_model, joins
from costloom.operators.frames import union_all
from costloom.operators.joins import filter_by_group
from costloom.operators.ledger import LedgerExtract, conform_lines
from costloom.operators.ranking import add_row_number_by_range
from costloom.queries import (
    currencies,
    indicators,
    ledger,
    ledger_sql,
    uploads,
    uploads_sql,
)
from costloom.queries.common import (
    centre_model,
    build_mapping_lookup,
    build_rate_lookup,
)
from costloom.session import get_checkpoint_dir
from costloom.sources.inputs import LEDGER_ENTRIES
from tests.support import assert_matches_sql, collect_sorted

# The JVM does not JIT-compile methods above this bytecode size; interpreting them is about 10x slower.
COMPILE_LIMIT = 8000


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame, mode: str = "simple") -> str:
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_ledger_scan_uses_date_predicate_pushdown_and_column_pruning(tables, plan_of):
    plan = plan_of(
        LedgerExtract(tables["ledger_entries"]).lines().select("amount_source"),
        "formatted",
    )
    assert (
        "GreaterThanOrEqual(date_code,120001), LessThanOrEqual(date_code,126365)"
        in plan
    )
    assert (
        "ReadSchema: struct<date_code:int,amount_source:decimal(18,2),ledger_type:string>"
        in plan
    )


def test_ledger_lines_are_partially_deduplicated_before_single_shuffle(tables, plan_of):
    staged_df = LedgerExtract(tables["ledger_entries"]).staged()
    plan = plan_of(
        conform_lines(
            staged_df, build_mapping_lookup(tables), build_rate_lookup(tables)
        )
    )
    assert len(re.findall(r"Exchange hashpartitioning\(source_row_id", plan)) == 1
    assert re.search(r"WindowGroupLimit \[source_row_id.*Partial", plan)
    assert "SortMergeJoin" not in plan


def test_indicators_do_not_rescan_facts(spark, folder, plan_of):
    assert "booked_facts" not in plan_of(
        indicators.alert_summary(spark, folder), "formatted"
    )


def test_centre_queries_push_down_fact_type_filter(tables, plan_of, monkeypatch):
    monkeypatch.setattr(cost_model, "checkpointed", lambda df: df)
    assert "In(fact_type, [COST,COST_BUDGET])" in plan_of(
        centre_model(tables).totals, "formatted"
    )


@pytest.mark.parametrize(
    "query",
    [
        currencies.fx_display_rates,
        currencies.fx_cross_conversion,
        indicators.reciprocal_allocation,
    ],
)
def test_grids_and_range_lookups_avoid_cross_joins(spark, folder, plan_of, query):
    assert not re.search("Cartesian|NestedLoop", plan_of(query(spark, folder)))


def test_results_are_unchanged_when_broadcast_joins_are_disabled(
    spark, folder, set_option, monkeypatch
):
    set_option("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", -1)
    assert_matches_sql(
        ledger.unmapped_key_worklist(spark, folder), ledger_sql.UNMAPPED_KEYS, folder
    )
    assert_matches_sql(uploads.budget_load(spark, folder), uploads_sql.BUDGETS, folder)


def rows_per_task(df: DataFrame) -> list[int]:
    return [count for _, count in df.groupBy(F.spark_partition_id()).count().collect()]


@pytest.fixture
def only_a_few_groups_fit_a_broadcast(set_option, monkeypatch):
    set_option("spark.sql.adaptive.enabled", "false")
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 500)
    monkeypatch.setattr(joins, "LARGE_GROUP_ROWS", 1000)


@pytest.mark.usefixtures("only_a_few_groups_fit_a_broadcast")
@pytest.mark.parametrize(
    "keep", ["batch_no = 0", "batch_no > 0", "batch_no % 3 = 0", "batch_no % 3 > 0"]
)
def test_filter_by_group_avoids_partition_skew_regardless_of_predicate(spark, keep):
    skewed_df = spark.range(30_000, numPartitions=8).selectExpr(
        "id", "IF(id < 20000, 0, id) AS batch_no"
    )
    filtered_df = union_all(
        filter_by_group(
            skewed_df,
            skewed_df.groupBy("batch_no").count(),
            "batch_no",
            "count",
            F.expr(keep),
        )
    )
    assert collect_sorted(filtered_df, "id") == collect_sorted(
        skewed_df.filter(keep), "id"
    )
    assert max(rows_per_task(filtered_df)) < 6000


@pytest.mark.usefixtures("only_a_few_groups_fit_a_broadcast")
def test_staging_shuffles_lines_once_when_failed_batches_exceed_broadcast_limit(
    spark, plan_of
):
    # One third of the rows duplicate a single line, one third fill the rest of its batch, and one third are in small batches.
    raw_entries = spark.range(30_000, numPartitions=8).selectExpr(
        "greatest(id, 10000) AS arrival_no",
        "IF(id < 20000, 0, id DIV 10) AS batch_no",
        "greatest(id, 10000) AS source_row_id",
        "IF(id >= 20000 AND id % 20 = 0, NULL, 1) AS amount_source",
        "124060 AS date_code",
        "'AA' AS ledger_type",
    )
    staged_df = LedgerExtract(LEDGER_ENTRIES.padded(raw_entries)).staged()
    assert re.findall(r"Exchange hashpartitioning\((\w+)", plan_of(staged_df)) == [
        "batch_no",
        "source_row_id",
    ]
    assert (
        sum(rows_per_task(staged_df)) == 15_000 and max(rows_per_task(staged_df)) < 2500
    )


def test_row_number_by_range_matches_window_row_number(spark, set_option):
    set_option("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(5000).selectExpr(
        "IF(id % 10 = 0, 'small', 'large') AS kind", "id * 7919 % 101 AS score", "id"
    )
    expected = df.selectExpr(
        "*",
        "CAST(row_number() OVER (PARTITION BY kind ORDER BY score DESC, id) AS BIGINT)",
    )
    assert collect_sorted(
        add_row_number_by_range(df, ["kind"], [F.desc("score"), "id"])
    ) == collect_sorted(expected)


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_cluster_uses_configured_checkpoint_dir():
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///scratch"}
    )
    assert get_checkpoint_dir(session) == "hdfs:///scratch"
