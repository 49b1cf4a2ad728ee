from __future__ import annotations

import random
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from costloom.errors import SPARK_ERRORS, StoreError
from costloom.operators import joins
from costloom.operators.frames import create_literal_df
from costloom.plans.maintenance import compact_table
from costloom.sources.store import Append, Compact, Replace, Store, Upsert
from costloom.sources.table import Table
from tests.support import collect_sorted, count_file_scans

NOTES = Table("notes", "id int, text string", key=("id",))
SALES = Table(
    "sales",
    "id int, sold_in int, amount int, version int",
    key=("id",),
    year_from="sold_in",
    grows=True,
)


def rows(store: Store, table: Table, *values: tuple):
    return create_literal_df(store.spark, table.ddl, values)


def test_unwritten_table_reads_as_empty_with_declared_schema(store):
    assert store.read(NOTES).dtypes == list(NOTES.columns.items())
    assert store.commit(Append(NOTES, rows(store, NOTES))) == {"notes": 0}
    assert store.is_empty(NOTES) and collect_sorted(store.read(NOTES)) == []


def test_upsert_matches_null_keys_and_overwrites_with_null_values(store):
    store.commit(
        Upsert(NOTES, rows(store, NOTES, (None, "old"), (1, "old"), (2, "kept")))
    )
    store.commit(
        Upsert(NOTES, rows(store, NOTES, (None, "new"), (1, None), (3, "added")))
    )
    assert collect_sorted(Store(store.spark, store.root).read(NOTES)) == [
        (None, "new"),
        (1, None),
        (2, "kept"),
        (3, "added"),
    ]


@pytest.mark.parametrize(
    "broadcast_limit", [joins.BROADCAST_LIMIT_BYTES, -1], ids=["few keys", "many keys"]
)
def test_upsert_respects_fixed_columns_and_versions_without_rewriting_files(
    store, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    store.commit(
        Upsert(
            SALES,
            rows(store, SALES, (1, 2023, 10, 5), (2, 2024, 20, 5), (3, 2024, 30, 5)),
        )
    )
    folders_before = store.folders(SALES)
    updates_df = rows(
        store, SALES, (2, 2025, 21, 6), (3, 2024, 31, 4), (4, 2023, 40, 1)
    )
    store.commit(Upsert(SALES, updates_df, fixed=["sold_in"], version="version"))
    assert collect_sorted(store.read(SALES)) == [
        (1, 2023, 10, 5),
        (2, 2024, 21, 6),
        (3, 2024, 30, 5),
        (4, 2023, 40, 1),
    ]
    assert collect_sorted(store.read(SALES, [2024]), "id") == [(2,), (3,)]
    assert store.folders(SALES) == folders_before


def test_upsert_writes_only_incoming_rows_and_compaction_rewrites_only_affected_partitions(
    spark, store
):
    def make_sales(count: int, amount: int):
        return spark.range(count).selectExpr(
            "int(id)",
            "int(2020 + id DIV 3000) AS sold_in",
            f"{amount} AS amount",
            "1 AS version",
        )

    def count_stored_rows() -> int:
        return (
            spark.read.option("recursiveFileLookup", True)
            .parquet(f"{store.root}/sales")
            .count()
        )

    store.commit(Upsert(SALES, make_sales(12_000, 1)))
    for amount in (2, 3, 4):
        assert store.commit(Upsert(SALES, make_sales(200, amount))) == {"sales": 200}
    assert count_stored_rows() == 12_600
    expected = [(1, 11_800), (4, 200)]
    assert (
        collect_sorted(Store(spark, store.root).read(SALES).groupBy("amount").count())
        == expected
    )
    with pytest.raises(StoreError, match="compact"):
        store.commit(Replace(SALES, years=[2021]))
    assert (
        store.commit(Compact(SALES, years=[])) == {"sales": 3000}
        and store.revisions(SALES) == []
    )
    assert collect_sorted(store.read(SALES).groupBy("amount").count()) == expected


@pytest.mark.parametrize(
    "table", [SALES, replace(SALES, grows=False)], ids=["as revisions", "rewritten"]
)
def test_random_upserts_and_deletes_match_dict_reference_model(store, table):
    rng, expected = random.Random(5), {}
    for step in range(5):
        incoming = [
            (key, rng.randint(2023, 2025), step, rng.randint(1, 3))
            for key in rng.sample(range(30), 12)
        ]
        deleted_keys = rng.sample(range(30), 5)
        for key in deleted_keys:
            expected.pop(key, None)
        for key, year, amount, version in incoming:
            existing = expected.get(key, (key, year, amount, version))
            expected[key] = (
                existing
                if version < existing[3]
                else (key, existing[1], amount, version)
            )
        deletes_df = create_literal_df(
            store.spark, "id int", [[key] for key in deleted_keys]
        )
        store.commit(
            Upsert(
                table, rows(store, table, *incoming), ["sold_in"], "version", deletes_df
            )
        )
    assert collect_sorted(store.read(table)) == sorted(expected.values())
    compact_table(store, table, 2024)
    assert collect_sorted(store.read(table)) == sorted(
        expected.values()
    ) and not store.revisions(table)


@pytest.mark.parametrize(
    "broadcast_limit", [joins.BROADCAST_LIMIT_BYTES, -1], ids=["few keys", "many keys"]
)
@pytest.mark.parametrize(
    "rule",
    [((), None), (["sold_in"], "version")],
    ids=["whole rows", "fixed and versioned"],
)
def test_filtered_read_is_consistent_with_full_read_and_scans_once(
    store, monkeypatch, rule, broadcast_limit
):
    def make_keys(*values):
        return create_literal_df(store.spark, "id int", [[value] for value in values])

    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    assert collect_sorted(store.read(SALES, wanted=make_keys(1))) == []
    store.commit(
        Upsert(
            SALES,
            rows(
                store, SALES, *((key, 2024, 10, 5) for key in (None, 1, 2, 3, 4, 5, 6))
            ),
        )
    )
    assert collect_sorted(store.read(SALES, wanted=make_keys(1, 1, None))) == [
        (1, 2024, 10, 5)
    ]
    updates = (
        (None, 2025, 11, 6),
        (2, 2025, None, 6),
        (3, 2025, 11, None),
        (5, None, 11, 1),
        (7, 2025, 11, 1),
    )
    store.commit(
        Upsert(SALES, rows(store, SALES, *updates), *rule, withdrawn=make_keys(4, 5))
    )
    store.commit(
        Upsert(SALES, rows(store, SALES, (5, 2023, 12, 1), (8, 2023, 12, 1)), *rule)
    )

    all_rows = collect_sorted(store.read(SALES))
    keys_df = make_keys(None, 1, 2, 2, 3, 4, 5, 7, 9)
    expected = [row for row in all_rows if row[0] in (1, 2, 3, 5, 7)]
    filtered_df = store.read(SALES, wanted=keys_df)
    assert count_file_scans(filtered_df, store.folders(SALES)[0]) == 1
    assert collect_sorted(filtered_df) == expected and len(expected) == 5
    assert collect_sorted(store.read(SALES, [2024], keys_df)) == [
        row for row in expected if row[1] == 2024
    ]
    assert (
        collect_sorted(store.read(SALES, wanted=F.expr("id IS NULL OR id < 5")))
        == all_rows[:4]
    )
    assert collect_sorted(store.read(SALES, wanted=make_keys())) == []


def test_revisions_preserve_nulls_and_treat_null_version_as_oldest(store):
    store.commit(
        Upsert(
            SALES,
            rows(store, SALES, (1, None, 10, 5), (2, 2024, 20, 5), (3, 2024, 30, None)),
        )
    )
    updates_df = rows(
        store, SALES, (1, 2025, None, 5), (2, 2025, 21, None), (3, 2025, 31, None)
    )
    store.commit(Upsert(SALES, updates_df, ["sold_in"], "version"))
    assert collect_sorted(store.read(SALES)) == [
        (1, None, None, 5),
        (2, 2024, 20, 5),
        (3, 2024, 31, None),
    ]


def test_key_only_table_supports_revisions(store):
    key_only_table = Table("seen", "id int", key=("id",), grows=True)
    store.commit(Upsert(key_only_table, rows(store, key_only_table, (None,), (1,))))
    store.commit(Upsert(key_only_table, rows(store, key_only_table, (None,), (2,))))
    assert collect_sorted(store.read(key_only_table)) == [(None,), (1,), (2,)]


def test_upsert_inserts_new_keys_without_rewriting_files(store):
    store.commit(Upsert(SALES, rows(store, SALES, (None, 2024, 10, 1))))
    store.commit(Upsert(SALES, rows(store, SALES, (2, 2024, 20, 1))))
    assert store.retired_folders() == []
    store.commit(Upsert(SALES, rows(store, SALES, (None, 2024, 11, 2))))
    assert collect_sorted(store.read(SALES), "id", "amount") == [(None, 11), (2, 20)]


def test_upsert_moves_row_between_year_partitions(store):
    store.commit(Upsert(SALES, rows(store, SALES, (1, 2023, 10, 1))))
    store.commit(Upsert(SALES, rows(store, SALES, (1, 2024, 10, 2))))
    assert (
        collect_sorted(store.read(SALES))
        == collect_sorted(store.read(SALES, [2024]))
        == [(1, 2024, 10, 2)]
    )


def test_commit_is_atomic_on_partial_failure(store):
    store.commit(Replace(NOTES, rows(store, NOTES, (1, "before"))))
    failing_df = rows(store, SALES, (1, 2024, 1, 1)).withColumn(
        "amount", F.raise_error("lost")
    )
    with pytest.raises(SPARK_ERRORS):
        store.commit(
            Replace(NOTES, rows(store, NOTES, (1, "after"))), Replace(SALES, failing_df)
        )
    assert collect_sorted(Store(store.spark, store.root).read(NOTES)) == [(1, "before")]


def test_replaced_files_stay_readable_and_are_listed_for_retention(store):
    store.commit(Replace(SALES, rows(store, SALES, (1, 2023, 10, 1), (2, 2024, 20, 1))))
    snapshot_df = store.read(SALES)
    replaced_folders = store.folders(SALES, [2024])
    store.commit(Replace(SALES, years=[2024]))
    assert (snapshot_df.count(), store.read(SALES).count()) == (2, 1)
    assert store.retired_folders() == replaced_folders


@pytest.mark.parametrize(
    "table", [SALES, replace(SALES, key=())], ids=["with a key", "without"]
)
def test_compaction_preserves_rows_and_merges_partition_into_one_folder(store, table):
    for i in range(3):
        store.commit(
            Append(table, rows(store, table, (i, 2024, 1, 1), (i + 10, 2025, 1, 1)))
        )
    rows_before = collect_sorted(store.read(table))
    assert compact_table(store, table, 2024) == {"sales": 3}
    assert [len(store.folders(table, [year])) for year in (2024, 2025)] == [1, 3]
    assert collect_sorted(store.read(table)) == rows_before


def test_compaction_preserves_concurrent_upsert_but_conflicts_with_concurrent_compaction(
    store,
):
    for amount in (1, 2):
        store.commit(
            Upsert(
                SALES, rows(store, SALES, (1, 2024, amount, 1), (2, 2024, amount, 1))
            )
        )
    compacting_store = Store(store.spark, store.root)
    stale_store = Store(store.spark, store.root)
    store.commit(Upsert(SALES, rows(store, SALES, (2, 2025, 3, 1))))
    compact_table(compacting_store, SALES)
    assert (
        collect_sorted(compacting_store.read(SALES), "id", "amount") == [(1, 2), (2, 3)]
        and len(compacting_store.revisions(SALES)) == 1
    )
    with pytest.raises(StoreError, match="Another job"):
        compact_table(stale_store, SALES)


def test_concurrent_appends_succeed_but_stale_upsert_is_rejected(store):
    other_store = Store(store.spark, store.root)
    store.commit(Append(NOTES, rows(store, NOTES, (1, "first"))))
    other_store.commit(Append(NOTES, rows(store, NOTES, (2, "second"))))
    with pytest.raises(StoreError, match="Another job"):
        store.commit(Upsert(NOTES, rows(store, NOTES, (2, "stale"))))
    assert collect_sorted(store.read(NOTES)) == [(1, "first"), (2, "second")]


def test_schema_upgrade_adds_columns_idempotently_without_rewriting_files(store):
    evolved_table = replace(NOTES, ddl=f"{NOTES.ddl}, author string")
    store.commit(Append(NOTES, rows(store, NOTES, (1, "old"), (1, "old"))))
    files_before = sorted(Path(store.root, "notes").rglob("*.parquet"))
    with pytest.raises(StoreError, match="upgrade"):
        store.commit(
            Append(evolved_table, rows(store, evolved_table, (2, "new", "clerk")))
        )

    assert store.upgrade([evolved_table, SALES]) == {
        "notes": ["author"],
        "sales": list(SALES.columns),
    }
    version = store.version
    assert store.upgrade([evolved_table, SALES]) == {} and store.version == version
    assert sorted(Path(store.root, "notes").rglob("*.parquet")) == files_before

    store.commit(Append(evolved_table, rows(store, evolved_table, (2, "new", "clerk"))))
    assert collect_sorted(store.read(evolved_table)) == [
        (1, "old", None),
        (1, "old", None),
        (2, "new", "clerk"),
    ]
    with pytest.raises(StoreError, match="drop or retype"):
        store.upgrade([NOTES])
