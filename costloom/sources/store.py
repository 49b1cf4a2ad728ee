"""The analytical store: Parquet tables under one root folder, with atomic multi-table commits.

Spark writes every change to new folders, and a small manifest file then lists the folders in each
table. A job that fails before publishing its manifest has no visible effect. Files are never
overwritten or deleted, so DataFrames read earlier remain valid.

Tables with ``grows=True`` use merge-on-read: an upsert neither reads nor rewrites the table. Its
rows are stored as a revision, which is applied at read time until compaction merges it.
"""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Collection, Iterable, Mapping, Sequence
from copy import copy
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from costloom.errors import StoreError
from costloom.operators.frames import create_literal_df, union_all
from costloom.operators.joins import (
    broadcast_if_small,
    broadcast_within_limit,
    estimate_size_bytes,
)
from costloom.operators.versions import (
    collapse_versions,
    upsert_rows,
    filter_rows,
    split_by_keys,
)
from costloom.session import create_scratch_dir, run_concurrently
from costloom.sources.folder import Folder
from costloom.sources.table import Table

_COMMIT_LOCK = threading.Lock()


@dataclass(frozen=True)
class Append:
    """Append rows to a table."""

    table: Table
    rows: DataFrame


@dataclass(frozen=True)
class Replace:
    """Overwrite the table, or only the partitions for ``years``, with ``rows``. Truncate if ``rows`` is None."""

    table: Table
    rows: DataFrame | None = None
    years: Collection[int] | None = None


@dataclass(frozen=True)
class Upsert:
    """Upsert rows, which must be unique on the table's key; see ``operators.versions.upsert_rows``.

    Existing rows whose keys are in ``withdrawn`` are deleted first.
    """

    table: Table
    rows: DataFrame
    fixed: Sequence[str] = ()
    version: str | None = None
    withdrawn: DataFrame | None = None

    @property
    def rule(self) -> dict:
        return {"fixed": list(self.fixed), "version": self.version}


@dataclass(frozen=True)
class Compact:
    """Merge pending revisions by rewriting the table, or only ``years`` plus any years the revisions affect.

    Rows are sorted by the table's key, so key range scans can skip most files. Appends and
    upserts committed concurrently by other jobs are preserved.
    """

    table: Table
    years: Collection[int] | None = None


Change = Append | Replace | Upsert | Compact


@dataclass(frozen=True)
class StagedChange:
    """A change whose files are written but are not visible to readers until it is committed."""

    change: Change
    added: Sequence[str] = ()
    retired: Sequence[str] = ()
    row_count: int = 0
    key_bytes: int = 0
    folded: Sequence[dict] = ()


class Store:
    """A snapshot of the tables under ``root``, as of when this instance was opened, refreshed or last committed to."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._folder = Folder(spark, root)
        self.root = self._folder.path
        self.version, self._tables = 0, {}
        self.refresh()

    @classmethod
    def scratch(cls, spark: SparkSession) -> Store:
        """Create an empty temporary store that is deleted on application exit."""
        return cls(spark, create_scratch_dir(spark))

    def refresh(self) -> None:
        """Load the latest manifest. Versions are contiguous, so an exponential search finds it in few probes."""
        version, step = self.version, 1
        while step:
            if self._folder.exists(_manifest_path(version + step)):
                version, step = version + step, 2 * step
            else:
                step //= 2
        if version > self.version:
            self._tables, self.version = (
                json.loads(self._folder.read_text(_manifest_path(version))),
                version,
            )

    def has(self, table: Table) -> bool:
        return table.name in self._tables

    def is_empty(self, table: Table) -> bool:
        return not (self.folders(table) or self.revisions(table))

    def folders(self, table: Table, years: Collection[int] | None = None) -> list[str]:
        """Return the table's data folders relative to the root, optionally limited to ``years``."""
        folders = self._tables.get(table.name, {}).get("folders", [])
        if years is None:
            return folders
        if table.year_from is None:
            raise StoreError(f"{table.name} is not filed by year")
        return [
            folder
            for folder in folders
            if folder.endswith(tuple(f"/year={year}" for year in years))
        ]

    def revisions(self, table: Table) -> list[dict]:
        """Return the table's uncompacted upserts, oldest first."""
        return self._tables.get(table.name, {}).get("revisions", [])

    def read(
        self,
        table: Table,
        years: Collection[int] | None = None,
        wanted: Column | DataFrame | None = None,
    ) -> DataFrame:
        """Read the table, optionally limited to ``years``. Columns missing from older files are null.

        If the revised keys are small enough to broadcast, unrevised rows are not shuffled, at the
        cost of scanning the files twice. To read only some keys, pass ``wanted``: a predicate on key
        columns or a DataFrame of key columns. Matching rows are selected in one scan, and only they
        are shuffled to apply revisions. This requires the table to have one row per key.
        """
        base_df = self._scan(table.ddl, self.folders(table, years))
        if not (revisions := self.revisions(table)):
            return base_df if wanted is None else filter_rows(base_df, wanted)
        merged_df = collapse_versions(
            self._versions(table, revisions, wanted), table.key, **revisions[-1]["rule"]
        )
        if years is not None:
            merged_df = merged_df.filter(table.year().isin(list(years)))
        if wanted is not None:
            return merged_df
        _, unrevised_df = split_by_keys(base_df, self._revised_keys(table, revisions))
        return unrevised_df.unionByName(merged_df)

    def rows_of(self, staged: StagedChange) -> DataFrame:
        """Read the rows of a staged, uncommitted change."""
        return self._scan(staged.change.table.ddl, staged.added)

    def retired_folders(self) -> list[str]:
        """List folders no longer referenced by any table. They are safe to delete when no job or reader is running."""
        unreferenced = []
        for name, entry in self._tables.items():
            referenced = {
                *entry["folders"],
                *_list_revision_folders(entry.get("revisions", [])),
            }
            for write_id in self._folder.names(f"{name}/*"):
                partitions = [
                    f"{name}/{write_id}/{partition}"
                    for partition in self._folder.names(f"{name}/{write_id}/*=*")
                ]
                unreferenced += sorted(
                    set(partitions or [f"{name}/{write_id}"]) - referenced
                )
        return unreferenced

    def upgrade(self, tables: Iterable[Table]) -> dict[str, list[str]]:
        """Add missing tables and columns as a metadata-only change. Return the added columns per table."""
        with _COMMIT_LOCK:
            self.refresh()
            entries, added_columns = {}, {}
            for table in tables:
                existing_columns = self._tables.get(table.name, {}).get("columns", {})
                if not existing_columns.items() <= table.columns.items():
                    raise StoreError(
                        f"{table.name}: an upgrade can add columns, but not drop or retype any"
                    )
                if missing_columns := [
                    name for name in table.columns if name not in existing_columns
                ]:
                    entries[table], added_columns[table.name] = (
                        self._contents(table),
                        missing_columns,
                    )
            if entries:
                self._publish(entries)
            return added_columns

    def commit(self, *changes: Change | StagedChange) -> dict[str, int]:
        """Atomically commit the changes, at most one per table. Return the number of rows written per table."""
        prestaged = [change for change in changes if isinstance(change, StagedChange)]
        unstaged = [
            change for change in changes if not isinstance(change, StagedChange)
        ]
        tables = [
            change.table
            for change in (*unstaged, *(staged.change for staged in prestaged))
        ]
        if len({table.name for table in tables}) < len(tables):
            raise StoreError("A commit takes one change per table")
        for table in tables:
            if self.has(table) and self._tables[table.name]["columns"] != table.columns:
                raise StoreError(
                    f"{table.name} is stored in another layout; upgrade the store first"
                )

        snapshots = {
            change.table: self._contents(change.table)
            for change in unstaged
            if _depends_on_stored_rows(change)
        }
        staged_changes = [
            *prestaged,
            *run_concurrently(
                self.spark, *(partial(self.write, change) for change in unstaged)
            ),
        ]
        with _COMMIT_LOCK:
            self.refresh()
            if conflicts := [
                table.name
                for table, contents in snapshots.items()
                if contents != self._contents(table)
            ]:
                raise StoreError(
                    f"Another job changed {', '.join(conflicts)} meanwhile; run this one again"
                )
            self._publish(
                {
                    staged.change.table: self._contents_after(staged)
                    for staged in staged_changes
                }
            )
        return {staged.change.table.name: staged.row_count for staged in staged_changes}

    def write(self, change: Change) -> StagedChange:
        """Stage a change's files without committing, so other changes in the same commit can read them."""
        table = change.table
        match change:
            case Append():
                return self._written(change, table.typed(change.rows))
            case Replace():
                staged = (
                    StagedChange(change)
                    if change.rows is None
                    else self._written(change, table.typed(change.rows))
                )
                return replace(staged, retired=self.folders(table, change.years))
            case Compact():
                return self._compacted(change)
            case Upsert() if table.grows:
                df = table.typed(change.rows)
                if change.withdrawn is not None and not self.is_empty(table):
                    df = union_all(
                        [
                            df,
                            change.withdrawn.select(
                                *table.key, F.lit(True).alias("_withdrawn")
                            ),
                        ]
                    )
                return self._written(
                    change, df, filed=self.is_empty(table) or table.year_from is None
                )
            case Upsert():
                df = table.typed(change.rows)
                if not self.is_empty(table):
                    existing_df = self.read(table)
                    if change.withdrawn is not None:
                        _, existing_df = split_by_keys(
                            existing_df, change.withdrawn.select(*table.key)
                        )
                    df = upsert_rows(existing_df, df, table.key, **change.rule)
                return self.write(Replace(table, df))

    def _compacted(self, change: Compact) -> StagedChange:
        table, snapshot = change.table, copy(self)
        years = (
            None
            if change.years is None
            else {*change.years, *snapshot._revised_years(table)}
        )
        df = snapshot.read(table, years)
        sort_keys = [*table.filing().values(), *table.key]
        df = (
            df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
            if table.key
            else df.hint("rebalance")
        )
        staged = self._written(change, table.typed(df))
        return replace(
            staged,
            retired=snapshot.folders(table, years),
            folded=snapshot.revisions(table),
        )

    def _written(
        self, change: Change, df: DataFrame, filed: bool = True
    ) -> StagedChange:
        table, observation = change.table, Observation()
        target_folder = f"{table.name}/{uuid.uuid4().hex}"
        key_bytes = (
            estimate_size_bytes(table.key) if isinstance(change, Upsert) else F.lit(0)
        )
        df = df.observe(
            observation, F.count("*").alias("row_count"), key_bytes.alias("key_bytes")
        )
        if filed and (partition_columns := table.filing()):
            df.withColumns(partition_columns).write.partitionBy(
                *partition_columns
            ).parquet(f"{self.root}/{target_folder}")
            added_folders = [
                f"{target_folder}/{name}"
                for name in self._folder.names(f"{target_folder}/*=*")
            ]
        else:
            df.write.parquet(f"{self.root}/{target_folder}")
            added_folders = [target_folder] if observation.get["row_count"] else []
        return StagedChange(change, added_folders, **observation.get)

    def _scan(self, schema: str, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return create_literal_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(
            *(f"{self.root}/{folder}" for folder in folders)
        )

    def _revised_keys(self, table: Table, revisions: list[dict]) -> DataFrame:
        keys_df = self._scan(table.ddl, _list_revision_folders(revisions)).select(
            *table.key
        )
        return broadcast_within_limit(
            keys_df, sum(revision["key_bytes"] for revision in revisions)
        )

    def _versions(
        self,
        table: Table,
        revisions: list[dict],
        wanted: Column | DataFrame | None = None,
    ) -> DataFrame:
        """Return all row versions for the ``wanted`` keys (default: revised keys), with a ``_load`` sequence number."""
        load_numbers = [
            (revision["folders"][0].split("/")[1], load_no)
            for load_no, revision in enumerate(revisions, 1)
        ]
        write_id = F.regexp_extract(
            "_metadata.file_path", r"([0-9a-f]{32})(/\w+=[^/]*)?/[^/]+$", 1
        )
        revisions_df = self._scan(
            f"{table.ddl}, _withdrawn boolean", _list_revision_folders(revisions)
        ).withColumn("_write", write_id)
        revisions_df = revisions_df.join(
            F.broadcast(
                create_literal_df(self.spark, "_write string, _load int", load_numbers)
            ),
            "_write",
        )
        base_df = self._scan(table.ddl, self.folders(table))
        if wanted is None:
            matched_df, _ = split_by_keys(base_df, self._revised_keys(table, revisions))
        else:
            matched_df = filter_rows(
                base_df, self._not_replaced(table, revisions, wanted)
            )
            revisions_df = filter_rows(revisions_df, wanted)
        return union_all(
            [matched_df.withColumn("_load", F.lit(0)), revisions_df.drop("_write")]
        )

    def _not_replaced(
        self, table: Table, revisions: list[dict], wanted: Column | DataFrame
    ) -> Column | DataFrame:
        """Drop keys that a revision fully overwrites from ``wanted``. If none remain, Spark skips the base scan."""
        has_full_key = isinstance(wanted, DataFrame) and set(wanted.columns) == set(
            table.key
        )
        merge_rule = revisions[-1]["rule"]
        if not has_full_key or merge_rule["fixed"] or merge_rule["version"]:
            return wanted
        _, unrevised_keys_df = split_by_keys(
            wanted, self._revised_keys(table, revisions)
        )
        return broadcast_if_small(unrevised_keys_df)

    def _revised_years(self, table: Table) -> list[int]:
        if not (revisions := self.revisions(table)):
            return []
        return [
            year
            for (year,) in self._versions(table, revisions)
            .select(table.year())
            .dropna()
            .distinct()
            .collect()
        ]

    def _contents(self, table: Table) -> dict:
        return {"folders": self.folders(table), "revisions": self.revisions(table)}

    def _contents_after(self, staged: StagedChange) -> dict:
        change = staged.change
        folders = self.folders(change.table)
        revisions = self.revisions(change.table)
        if isinstance(change, Upsert) and not self.is_empty(change.table):
            if revisions and revisions[-1]["rule"] != change.rule:
                raise StoreError(
                    f"{change.table.name} has revisions under another rule; compact it first"
                )
            revision = {
                "folders": staged.added,
                "key_bytes": staged.key_bytes,
                "rule": change.rule,
            }
            return {
                "folders": folders,
                "revisions": [*revisions, revision] if staged.added else revisions,
            }
        if isinstance(change, Replace) and change.years is not None and revisions:
            raise StoreError(
                f"{change.table.name} has revisions that may cross years; compact it first"
            )
        if not set(staged.retired) <= set(folders) or revisions[
            : len(staged.folded)
        ] != list(staged.folded):
            raise StoreError(
                f"Another job changed {change.table.name} meanwhile; run this one again"
            )
        folders = sorted({*folders, *staged.added} - set(staged.retired))
        return {
            "folders": folders,
            "revisions": (
                [] if isinstance(change, Replace) else revisions[len(staged.folded) :]
            ),
        }

    def _publish(self, contents: Mapping[Table, dict]) -> None:
        updated_entries = {
            table.name: {"columns": dict(table.columns), **entry}
            for table, entry in contents.items()
        }
        manifest = {**self._tables, **updated_entries}
        self._folder.publish_text(
            _manifest_path(self.version + 1), json.dumps(manifest, indent=1)
        )
        self._tables, self.version = manifest, self.version + 1


def _manifest_path(version: int) -> str:
    return f"_manifests/{version:010d}.json"


def _list_revision_folders(revisions: list[dict]) -> list[str]:
    return [folder for revision in revisions for folder in revision["folders"]]


def _depends_on_stored_rows(change: Change) -> bool:
    is_blind_upsert = (
        isinstance(change, Upsert) and change.table.grows and change.withdrawn is None
    )
    return not (isinstance(change, Append | Compact) or is_blind_upsert)
