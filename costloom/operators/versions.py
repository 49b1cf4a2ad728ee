"""Deduplicate versioned records and upsert incoming rows into existing ones.

These operations sort by key, and Spark sorts fastest when the leading key column has high
cardinality, so keys list the ID column first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costloom.operators.ranking import top_n_per_group


def get_latest_records(
    df: DataFrame, key: Sequence[str], *order_cols: str
) -> DataFrame:
    """Return the latest record per key, ordered by ``order_cols``. Key comparison is null-safe."""
    return top_n_per_group(
        df, key, [F.desc(name) for name in order_cols], 1, "_version"
    ).drop("_version")


def merge_first_and_last(
    df: DataFrame, key: Sequence[str], order_col: str, fixed: Sequence[str]
) -> DataFrame:
    """Return one row per key, taking ``fixed`` columns from the first version and the rest from the last.

    This is equivalent to upserting the versions in order.
    """
    update_cols = [name for name in df.columns if name not in (*key, *fixed)]
    first_and_last = df.groupBy(*key).agg(
        F.min_by(F.struct(*fixed), order_col).alias("first"),
        F.max_by(F.struct(*update_cols), order_col).alias("last"),
    )
    return first_and_last.select(*key, "first.*", "last.*")


def split_by_keys(df: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into matched and unmatched rows using a null-safe join on all columns of ``keys``."""
    join_condition = [
        F.col(f"own.{name}").eqNullSafe(F.col(f"listed.{name}"))
        for name in keys.columns
    ]
    left = df.alias("own")
    right = keys.alias("listed")
    return left.join(right, join_condition, "left_semi"), left.join(
        right, join_condition, "left_anti"
    )


def filter_rows(df: DataFrame, row_filter: Column | DataFrame) -> DataFrame:
    """Filter by a predicate, or by a semi-join on all columns of a DataFrame. Null join keys never match."""
    if isinstance(row_filter, Column):
        return df.filter(row_filter)
    return df.join(row_filter, row_filter.columns, "left_semi").select(df.columns)


def upsert_rows(
    existing: DataFrame,
    incoming: DataFrame,
    key: Sequence[str],
    fixed: Sequence[str] = (),
    version: str | None = None,
    flag_col: str | None = None,
) -> DataFrame:
    """Upsert ``incoming`` into ``existing``. Both must have the same columns and one row per key.

    An existing row keeps its ``fixed`` columns. The rest are updated from the incoming row, unless
    that row has a lower ``version``. Key comparison is null-safe. ``flag_col`` names an optional
    boolean output column indicating whether the key was present in ``incoming``.
    """
    row = F.struct(*existing.columns)
    old = F.col("old")
    new = F.col("new")
    join_condition = [old[name].eqNullSafe(new[name]) for name in key]
    joined = existing.select(row.alias("old")).join(
        incoming.select(row.alias("new")), join_condition, "full"
    )
    first = F.coalesce(old, new)
    last = F.coalesce(new, old)
    if version is not None:
        last = F.when(new[version] < old[version], old).otherwise(last)
    first_and_last = joined.select(
        first.alias("first"), last.alias("last"), new.isNotNull().alias("is_incoming")
    )
    columns = [
        f"first.{name}" if name in fixed else f"last.{name}"
        for name in existing.columns
    ]
    return first_and_last.select(
        columns
        if flag_col is None
        else [*columns, F.col("is_incoming").alias(flag_col)]
    )


def collapse_versions(
    versions: DataFrame,
    key: Sequence[str],
    fixed: Sequence[str] = (),
    version: str | None = None,
) -> DataFrame:
    """Collapse versions to one row per key, as if ``upsert_rows`` were applied in ``_load`` order.

    A load has one row per key, plus an optional ``_withdrawn`` tombstone that deletes all earlier versions.
    Each column is aggregated separately so that Spark can prune unused ones from the scan and shuffle.
    """
    key_window = Window.partitionBy(*key)
    last_tombstone_load = F.zeroifnull(
        F.max(F.when(F.col("_withdrawn"), F.col("_load"))).over(key_window)
    )
    is_active = F.isnull("_withdrawn") & (F.col("_load") >= last_tombstone_load)
    active = versions.withColumn("_alive", is_active).filter("_alive")
    columns = [name for name in versions.columns if name not in ("_load", "_withdrawn")]
    order_by = F.struct(version, "_load") if version else "_load"
    agg_exprs = [
        (F.min_by(name, "_load") if name in fixed else F.max_by(name, order_by)).alias(
            name
        )
        for name in columns
        if name not in key
    ]
    return (
        active.groupBy(*key).agg(*agg_exprs).select(columns)
        if agg_exprs
        else active.select(columns).distinct()
    )
