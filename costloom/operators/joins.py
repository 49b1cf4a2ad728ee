"""Size-aware joins that broadcast the smaller side when it fits and fall back to a shuffle join otherwise."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costloom.operators.lineage import checkpoint_with_metrics

BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024

# To avoid skew, groups above this row count are never shuffled by their group key.
LARGE_GROUP_ROWS = 2_000_000

_HASH_ENTRY_BYTES = 48


def estimate_size_bytes(
    columns: Sequence[str] = ("*",), condition: Column | None = None
) -> Column:
    """Return an aggregate that estimates in-memory size from each row's string length plus hash table overhead."""
    row_size = F.octet_length(F.struct(*columns).cast("string")) + _HASH_ENTRY_BYTES
    return F.zeroifnull(
        F.sum(row_size if condition is None else F.when(condition, row_size))
    )


def fits_broadcast(size: int) -> bool:
    return size <= BROADCAST_LIMIT_BYTES


def broadcast_within_limit(df: DataFrame, size: int) -> DataFrame:
    """Hint a broadcast join if ``size`` (from ``estimate_size_bytes``) is within the limit, else a sort-merge join."""
    return F.broadcast(df) if fits_broadcast(size) else df.hint("merge")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint and measure a derived DataFrame, and broadcast it only if it is within the limit.

    Spark estimates the size from the input, which is unreliable after an aggregation or an explode.
    """
    checkpointed_df, metrics = checkpoint_with_metrics(df, size=estimate_size_bytes())
    return broadcast_within_limit(checkpointed_df, metrics["size"])


def filter_by_group(
    rows: DataFrame, groups: DataFrame, key: str, row_count_col: str, predicate: Column
) -> list[DataFrame]:
    """Filter ``rows`` to the groups that match ``predicate``, such as valid batches or files.

    ``groups`` must have one row per ``key`` in ``rows``, with its row count in ``row_count_col``.
    No group spans more than one of the returned DataFrames.

    The smaller key set, kept or dropped, is broadcast if it fits. Otherwise regular groups are
    shuffled by ``key``, a partitioning that downstream per-group steps can reuse, and the few
    skewed groups are returned in a second DataFrame that keeps its input partitioning.
    """
    is_kept = F.col("is_kept")
    is_large = F.col(row_count_col) > LARGE_GROUP_ROWS
    flagged_groups, sizes = checkpoint_with_metrics(
        groups.select(key, row_count_col, predicate.alias("is_kept")),
        kept=estimate_size_bytes([key], is_kept),
        dropped=estimate_size_bytes([key], ~is_kept),
        large=estimate_size_bytes([key], is_large),
    )

    def select_keys(condition: Column, size: int) -> DataFrame:
        return broadcast_within_limit(
            flagged_groups.filter(condition).select(key), size
        )

    def apply_group_filter(df: DataFrame) -> DataFrame:
        if sizes["kept"] < sizes["dropped"]:
            return df.join(select_keys(is_kept, sizes["kept"]), key, "left_semi")
        return df.join(select_keys(~is_kept, sizes["dropped"]), key, "left_anti")

    if fits_broadcast(min(sizes["kept"], sizes["dropped"])) or not sizes["large"]:
        return [apply_group_filter(rows)]
    non_skewed_df = rows.join(select_keys(is_large, sizes["large"]), key, "left_anti")
    return [
        apply_group_filter(non_skewed_df),
        rows.join(select_keys(is_large & is_kept, sizes["large"]), key, "left_semi"),
    ]
