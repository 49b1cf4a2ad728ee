"""Salted joins for skewed data, where one key may account for a large fraction of the rows.

Rows are distributed by a salt. An aggregation records the salts of each key in a bitmask, and its
result is replicated for those salts only. A hot key is therefore split many ways, while an ordinary
key adds no overhead. Adaptive query execution may split any partitions that are still too large.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costloom.llm.runtime import materialise_with_metrics
from costloom.operators.joins import fits_broadcast, estimate_size_bytes

NUM_SALTS = 64


def with_salt(df: DataFrame, *hash_cols: str) -> DataFrame:
    """Add ``salt`` by hashing columns that vary within a hot key. The salt is deterministic across task retries."""
    return df.withColumn("salt", F.pmod(F.xxhash64(*hash_cols), NUM_SALTS).cast("int"))


def collect_salts() -> Column:
    """Aggregate a group's salts into a ``salts`` bitmask."""
    return F.bit_or(F.expr("shiftleft(1L, salt)")).alias("salts")


def explode_salts(df: DataFrame) -> DataFrame:
    """Explode the ``salts`` bitmask into one row per salt, replacing it with a ``salt`` column."""
    single_salt_sql = (
        "bit_count(~salts & if(salts = shiftleft(1L, 63), ~salts, salts - 1))"
    )
    all_salts_sql = (
        f"filter(sequence(0, {NUM_SALTS - 1}), salt -> getbit(salts, salt) = 1)"
    )
    salt_array = F.expr(
        f"if(bit_count(salts) = 1, array({single_salt_sql}), {all_salts_sql})"
    )
    return df.withColumn("salt", F.explode(salt_array)).drop("salts")


def with_group_totals(
    df: DataFrame, key: str, having: Column, **aggregates: Column
) -> DataFrame:
    """Add per-key ``aggregates`` to rows salted by ``with_salt``, keeping only the groups that satisfy ``having``."""
    groups = df.groupBy(key).agg(
        collect_salts(), *(expr.alias(name) for name, expr in aggregates.items())
    )
    return df.join(explode_salts(groups.filter(having)), [key, "salt"]).drop("salt")


def join_lookup(
    df: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join rows salted by ``with_salt`` to a much smaller lookup table.

    The lookup table is broadcast if its measured size allows, and replicated for every salt otherwise.
    """
    lookup, metrics = materialise_with_metrics(lookup, size=estimate_size_bytes())
    if fits_broadcast(metrics["size"]):
        return df.drop("salt").join(F.broadcast(lookup), key, how)
    return df.join(
        explode_salts(lookup.withColumn("salts", F.lit(-1).cast("long"))),
        [key, "salt"],
        how,
    ).drop("salt")
