"""Helpers to read and sample documents, build their join keys, and join results back to them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Composite join key: never null, and equal only for rows with the same id and text. Ids alone may be null or duplicated.
KEY_COLUMNS = ["doc", "version"]


def read_table(spark: SparkSession, base_path: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_path}/{name}.parquet")


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition ``df`` if it has too few partitions to use more than half of the cores."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() > parallelism // 2
        else df.repartition(parallelism)
    )


def doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def sanitise_text(col_name: str = "text") -> Column:
    """Make a text column safe to read in Python: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(col_name, F.lit(""))).alias(col_name)


def key_columns() -> list[Column]:
    version = F.xxhash64(F.isnull("doc_id"), F.coalesce("text", F.lit("")))
    return [F.coalesce(doc_id(), F.lit(0)).alias("doc"), version.alias("version")]


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Return ``KEY_COLUMNS`` and the original row, nested in a ``row`` struct to avoid column name collisions."""
    return docs.select(*key_columns(), F.struct("*").alias("row"))


def join_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join ``results``, which must be unique on ``KEY_COLUMNS``, to ``docs``. Unmatched rows get nulls."""
    result_cols = [name for name in results.columns if name not in KEY_COLUMNS]
    return (
        to_keyed_rows(docs.drop(*result_cols))
        .join(results, KEY_COLUMNS, "left")
        .select("row.*", *result_cols)
    )


def deterministic_sample(df: DataFrame, max_rows: int, *hash_cols: str) -> DataFrame:
    """Sample at most ``max_rows`` rows by hashing ``hash_cols``, so the sample is reproducible across runs."""
    hash_range = 1 << 62
    row_hash = F.pmod(F.xxhash64(*hash_cols), F.lit(hash_range))
    # Without the prefilter, every task would send its own top rows, so the volume would grow with the task count.
    fraction = min(1.0, (2 * max_rows + 100) / max(df.count(), 1))
    return (
        df.filter(row_hash <= int(fraction * hash_range))
        .orderBy(row_hash)
        .limit(max_rows)
    )


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, no matter how often ``func`` references it, even inside loops over arrays."""
    return F.transform(F.array(value), func)[0]
