"""Materialises intermediate results on shared storage so they survive executor loss."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame, Observation

from costloom.session import get_checkpoint_dir, create_scratch_dir


def checkpointed(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame``. Intended for aggregates reused by several downstream steps."""
    get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def _materialise_with_metrics(
    materialise: Callable[[DataFrame], DataFrame],
    frame: DataFrame,
    metrics: dict[str, Column],
) -> tuple[DataFrame, dict[str, Any]]:
    observation = Observation()
    observed_df = frame.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    return materialise(observed_df), observation.get


def checkpoint_with_metrics(
    frame: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``frame`` and collect table-level metrics in the same pass."""
    return _materialise_with_metrics(checkpointed, frame, metrics)


def written_out(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to Parquet and read it back. Intended for line-level data whose consumers read only a subset."""
    spark = frame.sparkSession
    path = f"{create_scratch_dir(spark)}/rows"
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def write_with_metrics(
    frame: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialise ``frame`` as Parquet and collect table-level metrics in the same pass."""
    return _materialise_with_metrics(written_out, frame, metrics)
