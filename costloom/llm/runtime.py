"""Helpers for running this package's Python on executors and materialising intermediate tables to shared storage."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from costloom.operators.lineage import written_out
from costloom.session import create_scratch_dir
from costloom.sources.folder import Folder

Batches = Iterator[pa.RecordBatch]

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_lock = threading.Lock()
_shipped_app_ids: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Distribute the package source to the executors via shared storage, once per application."""
    package = Path(__file__).parents[1]
    context = spark.sparkContext
    with _lock:
        # If the package is not a directory, it was already distributed as an archive with --py-files.
        if context.applicationId in _shipped_app_ids or not package.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in package.rglob("*.py"):
                archive.writestr(
                    source.relative_to(package.parent).as_posix(), source.read_bytes()
                )
        folder = Folder(spark, create_scratch_dir(spark))
        name = f"{package.name}-source.zip"
        folder.publish_bytes(name, buffer.getvalue())
        context.addPyFile(f"{folder.path}/{name}")
        _shipped_app_ids.add(context.applicationId)


def map_batches(
    df: DataFrame, transform: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Map each partition's Arrow batches to any number of rows with the DDL ``schema``."""
    ship_package(df.sparkSession)
    return df.mapInArrow(transform, schema)


def batch_column(
    spark: SparkSession,
    transform: Callable[[Batches], Iterator[pa.Array]],
    return_type: str,
    *inputs: Column,
) -> Column:
    """Apply ``transform`` to batches of ``inputs`` as an Arrow UDF with the DDL ``return_type``."""
    ship_package(spark)

    def apply(structs: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return transform(map(pa.RecordBatch.from_struct_array, structs))

    # Mark the UDF as nondeterministic so the optimiser does not copy it into filters and run it twice.
    return F.arrow_udf(apply, return_type).asNondeterministic()(F.struct(*inputs))


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    with _lock:
        was_disabled = spark.conf.get(_SHUFFLE_CLEANUP_KEY) == "false"
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        if was_disabled:
            with _lock:
                spark.conf.set(_SHUFFLE_CLEANUP_KEY, "false")


def materialise(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage, clean up its upstream shuffle files and read it back."""
    with _enable_shuffle_cleanup(df.sparkSession):
        return written_out(df)


def materialise_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialise ``df`` and compute global aggregates in the same pass."""
    observation = Observation()
    observed = df.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    return materialise(observed), observation.get
