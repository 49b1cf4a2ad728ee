"""Spark session setup, shared checkpoint and scratch directories, and concurrent execution of Spark actions."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from costloom.errors import ConfigurationError
from costloom.sources.folder import Folder

# Results never depend on these options.
DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Optimise skewed joins even when it requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Keep a sketch per account or category in memory instead of falling back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
    # Let long-running streams clean up checkpoints from earlier micro-batches.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs run many short, repeated stages. They add no JARs, so generated code can be shared and cached.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's default config. If ``master`` is omitted, spark-submit sets it."""
    builder = SparkSession.builder.appName("costloom").config(
        map={**DEFAULT_SPARK_CONF, **(options or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may do without that setting: on a cluster, a temporary folder of one
    machine would be invisible to the others.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_root = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_root is None:
            if not sc.master.startswith("local"):
                raise ConfigurationError(
                    "Set spark.checkpoint.dir to a folder that all executors share"
                )
            checkpoint_root = f"{tempfile.gettempdir()}/costloom-{uuid.uuid4().hex}"
            Folder(spark, checkpoint_root).create_for_this_run()
        sc.setCheckpointDir(checkpoint_root)
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a shared scratch directory that exists until the application ends."""
    folder = Folder(spark, f"{get_checkpoint_dir(spark)}/scratch-{uuid.uuid4().hex}")
    folder.create_for_this_run()
    return folder.path


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Any]
) -> tuple[Any, ...]:
    """Run independent Spark actions concurrently, wait for all to finish, and return their results in input order."""
    if len(actions) < 2:
        return tuple(action() for action in actions)
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return tuple(future.result() for future in futures)
