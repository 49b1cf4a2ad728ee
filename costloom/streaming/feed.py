"""Structured Streaming helpers for Parquet file sources."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from costloom.sources.store import Store
from costloom.sources.table import Table


@dataclass(frozen=True)
class Feed:
    """A streaming file source (folder or glob) with its rate limit and trigger interval.

    Without an ``interval`` such as ``"1 minute"``, the stream processes all available files and stops.
    """

    path: str
    files_per_batch: int | None = None
    interval: str | None = None

    def read(self, spark: SparkSession, table: Table) -> DataFrame:
        reader = spark.readStream.schema(table.ddl)
        if self.files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(self.path)


def start_foreach_batch_stream(
    store: Store,
    table: Table,
    source: Feed,
    stream_df: DataFrame,
    commit_batch: Callable[[Store, DataFrame], None],
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a stream that calls ``commit_batch`` with a fresh store snapshot for each micro-batch.

    The checkpoint is kept in the store, so a restarted stream resumes from it. Spark may replay
    the last micro-batch after a restart, so ``commit_batch`` must be idempotent.
    """
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{store.root}/_streams/{table.name}")
        .foreachBatch(
            lambda batch_df, _: commit_batch(
                Store(batch_df.sparkSession, store.root), batch_df
            )
        )
    )
    triggered_writer = (
        writer.trigger(processingTime=source.interval)
        if source.interval
        else writer.trigger(availableNow=True)
    )
    return triggered_writer.start()
