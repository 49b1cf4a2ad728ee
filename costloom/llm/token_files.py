"""Store a corpus in random-access shards as a single stream of token ids ordered by ``doc_id``.

A token directory contains ``shards``, in the format described in ``token_shard``, and ``index``, a Parquet
table with each shard's ``file`` name, ``start`` offset in the stream, ``n_tokens``, ``documents`` and
``last_doc_id``. The index is written last, so its presence marks the directory as complete.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from costloom.errors import ConfigurationError
from costloom.llm import arrays
from costloom.llm.documents import doc_id, sanitise_text
from costloom.llm.encoding import (
    ENCODED_AT_ONCE,
    END_ID,
    ID_TYPE,
    shared_tokenizer,
    worker_encoder,
)
from costloom.llm.runtime import Batches, map_batches, materialise
from costloom.llm.token_shard import HEADER_BYTES, MAGIC, TokenShard, serialise_shard
from costloom.operators.joins import broadcast_if_small

SHARD_TOKENS = 1 << 23

_DECODE_BATCH_TOKENS = 1 << 19
_HEADER_SCHEMA = (
    "part long, before long, documents long, last_doc_id long, levels array<long>"
)


def write_token_files(
    docs: DataFrame,
    tokenizer: str,
    path: str,
    end_id: int = END_ID,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Encode each document with the ``tokenizer`` file, append ``end_id`` and write the shards to ``path``.

    A shard ends after the document that brings it to at least ``shard_tokens``. A null or empty text
    encodes to just ``end_id``. Every row is written: null ids sort first, and duplicate ids are
    ordered by text hash. Fails if the token directory already exists.
    """
    if not 0 < shard_tokens <= 1 << 28:
        raise ConfigurationError("A file must be meant for 1 to 2^28 tokens")
    spark = docs.sparkSession
    sort_keys = ["doc_id", F.xxhash64("text")]
    sorted_docs = (
        docs.select(doc_id(), "text")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    shards = map_batches(
        sorted_docs.select("doc_id", sanitise_text()),
        partial(
            _encode_shards,
            tokenizer=shared_tokenizer(spark, tokenizer),
            end_id=end_id,
            limit=shard_tokens,
        ),
        "content binary",
    )
    # The text writer copies each value's bytes verbatim and appends a newline. It uses Spark's commit
    # protocol, so shards can go to any file system and task retries leave no duplicates.
    writer = shards.select(F.col("content").cast("string")).write.option(
        "maxRecordsPerFile", 1
    )
    writer.text(f"{path}/shards", compression="none")
    _build_shard_index(_read_shard_files(spark, path)).write.parquet(f"{path}/index")


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the index (one row per shard) that data loaders use to look up a shard by position or document."""
    return spark.read.parquet(f"{path}/index")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per stored document: ``doc_id``, ``start`` offset in the stream, ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian uint32 values and includes the end id.
    """
    documents = map_batches(
        _read_shard_files(spark, path).select("content"),
        _decode_shards,
        "doc_id long, part long, before long, n_tokens long, ids binary",
    )
    partition_offsets = (
        read_token_index(spark, path)
        .groupBy("part")
        .agg(F.min("start").alias("part_start"))
    )
    start = F.col("part_start") + F.col("before")
    return documents.join(broadcast_if_small(partition_offsets), "part").select(
        "doc_id", start.alias("start"), "n_tokens", "ids"
    )


def _read_shard_files(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.format("binaryFile")
        .load(f"{path}/shards")
        .filter(F.col("length") > 0)
    )


def _build_shard_index(files: DataFrame) -> DataFrame:
    """Compute each shard's offset in the stream. The running sum covers only one row per write partition."""
    header = F.substring("content", len(MAGIC) + 1, HEADER_BYTES - len(MAGIC)).cast(
        "string"
    )
    headers = files.select(
        F.substring_index("path", "/", -1).alias("file"),
        F.from_json(header, _HEADER_SCHEMA).alias("header"),
    )
    headers = materialise(
        headers.select("file", "header.*").withColumn("n_tokens", F.col("levels")[0])
    )
    totals = headers.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    partition_offsets = totals.select(
        "part",
        (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias(
            "part_start"
        ),
    )
    start = F.col("part_start") + F.col("before")
    return headers.join(partition_offsets, "part").select(
        "file", "part", start.alias("start"), "n_tokens", "documents", "last_doc_id"
    )


def _rebatch_into_shards(
    encoded_batches: Batches, limit: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch encoded documents, flushing after the document that brings a batch to at least ``limit`` tokens."""
    buffer, buffered_tokens = [], 0
    for batch in encoded_batches:
        while len(batch):
            end_offsets = (
                buffered_tokens
                + arrays.get_bytes_and_offsets(batch["ids"])[1][1:] // ID_TYPE.itemsize
            )
            n_rows = min(int(np.searchsorted(end_offsets, limit)) + 1, len(batch))
            buffer.append(batch[:n_rows])
            buffered_tokens = end_offsets[n_rows - 1]
            batch = batch[n_rows:]
            if buffered_tokens >= limit:
                shard_batch = pa.concat_batches(buffer)
                buffer = []
                buffered_tokens = 0
                yield shard_batch
    if buffer:
        yield pa.concat_batches(buffer)


def _encode_shards(
    batches: Batches, tokenizer: Broadcast[str], end_id: int, limit: int
) -> Batches:
    encoder = worker_encoder(tokenizer.value)
    partition_id = TaskContext.get().partitionId()
    token_offset = 0
    encoded_batches = (
        pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "ids": arrays.binary_column(*encoder.encode(batch["text"], end_id)),
            }
        )
        for batch in arrays.rebatch_by_size(batches, "text", ENCODED_AT_ONCE)
    )
    for documents in _rebatch_into_shards(encoded_batches, limit):
        data, offsets = arrays.get_bytes_and_offsets(documents["ids"])
        token_ids = data.view(ID_TYPE)
        content = serialise_shard(
            documents["doc_id"],
            offsets // ID_TYPE.itemsize,
            token_ids,
            partition_id,
            token_offset,
        )
        token_offset += len(token_ids)
        yield pa.record_batch({"content": [content]})


def _decode_shards(batches: Batches) -> Batches:
    for batch in batches:
        for content in batch["content"]:
            shard = TokenShard(content.as_buffer())
            for start, end in arrays.iter_slice_bounds(
                shard.doc_offsets, _DECODE_BATCH_TOKENS
            ):
                offsets = shard.doc_offsets[start : end + 1]
                yield pa.record_batch(
                    {
                        "doc_id": shard.doc_ids[start:end],
                        "part": np.full(end - start, shard.part),
                        "before": shard.before + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": arrays.binary_column(
                            shard.between(offsets[0], offsets[-1]), offsets - offsets[0]
                        ),
                    }
                )
