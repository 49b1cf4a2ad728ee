"""Build unpadded training sequences that never cross document boundaries, using power-of-two decomposition.

Based on Pouransari et al., "Dataset Decomposition" (NeurIPS 2024). Each document is split according to
the binary representation of its length, and each chunk becomes a sequence. Sequences are bucketed by
length, so a trainer can sample each batch from a single bucket.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costloom.errors import ConfigurationError
from costloom.llm import arrays
from costloom.llm.documents import doc_id, sanitise_text
from costloom.llm.encoding import (
    ENCODED_AT_ONCE,
    END_ID,
    shared_tokenizer,
    worker_encoder,
)
from costloom.llm.runtime import Batches, map_batches, materialise_with_metrics
from costloom.operators.joins import broadcast_if_small


def pack_by_powers_of_two(
    docs: DataFrame, tokenizer: str, max_length: int = 4096, end_id: int = END_ID
) -> DataFrame:
    """Encode each document with the ``tokenizer`` file, append ``end_id``, and split the token ids into sequences.

    Each document yields as many ``max_length`` chunks as fit, then one chunk per set bit of the remaining
    length, longest first. Returns one row per chunk with ``doc_id``, ``start`` (token offset in the document),
    ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` (always 0, as each sequence is a single chunk),
    ``bucket_position`` and ``ids`` (little-endian unsigned 32-bit integers).

    Sequence ids are consecutive from 0, ordered by bucket (longest first) and then by input order.
    Null or empty text yields one chunk containing only ``end_id``. Each row is packed independently,
    even if its id is null or duplicated. The token ids are never shuffled.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ConfigurationError("The longest sequence must be a power of two")
    lengths = [max_length >> shift for shift in range(max_length.bit_length())]
    chunks = map_batches(
        docs.select(doc_id(), sanitise_text()),
        partial(
            _decompose_batches,
            tokenizer=shared_tokenizer(docs.sparkSession, tokenizer),
            lengths=lengths,
            end_id=end_id,
        ),
        "doc_id long, start long, length long, doc_tokens long, task long, place long, ids binary",
    )
    chunks, bucket_offsets = materialise_with_metrics(
        chunks, **{str(n): F.count_if(F.col("length") > n) for n in lengths}
    )

    # Compute each partition's starting offset within each length bucket.
    counts = chunks.groupBy("length", "task").agg(F.count("*").alias("pieces"))
    preceding_count = F.sum("pieces").over(
        Window.partitionBy("length").orderBy("task")
    ) - F.col("pieces")
    partition_offsets = broadcast_if_small(
        counts.select("length", "task", preceding_count.alias("earlier"))
    )
    position = F.col("earlier") + F.col("place")
    bucket_start = F.coalesce(
        *(F.when(F.col("length") == n, bucket_offsets[str(n)]) for n in lengths)
    )
    return chunks.join(partition_offsets, ["length", "task"]).select(
        "doc_id",
        "start",
        "length",
        "doc_tokens",
        (bucket_start + position).alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"),
        position.alias("bucket_position"),
        "ids",
    )


def _decompose_batches(
    batches: Batches, tokenizer: Broadcast[str], lengths: list[int], end_id: int
) -> Batches:
    encoder = worker_encoder(tokenizer.value)
    partition_id = TaskContext.get().partitionId()
    bucket_counts = np.zeros(len(lengths), np.int64)
    for batch in arrays.rebatch_by_size(batches, "text", ENCODED_AT_ONCE):
        token_ids, doc_offsets = encoder.encode(batch["text"], end_id)
        doc_tokens = np.diff(doc_offsets)
        chunk_counts = doc_tokens[:, None] // lengths
        chunk_counts[:, 1:] &= 1
        row_idx, bucket_idx = np.divmod(
            np.repeat(np.arange(chunk_counts.size), chunk_counts.ravel()), len(lengths)
        )
        offsets = arrays.lengths_to_offsets(np.take(lengths, bucket_idx))
        local_positions = np.empty(len(row_idx), np.int64)
        local_positions[np.argsort(bucket_idx, kind="stable")] = arrays.concat_ranges(
            bucket_counts, chunk_counts.sum(axis=0)
        )
        bucket_counts += chunk_counts.sum(axis=0)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_idx),
                "start": offsets[:-1] - doc_offsets[row_idx],
                "length": np.diff(offsets),
                "doc_tokens": doc_tokens[row_idx],
                "task": np.full(len(row_idx), partition_id),
                "place": local_positions,
                "ids": arrays.binary_column(token_ids, offsets),
            }
        )
