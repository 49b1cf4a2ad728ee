"""Quality classifier: a factorisation machine over hashed words, structural statistics and metadata.

The latent factors model feature interactions without a weight for every pair of features. For
example, a symbol ratio can signal low quality in a long text but be harmless in a short one.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from costloom.llm import arrays
from costloom.llm.documents import deterministic_sample, doc_id, sanitise_text
from costloom.llm.factorisation import FactorisationMachine, SparseRows, fit_machine
from costloom.llm.runtime import Batches, batch_column, map_batches
from costloom.llm.words import ngram_hashes, word_hashes
from costloom.operators.joins import broadcast_if_small

TRAINING_ROWS = 10_000

_WORD_BITS = 17
_METADATA_SLOTS = 1 << 12

# Byte classes whose relative frequencies are used as statistics. All other bytes form one extra class.
_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\n",
    ".,;:",
    "!?",
    "|",
    "#*$%&<>=@^_~\\{}[]",
)
_BYTE_TO_CLASS = np.array(
    [
        next((n for n, chars in enumerate(_BYTE_CLASSES, 1) if chr(byte) in chars), 0)
        for byte in range(256)
    ],
    np.uint8,
)

# Feature index layout: statistics, then words, then the hash slots of each metadata column.
_NUM_STATISTICS = 1 + len(_BYTE_CLASSES) + 6
_METADATA_OFFSET = _NUM_STATISTICS + (1 << _WORD_BITS)

# Z-score clipping limit and standard deviation floor for standardising the statistics.
_MAX_Z_SCORE = 4.0
_MIN_STDDEV = 0.05


@dataclass(frozen=True)
class QualityModel:
    """A fitted factorisation machine with its metadata column names and standardisation parameters."""

    machine: FactorisationMachine
    metadata: tuple[str, ...]
    means: np.ndarray
    deviations: np.ndarray


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    training_rows: int = TRAINING_ROWS,
    rank: int = 8,
) -> QualityModel:
    """Train a model on ``labels``, which has ``doc_id`` and a ``label`` of 1 for good and 0 for bad.

    At most ``training_rows`` labelled documents are sampled by id hash. Features are extracted on the
    executors, so no text is collected. ``metadata`` lists extra columns of ``docs`` to use as features:
    numbers are bucketed by order of magnitude, while other types and nulls are treated as categorical.

    Rows with a null id or label are ignored. Rows are deduplicated by id, keeping the lowest label and
    one of the texts. If there are no labelled documents, the model scores everything 0.5.
    """
    valid_labels = labels.select(
        doc_id(), F.col("label").cast("int").alias("label")
    ).dropna()
    valid_labels = valid_labels.groupBy("doc_id").agg(
        (F.min("label") > 0).cast("int").alias("label")
    )
    inputs = docs.select(
        doc_id(), sanitise_text(), _metadata_slots(docs, metadata).alias("slots")
    )
    sampled = inputs.join(
        broadcast_if_small(deterministic_sample(valid_labels, training_rows, "doc_id")),
        "doc_id",
    )
    example = F.min_by(F.struct("text", "slots", "label"), F.xxhash64("text", "slots"))
    examples = (
        sampled.groupBy("doc_id")
        .agg(example.alias("example"))
        .select("doc_id", "example.*")
    )
    featurised = map_batches(
        examples,
        _featurise_batches,
        "doc_id long, label int, features array<int>, values array<float>",
    )
    table = featurised.toArrow().sort_by("doc_id")

    features, offsets = arrays.get_values_and_offsets(
        table["features"].combine_chunks()
    )
    values, _ = arrays.get_values_and_offsets(table["values"].combine_chunks())
    statistics = (
        values[features < _NUM_STATISTICS].reshape(-1, _NUM_STATISTICS)
        if len(table)
        else np.zeros((1, _NUM_STATISTICS))
    )
    means = statistics.mean(axis=0)
    stddevs = np.maximum(statistics.std(axis=0), _MIN_STDDEV)
    rows = _standardise(SparseRows(features, values, offsets), means, stddevs)
    n_features = _METADATA_OFFSET + _METADATA_SLOTS * len(metadata)
    return QualityModel(
        fit_machine(rows, table["label"].to_numpy(), n_features, rank),
        tuple(metadata),
        means,
        stddevs,
    )


def with_quality_scores(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the predicted probability that a document is good.

    Each row is scored independently from its full text and the model's metadata columns, regardless
    of its id. Null text is treated as empty. No shuffle is required.
    """
    return docs.withColumn("score", _score_column(docs, model))


def filter_by_quality_score(
    docs: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows that score at least ``min_score``, unchanged."""
    return docs.filter(_score_column(docs, model) >= min_score)


def _score_column(docs: DataFrame, model: QualityModel) -> Column:
    spark = docs.sparkSession
    # Feature hashing fixes the model size at about 5 MB, so it is safe to broadcast.
    score_fn = partial(_score_batches, model=spark.sparkContext.broadcast(model))
    return batch_column(
        spark,
        score_fn,
        "double",
        sanitise_text(),
        _metadata_slots(docs, model.metadata).alias("slots"),
    )


def _metadata_slots(docs: DataFrame, metadata: Sequence[str]) -> Column:
    def hash_to_slot(index: int, name: str) -> Column:
        value = F.col(name)
        if isinstance(docs.schema[name].dataType, NumericType):
            value = F.signum(value) * F.floor(F.log2(F.abs(value.cast("double")) + 1))
        return (
            _METADATA_OFFSET
            + index * _METADATA_SLOTS
            + F.pmod(F.xxhash64(value.cast("string")), _METADATA_SLOTS)
        )

    return F.array(
        *(hash_to_slot(index, name) for index, name in enumerate(metadata))
    ).cast("array<long>")


def _count_hash_buckets(
    hashes: np.ndarray, offsets: np.ndarray, bits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket each text's hashes by their leading ``bits``; return distinct buckets, counts and per-text offsets."""
    keys = np.sort(
        arrays.offsets_to_parent_indices(offsets) << bits
        | (hashes >> 64 - bits).view(np.int64)
    )
    runs = arrays.run_offsets(keys)
    return (
        keys[runs[:-1]] & (1 << bits) - 1,
        np.diff(runs),
        np.searchsorted(runs, offsets),
    )


def _extract_features(texts: pa.Array, slots: pa.Array) -> SparseRows:
    """Return each text's raw statistics, square-root term frequencies and one-hot encoded metadata."""
    data, byte_offsets = arrays.get_bytes_and_offsets(texts)
    n_texts = len(texts)
    n_classes = len(_BYTE_CLASSES) + 1
    flat_indices = np.repeat(
        np.arange(n_texts) * n_classes, np.diff(byte_offsets)
    ) + _BYTE_TO_CLASS.take(data)
    class_counts = np.bincount(flat_indices, minlength=n_texts * n_classes).reshape(
        n_texts, n_classes
    )

    words, word_offsets = word_hashes(texts)
    buckets, bucket_counts, offsets = _count_hash_buckets(
        words, word_offsets, _WORD_BITS
    )
    trigrams, trigram_offsets = ngram_hashes(words, word_offsets, 3)
    n_bytes, n_words, n_trigrams = (
        np.maximum(np.diff(bounds), 1)
        for bounds in (byte_offsets, word_offsets, trigram_offsets)
    )
    term_freqs = bucket_counts / np.repeat(n_words, np.diff(offsets))
    n_repeated_trigrams = np.diff(trigram_offsets) - np.diff(
        _count_hash_buckets(trigrams, trigram_offsets, 40)[2]
    )
    statistics = np.column_stack(
        [
            np.sqrt(class_counts / n_bytes[:, None]),
            np.log(n_words),
            np.log(n_bytes / n_words),
            np.log(n_words / (class_counts[:, _BYTE_TO_CLASS[ord("\n")]] + 1)),
            np.diff(offsets) / n_words,
            np.sqrt(arrays.segment_sums(term_freqs**2, offsets)),
            np.sqrt(n_repeated_trigrams / n_trigrams),
        ]
    )
    metadata, metadata_offsets = arrays.get_values_and_offsets(slots)
    return _hstack(
        SparseRows(
            np.tile(np.arange(_NUM_STATISTICS), n_texts),
            statistics.ravel(),
            np.arange(n_texts + 1) * _NUM_STATISTICS,
        ),
        SparseRows(buckets + _NUM_STATISTICS, np.sqrt(term_freqs), offsets),
        SparseRows(metadata, np.ones(len(metadata)), metadata_offsets),
    )


def _hstack(*parts: SparseRows) -> SparseRows:
    offsets = sum(part.offsets for part in parts)
    features = np.empty(offsets[-1], np.int64)
    values = np.empty(offsets[-1], np.float32)
    write_offsets = offsets[:-1]
    for part in parts:
        indices = arrays.concat_ranges(write_offsets, np.diff(part.offsets))
        features[indices], values[indices] = part.features, part.values
        write_offsets = write_offsets + np.diff(part.offsets)
    return SparseRows(features, values, offsets)


def _standardise(
    rows: SparseRows, means: np.ndarray, stddevs: np.ndarray
) -> SparseRows:
    indices = rows.offsets[:-1, None] + np.arange(_NUM_STATISTICS)
    values = rows.values.copy()
    values[indices] = (
        np.clip((values[indices] - means) / stddevs, -_MAX_Z_SCORE, _MAX_Z_SCORE) / 2
    )
    return rows._replace(values=values)


def _featurise_batches(batches: Batches) -> Batches:
    for batch in arrays.rebatch_by_size(batches, "text"):
        rows = _extract_features(batch["text"], batch["slots"])
        features = arrays.list_column(rows.features.astype(np.int32), rows.offsets)
        values = arrays.list_column(rows.values, rows.offsets)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "label": batch["label"],
                "features": features,
                "values": values,
            }
        )


def _score_batches(
    batches: Batches, model: Broadcast[QualityModel]
) -> Iterator[pa.Array]:
    fitted = model.value
    for batch in arrays.rebatch_by_size(batches, "text"):
        rows = _standardise(
            _extract_features(batch["text"], batch["slots"]),
            fitted.means,
            fitted.deviations,
        )
        yield pa.array(fitted.machine.probabilities(rows))
