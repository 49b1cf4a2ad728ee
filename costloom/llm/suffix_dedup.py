"""Exact substring deduplication using a depth-limited radix sort of a corpus's suffixes.

Two suffixes start a repeat if and only if their first ``window`` bytes are equal, so the sort stops
at that depth and each group of equal suffixes is a repeated window.

The most significant digit is the window's anchor (see ``suffix_sort``), which Spark sorts by.
Adjacent suffixes share an anchor, so one narrow row represents dozens of them. A segment with a
unique anchor needs no further work, and its bytes are not shuffled. The other segments are
co-located and sorted within tasks, using their bytes as the remaining digits. Hashes are therefore
only used for partitioning; matches are confirmed by comparing bytes.

A skewed anchor with too many windows is split into parts. Each part carries over one copy of every
distinct window, and these are sorted again with a longer anchor until no bucket needs splitting.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costloom.errors import ConfigurationError
from costloom.llm import arrays
from costloom.llm.documents import KEY_COLUMNS, key_columns, to_keyed_rows, join_results
from costloom.llm.hot_keys import with_salt, with_group_totals
from costloom.llm.runtime import (
    Batches,
    map_batches,
    materialise,
    materialise_with_metrics,
)
from costloom.llm.spans import merge_spans, empty_spans, remove_spans
from costloom.llm.suffix_sort import iter_anchored_segments, find_first_equal_suffixes
from costloom.operators.frames import union_all

WINDOW_BYTES = 200

# A bucket with more windows than this is sorted in parts of about this size.
WINDOWS_PER_PART = 1 << 17

# A piece is a byte range of a document: the full text in the first round, then a range carried over by a part.
_PIECE_KEY = ["doc", "piece"]


def with_repeated_spans(
    docs: DataFrame, window: int = WINDOW_BYTES, part_windows: int = WINDOWS_PER_PART
) -> DataFrame:
    """Add ``repeated_spans``: the maximal UTF-8 byte ranges covered by repeated windows.

    A window is repeated if the same ``window`` bytes occur at any other position, in the same document
    or another; windows never cross documents. Spans are ascending ``(start, end)`` byte offsets, with
    ``end`` exclusive. All occurrences are marked, so no tie-breaking is needed. Every row counts,
    including duplicate rows and rows with a null id. A text shorter than a window has no spans.
    """
    joined = join_results(
        docs, _merge_spans_by_document(_find_repeated_spans(docs, window, part_windows))
    )
    return joined.withColumn(
        "repeated_spans", F.coalesce("repeated_spans", empty_spans())
    )


def remove_repeated_spans(
    docs: DataFrame, window: int = WINDOW_BYTES, part_windows: int = WINDOWS_PER_PART
) -> DataFrame:
    """Remove the spans found by ``with_repeated_spans`` from ``text``, keeping the same columns.

    Partially covered characters are removed entirely, and documents that become empty are dropped.
    ``n_chars``, if present, is recomputed for modified texts. Other rows are unchanged.
    """
    spans = F.col("repeated_spans")
    rows = to_keyed_rows(docs).join(
        _merge_spans_by_document(_find_repeated_spans(docs, window, part_windows)),
        KEY_COLUMNS,
        "left",
    )
    # A single-row generator computes the remainder once for the filter and both columns.
    remainder = F.explode_outer(
        F.array(remove_spans(F.col("row.text"), spans, whole_characters=True))
    )
    rows = rows.select("row", spans, remainder.alias("remainder")).filter(
        spans.isNull() | (F.col("remainder") != "")
    )
    row = F.col("row").withField("text", F.col("remainder"))
    if "n_chars" in docs.columns:
        length = F.length("remainder").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", F.when(spans.isNull(), F.col("row.n_chars")).otherwise(length)
        )
    return rows.select(row.alias("row")).select("row.*")


def _find_repeated_spans(docs: DataFrame, window: int, part_windows: int) -> DataFrame:
    """Return possibly overlapping byte ranges that together cover all repeated windows."""
    if window < 1 or part_windows < 8:
        raise ConfigurationError(
            "The window needs at least 1 byte, and a part at least 8 windows"
        )
    pieces = docs.select(
        *key_columns(),
        F.lit(0).cast("long").alias("start"),
        F.col("text").cast("binary").alias("data"),
    )
    span_dfs, anchor_bytes = [], max(1, window // 4)
    while True:
        pieces = pieces.filter(F.length("data") >= window).withColumn(
            "piece", F.xxhash64("version", "start", "data")
        )
        result, metrics = materialise_with_metrics(
            _sort_buckets(pieces, window, anchor_bytes, part_windows),
            passed_on=F.count("data"),
        )
        span_dfs.append(
            result.filter(F.isnull("data")).select(*KEY_COLUMNS, "start", "end")
        )
        if not metrics["passed_on"]:
            return union_all(span_dfs)
        pieces = result.select(*KEY_COLUMNS, "start", "data")
        anchor_bytes = window - (window - anchor_bytes) // 4


def _sort_buckets(
    pieces: DataFrame, window: int, anchor_bytes: int, part_windows: int
) -> DataFrame:
    """Return repeated spans (null ``data``) and the spans carried over from split buckets (non-null ``data``)."""
    segments = map_batches(
        pieces.select(*_PIECE_KEY, "data"),
        partial(_list_segments, window=window, anchor_bytes=anchor_bytes),
        "doc long, piece long, offset int, windows int, anchor long, periodic boolean",
    )
    candidates = with_group_totals(
        with_salt(materialise(segments), *_PIECE_KEY, "offset"),
        "anchor",
        having=F.col("occurrences") > 1,
        occurrences=F.sum(F.col("periodic").cast("int") + 1),
        parts=F.ceil(F.sum("windows") / part_windows),
    )
    part = F.xxhash64("anchor", F.pmod(F.xxhash64(*_PIECE_KEY, "offset"), "parts"))
    candidate = F.struct(
        "offset", "windows", part.alias("part"), (F.col("parts") > 1).alias("split")
    )
    candidates_by_piece = materialise(
        candidates.groupBy(_PIECE_KEY).agg(F.collect_set(candidate).alias("wanted"))
    )
    segments_with_data = map_batches(
        pieces.join(candidates_by_piece, _PIECE_KEY),
        partial(_fill_segments, window=window),
        "part long, split boolean, doc long, version long, start long, data binary",
    )
    return map_batches(
        segments_with_data.repartition("part").sortWithinPartitions("part"),
        partial(_sort_parts, window=window),
        "doc long, version long, start long, end long, data binary",
    )


def _list_segments(batches: Batches, window: int, anchor_bytes: int) -> Batches:
    for batch in arrays.rebatch_by_size(batches, "data"):
        blocks = list(
            iter_anchored_segments(
                *arrays.get_bytes_and_offsets(batch["data"]), window, anchor_bytes
            )
        )
        if blocks:
            row, start, windows, anchor, periodic = map(np.concatenate, zip(*blocks))
            position = {
                "offset": start.astype(np.int32),
                "windows": windows.astype(np.int32),
            }
            keys = {name: batch[name].take(row) for name in _PIECE_KEY}
            yield pa.record_batch(
                {**keys, **position, "anchor": anchor, "periodic": periodic}
            )


def _extract_substrings(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    content = data.tobytes()
    return pa.array(
        [
            content[start:end]
            for start, end in zip(starts.tolist(), (starts + lengths).tolist())
        ],
        pa.binary(),
    )


def _drop_excess_duplicates(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Keep at most two consecutive rows with the same piece key.

    Two copies are enough to mark all their windows as repeated; the spans are joined to the other copies by key.
    """
    keep_mask = np.zeros(len(batch), bool)
    keep_mask[:2] = True
    for name in _PIECE_KEY:
        values = batch[name].to_numpy()
        keep_mask[2:] |= (values[2:] != values[1:-1]) | (values[2:] != values[:-2])
    return batch if keep_mask.all() else batch.filter(keep_mask)


def _fill_segments(batches: Batches, window: int) -> Batches:
    for batch in arrays.rebatch_by_size(map(_drop_excess_duplicates, batches), "data"):
        data, offsets = arrays.get_bytes_and_offsets(batch["data"])
        row = arrays.offsets_to_parent_indices(batch["wanted"].offsets.to_numpy())
        offset, windows, part, is_split = batch["wanted"].flatten().flatten()
        content = _extract_substrings(
            data, offsets[row] + offset.to_numpy(), windows.to_numpy() + window - 1
        )
        keys = {name: batch[name].take(row) for name in KEY_COLUMNS}
        start = batch["start"].to_numpy()[row] + offset.to_numpy()
        yield pa.record_batch(
            {"part": part, "split": is_split, **keys, "start": start, "data": content}
        )


def _sort_parts(batches: Batches, window: int) -> Batches:
    for batch in arrays.rebatch_by_group(batches, "part"):
        part_offsets = arrays.run_offsets(batch["part"].to_numpy())
        for start, end in arrays.iter_slice_bounds(
            arrays.get_bytes_and_offsets(batch["data"])[1][part_offsets],
            arrays.SLICE_BYTES // 4,
        ):
            yield from _sort_segments(
                batch[part_offsets[start] : part_offsets[end]], window
            )


def _sort_segments(segments: pa.RecordBatch, window: int) -> Batches:
    """Sort the windows of complete parts. Identical segments are deduplicated first and weighted by their count."""
    codes = segments["data"].dictionary_encode().indices.to_numpy()
    _, unique_rows, copy_counts = np.unique(
        codes, return_index=True, return_counts=True
    )
    data, offsets = arrays.get_bytes_and_offsets(segments["data"].take(unique_rows))
    window_counts = np.diff(offsets) - window + 1
    window_offsets = arrays.lengths_to_offsets(window_counts)
    segment_ids = arrays.offsets_to_parent_indices(window_offsets)
    starts = arrays.concat_ranges(offsets[:-1], window_counts)
    part_ids = arrays.offsets_to_parent_indices(
        arrays.run_offsets(segments["part"].to_numpy())
    )
    first_matches = find_first_equal_suffixes(
        data, starts, part_ids[unique_rows][segment_ids], window
    )

    def build_spans(
        rows: np.ndarray,
        offset: np.ndarray | int,
        length: np.ndarray,
        content: pa.Array | None = None,
    ):
        start = segments["start"].to_numpy()[rows] + offset
        content = pa.nulls(len(rows), pa.binary()) if content is None else content
        keys = {name: segments[name].take(rows) for name in KEY_COLUMNS}
        return pa.record_batch(
            {**keys, "start": start, "end": start + length, "data": content}
        )

    run_start, run_end = arrays.find_true_runs(
        np.bincount(first_matches, copy_counts[segment_ids])[first_matches] > 1,
        window_offsets,
    )
    yield build_spans(
        unique_rows[segment_ids[run_start]],
        run_start - window_offsets[segment_ids[run_start]],
        run_end - run_start + window - 1,
    )
    duplicate_rows = np.flatnonzero(unique_rows[codes] != np.arange(len(codes)))
    yield build_spans(duplicate_rows, 0, np.diff(offsets)[codes[duplicate_rows]])

    is_split = segments["split"].to_numpy(zero_copy_only=False)[unique_rows]
    if is_split.any():
        run_start, run_end = arrays.find_true_runs(
            is_split[segment_ids] & (first_matches == np.arange(len(first_matches))),
            window_offsets,
        )
        length = run_end - run_start + window - 1
        content = _extract_substrings(data, starts[run_start], length)
        yield build_spans(
            unique_rows[segment_ids[run_start]],
            run_start - window_offsets[segment_ids[run_start]],
            length,
            content,
        )


def _merge_spans_by_document(spans: DataFrame) -> DataFrame:
    return spans.groupBy(KEY_COLUMNS).agg(
        merge_spans(F.collect_set(F.struct("start", "end"))).alias("repeated_spans")
    )
