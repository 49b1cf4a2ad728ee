"""Helpers for handling ragged Arrow columns as flat NumPy values with offsets, and for resizing record batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# NumPy temporaries are many times larger than the input text, so tasks process slices of about this size.
SLICE_BYTES = 1 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment containing each flattened value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each segment, returning 0 for empty segments."""
    sums = np.zeros(len(offsets) - 1, values.dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty])
    return sums


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    return np.flatnonzero(is_boundary)


def find_true_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of maximal runs of true values, split at segment boundaries."""
    continues_run = np.zeros(len(mask) + 1, bool)
    np.logical_and(mask[1:], mask[:-1], out=continues_run[1:-1])
    continues_run[offsets] = False
    return (
        np.flatnonzero(mask > continues_run[:-1]),
        np.flatnonzero(mask > continues_run[1:]) + 1,
    )


def read_int64_windows(data: np.ndarray, dtype: str) -> np.ndarray:
    """Read a 64-bit integer of type ``dtype`` at every byte offset, zero-padding past the end of ``data``."""
    return np.ndarray(
        len(data), dtype, np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )


def get_bytes_and_offsets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and row offsets of a string or binary column, treating nulls as empty."""
    filled = column.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data_buffer = filled.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(filled) + 1, 8 * filled.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def get_values_and_offsets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and row offsets of a list column, which must not contain nulls."""
    offsets = column.offsets.to_numpy().astype(np.int64)
    return column.flatten().to_numpy(), offsets - offsets[0]


def binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column backed by the ``values`` buffer. ``offsets`` are in elements, not bytes."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def list_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def iter_slice_bounds(offsets: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Yield consecutive segment ranges, each with at most ``limit`` values or a single oversized segment."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield start, end
        start = end


def rebatch_by_size(
    batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each has at most ``limit`` bytes of text in ``column``, or a single oversized row."""
    for batch in batches:
        for start, end in iter_slice_bounds(
            get_bytes_and_offsets(batch[column])[1], limit
        ):
            yield batch[start:end]


def rebatch_by_group(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by an integer ``key`` so that no group spans batches. Group sizes must be bounded."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_group_start = run_offsets(batch[key].to_numpy())[-2]
        if last_group_start or pending and pending[-1][key][0] != batch[key][0]:
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)
