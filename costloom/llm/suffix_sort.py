"""Task-local stages of the suffix sort: bucketing by anchor (minimizer) and radix sorting within each bucket."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from costloom.llm.arrays import read_int64_windows
from costloom.llm.words import odd_multipliers

# Scan windows in blocks so that their hashes stay in the CPU cache.
_WINDOWS_PER_BLOCK = 1 << 15

_MULTIPLIERS = odd_multipliers(64)


class Segments(NamedTuple):
    """Runs of consecutive windows within a text that share the same anchor."""

    row: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    # True if the anchor occurs more than once, so the segment may contain duplicate windows.
    periodic: np.ndarray


def _doubling_steps(width: int) -> Iterator[int]:
    """Yield the shifts that grow a sliding-window aggregate from 1 to ``width`` positions by doubling."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        yield step
        covered += step


def _hashes_and_minima(
    block: np.ndarray, window: int, anchor_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each substring of length ``anchor_bytes`` and the minimum hash in each window."""
    hashes = block.astype(np.uint64) + 1
    for multiplier, step in zip(_MULTIPLIERS, _doubling_steps(anchor_bytes)):
        hashes = hashes[:-step] * multiplier + hashes[step:]
    hashes *= _MULTIPLIERS[-1]
    minima = hashes
    for step in _doubling_steps(window - anchor_bytes + 1):
        minima = np.minimum(minima[:-step], minima[step:])
    return hashes, minima


def iter_anchored_segments(
    data: np.ndarray, offsets: np.ndarray, window: int, anchor_bytes: int
) -> Iterator[Segments]:
    """Group the sliding windows of each text into segments by anchor.

    A window's anchor is the minimum hash of its substrings of length ``anchor_bytes``. It depends only
    on the window's bytes, so identical windows always share an anchor and adjacent windows usually do.
    """
    text_bounds = np.sort(np.concatenate([offsets, offsets - window + 1]))
    for block_start in range(0, len(data) - window + 1, _WINDOWS_PER_BLOCK):
        hashes, anchors = _hashes_and_minima(
            data[block_start : block_start + _WINDOWS_PER_BLOCK + window - 1],
            window,
            anchor_bytes,
        )
        n_windows = len(anchors)
        is_boundary = np.ones(n_windows + 1, bool)
        np.not_equal(anchors[1:], anchors[:-1], out=is_boundary[1:-1])
        is_boundary[
            text_bounds[
                slice(
                    *np.searchsorted(
                        text_bounds, [block_start, block_start + n_windows]
                    )
                )
            ]
            - block_start
        ] = True
        bounds = np.flatnonzero(is_boundary)
        starts = bounds[:-1]
        # An anchor recurs if it is about to slide out of the window but the next window still has it.
        recurrences = np.flatnonzero((hashes[:n_windows] == anchors) > is_boundary[1:])
        periodic = np.diff(np.searchsorted(recurrences, bounds)) > 0
        row = np.searchsorted(offsets, starts + block_start, "right") - 1
        within_text = starts + block_start + window <= offsets[row + 1]
        columns = (
            row,
            starts + block_start - offsets[row],
            np.diff(bounds),
            anchors[starts].view(np.int64),
            periodic,
        )
        yield Segments(*(column[within_text] for column in columns))


def find_first_equal_suffixes(
    data: np.ndarray, starts: np.ndarray, buckets: np.ndarray, depth: int
) -> np.ndarray:
    """For each suffix, return the index of the first suffix in its bucket with the same ``depth``-byte prefix.

    Uses an MSD radix sort that stops at ``depth``. Each pass sorts and splits the active groups by
    their next few bytes, then drops singleton groups. ``starts`` must be in ascending order, and
    ``buckets`` must be small non-negative integers.
    """
    digit_bytes = (64 - int(max(len(starts), buckets.max(initial=1))).bit_length()) // 8
    digits = read_int64_windows(data, ">u8").astype(np.uint64) >> 8 * (8 - digit_bytes)
    active_starts = starts
    group_ids = buckets.astype(np.uint64)
    for sorted_bytes in range(0, depth, digit_bytes):
        keys = (group_ids << 8 * digit_bytes) | digits[sorted_bytes:].take(
            active_starts
        )
        if sorted_bytes + digit_bytes > depth:
            keys >>= 8 * (sorted_bytes + digit_bytes - depth)
        order = np.argsort(keys, kind="stable")
        keys = keys.take(order)
        is_group_start = np.ones(len(keys) + 1, bool)
        np.not_equal(keys[1:], keys[:-1], out=is_group_start[1:-1])
        has_duplicate = ~(is_group_start[:-1] & is_group_start[1:])
        active_starts = active_starts.take(order[has_duplicate])
        is_group_start = is_group_start[:-1][has_duplicate]
        group_ids = np.cumsum(is_group_start, dtype=np.uint64)
    duplicate_indices = np.searchsorted(starts, active_starts)
    first_indices = np.arange(len(starts))
    first_indices[duplicate_indices] = duplicate_indices[is_group_start][group_ids - 1]
    return first_indices
