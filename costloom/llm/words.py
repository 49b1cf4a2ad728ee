"""Vectorised 64-bit hashing of lower-cased words and word n-grams."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from costloom.llm.arrays import (
    get_bytes_and_offsets,
    read_int64_windows,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
    find_true_runs,
)

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST_MIX, _SECOND_MIX = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to uint64 values."""
    values = (values ^ (values >> 30)) * _FIRST_MIX
    values = (values ^ (values >> 27)) * _SECOND_MIX
    return values ^ (values >> 31)


def odd_multipliers(count: int) -> np.ndarray:
    """Return deterministic pseudorandom odd numbers. Multiplying by any of them permutes the 64-bit integers."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64) * _GOLDEN) | 1


def between_spaces(data: np.ndarray) -> np.ndarray:
    """Return a mask of all bytes except ASCII whitespace."""
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


def letters_and_digits(data: np.ndarray) -> np.ndarray:
    """Return a byte mask of a-z, 0-9 and non-ASCII characters outside the common punctuation blocks."""
    mask = (
        (data >= 0x80)
        | ((data >= ord("a")) & (data <= ord("z")))
        | ((data >= ord("0")) & (data <= ord("9")))
    )
    latin_punct = np.flatnonzero(data == 0xC2)  # U+0080 to U+00BF
    wide_punct = np.flatnonzero((data | 1) == 0xE3)
    wide_punct = wide_punct[
        data[wide_punct + 1] == 0x80
    ]  # U+2000 to U+203F and U+3000 to U+303F
    mask[
        np.concatenate(
            [latin_punct, latin_punct + 1, wide_punct, wide_punct + 1, wide_punct + 2]
        )
    ] = False
    return mask


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash byte ranges, eight bytes at a time."""
    blocks = read_int64_windows(data, "<u8")
    lengths = ends - starts
    hashes = (blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]) + lengths.view(
        np.uint64
    ) * _GOLDEN
    long_spans = np.flatnonzero(lengths > 8)
    n_extra_blocks = (lengths[long_spans] - 1) >> 3
    block_indices = concat_ranges(1, n_extra_blocks)
    byte_offsets = np.repeat(starts[long_spans], n_extra_blocks) + 8 * block_indices
    content = (
        blocks[byte_offsets]
        & _LOW_BYTE_MASKS[
            np.minimum(np.repeat(ends[long_spans], n_extra_blocks) - byte_offsets, 8)
        ]
    )
    hashes[long_spans] += segment_sums(
        mix64(content + block_indices.view(np.uint64) * _GOLDEN),
        lengths_to_offsets(n_extra_blocks),
    )
    return mix64(hashes)


def word_hashes(
    texts: pa.Array, is_word_byte: Callable[[np.ndarray], np.ndarray] = between_spaces
) -> tuple[np.ndarray, np.ndarray]:
    """Return all word hashes in order and each text's offset into them. ``is_word_byte`` flags the bytes of words."""
    data, offsets = get_bytes_and_offsets(pc.utf8_lower(texts))
    starts, ends = find_true_runs(is_word_byte(data), offsets)
    return span_hashes(data, starts, ends), np.searchsorted(starts, offsets)


def ngram_hashes(
    words: np.ndarray, offsets: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all ``size``-word n-grams and each text's offset into them.

    A text with fewer than ``size`` words yields one n-gram of all its words; a text without words yields none.
    """
    lengths = np.diff(offsets)
    ngram_counts = np.maximum(lengths - size + 1, np.minimum(lengths, 1))
    padded = np.zeros(len(words) + size * len(offsets), np.uint64)
    padded_starts = offsets[:-1] + size * np.arange(len(lengths))
    padded[concat_ranges(padded_starts, lengths)] = words
    hashes = np.zeros(len(padded) - size, np.uint64)
    for position in range(size):
        hashes *= _GOLDEN
        hashes += padded[position : position + len(hashes)]
    return mix64(
        hashes[concat_ranges(padded_starts, ngram_counts)]
    ), lengths_to_offsets(ngram_counts)
