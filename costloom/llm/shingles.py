"""Word shingle sets, MinHash sketches and vectorised pairwise comparisons of both."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa

from costloom.llm.arrays import offsets_to_parent_indices
from costloom.llm.words import ngram_hashes, mix64, odd_multipliers, word_hashes

# MinHash signature length. Two sets match on each token with probability equal to their Jaccard similarity.
NUM_MINHASH_TOKENS = 128

# Wide enough that token collisions between unrelated sets are rare, even among tens of billions.
TOKEN_BYTES = 5

# Number of bits kept per token in a b-bit sketch.
_SKETCH_BITS = 4

_PERMUTATIONS = odd_multipliers(NUM_MINHASH_TOKENS)[:, None]
_SHINGLE_BATCH_SIZE = 512
_ROW_BATCH_SIZE = 16
_COLUMN_BATCH_SIZE = 1 << 13


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's shingles of ``size`` lower-cased words."""
    ngrams, offsets = ngram_hashes(*word_hashes(texts), size)
    sorted_shingles = (
        np.sort(shingles) for shingles in np.split(ngrams, offsets[1:-1])
    )
    return [
        np.concatenate([row[:1], row[1:][row[1:] != row[:-1]]])
        for row in sorted_shingles
    ]


def fingerprints(sets: list[np.ndarray]) -> pa.Array:
    """Return a 128-bit digest of each set, or null for an empty set."""
    return pa.array(
        [
            hashlib.blake2b(row, digest_size=16).digest() if len(row) else None
            for row in sets
        ],
        pa.binary(),
    )


def minhash_tokens(sets: list[np.ndarray]) -> np.ndarray:
    """Return the MinHash signatures as a byte array of shape (set, token, byte)."""
    min_hashes = np.full((len(sets), NUM_MINHASH_TOKENS), np.iinfo(np.uint64).max)
    for row, shingles in zip(min_hashes, sets):
        for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
            np.minimum(
                row,
                (_PERMUTATIONS * shingles[start : start + _SHINGLE_BATCH_SIZE]).min(
                    axis=1
                ),
                out=row,
            )
    return np.ascontiguousarray(
        mix64(min_hashes)
        .view(np.uint8)
        .reshape(len(sets), NUM_MINHASH_TOKENS, 8)[:, :, :TOKEN_BYTES]
    )


def b_bit_sketches(tokens: np.ndarray) -> np.ndarray:
    """Pack ``_SKETCH_BITS`` bits of each token into bit planes of shape (set, bit, block of 64 tokens)."""
    bits = tokens[:, None, :, 0] >> np.arange(_SKETCH_BITS, dtype=np.uint8)[:, None] & 1
    return np.ascontiguousarray(np.packbits(bits, axis=2)).view(np.uint64)


def count_matching_tokens(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the tokens whose retained bits match, for every pair of left and right b-bit sketches."""
    shape = -1, _SKETCH_BITS, NUM_MINHASH_TOKENS // 64
    left, right = (
        np.ascontiguousarray(side.reshape(shape).transpose(1, 2, 0))
        for side in (left, right)
    )
    match_counts = np.empty((left.shape[-1], right.shape[-1]), np.int16)
    for start in range(0, len(match_counts), _ROW_BATCH_SIZE):
        rows = slice(start, start + _ROW_BATCH_SIZE)
        mismatch_bits = np.bitwise_or.reduce(
            left[:, :, rows, None] ^ right[:, :, None, :]
        )
        match_counts[rows] = NUM_MINHASH_TOKENS - np.bitwise_count(mismatch_bits).sum(
            axis=0, dtype=np.int16
        )
    return match_counts


def compute_intersection_sizes(
    values: np.ndarray, offsets: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the exact intersection size for every pair of ``left`` and ``right`` sets.

    Sizes are computed as a product of incidence matrices. Values that occur in only one set are
    dropped first, so the result for a set paired with itself is not meaningful.
    """
    _, columns, counts = np.unique(values, return_inverse=True, return_counts=True)
    is_shared = counts > 1
    rows = offsets_to_parent_indices(offsets)[is_shared[columns]]
    columns = (np.cumsum(is_shared) - 1)[columns[is_shared[columns]]]
    sizes = np.zeros((len(left), len(right)))
    n_columns = int(is_shared.sum())
    for start in range(0, n_columns, _COLUMN_BATCH_SIZE):
        incidence = np.zeros(
            (len(offsets) - 1, min(_COLUMN_BATCH_SIZE, n_columns - start)), np.float32
        )
        in_batch = (columns >= start) & (columns < start + _COLUMN_BATCH_SIZE)
        incidence[rows[in_batch], columns[in_batch] - start] = 1
        sizes += incidence[left] @ incidence[right].T
    return sizes
