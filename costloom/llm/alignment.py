"""Smith-Waterman local alignment of word sequences, vectorised over batches of pairs."""

from __future__ import annotations

import numpy as np

# Scores for a matching word, a substituted word, and an inserted or deleted word.
MATCH, MISMATCH, GAP = 2, -1, -1

# Each cell packs its alignment's start column into this many low bits and its score into the high bits.
_ORIGIN_BITS = 32


def compute_score_upper_bounds(items: np.ndarray, passages: np.ndarray) -> np.ndarray:
    """Return a cheap upper bound on the ``compute_local_alignments`` score for each pair of rows.

    The bound is the passage's maximum subarray score when any word present in the item counts as a match.
    """
    match_mask = np.zeros(passages.shape, bool)
    for words in items.T:
        match_mask |= passages == words[:, None]
    prefix_sums = np.cumsum(np.where(match_mask, MATCH, max(MISMATCH, GAP)), axis=1)
    return (
        prefix_sums - np.minimum.accumulate(np.minimum(prefix_sums, 0), axis=1)
    ).max(axis=1)


def compute_local_alignments(
    items: np.ndarray, passages: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Align ``items`` with ``passages`` row by row, returning the best scores and their passage start and end offsets.

    Only one row of the scoring matrix is kept in memory. With a linear gap penalty, gaps along a row
    reduce to a cumulative maximum, so the whole row is computed for all pairs at once.
    """
    num_pairs, passage_length = passages.shape
    match, mismatch, gap = (
        np.int64(score) << _ORIGIN_BITS for score in (MATCH, MISMATCH, GAP)
    )
    zero_score_row = np.arange(passage_length + 1)
    gap_penalties = zero_score_row * gap
    row = np.tile(zero_score_row, (num_pairs, 1))
    best = np.zeros(num_pairs, np.int64)
    ends = np.zeros(num_pairs, np.int64)
    pair_indices = np.arange(num_pairs)
    for words in items.T:
        diagonal = row[:, :-1] + np.where(passages == words[:, None], match, mismatch)
        row += gap
        np.maximum(row[:, 1:], diagonal, out=row[:, 1:])
        np.maximum(row, zero_score_row, out=row)
        row -= gap_penalties
        np.maximum.accumulate(row, axis=1, out=row)
        row += gap_penalties
        best_columns = row.argmax(axis=1)
        improved = (
            row[pair_indices, best_columns] >> _ORIGIN_BITS > best >> _ORIGIN_BITS
        )
        best[improved], ends[improved] = (
            row[pair_indices, best_columns][improved],
            best_columns[improved],
        )
    return best >> _ORIGIN_BITS, best & (1 << _ORIGIN_BITS) - 1, ends
