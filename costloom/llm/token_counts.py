"""Count tokens under a unigram language model, memoising Viterbi results in a prefix trie.

The best segmentation of a prefix does not depend on what follows it. Each task therefore inserts its
distinct pre-tokens into a trie whose nodes hold the forward score and token count of their prefix.
Only the characters beyond a pre-token's longest cached prefix need scoring, and a text's count is
the sum of the counts at its pre-tokens' terminal nodes. The tokens are never materialised.
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costloom.llm import arrays
from costloom.llm.documents import sanitise_text
from costloom.llm.runtime import Batches, batch_column

# A task resets its trie once it exceeds this many nodes (about 120 bytes each).
MAX_TRIE_NODES = 1_300_000

_COUNT_BATCH_BYTES = 1 << 23
_COUNT_COLUMN_TYPES = {
    "n_pretokens": "long",
    "n_tokens": "long",
    "log_probability": "double",
}

# SentencePiece's space marker, and its penalty for an unknown character relative to the rarest piece.
_SPACE_MARK = "▁"
_UNKNOWN_PENALTY = 10.0

_CODE_POINT_BITS = 21

# Maximum cached prefix length. Longer prefixes are scored as usual but rarely recur, so their edges are not stored.
_SHARED_DEPTH = 64


@dataclass(frozen=True)
class UnigramModel:
    """Log-probabilities by piece. An unknown character counts as one token, or one per byte with ``byte_fallback``."""

    pieces: Mapping[str, float]
    byte_fallback: bool = True

    @classmethod
    def from_sentencepiece(cls, path: str) -> UnigramModel:
        """Load a SentencePiece model.

        A BPE model has no probabilities, only pieces ranked by frequency. Their probabilities are
        estimated with Zipf's law, so the resulting counts only approximate the BPE counts.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        piece_ids = [
            i
            for i in range(model.get_piece_size())
            if not any(check(i) for check in special_checks)
        ]
        scores = [model.get_score(i) for i in piece_ids]
        if all(score.is_integer() for score in scores):
            harmonic_sum = sum(1 / rank for rank in range(1, len(piece_ids) + 1))
            scores = [
                -math.log(rank * harmonic_sum) for rank in range(1, len(piece_ids) + 1)
            ]
        pieces = {
            model.id_to_piece(i).replace(_SPACE_MARK, " "): score
            for i, score in zip(piece_ids, scores)
        }
        return cls(pieces, any(map(model.is_byte, range(model.get_piece_size()))))

    @cached_property
    def endings(self) -> dict[str, float]:
        """Piece scores, plus -inf for all other piece suffixes, so a backward search can stop at the first miss."""
        suffixes = {
            piece[start:]: -math.inf
            for piece in self.pieces
            for start in range(1, len(piece))
        }
        return suffixes | dict(self.pieces)

    @cached_property
    def unknown_score(self) -> float:
        return min(self.pieces.values(), default=0.0) - _UNKNOWN_PENALTY


class PrefixTrie:
    """Character trie of pre-tokens. Node 0 is the empty prefix; ``scores`` and ``counts`` are indexed by node."""

    def __init__(self, model: UnigramModel):
        self._model = model
        self._children: dict[int, int] = {}
        self.scores = array("d", [0.0])
        self.counts = array("q", [0])

    def __len__(self) -> int:
        return len(self.counts)

    def insert(self, pretoken: str) -> int:
        """Insert a pre-token, score any new nodes and return its terminal node."""
        children, node, path = self._children, 0, [0]
        for character in pretoken:
            edge = node << _CODE_POINT_BITS | ord(character)
            node = children.get(edge)
            if node is None:
                node = len(self.counts)
                if len(path) <= _SHARED_DEPTH:
                    children[edge] = node
                self._score_next(pretoken, path)
            path.append(node)
        return node

    def _score_next(self, pretoken: str, path: list[int]) -> None:
        """Run one Viterbi step to score the next node after ``path``. Ties resolve to the longest final piece."""
        model = self._model
        endings = self._model.endings
        scores = self.scores
        end = len(path)
        best_score = -math.inf
        predecessor = path[-1]
        n_tokens = 1
        if pretoken[end - 1] not in model.pieces:
            best_score = scores[predecessor] + model.unknown_score
            n_tokens = len(pretoken[end - 1].encode()) if model.byte_fallback else 1
        for start in range(end - 1, -1, -1):
            score = endings.get(pretoken[start:end])
            if score is None:
                break
            score += scores[path[start]]
            if score >= best_score:
                best_score = score
                predecessor = path[start]
                n_tokens = 1
        scores.append(best_score)
        self.counts.append(self.counts[predecessor] + n_tokens)


def with_token_counts(
    docs: DataFrame, model: UnigramModel, trie_nodes: int = MAX_TRIE_NODES
) -> DataFrame:
    """Add ``n_pretokens``, plus ``n_tokens`` and ``log_probability`` for each text's most likely segmentation.

    The text is prefixed with a space but not otherwise normalised. A pre-token is a newline, or
    a run of spaces plus the other characters that follow it. Null or empty texts have counts of 0.
    Rows are counted independently, regardless of id, and no shuffle is needed.
    """
    spark = docs.sparkSession
    text = F.concat(
        F.lit(" "), F.replace(sanitise_text(), F.lit(_SPACE_MARK), F.lit(" "))
    )
    counts = batch_column(
        spark,
        partial(
            _count_token_batches,
            model=spark.sparkContext.broadcast(model),
            trie_nodes=trie_nodes,
        ),
        ", ".join(
            f"{name} {data_type}" for name, data_type in _COUNT_COLUMN_TYPES.items()
        ),
        F.when(F.col("text") != "", text).alias("text"),
    )
    return (
        docs.drop(*_COUNT_COLUMN_TYPES)
        .select(F.struct("*").alias("row"), counts.alias("counts"))
        .select("row.*", "counts.*")
    )


def _pretoken_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    is_space = data == ord(" ")
    is_newline = data == ord("\n")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        (is_space[1:] > is_space[:-1]) | is_newline[1:] | is_newline[:-1]
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _count_text_tokens(texts: pa.Array, trie: PrefixTrie) -> pa.StructArray:
    data, text_offsets = arrays.get_bytes_and_offsets(texts)
    offsets = _pretoken_offsets(data, text_offsets)
    pretokens = arrays.binary_column(data, offsets).dictionary_encode()
    distinct_pretokens = pretokens.dictionary.cast(pa.string())
    # Insert in sorted order for cache locality: consecutive pre-tokens traverse the same nodes.
    order = pc.sort_indices(distinct_pretokens).to_numpy()
    terminals = np.empty(len(distinct_pretokens), np.int64)
    terminals[order] = [
        trie.insert(pretoken)
        for pretoken in distinct_pretokens.take(order).to_numpy(zero_copy_only=False)
    ]
    dict_indices = pretokens.indices.to_numpy()
    bounds = np.searchsorted(offsets, text_offsets)
    sums = (
        arrays.segment_sums(np.asarray(values)[terminals][dict_indices], bounds)
        for values in (trie.counts, trie.scores)
    )
    return pa.StructArray.from_arrays(
        [np.diff(bounds), *sums], list(_COUNT_COLUMN_TYPES)
    )


def _count_token_batches(
    batches: Batches, model: Broadcast[UnigramModel], trie_nodes: int
) -> Iterator[pa.Array]:
    trie = PrefixTrie(model.value)
    for batch in arrays.rebatch_by_size(batches, "text", _COUNT_BATCH_BYTES):
        if len(trie) > trie_nodes:
            trie = PrefixTrie(model.value)
        yield _count_text_tokens(batch["text"], trie)
