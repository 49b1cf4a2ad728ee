"""Compressed, random-access file format for token ids, based on directly addressable codes (DACs).

See Brisaboa, Ladra and Navarro, "DACs: Bringing direct access to variable-length codes" (2013).
Each id is replaced by its frequency rank, which is split into 8-bit chunks. Level 0 holds every
token's lowest chunk, level 1 the next chunk of the tokens that have one, and so on. A continuation
bitmap per level marks the tokens with more chunks. The number of set bits before a token's bit is
its position in the next level, and a rank directory provides that count in constant time.

A file starts with ``MAGIC`` and a JSON header, padded to ``HEADER_BYTES``. Little-endian arrays
follow, each padded to a multiple of 8 bytes:

- int64 ``doc_ids``: the first ``unnamed`` documents have null ids, stored as 0
- int64 ``doc_offsets``: each document's token offset, followed by the total token count
- uint32 ``vocabulary``: the token id for each rank
- per level, its uint8 chunks and, except for the last level, its uint64 bitmap in 512-bit blocks
  and its uint32 rank directory (the number of set bits before each block)
"""

from __future__ import annotations

import json
from collections.abc import Buffer, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from costloom.errors import SourceError
from costloom.llm.arrays import lengths_to_offsets

MAGIC = b"TOKDAC01"
HEADER_BYTES = 256

_COUNT_BATCH_TOKENS = 1 << 19
_CHUNK_BITS = 8
_BLOCK_WORDS = 8
_BLOCK_BITS = 64 * _BLOCK_WORDS


class _Level(NamedTuple):
    chunks: np.ndarray
    bitmap: np.ndarray | None = None
    directory: np.ndarray | None = None

    def goes_on(self, positions: np.ndarray) -> np.ndarray:
        return (
            self.bitmap.view(np.uint8)[positions >> 3] >> (positions & 7) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position using one directory lookup and a popcount within the block."""
        block, bit_offsets = np.divmod(positions, _BLOCK_BITS)
        words = self.bitmap.reshape(-1, _BLOCK_WORDS)[block]
        mask_widths = np.clip(
            bit_offsets[:, None] - 64 * np.arange(_BLOCK_WORDS), 0, 64
        ).astype(np.uint64)
        masked_words = np.where(
            mask_widths == 64, words, words & ((np.uint64(1) << (mask_widths & 63)) - 1)
        )
        return self.directory[block] + np.bitwise_count(masked_words).sum(
            axis=1, dtype=np.int64
        )


def _split_into_levels(ranks: np.ndarray) -> Iterator[_Level]:
    while (has_next_chunk := ranks >= 1 << _CHUNK_BITS).any():
        bitmap = np.zeros((len(ranks) // _BLOCK_BITS + 1) * _BLOCK_WORDS, "<u8")
        packed = np.packbits(has_next_chunk, bitorder="little")
        bitmap.view(np.uint8)[: len(packed)] = packed
        block_popcounts = (
            np.bitwise_count(bitmap)
            .reshape(-1, _BLOCK_WORDS)
            .sum(axis=1, dtype=np.int64)
        )
        yield _Level(
            ranks.astype(np.uint8),
            bitmap,
            lengths_to_offsets(block_popcounts)[:-1].astype("<u4"),
        )
        ranks = ranks.compress(has_next_chunk) >> _CHUNK_BITS
    yield _Level(ranks.astype(np.uint8))


def serialise_shard(
    doc_ids: pa.Array,
    doc_offsets: np.ndarray,
    token_ids: np.ndarray,
    part: int,
    before: int,
) -> bytes:
    """Serialise a shard starting at token offset ``before`` in partition ``part``. Null doc ids must come first."""
    n_bins = int(token_ids.max()) + 1
    frequency = sum(
        np.bincount(batch, minlength=n_bins)
        for batch in np.array_split(
            token_ids, len(token_ids) // _COUNT_BATCH_TOKENS + 1
        )
    )
    vocabulary = np.argsort(-frequency, kind="stable")[: np.count_nonzero(frequency)]
    rank_by_id = np.zeros(
        n_bins, np.min_scalar_type(max(len(vocabulary), 1 << _CHUNK_BITS))
    )
    rank_by_id[vocabulary] = np.arange(len(vocabulary))
    levels = list(_split_into_levels(rank_by_id[token_ids]))
    header = {
        "part": part,
        "before": before,
        "documents": len(doc_ids),
        "unnamed": doc_ids.null_count,
        "last_doc_id": doc_ids[-1].as_py(),
        "vocabulary": len(vocabulary),
        "levels": [len(level.chunks) for level in levels],
    }
    sections = [
        doc_ids.fill_null(0).to_numpy().astype("<i8"),
        doc_offsets.astype("<i8"),
        vocabulary.astype("<u4"),
    ]
    sections += [
        section for level in levels for section in level if section is not None
    ]
    body = (section.tobytes() + bytes(-section.nbytes % 8) for section in sections)
    return b"".join([(MAGIC + json.dumps(header).encode()).ljust(HEADER_BYTES), *body])


class TokenShard:
    """Zero-copy shard reader over bytes or a memory map. Only the requested tokens are decoded."""

    def __init__(self, content: Buffer):
        content = memoryview(content)
        if bytes(content[: len(MAGIC)]) != MAGIC or content.nbytes < HEADER_BYTES:
            raise SourceError("This is no token file")
        header = json.loads(bytes(content[len(MAGIC) : HEADER_BYTES]))
        byte_offset = HEADER_BYTES

        def read_section(dtype: str, count: int) -> np.ndarray:
            nonlocal byte_offset
            if byte_offset + count * np.dtype(dtype).itemsize > content.nbytes:
                raise SourceError("The token file is cut off")
            values = np.frombuffer(content, dtype, count, byte_offset)
            byte_offset += values.nbytes + -values.nbytes % 8
            return values

        self.part, self.before = header["part"], header["before"]
        n_docs = header["documents"]
        self.doc_ids = pa.array(
            read_section("<i8", n_docs), mask=np.arange(n_docs) < header["unnamed"]
        )
        self.doc_offsets = read_section("<i8", n_docs + 1)
        self._vocabulary = read_section("<u4", header["vocabulary"])
        self._levels = []
        for size in header["levels"][:-1]:
            n_blocks = size // _BLOCK_BITS + 1
            self._levels.append(
                _Level(
                    read_section("u1", size),
                    read_section("<u8", n_blocks * _BLOCK_WORDS),
                    read_section("<u4", n_blocks),
                )
            )
        self._levels.append(_Level(read_section("u1", header["levels"][-1])))

    def __len__(self) -> int:
        return len(self._levels[0].chunks)

    def at(self, positions: np.ndarray | list[int]) -> np.ndarray:
        """Return the token ids at ``positions``, in constant time per position."""
        positions = np.asarray(positions, np.int64)
        if ((positions < 0) | (positions >= len(self))).any():
            raise IndexError(f"The file has {len(self)} tokens")
        return self._vocabulary[self._ranks_at(0, positions)]

    def between(self, start: int, end: int) -> np.ndarray:
        """Return the token ids in ``[start, end)``. Their chunks are contiguous, so each level needs one lookup."""
        if not 0 <= start <= end <= len(self):
            raise IndexError(f"The file has {len(self)} tokens")
        return self._vocabulary.take(self._ranks_between(0, start, end))

    def _ranks_at(self, depth: int, positions: np.ndarray) -> np.ndarray:
        level = self._levels[depth]
        ranks = level.chunks[positions].astype(np.int64)
        if level.bitmap is not None:
            has_next_chunk = level.goes_on(positions)
            ranks[has_next_chunk] |= (
                self._ranks_at(depth + 1, level.rank(positions[has_next_chunk]))
                << _CHUNK_BITS
            )
        return ranks

    def _ranks_between(self, depth: int, start: int, end: int) -> np.ndarray:
        level = self._levels[depth]
        ranks = level.chunks[start:end].astype(np.int64)
        if level.bitmap is not None:
            bits = np.unpackbits(
                level.bitmap.view(np.uint8)[start >> 3 : (end >> 3) + 1],
                bitorder="little",
            )
            continuation_indices = np.flatnonzero(
                bits[start & 7 :][: end - start].view(bool)
            )
            ranks[continuation_indices] |= (
                self._ranks_between(depth + 1, *level.rank(np.array([start, end])))
                << _CHUNK_BITS
            )
        return ranks
