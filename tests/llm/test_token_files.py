from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from costloom.errors import SourceError
from costloom.llm.token_shard import TokenShard, serialise_shard
from tests.llm.support import prose


def make_shard_bytes(token_ids: np.ndarray) -> bytes:
    return serialise_shard(
        pa.array([1]),
        np.array([0, len(token_ids)]),
        token_ids.astype("<u4"),
        part=0,
        before=0,
    )


@pytest.mark.parametrize(
    "count, vocabulary",
    [(1, 1), (512, 256), (1024, 700), (1537, 700), (200_000, 100_000)],
)
def test_random_access_and_range_reads_with_one_to_three_encoding_levels(
    count, vocabulary
):
    rng = np.random.default_rng(count)
    token_ids = rng.integers(0, vocabulary, count) * 3
    shard = TokenShard(make_shard_bytes(token_ids))
    positions = rng.permutation(count)
    assert np.array_equal(shard.at(positions), token_ids[positions])
    for start, end in [
        (0, count),
        (count, count),
        *np.sort(rng.integers(0, count + 1, (20, 2))),
    ]:
        assert np.array_equal(shard.between(start, end), token_ids[start:end])
    with pytest.raises(IndexError):
        shard.at([count])


def test_frequent_tokens_are_encoded_in_one_byte():
    token_ids = 50_000 - np.random.default_rng(0).zipf(1.3, 200_000) % 50_000
    assert len(make_shard_bytes(token_ids)) < 1.7 * len(token_ids)


def test_rejects_wrong_format_and_truncated_files():
    # Synthetic files, deliberately corrupted for this test.
    for content in (b"PAR1" * 100, make_shard_bytes(np.arange(1000))[:-100]):
        with pytest.raises(SourceError):
            TokenShard(content)
