from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from costloom.llm import arrays, words

texts = st.lists(st.none() | st.text("abAé \n\x00", max_size=40), max_size=6)


def assert_same_partition(hashes, values):
    """Assert that two hashes are equal if and only if their values are equal."""
    assert len(hashes) == len(values)
    assert len(set(zip(hashes, values))) == len(set(hashes)) == len(set(values))


@settings(deadline=None, database=None)
@given(texts)
def test_word_and_ngram_hashes_match_iff_values_match(rows):
    tokenised = [re.findall(r"[^ \t-\r]+", (text or "").lower()) for text in rows]
    hashes, offsets = words.word_hashes(pa.array(["cut off", *rows], pa.string())[1:])
    assert np.diff(offsets).tolist() == list(map(len, tokenised))
    assert_same_partition(hashes, [word for row in tokenised for word in row])
    ngrams = [
        tuple(row[start : start + 3])
        for row in tokenised
        if row
        for start in range(max(len(row) - 2, 1))
    ]
    assert_same_partition(words.ngram_hashes(hashes, offsets, 3)[0], ngrams)


def test_long_word_hashes_depend_on_every_byte_and_block_order():
    long_words = [
        "x" * 30,
        "x" * 31,
        "x" * 29 + "y",
        "x" * 8 + "a" * 8 + "b" * 8,
        "x" * 8 + "b" * 8 + "a" * 8,
    ]
    assert len(set(words.word_hashes(pa.array(long_words))[0])) == len(long_words)


def test_splits_words_on_ascii_and_multibyte_punctuation():
    hashes, offsets = words.word_hashes(
        pa.array(["«Été»—it’s A-1。語", "été it s a 1 語"]), words.letters_and_digits
    )
    assert offsets.tolist() == [0, 6, 12]
    assert hashes[:6].tolist() == hashes[6:].tolist()


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 4), max_size=30), st.integers(1, 5))
def test_rebatch_by_group_never_splits_a_group(keys, batch_size):
    keys.sort()
    batches = [
        pa.record_batch({"key": keys[start : start + batch_size]})
        for start in range(0, len(keys), batch_size)
    ]
    rebatched = [
        batch["key"].to_pylist()
        for batch in arrays.rebatch_by_group(iter(batches), "key")
    ]
    assert [key for batch in rebatched for key in batch] == keys
    assert sum(len(set(batch)) for batch in rebatched) == len(set(keys))


def test_rebatch_by_size_limits_batches_without_splitting_long_text():
    batch = pa.record_batch({"text": ["abc", None, "de", "x" * 9, "", "fghij"]})
    rebatched = [
        chunk["text"].to_pylist()
        for chunk in arrays.rebatch_by_size(iter([batch]), "text", 5)
    ]
    assert rebatched == [["abc", None, "de"], ["x" * 9], ["", "fghij"]]
