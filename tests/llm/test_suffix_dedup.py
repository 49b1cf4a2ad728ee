from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from costloom.llm.arrays import get_bytes_and_offsets
from costloom.llm.suffix_dedup import remove_repeated_spans, with_repeated_spans
from costloom.llm.suffix_sort import iter_anchored_segments, find_first_equal_suffixes
from tests.llm.support import make_documents, sort_rows, make_edge_case_rows, prose


def brute_force_spans(texts, window):
    """Yield the repeated byte spans of each text by counting the occurrences of every window."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[start : start + window]
        for data in encoded
        for start in range(len(data) - window + 1)
    )
    for data in encoded:
        mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if counts[data[start : start + window]] > 1:
                mask[start : start + window] = b"x" * window
        yield [match.span() for match in re.finditer(b"x+", mask)]


def assert_equals_brute_force(spark, rows, window, **options):
    actual_df = with_repeated_spans(
        make_documents(spark, rows), window, **options
    ).select("doc_id", "text", "repeated_spans")
    expected = zip(rows, brute_force_spans([text for _, text in rows], window))
    assert sort_rows(
        (*row, list(map(tuple, spans))) for *row, spans in actual_df.collect()
    ) == sort_rows((*row, spans) for row, spans in expected)


@settings(deadline=None, database=None)
@given(st.text("a\x00", min_size=1, max_size=80), st.integers(1, 17))
def test_radix_sort_groups_suffixes_by_fixed_length_prefix(text, depth):
    starts = np.arange(max(len(text) - depth + 1, 0))
    keys = [(start % 2, text[start : start + depth]) for start in starts]
    first_indices = find_first_equal_suffixes(
        np.frombuffer(text.encode(), np.uint8), starts, starts % 2, depth
    )
    assert first_indices.tolist() == [keys.index(key) for key in keys]


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab", max_size=40), max_size=4), st.integers(1, 9))
def test_segments_cover_each_window_once_and_equal_windows_share_anchor(
    texts, anchor_bytes
):
    positions = []
    anchors_by_window = defaultdict(set)
    for block in iter_anchored_segments(
        *get_bytes_and_offsets(pa.array(texts, pa.string())), 9, anchor_bytes
    ):
        for row, offset, count, anchor, is_periodic in zip(*block):
            windows = [
                texts[row][start : start + 9] for start in range(offset, offset + count)
            ]
            assert is_periodic or len(set(windows)) == count
            positions += [(row, start) for start in range(offset, offset + count)]
            for window in windows:
                anchors_by_window[window].add(anchor)
    assert positions == [
        (row, start) for row, text in enumerate(texts) for start in range(len(text) - 8)
    ]
    assert all(len(anchors) == 1 for anchors in anchors_by_window.values())


def test_spans_match_brute_force(spark):
    letters = "".join(random.Random(1).choices("abcdefgh", k=900))
    texts = [
        *(f"{delimiter}{letters[:200]}{delimiter}" for delimiter in "12"),
        *(f"{delimiter}{letters[200:399]}{delimiter}" for delimiter in "34"),
        f"{prose(1, 50)} | {prose(2, 30)} / {prose(1, 50)}",
        "z" * 200,
        "y" * 201,
        "ab" * 20_000,
        # The first two texts would duplicate the third if windows crossed document boundaries.
        letters[400:550],
        letters[550:700],
        letters[400:700],
        prose(9005, 30_000)[32_700:33_100],
    ]
    assert_equals_brute_force(
        spark,
        [*enumerate(texts), *[(50, prose(3, 60))] * 5, *make_edge_case_rows()],
        200,
    )


@pytest.mark.usefixtures("scattered")
def test_partitioned_sort_of_skewed_input_matches_brute_force(spark):
    rng, passage = random.Random(2), prose(4, 4)

    def make_padding():
        return "".join(rng.choices("xyz", k=20))

    rows = list(
        enumerate(
            [
                *(make_padding() + passage + make_padding() for _ in range(60)),
                *[prose(5, 12)] * 30,
            ]
        )
    )
    assert_equals_brute_force(spark, rows, 30, part_windows=64)


def test_removal_respects_utf8_boundaries_and_updates_n_chars_of_changed_texts(spark):
    shared = prose(6, 60)
    # In UTF-8, "é" and "è" share their first byte, and "é" and "ĩ" share their last byte.
    rows = [
        (1, f"one é{shared}é end"),
        (2, f"two ĩ{shared}è fin"),
        (3, shared),
        (4, None),
        (5, ""),
        (6, "alone"),
    ]
    docs = make_documents(spark, rows).withColumns(
        {"n_chars": F.lit(-1), "repeated_spans": F.lit("mine")}
    )
    deduplicated_df = remove_repeated_spans(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    expected = [
        (1, "one  end", 8),
        (2, "two  fin", 8),
        (4, None, -1),
        (5, "", -1),
        (6, "alone", -1),
    ]
    assert (
        sort_rows(deduplicated_df.select("doc_id", "text", "n_chars").collect())
        == expected
    )


def test_empty_input_returns_no_spans(spark):
    assert with_repeated_spans(make_documents(spark, [])).count() == 0
