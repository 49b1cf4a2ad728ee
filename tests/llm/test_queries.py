"""Test the built-in queries on the sample tables against Python or SQL reference implementations."""

from __future__ import annotations

import hashlib
import html
import re
import zlib
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
import sentencepiece

from costloom.llm import queries, queries_sql
from tests.llm import test_jaccard_join, test_line_dedup, test_suffix_dedup
from tests.llm.support import sort_rows
from tests.support import assert_matches_sql, get_data_dir


def table(folder, name, *columns):
    return sorted(
        zip(
            *pq.read_table(f"{folder}/{name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


@pytest.fixture(scope="module")
def small() -> str:
    return get_data_dir("sf0.001")


@pytest.fixture(scope="module")
def docs(small):
    return table(small, "documents", "doc_id", "text")


def test_near_duplicate_classes(spark, small, docs):
    assert sort_rows(
        queries.near_duplicate_classes(spark, small).collect()
    ) == test_jaccard_join.brute_force(docs)


def test_quality_scores_meet_recall_thresholds_on_held_out_labels(spark, folder):
    scores = {
        row.doc_id: row for row in queries.quality_scores(spark, folder).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, row in scores.items()
    )
    labels = [
        (scores[doc_id], label)
        for doc_id, label in table(folder, "labels", "doc_id", "quality")
    ]
    for target, min_recall in ((1, 0.97), (0, 0.9)):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row, label in labels
                    if row.held_out and label == target
                ]
            )
            >= min_recall
        )


def test_quality_rule_verdicts(spark, folder):
    assert_matches_sql(
        queries.quality_rule_verdicts(spark, folder),
        queries_sql.RULE_RESULTS_SQL,
        folder,
    )


def test_benchmark_contamination(spark, small, docs):
    def normalise_text(text):
        return " ".join(re.findall(r"\w+", text.lower()))

    items = [
        normalise_text(text) for _, text in table(small, "benchmark", "item_id", "text")
    ]
    expected = [
        (doc_id, sum(map(normalise_text(text).__contains__, items)))
        for doc_id, text in docs
    ]
    actual_df = queries.benchmark_contamination(spark, small).select(
        "doc_id", "n_items"
    )
    assert sort_rows(actual_df.collect()) == sort_rows(expected) and any(
        count for _, count in expected
    )


def test_page_main_texts(spark, folder):
    def extract_article_text(page):
        blocks = re.split(
            "<p>|</h1>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
                    for block in blocks
                ),
            )
        )

    expected = [
        (*key, text := extract_article_text(page), len(text))
        for *key, page in table(folder, "pages", "page_id", "url", "html")
    ]
    assert sort_rows(queries.page_main_texts(spark, folder).collect()) == sort_rows(
        expected
    )


def test_repeated_window_removal(spark, small, docs):
    expected = []
    for (doc_id, text), spans in zip(
        docs, test_suffix_dedup.brute_force_spans([text for _, text in docs], 200)
    ):
        deduplicated = bytearray(text.encode())
        n_bytes = len(text.encode())
        for start, end in reversed(spans):
            del deduplicated[start:end]
        expected.append(
            (
                doc_id,
                n_bytes,
                n_bytes - len(deduplicated),
                len(spans),
                hashlib.sha256(deduplicated).hexdigest(),
            )
        )
    assert sort_rows(
        queries.repeated_window_removal(spark, small).collect()
    ) == sort_rows(expected)


def test_repeated_line_removal(spark, small, docs):
    actual_df = queries.repeated_line_removal(spark, small).select("doc_id", "text")
    assert sort_rows(actual_df.collect()) == sort_rows(
        test_line_dedup.brute_force(docs)
    )
