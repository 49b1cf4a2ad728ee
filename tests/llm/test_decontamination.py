from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from costloom.llm import decontamination
from costloom.llm.alignment import (
    GAP,
    MATCH,
    MISMATCH,
    compute_local_alignments,
    compute_score_upper_bounds,
)
from costloom.llm.decontamination import (
    MatchSettings,
    drop_contaminated,
    with_benchmark_matches,
)
from costloom.llm.runtime import map_batches
from costloom.operators import joins
from costloom.operators.frames import create_literal_df
from tests.llm.support import (
    make_documents,
    replace_words,
    sort_rows,
    make_edge_case_rows,
    prose,
)
from tests.support import count_file_scans

# Synthetic benchmark items.
BENCHMARK_ITEMS = {
    1: prose(1, 40),
    2: prose(2, 16),
    3: prose(3, 60),
    4: f"it is the {prose(4, 21)}",
}


def make_benchmark(spark, rows=tuple(BENCHMARK_ITEMS.items())):
    return create_literal_df(spark, "item_id bigint, text string", rows)


def reference_alignment_score(item, passage):
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for row, item_token in enumerate(item, 1):
        for column, passage_token in enumerate(passage, 1):
            diagonal_score = scores[row - 1, column - 1] + (
                MATCH if item_token == passage_token else MISMATCH
            )
            scores[row, column] = max(
                0,
                diagonal_score,
                scores[row - 1, column] + GAP,
                scores[row, column - 1] + GAP,
            )
    return scores.max()


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(1, 3), min_size=1, max_size=10),
    st.lists(st.integers(1, 4), min_size=1, max_size=20),
)
def test_alignment_score_and_span_match_smith_waterman_reference(item, passage):
    (score,), (start,), (end,) = compute_local_alignments(
        np.array([item]), np.array([passage])
    )
    assert (
        score
        == reference_alignment_score(item, passage)
        == reference_alignment_score(item, passage[start:end])
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(1, 4), min_size=1, max_size=10),
    st.lists(st.integers(1, 8), min_size=1, max_size=20),
)
def test_alignment_score_never_exceeds_upper_bound(item, passage):
    assert compute_score_upper_bounds(np.array([item]), np.array([passage]))[
        0
    ] >= reference_alignment_score(item, passage)


@pytest.mark.usefixtures("scattered")
def test_flags_exact_and_edited_copies_but_not_incidental_overlaps(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "_SHARE_WORDS", 50)
    words = BENCHMARK_ITEMS[1].split()
    passages = [
        BENCHMARK_ITEMS[1],
        ",\n".join(words).upper(),
        replace_words(BENCHMARK_ITEMS[1], range(3, 36, 4)),
        " ".join([*words[:10], "new", "words", *words[10:25], *words[27:]]),
        " ".join(BENCHMARK_ITEMS[3].split()[20:33]),
        f"{BENCHMARK_ITEMS[2]} {prose(50, 500)} {BENCHMARK_ITEMS[1]} {BENCHMARK_ITEMS[2]}",
        " ".join(words[:6]),
        " ".join(reversed(words)),
        "it is the",
    ]
    rows = [
        (doc_id, f"{prose(100 + doc_id, 70)} {text} {prose(200 + doc_id, 30)}")
        for doc_id, text in enumerate(passages)
    ]
    edge_case_items = [
        (None, prose(5, 20)),
        (1, BENCHMARK_ITEMS[1]),
        (7, None),
        (8, ""),
        (9, "the of"),
    ]
    docs_df = make_documents(
        spark,
        [
            *rows,
            (20, BENCHMARK_ITEMS[2]),
            (21, prose(5, 20)),
            (None, BENCHMARK_ITEMS[3]),
            *make_edge_case_rows(),
        ],
    )
    results = with_benchmark_matches(
        docs_df, make_benchmark(spark, [*BENCHMARK_ITEMS.items(), *edge_case_items])
    ).collect()
    assert len(results) == docs_df.count()
    matches = {
        row.doc_id: (
            row.n_items,
            row.item_id,
            row.similarity,
            row.start_word,
            row.end_word,
        )
        for row in results
        if row.contaminated
    }
    assert matches == {
        0: (1, 1, 1.0, 70, 110),
        1: (1, 1, 1.0, 70, 110),
        2: (1, 1, (2 * 31 - 9) / 80, 70, 110),
        3: (1, 1, (2 * 38 - 4) / 80, 70, 110),
        4: (1, 3, 13 / 60, 70, 83),
        5: (2, 1, 1.0, 586, 626),
        20: (1, 2, 1.0, 0, 16),
        21: (1, None, 1.0, 0, 20),
        None: (1, 3, 1.0, 0, 60),
    }


def test_drops_contaminated_documents_when_item_appears_in_a_third_of_corpus(spark):
    leaked_text = replace_words(BENCHMARK_ITEMS[4], [8, 16])
    rows = [
        (
            doc_id,
            f"{prose(300 + doc_id, 20)} {leaked_text if doc_id % 3 == 0 else 'it is the'} end",
        )
        for doc_id in range(150)
    ]
    docs_df = make_documents(spark, rows)
    clean_df = drop_contaminated(docs_df, make_benchmark(spark))
    assert sort_rows(clean_df.collect()) == sort_rows(
        docs_df.filter("doc_id % 3 > 0").collect()
    )


@pytest.mark.parametrize("copies", [1, 3, 1000])
def test_flags_edited_and_partial_copies_regardless_of_frequency(spark, copies):
    # Synthetic leaks that retain two, one and eleven of their item's 3-grams, plus an incidental overlap.
    matches_by_passage = {
        replace_words(BENCHMARK_ITEMS[1], range(4, 40, 3)): (
            1,
            (2 * 28 - 12) / 80,
            0,
            40,
        ),
        replace_words(BENCHMARK_ITEMS[2], range(3, 16, 3)): (
            2,
            (2 * 11 - 4) / 32,
            0,
            15,
        ),
        " ".join(BENCHMARK_ITEMS[3].split()[20:33]): (3, 13 / 60, 0, 13),
        "it is the": (None, None, None, None),
    }
    rows, expected = [], []
    for passage, match in matches_by_passage.items():
        for text in [passage] * copies + [f"{passage} page{i}" for i in range(copies)]:
            expected.append((len(rows), *match))
            rows.append((len(rows), text))
    result_df = with_benchmark_matches(
        make_documents(spark, rows), make_benchmark(spark)
    )
    result_df = result_df.select(
        "doc_id", "item_id", "similarity", "start_word", "end_word"
    )
    assert sort_rows(result_df.collect()) == sort_rows(expected)


def test_duplicate_items_are_aligned_once_and_all_counted(spark):
    duplicate_items = [
        (
            item_id,
            BENCHMARK_ITEMS[1].upper() if item_id % 2 else f"{BENCHMARK_ITEMS[1]}?",
        )
        for item_id in range(10, 210)
    ]
    benchmark_df = make_benchmark(
        spark, [*duplicate_items, duplicate_items[0], (300, BENCHMARK_ITEMS[2])]
    )
    docs_df = make_documents(
        spark,
        [
            (1, BENCHMARK_ITEMS[1]),
            (2, f"{BENCHMARK_ITEMS[1]} {BENCHMARK_ITEMS[2]}"),
            (3, prose(60, 50)),
        ],
    )
    result_df = with_benchmark_matches(docs_df, benchmark_df).select(
        "doc_id", "n_items", "item_id"
    )
    assert sort_rows(result_df.collect()) == [(1, 200, 10), (2, 201, 10), (3, 0, None)]
    assert (
        decontamination._find_matches(docs_df, benchmark_df, MatchSettings()).count()
        == 3
    )


def test_prefilter_passes_only_candidate_documents_to_joins(
    spark, tmp_path, monkeypatch
):
    def spy_map_batches(df, transform, columns):
        stage_outputs[transform.func] = map_batches(df, transform, columns)
        return stage_outputs[transform.func]

    rows = [
        (doc_id, f"{prose(400 + doc_id, 30)} it is the end") for doc_id in range(50)
    ]
    make_documents(spark, [*rows, (50, BENCHMARK_ITEMS[4])]).write.parquet(
        corpus_path := str(tmp_path / "corpus")
    )
    stage_outputs = {}
    monkeypatch.setattr(decontamination, "map_batches", spy_map_batches)
    assert (
        drop_contaminated(
            spark.read.parquet(corpus_path), make_benchmark(spark)
        ).count()
        == 50
    )
    assert (
        count_file_scans(stage_outputs[decontamination._align_batches], corpus_path)
        == 0
    )
    assert [
        (row.doc, len(row.gram))
        for row in stage_outputs[decontamination._prefilter_batches].collect()
    ] == [(50, 1)]


@pytest.mark.usefixtures("scattered")
def test_matches_are_unchanged_when_benchmark_exceeds_broadcast_limit(
    spark, monkeypatch
):
    # Use a tiny synthetic vocabulary so that items share n-grams and many scores fall near the threshold.
    def generate_text(max_words):
        return " ".join(rng.choices("abcdefghij", k=rng.randint(0, max_words)))

    rng = random.Random(3)
    benchmark_df = make_benchmark(
        spark,
        [
            *((item_id, generate_text(30)) for item_id in range(30)),
            (None, prose(9002, 70)),
            (30, None),
        ],
    )
    docs_df = make_documents(
        spark,
        [
            *(
                (rng.choice([None, 1, doc_id]), generate_text(80))
                for doc_id in range(300)
            ),
            *make_edge_case_rows(),
        ],
    )
    broadcast_results = with_benchmark_matches(docs_df, benchmark_df).collect()
    assert (
        len(broadcast_results) == 312
        and 10 < sum(row.contaminated for row in broadcast_results) < 290
    )
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", -1)
    assert sort_rows(
        with_benchmark_matches(docs_df, benchmark_df).collect()
    ) == sort_rows(broadcast_results)


def test_empty_benchmark_or_corpus_has_no_matches(spark):
    assert (
        drop_contaminated(
            make_documents(spark, [(1, BENCHMARK_ITEMS[1])]), make_benchmark(spark, [])
        ).count()
        == 1
    )
    assert (
        with_benchmark_matches(make_documents(spark, []), make_benchmark(spark)).count()
        == 0
    )
