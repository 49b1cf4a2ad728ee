from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from costloom.errors import ConfigurationError
from costloom.llm import chosen_path
from costloom.llm import jaccard_join as join_steps
from costloom.llm.chosen_path import JoinSettings
from costloom.llm.jaccard_join import drop_near_duplicates, jaccard_join
from tests.llm.support import (
    make_documents,
    replace_words,
    sort_rows,
    make_edge_case_rows,
    prose,
)


def brute_force(rows):
    """Compute the expected ``(doc_id, class_id, n_links)`` rows by comparing all pairs."""

    def get_shingles(doc_id, text):
        words = [] if doc_id is None else (text or "").lower().encode().split()
        return {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, 1))
            if words
        }

    shingle_sets = [get_shingles(*row) for row in rows]
    class_ids, link_counts = [doc_id for doc_id, _ in rows], [0] * len(rows)
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and Fraction(overlap, len(left) + len(right) - overlap) >= Fraction(
            4, 5
        ):
            link_counts[i] += 1
            link_counts[j] += 1
            low, high = sorted([class_ids[i], class_ids[j]])
            class_ids = [
                low if class_id == high else class_id for class_id in class_ids
            ]
    return sort_rows(zip((doc_id for doc_id, _ in rows), class_ids, link_counts))


def make_near_duplicates(size):
    """Generate near-duplicates of one text, with similarities above and below the threshold."""
    rng, original = random.Random(3), prose(1, 150)
    return [
        replace_words(original, rng.sample(range(150), rng.randint(0, 3)), i)
        for i in range(size)
    ]


def test_links_and_classes_match_brute_force(spark):
    chain = [
        " ".join(prose(2, 400).split()[start : start + 104])
        for start in range(0, 120, 10)
    ]
    texts = [
        *make_near_duplicates(30),
        *chain,
        *[prose(3, 40)] * 25,
        prose(3, 40).upper(),
        "a b",
        "A  b",
        "a b c",
    ]
    rows = [*enumerate(texts), (None, prose(3, 40)), *make_edge_case_rows()]
    assert sort_rows(
        jaccard_join(make_documents(spark, rows)).collect()
    ) == brute_force(rows)


@pytest.mark.usefixtures("scattered")
def test_bucket_splitting_and_tiling_count_each_link_exactly_once(spark):
    with_boilerplate = [f"{prose(4, 25)} {prose(100 + i, 60)}" for i in range(40)]
    rows = list(
        enumerate(
            [
                *make_near_duplicates(40),
                *with_boilerplate,
                with_boilerplate[0] + " more",
            ]
        )
    )
    result_df = jaccard_join(
        make_documents(spark, rows), JoinSettings(bucket_sets=12, block_sets=16)
    )
    assert sort_rows(result_df.collect()) == brute_force(rows)


def make_two_clusters():
    """Build two clusters of edited copies, some below the threshold, plus exact duplicates and reused ids."""
    rng, texts = random.Random(8), []
    for original in prose(7, 150), prose(8, 260):
        edit_counts = [rng.choice([0, 1, 1, 1, 2, 2, 3, 4, 7]) for _ in range(90)]
        texts += [
            replace_words(original, rng.sample(range(150), count), i)
            for i, count in enumerate(edit_counts)
        ]
    return [
        *enumerate([*texts, *texts[::9]]),
        (5, texts[5]),
        (6, texts[100]),
        (None, texts[0]),
    ]


def test_links_inside_and_outside_cluster_cores_match_brute_force(spark):
    rows = make_two_clusters()
    result_df = jaccard_join(
        make_documents(spark, rows), JoinSettings(bucket_sets=24, block_sets=16)
    )
    assert sort_rows(result_df.collect()) == brute_force(rows)


def test_deduplicating_dense_clusters_keeps_brute_force_representatives(spark):
    rows = list(enumerate(text for _, text in make_two_clusters()))
    deduped_df = drop_near_duplicates(
        make_documents(spark, rows), JoinSettings(bucket_sets=24, block_sets=16)
    )
    representative_ids = sorted({class_id for _, class_id, _ in brute_force(rows)})
    assert (
        len(representative_ids) > 2
        and sorted(row.doc_id for row in deduped_df.collect()) == representative_ids
    )


def test_counts_dense_cluster_links_without_pairwise_comparisons(spark, monkeypatch):
    original = prose(9, 200)
    size = 3000
    tiled_dfs = []
    original_in_tiles = join_steps._in_tiles
    monkeypatch.setattr(
        join_steps,
        "_in_tiles",
        lambda *args: tiled_dfs.append(original_in_tiles(*args)) or tiled_dfs[-1],
    )
    rows = [
        (doc_id, replace_words(original, [doc_id % 200], doc_id))
        for doc_id in range(size)
    ]
    result_df = jaccard_join(make_documents(spark, rows))
    assert sort_rows(result_df.collect()) == sort_rows(
        (doc_id, 0, size - 1) for doc_id in range(size)
    )
    assert [df.count() for df in tiled_dfs] == [0, 0]


def test_meets_target_recall_at_threshold_and_excludes_pairs_below_it(spark):
    rows = []
    for i in range(400):
        words = prose(1000 + i, 54).split()
        # The full text has 50 shingles; its prefix shares 40 (at the threshold) and its suffix 39 (below it).
        rows += [
            (3 * i + j, " ".join(variant))
            for j, variant in enumerate([words, words[:44], words[11:]])
        ]
    linked_df = jaccard_join(
        make_documents(spark, rows), JoinSettings(recall=0.95)
    ).filter("n_links > 0")
    counts_by_variant = dict(linked_df.groupBy(F.col("doc_id") % 3).count().collect())
    assert counts_by_variant.keys() == {0, 1} and counts_by_variant[1] >= 0.95 * 400


def test_adds_runs_until_deep_buckets_reach_target_recall(monkeypatch):
    settings, run_batches = JoinSettings(), []
    monkeypatch.setattr(
        chosen_path,
        "_descend",
        lambda _, runs, __: run_batches.append(runs) or ([], [20] * len(runs)),
    )
    monkeypatch.setattr(chosen_path, "union_all", list)
    chosen_path.build_leaf_buckets(None, settings)
    assert len(run_batches) == 2 and run_batches[0].stop == run_batches[1].start
    num_runs = run_batches[1].stop
    assert (
        settings.expected_recall([20] * (num_runs - 1))
        < settings.recall
        <= settings.expected_recall([20] * num_runs)
    )


def test_keeps_one_row_per_class_and_preserves_columns(spark):
    text = prose(5, 200)
    rows = [
        (7, text),
        (3, replace_words(text, [50])),
        (3, replace_words(text, [50])),
        (8, text),
        (8, prose(6, 9)),
        (None, text),
        (9, None),
    ]
    docs_df = make_documents(spark, rows)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert sort_rows(deduped_df.select("doc_id", "text").collect()) == sort_rows(
        [rows[1], *rows[4:]]
    )


def test_empty_input_has_no_classes(spark):
    assert jaccard_join(make_documents(spark, [])).count() == 0


@pytest.mark.parametrize(
    "setting", [{"threshold": 0}, {"recall": 1}, {"bucket_sets": 0}]
)
def test_rejects_invalid_settings(setting):
    with pytest.raises(ConfigurationError):
        JoinSettings(**setting)
