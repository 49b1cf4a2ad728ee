from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from costloom.llm import quality_classifier
from costloom.llm.factorisation import FactorisationMachine, SparseRows, fit_machine
from costloom.llm.quality_classifier import (
    fit_quality_model,
    filter_by_quality_score,
    with_quality_scores,
)
from costloom.operators.frames import create_literal_df
from tests.llm.support import make_documents, sort_rows, make_edge_case_rows, prose

ROWS = SparseRows(
    np.array([0, 2, 3, 1, 4, 2]),
    np.array([0.5, -1, 2, 1, 3, 0.25]),
    np.array([0, 3, 3, 4, 6]),
)


def make_random_model() -> FactorisationMachine:
    rng = np.random.default_rng(0)
    return FactorisationMachine(0.3, rng.normal(size=5), rng.normal(size=(3, 5)))


def make_labels(spark, rows):
    return create_literal_df(spark, "doc_id bigint, label int", rows)


def make_mixed_quality_text(seed: int) -> str:
    """Generate synthetic prose, corrupted for every fourth seed with menu separators, symbols or all caps."""
    text = prose(seed, 40 + seed % 50)
    corrupted = [
        text.replace(" ", " | "),
        text.replace(" ", "$$$ "),
        text.upper().replace(" ", "!! "),
    ]
    return text if seed % 4 else corrupted[seed % 3]


def test_linear_time_log_odds_match_pairwise_sum():
    model, expected = make_random_model(), []
    for start, end in zip(ROWS.offsets, ROWS.offsets[1:]):
        entries = list(zip(ROWS.features[start:end], ROWS.values[start:end]))
        pairs = (
            model.factors[:, i] @ model.factors[:, j] * x * y
            for (i, x), (j, y) in combinations(entries, 2)
        )
        expected.append(
            model.bias + sum(model.weights[i] * x for i, x in entries) + sum(pairs)
        )
    assert model.log_odds(ROWS) == pytest.approx(expected)


def test_gradients_match_finite_differences():
    model = make_random_model()
    labels = np.array([1, 0, 0, 1])

    def loss():
        return np.logaddexp(0, model.log_odds(ROWS) * (1 - 2 * labels)).mean()

    _, active_features, gradients = model.gradients(ROWS, labels)
    for parameters, gradient_row in zip([model.weights, *model.factors], gradients):
        for feature, gradient in zip(active_features, gradient_row):
            base_loss = loss()
            parameters[feature] += 1e-7
            assert (loss() - base_loss) / 1e-7 == pytest.approx(gradient, abs=1e-4)


def test_latent_factors_learn_xor_interaction():
    bits = np.random.default_rng(1).integers(0, 2, (400, 2))
    rows = SparseRows(
        (bits + [0, 2]).ravel(), np.ones(800, np.float32), np.arange(401) * 2
    )
    labels = bits.sum(axis=1) % 2
    assert np.array_equal(
        fit_machine(rows, labels, 4, rank=4).probabilities(rows) > 0.5, labels
    )
    assert (
        (fit_machine(rows, labels, 4, rank=0).probabilities(rows) > 0.5) == labels
    ).mean() < 0.8


def test_model_trained_on_capped_sample_classifies_held_out_documents(
    spark, monkeypatch
):
    training_sizes = []

    def spy_fit_machine(rows, labels, *args):
        training_sizes.append(len(labels))
        return fit_machine(rows, labels, *args)

    monkeypatch.setattr(quality_classifier, "fit_machine", spy_fit_machine)
    docs = make_documents(
        spark, [(doc_id, make_mixed_quality_text(doc_id)) for doc_id in range(300)]
    ).withColumn("score", F.lit("mine"))
    model = fit_quality_model(
        docs,
        make_labels(spark, [(n, int(n % 4 > 0)) for n in range(200)]),
        training_rows=120,
    )
    assert training_sizes == [120]
    held_out_df = docs.filter("doc_id >= 200")
    assert sort_rows(
        filter_by_quality_score(held_out_df, model).collect()
    ) == sort_rows(held_out_df.filter("doc_id % 4 > 0").collect())


def test_metadata_features_distinguish_identical_texts(spark):
    docs = make_documents(spark, [(doc_id, "the same words") for doc_id in range(100)])
    docs = docs.withColumn("site", F.when(F.col("doc_id") % 2 == 1, "good.example"))
    model = fit_quality_model(
        docs, make_labels(spark, [(n, n % 2) for n in range(60)]), metadata=["site"]
    )
    assert all(
        (row.score > 0.5) == (row.doc_id % 2)
        for row in with_quality_scores(docs, model).collect()
    )


@pytest.mark.usefixtures("scattered")
def test_edge_case_scores_depend_only_on_text(spark):
    rows = [
        *make_edge_case_rows(),
        *((doc_id, make_mixed_quality_text(doc_id)) for doc_id in range(20)),
        (77, make_mixed_quality_text(1)),
    ]
    labels = [
        (None, 1),
        (1, None),
        (2, 1),
        (2, 0),
        (3, 1),
        (4, 0),
        (9000, 0),
        (9003, 1),
        (9004, 1),
    ]
    docs = make_documents(spark, rows).withColumn("n_chars", F.length("text"))
    scored = with_quality_scores(
        docs, fit_quality_model(docs, make_labels(spark, labels), ["n_chars"])
    ).collect()
    assert len(scored) == len(rows) and all(0 <= row.score <= 1 for row in scored)
    assert len({(row.text, row.score) for row in scored}) == len(
        {text for _, text in rows}
    )


def test_scores_default_to_one_half_without_labels(spark):
    model = fit_quality_model(make_documents(spark, []), make_labels(spark, []))
    assert [
        row.score
        for row in with_quality_scores(
            make_documents(spark, [(1, "a b"), (2, None)]), model
        ).collect()
    ] == [0.5] * 2
    assert with_quality_scores(make_documents(spark, []), model).collect() == []
