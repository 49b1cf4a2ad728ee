"""Binary linear-chain conditional random field, based on Lafferty, McCallum and Pereira (ICML 2001)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_TRAINING_STEPS = 120
_LEARNING_RATE = 0.5


@dataclass(frozen=True)
class LinearChainCRF:
    """CRF parameters: each item labelled 1 scores ``weights @ features``, and each transition ``transitions[a, b]``."""

    weights: np.ndarray
    transitions: np.ndarray


def viterbi(emission_scores: Sequence[float], transitions: np.ndarray) -> list[bool]:
    """Return the most likely label sequence, given the ``emission_scores`` for label 1. Ties resolve to label 0."""
    (t00, t01), (t10, t11) = transitions.tolist()
    if not len(emission_scores):
        return []
    best_0 = 0.0
    best_1 = emission_scores[0]
    backpointers = []
    for score in emission_scores[1:]:
        backpointers.append((best_1 + t10 > best_0 + t00, best_1 + t11 > best_0 + t01))
        best_0, best_1 = (
            max(best_0 + t00, best_1 + t10),
            max(best_0 + t01, best_1 + t11) + score,
        )
    labels = [best_1 > best_0]
    for prev_labels in reversed(backpointers):
        labels.append(prev_labels[labels[-1]])
    return labels[::-1]


def forward_backward(
    emission_scores: np.ndarray, mask: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each item's marginal probability of label 1 and the expected transition counts.

    ``emission_scores`` and ``mask`` have shape (position, sequence); shorter sequences are padded at the end.
    """
    positive_probs = (1 + np.tanh(emission_scores / 2)) / 2
    emissions = np.stack([1 - positive_probs, positive_probs], axis=1)
    exp_transitions = np.exp(transitions)
    forward = emissions.copy()
    backward = np.ones_like(emissions)
    for t in range(1, len(emission_scores)):
        forward[t] *= exp_transitions.T @ forward[t - 1]
        forward[t] /= forward[t].sum(axis=0)
    expected_counts = np.zeros((2, 2))
    for t in range(len(emission_scores) - 1, 0, -1):
        weighted_backward = emissions[t] * backward[t]
        pair_scores = (
            forward[t - 1][:, None] * exp_transitions[:, :, None] * weighted_backward
        )
        expected_counts += pair_scores @ (mask[t] / pair_scores.sum(axis=(0, 1)))
        prev_backward = exp_transitions @ weighted_backward
        backward[t - 1] = np.where(
            mask[t], prev_backward / prev_backward.sum(axis=0), 1
        )
    state_scores = forward * backward
    return state_scores[:, 1] / state_scores.sum(axis=1) * mask, expected_counts


def fit_crf(
    feature_rows: np.ndarray,
    features: np.ndarray,
    labels: np.ndarray,
    prior: LinearChainCRF,
    l2_strength: np.ndarray | float,
) -> LinearChainCRF:
    """Maximise the conditional log-likelihood per item, with L2 regularisation towards ``prior``.

    The penalty is ``l2_strength`` times half the squared distance from ``prior``. ``feature_rows`` and
    ``labels`` have shape (position, sequence). ``feature_rows`` holds each item's row index in
    ``features``, or -1 for padding. Weights of unobserved features keep their prior values.
    """
    mask = feature_rows >= 0
    if not mask.any():
        return prior
    num_items = mask.sum()
    observed_counts = np.bincount((2 * labels[:-1] + labels[1:])[mask[1:]], minlength=4)
    prior_params = np.concatenate([prior.weights, prior.transitions.ravel()])
    params = prior_params.copy()
    accumulator = np.full(len(prior_params), 1e-6)
    for _ in range(_TRAINING_STEPS):
        marginals, expected_counts = forward_backward(
            (features @ params[:-4])[feature_rows], mask, params[-4:].reshape(2, 2)
        )
        residuals = np.bincount(
            feature_rows[mask], (marginals - labels)[mask], len(features)
        )
        grads = (
            np.concatenate(
                [residuals @ features, expected_counts.ravel() - observed_counts]
            )
            / num_items
        )
        grads += l2_strength * (params - prior_params)
        accumulator += grads**2
        params -= _LEARNING_RATE * grads / np.sqrt(accumulator)
    return LinearChainCRF(params[:-4], params[-4:].reshape(2, 2))
