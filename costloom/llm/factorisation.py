"""Second-order factorisation machine for binary classification, based on Rendle, "Factorization Machines" (ICDM 2010)."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from costloom.llm.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    segment_sums,
)

_BATCH_ROWS = 64
_MIN_STEPS = 200
_EPOCHS = 3
_LEARNING_RATE = 0.1
_INIT_SCALE = 0.01

# Initial sum of squared gradients for AdaGrad, so that a feature seen once does not take a full step.
_INITIAL_ACCUMULATOR = 1e-3

_WEIGHT_DECAY = 1e-3
_FACTOR_DECAY = 1e-2


class SparseRows(NamedTuple):
    """Non-zero features in compressed sparse row (CSR) format. Each feature appears at most once per row."""

    features: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def take(self, row_idx: np.ndarray) -> SparseRows:
        lengths = self.offsets[row_idx + 1] - self.offsets[row_idx]
        entry_idx = concat_ranges(self.offsets[row_idx], lengths)
        return SparseRows(
            self.features[entry_idx],
            self.values[entry_idx],
            lengths_to_offsets(lengths),
        )


@dataclass
class FactorisationMachine:
    """Model with log-odds ``bias + sum_i weights[i]*x[i] + sum_(i<j) dot(factors[:, i], factors[:, j])*x[i]*x[j]``."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def log_odds(self, rows: SparseRows) -> np.ndarray:
        """Compute log-odds in linear time: per factor, the pairwise terms equal ``(sum(t)**2 - sum(t**2)) / 2``."""
        logits = self.bias + segment_sums(
            self.weights.take(rows.features) * rows.values, rows.offsets
        ).astype(np.float64)
        for factor in self.factors:
            terms = factor.take(rows.features) * rows.values
            logits += (
                segment_sums(terms, rows.offsets) ** 2
                - segment_sums(terms * terms, rows.offsets)
            ) / 2
        return logits

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        return (1 + np.tanh(self.log_odds(rows) / 2)) / 2

    def gradients(
        self, rows: SparseRows, labels: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return mean log loss gradients as (bias gradient, active features, their weight and factor gradients)."""
        errors = (self.probabilities(rows) - labels) / len(labels)
        active_features, inverse = np.unique(rows.features, return_inverse=True)
        row_idx = offsets_to_parent_indices(rows.offsets)
        entry_grads = errors[row_idx] * rows.values
        grads = [np.bincount(inverse, entry_grads, len(active_features))]
        for factor in self.factors:
            terms = factor.take(rows.features) * rows.values
            grads.append(
                np.bincount(
                    inverse,
                    entry_grads * (segment_sums(terms, rows.offsets)[row_idx] - terms),
                    len(active_features),
                )
            )
        return float(errors.sum()), active_features, np.array(grads)


def fit_machine(
    rows: SparseRows, labels: np.ndarray, num_features: int, rank: int
) -> FactorisationMachine:
    """Minimise the log loss using mini-batch AdaGrad with a fixed seed. With no rows, the model always predicts 0.5."""
    params = np.zeros((1 + rank, num_features), np.float32)
    model = FactorisationMachine(0.0, params[0], params[1:])
    if not len(labels):
        return model
    rng = np.random.default_rng(0)
    seen_features = np.flatnonzero(np.bincount(rows.features, minlength=num_features))
    model.factors[:, seen_features] = rng.normal(
        0, _INIT_SCALE, (rank, len(seen_features))
    )
    model.bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    accumulator = np.full_like(params, _INITIAL_ACCUMULATOR)
    bias_accumulator = _INITIAL_ACCUMULATOR
    decay = np.array([_WEIGHT_DECAY, *[_FACTOR_DECAY] * rank])[:, None]
    for _ in range(max(_MIN_STEPS, _EPOCHS * len(labels) // _BATCH_ROWS)):
        batch_idx = rng.choice(
            len(labels), min(_BATCH_ROWS, len(labels)), replace=False
        )
        bias_grad, active_features, grads = model.gradients(
            rows.take(batch_idx), labels[batch_idx]
        )
        grads = grads + decay * params[:, active_features]
        accumulator[:, active_features] = sum_squares = (
            accumulator[:, active_features] + grads**2
        )
        params[:, active_features] -= _LEARNING_RATE * grads / np.sqrt(sum_squares)
        bias_accumulator += bias_grad**2
        model.bias -= _LEARNING_RATE * bias_grad / bias_accumulator**0.5
    return model
