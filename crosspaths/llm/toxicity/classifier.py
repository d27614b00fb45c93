"""Sparse logistic regression on stem and pattern features, trained on probabilistic labels."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from crosspaths.llm.toxicity.stems import TextFeatures, FeatureMatches, StemmedTexts

_TOLERANCE = 1e-9

# Relative tolerance on the squared residual when solving for a Newton step.
_STEP_TOLERANCE = 1e-4


@dataclass(frozen=True)
class Classifier:
    """Logistic regression model with a presence weight and a strength weight per feature."""

    cues: TextFeatures
    presence_weights: np.ndarray
    strength_weights: np.ndarray
    bias: float

    def scores(self, texts: StemmedTexts) -> np.ndarray:
        """Return the probability that each text is toxic."""
        matches = self.cues.find(texts)
        strength_terms = self.strength_weights[matches.cue_no] * matches.strength
        terms = self.presence_weights[matches.cue_no] + strength_terms
        return _sigmoid(
            self.bias + np.bincount(matches.text_no, terms, len(texts.n_words))
        )


@dataclass(frozen=True)
class _SparseMatrix:
    row: np.ndarray
    column: np.ndarray
    value: np.ndarray
    n_rows: int

    def __matmul__(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, self.value * vector[self.column], self.n_rows)


def fit_classifier(
    features: TextFeatures,
    is_lf_feature: np.ndarray,
    matches: FeatureMatches,
    labels: np.ndarray,
    weights: np.ndarray,
    penalty: float,
) -> Classifier:
    """Minimize weighted cross-entropy plus an L2 ``penalty`` using the truncated Newton method.

    Time and memory scale with the number of ``matches``, so the feature count is not capped.
    Features that the labeling functions treat as abuse (``is_lf_feature``) share an additional
    coefficient, so a rare or unseen term or pattern still counts like the others. One synthetic
    clean text with no features is added, so that a text with no matches is scored as non-toxic.
    """
    weights = np.append(weights * len(weights) / max(weights.sum(), 1), 1)
    labels = np.append(labels, 0)
    n_features = len(is_lf_feature)
    rows = np.arange(len(labels))
    lf_strength = np.bincount(
        matches.text_no, matches.strength * is_lf_feature[matches.cue_no], len(rows)
    )
    blocks = [
        (matches.text_no, matches.cue_no, np.ones(len(matches.cue_no))),
        (matches.text_no, n_features + matches.cue_no, matches.strength),
        (rows, np.full(len(rows), 2 * n_features), lf_strength),
        (rows, np.full(len(rows), 2 * n_features + 1), np.ones(len(rows))),
    ]
    design_matrix = _SparseMatrix(*map(np.concatenate, zip(*blocks)), len(rows))

    coefficients = _minimize(
        design_matrix, 2 * n_features + 2, labels, weights, penalty
    )
    (presence_weights, strength_weights), (shared_weight, bias) = (
        np.split(coefficients[:-2], 2),
        coefficients[-2:],
    )
    return Classifier(
        features,
        presence_weights,
        strength_weights + shared_weight * is_lf_feature,
        float(bias),
    )


def _minimize(
    features: _SparseMatrix,
    n_columns: int,
    labels: np.ndarray,
    weights: np.ndarray,
    penalty: float,
) -> np.ndarray:
    transposed = _SparseMatrix(features.column, features.row, features.value, n_columns)

    def compute_loss(coefficients: np.ndarray) -> float:
        logits = features @ coefficients
        cross_entropy = weights @ (np.logaddexp(0, logits) - labels * logits)
        return cross_entropy + penalty / 2 * coefficients @ coefficients

    def compute_newton_step(coefficients: np.ndarray) -> np.ndarray:
        probs = _sigmoid(features @ coefficients)
        gradient = transposed @ (weights * (probs - labels)) + penalty * coefficients
        curvature = weights * probs * (1 - probs)
        return _solve_conjugate_gradient(
            lambda x: transposed @ (curvature * (features @ x)) + penalty * x, gradient
        )

    coefficients = np.zeros(n_columns)
    while True:
        step = compute_newton_step(coefficients)
        prev_loss = compute_loss(coefficients)
        while (new_loss := compute_loss(coefficients - step)) > prev_loss:
            step /= 2
        coefficients -= step
        if prev_loss - new_loss <= _TOLERANCE * prev_loss:
            return coefficients


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Approximately solve the positive definite system ``matvec(x) = rhs`` by conjugate gradients."""
    solution = np.zeros(len(rhs))
    residual = rhs.copy()
    direction = rhs
    threshold = _STEP_TOLERANCE * (residual_sq := residual @ residual)
    while residual_sq > threshold:
        product = matvec(direction)
        step_size = residual_sq / (direction @ product)
        solution += step_size * direction
        residual -= step_size * product
        prev_residual_sq = residual_sq
        residual_sq = residual @ residual
        direction = residual + residual_sq / prev_residual_sq * direction
    return solution


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
