"""A classifier chain of logistic regressions over binary term features (Read et al., 2011).

Categories are predicted in order, and each classifier also takes the earlier classifiers' probabilities as features.
It is trained on their out-of-fold predictions rather than the true labels, so it sees the errors they make on new text.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

# A term is selected for a category if its count there is more than this many standard deviations above chance.
MIN_ASSOCIATION = 3.0

_PENALTY, _HALF_TRUST_POSITIVES = 0.3, 5
_NEWTON_STEPS, _CONJUGATE_STEPS = 12, 15


@dataclass(frozen=True)
class TermMatrix:
    """A sparse binary document-term matrix of shape (``n_rows``, ``n_terms``), stored as (row, term) pairs."""

    rows: np.ndarray
    terms: np.ndarray
    n_rows: int
    n_terms: int

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, weights[self.terms], self.n_rows)

    def column_sums(self, row_weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.terms, row_weights[self.rows], self.n_terms)

    def keeping(self, term_mask: np.ndarray) -> TermMatrix:
        entry_mask = term_mask[self.terms]
        return TermMatrix(
            self.rows[entry_mask], self.terms[entry_mask], self.n_rows, self.n_terms
        )


@dataclass(frozen=True)
class BinaryClassifier:
    """One category's logistic model. ``chain_weights`` holds the intercept, then the weights of earlier probabilities."""

    term_weights: np.ndarray
    chain_weights: np.ndarray

    def predict(self, matrix: TermMatrix, chain_features: np.ndarray) -> np.ndarray:
        return _sigmoid(
            matrix.dot(self.term_weights) + chain_features @ self.chain_weights
        )


def predict_chain(
    classifiers: list[BinaryClassifier], matrix: TermMatrix
) -> np.ndarray:
    """Return predicted probabilities, with one column per category."""
    chain_features = np.ones((matrix.n_rows, 1))
    for classifier in classifiers:
        chain_features = np.column_stack(
            [chain_features, classifier.predict(matrix, chain_features)]
        )
    return chain_features[:, 1:]


def fit_chain(
    matrix: TermMatrix, labels: np.ndarray, folds: np.ndarray
) -> tuple[list[BinaryClassifier], np.ndarray]:
    """Fit one classifier per column of binary ``labels``, and return them with the out-of-fold probabilities."""
    classifiers = []
    chain_features = np.ones((matrix.n_rows, 1))
    for targets in labels.T:
        oof_probs = np.zeros(matrix.n_rows)
        for fold in np.unique(folds):
            oof_probs += (folds == fold) * _fit_logistic_regression(
                matrix, chain_features, targets, folds != fold
            ).predict(matrix, chain_features)
        classifiers.append(
            _fit_logistic_regression(
                matrix, chain_features, targets, np.ones(matrix.n_rows, bool)
            )
        )
        chain_features = np.column_stack([chain_features, oof_probs])
    return classifiers, chain_features[:, 1:]


def _fit_logistic_regression(
    matrix: TermMatrix,
    chain_features: np.ndarray,
    targets: np.ndarray,
    train_mask: np.ndarray,
) -> BinaryClassifier:
    """Fit an L2-regularised logistic regression with balanced class weights on the rows in ``train_mask``.

    Each term is scaled by its positive-to-negative log-count ratio, shrunk towards 0 when few positives contain it.
    """
    n_rows = train_mask.sum()
    n_positive = (targets * train_mask).sum()
    doc_freq = matrix.column_sums(train_mask * 1.0)
    positive_freq = matrix.column_sums(targets * train_mask)
    base_rate = (n_positive + 0.5) / (n_rows + 1)
    term_mask = positive_freq - doc_freq * base_rate > MIN_ASSOCIATION * np.sqrt(
        doc_freq * base_rate * (1 - base_rate)
    )
    scale = term_mask * np.log(
        (positive_freq / base_rate + 1)
        / ((doc_freq - positive_freq) / (1 - base_rate) + 1)
    )
    scale *= positive_freq / (positive_freq + _HALF_TRUST_POSITIVES)
    row_weights = train_mask * np.where(targets, 0.5 / base_rate, 0.5 / (1 - base_rate))
    matrix, n_terms = matrix.keeping(term_mask), matrix.n_terms

    def forward(weights: np.ndarray) -> np.ndarray:
        return (
            matrix.dot(weights[:n_terms] * scale) + chain_features @ weights[n_terms:]
        )

    def backward(errors: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [
                matrix.column_sums(errors * row_weights) * scale,
                errors * row_weights @ chain_features,
            ]
        )

    def loss(weights: np.ndarray) -> float:
        logits = forward(weights)
        return (
            row_weights @ (np.logaddexp(0, logits) - targets * logits)
            + _PENALTY / 2 * weights @ weights
        )

    weights = np.zeros(n_terms + chain_features.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = _sigmoid(forward(weights))
        newton_step = _conjugate_gradient(
            lambda vector, variance=probs * (1 - probs): backward(
                variance * forward(vector)
            )
            + _PENALTY * vector,
            backward(probs - targets) + _PENALTY * weights,
        )
        weights = min(
            (weights - step_size * newton_step for step_size in (1, 0.3, 0.1, 0)),
            key=loss,
        )
    return BinaryClassifier(weights[:n_terms] * scale, weights[n_terms:])


def _conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Approximately solve ``matvec(x) = rhs`` using the conjugate gradient method."""
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs
    for _ in range(_CONJUGATE_STEPS):
        residual_norm_sq = residual @ residual
        if residual_norm_sq <= 1e-3 * (rhs @ rhs):
            break
        product = matvec(direction)
        step_size = residual_norm_sq / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = residual + residual @ residual / residual_norm_sq * direction
    return solution


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
