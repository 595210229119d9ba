"""Per-batch partial sums of the logistic loss and its derivatives, and in-memory training for small groups."""

from collections.abc import Callable

import numpy as np

from halfspace.kernels.bases import Basis
from halfspace.kernels.batches import TILE_CELLS, row_chunks, slices

# Beyond this margin the loss is numerically linear or zero, and exp risks overflow.
_SATURATION_MARGIN = 300.0


def exact_curvature(margins: np.ndarray, doubts: np.ndarray) -> np.ndarray:
    """Return the second derivative of each example's loss with respect to its score."""
    return doubts * (1.0 - doubts)


def guarded_curvature(margins: np.ndarray, doubts: np.ndarray) -> np.ndarray:
    """Return curvature with a positive lower bound for badly misclassified examples, whose loss is nearly linear.

    Without the bound, a single such outlier can make an undamped Newton step arbitrarily large.
    """
    return doubts * np.maximum(1.0 - doubts, 1.0 / (2.0 + np.abs(margins)))


def logistic_sums(
    basis: Basis,
    matrix: np.ndarray,
    weights: np.ndarray,
    positive_labels: np.ndarray,
    curvature: Callable | None,
) -> np.ndarray:
    """Compute per-model totals: row count, loss, gradient, and either Hessian products or correct predictions.

    ``margins`` holds each example's score, negated for the negative class, and ``doubts`` holds the
    predicted probability of the incorrect class.
    """
    width = basis.width
    sums = np.zeros((len(weights), 2 + width + (basis.n_products if curvature else 1)))
    sums[:, 0] = matrix.shape[1]
    labels, label_indices = np.unique(positive_labels, return_inverse=True)
    for chunk in row_chunks(matrix, min(basis.n_products, 1024)):
        terms = basis.expand(chunk[:-1])
        product_sums = basis.product_sums(terms, len(weights)) if curvature else None
        signs_by_label = 2.0 * (chunk[-1] == labels[:, None]) - 1.0
        for model_slice in slices(len(weights), TILE_CELLS // chunk.shape[1]):
            signs = (
                signs_by_label
                if len(labels) == 1
                else signs_by_label[label_indices[model_slice]]
            )
            margins = basis.scores(terms, weights[model_slice])
            margins *= signs
            loss, doubts = _loss_and_error_probabilities(margins)
            sums[model_slice, 1] += loss
            sums[model_slice, 2 : 2 + width] -= basis.weighted_sums(
                terms, doubts * signs
            )
            if curvature:
                sums[model_slice, 2 + width :] += product_sums(
                    curvature(margins, doubts)
                )
            else:
                sums[model_slice, -1] += (
                    (doubts < 0.5) | (doubts == 0.5) & (signs > 0)
                ).sum(axis=1)
    return sums


def _loss_and_error_probabilities(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    excess_loss = 0.0
    if margins.min() < -_SATURATION_MARGIN or margins.max() > _SATURATION_MARGIN:
        excess_loss = np.maximum(-_SATURATION_MARGIN - margins, 0.0).sum(axis=1)
        margins = margins.clip(-_SATURATION_MARGIN, _SATURATION_MARGIN)
    odds = np.exp(-margins)
    return np.log1p(odds).sum(axis=1) + excess_loss, odds / (1.0 + odds)


def descent_step(
    weights: np.ndarray,
    gradient_sum: np.ndarray,
    n_rows: int,
    learning_rate: float | np.ndarray,
    strengths: np.ndarray,
) -> np.ndarray:
    """Take one gradient descent step on ``(loss sum + Σ strength·w²) / n_rows``."""
    return weights - learning_rate * (
        gradient_sum / n_rows + 2.0 * strengths * weights / n_rows
    )


def group_descent(
    basis: Basis,
    matrix: np.ndarray,
    learning_rate: float,
    steps: int,
    strengths: np.ndarray,
) -> np.ndarray:
    """Run gradient descent from zero weights on a group small enough for a single task."""
    signed_terms = basis.expand(matrix[:-1])
    signed_terms *= np.where(matrix[-1] == 1, 1.0, -1.0)
    chunks = list(row_chunks(signed_terms, 4 * basis.width))
    weights = np.zeros(basis.width)
    with np.errstate(over="ignore"):
        for _ in range(steps):
            gradient = sum(
                chunk @ (-1.0 / (1.0 + np.exp(weights @ chunk))) for chunk in chunks
            )
            weights = descent_step(
                weights, gradient, matrix.shape[1], learning_rate, strengths
            )
    return weights


def fit_group_perceptron(
    matrix: np.ndarray, max_updates: int, initial_weights: np.ndarray | float = 0.0
) -> tuple[np.ndarray, int, bool]:
    """Fit a perceptron on a small, ordered group and return its weights, update count and convergence flag."""
    signed_terms = np.where(matrix[-1] == 1, 1.0, -1.0) * np.vstack(
        [np.ones(matrix.shape[1]), matrix[:-1]]
    )
    weights = np.zeros(len(signed_terms)) + initial_weights
    for n_updates in range(max_updates + 1):
        violations = weights @ signed_terms <= 0
        first_violation = violations.argmax()
        if not violations[first_violation] or n_updates == max_updates:
            break
        weights += signed_terms[:, first_violation]
    return weights, n_updates, not violations[first_violation]
