"""Kernels for scoring a batch against multiple models and counting positive scores."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from halfspace.kernels.bases import Basis
from halfspace.kernels.batches import TILE_CELLS, feature_matrix, row_chunks, slices


def score_leading_terms(terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute scores for models that use only the leading terms, such as lower-degree polynomials."""
    if weights.shape[1] != 3:
        return weights @ terms[: weights.shape[1]]
    # Avoid BLAS: fused multiply-add can give a nonzero score to a point exactly on the decision boundary.
    scores = weights[:, 1:2] * terms[1]
    scores += weights[:, :1]
    scores += weights[:, 2:] * terms[2]
    return scores


def positive_side_counts(
    features: np.ndarray, weights: np.ndarray, max_splits: int = 24
) -> np.ndarray:
    """Count the examples with a positive score for each linear model.

    In 2D, if all four corners of the bounding box are on one side of a decision boundary, so is every
    point. Only boundaries that cross the box are evaluated recursively on its two halves, which skips
    most of the scoring for random models.
    """
    n_features, n_rows = features.shape
    if n_features != 2 or n_rows * len(weights) <= TILE_CELLS:
        return _count_above_zero(features, weights)
    (left, bottom), (right, top) = features.min(axis=1), features.max(axis=1)
    w0, w1, w2 = weights.T
    n_positive_corners = sum(
        w0 + w1 * x1 + w2 * x2 > 0 for x1 in (left, right) for x2 in (bottom, top)
    )
    counts = n_rows * (n_positive_corners == 4)
    crossing_indices = np.flatnonzero(n_positive_corners % 4)
    if (
        len(crossing_indices) <= 16
        or n_rows * len(crossing_indices) <= 8 * TILE_CELLS
        or not max_splits
    ):
        counts[crossing_indices] = _count_above_zero(
            features, weights[crossing_indices]
        )
        return counts
    split_feature = features[int(top - bottom > right - left)]
    lower_mask = split_feature <= split_feature.mean()
    for mask in (lower_mask, ~lower_mask):
        counts[crossing_indices] += positive_side_counts(
            features.compress(mask, axis=1), weights[crossing_indices], max_splits - 1
        )
    return counts


def _count_above_zero(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    counts = np.zeros(len(weights), dtype=np.int64)
    for terms in row_chunks(Basis(len(features)).expand(features), len(features)):
        for model_slice in slices(len(weights), TILE_CELLS // terms.shape[1]):
            counts[model_slice] += (
                (score_leading_terms(terms, weights[model_slice]) > 0)
                .view(np.uint8)
                .sum(axis=1, dtype=np.uint16)
            )
    return counts


def score_lists(
    basis: Basis, features: pa.ListArray, models: Sequence[np.ndarray]
) -> pa.ListArray:
    """Return a list of scores for each feature vector, one per model. A null vector produces a list of nulls."""
    valid_mask = features.is_valid().to_numpy(zero_copy_only=False)
    scores = np.zeros((len(features), len(models)))
    if valid_mask.any():
        chunks = map(
            basis.expand, row_chunks(feature_matrix(features.drop_null()), basis.width)
        )
        chunk_scores = [
            np.vstack([score_leading_terms(terms, weights[None]) for weights in models])
            for terms in chunks
        ]
        scores[valid_mask] = np.hstack(chunk_scores).T
    offsets = np.arange(len(features) + 1, dtype=np.int32) * len(models)
    return pa.ListArray.from_arrays(
        offsets, pa.array(scores.ravel(), mask=np.repeat(~valid_mask, len(models)))
    )
