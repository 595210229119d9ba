"""Logistic regression with non-negative weights, fitted by coordinate descent on a bounded sample of sparse rows."""

import numpy as np
import pyarrow as pa

_L2_PENALTY = 0.01
_MAX_ITERATIONS = 200
_TOLERANCE = 1e-3
# Three featureless pseudo-observations, one of them positive, keep the intercept finite when a class is missing.
_PRIOR_LABELS = (0, 0, 1)


def sigmoid(logits: np.ndarray | float) -> np.ndarray:
    return 1 / (1 + np.exp(-np.maximum(logits, -700)))


def fit_non_negative(
    examples: pa.Table, l1: np.ndarray, penalty_matrix: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit weights ``w >= 0`` and an intercept to minimise summed log loss plus ``l1 @ w + w @ penalty_matrix @ w``.

    ``examples`` has a 0/1 ``label`` and the list columns ``columns`` and ``values``. The solver runs a fixed
    number of iterations, stopping early on convergence.
    """
    labels = np.append(examples["label"].to_numpy(), _PRIOR_LABELS)
    columns = _to_sparse_columns(examples, len(l1))
    weights = np.zeros(len(l1))
    intercept = np.log(labels.mean() / (1 - labels.mean()))
    logits = np.full(len(labels), intercept)
    for _ in range(_MAX_ITERATIONS):
        probs = sigmoid(logits)
        intercept_step = np.clip((labels - probs).sum() / (probs @ (1 - probs)), -1, 1)
        intercept = intercept + intercept_step
        logits = logits + intercept_step
        max_step = abs(intercept_step)
        errors = sigmoid(logits) - labels
        for index, (row_indices, values) in enumerate(columns):
            gradient = (
                errors[row_indices] @ values
                + l1[index]
                + _L2_PENALTY * weights[index]
                + 2 * (penalty_matrix[index] @ weights)
            )
            if weights[index] or gradient < 0:
                probs = errors[row_indices] + labels[row_indices]
                curvature = (
                    (probs * (1 - probs)) @ values**2
                    + _L2_PENALTY
                    + 2 * penalty_matrix[index, index]
                )
                step = max(np.clip(-gradient / curvature, -0.5, 0.5), -weights[index])
                weights[index] += step
                logits[row_indices] += step * values
                errors[row_indices] = sigmoid(logits[row_indices]) - labels[row_indices]
                max_step = max(max_step, abs(step))
        if max_step < _TOLERANCE:
            break
    return weights, float(intercept)


def _to_sparse_columns(
    examples: pa.Table, n_columns: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Convert sparse rows to one ``(row_indices, values)`` pair per column."""
    column_lists = examples["columns"].combine_chunks()
    column_indices = column_lists.flatten().to_numpy()
    order = np.argsort(column_indices, kind="stable")
    row_indices = column_lists.value_parent_indices().to_numpy()[order]
    values = (
        examples["values"]
        .combine_chunks()
        .flatten()
        .to_numpy()[order]
        .astype(np.float64)
    )
    ends = np.cumsum(np.bincount(column_indices, minlength=n_columns))
    return list(zip(np.split(row_indices, ends), np.split(values, ends)))[:n_columns]
