"""Test helpers for comparing results and building small inputs."""

import math
from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from halfspace.frames import create_small_dataframe


def make_examples_df(
    spark: SparkSession, features: np.ndarray, labels: Sequence[int]
) -> DataFrame:
    rows = [
        (row_id, [float(value) for value in x], int(y))
        for row_id, (x, y) in enumerate(zip(features, labels))
    ]
    return create_small_dataframe(
        spark, rows, "row_id bigint, features array<double>, label int"
    )


def make_noisy_classes(
    n_rows: int, n_features: int = 2, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Generate features in [-1, 1] and binary labels from a linear model with Gaussian noise."""
    rng = np.random.default_rng(seed)
    features = rng.uniform(-1, 1, (n_rows, n_features))
    return features, (
        features @ rng.normal(size=n_features) + rng.normal(0.2, 0.5, n_rows) > 0
    ).astype(int)


def collect_column(df: DataFrame, column: str, order_by: str) -> np.ndarray:
    return np.array(
        [value for _, value in sorted(df.select(order_by, column).collect())]
    )


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_same_rows(
    actual: Iterable[Sequence], expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    """Assert that rows match in any order, comparing floats within ``tolerance`` and treating NaNs as equal."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} != {expected_row}"


def _sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float | list)]
    return exact_values, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(
            _is_close(*pair, tolerance) for pair in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance / 1000
        )
    return actual == expected
