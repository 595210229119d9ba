"""Naive NumPy reference implementations that share no code with the library's algorithms."""

from collections.abc import Callable

import numpy as np

from halfspace.queries import equivalent_sql

RunSql = Callable[[str], list[tuple]]

USABLE_PETS = (
    "label IN (0, 1) AND isfinite(whisker_length) AND isfinite(ear_flappiness_index)"
)


def with_intercept(features: np.ndarray) -> np.ndarray:
    return np.insert(np.asarray(features, dtype=float), 0, 1.0, axis=1)


def monomials(features: np.ndarray, degree: int) -> np.ndarray:
    pairs = [pair for pair in np.ndindex(degree + 1, degree + 1) if sum(pair) <= degree]
    powers = sorted(pairs, key=lambda pair: (sum(pair), pair[1]))
    return np.prod(
        np.asarray(features, dtype=float)[:, None] ** np.array(powers), axis=2
    )


def probability(scores: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -scores))


def cost(
    design: np.ndarray, labels: np.ndarray, weights: np.ndarray, l2: float = 0.0
) -> float:
    weights = np.asarray(weights)
    margins = np.where(labels == 1, 1, -1) * (design @ weights)
    return float(
        (np.logaddexp(0, -margins).sum() + l2 * weights[1:] @ weights[1:]) / len(labels)
    )


def accuracy(design: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> float:
    return float(100 * np.mean((design @ weights >= 0) == (labels == 1)))


def gradient_descent_path(
    design, labels, rate, steps, l2=0.0, penalize_intercept=True, start=None
) -> np.ndarray:
    """Run gradient descent and return an array whose row ``t`` holds the weights after ``t`` steps."""
    weight_decay = np.full(design.shape[1], 2 * l2 / len(labels))
    weight_decay[0] *= penalize_intercept
    path = [
        np.zeros(design.shape[1]) if start is None else np.array(start, dtype=float)
    ]
    while len(path) <= steps:
        gradient = (probability(design @ path[-1]) - labels) @ design / len(labels)
        path.append(path[-1] - rate * (gradient + weight_decay * path[-1]))
    return np.array(path)


def optimal_cost(design: np.ndarray, labels: np.ndarray, l2: float) -> float:
    """Compute the minimum L2-regularized cost using damped Newton steps."""
    ridge = np.diag([0.0] + [2.0 * l2] * (design.shape[1] - 1))
    weights = np.zeros(design.shape[1])
    for _ in range(60):
        p = probability(design @ weights)
        hessian = design.T * (p * (1 - p)) @ design + ridge
        weights -= np.linalg.solve(hessian, (p - labels) @ design + ridge @ weights) / 2
    return cost(design, labels, weights, l2)


def perceptron(
    design: np.ndarray, labels: np.ndarray, max_updates: int
) -> tuple[np.ndarray, int, bool]:
    """Fit a perceptron and return its weights, update count and convergence flag."""
    signed_rows = [x if label == 1 else -x for x, label in zip(design, labels)]
    updates = []
    while True:
        weights = sum(updates, np.zeros(design.shape[1]))
        violation = next((x for x in signed_rows if x @ weights <= 0), None)
        if violation is None or len(updates) == max_updates:
            return weights, len(updates), violation is None
        updates.append(violation)


def count_line_errors(
    features: np.ndarray, labels: np.ndarray, line, positive_label: int = 0
) -> int:
    predicted_positive = (
        line[0] + line[1] * features[:, 0] + line[2] * features[:, 1] > 0
    )
    return int(np.sum(predicted_positive != (labels == positive_label)))


def fraction_of_better_lines(features: np.ndarray, labels: np.ndarray, line) -> float:
    errors = count_line_errors(features, labels, line)
    random_lines = np.random.default_rng(0).normal(size=(2000, 3))
    return float(
        np.mean(
            [
                count_line_errors(features, labels, candidate) < errors
                for candidate in random_lines
            ]
        )
    )


def load(run_sql: RunSql, sql: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Load ids, features and labels as arrays from a query that selects exactly those three columns."""
    ids, features, labels = zip(*run_sql(sql))
    return np.array(ids), np.array(features, dtype=float), np.array(labels, dtype=int)


def load_pets(run_sql: RunSql, distinct: bool = False):
    """Load valid animal readings in arrival order."""
    source = (
        "(SELECT DISTINCT * FROM animal_readings)" if distinct else "animal_readings"
    )
    columns = "reading_id, [whisker_length, ear_flappiness_index], label"
    return load(
        run_sql,
        f"SELECT {columns} FROM {source} WHERE {USABLE_PETS} ORDER BY received_at, reading_id",
    )


def load_ring_points(run_sql: RunSql, key: str = "point_id"):
    valid_filter = "label IN (0, 1) AND isfinite(feature1) AND isfinite(feature2)"
    return load(
        run_sql,
        f"SELECT {key}, [feature1, feature2], label FROM ring_points WHERE {valid_filter} ORDER BY point_id",
    )


def load_wide_rows(run_sql: RunSql):
    valid_filter = "len(cells) = 41 AND len([c FOR c IN cells IF isfinite(c)]) = 41 AND cells[41] IN (0, 1)"
    return load(
        run_sql,
        f"SELECT row_id, cells[1:40], cells[41] FROM feature_rows WHERE {valid_filter} ORDER BY row_id",
    )


def load_csv_points(run_sql: RunSql):
    parse_sql = equivalent_sql()["read_labeled_csv"]
    return load(
        run_sql,
        f"SELECT line_no, [feature1, feature2], label FROM ({parse_sql}) WHERE status = 'ok'",
    )
