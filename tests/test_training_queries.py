"""Compare training queries that have too many features for SQL against NumPy reference implementations."""

import numpy as np
import pytest
from numpy.testing import assert_allclose

from halfspace.queries import encoding, jobs, selection, training
from tests import brute_force as plain
from tests.helpers import assert_same_rows, collect_column


@pytest.fixture(scope="module")
def wide(duck):
    _, features, labels = plain.load_wide_rows(duck)
    return plain.with_intercept(features), labels


@pytest.fixture(scope="module")
def ring(duck):
    _, features, labels = plain.load_ring_points(duck)
    return plain.monomials(features, 15), labels


def reference_l2_weights(design, labels, **options):
    return plain.gradient_descent_path(design, labels, 0.6, 48, 7.0, **options)[-1]


def test_perceptron_fit(spark, tables, wide):
    weights, n_updates, _ = plain.perceptron(*wide, max_updates=10)
    expected = [(pos, weight, n_updates) for pos, weight in enumerate(weights)]
    assert_same_rows(training.perceptron_fit(spark, tables).collect(), expected)


def test_logistic_fit(spark, tables, wide):
    weights = plain.gradient_descent_path(*wide, 0.01, 100)[-1]
    expected = [(pos, weight, len(wide[1])) for pos, weight in enumerate(weights)]
    assert_same_rows(training.logistic_fit(spark, tables).collect(), expected)


def test_l2_logistic_fit(spark, tables, wide):
    expected = [
        (penalize_intercept, pos, weight)
        for penalize_intercept in (True, False)
        for pos, weight in enumerate(
            reference_l2_weights(*wide, penalize_intercept=penalize_intercept)
        )
    ]
    assert_same_rows(training.l2_logistic_fit(spark, tables).collect(), expected)


def test_minibatch_logistic_fit(spark, tables, wide):
    result = training.minibatch_logistic_fit(spark, tables)
    cost = plain.cost(*wide, collect_column(result, "weight", "pos"), l2=7)
    assert_same_rows(
        result.select("n_rows", "cost").distinct().collect(), [(len(wide[1]), cost)]
    )
    assert cost <= plain.optimal_cost(*wide, l2=7) + 0.001


def test_l2_logistic_converged(spark, tables, ring):
    result = training.l2_logistic_converged(spark, tables)
    cost = plain.cost(*ring, collect_column(result, "weight", "term"), l2=7)
    assert_same_rows(
        result.select("n_rows", "cost").distinct().collect(), [(len(ring[1]), cost)]
    )
    assert cost <= plain.optimal_cost(*ring, l2=7) * (1 + 1e-6)


def test_polynomial_logistic_fit(spark, tables, duck):
    ids, features, labels = plain.load_ring_points(duck)
    design = plain.monomials(features, 2)
    probabilities = plain.probability(
        design @ plain.gradient_descent_path(design, labels, 0.6, 100)[-1]
    )
    expected = zip(
        ids.tolist(),
        labels.tolist(),
        probabilities.tolist(),
        (probabilities >= 0.5).tolist(),
    )
    assert_same_rows(
        training.polynomial_logistic_fit(spark, tables).collect(), expected
    )


def test_polynomial_l2_logistic_fit(spark, tables, ring):
    result = training.polynomial_l2_logistic_fit(spark, tables)
    assert_allclose(
        collect_column(result, "weight", "term"),
        reference_l2_weights(*ring),
        rtol=1e-9,
        atol=1e-13,
    )
    terms = 2.0 ** collect_column(result, "power_a", "term") * 3.0 ** collect_column(
        result, "power_b", "term"
    )
    assert_allclose(terms, plain.monomials([[2, 3]], 15)[0])


def test_training_history(spark, tables, ring):
    weight_history = plain.gradient_descent_path(*ring, 0.6, 48, 7.0)
    costs = [plain.cost(*ring, weights, l2=7) for weights in weight_history]
    expected = [
        (step, costs[step - 1], costs[step], weight_history[step][0])
        for step in range(1, 49)
    ]
    assert_same_rows(training.training_history(spark, tables).collect(), expected)


def test_training_resume(spark, tables, duck):
    _, features, labels = plain.load_ring_points(duck)
    weight_history = plain.gradient_descent_path(
        plain.monomials(features, 20), labels, 0.6, 100
    )
    assert_same_rows(
        training.training_resume(spark, tables).collect(),
        zip(range(231), weight_history[40], weight_history[100]),
    )


def test_polynomial_l2_per_batch(spark, tables, duck, ring):
    batch_ids = plain.load_ring_points(duck, "batch_id")[0]
    expected = []
    for batch_id in set(batch_ids.tolist()):
        batch = [values[batch_ids == batch_id] for values in ring]
        weights = reference_l2_weights(*batch)
        expected.append(
            (
                batch_id,
                len(batch[1]),
                weights[0],
                plain.cost(*batch, weights, 7),
                plain.accuracy(*batch, weights),
            )
        )
    assert_same_rows(
        training.polynomial_l2_per_batch(spark, tables).collect(),
        expected,
        tolerance=1e-7,
    )


def test_lambda_steps_sweep(spark, tables, ring):
    weight_histories = {
        l2: plain.gradient_descent_path(*ring, 0.6, 96, l2) for l2 in (0, 1, 7, 50, 500)
    }
    expected = [
        (
            l2,
            steps,
            plain.cost(*ring, weight_history[steps], l2),
            plain.accuracy(*ring, weight_history[steps]),
        )
        for l2, weight_history in weight_histories.items()
        for steps in (12, 24, 48, 96)
    ]
    assert_same_rows(selection.lambda_steps_sweep(spark, tables).collect(), expected)


def test_out_of_fold_predictions(spark, tables, duck, wide):
    design, labels = wide
    result = (
        selection.out_of_fold_predictions(spark, tables)
        .toPandas()
        .sort_values("row_id")
    )
    assert result.row_id.tolist() == plain.load_wide_rows(duck)[0].tolist()
    for label in (0, 1):
        fold_sizes = np.bincount(result.fold[labels == label]).tolist()
        assert fold_sizes == [
            len(fold_labels)
            for fold_labels in np.array_split(labels[labels == label], 5)
        ]
    for fold in range(5):
        in_fold = (result.fold == fold).to_numpy()
        expected = plain.probability(
            design[in_fold] @ reference_l2_weights(design[~in_fold], labels[~in_fold])
        )
        assert_allclose(result.probability[in_fold], expected, rtol=1e-9)
    assert (result.prediction == (result.probability >= 0.5)).all()


def test_trainer_comparison(spark, tables, duck):
    _, features, labels = plain.load_pets(duck, distinct=True)
    design = plain.with_intercept(features)
    n_train = len(labels) * 4 // 5
    candidate_lines = duck(
        "SELECT theta0, theta1, theta2 FROM candidate_lines ORDER BY candidate_id"
    )
    best_line = min(
        candidate_lines,
        key=lambda line: plain.count_line_errors(
            features[:n_train], labels[:n_train], line
        ),
    )
    trainers = {
        "random_search": (best_line, lambda scores: scores <= 0),
        "perceptron": (
            plain.perceptron(design[:n_train], labels[:n_train], 10)[0],
            lambda scores: scores > 0,
        ),
        "logistic": (
            plain.gradient_descent_path(design[:n_train], labels[:n_train], 0.01, 100)[
                -1
            ],
            lambda scores: scores >= 0,
        ),
    }
    expected = []
    for trainer, (weights, predict) in trainers.items():
        is_correct = (
            predict(
                weights[0] + weights[1] * features[:, 0] + weights[2] * features[:, 1]
            )
            == labels
        )
        for split, split_correct in (
            ("train", is_correct[:n_train]),
            ("test", is_correct[n_train:]),
        ):
            expected.append(
                (
                    trainer,
                    split,
                    *weights,
                    len(split_correct),
                    100 * split_correct.mean(),
                )
            )
    assert_same_rows(jobs.trainer_comparison(spark, tables).collect(), expected)


def test_embeddings_one_vs_rest(spark, tables, duck):
    valid_filter = "label IS NOT NULL AND len(embedding) = 64 AND len([v FOR v IN embedding IF isfinite(v)]) = 64"
    ids, features, labels = plain.load(
        duck, f"SELECT vec_id, embedding, label FROM embeddings WHERE {valid_filter}"
    )
    design = plain.with_intercept(features)
    classes = np.unique(labels)
    scores = np.column_stack(
        [design @ reference_l2_weights(design, labels == label) for label in classes]
    )
    predictions = classes[scores.argmax(axis=1)]
    probabilities = plain.probability(scores.max(axis=1))
    expected = zip(
        ids.tolist(), labels.tolist(), predictions.tolist(), probabilities.tolist()
    )
    assert_same_rows(training.embeddings_one_vs_rest(spark, tables).collect(), expected)


def test_encode_train_score(spark, tables, duck):
    columns = "CASE WHEN isfinite(experience_years) THEN experience_years END AS years, remarks, department"
    employees = duck(
        f"SELECT {columns}, promoted FROM employees WHERE promoted IN (0, 1) AND years NOTNULL"
    )
    remarks, departments = (list({row[index] for row in employees}) for index in (1, 2))

    def encode_features(years, remark, department):
        return [
            1,
            years / 10,
            *(remark == category for category in remarks),
            *(department == category for category in departments),
        ]

    weights = reference_l2_weights(
        np.array([encode_features(*row[:3]) for row in employees]),
        np.array([row[3] for row in employees]),
    )
    expected = []
    for employee_id, *values in duck(
        f"SELECT DISTINCT employee_id, {columns} FROM new_hires"
    ):
        is_encodable = (
            values[0] is not None and values[1] in remarks and values[2] in departments
        )
        probability = (
            float(plain.probability(weights @ encode_features(*values)))
            if is_encodable
            else None
        )
        expected.append(
            (employee_id, probability, probability >= 0.5 if is_encodable else None)
        )
    assert_same_rows(encoding.encode_train_score(spark, tables).collect(), expected)
