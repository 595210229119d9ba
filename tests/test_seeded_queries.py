"""Check invariants and statistical properties of random and approximate queries, which have no single correct output."""

import math

import numpy as np
import pytest

from halfspace.queries import (
    encoding,
    inspection,
    jobs,
    preparation,
    selection,
    sources,
    training,
)
from tests import brute_force as plain
from tests.helpers import assert_same_rows


def row_count(duck, table):
    return duck(f"SELECT count(*) FROM {table}")[0][0]


def assert_mean(values, expected):
    assert abs(values.mean() - expected) <= 5 * values.std() / math.sqrt(len(values))


def assert_band(points, mean_squared_radius):
    assert_mean(points.feature1, 0)
    assert_mean(points.feature2, 0)
    assert_mean(points.feature1**2 + points.feature2**2, mean_squared_radius)
    assert points[["feature1", "feature2"]].stack().between(-0.9, 0.999).all()


def assert_uniform_sampling(mask, fraction):
    for subset in (
        mask[: len(mask) // 2],
        mask[len(mask) // 2 :],
        mask[::5],
        mask[1::2],
    ):
        assert abs(subset.mean() - fraction) <= 2.5 / math.sqrt(len(subset))


def test_gaussian_classes(spark, tables, duck):
    class_size = math.ceil(row_count(duck, "animal_readings") / 2)
    result = sources.gaussian_classes(spark, tables).toPandas().sort_values("row_id")
    assert result.row_id.tolist() == list(range(2 * class_size))
    assert result.label.tolist() == [0] * class_size + [1] * class_size
    for label, means in enumerate([(5, 8), (8, 5)]):
        noise = (
            result[result.label == label][
                ["whisker_length", "ear_flappiness_index"]
            ].to_numpy()
            - means
        )
        within_one_std = (abs(noise) <= 1).mean(axis=0)
        correlation = np.corrcoef(noise.T)[0, 1]
        stats = [*noise.mean(axis=0), *noise.std(axis=0), *within_one_std, correlation]
        assert stats == pytest.approx(
            [0, 0, 1, 1, 0.6827, 0.6827, 0], abs=5 / math.sqrt(class_size)
        )


def test_ring_classes(spark, tables, duck):
    n_rows = row_count(duck, "ring_points")
    result = sources.ring_classes(spark, tables).toPandas().sort_values("row_id")
    assert result.row_id.tolist() == list(range(n_rows))
    assert (result.label == (result.row_id < 58 * n_rows // 118)).all()
    assert_band(result[result.label == 1], 0.035)
    assert_band(result[result.label == 0], 0.37833)


def test_boundary_noise(spark, tables, duck):
    result = sources.boundary_noise(spark, tables)
    source_rows = duck(
        "SELECT 'given', point_id, feature1, feature2, label FROM ring_points"
    )
    assert_same_rows(
        result.where("origin = 'given'").collect(), source_rows, tolerance=0
    )
    for origin, label, mean_squared_radius in (
        ("inner_noise", 0, 0.09263),
        ("outer_noise", 1, 0.20513),
    ):
        noise = result.where(result.origin == origin).toPandas()
        assert sorted(noise.point_id) == list(range(math.ceil(len(source_rows) / 59)))
        assert set(noise.label) == {label}
        assert_band(noise, mean_squared_radius)


def test_train_test_split(spark, tables, duck):
    rows = sorted(preparation.train_test_split(spark, tables).collect())
    readings = duck("SELECT DISTINCT reading_id, label FROM animal_readings")
    assert_same_rows([row[:2] for row in rows], readings)
    test_mask = np.array([row.split == "test" for row in rows])
    assert test_mask.sum() == math.ceil(len(readings) / 5)
    assert_uniform_sampling(test_mask, 0.2)


def test_kfold_assign(spark, tables, duck):
    rows = sorted(preparation.kfold_assign(spark, tables).collect())
    points = duck("SELECT point_id, label FROM ring_points WHERE label IN (0, 1)")
    assert_same_rows([row[:2] for row in rows], points)
    for label in (0, 1):
        folds = np.array([row.fold for row in rows if row.label == label])
        assert np.bincount(folds).tolist() == [
            len(part) for part in np.array_split(folds, 5)
        ]
        for fold in range(5):
            assert_uniform_sampling(folds == fold, 0.2)


def test_scatter_sample(spark, tables, duck):
    ids, features, labels = plain.load_pets(duck, distinct=True)
    result = (
        preparation.scatter_sample(spark, tables).toPandas().sort_values("reading_id")
    )
    readings = set(zip(labels, ids, *features.T))
    assert set(result.drop(columns="sample_no").itertuples(index=False)) <= readings
    assert result.reading_id.is_unique
    for label in (0, 1):
        sample = result[result.label == label]
        reading_ids = ids[labels == label]
        assert sample.sample_no.tolist() == list(
            range(1, min(500, len(reading_ids)) + 1)
        )
        assert abs(
            (sample.reading_id < np.median(reading_ids)).mean() - 0.5
        ) <= 2.5 / math.sqrt(len(sample))


def test_random_search_job(spark, tables, duck):
    _, features, labels = plain.load_pets(duck)
    rows = jobs.random_search_job(spark, tables).collect()
    weights = rows[0][3:6]
    x1_grid = enumerate(np.linspace(2, 10, 100))
    errors = plain.count_line_errors(features, labels, weights)
    expected = [
        (
            i,
            x1,
            -(weights[0] + weights[1] * x1) / weights[2],
            *weights,
            errors,
            len(labels),
        )
        for i, x1 in x1_grid
    ]
    assert_same_rows(rows, expected)
    assert plain.fraction_of_better_lines(features, labels, weights) <= 0.15


@pytest.mark.parametrize("query", [jobs.holdout_evaluate_job, jobs.holdout_evaluate])
def test_holdout_queries(spark, tables, duck, query):
    _, features, labels = plain.load_pets(duck, distinct=True)
    test, train = sorted(query(spark, tables).collect())
    assert (test.split, train.split, test[3:]) == ("test", "train", train[3:])
    assert (test.n_rows, test.n_rows + train.n_rows) == (
        math.ceil(len(labels) / 5),
        len(labels),
    )
    assert test.errors + train.errors == plain.count_line_errors(
        features, labels, test[4:]
    )
    assert abs(
        test.errors / test.n_rows - train.errors / train.n_rows
    ) <= 6 / math.sqrt(len(labels))
    assert (
        plain.fraction_of_better_lines(features, labels, test[4:]) <= 16 / test.best_k
    )


def test_cross_validate(spark, tables, duck):
    _, features, labels = plain.load_pets(duck, distinct=True)
    result = (
        selection.cross_validate(spark, tables).toPandas().sort_values(["k", "fold"])
    )
    budgets = [1, 10, 50, 100, 200, 250]
    fold_sizes = sum(
        np.array([len(part) for part in np.array_split(labels[labels == label], 5)])
        for label in (0, 1)
    )
    expected_folds = [[k, *fold] for k in budgets for fold in enumerate(fold_sizes)]
    assert result[["k", "fold", "validation_rows"]].values.tolist() == expected_folds
    assert result.theta0.is_unique
    for row in result.itertuples():
        weights = (row.theta0, row.theta1, row.theta2)
        assert row.train_errors + row.validation_errors == plain.count_line_errors(
            features, labels, weights
        )
        assert (
            plain.fraction_of_better_lines(features[:3000], labels[:3000], weights)
            <= 16 / row.k
        )
    mean_errors = result.groupby("k").validation_errors.mean()
    assert result.mean_errors.tolist() == pytest.approx(mean_errors[result.k].tolist())
    assert (result.is_best == (result.k == mean_errors.idxmin())).all()


def test_approx_random_search(spark, tables, duck):
    _, features, labels = plain.load_pets(duck)
    candidates = duck("SELECT * FROM candidate_lines")
    error_rates = {
        row[0]: plain.count_line_errors(features, labels, row[1:]) / len(labels)
        for row in candidates
    }
    (result,) = training.approx_random_search(spark, tables).collect()
    assert result.n_rows == len(labels)
    assert error_rates[result.candidate_id] <= min(error_rates.values()) + 0.005
    assert result.error_rate == pytest.approx(
        error_rates[result.candidate_id], abs=0.005
    )


def test_approx_encoded_width(spark, tables, duck):
    rows = encoding.approx_encoded_width(spark, tables).collect()
    assert sorted(row.column_name for row in rows) == [
        "department",
        "gender",
        "remarks",
        "team_id",
    ]
    for name, null_count, n_categories in rows:
        values = [value for (value,) in duck(f"SELECT {name} FROM employees")]
        assert null_count == values.count(None)
        assert n_categories == pytest.approx(len(set(values)), rel=0.05, abs=1)


def test_approx_feature_ranges(spark, tables, duck):
    matrix = np.array(
        duck("SELECT cells FROM feature_rows WHERE len(cells) = 41"), dtype=float
    )[:, 0]
    rows = sorted(inspection.approx_feature_ranges(spark, tables).collect())
    assert [row.pos for row in rows] == list(range(40))
    for pos, n_values, *estimates in rows:
        values = matrix[np.isfinite(matrix[:, pos]), pos]
        assert n_values == len(values)
        for quantile, estimate in zip((0.01, 0.5, 0.99), estimates):
            assert estimate in values
            assert (values < estimate).sum() <= (quantile + 0.001) * n_values + 1
            assert (values <= estimate).sum() >= (quantile - 0.001) * n_values - 1


def test_wide_training_job_matches_reference_weights_and_error_counts(
    spark, tables, duck
):
    _, features, labels = plain.load_wide_rows(duck)
    design = plain.with_intercept(features)
    result = jobs.wide_training_job(spark, tables).orderBy("pos").toPandas()
    np.testing.assert_allclose(
        result.logistic_weight,
        plain.gradient_descent_path(design, labels, 0.01, 100)[-1],
        atol=1e-11,
    )
    np.testing.assert_allclose(
        result.perceptron_weight, plain.perceptron(design, labels, 10)[0]
    )
    expected_errors = [
        int(((design @ result[f"{job}_weight"] > 0) == labels).sum())
        for job in ("search", "holdout")
    ]
    row = result.iloc[0]
    assert [row.n_rows, row.search_errors, row.train_errors + row.test_errors] == [
        len(labels),
        *expected_errors,
    ]
