"""Test that single-task and distributed training produce the same model for each group."""

import numpy as np
import pytest

from halfspace import evaluate_models
from halfspace.frames import create_small_dataframe
from halfspace.training import groups, perceptron
from halfspace.training.logistic import Descent
from tests import brute_force as plain
from tests.helpers import assert_same_rows, make_noisy_classes

GROUP_SIZES = {"hot": 120, None: 70, "": 60, "small": 20, "single": 1}
GROUP_KEYS = np.random.default_rng(0).permutation(
    np.array([key for key, size in GROUP_SIZES.items() for _ in range(size)])
)


def make_grouped_examples(spark, features, labels):
    rows = zip(GROUP_KEYS, range(len(GROUP_KEYS)), features.tolist(), labels.tolist())
    return create_small_dataframe(
        spark, rows, "key string, row_id int, features array<double>, label int"
    ).repartition(4)


@pytest.mark.parametrize(("max_task_rows", "page"), [(1000, 10), (50, 10), (50, 2)])
def test_logistic_per_group(spark, monkeypatch, max_task_rows, page):
    monkeypatch.setattr(groups, "LARGE_GROUPS_PER_PAGE", page)
    features, labels = make_noisy_classes(len(GROUP_KEYS))
    expected = []
    for key, size in GROUP_SIZES.items():
        group_data = (
            plain.monomials(features[GROUP_KEYS == key], 3),
            labels[GROUP_KEYS == key],
        )
        weights = plain.gradient_descent_path(*group_data, 0.6, 12, 7.0)[-1]
        metrics = (
            plain.cost(*group_data, weights),
            plain.cost(*group_data, weights, 7.0),
            plain.accuracy(*group_data, weights),
        )
        expected.append(
            (
                key,
                weights.tolist(),
                size,
                *metrics,
                3,
                "no key" if key is None else f"key={key}",
            )
        )
    df = make_grouped_examples(spark, features, labels)
    models = groups.fit_logistic_per_group(
        df, "key", 2, Descent(0.6, 12, 7.0), 3, max_task_rows
    )
    assert_same_rows(models.collect(), expected)


def test_evaluate_models_accepts_group_models(spark):
    df = make_grouped_examples(spark, *make_noisy_classes(len(GROUP_KEYS)))
    hot_model = groups.fit_logistic_per_group(
        df, "key", 2, Descent(0.6, 12, 7.0), 3
    ).filter("key = 'hot'")
    columns = ["model_name", "n_rows", "loss", "cost", "accuracy"]
    metrics = evaluate_models(df.filter("key = 'hot'"), hot_model, l2=7.0)
    assert_same_rows(
        metrics.select(columns).collect(), hot_model.select(columns).collect()
    )


@pytest.mark.parametrize("max_task_rows", [1000, 20])
def test_perceptron_per_group(spark, max_task_rows):
    features = (
        np.random.default_rng(1).integers(-4, 5, (len(GROUP_KEYS), 2)).astype(float)
    )
    labels = np.where(
        GROUP_KEYS == "hot", features.prod(axis=1) > 0, features[:, 0] > 0
    ).astype(int)
    features[GROUP_KEYS == "", 0] += np.where(labels[GROUP_KEYS == ""] == 1, 9, -9)
    expected = []
    for key, size in GROUP_SIZES.items():
        weights, *outcome = plain.perceptron(
            plain.with_intercept(features[GROUP_KEYS == key]),
            labels[GROUP_KEYS == key],
            8,
        )
        expected.append((key, size, weights.tolist(), *outcome))
    assert {row[-1] for row in expected if row[1] > 50} == {True, False}
    df = make_grouped_examples(spark, features, labels)
    models = groups.fit_perceptron_per_group(df, "key", 2, ["row_id"], 8, max_task_rows)
    assert_same_rows(models.collect(), expected)


def test_large_real_valued_groups_are_scanned_only_when_prefix_is_correctly_classified(
    spark, monkeypatch
):
    features, labels = make_noisy_classes(len(GROUP_KEYS))
    hot_indices = np.flatnonzero(GROUP_KEYS == "hot")
    features[hot_indices, 0] += np.where(labels[hot_indices] == 1, 9, -9)
    features[hot_indices[-1]], labels[hot_indices[-1]] = (-2.5, 0.0), 1
    expected = []
    for key, size in GROUP_SIZES.items():
        weights, *outcome = plain.perceptron(
            plain.with_intercept(features[GROUP_KEYS == key]),
            labels[GROUP_KEYS == key],
            100,
        )
        expected.append((key, size, weights.tolist(), *outcome))
    assert expected[0][-1] and expected[1][-2:] == (100, False)

    scanned_groups = []
    original_scan = perceptron._first_per_group
    monkeypatch.setattr(
        perceptron,
        "_first_per_group",
        lambda *args: scanned_groups.extend(args[1]) or original_scan(*args),
    )
    models = groups.fit_perceptron_per_group(
        make_grouped_examples(spark, features, labels), "key", 2, ["row_id"], 100, 50
    )
    assert_same_rows(models.collect(), expected)
    assert len(set(scanned_groups)) == 1 and 1 < len(scanned_groups) <= expected[0][-2]
