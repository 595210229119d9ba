import re
from dataclasses import replace
from functools import partial
from math import inf, nan

import numpy as np
import pytest
from numpy.testing import assert_allclose
from pyspark.errors import SparkRuntimeException

from halfspace import LinearModel, evaluate_models, model_table
from halfspace.frames import create_small_dataframe
from halfspace.functions.polynomial import term_count
from halfspace.operators import inspection, metrics, scoring, thresholds
from halfspace.operators.thresholds import evaluate_thresholds
from halfspace.queries.metrics import threshold_evaluation
from halfspace.session import session_settings
from tests import brute_force as plain
from tests.helpers import (
    assert_same_rows,
    collect_column,
    make_examples_df,
    make_noisy_classes,
    physical_plan,
)


def random_model(degree: int, n_features: int = 2, name: str = "model") -> LinearModel:
    n_weights = n_features + 1 if degree == 1 else term_count(degree)
    return LinearModel(
        np.random.default_rng(n_weights).normal(size=n_weights), degree, model_name=name
    )


@pytest.mark.parametrize(
    ("degree", "n_features", "in_python"),
    [(1, 2, False), (1, 12, False), (1, 30, True), (6, 2, False), (20, 2, True)],
)
def test_jvm_and_arrow_scoring_match_reference_and_return_null_for_invalid_vectors(
    spark, degree, n_features, in_python
):
    features, _ = make_noisy_classes(40, n_features)
    invalid = [
        None,
        [],
        [1.0] * (n_features + 1),
        *[[value] * n_features for value in (None, nan, inf)],
    ]
    df = create_small_dataframe(
        spark,
        enumerate([*features.tolist(), *invalid]),
        "row_id int, features array<double>",
    )
    model = random_model(degree, n_features)
    scored = model.transform(df.repartition(3))
    design = (
        plain.with_intercept(features)
        if degree == 1
        else plain.monomials(features, degree)
    )
    expected = [
        (score, plain.probability(score), int(score >= 0))
        for score in design @ model.weights
    ]
    expected += [(None, None, None)] * len(invalid)
    assert_same_rows(
        scored.drop("features").collect(),
        [(row_id, *row) for row_id, row in enumerate(expected)],
    )
    assert ("ArrowEvalPython" in physical_plan(scored)) == in_python


@pytest.mark.parametrize("companions", [[], [random_model(9, name="wide")]])
def test_point_on_decision_boundary_is_negative_by_sign_and_positive_by_probability(
    spark, companions
):
    boundary_df = make_examples_df(
        spark, [[value, value] for value in np.linspace(0.1, 0.9, 50)], [1] * 50
    )
    base_model = LinearModel((0.0, 0.3, -0.3), positive_label=5, negative_label=-1)
    models = [
        replace(base_model, rule=rule, model_name=rule)
        for rule in ("sign", "probability")
    ]
    scored = scoring.apply_models(boundary_df, models + companions).filter(
        "model_name != 'wide'"
    )
    assert sorted(scored.select("model_name", "prediction").distinct().collect()) == [
        ("probability", 5),
        ("sign", -1),
    ]


def test_metrics_are_independent_of_page_size(spark, monkeypatch):
    examples = make_examples_df(spark, *make_noisy_classes(60))
    models = model_table(
        spark, [random_model(degree, name=f"degree {degree}") for degree in range(1, 6)]
    )
    metric_fns = (evaluate_models, metrics.cost_gradients)
    single_page_results = [
        metric_fn(examples, models, 7.0).collect() for metric_fn in metric_fns
    ]
    for module in (scoring, metrics):
        monkeypatch.setattr(module, "MODELS_PER_PAGE", 2)
    for metric_fn, expected in zip(metric_fns, single_page_results):
        assert_same_rows(metric_fn(examples, models, 7.0).collect(), expected)


def test_handles_empty_models_or_examples(spark):
    examples = make_examples_df(spark, *make_noisy_classes(5))
    assert scoring.score_models(examples, model_table(spark, [])).count() == 0
    result = evaluate_models(examples.limit(0), model_table(spark, [random_model(1)]))
    assert result.collect() == [("model", 0, 0, None, None, None, None)]


@pytest.mark.parametrize("figure", ["accuracy", "loss"])
def test_metrics_reject_invalid_examples(spark, figure):
    examples = make_examples_df(spark, [[1.0, 2.0], [nan, 2.0]], [0, 1])
    with pytest.raises(SparkRuntimeException, match="validate the rows first"):
        evaluate_models(examples, model_table(spark, [random_model(1)])).select(
            figure
        ).collect()


def test_gradient_matches_finite_differences_of_the_cost(spark):
    features, labels = make_noisy_classes(80)
    model = random_model(3)
    gradients = metrics.cost_gradients(
        make_examples_df(spark, features, labels), model_table(spark, [model]), l2=7.0
    )
    cost = partial(plain.cost, plain.monomials(features, 3), labels, l2=7)
    expected = [
        (cost(model.weights + delta) - cost(model.weights - delta)) / 2e-6
        for delta in 1e-6 * np.eye(10)
    ]
    assert_allclose(collect_column(gradients, "gradient", "term"), expected, atol=1e-8)


@pytest.mark.parametrize(
    "arguments",
    [{"weights": [1.0]}, {"weights": [1.0] * 5, "degree": 2}, {"rule": "other"}],
)
def test_rejects_invalid_model_arguments(arguments):
    with pytest.raises(ValueError):
        LinearModel(**{"weights": [0.0, 1.0], **arguments})


def test_unknown_model_name_raises_key_error(spark):
    with pytest.raises(KeyError, match="absent"):
        scoring.find_model(model_table(spark, [random_model(1)]), "absent")


def test_gradient_is_independent_of_other_models_in_table(spark):
    examples = make_examples_df(spark, [[1e20, 0.5], [0.1, 0.2]], [0, 1])
    model = random_model(1, name="line")
    single_model_df, multi_model_df = (
        model_table(spark, models) for models in ([model], [model, random_model(20)])
    )
    expected = metrics.cost_gradients(examples, single_model_df).collect()
    assert np.isfinite([row.gradient for row in expected]).all()
    assert_same_rows(
        metrics.cost_gradients(examples, multi_model_df)
        .filter("model_name = 'line'")
        .collect(),
        expected,
    )


def test_zero_crossings_returns_contour_at_requested_level(spark):
    grid_df = inspection.score_grid(
        model_table(spark, [LinearModel([0, 2, 0])]), (-1, 1), (-1, 1), size=4
    )
    assert_allclose(
        collect_column(inspection.zero_crossings(grid_df, level=0.01), "a", "j"),
        [0.005] * 4,
    )


def test_threshold_evaluation_matches_brute_force(spark, tables, duck):
    _, features, labels = plain.load_pets(duck)
    expected = []
    for name, (w0, w1, w2) in duck(
        "SELECT model_name, weights FROM linear_models WHERE family = 'pets'"
    ):
        scores = w0 + w1 * features[:, 0] + w2 * features[:, 1]
        auc = (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2
        errors, threshold = min(
            (int(((scores > t) != labels).sum()), t) for t in set(scores.tolist())
        )
        expected.append((name, len(labels), float(auc), threshold, errors))
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert_same_rows(
            threshold_evaluation(spark, tables).collect(), expected, tolerance=1e-12
        )


def test_thresholds_handle_single_class_and_empty_inputs(spark):
    examples = make_examples_df(spark, [[1.0], [2.0]], [0, 0])
    models = model_table(spark, [LinearModel([0, 1])])
    assert evaluate_thresholds(examples, models).collect() == [
        ("model", 2, None, 2.0, 0)
    ]
    assert evaluate_thresholds(examples.limit(0), models).isEmpty()
    assert evaluate_thresholds(examples, models.limit(0)).isEmpty()


def test_scores_are_shuffled_once_and_partition_count_scales_with_examples_and_models(
    spark,
):
    def get_partition_count(n_rows: int, n_models: int) -> int:
        examples = spark.range(n_rows).selectExpr(
            "array(double(id)) AS features", "int(id % 2) AS label"
        )
        models = model_table(
            spark,
            [
                LinearModel([index, 1], model_name=str(index))
                for index in range(n_models)
            ],
        )
        plan = physical_plan(evaluate_thresholds(examples, models))
        assert not re.search(r"Aggregate\(keys?=\[[^]]*score", plan)
        (n_partitions,) = re.findall(r"Exchange \w+\(.*score.*, (\d+)\)", plan)
        return int(n_partitions)

    assert (
        get_partition_count(1 << 30, 6)
        == get_partition_count(1 << 31, 3)
        == 6 * get_partition_count(1 << 30, 1)
    )


@pytest.mark.parametrize(("batch_rows", "page_size"), [(1, 128), (3, 2), (10_000, 128)])
def test_thresholds_aggregate_tied_scores_across_batches_and_partitions(
    spark, monkeypatch, batch_rows, page_size
):
    monkeypatch.setattr(thresholds, "MODELS_PER_PAGE", page_size)
    features, labels = make_noisy_classes(1200, n_features=1)
    features = features.round(1)
    models = [LinearModel([0, slope], model_name=str(slope)) for slope in (-1, 0, 1)]
    expected = []
    for model in models:
        scores = 0.0 + model.weights[1] * features[:, 0]
        auc = (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2
        errors, threshold = min(
            (int(((scores > t) != labels).sum()), t) for t in set(scores.tolist())
        )
        expected.append((model.model_name, len(labels), float(auc), threshold, errors))
    examples = make_examples_df(spark, features, labels).repartition(3)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows)}
    ):
        assert_same_rows(
            evaluate_thresholds(examples, model_table(spark, models)).collect(),
            expected,
            tolerance=1e-12,
        )


def test_thresholds_handle_edge_case_scores_and_null_or_duplicate_model_names(spark):
    examples = make_examples_df(
        spark, [[-1.0], [0.0], [0.0], [0.0], [1.0]], [0, 0, 1, 0, 1]
    ).repartition(3)
    models = [
        LinearModel([-0.0, 0], model_name="signed zeros"),
        LinearModel([0, inf], model_name="not finite"),
        LinearModel([0, 1], model_name="reversed", positive_label=0, negative_label=1),
        *[LinearModel([0, 1], model_name="twice")] * 2,
    ]
    actual = evaluate_thresholds(examples, model_table(spark, models)).collect()
    assert {name: repr(values) for name, *values in actual} == {
        "signed zeros": repr([5, 0.5, 0.0, 2]),
        "not finite": repr([5, 0.5, -inf, 2]),
        "reversed": repr([5, 1 / 6, -1.0, 3]),
        "twice": repr([10, 5 / 6, 0.0, 2]),
    }
    null_name_df = model_table(spark, [LinearModel([0, 1], model_name=None)])
    assert evaluate_thresholds(examples, null_name_df).collect() == [
        (None, 5, 5 / 6, 0.0, 1)
    ]


@pytest.mark.parametrize("row", [([1.0], None), ([None], 1), ([nan], 0), (None, 1)])
def test_thresholds_reject_invalid_examples(spark, row):
    examples = create_small_dataframe(
        spark, [([2.0], 1), row], "features array<double>, label int"
    )
    with pytest.raises(SparkRuntimeException, match="validate the rows first"):
        evaluate_thresholds(
            examples, model_table(spark, [LinearModel([0, 1])])
        ).collect()
