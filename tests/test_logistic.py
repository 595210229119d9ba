import math
from dataclasses import replace

import numpy as np
import pytest
from numpy.testing import assert_allclose
from pyspark.errors import PythonException
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from halfspace import frames
from halfspace.errors import NotConvergedError, NoUsableRowsError, ResumeMismatchError
from halfspace.sources.synthetic import add_boundary_noise, ring_classes
from halfspace.training import blocks, lookahead, one_vs_rest
from halfspace.training.logistic import (
    Descent,
    ModelSpec,
    fit_logistic,
    fit_models,
    resume_logistic,
)
from halfspace.training.newton import Newton, fit_minibatch, fit_newton
from halfspace.training.progress import Progress
from tests import brute_force as plain
from tests.helpers import assert_same_rows, make_examples_df, make_noisy_classes

FEATURES, LABELS = make_noisy_classes(400)


@pytest.fixture(scope="module")
def examples(spark):
    return make_examples_df(spark, FEATURES, LABELS)


@pytest.fixture
def scans(monkeypatch):
    """Record the number of weight vectors evaluated per scan. Set ``fail_at`` to N to make the Nth scan fail."""

    class ScanLog(list):
        fail_at = None

    scan_log = ScanLog()
    original_scan = blocks.logistic_totals

    def record_scan(cached_blocks, basis, weights, *args):
        scan_log.append(len(weights))
        if len(scan_log) == scan_log.fail_at:
            raise ConnectionError("the cluster went away")
        return original_scan(cached_blocks, basis, weights, *args)

    monkeypatch.setattr(blocks, "logistic_totals", record_scan)
    return scan_log


def assert_matches_reference_descent(
    fit, design, labels, descent, tolerance=1e-10, initial_weights=None
):
    path = plain.gradient_descent_path(
        design, labels, *vars(descent).values(), start=initial_weights
    )
    assert [state.step for state in fit.states] == list(range(descent.steps + 1))
    assert_allclose(
        [state.weights for state in fit.states], path, rtol=tolerance, atol=tolerance
    )
    expected_costs = [
        plain.cost(design, labels, weights, descent.l2) for weights in path
    ]
    assert_allclose(
        [state.cost for state in fit.states], expected_costs, rtol=tolerance
    )


def test_first_step_matches_hand_computed_values(spark):
    df = make_examples_df(
        spark, [[2, 1], [3, 2], [4, 4], [1, 5], [2, 6], [3, 7]], [1, 1, 1, 0, 0, 0]
    )
    initial_state, updated_state = fit_logistic(df, Descent(steps=1)).states
    assert initial_state.loss == pytest.approx(math.log(2))
    assert updated_state.weights == pytest.approx([0, 1 / 400, -11 / 1200])


def test_intercept_is_penalized_only_when_enabled(spark):
    df = make_examples_df(spark, [[0], [0]], [0, 1])
    specs = [
        ModelSpec(Descent(1.0, 1, l2=1.0, penalize_intercept=enabled), start=[1, 0])
        for enabled in (True, False)
    ]
    assert [1 - state.weights[0] for state in fit_models(df, specs)] == pytest.approx(
        [1.231059, 0.231059], 1e-5
    )


def test_lookahead_runs_100_steps_in_at_most_6_scans(examples, scans):
    descent = Descent(0.6, 100, l2=7.0)
    assert_matches_reference_descent(
        fit_logistic(examples, descent, degree=6),
        plain.monomials(FEATURES, 6),
        LABELS,
        descent,
    )
    assert len(scans) <= 6 and sum(scans) <= 200


def test_scans_once_per_step_without_lookahead(examples, scans, monkeypatch):
    monkeypatch.setattr(lookahead, "MAX_PRODUCTS", 0)
    descent = Descent(0.6, 5)
    assert_matches_reference_descent(
        fit_logistic(examples, descent), plain.with_intercept(FEATURES), LABELS, descent
    )
    assert scans == [1] * 6


@pytest.mark.parametrize(
    ("scale", "descent", "start"),
    [
        pytest.param(1.0, Descent(40.0, 12), None, id="oscillating"),
        pytest.param(1.0, Descent(0.6, 12, l2=4000.0), None, id="diverging"),
        pytest.param(1.0, Descent(0.6, 60), [0.0, 900.0, -900.0], id="saturated"),
        pytest.param(1e4, Descent(1e-8, 60), None, id="huge features"),
        pytest.param(1e-6, Descent(0.6, 60), None, id="tiny features"),
        pytest.param(
            np.array([1.0, 0.0]),
            Descent(0.6, 60, l2=7.0),
            [0.0, 0.0, 5.0],
            id="constant feature",
        ),
        pytest.param(
            np.r_[300.0, np.ones(399)][:, None], Descent(0.1, 40), None, id="outlier"
        ),
    ],
)
def test_lookahead_matches_reference_on_numerical_edge_cases(
    spark, scale, descent, start
):
    fit = fit_logistic(
        make_examples_df(spark, FEATURES * scale, LABELS), descent, start=start
    )
    assert_matches_reference_descent(
        fit, plain.with_intercept(FEATURES * scale), LABELS, descent, 1e-9, start
    )


def test_long_descent_matches_reference_and_newton_reaches_comparable_loss(
    spark, scans
):
    points = add_boundary_noise(ring_classes(spark, 118), "row_id").toPandas()
    features = points[["feature1", "feature2"]].to_numpy()
    labels = points.label.to_numpy()
    df = make_examples_df(spark, features, labels)
    descent = Descent(0.6, 5000)
    descent_fit = fit_logistic(df, descent, degree=8)
    assert_matches_reference_descent(
        descent_fit, plain.monomials(features, 8), labels, descent, tolerance=1e-9
    )
    assert len(scans) < 50
    assert (
        fit_newton(df, Newton.matching(descent, slack=0.001), degree=8).final.loss
        <= descent_fit.final.loss + 0.001
    )


def test_merging_partial_sums_on_executors_matches_reference(examples, monkeypatch):
    monkeypatch.setattr(blocks, "FAN_IN", 2)
    monkeypatch.setattr(blocks, "_MAX_CELLS_PER_TASK", 150)
    assert_matches_reference_descent(
        fit_logistic(examples, Descent(0.6, 10)),
        plain.with_intercept(FEATURES),
        LABELS,
        Descent(0.6, 10),
    )


def test_skewed_input_is_rebalanced_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(frames, "input_bytes", lambda df: 1 << 40)
    df = spark.range(0, 200_000, 1, 1).selectExpr(
        "array(double(id), 1D) AS features", "int(id % 2) AS label"
    )
    with blocks.cached_blocks(df) as cached:
        sizes = [
            size
            for _, size in cached.frame.groupBy(F.spark_partition_id())
            .sum("n_rows")
            .collect()
        ]
    assert sum(sizes) == 200_000 and max(sizes) <= 2 * 200_000 / min(
        spark.sparkContext.defaultParallelism, 16
    )


def test_evicted_blocks_are_recomputed_between_scans(spark, examples, monkeypatch):
    original_scan = blocks.logistic_totals

    def unpersist_and_scan(*args):
        for rdd in list(spark.sparkContext._jsc.getPersistentRDDs().values()):
            rdd.unpersist(True)
        return original_scan(*args)

    monkeypatch.setattr(blocks, "logistic_totals", unpersist_and_scan)
    assert_matches_reference_descent(
        fit_logistic(examples, Descent(0.6, 30)),
        plain.with_intercept(FEATURES),
        LABELS,
        Descent(0.6, 30),
    )


def test_cache_is_released_after_success_or_failure(spark, examples, scans):
    n_cached_before = len(spark.sparkContext._jsc.getPersistentRDDs())
    fit_logistic(examples, Descent(steps=1))
    scans.fail_at = len(scans) + 1
    with pytest.raises(ConnectionError):
        fit_logistic(examples)
    assert len(spark.sparkContext._jsc.getPersistentRDDs()) <= n_cached_before


def test_invalid_input_raises_descriptive_errors(spark, examples):
    with pytest.raises(NoUsableRowsError):
        fit_logistic(examples.limit(0))
    with pytest.raises(PythonException, match="validate the rows first"):
        fit_logistic(make_examples_df(spark, [[1.0], [math.nan]], [0, 1]))
    with pytest.raises(ValueError, match="starting weights"):
        fit_logistic(examples, start=[0.0])


@pytest.mark.parametrize(
    "settings",
    [{"learning_rate": 0}, {"learning_rate": math.nan}, {"steps": -1}, {"l2": -1}],
)
def test_rejects_invalid_hyperparameters(settings):
    with pytest.raises(ValueError):
        Descent(**settings)


def test_descent_resumes_from_last_complete_checkpoint_after_crash(
    spark, examples, scans, tmp_path
):
    descent = Descent(0.6, 100, l2=1.0)
    checkpoint = Progress(spark, str(tmp_path), save_every=2)
    scans.fail_at = 3
    with pytest.raises(ConnectionError):
        fit_logistic(examples, descent, degree=3, progress=checkpoint)
    (tmp_path / "v000099-dead").mkdir()
    # Simulate a partially written checkpoint.
    (tmp_path / "v000099-dead" / "part-0.parquet").write_text("cut off")
    assert_matches_reference_descent(
        resume_logistic(examples, checkpoint),
        plain.monomials(FEATURES, 3),
        LABELS,
        descent,
    )
    n_scans_at_completion = len(scans)
    assert resume_logistic(examples, checkpoint).final.step == 100
    assert len(scans) == n_scans_at_completion + 1


def test_resume_rejects_mismatched_settings_or_data(spark, examples, tmp_path):
    descent = Descent(0.6, 10)
    checkpoint = Progress(spark, str(tmp_path))
    assert (
        fit_logistic(examples, descent, progress=checkpoint, stop_after=4).final.step
        == 4
    )
    with pytest.raises(ResumeMismatchError, match="learning_rate"):
        fit_logistic(examples, replace(descent, learning_rate=0.5), progress=checkpoint)
    with pytest.raises(ResumeMismatchError):
        fit_newton(examples, progress=checkpoint)
    with pytest.raises(ResumeMismatchError, match="examples differ"):
        resume_logistic(examples.withColumn("label", 1 - F.col("label")), checkpoint)


def test_newton_matches_mllib_after_resuming_from_checkpoint(
    spark, examples, scans, tmp_path
):
    newton = Newton(l2=7.0, tolerance=1e-14)
    checkpoint = Progress(spark, str(tmp_path), save_every=1)
    scans.fail_at = 3
    with pytest.raises(ConnectionError):
        fit_newton(examples, newton, progress=checkpoint)
    fit = fit_newton(examples, newton, progress=checkpoint)
    mllib = LogisticRegression(
        regParam=2 * 7 / len(LABELS), standardization=False, tol=1e-12
    )
    expected = mllib.fit(examples.withColumn("features", array_to_vector("features")))
    assert [state.step for state in fit.states] == list(range(len(fit.states)))
    assert_allclose(
        fit.final.weights, [expected.intercept, *expected.coefficients], atol=1e-6
    )


def test_newton_converges_despite_outliers_with_large_polynomial_terms(spark):
    points = ring_classes(spark, 20_000).toPandas()
    features = points[["feature1", "feature2"]].to_numpy()
    labels = points.label.to_numpy()
    labels[::20] = 1 - labels[::20]
    baseline = fit_newton(
        make_examples_df(spark, features, labels), Newton(l2=7.0), degree=15
    ).final
    features = np.vstack([features, [[3.0, 0.0], [0.0, -3.0], [2.5, 2.5]]])
    design = plain.monomials(features, 15)
    labels = np.append(labels, design[-3:] @ baseline.weights > 0)
    fit = fit_newton(
        make_examples_df(spark, features, labels), Newton(l2=7.0), degree=15
    )
    assert fit.final.cost <= plain.cost(design, labels, baseline.weights, 7.0) * (
        1 + 1e-6
    )


def test_newton_converges_on_single_class_and_collinear_features(spark):
    assert (
        fit_newton(
            make_examples_df(spark, FEATURES[:20], [1] * 20), Newton(l2=7.0)
        ).final.cost
        < 1e-9
    )
    collinear_fit = fit_newton(
        make_examples_df(spark, np.hstack([FEATURES, FEATURES]), LABELS)
    )
    assert collinear_fit.final.cost == pytest.approx(
        plain.optimal_cost(plain.with_intercept(FEATURES), LABELS, 0.0), rel=1e-6
    )


def test_minibatch_cost_is_near_optimal_despite_outlier(spark):
    features, labels = make_noisy_classes(3000, n_features=8)
    features[7] *= -1e4
    fit = fit_minibatch(make_examples_df(spark, features, labels), "row_id", l2=7.0)
    assert 1 <= fit.passes <= 5
    assert (
        fit.final.cost
        <= plain.optimal_cost(plain.with_intercept(features), labels, 7.0) + 0.03
    )


def test_one_vs_rest_predictions_are_independent_of_page_size(spark, monkeypatch):
    labels = np.digitize(np.arctan2(*FEATURES.T), [-2, -1, 0.5, 2]) * 10 - 20
    df = make_examples_df(spark, FEATURES, labels)

    def fit_and_predict():
        return one_vs_rest.predict_one_vs_rest(
            df, one_vs_rest.fit_one_vs_rest(df, Descent(2.0, 30))
        ).collect()

    expected = fit_and_predict()
    assert np.mean([row.label == row.predicted_label for row in expected]) > 0.8
    monkeypatch.setattr(one_vs_rest, "MODELS_PER_DESCENT", 3)
    monkeypatch.setattr(one_vs_rest, "MODELS_PER_PAGE", 2)
    assert_same_rows(fit_and_predict(), expected)


@pytest.mark.parametrize(
    "fit", [fit_logistic, fit_newton, lambda df: fit_minibatch(df, "row_id", l2=1.0)]
)
def test_binary_classifiers_reject_non_binary_labels(spark, fit):
    with pytest.raises(PythonException, match=r"labels must be one of \(0, 1\)"):
        fit(make_examples_df(spark, FEATURES, [*LABELS[:-1], 7]))


def test_newton_raises_when_not_converged(spark):
    with pytest.raises(NotConvergedError, match="used up its 1 steps"):
        fit_newton(make_examples_df(spark, FEATURES, LABELS), Newton(max_steps=1))


def test_lookahead_can_be_disabled(spark):
    fit = fit_logistic(
        make_examples_df(spark, FEATURES, LABELS), Descent(0.6, 3), look_ahead=False
    )
    assert_allclose(
        fit.final.weights,
        plain.gradient_descent_path(plain.with_intercept(FEATURES), LABELS, 0.6, 3)[-1],
        rtol=1e-13,
    )
