import math

import pytest
from pyspark.errors import PySparkException

from halfspace.errors import NoUsableRowsError
from halfspace.frames import create_small_dataframe
from halfspace.plans.perceptron_job import run_perceptron
from halfspace.training import perceptron
from halfspace.training.perceptron import fit_perceptron
from tests import brute_force as plain
from tests.helpers import make_examples_df, make_noisy_classes


@pytest.fixture(
    autouse=True,
    params=[32, 1],
    ids=["all rows among the earliest", "most rows found by scans"],
)
def earliest_rows(request, monkeypatch):
    monkeypatch.setattr(perceptron, "EARLIEST_ROWS", request.param)


def test_trace_matches_hand_computed_values(spark):
    schema = "point_id bigint, x1 int, x2 int"
    positives = create_small_dataframe(
        spark, [(2, 2, -1), (0, -2, 3), (1, 0, 1), (-1, None, 5)], schema
    )
    negatives = create_small_dataframe(
        spark, [(0, -2, 1), (1, 0, -1), (2, 2, -3)], schema
    )
    result = run_perceptron(positives, negatives, "point_id", ["x1", "x2"])
    trace = sorted(result.trace.collect())
    assert [(row.label, row.point_id, row.weights) for row in trace] == [
        (1, 0, [1, -2, 3]),
        (1, 2, [2, 0, 2]),
        (1, 2, [3, 2, 1]),
        (-1, 0, [2, 4, 0]),
        (1, 0, [3, 2, 3]),
        (-1, 0, [2, 4, 2]),
        (1, 0, [3, 2, 5]),
        (-1, 0, [2, 4, 4]),
        (None, None, [2, 4, 4]),
        (None, None, [2, 4, 4]),
    ]
    assert (trace[3].kind, trace[3].x1_cut, trace[3].x2_left) == (
        "vertical",
        -0.5,
        None,
    )
    assert (result.model.weights, result.model.negative_label) == ((2, 4, 4), -1)
    assert (result.rows.used, result.rows.left_out) == (6, 1)


def test_matches_reference_on_wide_features(spark):
    features, labels = make_noisy_classes(100, n_features=30)
    fit = fit_perceptron(
        make_examples_df(spark, features, labels).repartition(3), ["row_id"], steps=6
    )
    assert fit.model.weights == pytest.approx(
        plain.perceptron(plain.with_intercept(features), labels, 6)[0]
    )


def test_invalid_input_raises_descriptive_errors(spark):
    with pytest.raises(NoUsableRowsError):
        fit_perceptron(make_examples_df(spark, [], []), ["row_id"])
    with pytest.raises((ValueError, PySparkException), match="validate the rows first"):
        fit_perceptron(make_examples_df(spark, [[1.0], [math.nan]], [0, 1]), ["row_id"])


@pytest.mark.parametrize("position", [4, 49])
@pytest.mark.parametrize(
    ("vector", "label"), [([math.nan, 0.0], 1), ([1.0], 1), ([1.0, 1.0], 7)]
)
def test_rejects_invalid_row_at_any_position(spark, position, vector, label):
    features, labels = (values.tolist() for values in make_noisy_classes(50))
    features[position], labels[position] = vector, label
    with pytest.raises(PySparkException, match="validate the rows first"):
        fit_perceptron(make_examples_df(spark, features, labels), ["row_id"])
