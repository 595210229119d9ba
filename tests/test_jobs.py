"""End-to-end tests for the reports and auxiliary outputs that jobs produce."""

from collections import Counter
from dataclasses import replace
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pytest
from numpy.testing import assert_allclose
from pyspark.sql import functions as F

from halfspace import Descent, LinearModel, ModelStore, Newton, with_features
from halfspace.errors import NoUsableRowsError, ResumeMismatchError
from halfspace.frames import create_small_dataframe
from halfspace.plans.export_job import run_export
from halfspace.plans.holdout_job import Holdout, run_holdout
from halfspace.plans.logistic_job import run_logistic
from halfspace.plans.polynomial_job import run_polynomial
from halfspace.plans.prediction_table import (
    current_predictions,
    stream_predictions,
    upsert_predictions,
)
from halfspace.plans.random_search_job import run_random_search
from halfspace.plans.training_suite_job import run_training_suite
from halfspace.plans.validation_job import run_validation
from halfspace.sources.keyed_table import KeyedTable
from halfspace.sources.synthetic import (
    PET_MEANS,
    add_boundary_noise,
    gaussian_classes,
    ring_classes,
)
from halfspace.sources.versions import read_published
from halfspace.training.progress import Progress
from tests import brute_force as plain
from tests.helpers import assert_same_rows, make_noisy_classes

COLUMNS = list(PET_MEANS)


@pytest.fixture(scope="module")
def pets(spark):
    """Return 100 valid rows, plus one duplicate and two invalid rows."""
    valid_df = gaussian_classes(spark, 50)
    invalid_df = create_small_dataframe(
        spark,
        [(-1, None, 1.0, 1), (-2, 1.0, 1.0, 3)],
        "row_id long, a double, b double, label int",
    )
    return valid_df.union(valid_df.filter("row_id = 0")).union(invalid_df)


def test_random_search_reports_row_counts_and_label_mapping(pets):
    result = run_random_search(pets, COLUMNS, budget=50, positive_label=0)
    assert (result.rows.used, result.rows.left_out) == (101, 2)
    assert (result.model.positive_label, result.model.negative_label) == (0, 1)
    predictions = result.model.transform(with_features(pets, COLUMNS))
    assert (
        predictions.filter("label < 2 AND prediction != label").count() == result.errors
    )
    assert (
        run_random_search(
            pets.repartition(5), COLUMNS, budget=50, positive_label=0
        ).model
        == result.model
    )


@pytest.mark.parametrize("validate_on_test_rows", [False, True])
def test_holdout_writes_membership_and_predictions(
    spark, pets, tmp_path, validate_on_test_rows
):
    config = Holdout(
        budgets=(30, 2),
        n_folds=4,
        positive_label=0,
        validate_on_test_rows=validate_on_test_rows,
    )
    result = run_holdout(pets, "row_id", COLUMNS, config, str(tmp_path))
    membership = read_published(spark, f"{tmp_path}/membership").collect()
    assert sorted(row.row_id for row in membership) == list(range(100))
    assignment_counts = Counter((row.split, row.fold is not None) for row in membership)
    assert assignment_counts == {
        ("train", True): 80,
        ("test", validate_on_test_rows): 20,
    }

    predictions = read_published(spark, f"{tmp_path}/test_predictions").collect()
    assert {row.row_id for row in predictions} == {
        row.row_id for row in membership if row.split == "test"
    }
    assert all(
        (np.dot(result.model.weights, [1, *row[1:3]]) > 0) == (row.prediction == 0)
        for row in predictions
    )
    assert (
        "test",
        20,
        sum(row.label != row.prediction for row in predictions),
    ) in result.errors.collect()
    assert [row.k for row in result.choice.budgets.collect()] == [30, 2]
    assert (result.rows.left_out, result.boundary.count()) == (3, 100)


def test_logistic_job_reports_final_iteration_and_raises_without_valid_rows(pets):
    result = run_logistic(
        pets, COLUMNS, learning_rate=0.02, iterations=13, report_every=5
    )
    report = sorted(result.report.collect())
    assert [row.iteration for row in report] == [0, 5, 10, 12]
    assert (tuple(report[-1].weights), result.rows.left_out) == (
        result.model.weights,
        2,
    )
    with pytest.raises(NoUsableRowsError, match="no usable row"):
        run_logistic(pets.filter("row_id < 0"), COLUMNS)


def test_polynomial_job_resumes_after_failure_and_writes_all_outputs(
    spark, tmp_path, monkeypatch
):
    features, labels = make_noisy_classes(60)
    lines = [
        f"{a!r} , {b!r} , {label}" for (a, b), label in zip(features.tolist(), labels)
    ]
    (source := tmp_path / "csv").mkdir()
    # The last line is intentionally malformed.
    (source / "one.csv").write_text(
        "\n".join(["feature1,feature2,label", *lines[:25], "", "# note", "0.1,oops,1"])
    )
    (source / "two.csv").write_text("\r\n".join(lines[25:]))
    output = str(tmp_path / "out")
    solver = Descent(0.6, 48, l2=7.0)

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(ModelStore, "save", lambda *args: 1 / 0)
        run_polynomial(spark, str(source), output, 4, solver)
    with pytest.raises(ResumeMismatchError):
        run_polynomial(spark, str(source), output, 4, replace(solver, l2=1.0))
    result = run_polynomial(spark, str(source), output, 4, solver, grid_size=3)

    design_matrix = plain.monomials(features, 4)
    weights = plain.gradient_descent_path(design_matrix, labels, 0.6, 48, 7.0)[-1]
    assert_allclose(
        ModelStore(spark, f"{output}/models").load("polynomial").weights,
        weights,
        atol=1e-11,
    )
    assert result.accuracy == pytest.approx(
        plain.accuracy(design_matrix, labels, weights)
    )
    assert read_published(spark, f"{output}/quarantine").collect() == [
        ("one.csv", 29, "not_number", "0.1,oops,1")
    ]
    assert sorted(row.step for row in result.history.collect()) == list(range(1, 49))
    predictions = sorted(read_published(spark, f"{output}/predictions").collect())
    assert_allclose(
        [row.probability for row in predictions],
        plain.probability(design_matrix @ weights),
    )
    x1_values, x2_values = np.linspace(features.min(axis=0), features.max(axis=0), 3).T
    cells = [(i, j, x1_values[i], x2_values[j]) for i, j in np.ndindex(3, 3)]
    expected_grid = [
        (*cell, plain.monomials([cell[2:]], 4)[0] @ weights) for cell in cells
    ]
    assert_same_rows(
        read_published(spark, f"{output}/surface").collect(), expected_grid
    )


def test_export_is_idempotent_and_handles_empty_input(spark, tmp_path):
    rows = [(-2.0, 0.5, 1), (0.25, 2.0, 0), (0.25, 2.0, 0), (None, 0.0, 1)]
    points = create_small_dataframe(
        spark, rows, "feature1 double, feature2 double, label int"
    )
    for _ in range(2):
        result = run_export(points, str(tmp_path))
        assert (result.summary.collect(), result.rows.left_out) == (
            [(3, 1, 2, -0.9, 0.25, 0.5, 0.999)],
            1,
        )
    assert {
        file.read_text().splitlines()[0] for file in Path(result.path).glob("*.csv")
    } == {"feature1,feature2,label"}
    assert run_export(points.limit(0), str(tmp_path)).summary.collect() == [
        (0, 0, 0, None, None, None, None)
    ]


def test_validation_quarantines_invalid_rows(spark, tmp_path):
    df = create_small_dataframe(
        spark, [(1, [0.5, 1.0]), (3, [0.5]), (2, [])], "id int, cells array<double>"
    )
    result = run_validation(df, "id", 1, str(tmp_path))
    assert result.usable.collect() == [(1, [0.5, 1.0])]
    assert sorted(result.quarantine.collect()) == [
        (2, [], "ragged"),
        (3, [0.5], "ragged"),
    ]
    assert sorted(result.summary.collect()) == [("ok", 1, 1), ("ragged", 2, 2)]


def test_prediction_upsert_is_consistent_across_batch_counts_failures_and_replays(
    spark, tmp_path, monkeypatch
):
    days = [datetime(2025, 3, 1) + timedelta(days=i) for i in range(9)]
    rows = [
        (1, 10, days[1], days[1], 1.0),
        (2, 20, None, days[2], 1.0),
        (1, 11, days[3], days[3], -2.0),
        (1, 11, days[3], days[3], -2.0),
        (3, 31, days[4], days[4], 3.0),
        (2, 19, days[0], days[5], 0.0),
        (1, 12, days[2], days[6], 5.0),
        (3, 30, days[4], days[7], -3.0),
        (1, 13, days[8], days[8], None),
    ]
    schema = "animal_id long, reading_id long, measured_at timestamp_ntz, received_at timestamp_ntz, x double"
    readings = with_features(create_small_dataframe(spark, rows, schema), ["x"])
    model = LinearModel([0, 1], rule="sign")
    expected = [
        (1, days[3], 11, -2.0, 0),
        (2, days[0], 19, 0.0, 0),
        (3, days[4], 31, 3.0, 1),
    ]
    assert (
        sorted(
            upsert_predictions(
                readings, model, f"{tmp_path}/whole", n_batches=1
            ).collect()
        )
        == expected
    )

    table_path = f"{tmp_path}/broken"
    original_upsert = KeyedTable.upsert
    upsert_predictions(
        readings.filter(F.col("received_at") <= days[2]), model, table_path, n_batches=2
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            KeyedTable, "upsert", lambda *args: (original_upsert(*args), 1 / 0)
        )
        upsert_predictions(readings, model, table_path, n_batches=4)
    for n_batches in (2, 5):
        assert (
            sorted(upsert_predictions(readings, model, table_path, n_batches).collect())
            == expected
        )


def test_incremental_loads_include_late_arriving_readings_without_table_rewrite(
    spark, tmp_path
):
    noon = datetime(2025, 3, 1, 12)
    table_path = tmp_path / "table"
    schema = "animal_id long, reading_id long, measured_at timestamp_ntz, received_at timestamp_ntz, x double"
    for arrival_times in (
        {1: noon - timedelta(hours=2), 2: noon},
        {3: noon, 4: noon - timedelta(hours=1), 5: None},
    ):
        rows = [
            (animal_id, animal_id, noon, received_at, 1.0)
            for animal_id, received_at in arrival_times.items()
        ]
        create_small_dataframe(spark, rows, schema).write.mode("append").parquet(
            f"{tmp_path}/landing"
        )
        readings = with_features(
            spark.readStream.schema(schema).parquet(f"{tmp_path}/landing"), ["x"]
        )
        stream_predictions(
            readings, LinearModel([0, 1]), str(table_path), n_batches=2
        ).awaitTermination()
    assert sorted(
        row.animal_id
        for row in current_predictions(spark, str(table_path)).read().collect()
    ) == [1, 2, 3, 4, 5]
    assert [
        len(list((table_path / subdir).iterdir()))
        for subdir in ("snapshots", "changes")
    ] == [1, 3]


def test_resumed_degree_20_newton_fit_matches_gradient_descent_baseline(
    spark, tmp_path, monkeypatch
):
    source = run_export(
        add_boundary_noise(ring_classes(spark, 118), "row_id"), f"{tmp_path}/points"
    ).path
    solver = Newton.matching(Descent(0.6, 20_000), 0.001)
    output = f"{tmp_path}/fit"
    original_save = Progress._save
    saved_steps = []

    def save_and_interrupt_once(checkpoint, settings, states):
        original_save(checkpoint, settings, states)
        saved_steps.append([state.step for state in states])
        if len(saved_steps) == 1:
            raise InterruptedError

    monkeypatch.setattr(Progress, "_save", save_and_interrupt_once)
    with pytest.raises(InterruptedError):
        run_polynomial(spark, source, output, 20, solver)
    result = run_polynomial(spark, source, output, 20, solver)
    assert len(saved_steps) > 1 and sum(saved_steps, []) == list(
        range(result.fit.final.step + 1)
    )
    points = np.array(
        result.predictions.select("feature1", "feature2", "label").collect()
    )
    data = plain.monomials(points[:, :2], 20), points[:, 2]
    baseline_cost = plain.cost(
        *data, plain.gradient_descent_path(*data, 0.6, 20_000)[-1]
    )
    assert (
        plain.cost(*data, np.array(result.fit.final.weights)) <= baseline_cost + 0.001
    )


@pytest.mark.parametrize("n_features", [2, 5])
def test_training_suite_supports_any_number_of_features(spark, tmp_path, n_features):
    features, labels = make_noisy_classes(80, n_features)
    columns = [f"x{i}" for i in range(n_features)]
    schema = f"id int, {' double, '.join(columns)} double, label int"
    df = create_small_dataframe(
        spark, zip(range(80), *features.T.tolist(), labels.tolist()), schema
    )
    run_training_suite(df, "id", columns, str(tmp_path), Holdout(budgets=(5, 1)))
    stored_models = (
        ModelStore(spark, f"{tmp_path}/models")
        .table()
        .selectExpr("model_name", "rule", "size(weights)")
        .collect()
    )
    rules = {
        "holdout": "sign",
        "logistic": "probability",
        "perceptron": "sign",
        "search": "sign",
    }
    assert sorted(stored_models) == [
        (*model, n_features + 1) for model in rules.items()
    ]
    report, trace = (
        read_published(spark, f"{tmp_path}/{name}")
        for name in ("logistic/report", "perceptron/trace")
    )
    boundary_flags = {
        "x2_left" in report.columns,
        "kind" in trace.columns,
        len(list(tmp_path.glob("*/boundary"))) == 2,
    }
    assert (report.count(), trace.count(), boundary_flags) == (
        11,
        10,
        {n_features == 2},
    )
    with pytest.raises(NoUsableRowsError):
        run_training_suite(
            df.withColumn("label", F.lit(2)), "id", columns, f"{tmp_path}/none"
        )
