"""Queries that run the end-to-end jobs in :mod:`halfspace.plans` on the project's tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfspace.frames import create_small_dataframe
from halfspace.functions.numeric import vector
from halfspace.operators.examples import (
    filter_finite_rows,
    matrix_columns,
    with_features,
)
from halfspace.operators.metrics import quality_aggregates
from halfspace.plans.comparison_job import compare_trainers
from halfspace.plans.export_job import run_export
from halfspace.plans.holdout_job import Holdout, HoldoutResult, run_holdout
from halfspace.plans.logistic_job import run_logistic
from halfspace.plans.one_hot_jobs import run_one_hot
from halfspace.plans.perceptron_job import run_perceptron
from halfspace.plans.random_search_job import run_random_search
from halfspace.plans.training_suite_job import run_training_suite
from halfspace.plans.validation_job import run_validation
from halfspace.queries import inputs
from halfspace.queries.inputs import (
    DOG,
    PET_FEATURES,
    POINT_FEATURES,
    N_WIDE_FEATURES,
    line_weight_columns,
)
from halfspace.sources.scratch import new_scratch_path
from halfspace.sources.tables import read_table
from halfspace.training.logistic import Descent, fit_logistic


def random_search_job(spark: SparkSession, folder: str) -> DataFrame:
    """Select the best of 100 random linear dog/cat classifiers and return 100 points on its decision boundary."""
    result = run_random_search(
        read_table(spark, folder, "animal_readings"), PET_FEATURES, positive_label=DOG
    )
    return result.boundary.select(
        "point_no",
        F.col("x1").alias("boundary_x1"),
        F.col("x2").alias("boundary_x2"),
        *line_weight_columns("theta", result.model),
        F.lit(result.errors).cast("bigint").alias("errors"),
        F.lit(result.rows.used).cast("bigint").alias("n_rows"),
    )


def holdout_evaluate_job(spark: SparkSession, folder: str) -> DataFrame:
    """Train and test errors of random search, its budget cross-validated on all readings."""
    readings = read_table(spark, folder, "animal_readings")
    config = Holdout(positive_label=DOG, validate_on_test_rows=True)
    return _holdout_errors(run_holdout(readings, "reading_id", PET_FEATURES, config))


def holdout_evaluate(spark: SparkSession, folder: str) -> DataFrame:
    """Return random search train and test errors, selecting the budget on the training set only."""
    readings = read_table(spark, folder, "animal_readings")
    return _holdout_errors(
        run_holdout(readings, "reading_id", PET_FEATURES, Holdout(positive_label=DOG))
    )


def _holdout_errors(result: HoldoutResult) -> DataFrame:
    return result.errors.select(
        "*",
        F.lit(result.choice.best_k).alias("best_k"),
        *line_weight_columns("theta", result.model),
    )


def perceptron_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run ten perceptron steps on both point tables and return each step's violating point, weights and boundary."""
    positives, negatives = inputs.read_point_tables(spark, folder).values()
    trace = run_perceptron(positives, negatives, "point_id", POINT_FEATURES).trace
    return trace.select(
        "step",
        "label",
        "point_id",
        *line_weight_columns("theta"),
        "kind",
        "x2_left",
        "x2_right",
        "x1_cut",
    )


def logistic_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run 100 logistic regression steps on the readings; report weights, loss and boundary every ten and at the end."""
    report = run_logistic(
        read_table(spark, folder, "animal_readings"), PET_FEATURES
    ).report
    return report.select(
        "iteration",
        *line_weight_columns("w"),
        "loss",
        "x1_left",
        "x1_right",
        "x2_left",
        "x2_right",
    )


def wide_training_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the four training jobs on the wide matrix and return their weights and both random searches' error counts."""
    columns = [f"feature{number}" for number in range(1, N_WIDE_FEATURES + 1)]
    rows = matrix_columns(
        read_table(spark, folder, "feature_rows"), [*columns, "label"]
    )
    config = Holdout(positive_label=0, validate_on_test_rows=True)
    result = run_training_suite(
        rows, "row_id", columns, new_scratch_path(spark, "wide-training"), config
    )
    errors = {row.split: row.errors for row in result.holdout.errors.collect()}
    summary = (
        result.rows.used,
        result.search.errors,
        result.holdout.choice.best_k,
        errors["train"],
        errors["test"],
    )
    weights_by_position = enumerate(zip(*[model.weights for model in result.models]))
    weight_schema = ", ".join(
        f"{model.model_name}_weight double" for model in result.models
    )
    summary_schema = "n_rows bigint, search_errors bigint, best_k int, train_errors bigint, test_errors bigint"
    return create_small_dataframe(
        spark,
        [(pos, *weights, *summary) for pos, weights in weights_by_position],
        f"pos int, {weight_schema}, {summary_schema}",
    )


def one_hot_encode_job(spark: SparkSession, folder: str) -> DataFrame:
    """One-hot encode the employees table, writing a named column per category and returning the encoding as an array."""
    return run_one_hot(
        read_table(spark, folder, "employees"), new_scratch_path(spark, "one-hot")
    ).encoded


def ring_export_job(spark: SparkSession, folder: str) -> DataFrame:
    """Export the valid ring points to CSV with clipped features and return a summary of the output."""
    return run_export(
        read_table(spark, folder, "ring_points"), new_scratch_path(spark, "ring-export")
    ).summary


def example_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Split the wide matrix into valid and quarantined rows, and count rows per status."""
    rows = read_table(spark, folder, "feature_rows")
    return run_validation(
        rows, "row_id", N_WIDE_FEATURES, new_scratch_path(spark, "validation")
    ).summary


def trainer_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the three trainers' train and test accuracy, holding out the latest 20% of readings."""
    order_columns = ["received_at", "reading_id"]
    deduplicated = (
        inputs.read_pet_examples(spark, folder)
        .select(*order_columns, *PET_FEATURES, "label")
        .distinct()
    )
    candidates = inputs.read_stored_candidates(spark, folder)
    comparison = compare_trainers(
        with_features(deduplicated, PET_FEATURES),
        order_columns,
        candidates,
        candidates_positive_label=DOG,
    )
    return comparison.select(
        "trainer", "split", *line_weight_columns("w"), "n_rows", "accuracy"
    )


def lineitem_revenue_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and evaluate a classifier for line item revenue above 50,000, using price and discount scaled to about [-1, 1]."""
    price = F.col("l_extendedprice")
    discount = F.col("l_discount")
    examples = filter_finite_rows(
        read_table(spark, folder, "lineitem"), ["l_extendedprice", "l_discount"]
    ).select(
        vector(price / 52_500 - 1, discount * 20 - 1).alias("features"),
        (price * (1 - discount) > 50_000).cast("int").alias("label"),
    )
    model = fit_logistic(examples, Descent(learning_rate=0.6, steps=10)).model
    return (
        model.transform(examples)
        .agg(*quality_aggregates())
        .select(*line_weight_columns("w", model), "n_rows", "accuracy")
    )
