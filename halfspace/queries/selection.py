"""Model selection queries for tuning search budgets, L2 strengths and polynomial degrees."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfspace.frames import lookup_join
from halfspace.operators.examples import labeled_examples
from halfspace.operators.splitting import assign_folds
from halfspace.plans.cross_validation_job import run_cross_validation
from halfspace.queries import inputs
from halfspace.queries.inputs import (
    DOG,
    L2_DEGREE,
    L2_DESCENT,
    PET_FEATURES,
    RING_FEATURES,
)
from halfspace.sources.labeled_csv import parse_lines
from halfspace.sources.scratch import new_scratch_path
from halfspace.sources.tables import read_table
from halfspace.training import selection
from halfspace.training.random_search import limit_to_budgets
from halfspace.training.selection import SEARCH_BUDGETS

N_FOLDS = 5


def cross_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Run five-fold cross-validation for each search budget, drawing new random candidates for every fold."""
    readings = read_table(spark, folder, "animal_readings")
    output_path = new_scratch_path(spark, "cross-validation")
    cv_result = run_cross_validation(
        readings,
        "reading_id",
        PET_FEATURES,
        positive_label=DOG,
        output_folder=output_path,
    ).choice
    error_columns = ["train_errors", "validation_errors", "mean_errors"]
    report = lookup_join(cv_result.folds, cv_result.budgets, "k")
    return report.select(
        "k",
        "fold",
        "validation_rows",
        *inputs.line_weight_columns("theta"),
        *error_columns,
        "is_best"
    )


def select_best_k(spark: SparkSession, folder: str) -> DataFrame:
    """Compute mean errors per search budget using leave-one-district-out cross-validation of the stored candidates."""
    folds = read_table(spark, folder, "shelters").select(
        "shelter_id", F.col("district").alias("fold")
    )
    examples = lookup_join(inputs.read_pet_examples(spark, folder), folds, "shelter_id")
    candidates = limit_to_budgets(
        inputs.read_stored_candidates(spark, folder), SEARCH_BUDGETS
    )
    return selection.cross_validate_budgets(
        examples, candidates, SEARCH_BUDGETS, positive_label=DOG
    ).budgets


def lambda_steps_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the degree-15 model's training cost and accuracy over a grid of five L2 strengths and four step counts."""
    l2_strengths = (0, 1, 7, 50, 500)
    step_counts = (12, 24, 48, 96)
    examples = inputs.read_ring_examples(spark, folder)
    sweep = selection.sweep_penalties(
        examples, L2_DESCENT, l2_strengths, step_counts, L2_DEGREE
    )
    return sweep.select(
        F.col("l2").cast("int").alias("lam"), "n_steps", "cost", "accuracy"
    )


def polynomial_holdout_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Compare five polynomial degrees, training on the ring points and testing on the parsed CSV lines."""
    test_examples = labeled_examples(
        parse_lines(read_table(spark, folder, "csv_lines")), RING_FEATURES
    )
    return selection.select_degree(
        inputs.read_ring_examples(spark, folder),
        test_examples,
        L2_DESCENT,
        degrees=(1, 2, 6, 15, 20),
    )


def out_of_fold_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Score each valid wide row with a regularised model trained on the other four folds."""
    examples_with_folds = assign_folds(
        inputs.read_wide_examples(spark, folder), "row_id", N_FOLDS
    )
    predictions = selection.out_of_fold_probabilities(
        examples_with_folds, N_FOLDS, L2_DESCENT
    )
    return predictions.select(
        "row_id", "label", "fold", "probability", inputs.boolean_prediction()
    )
