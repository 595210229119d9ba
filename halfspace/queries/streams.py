"""Queries that run each streaming job until it has processed all available input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfspace.operators.encoding import fit_vocabulary
from halfspace.operators.examples import labeled_examples, with_features
from halfspace.queries.inputs import (
    DOG,
    PET_FEATURES,
    boolean_prediction,
    line_weight_columns,
    read_stored_candidates,
    read_stored_model,
)
from halfspace.sources.scratch import new_scratch_path
from halfspace.sources.tables import read_table, stream_table
from halfspace.streaming import (
    csv_scoring,
    daily_descent,
    daily_metrics,
    one_hot,
    predictions,
    running_search,
)


def stream_csv_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Compute line counts and the main ring model's accuracy for each CSV file."""
    output_path = new_scratch_path(spark, "csv-scoring")
    model = read_stored_model(spark, folder, "ring_main")
    csv_scoring.start(
        stream_table(spark, folder, "csv_lines"), model, output_path
    ).awaitTermination()
    return csv_scoring.read(spark, output_path)


def stream_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Score readings with the main pet model, deduplicating repeated deliveries by ``reading_id``."""
    output_path = new_scratch_path(spark, "predictions")
    readings = with_features(
        stream_table(spark, folder, "animal_readings"), PET_FEATURES
    )
    rows = readings.select("reading_id", "animal_id", "features")
    predictions.start(
        rows, "reading_id", read_stored_model(spark, folder, "pets_main"), output_path
    ).awaitTermination()
    return predictions.read(spark, output_path).select(
        "reading_id", "animal_id", "probability", boolean_prediction()
    )


def stream_one_hot(spark: SparkSession, folder: str) -> DataFrame:
    """Return each new hire's category indices in the fixed employee vocabulary, and whether all were found."""
    output_path = new_scratch_path(spark, "encoded-hires")
    vocabulary = fit_vocabulary(read_table(spark, folder, "employees"))
    one_hot.start(
        stream_table(spark, folder, "new_hires"), vocabulary, output_path
    ).awaitTermination()
    index_columns = [F.col(f"{name}_pos").cast("int") for name in vocabulary.columns]
    return one_hot.read(spark, output_path).select(
        "employee_id", *index_columns, "accepted"
    )


def stream_daily_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute reading counts, cat counts, and the main pet model's accuracy and loss per measurement date."""
    output_path = new_scratch_path(spark, "daily-metrics")
    examples = labeled_examples(
        stream_table(spark, folder, "animal_readings"), PET_FEATURES
    )
    model = read_stored_model(spark, folder, "pets_main")
    daily_metrics.start(
        examples, "reading_id", F.to_date("measured_at"), model, output_path
    ).awaitTermination()
    daily_results = daily_metrics.read(spark, output_path)
    return daily_results.selectExpr(
        "day AS measured_on", "n_rows", "positives AS cats", "accuracy", "loss"
    )


def stream_random_search(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored candidate with the fewest cumulative errors as of each arrival date."""
    output_path = new_scratch_path(spark, "running-search")
    examples = labeled_examples(
        stream_table(spark, folder, "animal_readings"), PET_FEATURES
    )
    candidates = read_stored_candidates(spark, folder)
    running_search.start(
        examples, "reading_id", F.to_date("received_at"), candidates, output_path, DOG
    ).awaitTermination()
    return running_search.read(spark, output_path).selectExpr(
        "day AS received_on", "n_rows", "candidate_id", "errors"
    )


def stream_daily_descent(spark: SparkSession, folder: str) -> DataFrame:
    """Train a logistic model incrementally and return the pre-update loss and updated weights per arrival date."""
    output_path = new_scratch_path(spark, "daily-descent")
    examples = labeled_examples(
        stream_table(spark, folder, "animal_readings"), PET_FEATURES
    )
    daily_descent.process_backlog(
        examples, "reading_id", F.to_date("received_at"), output_path, days_per_batch=10
    )
    daily_results = daily_descent.read(spark, output_path)
    return daily_results.select(
        F.col("day").alias("received_on"),
        "n_rows",
        "loss_before",
        *line_weight_columns("w"),
    )
