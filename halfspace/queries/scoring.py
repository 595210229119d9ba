"""Queries that score data with the stored models."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfspace.frames import lookup_join
from halfspace.operators import scoring
from halfspace.operators.examples import split_features_label, with_features
from halfspace.plans.prediction_table import current_predictions, stream_predictions
from halfspace.queries.inputs import (
    CAT,
    PET_FEATURES,
    RING_FEATURES,
    read_stored_model,
    read_stored_models,
)
from halfspace.sources.scratch import new_scratch_path
from halfspace.sources.tables import read_table, stream_table


def linear_score(spark: SparkSession, folder: str) -> DataFrame:
    """Compute every wide row's raw score under each wide model."""
    rows = split_features_label(read_table(spark, folder, "feature_rows"))
    return scoring.score_models(rows, read_stored_models(spark, folder, "wide")).select(
        "row_id", "model_name", "score"
    )


def predict_sign(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each reading by the sign of its score under the model assigned to its shelter."""
    model_assignments = read_table(spark, folder, "shelters").select(
        "shelter_id", F.col("model_name").alias("chosen")
    )
    models = read_stored_models(spark, folder, "pets").withColumn(
        "chosen", F.col("model_name")
    )
    readings = lookup_join(
        _read_animal_readings(spark, folder), model_assignments, "shelter_id"
    )
    scored = scoring.score_by_key(readings, models, "chosen", len(PET_FEATURES))
    return scored.select(
        "reading_id", "model_name", (F.col("score") > 0).cast("int").alias("prediction")
    )


def predict_probability(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each ring point's probability of belonging to the disc class, using the main ring model."""
    return (
        read_stored_model(spark, folder, "ring_main")
        .transform(_read_ring_points(spark, folder))
        .select("point_id", "probability")
    )


def predict_class(spark: SparkSession, folder: str) -> DataFrame:
    """Predict whether each ring point belongs to the disc class under each ring model, of any polynomial degree."""
    scored = scoring.score_models(
        _read_ring_points(spark, folder), read_stored_models(spark, folder, "ring")
    )
    return scored.select(
        "point_id", "model_name", (F.col("prediction") == 1).alias("prediction")
    )


def filter_class(spark: SparkSession, folder: str) -> DataFrame:
    """Return whisker lengths for readings labelled as cats and for those the main pet model classifies as cats."""
    readings = _read_animal_readings(spark, folder)
    model = replace(read_stored_model(spark, folder, "pets_main"), rule="sign")
    actual = scoring.filter_class(readings, CAT).withColumn("basis", F.lit("actual"))
    predicted = scoring.filter_class(readings, CAT, model).withColumn(
        "basis", F.lit("predicted")
    )
    return actual.union(predicted).select("basis", "reading_id", "whisker_length")


def prediction_table_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert predictions into a table in batches and return the prediction for each animal's latest measurement."""
    model = replace(read_stored_model(spark, folder, "pets_main"), rule="sign")
    readings = with_features(
        stream_table(spark, folder, "animal_readings"), PET_FEATURES
    )
    output_path = new_scratch_path(spark, "predictions")
    stream_predictions(readings, model, output_path, n_batches=3).awaitTermination()
    return current_predictions(spark, output_path).read().drop("measured_at")


def _read_animal_readings(spark: SparkSession, folder: str) -> DataFrame:
    return with_features(read_table(spark, folder, "animal_readings"), PET_FEATURES)


def _read_ring_points(spark: SparkSession, folder: str) -> DataFrame:
    return with_features(read_table(spark, folder, "ring_points"), RING_FEATURES)
