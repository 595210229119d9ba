"""Table readers and settings shared across queries."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfspace.functions.numeric import vector
from halfspace.model import LinearModel
from halfspace.operators.examples import (
    filter_finite_rows,
    labeled_examples,
    matrix_examples,
    union_classes,
)
from halfspace.operators.scoring import find_model
from halfspace.sources.tables import read_table
from halfspace.training.logistic import Descent

DOG, CAT = 0, 1
PET_FEATURES = ("whisker_length", "ear_flappiness_index")
RING_FEATURES = ("feature1", "feature2")
POINT_FEATURES = ("x1", "x2")
POINT_ORDER_COLUMNS = ("class_no", "point_id")
N_WIDE_FEATURES = 40
N_EMBEDDING_FEATURES = 64

# Default hyperparameters: an unregularised fit, and a short L2-regularised fit with its polynomial degree.
UNREGULARIZED_DESCENT = Descent(learning_rate=0.01, steps=100)
L2_DESCENT = Descent(learning_rate=0.6, steps=48, l2=7.0)
L2_DEGREE = 15


def read_pet_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Read labelled animal readings that have both measurements. Redelivered readings are not deduplicated."""
    return labeled_examples(read_table(spark, folder, "animal_readings"), PET_FEATURES)


def read_ring_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Read labelled ring points that have both features, without clipping."""
    return labeled_examples(read_table(spark, folder, "ring_points"), RING_FEATURES)


def read_wide_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Read the wide rows that have 40 finite features and a 0/1 label."""
    return matrix_examples(read_table(spark, folder, "feature_rows"), N_WIDE_FEATURES)


def read_point_tables(spark: SparkSession, folder: str) -> dict[int, DataFrame]:
    """Read the perceptron's two class tables, keyed by label with positives first."""
    return {
        1: read_table(spark, folder, "positive_points"),
        -1: read_table(spark, folder, "negative_points"),
    }


def read_point_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Union the two class tables and keep the points with finite coordinates."""
    return filter_finite_rows(
        union_classes(read_point_tables(spark, folder)), POINT_FEATURES
    )


def read_stored_models(spark: SparkSession, folder: str, family: str) -> DataFrame:
    """Read the manually specified models for one dataset family: ``pets``, ``points``, ``ring`` or ``wide``."""
    return (
        read_table(spark, folder, "linear_models")
        .filter(F.col("family") == family)
        .drop("family")
    )


def read_stored_model(spark: SparkSession, folder: str, model_name: str) -> LinearModel:
    return find_model(read_table(spark, folder, "linear_models"), model_name)


def read_stored_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Read the stored random-search candidates. Unlike the stored models, they treat dogs as the positive class."""
    candidates = read_table(spark, folder, "candidate_lines")
    return candidates.select(
        "candidate_id", vector("theta0", "theta1", "theta2").alias("weights")
    )


def line_weight_columns(prefix: str, model: LinearModel | None = None) -> list[Column]:
    """Return a line's weights as ``<prefix>0`` to ``<prefix>2``, from ``model`` or else the ``weights`` column."""
    weights = F.lit(list(model.weights)) if model else F.col("weights")
    return [weights[index].alias(f"{prefix}{index}") for index in range(3)]


def boolean_prediction() -> Column:
    """Return a boolean ``prediction`` column that is true when ``probability`` is at least 0.5."""
    return (F.col("probability") >= 0.5).alias("prediction")
