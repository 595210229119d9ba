"""Queries that evaluate the stored models and candidate linear classifiers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfspace.frames import lookup_join, repartition_if_small
from halfspace.operators import metrics
from halfspace.operators.thresholds import evaluate_thresholds
from halfspace.queries import inputs
from halfspace.queries.inputs import (
    DOG,
    L2_DESCENT,
    POINT_ORDER_COLUMNS,
    read_pet_examples,
    read_ring_examples,
    read_stored_models,
)
from halfspace.sources.tables import read_table
from halfspace.training.perceptron import find_first_violations
from halfspace.training.random_search import error_counts


def misclassification_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count the dogs and cats misclassified by each stored candidate."""
    counts = error_counts(
        read_pet_examples(spark, folder),
        inputs.read_stored_candidates(spark, folder),
        positive_label=DOG,
    )
    return counts.selectExpr(
        "candidate_id",
        "false_negatives AS dog_errors",
        "false_positives AS cat_errors",
        "errors",
    )


def accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each ring model's accuracy on the labelled ring points, as a percentage."""
    evaluation = metrics.evaluate_models(
        read_ring_examples(spark, folder), read_stored_models(spark, folder, "ring")
    )
    return evaluation.select("model_name", "n_rows", "correct", "accuracy")


def confusion_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the confusion matrix per pet model and district, classifying by the sign of the score."""
    districts = read_table(spark, folder, "shelters").select("shelter_id", "district")
    models = read_stored_models(spark, folder, "pets").withColumn("rule", F.lit("sign"))
    return metrics.confusion_counts(
        lookup_join(read_pet_examples(spark, folder), districts, "shelter_id"),
        models,
        ["district"],
    )


def threshold_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each pet model's exact ROC AUC and the score threshold that minimises errors."""
    examples = repartition_if_small(
        read_pet_examples(spark, folder).select("features", "label")
    )
    return evaluate_thresholds(examples, read_stored_models(spark, folder, "pets"))


def log_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each pet model's mean cross-entropy, which stays exact even when probabilities saturate."""
    evaluation = metrics.evaluate_models(
        read_pet_examples(spark, folder), read_stored_models(spark, folder, "pets")
    )
    return evaluation.select("model_name", "n_rows", "loss")


def l2_log_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each ring model's mean cross-entropy, its L2 penalty at strength 7 and their sum."""
    evaluation = metrics.evaluate_models(
        read_ring_examples(spark, folder),
        read_stored_models(spark, folder, "ring"),
        L2_DESCENT.l2,
    )
    return evaluation.select("model_name", "n_rows", "loss", "penalty", "cost")


def log_loss_gradient(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the gradient of the mean cross-entropy over the wide matrix at each wide model's weights."""
    gradients = metrics.cost_gradients(
        inputs.read_wide_examples(spark, folder),
        read_stored_models(spark, folder, "wide"),
    )
    return gradients.withColumnRenamed("term", "pos")


def l2_gradient(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the gradient of each ring model's cost at L2 strength 7, with the intercept unpenalised."""
    return metrics.cost_gradients(
        read_ring_examples(spark, folder),
        read_stored_models(spark, folder, "ring"),
        L2_DESCENT.l2,
    )


def worst_loss_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 100 ring points with the highest loss under the main ring model."""
    model = inputs.read_stored_model(spark, folder, "ring_main")
    return metrics.highest_loss_rows(
        read_ring_examples(spark, folder), model, "point_id", count=100
    )


def first_violation(spark: SparkSession, folder: str) -> DataFrame:
    """Find the first point that is misclassified or on the decision boundary, per point model and exercise set."""
    models = read_stored_models(spark, folder, "points")
    violations = find_first_violations(
        inputs.read_point_examples(spark, folder),
        models,
        POINT_ORDER_COLUMNS,
        by=["set_id"],
    )
    return violations.select("model_name", "set_id", "label", "point_id", "x1", "x2")
