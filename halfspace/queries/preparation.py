"""Queries for feature engineering and for combining, splitting and sampling datasets."""

from pyspark.sql import DataFrame, SparkSession

from halfspace.frames import repartition_if_small
from halfspace.operators import examples, features, ordering, splitting
from halfspace.queries import inputs
from halfspace.queries.inputs import L2_DEGREE, PET_FEATURES, RING_FEATURES
from halfspace.sources.synthetic import FEATURE_RANGE
from halfspace.sources.tables import read_table


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    """Assemble each reading's two measurements into a feature vector, with and without an intercept term."""
    rows = examples.with_features(
        read_table(spark, folder, "animal_readings"), PET_FEATURES
    )
    return features.add_intercept(rows, "with_intercept").select(
        "reading_id", "label", "features", "with_intercept"
    )


def add_intercept(spark: SparkSession, folder: str) -> DataFrame:
    """Build the design matrix for the valid wide rows: a constant 1 followed by the 40 features."""
    return features.add_intercept(inputs.read_wide_examples(spark, folder))


def split_features_label(spark: SparkSession, folder: str) -> DataFrame:
    """Split each wide row into features and a label (the last cell), without validation."""
    return examples.split_features_label(read_table(spark, folder, "feature_rows"))


def clip_features(spark: SparkSession, folder: str) -> DataFrame:
    """Clip both features of the ring points to [-0.9, 0.999]."""
    points = read_table(spark, folder, "ring_points").drop("batch_id")
    return features.clip_features(points, RING_FEATURES, *FEATURE_RANGE)


def polynomial_features(spark: SparkSession, folder: str) -> DataFrame:
    """Expand each ring point into its 136 monomials up to degree 15."""
    points = repartition_if_small(
        read_table(spark, folder, "ring_points").select("point_id", *RING_FEATURES)
    )
    return features.polynomial_features(points, *RING_FEATURES, L2_DEGREE).select(
        "point_id", "terms"
    )


def stack_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Union the positive and negative points into one labelled, consecutively numbered table, positives first."""
    return ordering.stack_classes(inputs.read_point_tables(spark, folder), "point_id")


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Randomly assign each distinct reading to train or test, holding out exactly 20%."""
    readings = (
        read_table(spark, folder, "animal_readings")
        .select("reading_id", "label")
        .distinct()
    )
    return splitting.train_test_split(readings, "reading_id")


def kfold_assign(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each labelled ring point to one of five folds, stratified by class."""
    return splitting.assign_folds(
        read_table(spark, folder, "ring_points").select("point_id", "label"), "point_id"
    )


def scatter_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Randomly sample 500 dogs and 500 cats for plotting."""
    readings = inputs.read_pet_examples(spark, folder).select(
        "label", "reading_id", *PET_FEATURES
    )
    sample = splitting.sample_per_class(readings, "reading_id", size=500)
    return sample.select("label", "sample_no", "reading_id", *PET_FEATURES)
