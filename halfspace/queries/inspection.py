"""Queries that profile the data and inspect the stored models' decision boundaries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfspace.operators import inspection, profiling
from halfspace.operators.examples import filter_finite_rows, split_features_label
from halfspace.queries.inputs import (
    RING_FEATURES,
    N_WIDE_FEATURES,
    read_ring_examples,
    read_stored_models,
)
from halfspace.sources.tables import read_table


def class_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count readings per label and in total, including invalid labels."""
    return profiling.class_counts(read_table(spark, folder, "animal_readings"))


def feature_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Return each wide feature's finite minimum and maximum, with and without a padding of 1."""
    return profiling.feature_bounds(
        _read_full_length_rows(spark, folder), N_WIDE_FEATURES
    )


def approx_feature_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each wide feature's median and outlier-robust range (1st to 99th percentile)."""
    quantiles = {"p01": 0.01, "p50": 0.5, "p99": 0.99}
    return profiling.approx_feature_quantiles(
        _read_full_length_rows(spark, folder), N_WIDE_FEATURES, quantiles
    )


def boundary_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each pet model's decision boundary over the whisker length range, padded by 1."""
    (whisker_range,) = profiling.column_ranges(
        read_table(spark, folder, "animal_readings"), ["whisker_length"]
    )
    lines = inspection.boundary_lines(
        read_stored_models(spark, folder, "pets"), inspection.pad_range(whisker_range)
    )
    return lines.select("model_name", "point_no", "kind", "x1", "x2")


def decision_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each ring model's raw score on a 50x50 grid that spans the ring points."""
    points = filter_finite_rows(read_table(spark, folder, "ring_points"), RING_FEATURES)
    return inspection.decision_grid(
        points, RING_FEATURES, read_stored_models(spark, folder, "ring")
    )


def decision_contour(spark: SparkSession, folder: str) -> DataFrame:
    """Return each ring model's decision contour as the zero crossings of its score on the decision grid."""
    return inspection.zero_crossings(decision_grid(spark, folder))


def class_density_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Count ring points per class on a 50x50 grid, as a scalable alternative to a scatter plot."""
    return inspection.class_density_grid(
        read_ring_examples(spark, folder), RING_FEATURES
    )


def _read_full_length_rows(spark: SparkSession, folder: str) -> DataFrame:
    return split_features_label(
        read_table(spark, folder, "feature_rows").filter(
            F.size("cells") == N_WIDE_FEATURES + 1
        )
    )
