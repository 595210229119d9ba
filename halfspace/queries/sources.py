"""Queries that read, validate and write CSV, and generate synthetic labelled points."""

from pyspark.sql import DataFrame, SparkSession

from halfspace.sources import labeled_csv, synthetic
from halfspace.sources.scratch import new_scratch_path
from halfspace.sources.tables import read_table


def read_labeled_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each CSV data line and return its typed values or its parse error."""
    return labeled_csv.read_labeled_csv(spark, read_table(spark, folder, "csv_lines"))


def csv_file_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each CSV file would pass a strict headerless load, and where its first error occurs."""
    return labeled_csv.validate_files(read_table(spark, folder, "csv_lines"))


def write_labeled_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export all ring points to CSV, including invalid rows, and read them back."""
    points = _read_labeled_points(spark, folder)
    export_path = new_scratch_path(spark, "csv-export")
    labeled_csv.export_csv(points, export_path)
    return labeled_csv.read_export(spark, export_path, points.schema)


def gaussian_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Generate balanced Gaussian dog and cat classes, each with half as many rows as the readings, rounded up."""
    return synthetic.gaussian_classes(
        spark, -(-read_table(spark, folder, "animal_readings").count() // 2)
    )


def ring_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Generate a disc class surrounded by a ring class, matching the row count of ``ring_points``."""
    return synthetic.ring_classes(
        spark, read_table(spark, folder, "ring_points").count()
    )


def boundary_noise(spark: SparkSession, folder: str) -> DataFrame:
    """Augment the ring points with synthetic mislabelled points on both sides of the class boundary."""
    return synthetic.add_boundary_noise(_read_labeled_points(spark, folder), "point_id")


def _read_labeled_points(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ring_points").select(
        "point_id", *labeled_csv.POINT_COLUMNS
    )
