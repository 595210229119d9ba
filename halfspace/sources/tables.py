"""Schemas and readers for the project's Parquet tables, each stored at ``<folder>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

_POINTS_SCHEMA = "point_id bigint, set_id bigint, x1 int, x2 int"
_STAFF_SCHEMA = "employee_id bigint, gender string, remarks string, department string, team_id bigint, experience_years double"

SCHEMAS = {
    "animal_readings": (
        "reading_id bigint, animal_id bigint, shelter_id bigint, measured_at timestamp_ntz, "
        "received_at timestamp_ntz, whisker_length double, ear_flappiness_index double, label int"
    ),
    "shelters": "shelter_id bigint, shelter_name string, district string, model_name string",
    "ring_points": "point_id bigint, batch_id bigint, feature1 double, feature2 double, label int",
    "csv_lines": "file_name string, line_no bigint, line_text string",
    "positive_points": _POINTS_SCHEMA,
    "negative_points": _POINTS_SCHEMA,
    "feature_rows": "row_id bigint, cells array<double>",
    "employees": f"{_STAFF_SCHEMA}, promoted int",
    "new_hires": _STAFF_SCHEMA,
    "linear_models": "model_name string, family string, degree int, weights array<double>",
    "candidate_lines": "candidate_id bigint, theta0 double, theta1 double, theta2 double",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "lineitem": "l_orderkey bigint, l_extendedprice double, l_discount double",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read the named table as a file stream."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The file source requires a directory or a glob; the braces make a glob that also matches a single file.
    return reader.parquet(f"{folder}/{{{name}.parquet}}")
