"""One-hot encoding queries for the employee tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfspace.frames import lookup_join
from halfspace.operators import profiling
from halfspace.operators.encoding import (
    encode_columns,
    encode_positions,
    fit_vocabulary,
    string_columns,
)
from halfspace.plans.one_hot_jobs import apply_saved_vocabulary, extend_saved_vocabulary
from halfspace.queries.inputs import L2_DESCENT, PET_FEATURES, boolean_prediction
from halfspace.sources.scratch import new_scratch_path
from halfspace.sources.tables import read_table
from halfspace.training.encoded_model import EncodedModel, fit_encoded_model


def category_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sorted categories of the employee table's string columns, with positions and output names."""
    entries = fit_vocabulary(read_table(spark, folder, "employees")).entries
    return entries.select(
        F.col("pos").cast("int"), "column_name", "category", "output_name"
    )


def one_hot_encode(spark: SparkSession, folder: str) -> DataFrame:
    """One-hot encode each reading's shelter district as named 0/1 columns, one per observed district."""
    districts = read_table(spark, folder, "shelters").select("shelter_id", "district")
    readings = lookup_join(
        read_table(spark, folder, "animal_readings"), districts, "shelter_id"
    )
    rows = readings.select("reading_id", *PET_FEATURES, "label", "district")
    return encode_columns(rows, fit_vocabulary(rows))


def one_hot_apply_fitted(spark: SparkSession, folder: str) -> DataFrame:
    """Encode new hires with the saved employee vocabulary; ``unseen_column`` names a column with an unseen value."""
    path = _save_staff_vocabulary(spark, folder)
    result = apply_saved_vocabulary(
        read_table(spark, folder, "new_hires"),
        path,
        new_scratch_path(spark, "rejected"),
    )
    return result.encoded.select("employee_id", "unseen_column", "indicators")


def one_hot_sparse(spark: SparkSession, folder: str) -> DataFrame:
    """Return each employee's sparse one-hot indices, including the high-cardinality ``team_id`` column."""
    employees = read_table(spark, folder, "employees")
    vocabulary = fit_vocabulary(employees, [*string_columns(employees), "team_id"])
    width = F.lit(vocabulary.width).cast("bigint").alias("width")
    positions = [
        "gender_pos",
        "remarks_pos",
        "department_pos",
        F.col("team_id_pos").alias("team_pos"),
    ]
    return encode_positions(employees, vocabulary).select(
        "employee_id", width, *positions
    )


def vocabulary_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge new-hire categories into the saved employee vocabulary and return the old and new positions."""
    merged = extend_saved_vocabulary(
        read_table(spark, folder, "new_hires"), _save_staff_vocabulary(spark, folder)
    )
    return merged.select(
        F.col("pos").cast("int"),
        "column_name",
        "category",
        F.col("old_pos").cast("int"),
    )


def approx_encoded_width(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of indicator columns needed for each categorical employee column."""
    employees = read_table(spark, folder, "employees")
    return profiling.approx_encoded_width(
        employees, [*string_columns(employees), "team_id"]
    )


def encode_train_score(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each new hire's promotion probability with a saved model fit on experience, remarks and department."""
    train = read_table(spark, folder, "employees")
    path = new_scratch_path(spark, "promotion-model")
    fit_encoded_model(
        train,
        "promoted",
        {"experience_years": 10.0},
        ["remarks", "department"],
        L2_DESCENT,
    ).save(path)
    scored = EncodedModel.load(spark, path).transform(
        read_table(spark, folder, "new_hires")
    )
    return (
        scored.select("employee_id", "probability")
        .distinct()
        .select("*", boolean_prediction())
    )


def _save_staff_vocabulary(spark: SparkSession, folder: str) -> str:
    path = new_scratch_path(spark, "vocabulary")
    fit_vocabulary(read_table(spark, folder, "employees")).save(path)
    return path
