"""Validate a positional matrix before training and quarantine invalid rows."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfspace.operators.examples import matrix_status
from halfspace.sources.versions import publish_table


@dataclass(frozen=True)
class ValidationResult:
    """The valid and quarantined output rows, with the row count and minimum id per ``status``."""

    usable: DataFrame
    quarantine: DataFrame
    summary: DataFrame


def run_validation(
    rows: DataFrame,
    id_column: str,
    n_features: int,
    output_folder: str,
    cells_column: str = "cells",
) -> ValidationResult:
    """Write each row and its ``status`` to the ``verdict=usable`` or ``verdict=quarantine`` partition in one scan."""
    verdict = F.when(F.col("status") == "ok", "usable").otherwise("quarantine")
    validated = rows.withColumn(
        "status", matrix_status(n_features, cells_column)
    ).withColumn("verdict", verdict)
    published = publish_table(validated, output_folder, partition_by=["verdict"])
    return ValidationResult(
        usable=published.filter(F.col("verdict") == "usable").drop("verdict", "status"),
        quarantine=published.filter(F.col("verdict") == "quarantine").drop("verdict"),
        summary=published.groupBy("status").agg(
            F.count("*").alias("n_rows"), F.min(id_column).alias(f"first_{id_column}")
        ),
    )
