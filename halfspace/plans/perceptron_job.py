"""Train a perceptron on a labelled table, or on one table per class, and trace each step."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfspace.frames import create_small_dataframe
from halfspace.functions.linear import boundary_kind, boundary_x2, vertical_x1
from halfspace.model import LinearModel
from halfspace.operators.examples import (
    RowReport,
    filter_finite_rows,
    labeled_examples,
    report_row_counts,
    union_classes,
)
from halfspace.operators.profiling import Range
from halfspace.training.perceptron import PerceptronFit, fit_perceptron


@dataclass(frozen=True)
class PerceptronResult:
    """The final model and its training trace.

    ``trace`` has one row per ``step``, with the ``label`` and id of the misclassified row (null if none)
    and the updated ``weights``. For two features it also includes the decision boundary as ``kind``,
    ``x2_left``, ``x2_right`` and ``x1_cut``.
    """

    model: LinearModel
    trace: DataFrame
    rows: RowReport


def run_perceptron(
    positives: DataFrame,
    negatives: DataFrame,
    id_column: str,
    columns: Sequence[str],
    steps: int = 10,
    x1_range: Range = (-3.0, 3.0),
) -> PerceptronResult:
    """Train a perceptron, scanning positives (label 1) then negatives (label -1) by ascending id in each step."""
    points = union_classes({1: positives, -1: negatives})
    examples = filter_finite_rows(points, columns)
    fit = fit_perceptron(examples, ["class_no", id_column], steps, negative_label=-1)
    report = report_row_counts(points.count(), examples.count())
    return PerceptronResult(
        fit.model, _build_trace(fit, examples, id_column, x1_range), report
    )


def run_labeled_perceptron(
    rows: DataFrame,
    id_column: str,
    columns: Sequence[str],
    steps: int = 10,
    x1_range: Range = (-3.0, 3.0),
) -> PerceptronResult:
    """Train a perceptron on a table with a 0/1 ``label``, scanning rows by ascending id in each step."""
    examples = labeled_examples(rows, columns)
    fit = fit_perceptron(examples, [id_column], steps)
    report = report_row_counts(rows.count(), examples.count())
    return PerceptronResult(
        fit.model, _build_trace(fit, examples, id_column, x1_range), report
    )


def _build_trace(
    fit: PerceptronFit, examples: DataFrame, id_column: str, x1_range: Range
) -> DataFrame:
    rows = [
        (
            step_no,
            *((step.row.label, step.row[id_column]) if step.row else (None, None)),
            step.weights,
        )
        for step_no, step in enumerate(fit.steps, start=1)
    ]
    schema = f"step int, label int, id {examples.schema[id_column].dataType.simpleString()}, weights array<double>"
    trace = create_small_dataframe(
        examples.sparkSession, rows, schema
    ).withColumnRenamed("id", id_column)
    weights = F.col("weights")
    boundary_columns = {
        "kind": boundary_kind(weights),
        "x2_left": boundary_x2(weights, x1_range[0]),
        "x2_right": boundary_x2(weights, x1_range[1]),
        "x1_cut": vertical_x1(weights),
    }
    return trace.withColumns(boundary_columns) if fit.model.n_features == 2 else trace
