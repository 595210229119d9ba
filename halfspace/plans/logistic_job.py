"""Fit logistic regression and report the convergence of its weights and, for two features, its decision boundary."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfspace.errors import require
from halfspace.functions.linear import boundary_x2
from halfspace.model import LinearModel
from halfspace.operators.examples import RowReport, labeled_examples, report_row_counts
from halfspace.operators.inspection import pad_range
from halfspace.operators.profiling import column_ranges
from halfspace.training.logistic import Descent, fit_logistic


@dataclass(frozen=True)
class LogisticResult:
    """The final model and snapshots of its training history.

    ``report`` has one row per reported ``iteration`` (zero-based), with the ``loss`` before the update
    and the ``weights`` after it. For two features it also includes the decision boundary from
    (``x1_left``, ``x2_left``) to (``x1_right``, ``x2_right``), one unit beyond the data on each side.
    """

    model: LinearModel
    report: DataFrame
    rows: RowReport


def run_logistic(
    rows: DataFrame,
    columns: Sequence[str],
    learning_rate: float = 0.01,
    iterations: int = 100,
    report_every: int = 10,
) -> LogisticResult:
    """Run gradient descent from zero weights, reporting every ``report_every`` iterations and on the final one.

    Raises:
        NoUsableRowsError: If no row has a 0/1 ``label`` and finite features.
    """
    require(report_every >= 1, "report_every must be at least 1")
    examples = labeled_examples(rows, columns)
    fit = fit_logistic(examples, Descent(learning_rate, iterations))
    iteration = F.col("step") - 1
    weights = F.col("weights")
    snapshots = fit.history(rows.sparkSession).filter(
        (iteration % report_every == 0) | (iteration == iterations - 1)
    )
    report = snapshots.select(
        iteration.alias("iteration"), weights, F.col("loss_before").alias("loss")
    )
    if len(columns) == 2:
        left, right = pad_range(column_ranges(examples, columns[:1])[0])
        report = report.withColumns({"x1_left": F.lit(left), "x1_right": F.lit(right)})
        report = report.withColumns(
            {
                "x2_left": boundary_x2(weights, left),
                "x2_right": boundary_x2(weights, right),
            }
        )
    return LogisticResult(
        fit.model, report, report_row_counts(rows.count(), fit.final.n_rows)
    )
