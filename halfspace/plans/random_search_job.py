"""Train a binary linear classifier by random search."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from halfspace.model import LinearModel
from halfspace.operators.examples import RowReport, labeled_examples, report_row_counts
from halfspace.operators.inspection import model_boundary
from halfspace.operators.profiling import Range
from halfspace.training.random_search import draw_candidates, fit_random_search


@dataclass(frozen=True)
class RandomSearchResult:
    """The best model, its error count and, for two features, 100 points on its decision boundary."""

    model: LinearModel
    errors: int
    boundary: DataFrame | None
    rows: RowReport


def run_random_search(
    rows: DataFrame,
    columns: Sequence[str],
    budget: int = 100,
    seed: int = 0,
    positive_label: int = 1,
    x1_range: Range = (2.0, 10.0),
) -> RandomSearchResult:
    """Evaluate ``budget`` candidates with standard normal weights in a single scan and select the best.

    The input needs a 0/1 ``label`` and may have any number of feature columns.
    """
    candidates = draw_candidates(rows.sparkSession, budget, len(columns), seed)
    fit = fit_random_search(
        labeled_examples(rows, columns), candidates, positive_label, 1 - positive_label
    )
    boundary = model_boundary(rows.sparkSession, fit.model, x1_range)
    return RandomSearchResult(
        fit.model, fit.errors, boundary, report_row_counts(rows.count(), fit.n_rows)
    )
