"""Estimate the error of each random-search budget by k-fold cross-validation."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from halfspace.operators.examples import deduplicate_examples
from halfspace.operators.splitting import assign_folds
from halfspace.sources.versions import publish_table
from halfspace.training.selection import (
    SEARCH_BUDGETS,
    BudgetSelection,
    cross_validate_budgets,
    generate_fold_candidates,
)


@dataclass(frozen=True)
class CrossValidationResult:
    """Validation errors per budget (``choice``) and each row's id, ``label`` and ``fold`` (``membership``)."""

    choice: BudgetSelection
    membership: DataFrame


def run_cross_validation(
    rows: DataFrame,
    id_column: str,
    columns: Sequence[str],
    budgets: Sequence[int] = SEARCH_BUDGETS,
    n_folds: int = 5,
    fold_seed: int = 42,
    search_seed: int = 0,
    positive_label: int = 1,
    output_folder: str | None = None,
) -> CrossValidationResult:
    """Cross-validate all budgets on the same folds, sampling new candidates for each budget and fold.

    Rows are deduplicated by id, and rows that share an id must be exact duplicates. If
    ``output_folder`` is set, the ``membership`` table is written there.
    """
    with_folds = assign_folds(
        deduplicate_examples(rows, id_column, columns), id_column, n_folds, fold_seed
    )
    candidates = generate_fold_candidates(
        rows.sparkSession, budgets, n_folds, len(columns), search_seed
    )
    selection = cross_validate_budgets(with_folds, candidates, budgets, positive_label)
    membership = with_folds.select(id_column, "label", "fold")
    if output_folder:
        membership = publish_table(membership, f"{output_folder}/membership")
    return CrossValidationResult(selection, membership)
