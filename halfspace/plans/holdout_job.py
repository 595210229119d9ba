"""Hold out a test set, choose the random-search budget by cross-validation, refit and evaluate."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from halfspace.frames import create_small_dataframe
from halfspace.model import LinearModel
from halfspace.operators.examples import (
    RowReport,
    deduplicate_examples,
    report_row_counts,
)
from halfspace.operators.inspection import model_boundary
from halfspace.operators.profiling import Range
from halfspace.operators.splitting import assign_folds, split_and_fold, train_test_split
from halfspace.sources.scratch import new_scratch_path
from halfspace.sources.versions import publish_table
from halfspace.training.random_search import draw_candidates, fit_random_search
from halfspace.training.selection import (
    SEARCH_BUDGETS,
    BudgetSelection,
    cross_validate_budgets,
    generate_fold_candidates,
)


@dataclass(frozen=True)
class Holdout:
    """Configuration for a holdout evaluation.

    Attributes:
        split_seed: Seed for the train/test split and fold assignment.
        search_seed: Seed for sampling candidate models.
        validate_on_test_rows: Cross-validate on all rows instead of only the training rows. This
            leaks test rows into budget selection, making the test error slightly optimistic.
    """

    test_share: float = 0.2
    budgets: Sequence[int] = SEARCH_BUDGETS
    n_folds: int = 5
    split_seed: int = 42
    search_seed: int = 0
    positive_label: int = 1
    validate_on_test_rows: bool = False
    x1_range: Range = (2.0, 10.0)


@dataclass(frozen=True)
class HoldoutResult:
    """Results of a holdout evaluation.

    Attributes:
        errors: ``n_rows`` and ``errors`` of the final model per ``split``.
        choice: The mean validation errors per budget, and the selected budget.
        membership: Each row's ``split`` and ``fold``; the fold is null for rows excluded from cross-validation.
        test_predictions: Actual ``label`` and ``prediction`` of each test row.
        boundary: 100 points on the final decision boundary; ``None`` unless there are two features.
    """

    model: LinearModel
    errors: DataFrame
    choice: BudgetSelection
    membership: DataFrame
    test_predictions: DataFrame
    boundary: DataFrame | None
    rows: RowReport


def run_holdout(
    rows: DataFrame,
    id_column: str,
    columns: Sequence[str],
    config: Holdout = Holdout(),
    output_folder: str | None = None,
) -> HoldoutResult:
    """Evaluate random search on any number of feature columns and a 0/1 ``label``.

    Rows are deduplicated by id, and rows that share an id must be exact duplicates. The ``membership``
    and ``test_predictions`` tables are written to ``output_folder``, which defaults to a scratch folder.
    """
    spark = rows.sparkSession
    output_folder = output_folder or new_scratch_path(spark, "holdout")
    deduplicated = deduplicate_examples(rows, id_column, columns)
    is_test = F.col("split") == "test"
    if config.validate_on_test_rows:
        examples = split_and_fold(
            deduplicated,
            id_column,
            config.test_share,
            config.n_folds,
            config.split_seed,
        )
        with_folds = examples
    else:
        split_df = train_test_split(
            deduplicated, id_column, config.test_share, config.split_seed
        )
        with_folds = assign_folds(
            split_df.filter(~is_test), id_column, config.n_folds, config.split_seed
        )
        examples = with_folds.unionByName(
            split_df.filter(is_test), allowMissingColumns=True
        )

    cv_candidates = generate_fold_candidates(
        spark, config.budgets, config.n_folds, len(columns), config.search_seed
    )
    selection = cross_validate_budgets(
        with_folds, cv_candidates, config.budgets, config.positive_label
    )
    refit_candidates = draw_candidates(
        spark, selection.best_k, len(columns), config.search_seed, "refit"
    )
    fit = fit_random_search(
        examples.filter(~is_test),
        refit_candidates,
        config.positive_label,
        1 - config.positive_label,
    )

    predictions = fit.model.transform(examples)
    observation = Observation()
    is_error = F.col("prediction") != F.col("label")
    filters = {
        "train": ~is_test,
        "test": is_test,
        "train_errors": ~is_test & is_error,
        "test_errors": is_test & is_error,
    }
    observed = predictions.observe(
        observation, *[F.count_if(expr).alias(name) for name, expr in filters.items()]
    )
    membership = publish_table(
        observed.select(id_column, "split", "fold"), f"{output_folder}/membership"
    )
    test_predictions = predictions.filter(is_test).select(
        id_column, *columns, "label", "prediction"
    )
    test_predictions = publish_table(
        test_predictions, f"{output_folder}/test_predictions"
    )

    counts = observation.get
    split_counts = [
        (split, counts[split], counts[f"{split}_errors"]) for split in ("train", "test")
    ]
    errors = create_small_dataframe(
        spark, split_counts, "split string, n_rows bigint, errors bigint"
    )
    boundary = model_boundary(spark, fit.model, config.x1_range)
    report = report_row_counts(rows.count(), counts["train"] + counts["test"])
    return HoldoutResult(
        fit.model, errors, selection, membership, test_predictions, boundary, report
    )
