"""Hyperparameter selection. Each call shares its scans across all settings and folds."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from halfspace.errors import NoUsableRowsError, require
from halfspace.frames import create_small_dataframe
from halfspace.functions.linear import sigmoid
from halfspace.functions.polynomial import term_count
from halfspace.model import LinearModel, basis_for, scores_of, shared_basis
from halfspace.operators.metrics import quality_aggregates
from halfspace.operators.scoring import apply_models
from halfspace.sources.scratch import materialize
from halfspace.training.blocks import ExampleBlocks, TrainingTarget, cached_blocks
from halfspace.training.logistic import (
    Descent,
    ModelSpec,
    compute_final_states,
    compute_states_at,
)
from halfspace.training.random_search import (
    select_best_candidates,
    check_budgets,
    draw_candidates,
    error_counts,
)

logger = logging.getLogger(__name__)

# Default search budgets compared by cross-validation.
SEARCH_BUDGETS = (1, 10, 50, 100, 200, 250)


@dataclass(frozen=True)
class BudgetSelection:
    """The outcome of cross-validating random-search budgets.

    Attributes:
        folds: Per budget ``k`` and ``fold``, the candidate that did best on the other folds, with its
            ``weights``, ``train_errors``, ``validation_errors`` and ``validation_rows``.
        budgets: Per ``k``, ``mean_errors`` over the folds and ``is_best``.
        best_k: The budget with the lowest mean, the first listed on ties.
    """

    folds: DataFrame
    budgets: DataFrame
    best_k: int


def generate_fold_candidates(
    spark: SparkSession,
    budgets: Sequence[int],
    n_folds: int,
    n_features: int,
    seed: int = 0,
) -> DataFrame:
    """Generate a separate set of ``k`` candidates for each budget ``k`` and ``fold``."""
    check_budgets(budgets)
    candidates = draw_candidates(
        spark, sum(budgets) * n_folds, n_features, seed, "cross-validation"
    )
    end_ids = np.cumsum(budgets) * n_folds
    budget = F.coalesce(
        *[
            F.when(F.col("candidate_id") < int(end_id), k)
            for k, end_id in zip(budgets, end_ids)
        ]
    )
    return candidates.withColumns(
        {"k": budget, "fold": (F.col("candidate_id") % n_folds).cast("int")}
    )


def cross_validate_budgets(
    examples: DataFrame,
    entrants: DataFrame,
    budgets: Sequence[int],
    positive_label: int = 1,
) -> BudgetSelection:
    """Cross-validate search budgets, holding out each ``fold`` in turn. Rows with a null fold are training-only.

    ``entrants`` holds the candidates, each with its budget ``k`` and, if it applies to only one
    fold, that ``fold``. A single scan counts every candidate's errors in every fold; its training
    errors for a fold are its total errors minus that fold's validation errors.
    """
    evaluate = (
        _evaluate_fold_candidates
        if "fold" in entrants.columns
        else _evaluate_shared_candidates
    )
    best_df = select_best_candidates(
        evaluate(examples, entrants, positive_label), ["k", "fold"], "train_errors"
    )
    folds_df = materialize(best_df, "fold-winners")
    mean_errors = dict(folds_df.groupBy("k").avg("validation_errors").collect())
    if not mean_errors:
        raise NoUsableRowsError
    best_k = min(budgets, key=mean_errors.get)
    logger.info(
        "mean validation errors by budget: %s; best: %d",
        {k: mean_errors[k] for k in budgets},
        best_k,
    )
    summary = [(k, mean_errors[k], k == best_k) for k in budgets]
    schema = "k int, mean_errors double, is_best boolean"
    return BudgetSelection(
        folds_df, create_small_dataframe(examples.sparkSession, summary, schema), best_k
    )


def _evaluate_fold_candidates(
    examples: DataFrame, entrants: DataFrame, positive_label: int
) -> DataFrame:
    """Count each candidate's training and validation errors for its assigned fold, even if that fold is empty."""
    input_df = examples.withColumnRenamed("fold", "counted_in")
    counts_df = error_counts(
        input_df, entrants, ["counted_in"], positive_label, few_groups=True
    )
    is_validation = F.col("counted_in").eqNullSafe(F.col("fold")).cast("int")
    return (
        entrants.join(counts_df, "candidate_id")
        .groupBy(*entrants.columns)
        .agg(
            F.sum((1 - is_validation) * F.col("errors")).alias("train_errors"),
            F.sum(is_validation * F.col("errors")).alias("validation_errors"),
            F.sum(is_validation * F.col("n_rows")).alias("validation_rows"),
        )
    )


def _evaluate_shared_candidates(
    examples: DataFrame, entrants: DataFrame, positive_label: int
) -> DataFrame:
    """Count each candidate's training and validation errors for every non-empty fold."""
    candidates = entrants.select("candidate_id", "weights").distinct()
    counts_df = error_counts(
        examples, candidates, ["fold"], positive_label, few_groups=True
    )
    fold_errors_df = counts_df.select(
        "candidate_id",
        "fold",
        (
            F.sum("errors").over(Window.partitionBy("candidate_id")) - F.col("errors")
        ).alias("train_errors"),
        F.col("errors").alias("validation_errors"),
        F.col("n_rows").alias("validation_rows"),
    )
    return entrants.join(
        fold_errors_df.filter(F.col("fold").isNotNull()), "candidate_id"
    )


def sweep_penalties(
    examples: DataFrame,
    descent: Descent,
    strengths: Sequence[float],
    step_counts: Sequence[int],
    degree: int = 1,
) -> DataFrame:
    """Compute the training ``cost`` and ``accuracy`` for each combination of ``l2`` and ``n_steps``.

    Shorter runs are prefixes of the longest, so the whole grid needs only one gradient descent run.
    """
    require(
        len(strengths) > 0 and len(step_counts) > 0,
        "list at least one strength and one step count",
    )
    specs = [
        ModelSpec(replace(descent, l2=l2, steps=max(step_counts))) for l2 in strengths
    ]
    with cached_blocks(examples) as blocks:
        basis = basis_for(degree, blocks.n_features)
        states_per_l2 = zip(
            strengths, compute_states_at(blocks, basis, specs, step_counts)
        )
        grid = [
            (l2, state) for l2, states in states_per_l2 for state in states.values()
        ]
        accuracies = blocks.accuracies(basis, [state.weights for _, state in grid])
    rows = [
        (l2, state.step, state.cost, accuracy)
        for (l2, state), accuracy in zip(grid, accuracies)
    ]
    return create_small_dataframe(
        examples.sparkSession,
        rows,
        "l2 double, n_steps int, cost double, accuracy double",
    )


def select_degree(
    train_df: DataFrame, test_df: DataFrame, descent: Descent, degrees: Sequence[int]
) -> DataFrame:
    """Return ``train_accuracy``, ``test_accuracy``, ``test_loss`` and ``is_best`` per polynomial ``degree``.

    The best degree has the highest test accuracy. Ties go to the first listed.
    """
    require(
        len(set(degrees)) == len(degrees) > 0,
        "list at least one degree, and none twice",
    )
    with cached_blocks(train_df) as blocks:
        models = _fit_degrees(blocks, descent, degrees)
        accuracies = blocks.accuracies(
            shared_basis(models), [model.weights for model in models]
        )
    train_accuracies = {
        model.degree: accuracy for model, accuracy in zip(models, accuracies)
    }
    test_metrics = dict.fromkeys(degrees, (None, None))
    for row in (
        apply_models(test_df, models)
        .groupBy("model_name")
        .agg(*quality_aggregates())
        .collect()
    ):
        test_metrics[int(row.model_name)] = (row.accuracy, row.loss)
    best_degree = max(degrees, key=lambda degree: test_metrics[degree][0] or 0.0)
    rows = [
        (degree, train_accuracies[degree], *test_metrics[degree], degree == best_degree)
        for degree in degrees
    ]
    schema = "degree int, train_accuracy double, test_accuracy double, test_loss double, is_best boolean"
    return create_small_dataframe(train_df.sparkSession, rows, schema)


def _fit_degrees(
    blocks: ExampleBlocks, descent: Descent, degrees: Sequence[int]
) -> list[LinearModel]:
    """Fit low and high degrees separately, since models trained together each cost as much as the largest."""
    models = []
    for _, group in groupby(
        sorted(degrees), key=lambda degree: 2 * degree > max(degrees)
    ):
        group_degrees = list(group)
        specs = [
            ModelSpec(descent, start=np.zeros(term_count(degree)))
            for degree in group_degrees
        ]
        states = compute_final_states(
            blocks, basis_for(max(group_degrees), blocks.n_features), specs
        )
        models += [
            LinearModel(state.weights, degree, model_name=str(degree))
            for degree, state in zip(group_degrees, states)
        ]
    return models


def out_of_fold_probabilities(
    examples: DataFrame, n_folds: int, descent: Descent, degree: int = 1
) -> DataFrame:
    """Add each example's ``probability`` under the logistic model trained without its ``fold``."""
    specs = [
        ModelSpec(descent, target=TrainingTarget(without_group=fold))
        for fold in range(n_folds)
    ]
    with cached_blocks(examples, F.col("fold")) as blocks:
        states = compute_final_states(
            blocks, basis_for(degree, blocks.n_features), specs
        )
    scores = scores_of([LinearModel(state.weights, degree) for state in states])
    return examples.withColumn("probability", sigmoid(scores[F.col("fold")]))
