import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from halfspace.errors import NoUsableRowsError
from halfspace.frames import create_small_dataframe
from halfspace.operators.examples import labeled_examples
from halfspace.sources.synthetic import PET_MEANS, gaussian_classes
from halfspace.training import random_search, selection
from halfspace.training.random_search import (
    draw_candidates,
    error_counts,
    fit_random_search,
)
from tests import brute_force as plain
from tests.helpers import (
    assert_same_rows,
    collect_column,
    make_examples_df,
    make_noisy_classes,
)

FEATURES, LABELS = make_noisy_classes(150)


@pytest.fixture(scope="module")
def examples(spark):
    return make_examples_df(spark, FEATURES, LABELS).withColumn(
        "fold", (F.col("row_id") % 3).cast("int")
    )


def test_candidates_are_standard_normal_and_smaller_draws_are_prefixes(spark):
    weights = collect_column(draw_candidates(spark, 5000, 2), "weights", "candidate_id")
    assert np.abs(weights.mean(axis=0)).max() < 0.06
    assert np.abs(np.cov(weights.T) - np.eye(3)).max() < 0.08
    assert (
        collect_column(draw_candidates(spark, 10, 2), "weights", "candidate_id")
        == weights[:10]
    ).all()


@pytest.mark.parametrize("page", [100, 3])
def test_error_counts_match_reference_on_wide_features_for_any_page_size(
    spark, monkeypatch, page
):
    monkeypatch.setattr(random_search, "CANDIDATES_PER_PAGE", page)
    features, labels = make_noisy_classes(150, n_features=5)
    candidates = draw_candidates(spark, 7, 5)
    predicted = (
        plain.with_intercept(features)
        @ collect_column(candidates, "weights", "candidate_id").T
        > 0
    )
    false_neg = (~predicted[labels == 1]).sum(axis=0).tolist()
    false_pos = predicted[labels == 0].sum(axis=0).tolist()
    expected = [
        (i, 150, false_neg[i], false_pos[i], false_neg[i] + false_pos[i])
        for i in range(7)
    ]
    assert_same_rows(
        error_counts(make_examples_df(spark, features, labels), candidates).collect(),
        expected,
    )


def test_candidate_ties_are_broken_by_lowest_id(spark, examples):
    tied_rows = [(candidate_id, [0.0, 0.0, 0.0]) for candidate_id in (9, 4, 6)]
    candidates = create_small_dataframe(
        spark, tied_rows, "candidate_id long, weights array<double>"
    )
    fit = fit_random_search(examples, candidates)
    assert (fit.candidate_id, fit.errors, fit.n_rows) == (4, LABELS.sum(), 150)


def test_empty_input_returns_zero_counts_and_fit_raises(spark, examples):
    candidates = draw_candidates(spark, 2, 2)
    assert sorted(error_counts(examples.limit(0), candidates).collect()) == [
        (0, 0, 0, 0, 0),
        (1, 0, 0, 0, 0),
    ]
    with pytest.raises(NoUsableRowsError):
        fit_random_search(examples.limit(0), candidates)


def test_cross_validation_selects_best_candidate_on_training_folds(spark, examples):
    candidates = selection.generate_fold_candidates(
        spark, [20, 2], n_folds=4, n_features=2
    )
    candidate_rows = sorted(candidates.collect())
    expected = []
    for k in (20, 2):
        for fold in range(4):
            fold_candidates = [
                row for row in candidate_rows if (row.k, row.fold) == (k, fold)
            ]
            val_mask = np.arange(150) % 3 == fold
            train_errors = [
                plain.count_line_errors(
                    FEATURES[~val_mask], LABELS[~val_mask], row.weights, 1
                )
                for row in fold_candidates
            ]
            best = fold_candidates[np.argmin(train_errors)]
            val_errors = plain.count_line_errors(
                FEATURES[val_mask], LABELS[val_mask], best.weights, 1
            )
            expected.append(
                (
                    len(fold_candidates),
                    fold,
                    best.candidate_id,
                    min(train_errors),
                    val_errors,
                    int(val_mask.sum()),
                )
            )
    folds = selection.cross_validate_budgets(examples, candidates, [20, 2]).folds
    columns = [
        "k",
        "fold",
        "candidate_id",
        "train_errors",
        "validation_errors",
        "validation_rows",
    ]
    assert_same_rows(folds.select(columns).collect(), expected)


def test_budget_ties_are_broken_by_list_order(spark, examples):
    candidates = random_search.limit_to_budgets(draw_candidates(spark, 5, 2), [50, 10])
    assert selection.cross_validate_budgets(examples, candidates, [50, 10]).best_k == 50


@pytest.mark.parametrize("budgets", [[], [0], [5, 5]])
def test_rejects_invalid_budgets(budgets):
    with pytest.raises(ValueError):
        random_search.check_budgets(budgets)


def test_approx_search_is_deterministic_and_within_tolerance(spark):
    pets = labeled_examples(gaussian_classes(spark, 100_000), list(PET_MEANS))
    candidates = draw_candidates(spark, 200, 2)
    error_rates = (
        collect_column(error_counts(pets, candidates), "errors", "candidate_id")
        / 200_000
    )
    result, rerun = (
        random_search.approx_best_candidate(pets, candidates, tolerance=0.04).first()
        for _ in range(2)
    )
    assert result == rerun and result.n_rows == 200_000
    assert error_rates[result.candidate_id] <= error_rates.min() + 0.04
    assert 0 < abs(result.error_rate - error_rates[result.candidate_id]) <= 0.02


def test_approx_search_is_independent_of_partitioning_and_samples_duplicate_rows(spark):
    base_df = labeled_examples(gaussian_classes(spark, 50_000), list(PET_MEANS)).select(
        "features", "label"
    )
    pets = base_df.union(spark.range(70_000).selectExpr("array(5D, 8D)", "1"))
    candidates = draw_candidates(spark, 200, 2)
    error_rates = (
        collect_column(error_counts(pets, candidates), "errors", "candidate_id")
        / 170_000
    )
    repartitioned = (pets.repartition(n_partitions) for n_partitions in (3, 11))
    result, rerun = (
        random_search.approx_best_candidate(df, candidates, tolerance=0.04).first()
        for df in repartitioned
    )
    assert (
        result == rerun and error_rates[result.candidate_id] <= error_rates.min() + 0.04
    )
    assert 0 < abs(result.error_rate - error_rates[result.candidate_id]) <= 0.02


def test_rejects_non_binary_labels(spark, examples):
    with pytest.raises(PythonException, match=r"labels must be one of \(0, 1\)"):
        fit_random_search(
            examples.withColumn("label", F.col("fold")), draw_candidates(spark, 3, 2)
        )
