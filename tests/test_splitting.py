from collections import Counter
from functools import partial

import pytest
from pyspark.sql import functions as F

from halfspace.frames import create_small_dataframe
from halfspace.operators import ordering, splitting
from tests.helpers import physical_plan


def make_labeled_ids(spark, n_negative: int, n_positive: int):
    return spark.range(n_negative + n_positive).withColumn(
        "label", (F.col("id") >= n_negative).cast("int")
    )


@pytest.mark.parametrize(
    ("n_rows", "share", "held_out"),
    [(0, 0.2, 0), (1, 0.2, 1), (20, 0.2, 4), (100, 0.07, 7)],
)
def test_train_test_split_returns_exact_sizes(spark, n_rows, share, held_out):
    split_counts = Counter(
        row.split
        for row in splitting.train_test_split(
            spark.range(n_rows), "id", share
        ).collect()
    )
    assert (split_counts["test"], split_counts["train"]) == (
        held_out,
        n_rows - held_out,
    )


@pytest.mark.parametrize(
    "operator",
    [
        splitting.train_test_split,
        splitting.assign_folds,
        partial(splitting.sample_per_class, size=20),
    ],
)
def test_result_depends_on_seed_not_row_order_or_partitioning(spark, operator):
    df = make_labeled_ids(spark, 300, 200)
    baseline = sorted(operator(df, "id", seed=1).collect())
    assert (
        sorted(
            operator(df.orderBy(F.desc("id")).repartition(3), "id", seed=1).collect()
        )
        == baseline
    )
    assert sorted(operator(df, "id", seed=2).collect()) != baseline


@pytest.mark.parametrize(
    ("zeros", "ones", "sizes"),
    [(7, 12, [[2, 2, 1, 1, 1], [3, 3, 2, 2, 2]]), (2, 0, [[1, 1, 0, 0, 0], [0] * 5])],
)
def test_folds_are_stratified_for_any_class_size(spark, zeros, ones, sizes):
    folds_df = splitting.assign_folds(make_labeled_ids(spark, zeros, ones), "id")
    fold_counts = Counter((row.label, row.fold) for row in folds_df.collect())
    assert [
        [fold_counts[label, fold] for fold in range(5)] for label in (0, 1)
    ] == sizes


def test_split_and_fold_assignment_do_not_shuffle(spark):
    df = splitting.assign_folds(
        splitting.train_test_split(make_labeled_ids(spark, 50, 50), "id"), "id"
    )
    assert "Exchange" not in physical_plan(df)


def test_radix_select_finds_clustered_and_extreme_keys(spark, monkeypatch):
    monkeypatch.setattr(ordering, "_MAX_LISTED_KEYS", 3)
    keys = [-(2**63), -5, -1, *range(40), 2**40, 2**40 + 1, 2**63 - 1]
    df = create_small_dataframe(
        spark,
        [(stratum, key) for stratum in (3, 8) for key in keys[stratum - 3 :]],
        "s int, k bigint",
    )
    actual = ordering.keys_at_ranks(
        df, F.col("k"), F.col("s"), lambda _, size: [1, 3, 20, size - 1, size]
    )
    assert actual == {
        stratum: [keys[stratum - 3 :][index] for index in (0, 2, 19, -2, -1)]
        for stratum in (3, 8)
    }


def test_samples_one_row_per_class_even_if_initial_threshold_is_too_low(spark):
    for seed in range(4):
        sample_df = splitting.sample_per_class(
            make_labeled_ids(spark, 500, 500), "id", 1, seed
        )
        assert sorted((row.label, row.sample_no) for row in sample_df.collect()) == [
            (0, 1),
            (1, 1),
        ]


def test_sampling_deduplicates_and_keeps_all_rows_of_small_class(spark):
    df = make_labeled_ids(spark, 3, 400)
    sample = splitting.sample_per_class(df.union(df), "id", 10).collect()
    assert sorted((row.id, row.sample_no) for row in sample if row.label == 0) == [
        (0, 1),
        (1, 2),
        (2, 3),
    ]
    assert len({row.id for row in sample if row.label == 1}) == len(sample) - 3 == 10


def test_rows_are_numbered_across_many_ranges_without_a_single_partition(spark):
    df = spark.range(400_000).selectExpr(
        "id * 7919 % 400000 AS expected", "greatest(expected - 150000, 0) AS hot"
    )
    numbered_df = ordering.add_row_numbers(df, ["hot", "expected"])
    assert len(numbered_df.inputFiles()) > 1 and "SinglePartition" not in physical_plan(
        numbered_df
    )
    assert numbered_df.filter("row_no = expected").count() == 400_000


def test_split_and_fold_matches_separate_calls(spark):
    df = make_labeled_ids(spark, 37, 64)
    expected_df = splitting.assign_folds(
        splitting.train_test_split(df, "id", 0.3), "id", 4
    )
    assert sorted(splitting.split_and_fold(df, "id", 0.3, 4).collect()) == sorted(
        expected_df.collect()
    )
