"""Deterministic, exact-size splits, folds and samples that depend only on the seed and the row ids.

Rows are ranked by a seeded hash of their id. The few hash cutoffs between subsets are found by
radix select, and each row is assigned by comparing its hash to them, so the data is never sorted or
shuffled. The input is scanned once to find the cutoffs, and again whenever the result is evaluated.
"""

import math
from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfspace.errors import require
from halfspace.functions.randomness import shuffle_key, uniform
from halfspace.operators.ordering import keys_at_ranks, add_row_numbers
from halfspace.sources.scratch import materialize

# Sentinel stratum for the train/test split, which, unlike the folds, is not stratified by class.
_ALL_ROWS_STRATUM = -(1 << 31)


def held_out_count(n_rows: int, test_share: float) -> int:
    """Return ``ceil(test_share * n_rows)`` using exact arithmetic; with floats, 0.07 of 100 rows would give 8."""
    return math.ceil(Fraction(str(test_share)) * n_rows)


def fold_sizes(n_rows: int, n_folds: int) -> list[int]:
    """Return fold sizes that differ by at most one, largest first."""
    return [n_rows // n_folds + (fold < n_rows % n_folds) for fold in range(n_folds)]


def train_test_split(
    rows: DataFrame, id_column: str, test_share: float = 0.2, seed: int = 42
) -> DataFrame:
    """Add ``split``: ``test`` for exactly ``ceil(test_share * n)`` random rows, else ``train``. Ids must be unique."""
    require(0 < test_share < 1, "the test share must lie strictly between 0 and 1")
    split_key = shuffle_key(F.col(id_column), seed, "split")
    cutoffs = keys_at_ranks(
        rows,
        split_key,
        F.lit(_ALL_ROWS_STRATUM),
        lambda _, n_rows: [held_out_count(n_rows, test_share)],
    )
    return rows.withColumn("split", _split_column(split_key, cutoffs))


def ordered_split(
    rows: DataFrame, order: Sequence[str], test_share: float = 0.2
) -> DataFrame:
    """Add ``row_no`` in ``order`` and ``split``: ``test`` for the last ``ceil(test_share * n)`` rows."""
    require(0 < test_share < 1, "the test share must lie strictly between 0 and 1")
    numbered_df = add_row_numbers(rows, order)
    n_rows = numbered_df.count()
    is_test = F.col("row_no") >= n_rows - held_out_count(n_rows, test_share)
    return numbered_df.withColumn("split", F.when(is_test, "test").otherwise("train"))


def assign_folds(
    rows: DataFrame,
    id_column: str,
    n_folds: int = 5,
    seed: int = 42,
    labels: Sequence[int] = (0, 1),
) -> DataFrame:
    """Filter to rows with a label in ``labels`` and add a stratified ``fold``. Ids must be unique.

    Each class is randomly ordered and divided according to :func:`fold_sizes`, so every fold
    preserves the overall class balance.
    """
    require(n_folds >= 2, "cross-validation needs at least two folds")
    labeled_df = rows.filter(F.col("label").isin(*labels))
    fold_key = shuffle_key(F.col(id_column), seed, "fold")
    cutoffs = keys_at_ranks(
        labeled_df,
        fold_key,
        F.col("label"),
        lambda _, n_rows: _fold_boundaries(n_rows, n_folds),
    )
    return labeled_df.withColumn("fold", _fold_column(fold_key, cutoffs))


def split_and_fold(
    examples: DataFrame, id_column: str, test_share: float, n_folds: int, seed: int = 42
) -> DataFrame:
    """Apply :func:`train_test_split` and :func:`assign_folds` to 0/1-labelled examples, sharing the same passes."""
    require(
        0 < test_share < 1 and n_folds >= 2,
        "the test share must lie between 0 and 1, and folds be two or more",
    )
    split_key, fold_key = (
        shuffle_key(F.col(id_column), seed, stream) for stream in ("split", "fold")
    )
    keys_df = examples.select(
        F.stack(
            F.lit(2),
            F.lit(_ALL_ROWS_STRATUM),
            split_key,
            F.col("label").cast("int"),
            fold_key,
        )
    )

    def get_ranks(stratum: int, n_rows: int) -> list[int]:
        return (
            [held_out_count(n_rows, test_share)]
            if stratum == _ALL_ROWS_STRATUM
            else _fold_boundaries(n_rows, n_folds)
        )

    cutoffs = keys_at_ranks(
        keys_df.toDF("stratum", "key"), F.col("key"), F.col("stratum"), get_ranks
    )
    return examples.withColumns(
        {
            "split": _split_column(split_key, cutoffs),
            "fold": _fold_column(fold_key, cutoffs),
        }
    )


def sample_per_class(
    rows: DataFrame,
    id_column: str,
    size: int,
    seed: int = 42,
    labels: Sequence[int] = (0, 1),
) -> DataFrame:
    """Return a uniform sample of ``size`` distinct rows per label, or the whole class if it is smaller.

    ``sample_no`` numbers each class's rows from 1 by ascending id. Rows with the same id must be exact
    duplicates. The rows with the smallest seeded random values are selected. To reduce the shuffle,
    each class is prefiltered to about ``2 * size`` rows, and the threshold is raised in the rare case
    that too few remain.
    """
    require(size >= 1, "the sample size must be at least 1")
    labeled_df = rows.filter(F.col("label").isin(*labels))
    random_value = uniform(F.col(id_column), seed, "sample")
    approx_counts = (
        labeled_df.groupBy("label").agg(F.approx_count_distinct(id_column)).collect()
    )
    fractions = {
        label: 2 * size / approx_count for label, approx_count in approx_counts
    }
    while True:
        candidates_df = materialize(
            labeled_df.filter(random_value < _value_by_label(fractions)).distinct(),
            "sample",
        )
        counts = dict(candidates_df.groupBy("label").count().collect())
        if all(
            fraction >= 1 or counts.get(label, 0) >= size
            for label, fraction in fractions.items()
        ):
            break
        fractions = {label: 4 * fraction for label, fraction in fractions.items()}
    label_window = Window.partitionBy("label")
    ranked_df = candidates_df.withColumn(
        "sample_no", F.row_number().over(label_window.orderBy(random_value, id_column))
    )
    sample_df = ranked_df.filter(F.col("sample_no") <= size)
    return sample_df.withColumn(
        "sample_no", F.row_number().over(label_window.orderBy(id_column))
    )


def _fold_boundaries(n_rows: int, n_folds: int) -> list[int]:
    return list(accumulate(fold_sizes(n_rows, n_folds)))[:-1]


def _split_column(key: Column, cutoffs: dict[int, list[int]]) -> Column:
    return F.when(
        key <= cutoffs[_ALL_ROWS_STRATUM][0] if cutoffs else F.lit(False), "test"
    ).otherwise("train")


def _fold_column(key: Column, cutoffs: dict[int, list[int]]) -> Column:
    labels = sorted(cutoffs.keys() - {_ALL_ROWS_STRATUM})
    return _value_by_label(
        {
            label: sum((key > cutoff).cast("int") for cutoff in cutoffs[label])
            for label in labels
        }
    ).cast("int")


def _value_by_label(values: dict[int, Column | float]) -> Column:
    return F.coalesce(
        *[F.when(F.col("label") == label, value) for label, value in values.items()],
        F.lit(None)
    )
