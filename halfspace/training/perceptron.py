"""Perceptron training, with one update per step.

Each step finds the first violation (a row with a non-positive margin) in a given sort order and
uses it to update the weights. The search is a distributed minimum over all rows; the updates are
inherently sequential. Label 1 is the positive class.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from halfspace.errors import NoUsableRowsError, require
from halfspace.frames import cached, lookup_join, map_pages, create_small_dataframe
from halfspace.functions.linear import affine_score
from halfspace.functions.numeric import all_finite, array_literal
from halfspace.kernels.batches import INVALID_FEATURES_MESSAGE, example_matrix
from halfspace.kernels.learning import fit_group_perceptron
from halfspace.model import LinearModel
from halfspace.operators.ordering import add_row_numbers
from halfspace.operators.scoring import MODELS_PER_PAGE
from halfspace.sources.scratch import materialize

EARLIEST_ROWS = 32

_RANGE_GROWTH = 8
_HEAD_SCHEMA = "no bigint, weights array<double>, made bigint, clean boolean"


@dataclass(frozen=True)
class PerceptronStep:
    """The violating row found in a step, if any, and the weights after that step."""

    row: Row | None
    weights: Sequence[float]


@dataclass(frozen=True)
class PerceptronFit:
    """The fitted model and its per-step training history."""

    model: LinearModel
    steps: Sequence[PerceptronStep]

    @property
    def updates(self) -> int:
        return sum(step.row is not None for step in self.steps)


def is_violation(score: Column) -> Column:
    """Return whether the row's margin is non-positive. A zero score is a violation for either class."""
    return F.when(F.col("label") == 1, score).otherwise(-score) <= 0


def find_first_violations(
    examples: DataFrame, models: DataFrame, order: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the first violating row per model and group, with null columns if there is none."""
    other_columns = [
        name for name in examples.columns if name not in (*by, *order, "features")
    ]
    row_struct = F.struct(*order, *other_columns)

    def search_page(page: Sequence[Row]) -> DataFrame:
        model_names = F.array(*[F.lit(model.model_name) for model in page]).cast(
            "array<string>"
        )
        scores = [LinearModel.from_row(model).score() for model in page] or [F.lit(0.0)]
        first_violations = F.array(
            *[F.min(F.when(is_violation(score), row_struct)) for score in scores]
        ).alias("firsts")
        violations_df = (
            examples.groupBy(*by)
            .agg(first_violations)
            .select("*", F.posexplode(model_names).alias("model_no", "model_name"))
        )
        return violations_df.withColumn(
            "first", F.col("firsts")[F.col("model_no")]
        ).select("model_name", *by, "first.*")

    return map_pages(models, MODELS_PER_PAGE, search_page)


def fit_perceptron(
    examples: DataFrame, order: Sequence[str], steps: int = 10, negative_label: int = 0
) -> PerceptronFit:
    """Train for ``steps`` steps from zero weights. The ``order`` columns must uniquely identify each row.

    The first scan validates every row: any invalid feature vector, or label other than 1 and
    ``negative_label``, fails the job. It also collects the first few rows in sort order. A violation
    among those precedes any other, so a step only needs a full table scan if it finds none there.
    Once no violations remain, the remaining steps are recorded without being run.
    """
    require(steps >= 1, "the perceptron needs at least one step")
    examples = examples.select(*dict.fromkeys([*order, "features", "label"]))
    if (sample_row := examples.first()) is None:
        raise NoUsableRowsError
    require(bool(sample_row.features), INVALID_FEATURES_MESSAGE)
    earliest_rows = (
        with_example_checks(examples, len(sample_row.features), (1, negative_label))
        .orderBy(*order)
        .take(EARLIEST_ROWS)
    )
    weights, history = np.zeros(len(sample_row.features) + 1), []
    with cached(examples) as cached_df:
        while len(history) < steps:
            local_violation = next(
                (row for row in earliest_rows if _margin(row, weights) <= 0), None
            )
            violation = local_violation or _find_first_violation(
                cached_df, weights, order
            )
            if violation is None:
                break
            weights = weights + _weight_update(violation)
            history.append(PerceptronStep(violation, weights.tolist()))
    history += [PerceptronStep(None, weights.tolist())] * (steps - len(history))
    return PerceptronFit(
        LinearModel(weights, rule="sign", negative_label=negative_label), history
    )


def with_example_checks(
    examples: DataFrame, n_features: int, labels: Sequence[int]
) -> DataFrame:
    """Add lazy validation that fails the job on reading an unexpected label or invalid feature vector."""
    label_error = F.raise_error(
        f"labels must be one of {tuple(labels)}; validate the rows first"
    )
    is_valid_label = F.when(F.col("label").isin(*labels), True).otherwise(label_error)
    is_valid_row = F.when(all_finite(F.col("features"), n_features), is_valid_label)
    return examples.filter(
        is_valid_row.otherwise(F.raise_error(INVALID_FEATURES_MESSAGE))
    )


def fit_grouped_perceptrons(
    examples: DataFrame,
    group_sizes: Sequence[int],
    n_features: int,
    order: Sequence[str],
    max_updates: int,
    head_rows: int,
) -> list[tuple[list[float], int, bool]]:
    """Fit one perceptron per ``group_no`` and return its weights, update count and convergence flag.

    Each group is partitioned into ordered ranges of increasing size. A task trains on the first
    range (``head_rows`` rows) while it contains a violation. Only then are the later ranges searched,
    in order, until a violation is found or all are exhausted. Finished groups are not read again.
    """
    ranges_df, n_ranges = _partition_into_ranges(
        examples, group_sizes, order, head_rows
    )
    weights = np.zeros((len(group_sizes), n_features + 1))
    update_counts = [0] * len(group_sizes)
    active_groups, converged_groups = set(range(len(group_sizes))), set()

    def train_head(head: pa.Table) -> pa.Table:
        (batch,) = head.sort_by("row_no").combine_chunks().to_batches()
        group_no = batch["group_no"][0].as_py()
        new_weights, n_updates, converged = fit_group_perceptron(
            example_matrix(batch, None),
            max_updates - update_counts[group_no],
            weights[group_no],
        )
        return pa.table(
            {
                "no": [group_no],
                "weights": [new_weights],
                "made": [n_updates],
                "clean": [converged],
            }
        )

    while active_groups:
        grouped_heads = ranges_df.filter(
            (F.col("range_no") == 0) & F.col("group_no").isin(active_groups)
        ).groupBy("group_no")
        groups_to_search, active_groups = set(), set()
        for result in grouped_heads.applyInArrow(train_head, _HEAD_SCHEMA).collect():
            weights[result.no] = result.weights
            update_counts[result.no] += result.made
            if result.clean:
                groups_to_search.add(result.no)
        for range_no in range(1, n_ranges):
            partition_df = ranges_df.filter(F.col("range_no") == range_no)
            for group_no, row in _first_per_group(
                partition_df,
                {group_no: weights[group_no] for group_no in groups_to_search},
                n_features,
            ):
                groups_to_search.remove(group_no)
                if update_counts[group_no] < max_updates:
                    weights[group_no] += _weight_update(row)
                    update_counts[group_no] += 1
                    active_groups.add(group_no)
        converged_groups |= groups_to_search
    return [
        (
            weights[group_no].tolist(),
            update_counts[group_no],
            group_no in converged_groups,
        )
        for group_no in range(len(group_sizes))
    ]


def _partition_into_ranges(
    examples: DataFrame,
    group_sizes: Sequence[int],
    order: Sequence[str],
    head_rows: int,
) -> tuple[DataFrame, int]:
    """Return the examples with ``row_no``, materialized by ``range_no``, and the largest group's range count."""
    range_ends = [max(head_rows, 1)]
    while range_ends[-1] < max(group_sizes):
        range_ends.append(range_ends[-1] * _RANGE_GROWTH)
    index_in_group = (
        F.col("row_no")
        - array_literal(np.cumsum([0, *group_sizes]).tolist(), "array<bigint>")[
            F.col("group_no")
        ]
    )
    range_no = sum((index_in_group >= end).cast("int") for end in range_ends).alias(
        "range_no"
    )
    ranges_df = add_row_numbers(examples, ["group_no", *order]).select(
        "group_no", "row_no", "features", "label", range_no
    )
    return materialize(ranges_df, "ordered-ranges", partition_by="range_no"), len(
        range_ends
    )


def _first_per_group(
    rows: DataFrame, weights: dict[int, np.ndarray], n_features: int
) -> list[Row]:
    if not weights:
        return []
    models_df = create_small_dataframe(
        rows.sparkSession, weights.items(), "group_no int, weights array<double>"
    )
    joined_df = lookup_join(
        rows.filter(F.col("group_no").isin(*weights)), models_df, "group_no"
    )
    violations_df = joined_df.filter(
        is_violation(affine_score(F.col("features"), F.col("weights"), n_features))
    )
    return (
        violations_df.groupBy("group_no")
        .agg(F.min_by(F.struct("features", "label"), "row_no"))
        .collect()
    )


def _weight_update(row: Row) -> np.ndarray:
    return (1.0 if row.label == 1 else -1.0) * np.array(
        [1.0, *row.features], dtype=float
    )


def _margin(row: Row, weights: np.ndarray) -> float:
    """Compute the margin, summing left to right to match Spark for points on the decision boundary."""
    return np.cumsum(_weight_update(row) * weights)[-1]


def _find_first_violation(
    rows: DataFrame, weights: np.ndarray, order: Sequence[str]
) -> Row | None:
    score = F.coalesce(
        LinearModel(weights).score(), F.raise_error(INVALID_FEATURES_MESSAGE)
    )
    return rows.filter(is_violation(score)).orderBy(*order).first()
