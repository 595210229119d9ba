"""Train one model per group, with support for heavily skewed group sizes.

A group of at most ``max_task_rows`` rows is trained entirely within one task. Larger groups are
never collected into a single task: they stay distributed and are trained together in shared Spark
jobs. Both paths produce the same model, and a null key is treated as a regular group.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from halfspace.errors import require
from halfspace.frames import (
    estimate_partitions,
    lookup_join,
    map_pages,
    create_small_dataframe,
)
from halfspace.kernels.batches import example_matrix, group_batches_by_key
from halfspace.kernels.learning import (
    group_descent,
    fit_group_perceptron,
    logistic_sums,
)
from halfspace.model import basis_for
from halfspace.sources.scratch import materialize
from halfspace.training.blocks import TrainingTarget, cached_blocks
from halfspace.training.logistic import Descent, ModelSpec, compute_final_states
from halfspace.training.perceptron import with_example_checks, fit_grouped_perceptrons

# A group is small if it has at most this many rows and its expanded terms take at most 128 MB.
MAX_TASK_ROWS = 250_000
MAX_TASK_CELLS = 16_000_000

LARGE_GROUPS_PER_PAGE = 4096
_RESULTS_PER_BATCH = 1024


def fit_logistic_per_group(
    examples: DataFrame,
    key: str,
    n_features: int,
    descent: Descent = Descent(),
    degree: int = 1,
    max_task_rows: int = MAX_TASK_ROWS,
) -> DataFrame:
    """Return one fitted model per group, named by ``key``, with ``n_rows``, ``loss``, ``cost`` and ``accuracy``."""
    basis = basis_for(degree, n_features)
    learning_rate = descent.learning_rate
    steps = descent.steps
    l2 = descent.l2
    l2_strengths = descent.strengths(basis.width)

    def fit_small_group(matrix: np.ndarray) -> tuple:
        weights = group_descent(basis, matrix, learning_rate, steps, l2_strengths)
        n_rows, loss, *_, n_correct = logistic_sums(
            basis, matrix, weights[None], np.ones(1), None
        )[0].tolist()
        penalty = l2 * (weights[1:] @ weights[1:])
        return (
            weights,
            int(n_rows),
            loss / n_rows,
            (loss + penalty) / n_rows,
            100.0 * n_correct / n_rows,
        )

    def fit_large_groups(rows: DataFrame, group_sizes: Sequence[int]) -> list[tuple]:
        targets = [
            TrainingTarget(only_group=group_no) for group_no in range(len(group_sizes))
        ]
        with cached_blocks(rows, F.col("group_no")) as blocks:
            states = compute_final_states(
                blocks, basis, [ModelSpec(descent, target=target) for target in targets]
            )
            accuracies = blocks.accuracies(
                basis, [state.weights for state in states], targets
            )
        return [
            (s.weights, s.n_rows, s.loss, s.cost, accuracy)
            for s, accuracy in zip(states, accuracies)
        ]

    rows = examples.select(key, "features", "label")
    large_groups_df = _find_large_groups(
        rows, key, min(max_task_rows, MAX_TASK_CELLS // basis.width)
    )
    schema = "weights array<double>, n_rows bigint, loss double, cost double, accuracy double"
    models_df = _fit_groups(
        rows, key, large_groups_df, schema, fit_small_group, fit_large_groups
    )
    model_name = F.coalesce(
        F.concat(F.lit(f"{key}="), F.col(key).cast("string")), F.lit(f"no {key}")
    )
    return models_df.withColumns({"degree": F.lit(degree), "model_name": model_name})


def fit_perceptron_per_group(
    examples: DataFrame,
    key: str,
    n_features: int,
    order: Sequence[str],
    max_updates: int = 100,
    max_task_rows: int = MAX_TASK_ROWS,
) -> DataFrame:
    """Fit one perceptron per group and return ``key``, ``n_rows``, ``weights``, ``updates`` and ``separated``.

    Each group is trained until no violations remain (``separated``) or ``max_updates`` is reached.
    Only the first occurrence of a point can be the first violation, so points are deduplicated up
    front if any group is large. For points on a grid, this usually leaves only small groups. Label 1
    is positive; 0 and -1 are negative.
    """
    require(max_updates >= 0, "the number of updates cannot be negative")

    def fit_small_group(matrix: np.ndarray) -> tuple:
        return fit_group_perceptron(matrix, max_updates)

    def fit_large_groups(rows: DataFrame, group_sizes: Sequence[int]) -> list[tuple]:
        return fit_grouped_perceptrons(
            rows, group_sizes, n_features, ["place"], max_updates, head_rows=row_limit
        )

    row_limit = min(max_task_rows, MAX_TASK_CELLS // (n_features + 1))
    is_positive = (F.col("label") == 1).cast("int").alias("label")
    sort_key = F.struct(*order).alias("place")
    points_df = with_example_checks(examples, n_features, labels=(1, 0, -1)).select(
        key, "features", is_positive, sort_key
    )
    if (large_groups_df := _find_large_groups(points_df, key, row_limit)) is not None:
        points_df = materialize(
            points_df.groupBy(key, "features", "label").agg(
                F.min("place").alias("place")
            ),
            "points",
        )
        large_groups_df = _find_large_groups(points_df, key, row_limit)
    schema = "weights array<double>, updates int, separated boolean"
    models_df = _fit_groups(
        points_df,
        key,
        large_groups_df,
        schema,
        fit_small_group,
        fit_large_groups,
        order=["place"],
    )
    group_sizes_df = examples.groupBy(F.col(key).alias("_key")).agg(
        F.count("*").alias("n_rows")
    )
    return models_df.join(group_sizes_df, F.col(key).eqNullSafe(F.col("_key"))).select(
        key, "n_rows", *models_df.columns[1:]
    )


def _find_large_groups(
    rows: DataFrame, key: str, max_task_rows: int
) -> DataFrame | None:
    """Return the key and ``_size`` of each group exceeding ``max_task_rows``, or ``None`` if there are none."""
    group_sizes_df = rows.groupBy(key).agg(F.count("*").alias("_size"))
    large_groups_df = materialize(
        group_sizes_df.where(F.col("_size") > max_task_rows), "large-groups"
    )
    return None if large_groups_df.isEmpty() else large_groups_df


def _fit_groups(
    rows: DataFrame,
    key: str,
    large_groups_df: DataFrame | None,
    result_schema: str,
    fit_small_group: Callable[[np.ndarray], tuple],
    fit_large_groups: Callable[[DataFrame, Sequence[int]], list[tuple]],
    order: Sequence[str] = (),
) -> DataFrame:
    """Pass each small group to ``fit_small_group`` as a matrix, and each page of large groups to ``fit_large_groups``.

    ``fit_large_groups`` takes rows with a zero-based ``group_no`` and the group sizes, and returns one result per group.
    """
    spark = rows.sparkSession
    key_type = rows.schema[key].dataType
    schema = StructType(
        [*StructType().add(key, key_type), *StructType.fromDDL(result_schema)]
    )
    arrow_schema = to_arrow_schema(schema)

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model_rows = (
            (
                key_value,
                *fit_small_group(
                    np.hstack([example_matrix(batch) for batch in group_batches])
                ),
            )
            for (key_value,), group_batches in group_batches_by_key(batches, [key])
        )
        for results in batched(model_rows, _RESULTS_PER_BATCH):
            yield pa.record_batch(
                [list(values) for values in zip(*results)], schema=arrow_schema
            )

    def fit_in_tasks(df: DataFrame) -> DataFrame:
        # Set the partition count explicitly: AQE coalesces by byte size and would merge compute-heavy tasks.
        partitioned_df = df.repartition(estimate_partitions(rows), key)
        return partitioned_df.sortWithinPartitions(key, *order).mapInArrow(
            fit_partition, schema
        )

    def fit_page(page: Sequence[Row]) -> DataFrame:
        keys = [row[key] for row in page]
        group_lookup_df = create_small_dataframe(
            spark,
            enumerate(keys),
            StructType().add("group_no", "integer").add(key, key_type),
        )
        results = fit_large_groups(
            lookup_join(rows, group_lookup_df, key).dropna(subset="group_no"),
            [row["_size"] for row in page],
        )
        return create_small_dataframe(
            spark,
            [(key_value, *result) for key_value, result in zip(keys, results)],
            schema,
        )

    if large_groups_df is None:
        return fit_in_tasks(rows)
    small_group_rows_df = (
        lookup_join(rows, large_groups_df, key)
        .where(F.col("_size").isNull())
        .drop("_size")
    )
    return fit_in_tasks(small_group_rows_df).unionByName(
        map_pages(large_groups_df, LARGE_GROUPS_PER_PAGE, fit_page)
    )
