"""Training by random search: count the errors of many candidate hyperplanes and keep the best.

A *candidates* table has ``candidate_id``, increasing in generation order, and ``weights``. A
candidate misclassifies a positive example if its score is at most zero and a negative one if its
score is above zero. Tasks return one count per candidate and group, never one row per score.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from halfspace.errors import NoUsableRowsError, require
from halfspace.frames import map_pages, create_small_dataframe
from halfspace.functions.randomness import normal, uniform
from halfspace.kernels.batches import (
    BINARY_LABELS,
    example_matrix,
    group_batches_by_key,
)
from halfspace.kernels.scoring import positive_side_counts
from halfspace.model import LinearModel
from halfspace.sources.scratch import materialize

CANDIDATES_PER_PAGE = 16_384

# With two features, processing more rows at once lowers the per-row cost of counting.
_MAX_CONCURRENT_PLANAR_BATCHES = 16

_COPIES_PER_RUN = 1 << 16

_COUNT_COLUMNS = ("n_rows", "false_negatives", "false_positives")


@dataclass(frozen=True)
class SearchFit:
    """The best candidate and its error count over the ``n_rows`` examples it was evaluated on."""

    model: LinearModel
    candidate_id: int
    errors: int
    n_rows: int


def draw_candidates(
    spark: SparkSession,
    count: int,
    n_features: int,
    seed: int = 0,
    stream: str = "candidates",
) -> DataFrame:
    """Draw ``count`` candidates with independent standard normal weights. Each stream gives different draws."""
    require(count >= 1, "a search needs at least one candidate")
    weights = [
        normal(F.col("id"), seed, f"{stream}/{position}")
        for position in range(n_features + 1)
    ]
    ids_df = spark.range(0, count, 1, math.ceil(count / CANDIDATES_PER_PAGE))
    return ids_df.select(
        F.col("id").alias("candidate_id"), F.array(*weights).alias("weights")
    )


def error_counts(
    examples: DataFrame,
    candidates: DataFrame,
    by: Sequence[str] = (),
    positive_label: int = 1,
    labels: Sequence[int] = BINARY_LABELS,
    few_groups: bool = False,
) -> DataFrame:
    """Compute ``n_rows``, ``false_negatives``, ``false_positives`` and ``errors`` per group and candidate.

    Without ``by``, every candidate gets a row even if there are no examples. Set ``few_groups`` for
    low-cardinality keys, such as folds, to sort a few batches at a time instead of the whole
    partition. A label not in ``labels`` fails the job.
    """
    keys = list(by)
    input_df = examples.select(*keys, "features", "label")
    input_df = (
        input_df.sortWithinPartitions(*keys) if keys and not few_groups else input_df
    )
    schema = StructType([input_df.schema[key] for key in keys])
    for name in ("candidate_id", *_COUNT_COLUMNS):
        schema = schema.add(name, "long")
    column_names = schema.names

    def count_page(page: Sequence[Row]) -> DataFrame:
        ids = np.array([row.candidate_id for row in page], dtype=np.int64)
        weights = np.array([row.weights for row in page])
        batches_per_chunk = (
            _MAX_CONCURRENT_PLANAR_BATCHES if weights.shape[-1] == 3 else 1
        )

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if few_groups:
                tables = map(
                    pa.Table.from_batches, batched(batches, 4 * batches_per_chunk)
                )
                sort_keys = [(key, "ascending") for key in keys]
                batches = (
                    batch
                    for table in tables
                    for batch in table.sort_by(sort_keys).to_batches()
                )
            for _, group_batches in group_batches_by_key(batches, keys):
                counts = np.zeros((3, len(ids)), dtype=np.int64)
                for chunk in batched(group_batches, batches_per_chunk):
                    matrix = np.hstack(
                        [example_matrix(batch, labels) for batch in chunk]
                    )
                    is_positive = matrix[-1] == positive_label
                    counts[0] += len(is_positive)
                    counts[1] += is_positive.sum() - positive_side_counts(
                        matrix[:-1].compress(is_positive, 1), weights
                    )
                    counts[2] += positive_side_counts(
                        matrix[:-1].compress(~is_positive, 1), weights
                    )
                key_columns = [pa.repeat(chunk[0][key][0], len(ids)) for key in keys]
                yield pa.record_batch([*key_columns, ids, *counts], column_names)

        return input_df.mapInArrow(count_partition, schema)

    partials_df = map_pages(
        candidates.select("candidate_id", "weights"), CANDIDATES_PER_PAGE, count_page
    )
    if not keys:
        partials_df = partials_df.union(
            candidates.select("candidate_id", *[F.lit(0) for _ in _COUNT_COLUMNS])
        )
    totals_df = partials_df.groupBy(*keys, "candidate_id").agg(
        *[F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    )
    return totals_df.withColumn(
        "errors", F.col("false_negatives") + F.col("false_positives")
    )


def select_best_candidates(
    counts_df: DataFrame, by: Sequence[str] = (), errors: str = "errors"
) -> DataFrame:
    """Return the row with the fewest ``errors`` in each group. Ties go to the lowest ``candidate_id``."""
    other_columns = [
        name for name in counts_df.columns if name not in (*by, errors, "candidate_id")
    ]
    best_df = counts_df.groupBy(*by).agg(
        F.min(F.struct(errors, "candidate_id", *other_columns)).alias("best")
    )
    return best_df.filter(F.col("best").isNotNull()).select(*by, "best.*")


def limit_to_budgets(candidates: DataFrame, budgets: Sequence[int]) -> DataFrame:
    """Return the first ``k`` candidates for each budget ``k``, or all of them if there are fewer."""
    check_budgets(budgets)
    id_rows = (
        candidates.select("candidate_id").orderBy("candidate_id").take(max(budgets))
    )
    cutoffs = [
        (k, id_rows[min(k, len(id_rows)) - 1].candidate_id if id_rows else None)
        for k in budgets
    ]
    eligible_budgets = F.array_compact(
        F.array(
            *[
                F.when(F.col("candidate_id") <= F.lit(max_id), k)
                for k, max_id in cutoffs
            ]
        )
    )
    return candidates.withColumn("k", F.explode(eligible_budgets))


def check_budgets(budgets: Sequence[int]) -> None:
    require(
        len(set(budgets)) == len(budgets) > 0,
        "list at least one search budget, and none twice",
    )
    require(min(budgets) >= 1, "a search needs at least one candidate")


def select_best_per_budget(
    examples: DataFrame,
    candidates: DataFrame,
    budgets: Sequence[int],
    positive_label: int = 1,
) -> DataFrame:
    """Return the best of the first ``k`` candidates for each budget ``k``, with its weights and counts."""
    counts_df = error_counts(examples, candidates, positive_label=positive_label)
    return select_best_candidates(
        limit_to_budgets(candidates, budgets).join(counts_df, "candidate_id"), ["k"]
    )


def fit_random_search(
    examples: DataFrame,
    candidates: DataFrame,
    positive_label: int = 1,
    negative_label: int | None = None,
) -> SearchFit:
    """Return the candidate with the fewest errors as a model with its positive and negative labels.

    The negative label defaults to 0, or to 1 if the positive label is 0.
    """
    negative_label = (
        int(not positive_label) if negative_label is None else negative_label
    )
    counts_df = error_counts(
        examples,
        candidates,
        (),
        positive_label,
        labels=(negative_label, positive_label),
    )
    best = select_best_candidates(counts_df).join(candidates, "candidate_id").first()
    require(best is not None, "a search needs at least one candidate")
    if best.n_rows == 0:
        raise NoUsableRowsError
    model = LinearModel(
        best.weights,
        rule="sign",
        positive_label=positive_label,
        negative_label=negative_label,
    )
    return SearchFit(model, best.candidate_id, best.errors, best.n_rows)


def approx_best_candidate(
    examples: DataFrame,
    candidates: DataFrame,
    positive_label: int = 1,
    tolerance: float = 0.005,
    failure_probability: float = 1e-6,
    screening_rows: int = 10_000,
    seed: int = 0,
) -> DataFrame:
    """Estimate the best candidate by sampling, so scoring cost stays bounded as the table grows.

    Returns one row of ``n_rows``, ``candidate_id`` and ``error_rate``. With probability at least
    ``1 - failure_probability``, the candidate's true and estimated error rates are within
    ``tolerance`` of the best. A small sample first prunes candidates whose errors exceed the minimum
    by more than Hoeffding's bound allows. The rest are evaluated on a sample just large enough for
    the tolerance, or on all rows of a smaller table.

    Sampling hashes each row's values and its index among duplicates, so the result does not depend
    on partitioning and heavily duplicated rows are still sampled independently.
    """
    n_rows = examples.count()
    n_candidates = candidates.count()
    require(n_candidates >= 1, "a search needs at least one candidate")
    if n_rows == 0:
        raise NoUsableRowsError
    # With m sampled rows, all estimates in both stages are within sqrt(hoeffding_term / m) of the true rates.
    hoeffding_term = math.log(4 * n_candidates / failure_probability) / 2

    sample_sizes = {
        "screens": screening_rows,
        "decides": hoeffding_term / (tolerance / 2) ** 2,
    }
    row_key = F.struct("features", "label", "copy")
    sample_flags = {
        stage: uniform(row_key, seed, stage) < size / n_rows
        for stage, size in sample_sizes.items()
    }
    sample_df = materialize(
        _number_duplicates(examples)
        .withColumns(sample_flags)
        .filter("screens OR decides"),
        "sample",
    )

    screening_df = materialize(
        error_counts(sample_df.filter("screens"), candidates, (), positive_label),
        "screening",
    )
    min_errors, n_sampled = screening_df.agg(F.min("errors"), F.max("n_rows")).first()
    within_bound_df = screening_df.filter(
        F.col("errors") <= min_errors + 2 * math.sqrt(hoeffding_term * n_sampled)
    )
    shortlist_df = candidates.join(within_bound_df, "candidate_id", "left_semi")
    best = fit_random_search(sample_df.filter("decides"), shortlist_df, positive_label)
    row = (n_rows, best.candidate_id, best.errors / best.n_rows)
    return create_small_dataframe(
        examples.sparkSession,
        [row],
        "n_rows bigint, candidate_id bigint, error_rate double",
    )


def _number_duplicates(examples: DataFrame) -> DataFrame:
    """Add ``copy``, each row's index among its duplicates. Map-side counting avoids shuffling the duplicates."""
    counts_df = examples.groupBy("features", "label").count()
    runs_df = counts_df.withColumn(
        "run", F.expr(f"explode(sequence(0, count - 1, {_COPIES_PER_RUN}))")
    )
    duplicate_index = F.expr(
        f"explode(sequence(run, least(run + {_COPIES_PER_RUN}, count) - 1))"
    )
    return runs_df.select("features", "label", duplicate_index.alias("copy"))
