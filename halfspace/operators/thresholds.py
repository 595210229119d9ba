"""Exact model evaluation across all decision thresholds."""

from collections.abc import Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from halfspace.frames import input_bytes, map_pages, create_small_dataframe
from halfspace.kernels.batches import group_batches_by_key
from halfspace.model import LinearModel
from halfspace.operators.scoring import MODELS_PER_PAGE

# Each range partition holds one model's scores for this much input, and is sorted in memory by one task.
_INPUT_BYTES_PER_RANGE = 32 << 20

_COUNT_SCHEMA = "model_name string, score double, positives bigint, negatives bigint"
_RANGE_COLUMNS = {
    "model_name": "string",
    "positives": "bigint",
    "negatives": "bigint",
    "wins": "double",
    "change": "bigint",
    "threshold": "double",
}


def evaluate_thresholds(examples: DataFrame, models: DataFrame) -> DataFrame:
    """Compute ``n_rows``, ``auc``, ``best_threshold`` and ``best_errors`` for each model.

    ``auc`` is the fraction of positive-negative pairs in which the positive scores higher, with ties
    counted as half. It is null if either class is missing. Every score is a candidate threshold above
    which the positive label is predicted. The best threshold minimizes the error count, with ties
    broken by the smallest threshold. The result is empty if there are no examples.

    Counts are pre-aggregated by score before the shuffle, so heavily tied scores are cheap. They are
    then range-partitioned, sorted and summarized per partition, and only the summaries are merged per model.
    """
    counts = map_pages(
        models, MODELS_PER_PAGE, lambda page: _counts_by_score(examples, page)
    )
    n_ranges = _range_count(examples, models.count())
    sorted_df = counts.repartitionByRange(
        n_ranges, "model_name", "score"
    ).sortWithinPartitions("model_name", "score")
    names = list(_RANGE_COLUMNS)
    schema = ", ".join(map(" ".join, _RANGE_COLUMNS.items()))

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Yield each model's class counts, Mann-Whitney U statistic and lowest-error threshold in a partition."""
        for (model_name,), model_batches in group_batches_by_key(
            batches, ["model_name"]
        ):
            positives, negatives, u_stat, best = 0, 0, 0.0, []
            for batch in _merge_ties(model_batches):
                pos_counts = batch["positives"].to_numpy()
                neg_counts = batch["negatives"].to_numpy()
                u_stat += pos_counts @ (
                    negatives + np.cumsum(neg_counts) - neg_counts / 2
                )
                error_deltas = (
                    positives - negatives + np.cumsum(pos_counts - neg_counts)
                )
                best.append(
                    (error_deltas.min(), batch["score"][error_deltas.argmin()].as_py())
                )
                positives, negatives = (
                    positives + pos_counts.sum(),
                    negatives + neg_counts.sum(),
                )
            yield pa.record_batch(
                [
                    [value]
                    for value in (model_name, positives, negatives, u_stat, *min(best))
                ],
                names,
            )

    window = (
        Window.partitionBy("model_name")
        .orderBy("threshold")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = {
        f"lower_{name}": F.coalesce(F.sum(name).over(window), F.lit(0))
        for name in ("positives", "negatives")
    }
    global_best = F.min(
        F.expr(
            "struct(lower_positives - lower_negatives + change AS change, threshold)"
        )
    )
    summaries = sorted_df.mapInArrow(summarize_partition, schema).withColumns(offsets)
    return summaries.groupBy("model_name").agg(
        F.expr("sum(positives + negatives)").alias("n_rows"),
        F.expr(
            "try_divide(sum(wins + 1D * positives * lower_negatives), 1D * sum(positives) * sum(negatives)) AS auc"
        ),
        global_best["threshold"].alias("best_threshold"),
        (F.sum("negatives") + global_best["change"]).alias("best_errors"),
    )


def _range_count(examples: DataFrame, n_models: int) -> int:
    """Return the number of range partitions, scaled by input size and model count as each model scores every row."""
    spark = examples.sparkSession
    size_bytes = input_bytes(examples)
    if size_bytes is None:
        return int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(
        spark.sparkContext.defaultParallelism,
        n_models * size_bytes // _INPUT_BYTES_PER_RANGE,
    )


def _counts_by_score(examples: DataFrame, model_rows: Sequence[Row]) -> DataFrame:
    """Return partial counts of positives and negatives by model and score.

    Counts are aggregated a few batches at a time, so a score may appear more than once. Most scores
    are distinct, so a ``groupBy`` would buffer an entire task's scores for all models at once.
    """
    if not model_rows:
        return create_small_dataframe(examples.sparkSession, [], _COUNT_SCHEMA)
    models = [LinearModel.from_row(row) for row in model_rows]
    input_error = F.raise_error(
        "examples need a label and finite features; validate the rows first"
    )
    scores = F.array(*[F.coalesce(model.score(), input_error) for model in models])
    labels = list({model.positive_label for model in models})
    label_flags = [
        F.coalesce(F.col("label") == label, input_error).alias(f"is_{i}")
        for i, label in enumerate(labels)
    ]

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Count in chunks, buffering no more scores than one batch contains for a full page of models."""
        for chunk in map(
            pa.Table.from_batches, batched(batches, MODELS_PER_PAGE // len(models))
        ):
            scores_by_model = (
                pc.list_flatten(chunk["scores"]).to_numpy().reshape(-1, len(models)).T
            )
            for model, model_scores in zip(models, scores_by_model):
                is_positive = chunk[
                    f"is_{labels.index(model.positive_label)}"
                ].to_numpy()
                counts = _sum_counts_by_score(model_scores, is_positive, ~is_positive)
                name_column = pa.repeat(
                    pa.scalar(model.model_name, pa.string()), counts.num_rows
                )
                yield pa.record_batch(
                    [name_column, *counts.columns], ["model_name", *counts.schema.names]
                )

    return examples.select(scores.alias("scores"), *label_flags).mapInArrow(
        count_partition, _COUNT_SCHEMA
    )


def _merge_ties(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the counts of equal scores across sorted batches.

    The last score of each batch is carried over because the next batch may repeat it.
    """
    carryover = []
    for batch in batches:
        counts = pa.Table.from_batches(
            [*carryover, batch.select(["score", "positives", "negatives"])]
        )
        merged = _sum_counts_by_score(*(column.to_numpy() for column in counts.columns))
        if merged.num_rows > 1:
            yield merged[:-1]
        carryover = [merged[-1:]]
    yield from carryover


def _sum_counts_by_score(
    scores: np.ndarray, positives: np.ndarray, negatives: np.ndarray
) -> pa.RecordBatch:
    """Sum counts by score, in ascending order. As in Spark, NaNs are equal and sort last, and -0.0 equals 0.0."""
    unique_scores, inverse_indices = np.unique(scores + 0.0, return_inverse=True)
    totals = [
        np.bincount(inverse_indices, counts).astype(np.int64)
        for counts in (positives, negatives)
    ]
    return pa.record_batch(
        [unique_scores, *totals], ["score", "positives", "negatives"]
    )
