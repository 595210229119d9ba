"""Evaluation metrics on labelled examples. All models in a DataFrame share one scan."""

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from halfspace.frames import map_pages, create_small_dataframe
from halfspace.functions.linear import cross_entropy
from halfspace.functions.numeric import percentage
from halfspace.model import LinearModel, pad_weights, shared_basis
from halfspace.operators.scoring import MODELS_PER_PAGE, score_models
from halfspace.training.blocks import TrainingTarget, logistic_totals


def quality_aggregates(positive_label: Column | int = 1) -> list[Column]:
    """Return aggregates for scored examples: ``n_rows``, ``correct``, ``accuracy`` (percent) and mean ``loss``.

    A row with a null score or label fails the job, since skipping it would silently bias the metrics.
    """
    invalid_row_error = F.raise_error(
        "examples need a label and finite features; validate the rows first"
    )
    n_correct = F.count_if(
        F.coalesce(F.col("prediction") == F.col("label"), invalid_row_error)
    )
    loss = F.coalesce(
        cross_entropy(F.col("score"), F.col("label") == positive_label),
        invalid_row_error,
    )
    return [
        F.count("*").alias("n_rows"),
        n_correct.alias("correct"),
        percentage(n_correct, F.count("*")).alias("accuracy"),
        F.avg(loss).alias("loss"),
    ]


def evaluate_models(
    examples: DataFrame, models: DataFrame, l2: float = 0.0
) -> DataFrame:
    """Return one row per model with the :func:`quality_aggregates`, ``penalty`` and ``cost``.

    The penalty is ``l2 / n_rows`` times the sum of squared weights, excluding the intercept. The cost
    is loss plus penalty. If ``examples`` is empty, the counts are 0 and the other metrics are null.
    """
    metrics_df = (
        score_models(examples, models)
        .groupBy("model_name")
        .agg(*quality_aggregates(F.col("positive_label")))
    )
    squared_norm = F.aggregate(
        F.slice("weights", 2, F.size("weights")), F.lit(0.0), lambda acc, w: acc + w * w
    )
    penalty = l2 * squared_norm / F.col("n_rows")
    joined_df = models.select("model_name", "weights").join(
        metrics_df, "model_name", "left"
    )
    return joined_df.select(
        "model_name",
        *[F.coalesce(name, F.lit(0)).alias(name) for name in ("n_rows", "correct")],
        "accuracy",
        "loss",
        penalty.alias("penalty"),
        (F.col("loss") + penalty).alias("cost"),
    )


def confusion_counts(
    examples: DataFrame, models: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``n_rows`` for each observed combination of model, group, actual ``label`` and ``prediction``."""
    grouped = score_models(examples, models).groupBy(
        "model_name", *by, "label", "prediction"
    )
    return grouped.agg(F.count("*").alias("n_rows"))


def cost_gradients(
    examples: DataFrame, models: DataFrame, l2: float = 0.0
) -> DataFrame:
    """Compute the ``gradient`` of the :func:`evaluate_models` cost per ``model_name`` and ``term``.

    The gradient is null if ``examples`` is empty.
    """
    input_df = examples.select("features", "label")

    def iter_gradient_rows(page_models: Sequence[LinearModel]) -> Iterator[tuple]:
        basis = shared_basis(page_models)
        weights = np.array([pad_weights(model.weights, basis) for model in page_models])
        targets, model_bases = zip(
            *[
                (TrainingTarget(model.positive_label), shared_basis([model]))
                for model in page_models
            ]
        )
        totals = logistic_totals(
            input_df, basis, weights, targets, labels=None, own_bases=model_bases
        )
        gradient_sums = totals.gradient + 2 * l2 * weights * (
            np.arange(basis.width) > 0
        )
        for model, n_rows, model_sums in zip(page_models, totals.n_rows, gradient_sums):
            for term, total in enumerate(model_sums[: len(model.weights)]):
                yield model.model_name, term, total / n_rows if n_rows else None

    def compute_page_gradients(page: Sequence[Row]) -> DataFrame:
        gradient_rows = (
            iter_gradient_rows([LinearModel.from_row(row) for row in page])
            if page
            else []
        )
        return create_small_dataframe(
            examples.sparkSession,
            gradient_rows,
            "model_name string, term int, gradient double",
        )

    return map_pages(models, MODELS_PER_PAGE, compute_page_gradients)


def highest_loss_rows(
    examples: DataFrame, model: LinearModel, id_column: str, count: int = 100
) -> DataFrame:
    """Return the top ``count`` examples by loss: ``place`` (1-based rank), id, ``label``, ``score``, ``loss``.

    Ties are broken by ascending id. Each task keeps only its local top rows, avoiding a full sort.
    """
    loss = cross_entropy(F.col("score"), F.col("label") == model.positive_label)
    scored_df = examples.select(
        id_column, "label", model.score().alias("score")
    ).withColumn("loss", loss)
    top_df = scored_df.orderBy(F.desc("loss"), id_column).limit(count)
    collected_df = top_df.agg(
        F.sort_array(
            F.collect_list(F.struct((-F.col("loss")).alias("_rank"), "*"))
        ).alias("rows")
    )
    ranked_df = collected_df.select(F.posexplode("rows").alias("index", "row"))
    return ranked_df.select((F.col("index") + 1).alias("place"), "row.*").drop("_rank")
