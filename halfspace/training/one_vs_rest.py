"""One-vs-rest multiclass classification, with one binary logistic model per class."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from halfspace.frames import map_pages, pages
from halfspace.functions.linear import sigmoid
from halfspace.model import LinearModel, basis_for, scores_of
from halfspace.operators.scoring import MODELS_PER_PAGE
from halfspace.sources.model_store import model_table
from halfspace.sources.scratch import materialize
from halfspace.training.blocks import TrainingTarget, cached_blocks
from halfspace.training.logistic import (
    MODELS_PER_DESCENT,
    Descent,
    ModelSpec,
    compute_final_states,
)


def fit_one_vs_rest(examples: DataFrame, descent: Descent = Descent()) -> DataFrame:
    """Return a model table with one model per distinct label, using that label as its ``positive_label``."""

    def fit_page(page: Sequence[Row]) -> DataFrame:
        specs = [ModelSpec(descent, target=TrainingTarget(row.label)) for row in page]
        states = compute_final_states(blocks, basis_for(1, blocks.n_features), specs)
        models = [
            LinearModel(
                state.weights, positive_label=row.label, model_name=f"label_{row.label}"
            )
            for row, state in zip(page, states)
        ]
        return model_table(examples.sparkSession, models).drop("negative_label")

    with cached_blocks(examples, labels=None) as blocks:
        return map_pages(
            examples.select("label").distinct(), MODELS_PER_DESCENT, fit_page
        )


def predict_one_vs_rest(rows: DataFrame, models: DataFrame) -> DataFrame:
    """Add the ``predicted_label`` and ``probability`` of the highest-scoring model to each row.

    Ties go to the smallest label. When the models span multiple pages, each row keeps a running
    maximum score across pages, which avoids exploding or shuffling the rows.
    """
    scored_df = rows.withColumn(
        "_best", F.lit(None).cast("struct<score: double, label: int>")
    )
    for page_no, page in enumerate(
        pages(models.orderBy("positive_label"), MODELS_PER_PAGE)
    ):
        if page_no:
            scored_df = materialize(scored_df, "best-class")
        max_score = F.array_max("_scores")
        label = F.element_at(
            F.lit([row.positive_label for row in page]),
            F.array_position("_scores", max_score).cast("int"),
        )
        best = F.when(F.col("_best.score") >= max_score, F.col("_best")).otherwise(
            F.struct(max_score.alias("score"), label.alias("label"))
        )
        scores = scores_of([LinearModel.from_row(row) for row in page])
        scored_df = (
            scored_df.withColumn("_scores", scores)
            .withColumn("_best", best)
            .drop("_scores")
        )
    output_columns = {
        "predicted_label": F.col("_best.label"),
        "probability": sigmoid(F.col("_best.score")),
    }
    return scored_df.withColumns(output_columns).drop("_best")
