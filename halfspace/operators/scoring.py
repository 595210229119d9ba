"""Score rows with multiple models. For a single model, see :meth:`LinearModel.transform`."""

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from halfspace.frames import lookup_join, map_pages
from halfspace.functions.linear import affine_score, predicted_label
from halfspace.functions.numeric import array_literal
from halfspace.model import (
    MAX_INLINE_FEATURES,
    MODEL_SCHEMA,
    LinearModel,
    scores_of,
    shared_basis,
)

MODELS_PER_PAGE = 128


def find_model(models: DataFrame, model_name: str) -> LinearModel:
    """Look up a model by name, raising ``KeyError`` if it does not exist."""
    row = models.filter(F.col("model_name") == model_name).first()
    if row is None:
        raise KeyError(f"there is no model named {model_name!r}")
    return LinearModel.from_row(row)


def apply_models(rows: DataFrame, models: Sequence[LinearModel]) -> DataFrame:
    """Return each row once per model, adding ``model_name``, ``positive_label``, ``score`` and ``prediction``.

    The prediction is the label chosen by the model's decision rule. Both score and prediction are
    null where ``features`` is not a complete, finite vector.
    """
    models_array = array_literal(
        [asdict(model) for model in models], f"array<struct<{MODEL_SCHEMA}>>"
    )
    model = F.col("_model")
    n_terms = shared_basis(models).width - 1 if models else 0
    if n_terms <= MAX_INLINE_FEATURES and all(m.degree == 1 for m in models):
        score = affine_score(F.col("features"), model["weights"], n_terms)
    else:
        rows = rows.withColumn("_scores", scores_of(models))
        score = F.col("_scores")[F.col("_model_no")]
    prediction = predicted_label(
        F.col("score"), model["rule"], model["positive_label"], model["negative_label"]
    )
    return (
        rows.select("*", F.posexplode(models_array).alias("_model_no", "_model"))
        .withColumns(
            {
                "model_name": model["model_name"],
                "positive_label": model["positive_label"],
                "score": score,
            }
        )
        .withColumn("prediction", prediction)
        .drop("_scores", "_model_no", "_model")
    )


def score_models(rows: DataFrame, models: DataFrame) -> DataFrame:
    """Run :func:`apply_models` for a models DataFrame of any size, without shuffling the input rows."""

    def score_page(page: Sequence[Row]) -> DataFrame:
        return apply_models(rows, [LinearModel.from_row(row) for row in page])

    return map_pages(models, MODELS_PER_PAGE, score_page)


def score_by_key(
    rows: DataFrame, models: DataFrame, key: str, n_features: int
) -> DataFrame:
    """Join each row to its degree-1 model on ``key``, adding the model's columns and ``score``.

    ``score`` is null if no model matches or the features are not finite.
    """
    return lookup_join(rows, models, key).withColumn(
        "score", affine_score(F.col("features"), F.col("weights"), n_features)
    )


def filter_class(
    rows: DataFrame, label: int, model: LinearModel | None = None
) -> DataFrame:
    """Filter rows by actual label, or by predicted label if ``model`` is given."""
    if model is None:
        return rows.filter(F.col("label") == label)
    return rows.filter(model.predict(model.score()) == label)
