"""Classifier-based document filters that leave the input columns unchanged."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfspace.errors import require
from halfspace.llm.batches import text_or_empty
from halfspace.llm.language import UNDETERMINED, LanguageModel, identify_language
from halfspace.llm.toxicity import ToxicityModel, score_toxicity


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    text_col: str = "text",
    threshold: float = 0.5,
) -> DataFrame:
    """Return the rows whose toxicity score is below ``threshold``."""
    scored = score_toxicity(_wrap_rows(docs, text_col), model, threshold=threshold)
    return scored.filter("predicted = 0").select("row.*")


def drop_unidentified(
    docs: DataFrame,
    model: LanguageModel,
    text_col: str = "text",
    min_score: float = 0.5,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Return the rows classified as one of ``languages`` with a score of at least ``min_score``.

    ``languages`` defaults to all languages in the model. A model with no languages cannot classify
    anything, so in that case only texts containing no letters are dropped.
    """
    allowed = list(model.languages if languages is None else languages)
    require(
        set(allowed) <= set(model.languages),
        f"the model has not learned all of {allowed}",
    )
    if not model.languages:
        return docs.filter(text_or_empty(text_col).rlike(r"\p{L}"))
    predictions = identify_language(_wrap_rows(docs, text_col), model).filter(
        F.col("lang_pred") != UNDETERMINED
    )
    return predictions.filter(
        F.col("lang_pred").isin(allowed) & (F.col("score") >= min_score)
    ).select("row.*")


def _wrap_rows(docs: DataFrame, text_col: str) -> DataFrame:
    return docs.select(
        F.struct("*").alias("row"), text_or_empty(text_col).alias("text")
    )
