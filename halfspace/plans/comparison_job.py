"""Compare the three trainers by training on earlier rows and testing on the most recent ones."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfspace.frames import lookup_join
from halfspace.operators.metrics import quality_aggregates
from halfspace.operators.scoring import apply_models
from halfspace.operators.splitting import ordered_split
from halfspace.sources.model_store import model_table
from halfspace.training.logistic import Descent, fit_logistic
from halfspace.training.perceptron import fit_perceptron
from halfspace.training.random_search import fit_random_search


def compare_trainers(
    examples: DataFrame,
    order_by: Sequence[str],
    candidates: DataFrame,
    candidates_positive_label: int = 1,
    test_share: float = 0.2,
    perceptron_steps: int = 10,
    descent: Descent = Descent(),
) -> DataFrame:
    """Return ``weights``, ``n_rows`` and ``accuracy`` per ``trainer`` and ``split``.

    The ``order_by`` columns must uniquely identify each row.
    """
    split_df = ordered_split(
        examples.select(*order_by, "features", "label"), order_by, test_share
    )
    train = split_df.filter(F.col("split") == "train")
    fits = {
        "random_search": fit_random_search(
            train, candidates, candidates_positive_label, 1 - candidates_positive_label
        ),
        "perceptron": fit_perceptron(train, ["row_no"], perceptron_steps),
        "logistic": fit_logistic(train, descent),
    }
    models = [replace(fit.model, model_name=trainer) for trainer, fit in fits.items()]
    metrics = (
        apply_models(split_df, models)
        .groupBy("model_name", "split")
        .agg(*quality_aggregates())
    )
    with_weights = lookup_join(
        metrics, model_table(examples.sparkSession, models), "model_name"
    )
    return with_weights.select(
        F.col("model_name").alias("trainer"), "split", "weights", "n_rows", "accuracy"
    )
