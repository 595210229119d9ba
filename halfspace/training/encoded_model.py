"""Logistic regression on numeric and categorical columns, with the encoder bundled in the model."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfspace.frames import lookup_join, create_small_dataframe
from halfspace.functions.linear import sigmoid
from halfspace.functions.numeric import is_finite, quoted, vector
from halfspace.kernels.bases import Indicators
from halfspace.operators.encoding import ENTRY_SCHEMA, Vocabulary, fit_vocabulary
from halfspace.operators.examples import labeled_examples
from halfspace.sources.versions import VersionedFolder
from halfspace.training.blocks import cached_blocks
from halfspace.training.logistic import Descent, ModelSpec, compute_final_states

_STORED_SCHEMA = f"{ENTRY_SCHEMA}, weight double, divisor double"


class NumericTerm(NamedTuple):
    """A numeric column that contributes ``weight * (value / divisor)`` to the score."""

    column_name: str
    divisor: float
    weight: float


@dataclass(frozen=True)
class EncodedModel:
    """A logistic model that stores a ``weight`` with each vocabulary entry.

    The vocabulary and weights are saved as one table, so a model can never be paired with the wrong encoder.
    """

    intercept: float
    numeric_terms: Sequence[NumericTerm]
    vocabulary: Vocabulary

    def transform(self, df: DataFrame) -> DataFrame:
        """Add a ``probability`` column, which is null for rows with a non-finite value or an unseen category."""
        score = F.lit(self.intercept)
        for name, divisor, weight in self.numeric_terms:
            value = F.col(quoted(name))
            score = score + F.when(is_finite(value), value / divisor * weight)
        weighted_df, weight_cols = self.vocabulary.look_up(df, "weight")
        return weighted_df.select(
            *map(quoted, df.columns),
            sigmoid(sum(weight_cols.values(), score)).alias("probability"),
        )

    def save(self, folder: str) -> None:
        """Write one row per term. ``pos`` is null for numeric terms and the intercept, which also has no column name."""
        spark = self.vocabulary.entries.sparkSession
        terms = [(None, 1.0, self.intercept), *self.numeric_terms]
        indexed_terms = [(column_no, *term) for column_no, term in enumerate(terms)]
        terms_df = create_small_dataframe(
            spark,
            indexed_terms,
            "column_no int, column_name string, divisor double, weight double",
        )
        VersionedFolder(spark, folder).publish(
            self.vocabulary.entries.unionByName(terms_df, allowMissingColumns=True)
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load the latest model version from ``folder``."""
        model_df = VersionedFolder(spark, folder, _STORED_SCHEMA).read_latest()
        terms_df = model_df.filter(F.col("pos").isNull()).select(
            "column_no", *NumericTerm._fields
        )
        intercept, *numeric_terms = (
            NumericTerm(*row[1:]) for row in sorted(terms_df.collect())
        )
        entries_df = model_df.filter(F.col("pos").isNotNull()).drop("divisor")
        return cls(intercept.weight, numeric_terms, Vocabulary.of(entries_df))


def fit_encoded_model(
    df: DataFrame,
    label_column: str,
    numeric_divisors: Mapping[str, float],
    categorical_columns: Sequence[str],
    descent: Descent = Descent(),
) -> EncodedModel:
    """Fit the vocabulary and weights on rows with a 0/1 label and finite numeric values.

    ``numeric_divisors`` maps each numeric column to a divisor that scales it to roughly unit magnitude.
    Examples store only their active one-hot indices, so their size does not grow with cardinality.
    """
    valid_df = labeled_examples(df, list(numeric_divisors), label_column)
    vocabulary = fit_vocabulary(valid_df, categorical_columns)
    scaled_cols = [
        F.col(quoted(name)) / divisor for name, divisor in numeric_divisors.items()
    ]
    indexed_df, position_cols = vocabulary.look_up(valid_df, "pos")
    with cached_blocks(
        indexed_df.withColumn("features", vector(*scaled_cols, *position_cols.values()))
    ) as blocks:
        (state,) = compute_final_states(
            blocks,
            Indicators(len(numeric_divisors), vocabulary.width),
            [ModelSpec(descent)],
        )
    intercept, *weights = state.weights
    numeric_terms = [
        NumericTerm(name, float(numeric_divisors[name]), weight)
        for name, weight in zip(numeric_divisors, weights)
    ]
    category_weights_df = create_small_dataframe(
        df.sparkSession,
        enumerate(weights[len(numeric_divisors) :]),
        "pos bigint, weight double",
    )
    weighted_vocabulary = replace(
        vocabulary, entries=lookup_join(vocabulary.entries, category_weights_df, "pos")
    )
    return EncodedModel(intercept, numeric_terms, weighted_vocabulary)
