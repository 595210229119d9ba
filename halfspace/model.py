"""The model that every trainer returns and every scorer takes."""

from collections.abc import Sequence
from dataclasses import dataclass, fields
from typing import Literal, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from halfspace.errors import require
from halfspace.functions.linear import affine_score, predicted_label, sigmoid
from halfspace.functions.numeric import all_finite
from halfspace.functions.polynomial import polynomial_score, term_count
from halfspace.kernels.bases import Basis, Polynomial
from halfspace.kernels.scoring import score_lists

MODEL_SCHEMA = "model_name string, degree int, rule string, positive_label int, negative_label int, weights array<double>"

# Up to these sizes a score is a plain expression. Beyond them the generated Java method is too long
# for the JIT compiler, and NumPy on Arrow batches is several times faster.
MAX_INLINE_FEATURES = 12
MAX_INLINE_DEGREE = 6


@dataclass(frozen=True)
class LinearModel:
    """A binary classifier that is linear in its terms.

    Attributes:
        weights: The intercept, then one weight per term.
        degree: 1 for plain features of any number; higher for the monomials of two features.
        rule: ``"sign"`` picks the positive label when the score is above zero, ``"probability"``
            when its sigmoid is at least one half. They differ on a score of zero.
        positive_label: The label on the positive side of the boundary.
        negative_label: The label on the other side.
        model_name: The name under which the model is stored and reported.
    """

    weights: tuple[float, ...]
    degree: int = 1
    rule: Literal["sign", "probability"] = "probability"
    positive_label: int = 1
    negative_label: int = 0
    model_name: str = "model"

    def __post_init__(self) -> None:
        object.__setattr__(
            self, "weights", tuple(float(weight) for weight in self.weights)
        )
        require(
            self.rule in ("sign", "probability"), f"unknown decision rule {self.rule!r}"
        )
        require(
            self.degree >= 1 and len(self.weights) >= 2,
            "a model needs an intercept and at least one term",
        )
        require(
            self.degree == 1 or len(self.weights) == term_count(self.degree),
            f"degree {self.degree} takes {term_count(self.degree)} weights, not {len(self.weights)}",
        )

    @classmethod
    def from_row(cls, row: Row) -> Self:
        """Read one row of a model table. Columns that the table lacks take their defaults."""
        return cls(
            **{
                field.name: row[field.name]
                for field in fields(cls)
                if field.name in row
            }
        )

    @property
    def n_features(self) -> int:
        return len(self.weights) - 1 if self.degree == 1 else 2

    def score(self) -> Column:
        """The raw score of the ``features`` column; null unless the vector is complete and finite."""
        features = F.col("features")
        if self.n_features > MAX_INLINE_FEATURES or self.degree > MAX_INLINE_DEGREE:
            return scores_of([self])[0]
        if self.degree == 1:
            return affine_score(features, self.weights, self.n_features)
        return polynomial_score(features, self.weights, self.degree)

    def predict(self, score: Column) -> Column:
        """The label that a score stands for under this model's rule; null for a null score."""
        return predicted_label(
            score, self.rule, self.positive_label, self.negative_label
        )

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add ``score``, ``probability`` (of the positive label) and the predicted label, ``prediction``."""
        score = F.col("score")
        scored = rows.withColumn("score", self.score())
        return scored.withColumns(
            {"probability": sigmoid(score), "prediction": self.predict(score)}
        )


def basis_for(degree: int, n_features: int) -> Basis:
    """The terms that a model of this degree weighs."""
    require(degree >= 1, "the degree must be at least 1")
    require(
        degree == 1 or n_features == 2,
        f"polynomial models take two features, not {n_features}",
    )
    return Basis(n_features) if degree == 1 else Polynomial(degree)


def shared_basis(models: Sequence[LinearModel]) -> Basis:
    """One basis for all the models. Those of a lower degree use only its leading terms."""
    require(
        len({model.n_features for model in models}) == 1,
        "the models take different numbers of features",
    )
    return basis_for(max(model.degree for model in models), models[0].n_features)


def pad_weights(weights: Sequence[float], basis: Basis) -> np.ndarray:
    """Weights of the leading terms, with zeros for the rest."""
    return np.concatenate([weights, np.zeros(basis.width - len(weights))])


def scores_of(models: Sequence[LinearModel]) -> Column:
    """An array with each model's score of the ``features`` column, computed on Arrow batches."""
    basis = shared_basis(models)
    weights = [np.array(model.weights) for model in models]

    @F.arrow_udf("array<double>")
    def model_scores(batch: pa.Array) -> pa.Array:
        return score_lists(basis, batch, weights)

    return model_scores(
        F.when(all_finite(F.col("features"), models[0].n_features), F.col("features"))
    )
