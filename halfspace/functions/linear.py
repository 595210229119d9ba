"""Scores, probabilities, losses and decision boundaries of linear models. The first weight is the intercept."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from halfspace.functions.numeric import all_finite


def affine_score(
    features: Column, weights: Sequence[float] | Column, n_features: int
) -> Column:
    """Return ``w0 + w1*x1 + w2*x2 + ...``, summed left to right; null unless all features are finite."""
    score = sum(
        (F.get(features, index) * weights[index + 1] for index in range(n_features)),
        F.lit(weights[0]),
    )
    return F.when(all_finite(features, n_features), score)


def sigmoid(score: Column) -> Column:
    """Return the positive class probability, which saturates at exactly 0 and 1."""
    return 1.0 / (1.0 + F.exp(-score))


def predicted_label(
    score: Column,
    rule: Column | str,
    positive_label: Column | int,
    negative_label: Column | int,
) -> Column:
    """Predict the label: positive if score > 0 for the ``sign`` rule, or if probability >= 0.5 for other rules."""
    is_positive = F.when(F.lit(rule == "sign"), score > 0).otherwise(
        sigmoid(score) >= 0.5
    )
    return F.when(is_positive, positive_label).when(score.isNotNull(), negative_label)


def cross_entropy(score: Column, is_positive: Column) -> Column:
    """Compute ``ln(1 + exp(s)) - y*s`` in a form that is numerically stable when the probability saturates."""
    margin = F.when(is_positive, score).when(~is_positive, -score)
    return F.greatest(-margin, F.lit(0.0)) + F.log1p(F.exp(-F.abs(margin)))


def boundary_kind(weights: Column) -> Column:
    """Classify a two-feature model's decision boundary as ``line``, ``vertical`` or ``none``."""
    return (
        F.when(weights[2] != 0, "line")
        .when(weights[1] != 0, "vertical")
        .otherwise("none")
    )


def boundary_x2(weights: Column, x1: Column | float) -> Column:
    """Return the x2 coordinate of a ``line`` boundary at ``x1``, or null for other boundary kinds."""
    return F.when(weights[2] != 0, -(weights[0] + weights[1] * x1) / weights[2])


def vertical_x1(weights: Column) -> Column:
    """Return the x1 coordinate of a ``vertical`` boundary, or null for other boundary kinds."""
    return F.when((weights[2] == 0) & (weights[1] != 0), -weights[0] / weights[1])
