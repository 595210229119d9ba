"""Monomials of two features, in the order ``1, a, b, a², ab, b², ...``."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from halfspace.functions.numeric import all_finite
from halfspace.kernels.bases import monomial_exponents


def term_count(degree: int) -> int:
    """Return the number of monomials with total degree at most ``degree``, including the constant term."""
    return (degree + 1) * (degree + 2) // 2


def polynomial_score(features: Column, weights: Sequence[float], degree: int) -> Column:
    """Evaluate the polynomial using Horner's rule in both features; null unless both are finite."""
    a, b = F.get(features, 0), F.get(features, 1)
    weights_by_exponents = dict(zip(monomial_exponents(degree), weights, strict=True))

    def horner(x: Column, coefficients: Sequence[float | Column]) -> Column:
        return reduce(
            lambda acc, coef: acc * x + coef,
            coefficients[-2::-1],
            F.lit(coefficients[-1]),
        )

    b_coefficients = [
        horner(a, [weights_by_exponents[i, j] for i in range(degree - j + 1)])
        for j in range(degree + 1)
    ]
    return F.when(all_finite(features, 2), horner(b, b_coefficients))
