"""The terms that a model weighs, built from a batch's features inside the task."""

from collections.abc import Callable

import numpy as np


def monomial_exponents(degree: int) -> list[tuple[int, int]]:
    """Exponents of ``1, a, b, a², ab, b², ...``: by total degree, then by rising power of ``b``."""
    return [
        (total - power, power)
        for total in range(degree + 1)
        for power in range(total + 1)
    ]


class Basis:
    """The terms that a model weighs. This plain one has ``1, x1, ..., xd``.

    A Hessian sums products of two terms, many of which are equal. The distinct ones are
    ``left[i] * right[j]`` for ``i + j < n_factors``, and tasks sum only these.
    """

    def __init__(self, n_features: int):
        self.width = self.n_factors = n_features + 1

    @property
    def n_products(self) -> int:
        return self.n_factors * (self.n_factors + 1) // 2

    def expand(self, features: np.ndarray) -> np.ndarray:
        """The ``terms`` that the other methods take, with one column per example."""
        return np.vstack([np.ones(features.shape[1]), features])

    def scores(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """One row of scores per model."""
        return weights @ terms

    def weighted_sums(self, terms: np.ndarray, row_weights: np.ndarray) -> np.ndarray:
        """Per model, each term summed over the examples with that model's row weights."""
        return row_weights @ terms.T

    def factors(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ``left`` and ``right`` factors of the distinct products."""
        return terms, terms[::-1]

    def factor_indices(self) -> tuple[np.ndarray, np.ndarray]:
        """For each pair of terms, which left and which right factor make up their product."""
        lower, upper = np.sort(np.indices((self.width, self.width)), axis=0)
        return lower, self.width - 1 - upper

    def product_position(
        self, left: int | np.ndarray, right: int | np.ndarray
    ) -> int | np.ndarray:
        """Where the product of two factors stands among the distinct ones, which run by right and then left."""
        return right * self.n_factors - right * (right - 1) // 2 + left

    def product_sums(
        self, terms: np.ndarray, n_models: int
    ) -> Callable[[np.ndarray], np.ndarray]:
        """A function from row weights to the weighted sums of all products, for each model.

        Spelling the products out first pays only when many models share them.
        """
        left, right = self.factors(terms)
        size = self.n_factors
        if 2 * n_models < size:
            distinct = np.add.outer(np.arange(size), np.arange(size)) < size
            return lambda row_weights: np.stack(
                [((right * row) @ left.T)[distinct] for row in row_weights]
            )
        products = np.empty((self.n_products, terms.shape[1]))
        for j in range(size):
            np.multiply(
                left[: size - j],
                right[j],
                out=products[self.product_position(0, j) :][: size - j],
            )
        return lambda row_weights: row_weights @ products.T


class Polynomial(Basis):
    """Every monomial of two features up to a degree. Their products are a power of ``a`` times one of ``b``."""

    def __init__(self, degree: int):
        super().__init__(len(monomial_exponents(degree)) - 1)
        self.degree = degree
        self.n_factors = 2 * degree + 1

    def expand(self, features: np.ndarray) -> np.ndarray:
        """Each total degree is the one before it times ``a``, followed by that one's last term times ``b``."""
        a, b = features
        terms = np.empty((self.width, len(a)))
        terms[0] = 1.0
        for total in range(1, self.degree + 1):
            start = total * (total + 1) // 2
            np.multiply(
                terms[start - total : start], a, out=terms[start : start + total]
            )
            np.multiply(terms[start - 1], b, out=terms[start + total])
        return terms

    def factors(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        powers = np.empty((self.n_factors, 2, terms.shape[1]))
        powers[0] = 1.0
        for power in range(1, self.n_factors):
            np.multiply(powers[power - 1], terms[1:3], out=powers[power])
        return powers[:, 0], powers[:, 1]

    def factor_indices(self) -> tuple[np.ndarray, np.ndarray]:
        power_a, power_b = zip(*monomial_exponents(self.degree))
        return np.add.outer(power_a, power_a), np.add.outer(power_b, power_b)


class Indicators(Basis):
    """Plain terms followed by one-hot indicators, which rows give as the positions of their ones."""

    def __init__(self, n_numeric: int, n_categories: int):
        super().__init__(n_numeric + n_categories)
        self.n_plain = n_numeric + 1

    def scores(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        ones = terms[self.n_plain :].astype(np.intp) + self.n_plain
        return sum(
            (weights.take(row, axis=1) for row in ones),
            weights[:, : self.n_plain] @ terms[: self.n_plain],
        )

    def weighted_sums(self, terms: np.ndarray, row_weights: np.ndarray) -> np.ndarray:
        ones = terms[self.n_plain :].astype(np.intp) + self.n_plain
        sums = np.stack(
            [
                np.bincount(ones.ravel(), row, self.width)
                for row in np.tile(row_weights, len(ones))
            ]
        )
        sums[:, : self.n_plain] = row_weights @ terms[: self.n_plain].T
        return sums

    def factors(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return super().factors(self.scores(terms, np.eye(self.width)))
