"""Lookahead for taking multiple gradient descent steps per scan of the examples.

Reading a row costs far more than evaluating one gradient on it, so one scan per step is mostly
overhead. Instead, each scan evaluates the gradient and Hessian along a *forecast* of upcoming steps.
Gradient descent is then replayed from those results. This accepts every step whose true weights are
within tolerance of an evaluated point and gives a much better forecast of the remaining steps. It is
Newton's method applied to the whole recurrence (Bellen and Zennaro, 1989).

Every accepted step still has its own full-batch gradient, which matches sequential gradient descent
to about twelve digits. A hundred steps typically take four scans and 120 evaluations. The weights at
the first pending step are always exact, so even an unstable run advances by at least one step per
scan.
"""

import math
from bisect import bisect_right
from collections.abc import Callable
from itertools import takewhile
from typing import NamedTuple

import numpy as np

from halfspace.kernels.bases import Basis
from halfspace.training.blocks import Totals

# The distance between two weight vectors is the root mean square difference of their scores. A
# first-order correction over a distance d leaves a mean error below d^2 / 20 in the probabilities.
ACCEPTANCE_DISTANCE = 3e-6

# A forecast step that moves less than this during replay is likely to be accepted in the next scan.
_STEADY_DISTANCE = 5e-3

# Each forecast step needs a Hessian. Lookahead is disabled for bases with more distinct products
# than this. Otherwise the horizon is capped to keep each task's sums within about 16 MB.
MAX_PRODUCTS = 4096
_MAX_SUMS_PER_TASK = 2_000_000
_MAX_HORIZON = 512


class AcceptedStep(NamedTuple):
    """The weights after ``step`` updates, and their loss summed over all rows."""

    step: int
    weights: np.ndarray
    loss: float


class Probe(NamedTuple):
    """A forecast point ``offset`` steps ahead, with the totals evaluated at that point."""

    offset: int
    weights: np.ndarray
    totals: Totals

    def gradient_at(self, weights: np.ndarray) -> np.ndarray:
        """Return a first-order approximation of the summed gradient at nearby weights."""
        if weights is self.weights:
            return self.totals.gradient
        return self.totals.gradient + self.totals.hessian @ (weights - self.weights)

    def loss_at(self, weights: np.ndarray) -> float:
        """Return a second-order approximation of the summed loss at nearby weights."""
        mean_gradient = (self.totals.gradient + self.gradient_at(weights)) / 2
        return float(self.totals.loss + (weights - self.weights) @ mean_gradient)


def score_distance(
    weights_a: np.ndarray, weights_b: np.ndarray, totals_at_zero: Totals
) -> float:
    """Return the RMS score difference, using the Hessian at zero weights (a quarter of the Gram matrix)."""
    delta = weights_a - weights_b
    return np.sqrt(
        abs(4 * (delta @ totals_at_zero.hessian @ delta) / totals_at_zero.n_rows)
    )


def max_forecast_horizon(basis: Basis, n_models: int) -> int:
    """Return the number of steps each model can forecast per scan, or 1 if Hessians are too expensive."""
    horizon = min(
        _MAX_SUMS_PER_TASK // (n_models * (basis.width + basis.n_products)),
        _MAX_HORIZON,
    )
    return horizon if basis.n_products <= MAX_PRODUCTS and horizon >= 4 else 1


class Forecast:
    """The predicted weight trajectory for the pending steps of one gradient descent run.

    Args:
        weights: The weights at the first step in ``open_steps``.
        update_fn: Computes the next weights from the current weights, summed gradient and row count.
        horizon: The number of steps to forecast. A horizon of 1 is plain gradient descent and needs no Hessians.
    """

    def __init__(
        self, weights: np.ndarray, open_steps: range, update_fn: Callable, horizon: int
    ):
        self.open_steps = open_steps
        self._update = update_fn
        self._horizon = horizon
        self._path = [weights]
        self._offsets = [0]
        self._at_zero: Totals | None = None

    def points_to_measure(self) -> list[np.ndarray]:
        """Return the weights to evaluate next. The first lookahead scan adds zero weights to get the Gram matrix."""
        points = [self._path[offset] for offset in self._offsets]
        return (
            points
            if self._at_zero or self._horizon == 1
            else [*points, np.zeros_like(points[0])]
        )

    @np.errstate(over="ignore", invalid="ignore")
    def advance(self, totals: Totals) -> list[AcceptedStep]:
        """Replay gradient descent using the totals at :meth:`points_to_measure` and return the accepted steps."""
        self._at_zero = self._at_zero or totals[-1]
        probes = [
            Probe(offset, self._path[offset], totals[i])
            for i, offset in enumerate(self._offsets)
        ]
        accepted_steps, weights = self._settle(probes)
        self.open_steps = self.open_steps[len(accepted_steps) :]
        path = [weights]
        while len(path) < min(self._horizon, len(self.open_steps)):
            gradient = _interpolate_gradient(
                probes, len(accepted_steps) + len(path) - 1, path[-1]
            )
            next_weights = self._update(path[-1], gradient, totals.n_rows[0])
            if not np.isfinite(next_weights).all():
                break
            path.append(next_weights)
        self._plan_scan(path, earlier=self._path[len(accepted_steps) :])
        return accepted_steps

    def _settle(self, probes: list[Probe]) -> tuple[list[AcceptedStep], np.ndarray]:
        """Accept steps while they stay within tolerance of the probes, and return them with the next weights."""
        accepted_steps, weights = [], probes[0].weights
        for offset, step in enumerate(self.open_steps):
            probe = probes[bisect_right(self._offsets, offset) - 1]
            if (
                offset
                and not self._distance(weights, probe.weights) <= ACCEPTANCE_DISTANCE
            ):
                break
            accepted_steps.append(AcceptedStep(step, weights, probe.loss_at(weights)))
            weights = self._update(
                weights, probe.gradient_at(weights), probe.totals.n_rows
            )
        return accepted_steps, weights

    def _plan_scan(self, path: list[np.ndarray], earlier: list[np.ndarray]) -> None:
        """Choose the next probe offsets: every step while the forecast is stable, then at increasing intervals."""
        n_stable = len(
            list(
                takewhile(
                    lambda distance: distance <= _STEADY_DISTANCE,
                    map(self._distance, path, earlier),
                )
            )
        )
        sparse_offsets = (n_stable + i * i for i in range(math.isqrt(len(path)) + 2))
        self._offsets = sorted(
            {
                *range(n_stable),
                *(min(offset, len(path) - 1) for offset in sparse_offsets),
            }
        )
        self._path = path

    def _distance(self, weights_a: np.ndarray, weights_b: np.ndarray) -> float:
        return (
            score_distance(weights_a, weights_b, self._at_zero)
            if self._horizon > 1
            else math.inf
        )


def _interpolate_gradient(
    probes: list[Probe], offset: int, weights: np.ndarray
) -> np.ndarray:
    """Estimate the gradient by cubic Hermite interpolation between two probes, plus a linear off-chord correction."""
    index = bisect_right(probes, offset, key=lambda probe: probe.offset) - 1
    if index == len(probes) - 1 or probes[index].offset == offset:
        return probes[index].gradient_at(weights)
    (start_offset, start_weights, start_totals), (
        end_offset,
        end_weights,
        end_totals,
    ) = probes[index : index + 2]
    t = (offset - start_offset) / (end_offset - start_offset)
    chord = end_weights - start_weights
    residual = weights - start_weights - t * chord
    return (
        start_totals.gradient
        + t * t * (3 - 2 * t) * (end_totals.gradient - start_totals.gradient)
        + (1 - t) * (start_totals.hessian @ (residual + t * (1 - t) * chord))
        + t * (end_totals.hessian @ (residual - t * (1 - t) * chord))
    )
