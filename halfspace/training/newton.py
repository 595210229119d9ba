"""Second-order logistic solvers for training to convergence rather than for a fixed number of steps.

Each scan also aggregates the Hessian, which has ``width^2`` entries, so these solvers scale to a few
thousand terms. They need about ten steps where gradient descent needs tens of thousands. Both minimize
the mean cross-entropy plus ``l2 / n`` times the sum of squared weights, excluding the intercept.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from itertools import batched, count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfspace.errors import NotConvergedError, NoUsableRowsError, require
from halfspace.frames import repartition_if_small
from halfspace.functions.randomness import shuffle_key
from halfspace.kernels.bases import Basis
from halfspace.kernels.learning import exact_curvature, guarded_curvature
from halfspace.model import LinearModel, basis_for
from halfspace.sources.scratch import materialize
from halfspace.training.blocks import (
    ExampleBlocks,
    Totals,
    cached_blocks,
    logistic_totals,
)
from halfspace.training.logistic import Descent
from halfspace.training.progress import (
    LogisticFit,
    Progress,
    TrainingState,
    build_training_state,
)

logger = logging.getLogger(__name__)

_SUFFICIENT_DECREASE = 1e-4
_MAX_HALVINGS = 40
# With single-class data the minimum cost is never attained, so a cost this small is treated as converged.
_NEGLIGIBLE_COST = 1e-12


@dataclass(frozen=True)
class Newton:
    """Hyperparameters for Newton's method with a backtracking line search.

    Attributes:
        damping: Adds a small ``damping * |w|^2`` term to the objective, but not to the reported cost.
            This keeps the weights finite when the classes are separable or terms are nearly collinear.
        tolerance: Stop when the next step's predicted relative decrease in cost falls below this value.
    """

    l2: float = 0.0
    damping: float = 0.0
    tolerance: float = 1e-7
    max_steps: int = 100

    def __post_init__(self) -> None:
        require(self.l2 >= 0 and self.damping >= 0, "penalties cannot be negative")
        require(
            self.tolerance > 0 and self.max_steps >= 1,
            "tolerance and max_steps must be positive",
        )

    @classmethod
    def matching(cls, descent: Descent, slack: float) -> "Newton":
        """Return settings whose final loss is at most ``slack`` above a long, unregularized gradient descent run.

        Each step of a stable run reduces the loss by at least ``|delta_w|^2 / (2 * rate)``, and the
        loss starts at ln 2, so the final weights satisfy ``|w|^2 <= 2 * rate * steps * ln 2``. The loss
        at the damped optimum exceeds the loss at any such weights by at most ``damping * |w|^2``. Half
        of the slack is allocated to damping and half to early stopping.
        """
        require(
            descent.l2 == 0 and descent.steps > 0,
            "only an unpenalised descent can be matched",
        )
        max_squared_norm = 2 * descent.learning_rate * descent.steps * math.log(2)
        return cls(damping=slack / 2 / max_squared_norm, tolerance=slack / 20)


@dataclass(frozen=True)
class MinibatchFit:
    """A fitted model, its final state evaluated on all rows, and the number of training passes (epochs)."""

    model: LinearModel
    final: TrainingState
    passes: int


def fit_newton(
    examples: DataFrame,
    newton: Newton = Newton(),
    degree: int = 1,
    progress: Progress | None = None,
) -> LogisticFit:
    """Train to convergence. If ``progress`` is given, write checkpoints and resume from any existing one.

    Raises:
        NotConvergedError: If the tolerance is not reached within ``max_steps``, or the line search fails.
    """
    settings = {"solver": "newton", "newton": asdict(newton), "degree": degree}
    saved_states = progress.load(settings) if progress else []
    with cached_blocks(examples) as blocks:
        basis = basis_for(degree, blocks.n_features)
        first_step, weights = (
            (saved_states[-1].step, np.array(saved_states[-1].weights))
            if saved_states
            else (0, np.zeros(basis.width))
        )
        states = _iter_newton_states(blocks, basis, newton, weights, first_step)
        return LogisticFit(
            (
                progress.follow(settings, saved_states, batched(states, 1))
                if progress
                else list(states)
            ),
            degree,
        )


def _iter_newton_states(
    blocks: ExampleBlocks,
    basis: Basis,
    newton: Newton,
    weights: np.ndarray,
    first_step: int,
) -> Iterator[TrainingState]:
    penalty = (
        _l2_penalty_vector(newton.l2, basis.width) + newton.damping * blocks.n_rows
    )

    def evaluate_objective(trial_weights: np.ndarray) -> tuple[Totals, float]:
        trial_totals = blocks.totals(
            basis, trial_weights[None], curvature=exact_curvature
        )[0]
        return trial_totals, trial_totals.loss + penalty @ trial_weights**2

    totals, objective = evaluate_objective(weights)
    yield build_training_state(
        first_step, weights, totals.n_rows, totals.loss, newton.l2
    )
    for step in count(first_step + 1):
        gradient = totals.gradient + 2 * penalty * weights
        direction = _solve_preconditioned(
            totals.hessian + np.diag(2 * penalty), -gradient
        )
        slope = gradient @ direction
        if -slope / 2 <= max(
            newton.tolerance * objective, _NEGLIGIBLE_COST * blocks.n_rows
        ):
            return
        error_detail = (
            f"a further step would still gain {-slope / 2 / objective:.1e} of the cost"
        )
        if step > newton.max_steps:
            raise NotConvergedError(
                f"Newton's method used up its {newton.max_steps} steps; {error_detail}"
            )
        for step_size in 0.5 ** np.arange(_MAX_HALVINGS):
            totals, trial_objective = evaluate_objective(
                weights + step_size * direction
            )
            if trial_objective <= objective + _SUFFICIENT_DECREASE * step_size * slope:
                break
        else:
            raise NotConvergedError(
                f"Newton's method is stuck at step {step}, though {error_detail}; scale the features"
            )
        weights = weights + step_size * direction
        objective = trial_objective
        yield build_training_state(step, weights, totals.n_rows, totals.loss, newton.l2)


def fit_minibatch(
    examples: DataFrame,
    id_column: str,
    l2: float,
    degree: int = 1,
    n_batches: int = 4,
    max_passes: int = 5,
    tolerance: float = 1e-3,
    seed: int = 42,
) -> MinibatchFit:
    """Approximate the optimum in two or three passes, updating the weights after each random mini-batch.

    The latest quadratic approximation of each batch's loss is retained, and each update minimizes
    their sum (incremental Newton; Rodomanov and Kropotov, 2016). Training stops when a full pass
    reduces the cost by less than ``tolerance``, or after ``max_passes``. The data is written once,
    partitioned by batch, so each update reads only its own partition.
    """
    require(l2 > 0, "mini-batch training needs a positive L2 strength")
    require(
        n_batches >= 1 and max_passes >= 1,
        "n_batches and max_passes must be at least 1",
    )
    batch_col = F.pmod(
        shuffle_key(F.col(id_column), seed, "minibatch"), F.lit(n_batches)
    ).alias("batch")
    partitioned_df = materialize(
        repartition_if_small(examples).select("features", "label", batch_col),
        "batches",
        partition_by="batch",
    )
    if (first_row := partitioned_df.first()) is None:
        raise NoUsableRowsError
    basis = basis_for(degree, len(first_row.features))
    weights = np.zeros(basis.width)
    hessians = np.zeros((n_batches, basis.width, basis.width))
    rhs_vectors = np.zeros((n_batches, basis.width))
    n_passes, cost_decrease = 0, math.inf
    while n_passes < max_passes and cost_decrease >= tolerance:
        total_decrease = n_rows = 0.0
        for batch_id in range(n_batches):
            batch_df = partitioned_df.filter(F.col("batch") == batch_id)
            totals = logistic_totals(
                batch_df, basis, weights[None], curvature=guarded_curvature
            )[0]
            hessians[batch_id], rhs_vectors[batch_id] = (
                totals.hessian,
                totals.hessian @ weights - totals.gradient,
            )
            hessian = hessians.sum(axis=0) + np.diag(
                2 * _l2_penalty_vector(l2, basis.width)
            )
            delta = _solve_preconditioned(hessian, rhs_vectors.sum(axis=0)) - weights
            weights = weights + delta
            total_decrease += delta @ hessian @ delta / 2
            n_rows += totals.n_rows
        n_passes = n_passes + 1
        cost_decrease = total_decrease / n_rows
    totals = logistic_totals(partitioned_df, basis, weights[None])[0]
    final_state = build_training_state(
        n_passes * n_batches, weights, totals.n_rows, totals.loss, l2
    )
    logger.info(
        "mini-batch training took %d passes over %d rows", n_passes, final_state.n_rows
    )
    return MinibatchFit(LinearModel(final_state.weights, degree), final_state, n_passes)


def _l2_penalty_vector(l2: float, width: int) -> np.ndarray:
    return l2 * (np.arange(width) > 0)


def _solve_preconditioned(hessian: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Solve a possibly singular linear system, using diagonal preconditioning to handle poorly scaled terms."""
    scale = np.sqrt(np.where(hessian.diagonal() > 0, hessian.diagonal(), 1.0))
    return (
        np.linalg.solve(
            hessian / np.outer(scale, scale) + 1e-12 * np.eye(len(scale)), rhs / scale
        )
        / scale
    )
