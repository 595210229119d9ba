"""Logistic regression by full-batch gradient descent, with optional polynomial features and L2 penalty.

Each scan of the cached examples advances multiple steps (see :mod:`halfspace.training.lookahead`), and
models trained on the same table share scans. A hyperparameter sweep, cross-validation or one-vs-rest
training therefore takes about as many Spark jobs as a single fit.
"""

from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial
from itertools import accumulate, chain, groupby
from operator import attrgetter

import numpy as np
from pyspark.sql import DataFrame, Row

from halfspace.errors import NoUsableRowsError, require
from halfspace.frames import map_pages, create_small_dataframe
from halfspace.kernels.bases import Basis
from halfspace.kernels.batches import BINARY_LABELS
from halfspace.kernels.learning import descent_step, exact_curvature
from halfspace.model import LinearModel, basis_for, pad_weights, shared_basis
from halfspace.training.blocks import ExampleBlocks, TrainingTarget, cached_blocks
from halfspace.training.lookahead import Forecast, max_forecast_horizon
from halfspace.training.progress import (
    LogisticFit,
    Progress,
    TrainingState,
    build_training_state,
)

MODELS_PER_DESCENT = 256


@dataclass(frozen=True)
class Descent:
    """Hyperparameters for a fixed number of updates ``w -= learning_rate * (mean gradient + 2 * l2 * w / n)``.

    The reported cost is the mean cross-entropy plus ``l2 / n`` times the sum of squared weights,
    excluding the intercept. Updates also regularize the intercept unless ``penalize_intercept`` is false.
    """

    learning_rate: float = 0.01
    steps: int = 100
    l2: float = 0.0
    penalize_intercept: bool = True

    def __post_init__(self) -> None:
        require(self.learning_rate > 0, "the learning rate must be positive")
        require(self.steps >= 0, "the number of steps cannot be negative")
        require(self.l2 >= 0, "the L2 strength cannot be negative")

    def strengths(self, width: int) -> np.ndarray:
        """Return the L2 regularization strength for each weight."""
        return np.array(
            [self.l2 * self.penalize_intercept] + [self.l2] * (width - 1), dtype=float
        )


@dataclass(frozen=True)
class ModelSpec:
    """Training configuration for one of several models that share scans.

    Attributes:
        start: Initial weights, zero by default. If there are fewer weights than basis terms, the
            model uses only the leading terms, which for monomials means a lower degree.
        target: The positive label and the rows to train on.
    """

    descent: Descent
    start: Sequence[float] | None = None
    target: TrainingTarget = TrainingTarget()


def run_gradient_descent(
    blocks: ExampleBlocks,
    basis: Basis,
    specs: Sequence[ModelSpec],
    first_step: int = 0,
    look_ahead: bool = True,
) -> Iterator[list[list[TrainingState]]]:
    """Run gradient descent from ``first_step``, yielding each model's newly accepted states after every scan."""
    horizon = max_forecast_horizon(basis, len(specs)) if look_ahead else 1
    initial_weights = [
        np.zeros(basis.width) if spec.start is None else spec.start for spec in specs
    ]

    def create_forecast(start: Sequence[float], descent: Descent) -> Forecast:
        learning_rates = descent.learning_rate * (np.arange(basis.width) < len(start))
        update_fn = partial(
            descent_step,
            learning_rate=learning_rates,
            strengths=descent.strengths(basis.width),
        )
        return Forecast(
            pad_weights(start, basis),
            range(first_step, descent.steps + 1),
            update_fn,
            horizon,
        )

    forecasts = [
        create_forecast(start, spec.descent)
        for start, spec in zip(initial_weights, specs)
    ]
    while active_indices := [
        i for i, forecast in enumerate(forecasts) if forecast.open_steps
    ]:
        points_by_model = [forecasts[i].points_to_measure() for i in active_indices]
        targets = [
            specs[i].target
            for i, points in zip(active_indices, points_by_model)
            for _ in points
        ]
        totals = blocks.totals(
            basis,
            np.concatenate(points_by_model),
            targets,
            exact_curvature if horizon > 1 else None,
        )
        if not totals.n_rows.all():
            raise NoUsableRowsError
        states: list[list[TrainingState]] = [[] for _ in specs]
        for i, points, end in zip(
            active_indices, points_by_model, accumulate(map(len, points_by_model))
        ):
            n_rows = totals.n_rows[end - 1]
            l2 = specs[i].descent.l2
            width = len(initial_weights[i])
            for step, weights, loss in forecasts[i].advance(
                totals[end - len(points) : end]
            ):
                states[i].append(
                    build_training_state(step, weights[:width], n_rows, loss, l2)
                )
        yield states


def compute_states_at(
    blocks: ExampleBlocks,
    basis: Basis,
    specs: Sequence[ModelSpec],
    steps: Sequence[int],
) -> list[dict[int, TrainingState]]:
    """Run :func:`run_gradient_descent` to completion and return each model's states at the given steps."""
    states_by_model: list[dict[int, TrainingState]] = [{} for _ in specs]
    for scan_states in run_gradient_descent(blocks, basis, specs):
        for states_by_step, states in zip(states_by_model, scan_states):
            states_by_step.update(
                (state.step, state) for state in states if state.step in steps
            )
    return states_by_model


def compute_final_states(
    blocks: ExampleBlocks, basis: Basis, specs: Sequence[ModelSpec]
) -> list[TrainingState]:
    """Run :func:`run_gradient_descent` to completion and return each model's final state."""
    final_steps = [spec.descent.steps for spec in specs]
    return [
        states[step]
        for states, step in zip(
            compute_states_at(blocks, basis, specs, sorted(set(final_steps))),
            final_steps,
        )
    ]


def fit_models(
    examples: DataFrame, specs: Sequence[ModelSpec], degree: int = 1
) -> list[TrainingState]:
    """Train several models on the same examples in shared scans and return their final states."""
    with cached_blocks(examples) as blocks:
        return compute_final_states(blocks, basis_for(degree, blocks.n_features), specs)


def fit_logistic(
    examples: DataFrame,
    descent: Descent = Descent(),
    degree: int = 1,
    start: Sequence[float] | None = None,
    progress: Progress | None = None,
    stop_after: int | None = None,
    look_ahead: bool = True,
) -> LogisticFit:
    """Train one model with label 1 as the positive class. Any label other than 0 or 1 fails the job.

    Args:
        degree: If greater than 1, expand the two features into monomials up to this degree.
        start: Initial weights, zero by default.
        progress: The checkpoint to write during training. An existing checkpoint is resumed,
            provided it has the same settings and examples.
        stop_after: The maximum number of steps in this run. A later run can complete the rest.
        look_ahead: Take multiple steps per scan. If false, each step takes one scan, which needs several
            times less computation and is preferable when scans are long and there are many features.
    """
    start = None if start is None else [float(weight) for weight in start]
    settings = {
        "solver": "descent",
        "descent": asdict(descent),
        "degree": degree,
        "start": start,
    }
    saved_states = progress.load(settings) if progress else []
    first_step, weights = (
        (saved_states[-1].step, saved_states[-1].weights)
        if saved_states
        else (0, start)
    )
    run_config = (
        descent
        if stop_after is None
        else replace(descent, steps=min(descent.steps, first_step + stop_after))
    )
    with cached_blocks(examples) as blocks:
        basis = basis_for(degree, blocks.n_features)
        require(
            weights is None or len(weights) == basis.width,
            f"expected {basis.width} starting weights",
        )
        states_by_scan = (
            states
            for (states,) in run_gradient_descent(
                blocks, basis, [ModelSpec(run_config, weights)], first_step, look_ahead
            )
        )
        return LogisticFit(
            (
                progress.follow(settings, saved_states, states_by_scan)
                if progress
                else list(chain(*states_by_scan))
            ),
            degree,
        )


def resume_logistic(examples: DataFrame, progress: Progress) -> LogisticFit:
    """Resume :func:`fit_logistic` from a checkpoint using the saved settings."""
    settings = progress.settings()
    require(
        settings["solver"] == "descent",
        f"the saved fit belongs to the {settings['solver']} solver",
    )
    return fit_logistic(
        examples,
        Descent(**settings["descent"]),
        settings["degree"],
        settings["start"],
        progress,
    )


def warm_start_models(
    examples: DataFrame,
    models_df: DataFrame,
    descent: Descent = Descent(),
    labels: Sequence[int] | None = BINARY_LABELS,
) -> DataFrame:
    """Warm-start each model and return ``model_name``, ``degree``, ``weights``, ``loss_start`` and ``loss_end``.

    Models of the same degree share scans. For one-vs-rest models, pass ``labels=None`` to allow any label.
    """
    schema = "model_name string, degree int, weights array<double>, loss_start double, loss_end double"

    def train_models(models: Sequence[LinearModel]) -> Iterator[tuple]:
        specs = [
            ModelSpec(descent, model.weights, TrainingTarget(model.positive_label))
            for model in models
        ]
        for model, states in zip(
            models,
            compute_states_at(blocks, shared_basis(models), specs, (0, descent.steps)),
        ):
            initial_state = states[0]
            final_state = states[descent.steps]
            yield model.model_name, model.degree, final_state.weights, initial_state.loss, final_state.loss

    def train_page(page: Sequence[Row]) -> DataFrame:
        models_by_degree = groupby(
            sorted(map(LinearModel.from_row, page), key=attrgetter("degree")),
            attrgetter("degree"),
        )
        rows = chain.from_iterable(
            train_models(list(models)) for _, models in models_by_degree
        )
        return create_small_dataframe(examples.sparkSession, rows, schema)

    with cached_blocks(examples, labels=labels) as blocks:
        return map_pages(models_df, MODELS_PER_DESCENT, train_page)
