"""Per-step training history and resumable checkpoints for logistic regression."""

import json
import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from halfspace.errors import ResumeMismatchError, require
from halfspace.frames import create_small_dataframe
from halfspace.model import LinearModel
from halfspace.sources.versions import VersionedFolder

_SAVED_SCHEMA = "step int, weights array<double>, n_rows bigint, loss double, cost double, settings string"
_TERM_SCHEMA = "term int, weight double, n_rows bigint, loss double, cost double"
_HISTORY_SCHEMA = "step int, weights array<double>, loss_before double, loss_after double, cost_before double, cost_after double"


class TrainingState(NamedTuple):
    """The weights after ``step`` updates, with their mean cross-entropy ``loss`` and L2-regularized ``cost``."""

    step: int
    weights: Sequence[float]
    n_rows: int
    loss: float
    cost: float

    def by_term(self, spark: SparkSession) -> DataFrame:
        """Return one row per ``term`` with its ``weight``, repeating this state's metrics on each row."""
        rows = [
            (term, weight, self.n_rows, self.loss, self.cost)
            for term, weight in enumerate(self.weights)
        ]
        return create_small_dataframe(spark, rows, _TERM_SCHEMA)


def build_training_state(
    step: int, weights: np.ndarray, n_rows: float, loss_sum: float, l2: float
) -> TrainingState:
    """Build a training state, computing the mean loss and cost from the summed loss."""
    cost_sum = loss_sum + l2 * (weights[1:] @ weights[1:])
    return TrainingState(
        step,
        weights.tolist(),
        int(n_rows),
        float(loss_sum / n_rows),
        float(cost_sum / n_rows),
    )


@dataclass(frozen=True)
class LogisticFit:
    """Every state of a fit, from its starting weights (step 0) to its result."""

    states: Sequence[TrainingState]
    degree: int = 1

    @property
    def final(self) -> TrainingState:
        return self.states[-1]

    @property
    def model(self) -> LinearModel:
        return LinearModel(self.final.weights, self.degree)

    def history(self, spark: SparkSession) -> DataFrame:
        """Return one row per step, starting at 1, with the updated weights and the loss and cost before and after."""
        rows = [
            (
                after.step,
                after.weights,
                before.loss,
                after.loss,
                before.cost,
                after.cost,
            )
            for before, after in pairwise(self.states)
        ]
        return create_small_dataframe(spark, rows, _HISTORY_SCHEMA)


class Progress:
    """Checkpoints training states and settings to a folder whenever ``save_every`` steps are unsaved."""

    def __init__(self, spark: SparkSession, folder: str, save_every: int = 20):
        require(save_every >= 1, "save_every must be at least 1")
        self._saves = VersionedFolder(spark, folder, _SAVED_SCHEMA)
        self._save_every = save_every

    def settings(self) -> dict:
        """Return the settings that the checkpointed run was started with."""
        return json.loads(self._saves.read_latest().first().settings)

    def load(self, settings: Mapping) -> list[TrainingState]:
        """Load all committed states, if any. Raise if they were saved with different settings."""
        saved_rows = (
            sorted(self._saves.read_all().collect()) if self._saves.latest() else []
        )
        if saved_rows and json.loads(saved_rows[-1].settings) != dict(settings):
            raise ResumeMismatchError(
                f"cannot resume a fit with {saved_rows[-1].settings} using {json.dumps(settings)}"
            )
        return [TrainingState(*row[:-1]) for row in saved_rows]

    def follow(
        self,
        settings: Mapping,
        saved_states: Sequence[TrainingState],
        scans: Iterable[Sequence[TrainingState]],
    ) -> list[TrainingState]:
        """Collect the training states from each scan, checkpointing periodically and on completion.

        A resumed run first re-evaluates the last of the ``saved_states``. Its row count and loss are
        compared with the checkpoint to detect changes in the data.
        """
        states = list(saved_states)
        n_saved = len(saved_states)
        for first, *rest in scans:
            if not saved_states or first.step != saved_states[-1].step:
                states.append(first)
            elif first.n_rows != saved_states[-1].n_rows or not math.isclose(
                first.loss, saved_states[-1].loss, rel_tol=1e-9
            ):
                raise ResumeMismatchError(
                    "cannot resume: the examples differ from those of the saved fit"
                )
            states += rest
            if len(states) - n_saved >= self._save_every:
                self._save(settings, states[n_saved:])
                n_saved = len(states)
        if len(states) > n_saved:
            self._save(settings, states[n_saved:])
        return states

    def _save(self, settings: Mapping, states: Sequence[TrainingState]) -> None:
        rows = [(*state, json.dumps(settings)) for state in states]
        self._saves.commit(
            states[-1].step,
            create_small_dataframe(self._saves.spark, rows, _SAVED_SCHEMA).coalesce(1),
        )
