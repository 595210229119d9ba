"""Train a logistic model online: evaluate it on each day's rows, then take one gradient step on them.

A day's gradient is summed over its rows at the weights produced by the earlier days. The sum is stored
per day, so the model is the same whether a day arrives in one batch or several.
Multiple days are processed in a few scans, using the approach in :mod:`halfspace.training.lookahead`.

Duplicates of a row share the same day, so deduplication tracks only the ids of the latest, still open day.
"""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import suppress
from datetime import date, timedelta
from functools import partial
from itertools import batched
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from halfspace.errors import NoUsableRowsError, require
from halfspace.frames import create_small_dataframe
from halfspace.kernels.bases import Basis
from halfspace.kernels.learning import exact_curvature
from halfspace.sources.files import list_folder
from halfspace.sources.keyed_table import KeyedTable
from halfspace.streaming.common import AVAILABLE_NOW, for_each_new_batch
from halfspace.training.blocks import ExampleBlocks, TrainingTarget, cached_blocks
from halfspace.training.lookahead import (
    ACCEPTANCE_DISTANCE,
    Probe,
    max_forecast_horizon,
    score_distance,
)

_SCHEMA = (
    "day date, n_rows bigint, loss_sum double, gradient_sum array<double>, "
    "weights_before array<double>, weights array<double>, id_folders array<string>, stream_batch bigint"
)
_EPOCH = date(1970, 1, 1)


class _Day(NamedTuple):
    """Training state for one day: running sums at its starting weights, and the weights after its gradient step.

    The open day also records the folders that store its ids and the last micro-batch that updated it.
    """

    day: date | None
    n_rows: int
    loss_sum: float
    gradient_sum: np.ndarray
    weights_before: np.ndarray
    weights: np.ndarray
    id_folders: Sequence[str] = ()
    stream_batch: int = -1

    def on(self, day: date) -> "_Day":
        """Return this state if ``day`` matches, otherwise an empty state that starts from the current weights."""
        return (
            self
            if day == self.day
            else _Day(
                day, 0, 0.0, np.zeros(len(self.weights)), self.weights, self.weights
            )
        )

    def adding(self, probe: Probe, learning_rate: float) -> "_Day":
        n_rows = self.n_rows + int(probe.totals.n_rows)
        loss_sum = self.loss_sum + probe.loss_at(self.weights_before)
        gradient_sum = self.gradient_sum + probe.gradient_at(self.weights_before)
        weights = self.weights_before - learning_rate * gradient_sum / n_rows
        return _Day(
            self.day, n_rows, loss_sum, gradient_sum, self.weights_before, weights
        )


def start(
    examples: DataFrame,
    id_column: str,
    day: Column,
    folder: str,
    learning_rate: float = 0.01,
    trigger: Mapping = AVAILABLE_NOW,
) -> StreamingQuery:
    """Train and store one model per ``day``, starting from zero weights and using each example once.

    Days must arrive in ascending order. A late row for an earlier day would change every later model,
    so it fails the stream instead of being dropped.
    """
    require(learning_rate > 0, "the learning rate must be positive")
    is_applied = partial(_is_batch_applied, _state_table(examples.sparkSession, folder))

    def process_batch(batch_id: int, batch_df: DataFrame) -> None:
        _train_on_batch(batch_df, folder, learning_rate, batch_id)

    return for_each_new_batch(
        _select_dated_examples(examples, id_column, day),
        folder,
        trigger,
        process_batch,
        is_applied,
    )


def process_backlog(
    examples: DataFrame,
    id_column: str,
    day: Column,
    folder: str,
    learning_rate: float = 0.01,
    days_per_batch: int = 7,
) -> None:
    """Train like :func:`start` on a stream whose pending files are not ordered by day. Blocks until caught up.

    Micro-batches are first staged in a table partitioned by day, then trained on ``days_per_batch`` days at a time.
    After a stop, either function can resume from the same ``folder``, provided that a backlog is finished
    before switching to :func:`start`. As in :func:`start`, a row older than the latest trained day fails the stream.
    """
    require(
        learning_rate > 0 and days_per_batch > 0,
        "the learning rate and the days per batch must be positive",
    )
    spark, dated_df = examples.sparkSession, _select_dated_examples(
        examples, id_column, day
    )
    backlog_path, table = f"{folder}/backlog", _state_table(spark, folder)
    latest_state = _read_latest_day_state(table)
    last_batch_id = latest_state.stream_batch if latest_state else -1

    # A batch replayed before training is staged twice. This is safe because training deduplicates its input.
    def stage_batch(batch_id: int, batch_df: DataFrame) -> None:
        nonlocal last_batch_id
        if latest_state:
            _check_day_order(
                batch_df.agg(F.min("day")).first()[0] or latest_state.day, latest_state
            )
        batch_df.hint("rebalance", "day").write.parquet(
            backlog_path, mode="append", partitionBy="day"
        )
        last_batch_id = batch_id

    for_each_new_batch(
        dated_df, folder, AVAILABLE_NOW, stage_batch, partial(_is_batch_applied, table)
    ).awaitTermination()
    staged_days = [
        date.fromisoformat(name.removeprefix("day="))
        for name in list_folder(spark, backlog_path)
        if "day=" in name
    ]
    for days in batched(
        sorted(d for d in staged_days if not latest_state or d >= latest_state.day),
        days_per_batch,
    ):
        reader = spark.read.schema(dated_df.schema).option("basePath", backlog_path)
        _train_on_batch(
            reader.parquet(*[f"{backlog_path}/day={d}" for d in days]),
            folder,
            learning_rate,
            last_batch_id,
        )


def read(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``n_rows``, ``loss_before`` (mean loss before the update) and the updated ``weights`` per ``day``."""
    loss_before = (F.col("loss_sum") / F.col("n_rows")).alias("loss_before")
    return (
        _state_table(spark, folder)
        .read()
        .select("day", "n_rows", loss_before, "weights")
    )


def _select_dated_examples(
    examples: DataFrame, id_column: str, day: Column
) -> DataFrame:
    return examples.select(
        F.col(id_column).alias("id"), "features", "label", day.alias("day")
    ).dropna(subset="day")


def _train_on_batch(
    batch_df: DataFrame, folder: str, learning_rate: float, stream_batch: int
) -> None:
    """Update each day's state with the batch's unseen rows. A single upsert commits sums and ids atomically."""
    spark = batch_df.sparkSession
    table = _state_table(spark, folder)
    latest_state = _read_latest_day_state(table)
    new_df = batch_df.distinct()
    if latest_state:
        seen_ids_df = spark.read.schema(batch_df.select("id").schema).parquet(
            *[f"{folder}/{name}" for name in latest_state.id_folders]
        )
        new_df = new_df.join(seen_ids_df, "id", "anti")
    with suppress(NoUsableRowsError), cached_blocks(
        new_df, F.unix_date("day")
    ) as blocks:
        *closed_states, last_state = _compute_daily_states(
            blocks, latest_state, learning_rate
        )
        id_folder = f"ids/{last_state.day}/{uuid.uuid4().hex[:12]}"
        new_df.filter(F.col("day") == last_state.day).select("id").write.parquet(
            f"{folder}/{id_folder}"
        )
        open_state = last_state._replace(
            id_folders=[*last_state.id_folders, id_folder], stream_batch=stream_batch
        )
        table.append(
            create_small_dataframe(spark, [*closed_states, open_state], _SCHEMA)
        )


def _compute_daily_states(
    blocks: ExampleBlocks, latest_state: _Day | None, learning_rate: float
) -> Iterator[_Day]:
    """Yield the updated state of each day in ``blocks``, in date order."""
    group_rows = sorted(blocks.frame.select("group_no").distinct().collect())
    group_by_day = {
        _EPOCH + timedelta(days=group_no): group_no for (group_no,) in group_rows
    }
    if latest_state:
        _check_day_order(min(group_by_day), latest_state)
    basis = Basis(blocks.n_features)
    zeros = np.zeros(basis.width)
    latest_state = latest_state or _Day(None, 0, 0.0, zeros, zeros, zeros)
    for window in batched(
        group_by_day.items(), max_forecast_horizon(basis, n_models=2)
    ):
        accepted_states = _settle(
            blocks, basis, dict(window), latest_state, learning_rate
        )
        yield from accepted_states
        latest_state = accepted_states[-1]


def _check_day_order(earliest_day: date, latest_state: _Day) -> None:
    require(
        earliest_day >= latest_state.day,
        f"rows of {earliest_day} arrived after those of {latest_state.day}",
    )


def _settle(
    blocks: ExampleBlocks,
    basis: Basis,
    group_by_day: Mapping[date, int],
    latest_state: _Day,
    learning_rate: float,
) -> list[_Day]:
    """Measure each day at a forecast of its starting weights and at zero, and replay, until all forecasts hold."""
    accepted_states: list[_Day] = []
    forecasts = dict.fromkeys(
        group_by_day, latest_state.on(min(group_by_day)).weights_before
    )
    while forecasts:
        probe_weights = [
            vector
            for weights in forecasts.values()
            for vector in (weights, np.zeros(basis.width))
        ]
        targets = [
            TrainingTarget(only_group=group_by_day[day])
            for day in forecasts
            for _ in range(2)
        ]
        totals = blocks.totals(
            basis,
            np.array(probe_weights),
            targets,
            exact_curvature if len(forecasts) > 1 else None,
        )
        state = accepted_states[-1] if accepted_states else latest_state
        revised_forecasts = {}
        for offset, (day, forecast) in enumerate(forecasts.items()):
            state = state.on(day).adding(
                Probe(offset, forecast, totals[2 * offset]), learning_rate
            )
            forecast_error = offset and score_distance(
                state.weights_before, forecast, totals[2 * offset + 1]
            )
            if forecast_error <= ACCEPTANCE_DISTANCE and not revised_forecasts:
                accepted_states.append(state)
            else:
                revised_forecasts[day] = state.weights_before
        forecasts = revised_forecasts
    return accepted_states


def _is_batch_applied(table: KeyedTable, stream_batch: int) -> bool:
    latest_state = _read_latest_day_state(table)
    return latest_state is not None and latest_state.stream_batch >= stream_batch


def _read_latest_day_state(table: KeyedTable) -> _Day | None:
    if table.last_batch() is None:
        return None
    day, n_rows, loss_sum, *vectors, id_folders, stream_batch = (
        table.read().orderBy(F.desc("day")).first()
    )
    return _Day(
        day, n_rows, loss_sum, *map(np.array, vectors), id_folders, stream_batch
    )


def _state_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the state table keyed by day. ``n_rows`` only increases, so it identifies a day's latest record."""
    return KeyedTable(spark, f"{folder}/days", _SCHEMA, key="day", recency=["n_rows"])
