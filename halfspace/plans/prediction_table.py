"""Maintain a table of the latest prediction per animal, updated incrementally as readings arrive."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from halfspace.errors import require
from halfspace.model import LinearModel
from halfspace.sources.keyed_table import KeyedTable
from halfspace.streaming.common import AVAILABLE_NOW, for_each_new_batch

_SCHEMA = "animal_id bigint, measured_at timestamp_ntz, reading_id bigint, score double, prediction int"


def current_predictions(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table in ``folder``, which keeps each animal's latest row by ``measured_at``, then ``reading_id``."""
    return KeyedTable(
        spark, folder, _SCHEMA, key="animal_id", recency=["measured_at", "reading_id"]
    )


def stream_predictions(
    readings: DataFrame,
    model: LinearModel,
    folder: str,
    n_batches: int = 1,
    trigger: Mapping = AVAILABLE_NOW,
) -> StreamingQuery:
    """Run :func:`upsert_predictions` on each micro-batch. The checkpoint tracks which input files were processed."""

    def upsert_batch(_: int, batch_df: DataFrame) -> None:
        upsert_predictions(batch_df, model, folder, n_batches)

    return for_each_new_batch(readings, folder, trigger, upsert_batch)


def upsert_predictions(
    readings: DataFrame, model: LinearModel, folder: str, n_batches: int = 1
) -> DataFrame:
    """Upsert predictions for all readings, regardless of arrival time, and return the updated table.

    The ``received_at`` range is split into ``n_batches`` intervals. The upsert is idempotent,
    so an interrupted load can safely be rerun.
    """
    require(n_batches >= 1, "n_batches must be at least 1")
    table = current_predictions(readings.sparkSession, folder)
    received_at = F.col("received_at")
    scored = model.transform(readings).filter(F.col("score").isNotNull())
    min_ts, max_ts = (
        readings.agg(F.min(received_at), F.max(received_at)).first()
        if n_batches > 1
        else (None, None)
    )
    cutoffs = (
        [min_ts + (max_ts - min_ts) * i / n_batches for i in range(1, n_batches)]
        if min_ts != max_ts
        else []
    )
    start_filters = [
        F.lit(True),
        *(received_at >= _timestamp_literal(ts) for ts in cutoffs),
    ]
    end_filters = [
        *(
            received_at.isNull() | (received_at < _timestamp_literal(ts))
            for ts in cutoffs
        ),
        F.lit(True),
    ]
    for start, end in zip(start_filters, end_filters):
        table.append(
            scored.filter(start & end).select(
                "animal_id", "measured_at", "reading_id", "score", "prediction"
            )
        )
    return table.read()


def _timestamp_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal from a string, because a datetime literal would use the local time zone."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")
