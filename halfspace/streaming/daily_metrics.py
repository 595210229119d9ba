"""Maintain a model's daily class counts, accuracy and loss, with no cutoff for late-arriving rows."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from halfspace.model import LinearModel
from halfspace.operators.metrics import quality_aggregates
from halfspace.sources.keyed_table import KeyedTable
from halfspace.streaming.common import (
    AVAILABLE_NOW,
    deduplicate_stream,
    for_each_new_batch,
)

_SCHEMA = "day date, positives bigint, n_rows bigint, correct bigint, accuracy double, loss double"


def start(
    examples: DataFrame,
    id_column: str,
    day: Column,
    model: LinearModel,
    folder: str,
    trigger: Mapping = AVAILABLE_NOW,
) -> StreamingQuery:
    """Deduplicate examples and aggregate metrics by the date column ``day``, dropping rows where it is null.

    Daily aggregates are never finalized. Each batch upserts only the days that it affects.
    """
    dated_df = examples.select(id_column, day.alias("day"), "features", "label").filter(
        F.col("day").isNotNull()
    )
    positives = F.count_if(F.col("label") == model.positive_label).alias("positives")
    scored_df = deduplicate_stream(
        model.transform(dated_df).drop("features", "probability"), id_column
    )
    metrics_df = scored_df.groupBy("day").agg(
        positives, *quality_aggregates(model.positive_label)
    )
    table = _metrics_table(examples.sparkSession, folder)
    return for_each_new_batch(
        metrics_df,
        folder,
        trigger,
        table.upsert,
        table.has_reached,
        output_mode="update",
    )


def read(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``positives``, ``n_rows``, ``correct``, ``accuracy`` and ``loss`` per ``day``."""
    return _metrics_table(spark, folder).read()


def _metrics_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the metrics table keyed by day. ``n_rows`` only increases, so it identifies a day's latest record."""
    return KeyedTable(spark, f"{folder}/days", _SCHEMA, key="day", recency=["n_rows"])
