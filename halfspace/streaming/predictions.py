"""Score rows as they arrive and append exactly one prediction per id."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from halfspace.model import LinearModel
from halfspace.streaming.common import (
    AVAILABLE_NOW,
    append_to_table,
    deduplicate_stream,
)


def start(
    rows: DataFrame,
    id_column: str,
    model: LinearModel,
    folder: str,
    trigger: Mapping = AVAILABLE_NOW,
) -> StreamingQuery:
    """Replace ``features`` with ``score``, ``probability`` and ``prediction``, which are null for invalid features."""
    scored_df = model.transform(rows).drop("features")
    return append_to_table(deduplicate_stream(scored_df, id_column), folder, trigger)


def read(spark: SparkSession, folder: str) -> DataFrame:
    """Read the predictions of all committed batches."""
    return spark.read.parquet(f"{folder}/table")
