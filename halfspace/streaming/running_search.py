"""Track each candidate's error count as labelled rows arrive, and report the best candidate as of each day."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from halfspace.sources.versions import VersionedFolder
from halfspace.streaming.common import (
    AVAILABLE_NOW,
    deduplicate_stream,
    for_each_new_batch,
)
from halfspace.training.random_search import select_best_candidates, error_counts

_SCHEMA = "day date, candidate_id bigint, n_rows bigint, errors bigint"


def start(
    examples: DataFrame,
    id_column: str,
    day: Column,
    candidates: DataFrame,
    folder: str,
    positive_label: int = 1,
    trigger: Mapping = AVAILABLE_NOW,
) -> StreamingQuery:
    """Score each example once and add its errors to the stored counts for its ``day``. Rows may arrive out of order."""
    store = _error_counts_store(examples.sparkSession, folder)

    def process_batch(batch_id: int, batch_df: DataFrame) -> None:
        batch_counts_df = error_counts(batch_df, candidates, ["day"], positive_label)
        counts_df = batch_counts_df.select("day", "candidate_id", "n_rows", "errors")
        if store.latest():
            combined_df = counts_df.union(store.read_latest())
            counts_df = (
                combined_df.groupBy("day", "candidate_id")
                .sum("n_rows", "errors")
                .toDF(*counts_df.columns)
            )
        store.commit(batch_id, counts_df)

    dated_df = deduplicate_stream(
        examples.select(id_column, day.alias("day"), "features", "label"), id_column
    )
    return for_each_new_batch(
        dated_df, folder, trigger, process_batch, store.has_reached
    )


def read(spark: SparkSession, folder: str) -> DataFrame:
    """Return the candidate with the fewest cumulative ``errors`` through each ``day``, with the cumulative ``n_rows``."""
    cumulative_window = Window.partitionBy("candidate_id").orderBy("day")
    running_totals = {
        name: F.sum(name).over(cumulative_window) for name in ("n_rows", "errors")
    }
    return select_best_candidates(
        _error_counts_store(spark, folder).read_latest().withColumns(running_totals),
        ["day"],
    )


def _error_counts_store(spark: SparkSession, folder: str) -> VersionedFolder:
    return VersionedFolder(spark, f"{folder}/error_counts", _SCHEMA)
