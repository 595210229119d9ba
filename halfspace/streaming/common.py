"""Shared streaming helpers for deduplication and exactly-once batch writes."""

from collections.abc import Callable, Iterator, Mapping
from types import MappingProxyType

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from halfspace.session import session_settings

# Process all available data, then stop. Pass {"processingTime": "1 minute"} to keep running.
AVAILABLE_NOW = MappingProxyType({"availableNow": True})

# Deduplication state outgrows the heap, so store it in RocksDB and upload only its changelog.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def deduplicate_stream(stream: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate a stream by ``id_column``, regardless of how late or how often a row is redelivered.

    Duplicates can arrive at any time, so no watermark is safe and the state keeps every id. Streaming
    deduplication has no map-side step, so each Arrow batch is deduplicated before the shuffle to
    prevent a heavily duplicated id from skewing one state partition.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(
                batch[id_column].to_numpy(zero_copy_only=False), return_index=True
            )
            yield batch.take(first_indices)

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        [id_column]
    )


def append_to_table(rows: DataFrame, folder: str, trigger: Mapping) -> StreamingQuery:
    """Append a stream to the Parquet table ``<folder>/table``. The file sink's log makes it exactly-once."""
    return _start_query(
        rows.writeStream.format("parquet").option("path", f"{folder}/table"),
        rows,
        folder,
        trigger,
    )


def for_each_new_batch(
    rows: DataFrame,
    folder: str,
    trigger: Mapping,
    process_batch: Callable[[int, DataFrame], None],
    is_applied: Callable[[int], bool] | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch's id and rows, skipping replays for which ``is_applied`` is true."""

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_applied and is_applied(batch_id):
            # Upstream stateful operators commit their state only if the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            process_batch(batch_id, batch_df)

    return _start_query(
        rows.writeStream.outputMode(output_mode).foreachBatch(handle_batch),
        rows,
        folder,
        trigger,
    )


def _start_query(
    writer: DataStreamWriter, rows: DataFrame, folder: str, trigger: Mapping
) -> StreamingQuery:
    spark = rows.sparkSession
    missing_settings = {
        name: value
        for name, value in _STATE_STORE_DEFAULTS.items()
        if spark.conf.get(name, None) is None
    }
    with session_settings(spark, missing_settings):
        return (
            writer.option("checkpointLocation", f"{folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )
