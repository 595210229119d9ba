"""Parse and score CSV lines as they arrive, and track accuracy per file.

Each batch is written as one partition of the ``lines`` table and added to the per-file counts, which
are periodically compacted into a snapshot. The query is stateless regardless of the number of files.
"""

import logging
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from halfspace.functions.numeric import percentage
from halfspace.model import LinearModel
from halfspace.operators.examples import with_features
from halfspace.sources.files import list_hidden_entries, replace_folder
from halfspace.sources.keyed_table import KeyedTable
from halfspace.sources.labeled_csv import (
    POINT_COLUMNS,
    bad_lines,
    read_folder_lines,
    parse_lines,
    parse_splits,
)
from halfspace.streaming.common import AVAILABLE_NOW, for_each_new_batch

logger = logging.getLogger(__name__)

_COUNT_COLUMNS = ("n_lines", "n_used", "correct")


def start(
    lines: DataFrame, model: LinearModel, folder: str, trigger: Mapping = AVAILABLE_NOW
) -> StreamingQuery:
    """Consume a stream of ``file_name``, ``line_no`` and ``line_text``, in any order."""
    return _start_scoring_query(lines, parse_lines, model, folder, trigger)


def start_file_stream(
    spark: SparkSession,
    landing_folder: str,
    model: LinearModel,
    folder: str,
    trigger: Mapping = AVAILABLE_NOW,
    files_per_batch: int = 1000,
) -> StreamingQuery:
    """Consume the CSV files that arrive under ``landing_folder``. Each must be complete when it appears.

    A name that starts with ``_`` or ``.`` marks a file that is still being written; it is read once
    it has been renamed. A warning is logged if any such entries exist at startup.
    """
    if hidden_entries := list_hidden_entries(spark, landing_folder):
        logger.warning(
            "not reading %d hidden entries of %s, such as %s",
            len(hidden_entries),
            landing_folder,
            hidden_entries[0],
        )
    lines = read_folder_lines(
        spark.readStream.option("maxFilesPerTrigger", files_per_batch), landing_folder
    )
    return _start_scoring_query(
        lines, partial(parse_splits, folder=landing_folder), model, folder, trigger
    )


def read(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``n_lines``, ``n_used``, ``correct`` and ``accuracy`` (null if no line was valid) per ``file_name``."""
    return (
        _file_counts_table(spark, folder)
        .read()
        .withColumn("accuracy", percentage(F.col("correct"), F.col("n_used")))
    )


def read_scored(spark: SparkSession, folder: str) -> DataFrame:
    """Return every valid line with its values, ``score``, ``probability`` and ``prediction``."""
    return (
        spark.read.parquet(f"{folder}/lines")
        .filter(F.col("status") == "ok")
        .drop("line_text", "status", "batch")
    )


def read_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Return every invalid line with its file name, line number and ``reason``."""
    return bad_lines(spark.read.parquet(f"{folder}/lines"))


def _start_scoring_query(
    lines: DataFrame,
    parse: Callable[[DataFrame], DataFrame],
    model: LinearModel,
    folder: str,
    trigger: Mapping,
) -> StreamingQuery:
    spark = lines.sparkSession
    is_valid = F.col("status") == "ok"
    count_exprs = (
        F.count("*"),
        F.count_if(is_valid),
        F.count_if(F.col("prediction") == F.col("label")),
    )
    file_counts = _file_counts_table(spark, folder)

    def process_batch(batch_id: int, batch_df: DataFrame) -> None:
        scored_df = model.transform(
            with_features(parse(batch_df), POINT_COLUMNS[:-1])
        ).drop("features")
        output_df = scored_df.withColumn(
            "line_text", F.when(~is_valid, F.col("line_text"))
        )
        path = replace_folder(
            spark, f"{folder}/lines", f"batch={batch_id}", output_df.write.parquet
        )
        by_file = spark.read.schema(output_df.schema).parquet(path).groupBy("file_name")
        file_counts.upsert(
            batch_id, by_file.agg(*count_exprs).toDF("file_name", *_COUNT_COLUMNS)
        )

    return for_each_new_batch(
        lines, folder, trigger, process_batch, file_counts.has_reached
    )


def _file_counts_table(spark: SparkSession, folder: str) -> KeyedTable:
    schema = "file_name string, n_lines bigint, n_used bigint, correct bigint"
    return KeyedTable(spark, f"{folder}/file_counts", schema, key="file_name")
