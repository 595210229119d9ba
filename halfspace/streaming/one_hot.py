"""Encode arriving rows with a frozen vocabulary. An unseen category is flagged and never stops the stream."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from halfspace.operators.encoding import Vocabulary, encode_positions
from halfspace.streaming.common import AVAILABLE_NOW, append_to_table


def start(
    rows: DataFrame,
    vocabulary: Vocabulary,
    folder: str,
    trigger: Mapping = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append each row with its ``<column>_pos`` positions and an ``accepted`` flag, true if no position is null."""
    encoded_df = encode_positions(rows, vocabulary).withColumn(
        "accepted", F.col("unseen_column").isNull()
    )
    return append_to_table(encoded_df, folder, trigger)


def read(spark: SparkSession, folder: str) -> DataFrame:
    """Read the encoded rows of all committed batches."""
    return spark.read.parquet(f"{folder}/table")
