"""General DataFrame helpers that bound the amount of data collected or broadcast."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import batched, chain, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from halfspace.functions.numeric import quoted
from halfspace.sources.scratch import materialize, new_scratch_path

MAX_BROADCAST_BYTES = 32 << 20
HOT_KEYS = 10_000
_HOT_KEY_BYTES = 16 << 20
_STREAM_SALTS = 8

# Spark's minimum file split is 4 MB, so less input than this per core leaves cores idle.
_SMALL_BYTES_PER_CORE = 3 << 20
_MIN_BYTES_PER_TASK = 200_000
_BYTES_PER_TASK = 64 << 20
_UNKNOWN_SIZE = (1 << 63) - 1


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as weights. Arrow avoids running a Python job on every use."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the Catalyst size estimate that Spark uses to plan broadcasts, without triggering a job."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def input_bytes(rows: DataFrame) -> int | None:
    """Return the total size of the files and other sources that ``rows`` reads, or None if unknown."""
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    size_bytes = sum(
        int(str(leaves.apply(index).stats().sizeInBytes()))
        for index in range(leaves.size())
    )
    return size_bytes if size_bytes < _UNKNOWN_SIZE else None


def estimate_partitions(rows: DataFrame) -> int:
    """Estimate a suitable partition count for ``rows``. Querying the actual count would trigger its shuffles."""
    spark = rows.sparkSession
    size_bytes = input_bytes(rows)
    n_partitions = (
        int(spark.conf.get("spark.sql.shuffle.partitions"))
        if size_bytes is None
        else size_bytes // _BYTES_PER_TASK
    )
    return max(spark.sparkContext.defaultParallelism, n_partitions)


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition a small DataFrame to parallelize expensive per-row work.

    Input with enough bytes or files to use every core is returned unchanged, without a shuffle.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    size_bytes = input_bytes(rows)
    if (
        size_bytes is None
        or size_bytes >= cores * _SMALL_BYTES_PER_CORE
        or len(rows.inputFiles()) >= cores
    ):
        return rows
    return rows.repartition(
        max(2, min(cores, math.ceil(size_bytes / _MIN_BYTES_PER_TASK)))
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. An already cached DataFrame is left as is."""
    if rows.storageLevel.useMemory or rows.storageLevel.useDisk:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def pages(df: DataFrame, page_size: int) -> Iterator[Sequence[Row]]:
    """Iterate over a model table in pages of at most ``page_size`` rows."""
    head = df.take(page_size + 1)
    return batched(head if len(head) <= page_size else df.toLocalIterator(), page_size)


def map_pages(
    df: DataFrame, page_size: int, page_fn: Callable[[Sequence[Row]], DataFrame]
) -> DataFrame:
    """Apply ``page_fn`` to each page of a model table and union the results.

    This replaces a cross join of examples and models. Usually all rows fit in a single, possibly
    empty, page and the result stays lazy. Otherwise each page's result is appended to a scratch
    table, so only one page is sent to the executors at a time.
    """
    page_iter = pages(df, page_size)
    first_pages = list(islice(page_iter, 2))
    if len(first_pages) < 2:
        return page_fn(first_pages[0] if first_pages else [])
    path = new_scratch_path(df.sparkSession, "pages")
    for page in chain(first_pages, page_iter):
        page_fn(page).write.mode("append").parquet(path)
    return df.sparkSession.read.parquet(path)


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, key: str, table_bytes: int | None = None
) -> DataFrame:
    """Left join ``rows`` to ``lookup_df`` with null-safe equality on ``key``, which must be unique in ``lookup_df``.

    Small lookup tables are broadcast; large ones use a shuffle join with hot keys handled separately.
    Hot keys cannot be counted in advance for a stream, so every key is salted into a few buckets instead.
    """
    value_cols = [name for name in lookup_df.columns if name != key]
    entries = lookup_df.select(
        F.col(quoted(key)).alias("_key"),
        F.struct(*map(quoted, value_cols)).alias("_entry"),
    )
    # Temporarily rename the input columns by position to avoid collisions with internal columns.
    renamed_df = rows.toDF(*[f"_{index}" for index in range(len(rows.columns))])
    join_key = F.col(f"_{rows.columns.index(key)}")
    if (
        estimate_size_bytes(lookup_df) if table_bytes is None else table_bytes
    ) <= MAX_BROADCAST_BYTES:
        joined_df = renamed_df.join(
            F.broadcast(entries), join_key.eqNullSafe(F.col("_key")), "left"
        )
    elif rows.isStreaming:
        replicated_df = entries.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), F.lit(_STREAM_SALTS - 1)))
        )
        salted_df = renamed_df.withColumn(
            "_task", F.spark_partition_id() % _STREAM_SALTS
        )
        joined_df = salted_df.join(
            replicated_df,
            join_key.eqNullSafe(F.col("_key")) & (F.col("_task") == F.col("_salt")),
            "left",
        )
    else:
        joined_df = _skew_join(renamed_df, entries, join_key)
    return joined_df.select(*renamed_df.columns, "_entry.*").toDF(
        *rows.columns, *value_cols
    )


def _skew_join(rows: DataFrame, entries: DataFrame, join_key: Column) -> DataFrame:
    """Broadcast join the hot keys, including unmatched ones, and salt their rows to avoid skew in the shuffle join."""
    key_counts_df = rows.groupBy(join_key.alias("_hot_key")).agg(
        F.count("*").alias("_hot_rows")
    )
    hot_keys_df = key_counts_df.orderBy(F.desc("_hot_rows")).limit(HOT_KEYS)
    hot_entries_df = hot_keys_df.join(
        entries, F.col("_hot_key").eqNullSafe(F.col("_key")), "left"
    )
    entry_bytes = F.octet_length(F.struct("_hot_key", "_entry").cast("string"))
    cumulative_bytes = F.sum(entry_bytes).over(
        Window.orderBy(F.desc("_hot_rows"), "_hot_key")
    )
    capped_df = hot_entries_df.withColumn("_bytes", cumulative_bytes).where(
        F.col("_bytes") <= _HOT_KEY_BYTES
    )
    hot_lookup_df = materialize(
        capped_df.selectExpr("_hot_key", "_hot_rows", "_entry AS _hot_entry"),
        "hot-keys",
    )
    hot_joined_df = rows.join(
        F.broadcast(hot_lookup_df), join_key.eqNullSafe(F.col("_hot_key")), "left"
    )

    salt = F.when(F.col("_hot_rows").isNotNull(), F.spark_partition_id() + 1).otherwise(
        0
    )
    salted_df = hot_joined_df.withColumn(
        "_salted", F.struct(join_key.alias("key"), salt.alias("salt"))
    )
    lookup_df = entries.withColumn(
        "_salted", F.struct(F.col("_key").alias("key"), F.lit(0).alias("salt"))
    )
    return salted_df.join(lookup_df, "_salted", "left").withColumn(
        "_entry", F.coalesce("_hot_entry", "_entry")
    )
