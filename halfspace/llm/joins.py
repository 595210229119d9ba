"""Skew-resistant joins and range partitioning."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfspace.frames import HOT_KEYS, MAX_BROADCAST_BYTES, estimate_size_bytes
from halfspace.functions.numeric import array_literal
from halfspace.sources.scratch import materialize

MAX_BROADCAST_ROWS = 500_000
ROWS_PER_SALT = 50_000
MAX_RANGES = 16_384
_SAMPLES_PER_RANGE = 16


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether a Parquet-backed DataFrame is small enough to broadcast, based on file size and row count."""
    return (
        estimate_size_bytes(df) <= MAX_BROADCAST_BYTES
        and df.count() <= MAX_BROADCAST_ROWS
    )


def materialize_join_side(rows: DataFrame, label: str) -> DataFrame:
    """Materialise one side of a join and add a broadcast hint if it is small enough. Otherwise the join shuffles."""
    materialized = materialize(rows, label)
    return F.broadcast(materialized) if is_broadcastable(materialized) else materialized


def join_group_aggregates(
    rows: DataFrame, agg_df: DataFrame, key: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Join each row to its group's aggregates, like a window over ``key`` without moving a whole group to one task.

    ``agg_df`` has one row per key, with the group size in ``group_rows``, and is broadcast if small enough.
    Otherwise hot keys are salted by ``spread_by`` and their aggregates are replicated for each salt.
    """
    agg_df = materialize(agg_df, "groups")
    if is_broadcastable(agg_df):
        return rows.join(F.broadcast(agg_df), key, how).drop("group_rows")
    skewed = (
        agg_df.filter(F.col("group_rows") > ROWS_PER_SALT)
        .orderBy(F.desc("group_rows"), key)
        .limit(HOT_KEYS)
    )
    hot_keys = F.broadcast(
        skewed.select(key, F.ceil(F.col("group_rows") / ROWS_PER_SALT).alias("salts"))
    )
    n_salts = F.coalesce("salts", F.lit(1))
    salted = rows.join(hot_keys, key, "left").withColumn(
        "salt", F.pmod(F.xxhash64(spread_by), n_salts)
    )
    replicated = agg_df.join(hot_keys, key, "left").withColumn(
        "salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted.join(replicated, [key, "salt"], how).drop(
        "group_rows", "salts", "salt"
    )


def sample_range_bounds(keys: DataFrame) -> list:
    """Return sorted bounds that split a single-column DataFrame into ranges of roughly equal size.

    The sample size depends only on the number of shuffle partitions. The bounds affect how work is
    distributed, but never the results.
    """
    n_ranges = min(4 * shuffle_partitions(keys.sparkSession), MAX_RANGES)
    fraction = min(1.0, n_ranges * _SAMPLES_PER_RANGE / max(keys.count(), 1))
    sample = sorted(key for (key,) in keys.sample(fraction, seed=0).collect())
    return sorted(set(sample[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE]))


def range_partition_id(key: Column, bounds: list, key_type: str) -> Column:
    """Return the number of sorted ``bounds`` less than or equal to ``key``, using binary search."""
    bounds_array = array_literal(bounds, f"array<{key_type}>")
    steps = array_literal(
        [1 << power for power in reversed(range(len(bounds).bit_length()))],
        "array<int>",
    )

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.get(bounds_array, index + step - 1) <= key, index + step
        ).otherwise(index)

    return F.aggregate(steps, F.lit(0), advance)
