"""Exact top-k search by inner product, using tiled matrix multiplication, partial selection and a tree merge."""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfspace.errors import require
from halfspace.functions.numeric import is_finite, quoted

# A hit's ``order`` is the bitwise complement of its score, so an ascending sort puts the best hits first.
_HITS_SCHEMA = "query_id bigint, version bigint, shard int, hits array<struct<order bigint, id bigint>>"
_SCORES_PER_MATMUL = 1 << 20
_MERGE_FAN_IN = 32
_MAX_EXACT_DOUBLE_INT = 1 << 53
_INT64_INFO = np.iinfo(np.int64)


def quantize(vector: Column, scale: int = 1024) -> Column:
    """Quantize each component to ``floor(scale * x)``, or null if ``x`` is null or not finite."""
    return F.transform(
        vector, lambda x: F.when(is_finite(x), F.floor(x.cast("double") * scale))
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    id_col: str = "vec_id",
    vector_col: str = "vector",
    exclude_own_id: bool = True,
    block_values: int = 2 << 20,
) -> DataFrame:
    """Return the top ``k`` candidates per query as ``query_id``, 1-based ``rank``, candidate id and ``score``.

    Both inputs need an integer id and an integer vector; other columns are ignored. Scores are
    exact, and clamped to the ``bigint`` range. Ties go to the smaller id. Rows with a null id, a
    null vector or a null component are dropped, and shorter vectors are treated as zero-padded.
    Queries are deduplicated, but a duplicate candidate can occupy several ranks. A query without
    candidates produces no rows.

    Queries are partitioned into blocks and candidates into shards of about ``block_values`` values.
    Each task multiplies a block by a shard, so neither input has to fit on a single machine.
    """
    require(k > 0, "k must be positive")
    valid_queries = (
        _filter_valid_vectors(queries, id_col, vector_col)
        .distinct()
        .withColumn("version", F.xxhash64("vector"))
    )
    valid_candidates = _filter_valid_vectors(candidates, id_col, vector_col)
    n_blocks = _count_blocks(valid_queries, block_values, values_per_row=2 * k)
    parallelism = candidates.sparkSession.sparkContext.defaultParallelism
    n_shards = max(
        _count_blocks(valid_candidates, block_values), math.ceil(parallelism / n_blocks)
    )

    blocks = _replicate_to_tiles(
        valid_queries, "block", n_blocks, "shard", n_shards
    ).groupBy("block", "shard")
    shards = _replicate_to_tiles(
        valid_candidates, "shard", n_shards, "block", n_blocks
    ).groupBy("block", "shard")
    shard_hits = blocks.cogroup(shards).applyInArrow(
        _make_tile_search(k, exclude_own_id), _HITS_SCHEMA
    )
    while n_shards > 1:
        n_shards = math.ceil(n_shards / _MERGE_FAN_IN)
        merge_groups = shard_hits.groupBy(
            "query_id", "version", (F.col("shard") % n_shards).alias("shard")
        )
        shard_hits = merge_groups.agg(
            F.slice(F.sort_array(F.flatten(F.collect_list("hits"))), 1, k).alias("hits")
        )

    ranked = shard_hits.select("query_id", F.posexplode("hits").alias("place", "hit"))
    score = F.bitwise_not("hit.order").alias("score")
    return ranked.select(
        "query_id",
        (F.col("place") + 1).alias("rank"),
        F.col("hit.id").alias(id_col),
        score,
    )


def _filter_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vector = F.col(quoted(vector_col)).cast("array<bigint>").alias("vector")
    projected = df.select(F.col(quoted(id_col)).cast("bigint").alias("id"), vector)
    return projected.filter(F.col("id").isNotNull() & F.forall("vector", F.isnotnull))


def _count_blocks(df: DataFrame, block_values: int, values_per_row: int = 1) -> int:
    total_values = df.agg(F.sum(F.size("vector") + values_per_row)).first()[0] or 1
    return math.ceil(total_values / block_values)


def _replicate_to_tiles(
    df: DataFrame, bucket_col: str, n_buckets: int, replica_col: str, n_replicas: int
) -> DataFrame:
    """Hash each row into one bucket and replicate it for every bucket of the other input."""
    bucketed = df.withColumn(
        bucket_col, F.pmod(F.hash("id", F.spark_partition_id()), n_buckets)
    )
    return bucketed.withColumn(
        replica_col, F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
    )


def _make_tile_search(
    k: int, exclude_own_id: bool
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def search_tile(queries: pa.Table, shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("id")
        query_ids = queries["id"].to_numpy()
        candidate_ids = shard["id"].to_numpy()
        matrices = _to_matrices(
            queries["vector"].combine_chunks(), shard["vector"].combine_chunks()
        )
        sort_keys = [np.empty(0, np.int64)]
        hit_ids = [np.empty(0, np.int64)]
        for query_id, scores in zip(query_ids, _score_rows(*matrices)):
            self_matches = slice(
                np.searchsorted(candidate_ids, query_id),
                np.searchsorted(candidate_ids, query_id, "right"),
            )
            top_indices = _top_k_indices(
                scores, k, self_matches if exclude_own_id else slice(0, 0)
            )
            sort_keys.append(~scores[top_indices])
            hit_ids.append(candidate_ids[top_indices])
        hits = pa.StructArray.from_arrays(
            [np.concatenate(sort_keys), np.concatenate(hit_ids)], ["order", "id"]
        )
        hit_lists = pa.ListArray.from_arrays(
            np.cumsum([len(ids) for ids in hit_ids], dtype=np.int32), hits
        )
        keys = {
            "query_id": query_ids,
            "version": queries["version"],
            "shard": queries["shard"],
        }
        return pa.table(keys | {"hits": hit_lists})

    return search_tile


def _to_matrices(*arrays: pa.ListArray) -> list[np.ndarray]:
    """Convert list arrays to zero-padded integer matrices, truncated to the smallest of their maximum lengths."""
    lengths = [array.value_lengths().to_numpy() for array in arrays]
    width = min(int(row_lengths.max(initial=0)) for row_lengths in lengths)
    matrices = [np.zeros((len(array), width), np.int64) for array in arrays]
    for array, row_lengths, matrix in zip(arrays, lengths, matrices):
        mask = np.arange(width) < row_lengths[:, None]
        matrix[mask] = array.values.to_numpy()[
            (array.offsets.to_numpy()[:-1, None] + np.arange(width))[mask]
        ]
    return matrices


def _score_rows(left: np.ndarray, right: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the rows of ``left @ right.T`` tile by tile, using Python integers where doubles could lose precision."""
    max_safe_value = math.isqrt(_MAX_EXACT_DOUBLE_INT // max(left.shape[1], 1))
    right_transposed = right.astype(np.float64).T
    unsafe_columns = (np.abs(right_transposed) > max_safe_value).any(axis=0)
    rows_per_tile = max(1, _SCORES_PER_MATMUL // max(len(right), 1))

    def multiply_exact(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return (a.astype(object) @ b.astype(object).T).clip(
            _INT64_INFO.min, _INT64_INFO.max
        )

    for tile in np.split(left, range(rows_per_tile, len(left), rows_per_tile)):
        with np.errstate(invalid="ignore"):
            scores = (tile.astype(np.float64) @ right_transposed).astype(np.int64)
        if unsafe_columns.any():
            scores[:, unsafe_columns] = multiply_exact(tile, right[unsafe_columns])
        if (
            unsafe_rows := ((tile > max_safe_value) | (tile < -max_safe_value)).any(
                axis=1
            )
        ).any():
            scores[unsafe_rows] = multiply_exact(tile[unsafe_rows], right)
        yield from scores


def _top_k_indices(scores: np.ndarray, k: int, excluded: slice) -> np.ndarray:
    """Return the indices of the top ``k`` scores outside ``excluded``, by descending score, then ascending index."""
    n_needed = k + excluded.stop - excluded.start
    cutoff = (
        np.partition(scores, -n_needed)[-n_needed]
        if n_needed < len(scores)
        else _INT64_INFO.min
    )
    indices = np.flatnonzero(scores >= cutoff)
    indices = indices[(indices < excluded.start) | (indices >= excluded.stop)]
    return indices[np.argsort(~scores[indices], kind="stable")[:k]]
