"""Exact global row numbering and rank selection without moving all rows to a single partition."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfspace.frames import cached
from halfspace.functions.numeric import array_literal, quoted
from halfspace.operators.examples import union_classes
from halfspace.sources.scratch import materialize

# monotonically_increasing_id() stores the row index in this many low bits and the partition id above them.
_ROW_BITS = 33

_BITS_PER_PASS = 12
_MAX_LISTED_KEYS = 1 << 15


def add_row_numbers(
    rows: DataFrame, order: Sequence[str | Column], output: str = "row_no"
) -> DataFrame:
    """Prepend a column of consecutive, zero-based row numbers assigned in ``order``.

    The data is range-partitioned, sorted and materialised once to keep each row's index within its
    partition stable. Only the partition sizes are collected, to convert those indices to global positions.
    """
    sorted_df = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    indexed_df = materialize(
        sorted_df.withColumn("_place", F.monotonically_increasing_id()), "sorted"
    )
    partition_id = F.shiftright("_place", _ROW_BITS).cast("int")
    partition_sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate(
            (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
            initial=0,
        )
    )
    row_number = array_literal(offsets, "array<bigint>")[partition_id] + F.col(
        "_place"
    ) % (1 << _ROW_BITS)
    return indexed_df.select(row_number.alias(output), *map(quoted, rows.columns))


def stack_classes(tables: Mapping[int, DataFrame], id_column: str) -> DataFrame:
    """Union per-label DataFrames, adding ``label`` and a global ``row_no`` in mapping order, then by id."""
    return add_row_numbers(union_classes(tables), ["class_no", id_column]).drop(
        "class_no"
    )


@dataclass(frozen=True)
class _PrefixBucket:
    """A bucket of keys in a stratum that share a bit prefix and include the key at the target rank."""

    stratum: int
    prefix: int
    size: int
    rank: int


def keys_at_ranks(
    rows: DataFrame,
    key: Column,
    stratum: Column,
    get_ranks: Callable[[int, int], Sequence[int]],
) -> dict[int, list[int]]:
    """Return the 64-bit keys at the given ranks (by ascending key) for each of a few integer strata.

    ``get_ranks`` maps a stratum and its size to the 1-based target ranks. This is a radix select:
    each pass over the cached keys counts them by a longer bit prefix, within the buckets that
    contain a target rank. Input rows are never shuffled. Uniformly distributed keys take two passes
    for up to 10^8 rows and four for up to 10^15.
    """
    with cached(rows.select(stratum.alias("stratum"), key.alias("key"))) as keys_df:
        shift = 64 - _BITS_PER_PASS
        buckets = [
            _find_rank_bucket(stratum_id, rank, prefixes, sizes)
            for stratum_id, (prefixes, sizes) in _prefix_counts(keys_df, shift).items()
            for rank in get_ranks(stratum_id, int(sizes.sum()))
        ]
        while buckets and shift > 0:
            can_collect_keys = all(
                bucket.size <= _MAX_LISTED_KEYS for bucket in buckets
            )
            bits = shift if can_collect_keys else min(shift, _BITS_PER_PASS)
            buckets, shift = (
                list(_refine_buckets(keys_df, buckets, shift, bits)),
                shift - bits,
            )
    keys_by_stratum: dict[int, list[int]] = {}
    for bucket in buckets:
        keys_by_stratum.setdefault(bucket.stratum, []).append(bucket.prefix)
    return keys_by_stratum


def _refine_buckets(
    keys_df: DataFrame, buckets: Sequence[_PrefixBucket], shift: int, bits: int
) -> Iterator[_PrefixBucket]:
    """Extend each bucket's prefix by ``bits`` of the remaining ``shift`` bits, in a single pass."""
    candidates_df = keys_df.filter(
        F.shiftright("key", shift).isin([bucket.prefix for bucket in buckets])
    )
    counts = _prefix_counts(candidates_df, shift - bits)
    for bucket in buckets:
        prefixes, sizes = counts[bucket.stratum]
        in_bucket = prefixes >> bits == bucket.prefix
        yield _find_rank_bucket(
            bucket.stratum, bucket.rank, prefixes[in_bucket], sizes[in_bucket]
        )


def _prefix_counts(
    keys_df: DataFrame, shift: int
) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Return each stratum's distinct key prefixes in ascending order, with their key counts."""
    table: pa.Table = (
        keys_df.groupBy("stratum", F.shiftright("key", shift).alias("prefix"))
        .count()
        .toArrow()
    )
    strata, prefixes, sizes = (
        column.to_numpy() for column in table.sort_by("prefix").columns
    )
    return {
        int(stratum): (prefixes[strata == stratum], sizes[strata == stratum])
        for stratum in np.unique(strata)
    }


def _find_rank_bucket(
    stratum: int, rank: int, prefixes: np.ndarray, sizes: np.ndarray
) -> _PrefixBucket:
    index = np.searchsorted(sizes.cumsum(), rank)
    return _PrefixBucket(
        stratum,
        int(prefixes[index]),
        int(sizes[index]),
        rank - int(sizes[:index].sum()),
    )
