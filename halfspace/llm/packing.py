"""Bin-pack document pieces into fixed-length training sequences, using local search to reduce the sequence count.

Pieces are hash-partitioned into bounded-size groups with representative length distributions, and only
their lengths are shuffled to the task that packs a group. The search concentrates a group's unused
capacity in its last sequence; those sequences are then repacked across groups in a second pass.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfspace.errors import require
from halfspace.functions.numeric import quoted
from halfspace.llm.bin_search import best_fit_decreasing, improve_packing
from halfspace.llm.joins import join_group_aggregates
from halfspace.sources.scratch import materialize

_OUTPUT_COLUMNS = ("sequence_id", "offset")
_PLACEMENT_SCHEMA = "row bigint, lot bigint, length bigint, sequence_id bigint, offset bigint, in_last boolean"


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    key_cols: Sequence[str] = ("doc_id", "piece"),
    length_col: str = "length",
    group_size: int = 16_384,
) -> DataFrame:
    """Add each piece's ``sequence_id`` and ``offset`` within that sequence. Pieces are contiguous from offset 0.

    Unique ``key_cols`` determine grouping and tie-breaking, so the result does not depend on partitioning.
    Duplicate rows and null keys are packed like any other piece. Pieces whose length is null or not
    between 1 and ``capacity`` get nulls in both columns. Empty input produces no sequences.
    """
    require(
        capacity > 0 and group_size > 0,
        "the capacity and the group size must be positive",
    )
    passthrough_cols = [
        quoted(name) for name in pieces.columns if name.lower() not in _OUTPUT_COLUMNS
    ]
    length = F.col(quoted(length_col)).cast("bigint")
    indexed = pieces.select(
        F.monotonically_increasing_id().alias("row"),
        F.xxhash64(*map(quoted, key_cols), length).alias("lot"),
        length.alias("length"),
        F.struct(*passthrough_cols).alias("piece"),
    )
    materialized = materialize(indexed, "pieces")
    valid_pieces = _salt_duplicate_keys(
        materialized.filter(F.col("length").between(1, capacity)).drop("piece")
    )
    first_pass, n_groups = _assign_placements(
        valid_pieces, capacity, group_size, first_group=0
    )
    first_pass = materialize(first_pass, "places")
    second_pass, _ = _assign_placements(
        first_pass.filter("in_last"), capacity, group_size, first_group=n_groups
    )
    placements = (
        first_pass.filter("NOT in_last")
        .union(second_pass)
        .select("row", *_OUTPUT_COLUMNS)
    )
    return materialized.join(placements, "row", "left").select(
        "piece.*", *_OUTPUT_COLUMNS
    )


def assemble_sequences(packed: DataFrame, ids_col: str = "ids") -> DataFrame:
    """Return one row per ``sequence_id`` with its pieces' binary ``ids`` in order and their start ``offsets``."""
    parts = F.sort_array(
        F.collect_list(F.struct("offset", F.col(quoted(ids_col)).alias("ids")))
    )
    sequences = (
        packed.filter("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(parts.alias("parts"))
    )
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, part: F.concat(acc, part))
    return sequences.select(
        "sequence_id", ids.alias("ids"), F.col("parts.offset").alias("offsets")
    )


def _salt_duplicate_keys(pieces: DataFrame) -> DataFrame:
    """Salt the key hash (``lot``) of pieces with duplicate keys, so that a hot key does not skew one group."""
    duplicate_keys = (
        pieces.groupBy("lot")
        .agg(F.count("*").alias("group_rows"))
        .filter("group_rows > 1")
    )
    flagged = join_group_aggregates(
        pieces,
        duplicate_keys.withColumn("is_repeat", F.lit(True)),
        "lot",
        spread_by="row",
        how="left",
    )
    return flagged.withColumn("lot", F.expr("if(is_repeat, xxhash64(lot, row), lot)"))


def _assign_placements(
    pieces: DataFrame, capacity: int, group_size: int, first_group: int
) -> tuple[DataFrame, int]:
    n_groups = max(1, math.ceil(pieces.count() / group_size))
    grouped = pieces.select(
        "row", "lot", "length", (first_group + F.pmod("lot", n_groups)).alias("group")
    )
    return (
        grouped.groupBy("group").applyInArrow(
            lambda group: _pack_group(group, capacity), _PLACEMENT_SCHEMA
        ),
        n_groups,
    )


def _pack_group(group: pa.Table, capacity: int) -> pa.Table:
    group = group.sort_by([("lot", "ascending"), ("row", "ascending")])
    lengths = group["length"].to_numpy().tolist()
    rows_by_length = defaultdict(list)
    for row, length in enumerate(lengths):
        rows_by_length[length].append(row)

    bins = improve_packing(best_fit_decreasing(lengths, capacity), capacity)
    bin_indices, offsets = np.zeros((2, len(lengths)), np.int64)
    for bin_index, piece_lengths in enumerate(bins):
        rows = [rows_by_length[length].pop() for length in piece_lengths]
        bin_indices[rows], offsets[rows] = bin_index, list(
            accumulate(piece_lengths[:-1], initial=0)
        )

    columns = {name: group[name] for name in ("row", "lot", "length")}
    placements = {
        "sequence_id": group["group"][0].as_py() << 32 | bin_indices,
        "offset": offsets,
    }
    return pa.table(columns | placements | {"in_last": bin_indices == len(bins) - 1})
