"""Distributed loss, gradient and Hessian aggregation shared by all logistic solvers.

Examples are packed once into dense blocks and cached. Each scan sends the current weights to the
tasks, which sum the loss, gradient and (optionally) Hessian over their blocks for every model. Only
the sums are collected. The cache retains its lineage, so blocks are recomputed if an executor is lost.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import cached_property, lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructType

from halfspace.errors import NoUsableRowsError, require
from halfspace.frames import cached, estimate_partitions, repartition_if_small
from halfspace.kernels.bases import Basis
from halfspace.kernels.batches import (
    BINARY_LABELS,
    INVALID_FEATURES_MESSAGE,
    example_matrix,
    split_batch_by_key,
)
from halfspace.kernels.learning import logistic_sums
from halfspace.model import pad_weights
from halfspace.sources.scratch import checkpoint_reliably

# Partial sums are tree-aggregated with roughly this fan-in until they are few and small enough to collect.
FAN_IN = 32
_MAX_FETCHED_CELLS = 4_000_000

# Every scan has a fixed per-task overhead, so tiny partitions are coalesced.
_MIN_CELLS_PER_TASK = 25_000
_TINY_PARTITION_CELLS = 500_000
_MAX_CELLS_PER_TASK = 32_000_000

# Skew threshold: a partition with this multiple of the mean rows per core delays every scan, justifying a shuffle.
_STRAGGLER_FACTOR = 1.75

_BLOCK_SCHEMA = "group_no int, n_rows int, n_features int, block binary"
_SUMS_SCHEMA = StructType().add("sums", BinaryType())


class TrainingTarget(NamedTuple):
    """A model's one-vs-rest positive label and its training groups: all, only one, or all but one."""

    positive_label: int = 1
    only_group: int | None = None
    without_group: int | None = None


@dataclass(frozen=True)
class Totals:
    """Sums over the examples, with one entry per weight vector. Indexing selects a subset of the vectors."""

    basis: Basis
    sums: np.ndarray

    def __getitem__(self, index: int | slice) -> "Totals":
        return Totals(self.basis, self.sums[index])

    @property
    def n_rows(self) -> np.ndarray:
        return self.sums[..., 0]

    @property
    def loss(self) -> np.ndarray:
        return self.sums[..., 1]

    @property
    def gradient(self) -> np.ndarray:
        return self.sums[..., 2 : 2 + self.basis.width]

    @property
    def correct(self) -> np.ndarray:
        """The number of correct predictions. Only valid for scans without curvature."""
        return self.sums[..., -1]

    @cached_property
    def hessian(self) -> np.ndarray:
        """The summed Hessian. Only valid for scans with curvature."""
        return self.sums[..., 2 + self.basis.width :].take(
            _product_positions(self.basis), axis=-1
        )


@lru_cache(maxsize=4)
def _product_positions(basis: Basis) -> np.ndarray:
    return basis.product_position(*basis.factor_indices())


@dataclass(frozen=True)
class ExampleBlocks:
    """Cached examples, packed so that each row of ``frame`` holds a matrix of one group's examples."""

    frame: DataFrame
    n_partitions: int
    n_rows: int
    n_features: int

    def totals(
        self,
        basis: Basis,
        weights: np.ndarray,
        targets: Sequence[TrainingTarget] = (),
        curvature: Callable | None = None,
    ) -> Totals:
        """Compute :func:`logistic_totals` over these blocks."""
        return logistic_totals(
            self.frame, basis, weights, targets, curvature, self.n_partitions
        )

    def accuracies(
        self,
        basis: Basis,
        fitted_weights: Sequence[Sequence[float]],
        targets: Sequence[TrainingTarget] = (),
    ) -> list[float]:
        """Return each weight vector's accuracy on its target examples, as a percentage."""
        totals = self.totals(
            basis,
            np.array([pad_weights(weights, basis) for weights in fitted_weights]),
            targets,
        )
        return (100.0 * totals.correct / totals.n_rows).tolist()


def logistic_totals(
    rows: DataFrame,
    basis: Basis,
    weights: np.ndarray,
    targets: Sequence[TrainingTarget] = (),
    curvature: Callable | None = None,
    n_partitions: int | None = None,
    labels: Sequence[int] | None = BINARY_LABELS,
    own_bases: Sequence[Basis] = (),
) -> Totals:
    """Aggregate totals for every row of ``weights`` in a single scan of blocks or unpacked examples.

    Args:
        targets: One target per row of ``weights``, or empty to use the default.
        curvature: A curvature function from :mod:`halfspace.kernels`. Pass one to compute Hessians.
        n_partitions: The number of partitions in ``rows``, if known.
        labels: Allowed labels for unpacked examples. Blocks are validated when they are packed.
        own_bases: For each row of ``weights``, the prefix of ``basis`` to evaluate it on, which isolates
            the model from overflow in terms it does not use. Cannot be combined with ``curvature``.
    """
    require(
        not (own_bases and curvature),
        "models with their own bases have no shared Hessian",
    )
    masks_by_basis = {
        sub_basis: np.array([sub_basis == other for other in own_bases])
        for sub_basis in own_bases
    } or {basis: True}
    shape = (len(weights), 2 + basis.width + (basis.n_products if curvature else 1))
    # Casting to float turns an unset group filter into NaN, which never equals a group number.
    positive_labels, included_groups, excluded_groups = np.array(
        targets or [TrainingTarget()] * len(weights), dtype=float
    ).T

    def iter_matrices(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
        if "block" not in batch.schema.names:
            yield 0, example_matrix(batch, labels)
            return
        for group_no, n_rows, block in zip(
            batch["group_no"].to_pylist(), batch["n_rows"].to_pylist(), batch["block"]
        ):
            yield group_no, np.frombuffer(block.as_buffer()).reshape(-1, n_rows)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            for group_no, matrix in iter_matrices(batch):
                group_mask = (
                    np.isnan(included_groups) | (included_groups == group_no)
                ) & (excluded_groups != group_no)
                for sub_basis, basis_mask in masks_by_basis.items():
                    model_indices = np.flatnonzero(group_mask & basis_mask)
                    gradient_end = 2 + sub_basis.width
                    block_sums = logistic_sums(
                        sub_basis,
                        matrix,
                        weights[model_indices, : sub_basis.width],
                        positive_labels[model_indices],
                        curvature,
                    )
                    sums[model_indices, :gradient_end] += block_sums[:, :gradient_end]
                    sums[model_indices, 2 + basis.width :] += block_sums[
                        :, gradient_end:
                    ]
        yield pa.record_batch({"sums": [sums.tobytes()]})

    def sum_partials(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        arrays = (
            np.frombuffer(blob.as_buffer()).reshape(shape)
            for batch in batches
            for blob in batch["sums"]
        )
        return sum(arrays, np.zeros(shape))

    def merge_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch({"sums": [sum_partials(batches).tobytes()]})

    partials_df = rows.mapInArrow(aggregate_partition, _SUMS_SCHEMA)
    n_partials = n_partitions or estimate_partitions(rows)
    while n_partials > max(1, min(FAN_IN, _MAX_FETCHED_CELLS // math.prod(shape))):
        n_partials = math.ceil(n_partials / FAN_IN)
        partials_df = partials_df.repartition(
            n_partials, F.spark_partition_id()
        ).mapInArrow(merge_partials, _SUMS_SCHEMA)
    return Totals(basis, sum_partials(partials_df.toArrow().to_batches()))


@contextmanager
def cached_blocks(
    examples: DataFrame,
    group_no: Column | None = None,
    labels: Sequence[int] | None = BINARY_LABELS,
) -> Iterator[ExampleBlocks]:
    """Pack examples into blocks and cache them until the context exits.

    ``group_no`` is a small integer, such as a fold index, that scans can filter on. Each group stays
    distributed across the partitions that hold its rows, regardless of its size. Any label outside
    ``labels`` fails the job; pass ``None`` to skip label validation.
    """
    with ExitStack() as cache_stack:
        blocks_df = cache_stack.enter_context(
            cached(_pack_blocks(examples, group_no, labels))
        )
        partition_stats = (
            blocks_df.groupBy(F.spark_partition_id(), "n_features")
            .agg(F.sum("n_rows").alias("n_rows"))
            .collect()
        )
        if not partition_stats:
            raise NoUsableRowsError
        require(
            len({stats.n_features for stats in partition_stats}) == 1,
            INVALID_FEATURES_MESSAGE,
        )
        n_rows = sum(stats.n_rows for stats in partition_stats)
        n_features = partition_stats[0].n_features

        n_cells = n_rows * (n_features + 1)
        n_cores = examples.sparkSession.sparkContext.defaultParallelism
        active_cores = min(n_cores, math.ceil(n_cells / _MIN_CELLS_PER_TASK))
        target_partitions = max(
            2, active_cores, math.ceil(n_cells / _MAX_CELLS_PER_TASK)
        )
        n_partitions = blocks_df.rdd.getNumPartitions()
        max_partition_cells = max(stats.n_rows for stats in partition_stats) * (
            n_features + 1
        )
        if max_partition_cells > max(
            _TINY_PARTITION_CELLS, _STRAGGLER_FACTOR * n_cells / active_cores
        ):
            # Checkpoint before repartitioning: blocks recomputed after a failure might contain different rows.
            checkpointed_df = checkpoint_reliably(blocks_df)
            cache_stack.close()
            blocks_df, n_partitions = (
                cache_stack.enter_context(
                    cached(checkpointed_df.repartition(target_partitions))
                ),
                target_partitions,
            )
        elif (
            n_partitions >= 2 * target_partitions
            and n_cells < n_partitions * _TINY_PARTITION_CELLS
        ):
            blocks_df, n_partitions = (
                blocks_df.coalesce(target_partitions),
                target_partitions,
            )
        yield ExampleBlocks(blocks_df, n_partitions, n_rows, n_features)


def _pack_blocks(
    examples: DataFrame, group_no: Column | None, labels: Sequence[int] | None
) -> DataFrame:
    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group_batch in split_batch_by_key(batch, ["group_no"]):
                matrix = example_matrix(group_batch, labels)
                yield pa.record_batch(
                    {
                        "group_no": group_batch["group_no"][:1],
                        "n_rows": pa.array([group_batch.num_rows], pa.int32()),
                        "n_features": pa.array([len(matrix) - 1], pa.int32()),
                        "block": [matrix.tobytes()],
                    }
                )

    group_col = F.lit(0) if group_no is None else group_no.cast("int")
    rows = repartition_if_small(
        examples.select(group_col.alias("group_no"), "features", "label")
    )
    return (
        rows if group_no is None else rows.sortWithinPartitions("group_no")
    ).mapInArrow(pack_partition, _BLOCK_SCHEMA)
