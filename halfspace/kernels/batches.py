"""Helpers for converting Arrow batches to matrices and splitting both into chunks."""

from collections.abc import Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Examples and models are processed in tiles of about this many scores to fit in the CPU cache.
TILE_CELLS = 1 << 15

BINARY_LABELS = (0, 1)

INVALID_FEATURES_MESSAGE = (
    "feature vectors must be finite and equally long; validate the rows first"
)


def feature_matrix(features: pa.ListArray) -> np.ndarray:
    """Build a matrix with one column per feature vector. Raises unless all vectors are finite and of equal length."""
    lengths = pc.min_max(features.value_lengths())
    values = features.flatten().to_numpy(zero_copy_only=False)
    if (
        features.null_count
        or lengths["min"] != lengths["max"]
        or not np.isfinite(values).all()
    ):
        raise ValueError(INVALID_FEATURES_MESSAGE)
    return values.reshape(len(features), -1).T


def example_matrix(
    batch: pa.RecordBatch, allowed_labels: Sequence[int] | None = BINARY_LABELS
) -> np.ndarray:
    """Stack ``features`` and ``label`` into a row-major matrix, labels last. Pass ``None`` to allow any non-null label."""
    if batch["label"].null_count:
        raise ValueError("labels must not be null; validate the rows first")
    if (
        allowed_labels is not None
        and not np.isin(batch["label"].to_numpy(), allowed_labels, kind="sort").all()
    ):
        raise ValueError(
            f"labels must be one of {tuple(allowed_labels)}; validate the rows first"
        )
    return np.ascontiguousarray(
        np.vstack([feature_matrix(batch["features"]), batch["label"].to_numpy()]), float
    )


def split_batch_by_key(
    batch: pa.RecordBatch, keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Split a batch wherever a key column changes. Null is treated as a regular key value."""
    is_group_start = np.arange(batch.num_rows) == 0
    for key in keys:
        codes = pc.dictionary_encode(
            batch[key], null_encoding="encode"
        ).indices.to_numpy()
        is_group_start[1:] |= codes[1:] != codes[:-1]
    boundaries = [*np.flatnonzero(is_group_start), batch.num_rows]
    return (batch[start:stop] for start, stop in zip(boundaries, boundaries[1:]))


def group_batches_by_key(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[list, Iterator]]:
    """Group consecutive rows by key, yielding each group's key values and sub-batches without buffering."""
    sub_batches = (
        sub_batch for batch in batches for sub_batch in split_batch_by_key(batch, keys)
    )
    return groupby(
        sub_batches, key=lambda sub_batch: [sub_batch[key][0].as_py() for key in keys]
    )


def slices(length: int, step: int) -> Iterator[slice]:
    return (slice(start, start + step) for start in range(0, length, step))


def row_chunks(matrix: np.ndarray, terms_per_row: int) -> Iterator[np.ndarray]:
    """Split a matrix's examples into chunks whose expanded terms use at most a few megabytes."""
    chunk_size = min(max(8 * TILE_CELLS // terms_per_row, 128), 4096)
    return (matrix[:, row_slice] for row_slice in slices(matrix.shape[1], chunk_size))
