"""Helpers for applying Python functions to a column in size-bounded Arrow batches."""

import gc
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from halfspace.functions.numeric import quoted


def text_or_empty(col_name: str) -> Column:
    """Return the named column with nulls replaced by empty strings."""
    return F.coalesce(F.col(quoted(col_name)), F.lit(""))


def slice_by_size(values: pa.Array, size: int = 1 << 20) -> Iterator[pa.Array]:
    """Split a string or list array into slices of about ``size`` bytes or elements, keeping each value intact."""
    is_list = isinstance(values, pa.ListArray | pa.LargeListArray)
    lengths = (
        (pc.list_value_length if is_list else pc.binary_length)(values)
        .fill_null(0)
        .to_numpy()
    )
    boundaries = np.flatnonzero(np.diff(np.cumsum(lengths, dtype=np.int64) // size)) + 1
    return (
        values[start:stop]
        for start, stop in pairwise([0, *boundaries, len(values)])
        if stop > start
    )


@contextmanager
def lean_worker() -> Iterator[None]:
    """Run garbage collection before a task and release unused Arrow memory after it.

    Python workers are reused and would otherwise retain tokenizers and peak allocations from earlier operators.
    """
    gc.collect()
    yield
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def to_list_array(vectors: Sequence[np.ndarray]) -> pa.ListArray:
    """Convert one or more NumPy vectors to an Arrow list array."""
    offsets = np.cumsum([0, *map(len, vectors)], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(vectors))


def with_arrow_columns(
    df: DataFrame,
    input_col: Column,
    func: Callable[[pa.Array], Sequence],
    schema: str,
    slice_size: int = 1 << 20,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``func`` to each slice of ``input_col``.

    ``func`` must return the columns in schema order. Only ``input_col`` is serialised to Python;
    all other columns stay in the JVM.
    """
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(result_type))

    @F.arrow_udf(result_type)
    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with lean_worker():
            for values in (
                chunk for batch in batches for chunk in slice_by_size(batch, slice_size)
            ):
                columns = [
                    pa.array(column, field.type)
                    for column, field in zip(func(values), fields, strict=True)
                ]
                yield pa.StructArray.from_arrays(columns, fields=fields)

    # Mark the UDF nondeterministic so Catalyst does not inline it into a downstream filter and evaluate it twice.
    temp_col = f"computed_{uuid.uuid4().hex}"
    result_df = df.withColumn(temp_col, compute_columns.asNondeterministic()(input_col))
    return result_df.withColumns(
        {name: F.col(temp_col)[name] for name in result_type.names}
    ).drop(temp_col)


def cache_per_worker(
    spark: SparkSession, factory: Callable[[bytes], object], definition: bytes
) -> Callable[[], object]:
    """Return a getter that calls ``factory(definition)`` once per Python worker and caches the result across tasks."""
    broadcast = spark.sparkContext.broadcast({"definition": definition})

    def get_or_create() -> object:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(cache["definition"])
        return cache["built"]

    return get_or_create
