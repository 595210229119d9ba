"""Validation and arithmetic helpers for doubles and feature vectors."""

import json
import math
import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from halfspace.errors import require

# Short vectors are checked element by element, which Catalyst can push down to the source columns.
_SHORT_VECTOR_LENGTH = 4


def quoted(name: str) -> str:
    """Quote a column name as an SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def array_literal(value: list, data_type: str) -> Column:
    """Encode a list of any size or depth as one literal. ``F.lit`` would build an expression per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def vector(*columns: str | Column) -> Column:
    """Pack numeric columns into one ``array<double>``."""
    values = [
        F.col(quoted(column)) if isinstance(column, str) else column
        for column in columns
    ]
    return F.array(*[value.cast("double") for value in values])


def is_finite(value: Column) -> Column:
    """Check whether a value is finite: false for NaN (which Spark sorts above infinity) and infinities, null for null."""
    return (value > -math.inf) & (value < math.inf)


def is_binary(label: Column) -> Column:
    """Check whether a label is 0 or 1. Avoids ``isin``, which can distinguish ``-0.0`` from ``0.0``."""
    return (label == 0) | (label == 1)


def all_finite(values: Column, length: int) -> Column:
    """Return true if an array has exactly ``length`` elements, all finite; false or null otherwise."""
    if length <= _SHORT_VECTOR_LENGTH:
        finite_checks = [is_finite(F.get(values, index)) for index in range(length)]
        return reduce(operator.and_, finite_checks, F.size(values) == length)
    # With no match, array_contains returns null if the array has a null, so null elements are also rejected.
    non_finite_checks = [
        F.array_contains(values, value) for value in (math.nan, math.inf, -math.inf)
    ]
    return (F.size(values) == length) & ~reduce(operator.or_, non_finite_checks)


def clip(value: Column, low: float, high: float) -> Column:
    """Clamp to ``[low, high]``, preserving null and NaN."""
    require(low <= high, f"cannot clip to the empty range [{low}, {high}]")
    return (
        F.when(F.isnan(value), value)
        .when(value < low, low)
        .when(value > high, high)
        .otherwise(value)
    )


def linspace_value(
    index: Column, count: int, low: float | None, high: float | None
) -> Column:
    """Return the ``index``-th of ``count`` evenly spaced values from ``low`` to ``high`` inclusive."""
    require(count >= 2, "an evenly spaced range needs at least two values")
    start = F.lit(low).cast("double")
    stop = F.lit(high).cast("double")
    return F.when(index == count - 1, stop).otherwise(
        start + (stop - start) * index / (count - 1)
    )


def percentage(part: Column, total: Column) -> Column:
    """Return ``100 * part / total``, or null when ``total`` is zero."""
    return F.try_divide(100.0 * part, total)
