"""Deterministic pseudorandom values keyed by row id.

``rand`` and ``randn`` depend on partitioning and row order. These functions hash a seed, a stream
name and an id instead, so results are reproducible across reruns and task retries. Different
stream names produce independent samples.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA_BITS = 52


def shuffle_key(row_id: Column, seed: int, stream: str) -> Column:
    """Return a 64-bit sort key for ordering rows randomly. Distinct integer ids get distinct keys."""
    return F.xxhash64(F.lit(f"{seed}:{stream}"), row_id)


def uniform(row_id: Column, seed: int, stream: str) -> Column:
    """Sample uniformly from the open interval (0, 1)."""
    bits = F.shiftrightunsigned(shuffle_key(row_id, seed, stream), 64 - _MANTISSA_BITS)
    return (bits + 0.5) / float(1 << _MANTISSA_BITS)


def normal(row_id: Column, seed: int, stream: str) -> Column:
    """Sample from the standard normal distribution using the Box-Muller transform (1958)."""
    radius = F.sqrt(-2.0 * F.log(uniform(row_id, seed, f"{stream}/radius")))
    return radius * F.cos(math.tau * uniform(row_id, seed, f"{stream}/angle"))
