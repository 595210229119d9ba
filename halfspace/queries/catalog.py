"""Query discovery and lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from halfspace.queries import (
    encoding,
    inspection,
    jobs,
    metrics,
    preparation,
    scoring,
    selection,
    sources,
    streams,
    training,
)

_MODULES = (
    jobs,
    sources,
    preparation,
    encoding,
    inspection,
    scoring,
    metrics,
    training,
    selection,
    streams,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
