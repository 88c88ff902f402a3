"""Registry of the built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ratinglens.plans import (
    analysis,
    changes,
    loading,
    networks,
    preparation,
    profiling,
    replays,
    serving,
    similarity,
)

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (
    profiling,
    preparation,
    analysis,
    similarity,
    serving,
    networks,
    loading,
    changes,
    replays,
)

QUERIES: dict[str, Query] = {
    name: function
    for module in MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
