"""Registry of the predefined queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cursorsift.plans import (
    detection,
    evaluation,
    exploration,
    features,
    models,
    paths,
    records,
    similarity,
    streams,
    traffic,
)

_QUERY_MODULES = (
    detection,
    evaluation,
    exploration,
    features,
    models,
    paths,
    records,
    similarity,
    streams,
    traffic,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
