"""Registry for looking up queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from panelstats.queries import (
    features,
    files,
    jobs,
    models,
    players,
    preparation,
    profile,
    quality,
    streams,
    studies,
)

QUERY_MODULES = (
    files,
    preparation,
    quality,
    profile,
    players,
    features,
    models,
    studies,
    jobs,
    streams,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
