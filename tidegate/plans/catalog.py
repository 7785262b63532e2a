"""Look up predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tidegate.plans import (
    crossings,
    flux,
    ingest,
    learned,
    live,
    maps,
    network,
    quality,
    registry,
    site,
    tracks,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    ingest,
    registry,
    crossings,
    flux,
    site,
    tracks,
    quality,
    network,
    maps,
    learned,
    live,
)


def get_all_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
