"""Look up predefined queries by name."""

from collections.abc import Callable
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

from hearthlog.queries import (
    appliances,
    faults,
    feeds,
    follow_ups,
    live,
    loading,
    models,
    runs,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: query
        for module in (
            live,
            loading,
            runs,
            faults,
            follow_ups,
            feeds,
            appliances,
            models,
        )
        for name, query in getmembers(module, isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
