"""Discover snapshot queries and look them up by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from examlake.queries import (
    archives,
    audits,
    curation,
    epidemic,
    joins,
    laboratory,
    learning,
    loads,
    serving,
    streams,
    text,
    triggers,
    upkeep,
)

Query = Callable[[SparkSession, str], DataFrame]

TOPIC_MODULES = (
    loads,
    archives,
    text,
    triggers,
    curation,
    upkeep,
    serving,
    joins,
    audits,
    epidemic,
    laboratory,
    learning,
    streams,
)


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in the topic modules, keyed by name."""
    return {
        name: query
        for module in TOPIC_MODULES
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
