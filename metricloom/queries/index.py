"""Discover ready-to-run queries and index them by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from metricloom.queries import (
    exports,
    jobs,
    messages,
    models,
    reports,
    scans,
    selections,
    store,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    exports,
    messages,
    streams,
    jobs,
    scans,
    selections,
    store,
    reports,
    models,
)


def discover_queries() -> dict[str, Query]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
