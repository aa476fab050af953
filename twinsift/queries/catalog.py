"""Registry of built-in queries by name, used by the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from twinsift.queries import (
    candidates,
    clusters,
    estimates,
    graph,
    reports,
    signatures,
    text,
    tuning,
    upkeep,
)

_MODULES = (
    text,
    signatures,
    candidates,
    graph,
    clusters,
    upkeep,
    reports,
    tuning,
    estimates,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
