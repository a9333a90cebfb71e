"""Registry of named queries. Each takes a SparkSession and a dataset folder, and returns a DataFrame."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

_PACKAGES = (
    "sources",
    "ingest",
    "plans",
    "reports",
    "quality",
    "series",
    "spatial",
    "models",
    "streaming",
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in each package's `queries` module, keyed by name."""
    modules = [import_module(f"hazemark.{package}.queries") for package in _PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
