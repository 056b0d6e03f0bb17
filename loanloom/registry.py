"""Registry of queries by name. Each takes a session and a data directory and returns a DataFrame."""

import inspect
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    "ingest",
    "migration",
    "plans",
    "reports",
    "quality",
    "analytics",
    "documents",
    "identity",
    "streaming",
    "models",
    "synthetic",
)


def discover_queries(module: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in a module, keyed by name."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def all_queries() -> dict[str, Query]:
    """Return the queries from every loan book package, keyed by name."""
    modules = [import_module(f"loanloom.{package}.queries") for package in _PACKAGES]
    return {
        name: query
        for module in modules
        for name, query in discover_queries(module).items()
    }
