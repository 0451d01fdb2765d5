"""Registry of the built-in queries from all packages, keyed by name."""

from collections.abc import Callable
from importlib import import_module
from inspect import isfunction

from pyspark.sql import DataFrame, SparkSession

QUERY_PACKAGES = ("plans", "quality", "analysis", "streaming", "updates", "models")


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in each package's ``queries`` module, keyed by name."""
    modules = [
        import_module(f"goalpost.{package}.queries") for package in QUERY_PACKAGES
    ]
    return {
        name: query
        for module in modules
        for name, query in vars(module).items()
        if isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }
