"""Registry for looking up the library's queries by name."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

AREAS = ("plans", "history", "quality", "reports", "streaming", "models")


def all_queries() -> dict[str, Query]:
    """Return the public functions of each area's ``queries`` module, keyed by name.

    Each function takes a SparkSession and a source directory.
    """
    modules = [import_module(f"matchmart.{area}.queries") for area in AREAS]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
