"""Registry of packaged queries. Each takes a SparkSession and a dataset directory and returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

AREAS = (
    "ingest",
    "warehouse",
    "plans",
    "quality",
    "reports",
    "risk",
    "streaming",
    "models",
)

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in each area's `queries` module, keyed by name."""
    modules = [import_module(f"cdcmart.{area}.queries") for area in AREAS]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
