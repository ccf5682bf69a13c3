"""Registry of built-in queries by name. Each takes a session and the input data directory."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

AREAS = (
    "ingest",
    "plans",
    "marts",
    "quality",
    "analytics",
    "forecasting",
    "learning",
    "synthetic",
    "streaming",
)


def get_area_queries(area: str) -> dict[str, Query]:
    """Return the public functions defined in a package's ``queries`` module."""
    module = import_module(f"meterhouse.{area}.queries")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def all_queries() -> dict[str, Query]:
    """Return the queries from all areas, keyed by name."""
    return {
        name: query for area in AREAS for name, query in get_area_queries(area).items()
    }
