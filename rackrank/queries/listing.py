"""Discover query functions and index them by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from rackrank.queries import (
    evaluation,
    features,
    maintenance,
    profiles,
    ranking,
    retrieval,
    streams,
    timeline,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    timeline,
    profiles,
    retrieval,
    features,
    ranking,
    evaluation,
    maintenance,
    streams,
)


def get_module_queries(module: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in a module, keyed by name."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Query]:
    """Return all queries, keyed by name."""
    return {
        name: query
        for module in QUERY_MODULES
        for name, query in get_module_queries(module).items()
    }
