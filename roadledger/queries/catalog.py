"""Discovery of named queries for the CLI and tests."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from roadledger.queries import (
    activity,
    addresses,
    analyses,
    archive,
    estimates,
    feed,
    history,
    jobs,
    popups,
    streams,
    values,
)

_QUERY_MODULES = (
    feed,
    popups,
    addresses,
    archive,
    history,
    activity,
    analyses,
    estimates,
    jobs,
    streams,
    values,
)


class Query(NamedTuple):
    """A query function and its equivalent DuckDB SQL, if any."""

    run: Callable[[SparkSession, str], DataFrame]
    sql: str | None


def discover_queries() -> dict[str, Query]:
    """Return a ``Query`` for each public ``(spark, tables)`` function in the query modules, keyed by name."""
    return {
        name: Query(function, getattr(module, f"{name.upper()}_SQL", None))
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "tables"]
    }
