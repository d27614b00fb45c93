"""Registry for looking up built-in queries and their reference SQL by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from crosspaths.queries import (
    exposure,
    files,
    inspection,
    learning,
    mobility,
    outbreak,
    streams,
    tracing,
    upkeep,
)

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (
    tracing,
    files,
    inspection,
    exposure,
    outbreak,
    mobility,
    learning,
    upkeep,
    streams,
)

QUERIES: dict[str, Query] = {
    name: member
    for module in MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}


def get_reference_sql(name: str) -> str | None:
    """Return the equivalent DuckDB SQL for the named query, or ``None`` if it has none."""
    return getattr(inspect.getmodule(QUERIES[name]), f"{name.upper()}_SQL", None)
