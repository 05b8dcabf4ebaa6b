"""Discovery of named queries and their reference SQL."""

import inspect
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from loadcast.plans import (
    cycles,
    features,
    forecasts,
    load,
    loading,
    monitoring,
    quality,
    streams,
    weather,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    loading,
    features,
    cycles,
    forecasts,
    streams,
    quality,
    load,
    weather,
    monitoring,
)
_SQL_FOLDER = files(__package__) / "sql"


def named_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def sql_definition(name: str) -> str | None:
    """Return a query's reference DuckDB SQL over the input tables, or None if it has no plain SQL equivalent.

    Each `{{other}}` placeholder is expanded recursively to the contents of `other.sql`.
    """
    sql_file = _SQL_FOLDER / f"{name}.sql"
    if not sql_file.is_file():
        return None
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: sql_definition(match[1]),
        sql_file.read_text(encoding="utf-8"),
    )
