"""Registry for looking up queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hirescope.plans import (
    extraction,
    loading,
    market,
    models,
    publishing,
    quality,
    salaries,
    sketches,
    skills,
    streams,
    text,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    extraction,
    loading,
    quality,
    publishing,
    text,
    market,
    salaries,
    skills,
    sketches,
    streams,
    models,
)


def get_all_queries() -> dict[str, Query]:
    """Return the public functions of every query module, keyed by name, in definition order."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the query's equivalent DuckDB SQL, or None if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)


def get_query_summary(query: Query) -> str:
    """Return the first line of the query's docstring."""
    return inspect.getdoc(query).splitlines()[0]
