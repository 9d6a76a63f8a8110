"""General-purpose helpers for building column expressions."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    from_json,
    isnull,
    lit,
    rint,
    transform,
    try_element_at,
    xxhash64,
)


def column_named(name: str) -> Column:
    """Reference a column by its exact name, escaping any dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def array_literal(values: Iterable, element_type: str = "string") -> Column:
    """Build a typed array literal, sent to the JVM in one call regardless of its length."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def lookup(
    key: Column, mapping: Mapping[str, object], value_type: str = "string"
) -> Column:
    """Look up `key` in a small constant mapping; null if it is not found."""
    map_literal = from_json(lit(json.dumps(dict(mapping))), f"map<string,{value_type}>")
    return try_element_at(map_literal, key)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if several branches of `body` use it."""
    return transform(array(value), lambda x: body(x))[0]


def row_hash(*columns: str) -> Column:
    """Compute a 64-bit hash that, unlike plain `xxhash64`, depends on which columns are null."""
    return xxhash64(*columns, *(isnull(name) for name in columns))


def rounded_sort_key(value: Column) -> Column:
    """Return a sort key that treats values differing only by floating-point error as equal."""
    return rint(value * 1e9)
