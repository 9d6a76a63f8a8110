"""Deduplication and upsert by key. Null keys compare equal.

These operators are aggregations, so each task reduces its rows to one per key before the shuffle,
and a key with millions of duplicates causes no skew.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    max_by,
    min_by,
    struct,
    when,
    xxhash64,
)

from hirescope.operators.frames import union_by_name


def group_by_wide_key(df: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Group by keys that hold long text, prepending their hash as an extra key, `_hash`.

    When Spark uses sort-based aggregation, the hash resolves nearly every comparison.
    """
    return df.groupBy(xxhash64(*keys).alias("_hash"), *keys)


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by `keys`, keeping the row with the lowest `order_by` values."""
    return _keep_one_per_key(df, keys, order_by, min_by)


def keep_last(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Deduplicate by `keys`, keeping the row with the highest `order_by` values."""
    return _keep_one_per_key(df, keys, order_by, max_by)


def upsert(
    existing: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    immutable_columns: Sequence[str] = (),
) -> DataFrame:
    """Merge two tables into one row per key in a single shuffle, adding an `action` column.

    Columns are matched by name, and missing ones are filled with nulls. The row with the highest
    `order_by` values is kept in full; nulls sort lowest and ties go to the incoming row. `action`
    is `inserted`, `updated`, `unchanged` (replaced by equal values, ignoring `order_by`) or `kept`.

    `immutable_columns` lists `order_by` columns, such as an id, that keep their existing value.
    """
    combined = union_by_name(
        existing.withColumn("_incoming", lit(False)),
        incoming.withColumn("_incoming", lit(True)),
    )
    columns = [name for name in combined.columns if name != "_incoming"]
    value_columns = [name for name in columns if name not in (*keys, *order_by)]
    row = struct(*order_by, "_incoming", struct(*value_columns).alias("_values"))
    merged = group_by_wide_key(combined, keys).agg(
        F.max(row).alias("_winner"),
        F.max(when(~col("_incoming"), row)).alias("_before"),
    )
    action = (
        when(isnull("_before"), "inserted")
        .when(~col("_winner._incoming"), "kept")
        .when(col("_winner._values") == col("_before._values"), "unchanged")
        .otherwise("updated")
    )
    preserved = {
        name: coalesce(col("_before")[name], name) for name in immutable_columns
    }
    flattened = merged.withColumn("action", action).select(
        "*", "_winner.*", "_winner._values.*"
    )
    return flattened.withColumns(preserved).select(*columns, "action")


def _keep_one_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    payload = struct(*(name for name in df.columns if name not in keys))
    deduplicated = group_by_wide_key(df, keys).agg(
        agg_func(payload, struct(*order_by)).alias("_rest")
    )
    return deduplicated.select(*keys, "_rest.*").select(*df.columns)
