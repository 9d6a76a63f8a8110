"""Partitioning, join strategy and skew handling based on measured data sizes."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    lit,
    map_keys,
    map_values,
    octet_length,
    shiftright,
    struct,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from hirescope.scratch import freeze
from hirescope.session import get_shuffle_partitions

# Maximum size of a broadcast DataFrame, as computed by `estimate_size_bytes`.
MAX_BROADCAST_BYTES = 32 * 2**20

_MAX_LISTED_KEYS = 1_000
_KEY_BANDS = 4_096
_KEY_RANGES = 32


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan only if it has too few splits to use the cluster's cores."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def compute_num_partitions(spark: SparkSession, work: int, per_task: int) -> int:
    """Return the shuffle partition count, raised if needed to cap `work` per task at `per_task`."""
    return max(get_shuffle_partitions(spark), -(-work // per_task))


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size: eight bytes per value, plus string, binary and nested content."""
    rows = df.select(struct("*").alias("row"))
    return rows.agg(F.sum(_estimate_value_bytes(col("row"), df.schema))).first()[0] or 0


def choose_join_hint(df: DataFrame) -> str:
    """Return the broadcast hint if `df` is small enough, else the skew-aware sort-merge hint."""
    return "broadcast" if estimate_size_bytes(df) <= MAX_BROADCAST_BYTES else "merge"


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Apply a size-based join hint. Sizing scans `df`, so it should be cheap to read again."""
    return df.hint(choose_join_hint(df))


def prepare_lookup(df: DataFrame) -> DataFrame:
    """Materialise the smaller side of a join and choose the join strategy from its actual size."""
    return broadcast_if_small(freeze(df))


def join_aggregate(
    df: DataFrame, agg_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join an aggregate to `df` in a way that lets Spark split skewed keys.

    Skew join optimisation applies only when both sides come directly from the join's own shuffles,
    so the aggregate is first rebalanced to discard its existing partitioning.
    """
    return df.join(agg_df.hint("rebalance"), key, how)


def split_skewed_keys(
    df: DataFrame, key: str, max_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split `df` into keys with at most `max_rows` rows and skewed keys (None if there are none).

    All rows of a key stay in the same part, and keys must not be null. Only the key column is read
    to detect skew. If there are too many skewed keys to list, all rows go to the second part.
    """
    counts = df.groupBy(key).agg(count("*").alias("rows"))
    skewed_counts = (
        counts.where(col("rows") > max_rows).orderBy(key).limit(_MAX_LISTED_KEYS + 1)
    )
    skewed_keys = [row[key] for row in skewed_counts.collect()]
    if not skewed_keys:
        return df, None
    if len(skewed_keys) > _MAX_LISTED_KEYS:
        return df.limit(0), df
    is_skewed = col(key).isin(skewed_keys)
    return df.where(~is_skewed), df.where(is_skewed)


def range_partition_and_sort(df: DataFrame, key: str) -> DataFrame:
    """Range-partition and sort by `key` so that each output file holds a disjoint, sorted range."""
    return df.repartitionByRange(key).sortWithinPartitions(key)


def build_range_filter(df: DataFrame, key: str) -> Column:
    """Build a predicate of a few ranges that covers every value of the integer `key` in `df`.

    The widest gaps between values are excluded, so an outlier barely widens the filter. Parquet
    can skip data outside the ranges if the table was written with `range_partition_and_sort`.
    """
    min_key, max_key = df.agg(F.min(key), F.max(key)).first()
    if min_key is None:
        return lit(False)
    bucket = shiftright(key, ((max_key - min_key) // _KEY_BANDS).bit_length())
    ranges = sorted(
        row[1:] for row in df.groupBy(bucket).agg(F.min(key), F.max(key)).collect()
    )
    gaps = [(prev[1], curr[0]) for prev, curr in zip(ranges, ranges[1:])]
    widest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _KEY_RANGES - 1]
    )
    bounds = [min_key, *(bound for gap in widest_gaps for bound in gap), max_key]
    return reduce(operator.or_, map(col(key).between, bounds[::2], bounds[1::2]))


def _estimate_value_bytes(value: Column, kind: DataType) -> Column:
    fixed_bytes = lit(8).cast("long")
    if isinstance(kind, (StringType, BinaryType)):
        var_bytes = octet_length(value)
    elif isinstance(kind, StructType):
        var_bytes = sum(
            _estimate_value_bytes(value[field.name], field.dataType) for field in kind
        )
    elif isinstance(kind, ArrayType):
        var_bytes = aggregate(
            value,
            fixed_bytes,
            lambda acc, x: acc + _estimate_value_bytes(x, kind.elementType),
        )
    elif isinstance(kind, MapType):
        var_bytes = _estimate_value_bytes(map_keys(value), ArrayType(kind.keyType))
        var_bytes += _estimate_value_bytes(map_values(value), ArrayType(kind.valueType))
    else:
        return fixed_bytes
    return fixed_bytes + coalesce(var_bytes, lit(0))
