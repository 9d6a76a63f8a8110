"""Count, rank and number rows without sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from hirescope.operators.joins import null_safe_join
from hirescope.operators.partitioning import broadcast_if_small
from hirescope.scratch import freeze
from hirescope.session import get_shuffle_partitions


def value_counts(df: DataFrame, column: str, count_col: str = "row_count") -> DataFrame:
    """Count the rows for each non-null value of `column`."""
    return (
        df.where(col(column).isNotNull())
        .groupBy(column)
        .agg(count("*").alias(count_col))
    )


def top_k(
    df: DataFrame,
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the top `k` rows per group, or overall, ranked from 1 in `rank_col`.

    Spark applies the limit before the shuffle, so each task emits at most `k` rows per group.
    """
    candidates = df if by else df.orderBy(*order_by).limit(k)
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return candidates.withColumn(rank_col, row_number).where(col(rank_col) <= k)


def with_row_index(
    df: DataFrame,
    order_by: Sequence[Column | str],
    index_col: str,
    start: int = 1,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a consecutive row index per group, or over all rows, following `order_by`.

    Rows are range-partitioned and numbered within each partition; only the partition sizes are
    combined to compute offsets. Ties are split by source partition ID, which spreads a skewed value
    over many partitions and, unlike a random salt, is stable across task retries.
    """
    partitioned = freeze(
        df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(
            get_shuffle_partitions(df.sparkSession), *by, *order_by, "_origin"
        )
        .sortWithinPartitions(*by, *order_by)
        .drop("_origin")
        .withColumns(
            {"_range": spark_partition_id(), "_place": monotonically_increasing_id()}
        )
    )
    cumulative_window = Window.partitionBy(*by).orderBy("_range")
    offset = (
        F.sum("_rows").over(cumulative_window) - col("_rows") - col("_first") + start
    )
    offsets = (
        partitioned.groupBy(*by, "_range")
        .agg(count("*").alias("_rows"), F.min("_place").alias("_first"))
        .select(*by, "_range", offset.alias("_shift"))
    )
    # Ungrouped offsets have one row per partition; grouped ones need a size check before broadcasting.
    offsets = broadcast_if_small(offsets) if by else broadcast(offsets)
    return (
        null_safe_join(partitioned, offsets, [*by, "_range"])
        .withColumn(index_col, col("_place") + col("_shift"))
        .drop("_range", "_place", "_shift")
    )
