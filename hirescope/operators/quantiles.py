"""Exact order statistics for groups of any size.

Spark's `percentile` and `cume_dist` process a whole group in one task. This module first counts rows
per distinct value. Cumulative counts are then computed in parallel within value buckets and offset
by the totals of the preceding buckets.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, try_divide, when

from hirescope.operators.joins import null_safe_join

# For amounts with half-cent precision, a bucket this wide holds at most a million distinct values.
BUCKET_WIDTH = 5_000.0


def cumulative_counts(
    df: DataFrame,
    by: Sequence[str],
    value_col: str,
    weight_col: str | None = None,
    band_width: float = BUCKET_WIDTH,
) -> DataFrame:
    """Return one row per group and distinct value, with `rows`, `rows_upto` and `group_rows`.

    `rows_upto` counts the group's rows with a value less than or equal to this one, and `group_rows`
    counts all its non-null values. Nulls get their own row but are excluded from both counts.
    `weight_col` holds the number of rows that each input row represents.
    """
    counts = (
        df.groupBy(*by, value_col)
        .agg((F.sum(weight_col) if weight_col else count("*")).alias("rows"))
        .withColumn("_band", floor(col(value_col) / band_width))
    )
    non_null_count = F.sum(when(col(value_col).isNotNull(), col("rows")).otherwise(0))
    group_window = Window.partitionBy(*by)
    buckets = counts.groupBy(*by, "_band").agg(non_null_count.alias("_size"))
    buckets = buckets.select(
        *by,
        "_band",
        (F.sum("_size").over(group_window.orderBy("_band")) - col("_size")).alias(
            "_below"
        ),
        F.sum("_size").over(group_window).alias("group_rows"),
    )
    running_count = non_null_count.over(
        Window.partitionBy(*by, "_band").orderBy(value_col)
    )
    return null_safe_join(
        counts.withColumn("_in_band", running_count), buckets, [*by, "_band"]
    ).select(
        *by,
        value_col,
        "rows",
        (col("_below") + col("_in_band")).alias("rows_upto"),
        "group_rows",
    )


def describe_by_group(
    df: DataFrame,
    by: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    band_width: float = BUCKET_WIDTH,
) -> DataFrame:
    """Compute `rows`, `valued_rows`, `minimum`, `maximum`, `mean` and the named quantiles per group.

    A quantile that falls between two rows is interpolated linearly.
    """

    def value_at(position: Column) -> Column:
        return F.min(when(col("rows_upto") > position, col(value_col)))

    def quantile(probability: float) -> Column:
        position = (col("group_rows") - 1) * probability
        lower = value_at(floor(position))
        upper = value_at(ceil(position))
        return lower + F.max(position - floor(position)) * (upper - lower)

    return (
        cumulative_counts(df, by, value_col, band_width=band_width)
        .groupBy(*by)
        .agg(
            F.sum("rows").alias("rows"),
            F.max("group_rows").alias("valued_rows"),
            F.min(value_col).alias("minimum"),
            F.max(value_col).alias("maximum"),
            try_divide(F.sum(col(value_col) * col("rows")), F.max("group_rows")).alias(
                "mean"
            ),
            *(
                quantile(probability).alias(name)
                for name, probability in quantiles.items()
            ),
        )
    )
