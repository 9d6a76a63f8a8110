"""Joins for nullable or skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` using null-safe equality, keeping the key columns from `left`."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def left_join_with_indicator(
    left: DataFrame, right: DataFrame, key: str, indicator_col: str
) -> DataFrame:
    """Left join and add a boolean column indicating whether each row matched.

    Spark can split a skewed key on either side of an inner join, but only on the left of a left
    join. Matched rows therefore come from an inner join, and unmatched rows from an anti join
    against the distinct keys.
    """
    matched = left.join(right, key).withColumn(indicator_col, lit(True))
    unmatched = left.join(right.select(key).distinct(), key, "left_anti")
    return matched.unionByName(
        unmatched.withColumn(indicator_col, lit(False)), allowMissingColumns=True
    )


def with_group_total(
    df: DataFrame, value_col: str, by: Sequence[str], output_col: str
) -> DataFrame:
    """Add the sum of `value_col` over each group, or over all rows if `by` is empty.

    Aggregates and joins the totals back, because a window would shuffle a whole group to one task.
    """
    if not by:
        return df.withColumn(output_col, df.agg(F.sum(value_col)).scalar())
    return null_safe_join(
        df, df.groupBy(*by).agg(F.sum(value_col).alias(output_col)), by
    )


def with_group_share(
    df: DataFrame, value_col: str, by: Sequence[str], output_col: str = "share"
) -> DataFrame:
    """Add each row's `value_col` as a fraction of its group total."""
    with_total = with_group_total(df, value_col, by, "_total")
    return with_total.withColumn(output_col, try_divide(value_col, "_total")).select(
        *df.columns, output_col
    )
