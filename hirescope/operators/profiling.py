"""Single-pass data profiling."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    count,
    count_if,
    explode,
    inline,
    lit,
    map_from_arrays,
    struct,
    try_divide,
)
from pyspark.sql.types import StructField

from hirescope.functions.expressions import array_literal, column_named


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its data type, null statistics and the table's dimensions."""

    def profile_field(field: StructField) -> Column:
        row_count = count("*")
        non_null_count = count(column_named(field.name))
        return struct(
            lit(field.name).alias("column_name"),
            lit(field.dataType.simpleString()).alias("data_type"),
            row_count.alias("row_count"),
            lit(len(df.columns)).alias("column_count"),
            non_null_count.alias("non_null"),
            try_divide(row_count - non_null_count, row_count).alias("null_ratio"),
        )

    return df.agg(array(*map(profile_field, df.schema)).alias("columns")).select(
        inline("columns")
    )


def count_by_condition(df: DataFrame, conditions: Mapping[str, Column]) -> DataFrame:
    """Return each condition's `name`, its number of matching `rows` and their `share` of the total."""
    counts = array(*map(count_if, conditions.values())).cast("array<bigint>")
    totals = df.agg(
        map_from_arrays(array_literal(conditions), counts).alias("counts"),
        count("*").alias("total"),
    )
    return totals.select(explode("counts").alias("name", "rows"), "total").select(
        "name", "rows", try_divide("rows", "total").alias("share")
    )
