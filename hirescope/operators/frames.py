"""Helpers for creating, unioning and normalising DataFrames."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, inline, lit
from pyspark.sql.types import ArrayType, StructType


def literal_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a small DataFrame of literal rows, such as settings, without starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    rows_json = json.dumps([dict(zip(struct_type.names, row)) for row in rows])
    return spark.range(0, 1, 1, 1).select(
        inline(from_json(lit(rows_json), ArrayType(struct_type)))
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimiser can prune from joins and unions."""
    null_cols = (lit(None).cast(field.dataType).alias(field.name) for field in schema)
    return spark.range(1).select(*null_cols).limit(0)


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Strip and lower-case every column name."""
    return df.toDF(*(name.strip().lower() for name in df.columns))


def conform_to_schema(
    df: DataFrame, schema: StructType, keep_extra_cols: bool = False
) -> DataFrame:
    """Reorder and cast columns to `schema`, matching by normalised name; missing ones are null."""
    padded = union_by_name(
        create_empty_df(df.sparkSession, schema), normalize_column_names(df)
    )
    extra_cols = [
        name for name in padded.columns if keep_extra_cols and name not in schema.names
    ]
    return padded.select(
        *(col(field.name).cast(field.dataType) for field in schema), *extra_cols
    )
