"""Helpers for building test tables and comparing results."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, raise_error, when
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from hirescope.schemas import TABLE_SCHEMAS


def make_arrow_table(
    rows: Iterable[Mapping | Sequence], schema: StructType
) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Missing dict keys become null."""
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[Mapping | Sequence], schema: StructType | str
):
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, struct_type), struct_type)


def evaluate_column_function(
    spark: SparkSession, function: Callable[[Column], Column], texts: Iterable
) -> list:
    """Apply a column function to each text and return the results in input order."""
    rows = (
        make_df(spark, zip(texts), "text string")
        .select(function(col("text")))
        .collect()
    )
    return [value for (value,) in rows]


def write_tables(directory: Path, **tables: Iterable[Mapping | Sequence]) -> str:
    """Write every input table as Parquet and return the directory. Omitted tables are empty."""
    directory.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            directory / f"{name}.parquet",
        )
    return str(directory)


def read_rows(directory: Path | str, table: str) -> list[dict]:
    return pq.read_table(f"{directory}/{table}.parquet").to_pylist()


def run_sql(query: str, directory: Path | str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_path in Path(directory).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        return connection.sql(query).to_arrow_table()


def to_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    actual_rows = sorted(
        to_tuples(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected_rows = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(actual: DataFrame, query: str, directory: Path | str) -> None:
    expected = run_sql(query, directory)
    assert (
        actual.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    assert_rows(actual, to_tuples(expected))


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the output of `df.explain(mode)` as a string."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), mode
    )


def inject_failure(df: DataFrame, column: str, condition: Column) -> DataFrame:
    """Return `df` with `column` set to fail the job when evaluated on rows matching `condition`."""
    error = raise_error("disk on fire")
    return df.withColumn(column, when(condition, error).otherwise(col(column)))


def _sort_key(row: Sequence) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [value for value in row if isinstance(value, float)]


def _values_match(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other
