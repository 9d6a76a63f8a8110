"""Read and write CSV files with a header, doubled-quote escaping and multiline quoted fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, count, lit, to_json, when
from pyspark.sql.types import AtomicType, StructType

from hirescope.functions.expressions import column_named
from hirescope.sources.files import HadoopPath

# Strings that spreadsheets and export tools use to represent null.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
)

# Without `charToEscapeQuoteEscaping`, the reader defaults it to NUL and drops that character.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "encoding": "UTF-8",
}
_INFERRED_TYPES = ("bigint", "double")


def write_csv(df: DataFrame, path: str) -> None:
    """Export `df` to a directory of CSV files, serializing arrays and structs as JSON.

    The output is staged and replaces a previous export only once complete. The previous export is
    kept in a hidden sibling directory. Raises `FileExistsError` if `path` contains other files.
    """
    target = HadoopPath(df.sparkSession, path)
    unexpected_files = [name for name in target.names() if not _is_export_file(name)]
    if unexpected_files:
        raise FileExistsError(
            f"{path} is not a CSV export: it holds {unexpected_files[0]}"
        )

    nested_cols = [
        field.name for field in df.schema if not isinstance(field.dataType, AtomicType)
    ]
    serialized_df = df.withColumns(
        {name: to_json(column_named(name)) for name in nested_cols}
    )
    staging_path = target.hidden_sibling("pending")
    serialized_df.write.options(**_CSV_OPTIONS).csv(
        str(staging_path),
        quoteAll=True,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    if target.exists():
        target.move_to(target.hidden_sibling("previous"))
    staging_path.move_to(target)


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a `write_csv` export. All values round-trip, except that empty strings become null."""
    return spark.read.options(**_CSV_OPTIONS).csv(
        path, schema, multiLine=True, lineSep="\n", mode="FAILFAST", enforceSchema=False
    )


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read third-party CSV files with a common header, treating `NULL_TOKENS` as null.

    Without a schema, a column is inferred as numeric if all its values are, and string otherwise.
    """
    raw_df = spark.read.options(**_CSV_OPTIONS).csv(path, multiLine=True)
    cleaned_df = raw_df.withColumns(
        {name: nullify_missing(column_named(name)) for name in raw_df.columns}
    )
    types = (
        {field.name: field.dataType for field in schema}
        if schema
        else _infer_types(cleaned_df)
    )
    return cleaned_df.select(
        *(column_named(name).cast(dtype) for name, dtype in types.items())
    )


def nullify_missing(col: Column) -> Column:
    """Replace values in `NULL_TOKENS` with null."""
    return when(~col.isin(*NULL_TOKENS), col)


def _infer_types(df: DataFrame) -> dict[str, str]:
    def infer_narrowest_type(name: str) -> Column:
        col = column_named(name)
        castable_types = (
            when(count(col.try_cast(dtype)) == count(col), dtype)
            for dtype in _INFERRED_TYPES
        )
        return coalesce(when(count(col) > 0, coalesce(*castable_types)), lit("string"))

    return dict(zip(df.columns, df.agg(*map(infer_narrowest_type, df.columns)).first()))


def _is_export_file(name: str) -> bool:
    return name.startswith(("_", ".part-", "._")) or (
        name.startswith("part-") and ".csv" in name
    )
