"""Parallel, line-based parsing of CSV files with differing headers.

Spark's CSV reader cannot split multiline files across tasks, maps columns by position, and cannot
distinguish an empty trailing field from a missing one. This module reads each file block as lines
instead. A block may start inside a quoted field, so records are counted speculatively for both
starting states, and per-block aggregates then resolve the actual state.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode_outer,
    get,
    last,
    length,
    lit,
    lower,
    max_by,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    replace,
    rtrim,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from hirescope.functions.expressions import array_literal
from hirescope.functions.text import strip
from hirescope.operators.partitioning import broadcast_if_small, prepare_lookup
from hirescope.scratch import freeze, materialize_as_table
from hirescope.session import get_shuffle_partitions
from hirescope.sources.csv_files import nullify_missing

# Only a leading quote starts a quoted field; quotes elsewhere in an unquoted field are literal.
_OPEN_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:{_OPEN_QUOTED_FIELD_PATTERN}"|(?!"))[^,]*+'
_ENDS_IN_QUOTES_PATTERN = rf"\A(?:{_FIELD_PATTERN},)*+{_OPEN_QUOTED_FIELD_PATTERN}\z"

_BLOCK_KEY = ["source_file", "block"]


def read_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read each `line` under `path`, with its `source_file` and the offset of its file `block`."""
    return reader.text(path, lineSep="\n", recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("source_file"),
        col("_metadata.file_block_start").alias("block"),
        col("value").alias("line"),
    )


def assemble_records(lines_df: DataFrame) -> DataFrame:
    """Assemble `read_lines` output, still in read order, into `record` and per-file `record_no`.

    Record 0 of every file is its header, even if empty. Other blank lines are skipped, and any
    additional file-level columns are passed through.
    """
    file_cols = lines_df.drop("block", "line").columns
    counted_df = materialize_as_table(
        _with_speculative_record_counts(lines_df), "lines"
    )
    blocks_df = freeze(_resolve_block_states(counted_df, file_cols))
    numbered_df = counted_df.join(
        broadcast_if_small(blocks_df.select(*_BLOCK_KEY, "inside", "earlier")),
        _BLOCK_KEY,
    )
    numbered_df = numbered_df.withColumn(
        "record_no", col("earlier") + _num_records_started() - 1
    )

    is_multiline = _starts_in_quotes(col("inside")) | col("opens")
    sorted_lines = sort_array(collect_list(struct("block", "place", "line")))["line"]
    single_line_df = numbered_df.where(_is_non_empty_line() & ~is_multiline).select(
        *file_cols, "record_no", "line"
    )
    multiline_df = (
        numbered_df.where(is_multiline)
        .groupBy(*file_cols, "record_no")
        .agg(array_join(sorted_lines, "\n"))
    )
    empty_headers_df = blocks_df.where("records = 0 AND block = 0").select(
        *file_cols, lit(0), lit("")
    )
    record = rtrim("line", lit("\r")).alias("record")
    return (
        single_line_df.union(multiline_df)
        .union(empty_headers_df)
        .select(*file_cols, "record_no", record)
    )


def get_header_names(records_df: DataFrame) -> list[str]:
    """Return the trimmed, lowercase header names in `assemble_records` output, leftmost first."""
    names_df = _parse_headers(records_df).select(
        posexplode("header").alias("place", "name")
    )
    min_positions_df = (
        names_df.groupBy("name")
        .agg(F.min("place").alias("place"))
        .select("place", "name")
    )
    return [name for _, name in sorted(min_positions_df.collect())]


def extract_fields(records_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add `cells`, the values of `columns` per each file's header, and a `too_wide` flag."""
    positions = transform(
        array_literal(columns), lambda name: array_position("header", name) - 1
    )
    layouts_df = _parse_headers(records_df).select(
        "source_file",
        positions.cast("array<int>").alias("places"),
        size("header").alias("width"),
    )
    # Wrap the split in a generator so that predicate pushdown does not repeat it in every filter.
    all_fields = explode_outer(array(_split_fields(col("record"))))
    selected_fields = transform(
        "places", lambda pos: nullify_missing(get("written", pos))
    )
    return (
        records_df.join(prepare_lookup(layouts_df), "source_file")
        .withColumn("written", all_fields)
        .withColumns(
            {"too_wide": size("written") > col("width"), "cells": selected_fields}
        )
        .select(*records_df.columns, "too_wide", "cells")
    )


def _with_speculative_record_counts(lines_df: DataFrame) -> DataFrame:
    """Add running record counts, `if_outside` and `if_inside`, for each initial quote state."""
    line = col("line")
    block_window = Window.partitionBy(*_BLOCK_KEY).orderBy("place")
    line_attributes = {
        "place": monotonically_increasing_id(),
        "opens": line.contains('"') & line.rlike(_ENDS_IN_QUOTES_PATTERN),
        "stays": ~line.contains('"')
        | concat(lit('"'), line).rlike(_ENDS_IN_QUOTES_PATTERN),
    }
    partitioned_df = lines_df.withColumns(line_attributes).repartition(
        get_shuffle_partitions(lines_df.sparkSession), *_BLOCK_KEY
    )
    counts = {
        name: count_if(_is_non_empty_line() & ~_starts_in_quotes(in_quotes)).over(
            block_window
        )
        for name, in_quotes in {"if_outside": False, "if_inside": True}.items()
    }
    return _propagate_quote_state(partitioned_df, block_window).withColumns(counts)


def _resolve_block_states(counted_df: DataFrame, file_cols: Sequence[str]) -> DataFrame:
    """Return each block's quote state (`inside`), offset (`earlier`) and file total (`records`)."""
    blocks_df = counted_df.groupBy(*file_cols, "block").agg(
        max_by(_ends_in_quotes(False), "place").alias("opens"),
        max_by(_ends_in_quotes(True), "place").alias("stays"),
        F.max("if_outside").alias("if_outside"),
        F.max("if_inside").alias("if_inside"),
    )
    file_window = Window.partitionBy("source_file")
    num_started = _num_records_started()
    return (
        _propagate_quote_state(blocks_df, file_window.orderBy("block"))
        .withColumn("inside", _starts_in_quotes(False))
        .withColumn(
            "earlier",
            F.sum(num_started).over(file_window.orderBy("block")) - num_started,
        )
        .withColumn("records", F.sum(num_started).over(file_window))
    )


def _propagate_quote_state(segments_df: DataFrame, window: WindowSpec) -> DataFrame:
    """Add the columns that `_starts_in_quotes` needs to consecutive segments (lines or blocks).

    A segment ends in quotes if it starts outside and `opens`, or starts inside and `stays`. Each
    segment therefore preserves the quote state, toggles it, or resets it to a fixed value.
    """
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    opens, stays = col("opens"), col("stays")
    fixed = last(when(opens == stays, opens != col("flipped")), ignorenulls=True)
    flipped = count_if(opens & ~stays).over(preceding_window) % 2 == 1
    return segments_df.withColumn("flipped", flipped).withColumn(
        "fixed", fixed.over(preceding_window)
    )


def _starts_in_quotes(initially_in_quotes: Column | bool) -> Column:
    return coalesce("fixed", lit(initially_in_quotes)) != col("flipped")


def _ends_in_quotes(initially_in_quotes: bool) -> Column:
    return when(_starts_in_quotes(initially_in_quotes), col("stays")).otherwise(
        col("opens")
    )


def _num_records_started() -> Column:
    return when(col("inside"), col("if_inside")).otherwise(col("if_outside"))


def _is_non_empty_line() -> Column:
    return ~col("line").isin("", "\r")


def _parse_headers(records_df: DataFrame) -> DataFrame:
    names = transform(_split_fields(col("record")), lambda name: lower(strip(name)))
    return records_df.where(col("record_no") == 0).select(
        "source_file", names.alias("header")
    )


def _split_fields(record: Column) -> Column:
    raw_fields = regexp_extract_all(
        concat(record, lit(",")), lit(f"({_FIELD_PATTERN}|[^,]*+),"), 1
    )
    unquoted = transform(raw_fields, _unquote)
    return when(record.contains('"'), unquoted).otherwise(split(record, ","))


def _unquote(cell: Column) -> Column:
    unescaped = replace(substr(cell, lit(2), length(cell) - 2), lit('""'), lit('"'))
    return when(cell.startswith('"') & cell.endswith('"'), unescaped).otherwise(cell)
