"""Helpers for passing text batches and models to functions that run on executors."""

from __future__ import annotations

import os
import pickle
from collections.abc import Callable, Iterable, Iterator
from itertools import islice
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, coalesce, inline, lit

from hirescope.functions.expressions import column_named
from hirescope.llm.arrays import slice_by_budget

# Maximum bytes of text processed at a time. A longer text gets a slice of its own.
SLICE_BYTES = 2**19

_BATCH_ROWS = 500


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    return slice_by_budget(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1, max_bytes
    )


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds a bounded amount of `text`."""
    for batch in batches:
        for row_slice in text_slices(batch["text"]):
            yield batch[row_slice]


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in slice_batches(batches):
        yield from batch.to_pylist()


def rows_to_batches(
    rows: Iterator[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    while batch_rows := list(islice(rows, _BATCH_ROWS)):
        yield pa.record_batch(list(zip(*batch_rows)), schema)


def map_texts(
    func: Callable[[pa.Array], pa.Array], text: Column, result_type: str
) -> Column:
    """Apply `func` to size-bounded slices of a text column, treating nulls as empty strings."""

    @arrow_udf(result_type)
    def map_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in text_slices(texts):
                yield func(texts[row_slice])

    return map_slices(coalesce(text, lit("")))


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, evaluating the struct only once per row."""
    field_names = df.select(struct_col).schema[0].dataType.names
    return df.select(
        *map(column_named, df.drop(*field_names).columns), inline(array(struct_col))
    )


def broadcast_model(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast an object of bounded size, using cloudpickle to include its class definition."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(model))


def tokenizer_path(name: str) -> str:
    """Return the path of a vocabulary under the TOKENIZER_DIR environment variable's directory."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class _CloudpickleWrapper:
    def __init__(self, model: Any):
        self.model = model

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.model),)
