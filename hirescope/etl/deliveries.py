"""Parse the job board's CSV deliveries into typed rows and quarantine invalid records."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    monotonically_increasing_id,
    regexp_extract,
    shiftleft,
    when,
)
from pyspark.sql.types import DateType, LongType, StructField

from hirescope.functions.dates import parse_iso_date
from hirescope.operators.frames import union_by_name
from hirescope.operators.partitioning import broadcast_if_small
from hirescope.schemas import JOB_POSTINGS, JOB_SKILLS
from hirescope.scratch import freeze, create_scratch_dir
from hirescope.session import get_shuffle_partitions
from hirescope.sources.csv_records import read_lines, assemble_records, extract_fields
from hirescope.sources.store import Transaction

DATASETS = {"postings": JOB_POSTINGS, "skills": JOB_SKILLS}
QUARANTINE_COLUMNS = ("source_file", "record_no", "reason", "record")


class FileDrops:
    """Write a table of `file_id`, `dataset` and `content` as files in the scratch directory.

    `folders` maps each dataset to its directory. Within a directory, the natural sort order of the
    file names matches `file_id` order.
    """

    def __init__(self, drops_df: DataFrame, datasets: Iterable[str] = DATASETS):
        spark = drops_df.sparkSession
        self.folders = {}
        id_lookups = []
        root = create_scratch_dir(spark, "drops")
        for dataset in datasets:
            files_df = freeze(
                drops_df.where(col("dataset") == dataset)
                .repartitionByRange(get_shuffle_partitions(spark), "file_id")
                .sortWithinPartitions("file_id")
                .withColumn("place", monotonically_increasing_id())
            )
            self.folders[dataset] = f"{root}/{dataset}"
            files_df.select("content").write.option("maxRecordsPerFile", 1).text(
                self.folders[dataset]
            )
            id_lookups.append(files_df.select("dataset", "place", "file_id"))
        self._ids = union_by_name(*id_lookups).toDF("_dataset", "_place", "file_id")

    def with_file_id(self, df: DataFrame) -> DataFrame:
        """Add `file_id`, looked up by the partition ID and row index encoded in `source_file`."""
        path_pattern = r"/([^/]+)/part-([0-9]+)-[^/]+-c([0-9]+)\.txt\z"
        dataset, partition_id, row_index = (
            regexp_extract("source_file", path_pattern, group) for group in (1, 2, 3)
        )
        join_keys = {
            "_dataset": dataset,
            "_place": shiftleft(partition_id.cast("long"), 33) + row_index.cast("long"),
        }
        return (
            df.withColumns(join_keys)
            .join(broadcast_if_small(self._ids), list(join_keys))
            .drop(*join_keys)
        )


def parse_records(records_df: DataFrame, dataset: str) -> DataFrame:
    """Parse `assemble_records` output into the dataset's schema, with `QUARANTINE_COLUMNS` first.

    `reason` holds the rejection reason and is null for valid records. Record 0 of each file is
    its header. Only headers and rejected records keep their raw text.
    """
    typed_cols = {
        field.name: _cast_field(col("cells")[index], field)
        for index, field in enumerate(DATASETS[dataset])
    }
    reason = (
        when(col("record_no") == 0, "header")
        .when(col("too_wide"), "too_many_fields")
        .when(isnull("posting_id"), "bad_posting_id")
    )
    return (
        extract_fields(records_df, list(typed_cols))
        .withColumns(typed_cols)
        .withColumn("reason", reason)
        .withColumn("record", when(isnotnull("reason"), col("record")))
        .select(*QUARANTINE_COLUMNS, *typed_cols)
    )


def destination_table(
    valid_table: Column | str, quarantine_table: str, headers_table: str
) -> Column:
    """Return an expression for the destination table of each `parse_records` row."""
    reason = col("reason")
    return (
        when(reason.isNull(), valid_table)
        .when(reason == "header", headers_table)
        .otherwise(quarantine_table)
    )


def load_folder(txn: Transaction, input_dir: str, dataset: str) -> DataFrame:
    """Read a dataset's files once and write its valid records, quarantined records and headers.

    Returns the valid records, each with its `source_file`.
    """
    valid_table, quarantine_table, headers_table = (
        f"{dataset}_{suffix}" for suffix in ("records", "quarantine", "headers")
    )
    written_tables = txn.route(
        parse_records(assemble_records(read_lines(txn.spark.read, input_dir)), dataset),
        destination_table(valid_table, quarantine_table, headers_table),
        {
            valid_table: ["source_file", *DATASETS[dataset].names],
            quarantine_table: QUARANTINE_COLUMNS,
            headers_table: ["source_file", "record"],
        },
    )
    return written_tables[valid_table]


def _cast_field(raw_value: Column, field: StructField) -> Column:
    if isinstance(field.dataType, LongType):
        return when(raw_value.rlike(r"\A[0-9]{1,18}\z"), raw_value.try_cast("long"))
    if isinstance(field.dataType, DateType):
        return parse_iso_date(raw_value)
    return raw_value
