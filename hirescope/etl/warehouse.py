"""The two warehouse tables, and bulk loading of job board exports into them.

CSV deliveries are loaded into the same tables. Their rows record their source in the `PROVENANCE`
columns, which are null for bulk-loaded rows.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    length,
    lit,
    struct,
)
from pyspark.sql.types import StructType

from hirescope import schemas
from hirescope.operators.frames import conform_to_schema, create_empty_df, union_by_name
from hirescope.session import run_concurrently
from hirescope.sources.store import Transaction, Store, Version

LISTINGS_TABLE = "JOB_POSTINGS"
SKILLS = "JOB_SKILLS"

_EXPORT_SCHEMAS = {LISTINGS_TABLE: schemas.JOB_POSTINGS, SKILLS: schemas.JOB_SKILLS}
SCHEMAS = {
    table: StructType([*schema, *schemas.PROVENANCE])
    for table, schema in _EXPORT_SCHEMAS.items()
}

_MAIN_TEXT_COLUMNS = {LISTINGS_TABLE: "job_title", SKILLS: "job_skills"}
_LOADS_METADATA_KEY = "loads"


def read_table(
    warehouse: Version, table: str, parts: Collection[str] | None = None
) -> DataFrame:
    """Read a warehouse table or selected parts of it; empty if nothing has been loaded yet."""
    if table not in warehouse:
        return create_empty_df(warehouse.spark, SCHEMAS[table])
    return warehouse.read(table, parts)


def bulk_load(
    warehouse: Store, load_id: str, listings_df: DataFrame, skills_df: DataFrame
) -> bool:
    """Append to both tables atomically. Returns False if `load_id` was already loaded."""
    if load_id in warehouse.latest().notes.get(_LOADS_METADATA_KEY, {}):
        return False
    sources = {LISTINGS_TABLE: listings_df, SKILLS: skills_df}
    for table, df in sources.items():
        schemas.require_columns(
            df.schema, _EXPORT_SCHEMAS[table], f"Rows for {table}", exact=True
        )
    with warehouse.update() as draft:
        append_tasks = (
            partial(_append_and_count, draft, table, df)
            for table, df in sources.items()
        )
        counts = run_concurrently(warehouse.spark, *append_tasks)
        draft.notes.setdefault(_LOADS_METADATA_KEY, {})[load_id] = dict(
            zip(sources, counts)
        )
    return True


def control_totals(warehouse: Version) -> DataFrame:
    """Count each table's rows, distinct ids, ids missing from the other, and text characters."""
    text_lengths = union_by_name(
        *(
            warehouse.read(table).select(
                "posting_id", coalesce(length(text_column), lit(0)).alias(table)
            )
            for table, text_column in _MAIN_TEXT_COLUMNS.items()
        )
    )
    posting_stats = text_lengths.groupBy("posting_id").agg(
        *(
            struct(count(table).alias("rows"), F.sum(table).alias("chars")).alias(table)
            for table in _MAIN_TEXT_COLUMNS
        )
    )

    def aggregate_totals(table: str, other_table: str) -> Column:
        is_present = col(table)["rows"] > 0
        return struct(
            lit(table).alias("table_name"),
            coalesce(F.sum(col(table)["rows"]), lit(0)).alias("row_count"),
            count_if(is_present).alias("postings"),
            count_if(is_present & (col(other_table)["rows"] == 0)).alias(
                "unmatched_postings"
            ),
            coalesce(F.sum(col(table)["chars"]), lit(0)).alias("text_chars"),
        )

    totals = array(
        aggregate_totals(LISTINGS_TABLE, SKILLS),
        aggregate_totals(SKILLS, LISTINGS_TABLE),
    )
    return posting_stats.agg(totals.alias("tables")).select(inline("tables"))


def _append_and_count(draft: Transaction, table: str, rows: DataFrame) -> int:
    written_count = draft.append(table, conform_to_schema(rows, SCHEMAS[table])).count()
    source_count = rows.count()
    if written_count != source_count:
        raise RuntimeError(
            f"{table} received {written_count} of {source_count} rows; nothing was loaded"
        )
    return written_count
