"""Build analysis tables from plain CSV files with arbitrary columns and no required id."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    explode,
    isnotnull,
    lit,
    map_from_arrays,
    when,
)

from hirescope.etl.analysis_tables import (
    JOBS_TABLE,
    SKILLS_TABLE,
    write_jobs,
    write_skills,
)
from hirescope.etl.deliveries import QUARANTINE_COLUMNS
from hirescope.functions.dates import ISO_ONLY, DateLayout
from hirescope.functions.expressions import array_literal, column_named
from hirescope.operators.frames import union_by_name
from hirescope.schemas import PROVENANCE
from hirescope.session import run_concurrently
from hirescope.settings import TITLE_RULES, TitleRule
from hirescope.sources.csv_records import (
    read_lines,
    get_header_names,
    assemble_records,
    extract_fields,
)
from hirescope.sources.store import PARTITION_COLUMN, Transaction, Store, Version

FLAG_PREFIX = "skill_"

# Column names reserved by the publish step. Conflicting input columns get an "_in_file" suffix.
_RESERVED_COLUMNS = {
    *PROVENANCE.names,
    "job_group",
    "invalid_time",
    "job_skills_list",
    PARTITION_COLUMN,
    "",
}


def build_analysis_tables(
    postings_path: str,
    skills_path: str,
    output: Store,
    rules: Sequence[TitleRule] = TITLE_RULES,
    layouts: Sequence[DateLayout] = ISO_ONLY,
) -> Version:
    """Overwrite the jobs and skills tables from two CSV files or directories of CSV files.

    All input columns are preserved as strings, after `source_file` and `record_no`. `layouts` are
    the accepted formats of `last_processed_time`. Records with too many fields are written to
    `jobs_quarantine` and `skills_quarantine`. See `write_jobs` for how invalid times are handled.
    """
    with output.update() as txn:

        def build_jobs() -> None:
            df = _load_valid_records(
                txn, JOBS_TABLE, postings_path, ["job_title", "last_processed_time"]
            )
            write_jobs(txn, df, rules, layouts=layouts)

        def build_skills() -> None:
            df = _load_valid_records(txn, SKILLS_TABLE, skills_path, ["job_skills"])
            write_skills(txn, df, prefix=FLAG_PREFIX, prefix_all=True)

        run_concurrently(output.spark, build_jobs, build_skills)
    return output.latest()


def unpivot_tables(version: Version) -> DataFrame:
    """Unpivot both tables to a common long format, with one string row per non-null cell."""

    def unpivot(table: str) -> DataFrame:
        df = version.read(table)
        names = [name for name in df.columns if name not in PROVENANCE.names]
        values = (
            when(c.isNotNull(), concat_ws(",", c)) for c in map(column_named, names)
        )
        entries = explode(map_from_arrays(array_literal(names), array(*values)))
        return df.select(
            lit(table).alias("table_name"),
            *PROVENANCE.names,
            entries.alias("column_name", "value"),
        )

    return union_by_name(unpivot(JOBS_TABLE), unpivot(SKILLS_TABLE)).where(
        isnotnull("value")
    )


def _load_valid_records(
    txn: Transaction, table: str, path: str, required: Sequence[str]
) -> DataFrame:
    """Return well-formed records and quarantine the rest. Missing `required` columns are null."""
    records = assemble_records(read_lines(txn.spark.read, path))
    names = list(dict.fromkeys([*get_header_names(records), *required]))
    parsed = extract_fields(records, names).where(col("record_no") > 0)
    rejected = parsed.where("too_wide").withColumn("reason", lit("too_many_fields"))
    txn.replace(f"{table}_quarantine", rejected.select(*QUARANTINE_COLUMNS))
    output_names = (
        f"{name}_in_file" if name in _RESERVED_COLUMNS else name for name in names
    )
    columns = (
        col("cells")[index].alias(name) for index, name in enumerate(output_names)
    )
    return parsed.where(~col("too_wide")).select(*PROVENANCE.names, *columns)
