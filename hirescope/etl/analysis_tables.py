"""The two tables that analysts work with: classified jobs and flagged skills."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    isnull,
    lit,
    map_from_arrays,
    when,
)

from hirescope.etl.deliveries import load_folder
from hirescope.functions.dates import (
    ISO_ONLY,
    DateLayout,
    to_date_or_null,
    to_date_strict,
)
from hirescope.functions.expressions import array_literal, column_named
from hirescope.functions.skills import parse_skill_list
from hirescope.operators.joins import with_group_total
from hirescope.operators.skill_lists import one_hot_encode, top_skills
from hirescope.operators.titles import with_job_group
from hirescope.session import run_concurrently
from hirescope.settings import TITLE_RULES, TitleRule
from hirescope.sources.store import Transaction, Store, Version

JOBS_TABLE = "jobs"
INVALID_TIMES_TABLE = "jobs_invalid_times"
SKILLS_TABLE = "skills"

_TIME_COLUMN = "last_processed_time"
_FLAGS_METADATA_KEY = "skill_flag_columns"


def write_jobs(
    draft: Transaction,
    listing_rows: DataFrame,
    rules: Sequence[TitleRule] = TITLE_RULES,
    strict: bool = False,
    layouts: Sequence[DateLayout] = ISO_ONLY,
) -> DataFrame:
    """Store and return the listings with their `job_group` and, last, the day of processing.

    A row whose time cannot be read goes to the table `INVALID_TIMES`, or fails the job if `strict`.
    """
    unchanged = [name for name in listing_rows.columns if name != _TIME_COLUMN]
    day = (to_date_strict if strict else to_date_or_null)(col(_TIME_COLUMN), layouts)
    rows = with_job_group(listing_rows, "job_title", rules).select(
        *map(column_named, unchanged),
        "job_group",
        when(day.isNull(), col(_TIME_COLUMN)).alias("invalid_time"),
        day.alias(_TIME_COLUMN),
    )
    written = draft.route(
        rows,
        when(isnull("invalid_time"), JOBS_TABLE).otherwise(INVALID_TIMES_TABLE),
        {
            JOBS_TABLE: [*unchanged, "job_group", _TIME_COLUMN],
            INVALID_TIMES_TABLE: [*unchanged, "invalid_time"],
        },
    )
    return written[JOBS_TABLE]


def write_skills(
    draft: Transaction,
    skill_rows: DataFrame,
    k: int = 10,
    prefix: str | None = None,
    prefix_all: bool = False,
) -> DataFrame:
    """Store and return the skills rows with `job_skills_list` and a flag for each top skill.

    The flags come last, in rank order, and are named as `one_hot` describes.
    """
    skills = top_skills(skill_rows, k)
    listed = skill_rows.withColumn(
        "job_skills_list", parse_skill_list(col("job_skills"))
    )
    flagged = one_hot_encode(listed, "job_skills_list", skills, prefix, prefix_all)
    draft.notes[_FLAGS_METADATA_KEY] = dict(
        zip(skills, flagged.columns[-len(skills) :])
    )
    return draft.replace(SKILLS_TABLE, flagged)


def get_flag_columns(version: Version) -> dict[str, str]:
    """The top skills of a stored skills table, in rank order, each with its column."""
    return version.notes[_FLAGS_METADATA_KEY]


def publish_tables(
    postings_folder: str,
    skills_folder: str,
    output: Store,
    rules: Sequence[TitleRule] = TITLE_RULES,
    prefix: str | None = None,
    strict: bool = False,
) -> Version:
    """Build both tables from delivered CSV files and replace them together."""
    with output.update() as draft:

        def records(folder: str, dataset: str) -> DataFrame:
            return load_folder(draft, folder, dataset).drop("source_file")

        run_concurrently(
            output.spark,
            lambda: write_jobs(
                draft, records(postings_folder, "postings"), rules, strict
            ),
            lambda: write_skills(
                draft, records(skills_folder, "skills"), prefix=prefix
            ),
        )
    return output.latest()


def summary(published: Version) -> DataFrame:
    """The rows per role group and per top skill, each beside the size of its table."""
    groups = published.read(JOBS_TABLE).groupBy(col("job_group").alias("label"))
    jobs = with_group_total(
        groups.agg(count("*").alias("label_rows")), "label_rows", [], "table_rows"
    )

    flags = get_flag_columns(published)
    flagged = array(*(F.sum(column_named(name)) for name in flags.values())).cast(
        "array<bigint>"
    )
    skills = (
        published.read(SKILLS_TABLE)
        .agg(
            map_from_arrays(array_literal(flags), flagged).alias("flagged"),
            count("*").alias("table_rows"),
        )
        .select(explode("flagged").alias("label", "label_rows"), "table_rows")
    )
    return jobs.select(lit(JOBS_TABLE).alias("table_name"), "*").unionByName(
        skills.withColumn("table_name", lit(SKILLS_TABLE))
    )
