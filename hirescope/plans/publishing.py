"""Queries that transform job board exports into published tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, lit

from hirescope.etl import analysis_tables, dashboard, deliveries, plain_csv, warehouse
from hirescope.functions.expressions import column_named
from hirescope.operators.joins import left_join_with_indicator
from hirescope.operators.ranking import with_row_index
from hirescope.operators.skill_lists import to_long_format
from hirescope.plans import sql_terms as sql
from hirescope.reports.postings import union_sources
from hirescope.schemas import JOB_POSTINGS
from hirescope.sources.store import Store
from hirescope.sources.tables import Tables

_TOP_SKILLS = 10
_CLASH_PREFIX = "skill_"


def read_postings_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the postings CSV files into one typed table, quarantining malformed records."""
    drops = deliveries.FileDrops(
        Tables(spark, data_dir).read("csv_drops"), ["postings"]
    )
    with Store.temporary(spark, "records").update() as txn:
        records = deliveries.load_folder(txn, drops.folders["postings"], "postings")
    return drops.with_file_id(records).select("file_id", *JOB_POSTINGS.names)


def publish_analysis_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the jobs and skills tables from the CSV drops and return a summary of them."""
    tables = Tables(spark, data_dir)
    input_dirs = deliveries.FileDrops(tables.read("csv_drops")).folders
    store = Store.temporary(spark, "analysis")
    published = analysis_tables.publish_tables(
        input_dirs["postings"],
        input_dirs["skills"],
        store,
        tables.title_rules(),
        _CLASH_PREFIX,
    )
    return analysis_tables.summary(published)


def analyze_plain_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the jobs and skills tables with all source columns and return them unpivoted."""
    tables = Tables(spark, data_dir)
    drops = deliveries.FileDrops(tables.read("csv_drops"))
    store = Store.temporary(spark, "analysis")
    published = plain_csv.build_analysis_tables(
        drops.folders["postings"], drops.folders["skills"], store, tables.title_rules()
    )
    unpivoted = drops.with_file_id(plain_csv.unpivot_tables(published))
    return unpivoted.select(
        "table_name", "file_id", "record_no", "column_name", "value"
    )


def build_jobs_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write listings with their job group and processing date, quarantining invalid timestamps."""
    tables = Tables(spark, data_dir)
    with Store.temporary(spark, "jobs").update() as txn:
        return analysis_tables.write_jobs(
            txn, tables.read("job_postings"), tables.title_rules()
        )


BUILD_JOBS_TABLE_SQL = f"""
SELECT * EXCLUDE (last_processed_time, day), day AS last_processed_time
FROM (
    SELECT *, {sql.job_group("job_title")} AS job_group,
        {sql.parse_iso_date("last_processed_time")} AS day
    FROM job_postings) listings
WHERE day IS NOT NULL OR listings.last_processed_time IS NULL
"""


def build_skills_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the parsed skill lists with a 0/1 flag column for each of the top 10 skills.

    The stored columns are named after the skills. They are returned as `flag_1` to `flag_10` so
    that the output schema does not depend on the data.
    """
    raw_skills = Tables(spark, data_dir).read_spread("job_skills")
    with Store.temporary(spark, "skills").update() as txn:
        skills_table = analysis_tables.write_skills(
            txn, raw_skills, _TOP_SKILLS, _CLASH_PREFIX
        )
    flags = [
        column_named(name) for name in analysis_tables.get_flag_columns(txn).values()
    ]
    flags += [lit(0)] * (_TOP_SKILLS - len(flags))
    return skills_table.select(
        "posting_id",
        "job_skills",
        concat_ws(",", "job_skills_list").alias("job_skills_list"),
        *(flag.alias(f"flag_{rank}") for rank, flag in enumerate(flags, 1)),
    )


_FLAGS_SQL = ", ".join(
    f"coalesce(list_contains(items, best[{rank}]), false)::INT AS flag_{rank}"
    for rank in range(1, _TOP_SKILLS + 1)
)
BUILD_SKILLS_TABLE_SQL = f"""
WITH counts AS (
    SELECT skill, count(*) AS n FROM ({sql.MENTIONS}) GROUP BY ALL ORDER BY n DESC, skill LIMIT 10)
SELECT posting_id, job_skills, coalesce(array_to_string(items, ','), '') AS job_skills_list,
    {_FLAGS_SQL}
FROM (
    SELECT *, {sql.SKILL_ITEMS} AS items,
        (SELECT list(skill ORDER BY n DESC, skill) FROM counts) AS best
    FROM job_skills)
"""


def load_warehouse_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk-load both exports, rerun the load to exercise idempotency, and return control totals."""
    tables = Tables(spark, data_dir)
    store = Store.temporary(spark, "warehouse")
    load_args = (tables.folder, tables.read("job_postings"), tables.read("job_skills"))
    warehouse.bulk_load(store, *load_args)
    warehouse.bulk_load(store, *load_args)
    return warehouse.control_totals(store.latest())


LOAD_WAREHOUSE_TABLES_SQL = " UNION ALL ".join(
    f"""SELECT '{table.upper()}' AS table_name, count(*) AS row_count,
        count(DISTINCT posting_id) AS postings,
        count(DISTINCT posting_id) FILTER (posting_id NOT IN (SELECT posting_id FROM {other_table}))
            AS unmatched_postings,
        coalesce(sum(length({text_col})), 0)::BIGINT AS text_chars
    FROM {table}"""
    for table, other_table, text_col in [
        ("job_postings", "job_skills", "job_title"),
        ("job_skills", "job_postings", "job_skills"),
    ]
)


def build_dashboard_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the dashboard tables and return the fact table, with one row per listing."""
    tables = Tables(spark, data_dir)
    published = dashboard.refresh(
        tables.read("job_postings"),
        tables.read("job_skills"),
        Store.temporary(spark, "dashboard"),
        tables.title_rules(),
    )
    return published.read(dashboard.FACTS_TABLE)


BUILD_DASHBOARD_LAYER_SQL = f"""
SELECT posting_id, job_group, seniority, region, date_trunc('month', first_seen)::DATE AS month,
    count(skill)::INT AS skill_count,
    (count(*) FILTER (skill = 'python'))::INT AS has_python,
    (count(*) FILTER (skill = 'sql'))::INT AS has_sql,
    (count(*) FILTER (skill = 'aws'))::INT AS has_aws,
    (count(*) FILTER (skill = 'machine learning'))::INT AS has_machine_learning
FROM ({sql.LISTINGS}) LEFT JOIN ({sql.SKILL_SETS}) USING (posting_id) GROUP BY ALL
"""


def number_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a consecutive, 1-based index to the listing rows, ordered by `posting_id`."""
    df = (
        Tables(spark, data_dir)
        .read_spread("job_postings")
        .select("posting_id", "job_title")
    )
    return with_row_index(df, ["posting_id"], "row_index").select(
        "row_index", *df.columns
    )


NUMBER_POSTINGS_SQL = """
SELECT row_number() OVER (ORDER BY posting_id) AS row_index, posting_id, job_title FROM job_postings
"""


def explode_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the skill lists into one row per mention, each with the ID of its source row."""
    return to_long_format(Tables(spark, data_dir).read_spread("job_skills"))


EXPLODE_SKILLS_SQL = f"""
WITH numbered AS (
    SELECT row_number() OVER (ORDER BY posting_id, job_skills NULLS FIRST) - 1 AS row_id,
        posting_id, {sql.SKILL_ITEMS} AS items
    FROM job_skills)
SELECT row_id, (generate_subscripts(items, 1) - 1)::INT AS item_pos, posting_id,
    unnest(items) AS skill
FROM numbered
UNION ALL
SELECT row_id, NULL, posting_id, NULL FROM numbered WHERE len(items) = 0
"""


def join_postings_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join listing rows to skill rows on `posting_id` and add a `matched` indicator."""
    tables = Tables(spark, data_dir)
    raw_listings = tables.read("job_postings").select(
        "posting_id", "job_title", "company", "seniority", "region"
    )
    return left_join_with_indicator(
        raw_listings, tables.read("job_skills"), "posting_id", "matched"
    )


JOIN_POSTINGS_SKILLS_SQL = """
SELECT p.posting_id, job_title, company, seniority, region, job_skills,
    s.posting_id IS NOT NULL AS matched
FROM job_postings p LEFT JOIN job_skills s ON p.posting_id = s.posting_id
"""


def combine_posting_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both sources into a common schema with job groups for cross-source reporting."""
    tables = Tables(spark, data_dir)
    stored_postings = tables.read("stored_postings")
    raw_listings = tables.read("job_postings")
    return union_sources(stored_postings, raw_listings, tables.title_rules())


COMBINE_POSTING_SOURCES_SQL = f"""
SELECT 'search' AS source, stored_id AS source_id, title, {sql.job_group("title")} AS job_group,
    NULL AS company, NULL AS seniority, city, state, posted_date, employment_type
FROM stored_postings
UNION ALL
SELECT 'board', posting_id, job_title, job_group,
    company, seniority, job_location, NULL, first_seen, NULL
FROM ({sql.LISTINGS})
"""
