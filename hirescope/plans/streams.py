"""Queries that run a streaming job over all available input files and return its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirescope.etl import deliveries, live_figures, postings_table, warehouse
from hirescope.plans import sql_terms as sql
from hirescope.plans.loading import MERGED_PAGES_SQL
from hirescope.plans.skills import SKILL_MENTION_COUNTS_SQL, SKILLS_BY_ROLE_SQL
from hirescope.schemas import POSTING_COLUMNS
from hirescope.sources.store import Store
from hirescope.sources.tables import Tables
from hirescope.streaming import board_feed, search_feed


def stream_ingest_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed search pages into the postings table, keeping the latest run for each key."""
    tables = Tables(spark, data_dir)
    target = postings_table.working_copy(tables.read("stored_postings"))
    pages_stream = tables.stream("search_pages")
    search_feed.ingest_pages(pages_stream, target, tables.states()).awaitTermination()
    return postings_table.read_postings(target.latest()).select(
        *POSTING_COLUMNS, "run_id"
    )


STREAM_INGEST_PAGES_SQL = (
    f"SELECT {sql.POSTING_COLUMNS}, run_id FROM ({MERGED_PAGES_SQL})"
)


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily counts of failed and empty pages to detect extraction failures."""
    pages_stream = Tables(spark, data_dir).stream("search_pages")
    store = Store.temporary(spark, "health")
    search_feed.monitor_fetch_health(pages_stream, store).awaitTermination()
    return store.read(search_feed.FETCH_HEALTH)


STREAM_FETCH_HEALTH_SQL = f"""
SELECT fetched_at::DATE AS day, role, count(*) AS pages, count(*) - count(items) AS failed_pages,
    count(*) FILTER (items = 0) AS empty_pages, coalesce(sum(items), 0)::BIGINT AS items
FROM ({sql.PAGES_WITH_ITEM_COUNTS}) GROUP BY ALL
"""


def stream_posting_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each posting's first-seen and last-seen dates in the search results."""
    staged_stream = Tables(spark, data_dir).stream("raw_postings")
    store = Store.temporary(spark, "sightings")
    search_feed.track_sightings(staged_stream, store).awaitTermination()
    return search_feed.read_sightings(store)


STREAM_POSTING_SIGHTINGS_SQL = f"""
SELECT {sql.RAW_DEDUP_KEY}, min(fetched_at)::DATE AS first_seen, max(fetched_at)::DATE AS last_seen,
    count(DISTINCT run_id) AS runs, first(role ORDER BY {sql.POSITION_COLUMNS}) AS first_role
FROM raw_postings GROUP BY ALL
"""


def stream_csv_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each incoming CSV file into the warehouse exactly once and return the load log."""
    file_drops = deliveries.FileDrops(Tables(spark, data_dir).read("csv_drops"))
    store = Store.temporary(spark, "warehouse")
    board_feed.load_deliveries(file_drops.folders, store).awaitTermination()
    load_log_df = file_drops.with_file_id(board_feed.read_load_log(store))
    return load_log_df.select("file_id", "dataset", "loaded", "rejected")


def stream_warehouse_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk load the export into a warehouse, then update dashboard metrics as CSV files arrive."""
    tables = Tables(spark, data_dir)
    store = Store.temporary(spark, "warehouse")
    warehouse.bulk_load(
        store, "export", tables.read("job_postings"), tables.read("job_skills")
    )
    landing_dirs = deliveries.FileDrops(tables.read("csv_drops")).folders
    board_feed.maintain_dashboard(
        landing_dirs, store, tables.title_rules()
    ).awaitTermination()
    return store.read(live_figures.FIGURES_TABLE)


def stream_top_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the top ten skills by running mention count."""
    skills_stream = Tables(spark, data_dir).stream("job_skills")
    store = Store.temporary(spark, "top-skills")
    board_feed.maintain_top_skills(skills_stream, store).awaitTermination()
    return store.read(board_feed.TOP_SKILLS)


STREAM_TOP_SKILLS_SQL = f"""
SELECT skill_rank::INT AS skill_rank, skill, mentions
FROM ({SKILL_MENTION_COUNTS_SQL}) WHERE skill_rank <= 10
"""


def stream_weekly_role_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each role group's share of listings over a seven-day sliding window."""
    tables = Tables(spark, data_dir)
    store = Store.temporary(spark, "role-share")
    listings_stream = tables.stream("job_postings")
    board_feed.maintain_role_share(
        listings_stream, store, tables.title_rules()
    ).awaitTermination()
    return store.read(board_feed.WEEKLY_ROLE_SHARE)


STREAM_WEEKLY_ROLE_SHARE_SQL = f"""
SELECT window_end, job_group, count(*) AS postings,
    count(*) / sum(count(*)) OVER (PARTITION BY window_end) AS share
FROM (SELECT job_group, first_seen + unnest(range(7))::INT AS window_end FROM ({sql.LISTINGS}))
WHERE window_end IS NOT NULL GROUP BY window_end, job_group
"""


def stream_skills_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain skill counts per role group from separate listing and skill streams."""
    tables = Tables(spark, data_dir)
    store = Store.temporary(spark, "role-skills")
    board_feed.maintain_role_skill_counts(
        tables.stream("job_postings"),
        tables.stream("job_skills"),
        store,
        tables.title_rules(),
    ).awaitTermination()
    return store.read(board_feed.ROLE_SKILLS)


STREAM_SKILLS_BY_ROLE_SQL = (
    f"SELECT job_group, skill, postings FROM ({SKILLS_BY_ROLE_SQL})"
)
