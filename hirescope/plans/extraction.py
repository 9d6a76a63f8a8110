"""Queries that fetch, flatten and clean search results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirescope.etl import audits, cleaning, paging, staging
from hirescope.functions.dates import ISO, US
from hirescope.plans import sql_terms as sql
from hirescope.schemas import (
    PAGE_KEY,
    PAY_PERIOD_COLUMN,
    POSITION,
    POSTING_COLUMNS,
    POSTINGS,
)
from hirescope.scratch import create_scratch_dir
from hirescope.sources.csv_files import read_export, write_csv
from hirescope.sources.search_service import RecordedService
from hirescope.sources.store import Store
from hirescope.sources.tables import Tables


def land_search_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay every recorded run for each search term and report where pagination stopped."""
    tables = Tables(spark, data_dir)
    recorded_pages = tables.read("search_pages")
    searches = paging.plan_searches(recorded_pages, tables.search_terms())
    return paging.land_pages(
        searches, RecordedService(recorded_pages), create_scratch_dir(spark, "landing")
    )


LAND_SEARCH_PAGES_SQL = f"""
WITH pages AS ({sql.PAGES_WITH_ITEM_COUNTS}),
landed AS (
    SELECT * FROM pages WHERE items > 0 AND page > 0
    QUALIFY page = row_number() OVER (PARTITION BY run_id, term_pos ORDER BY page)),
searches AS (
    SELECT run_id, term_pos, terms.role, (count(page) + 1)::INT AS stop_page,
        coalesce(sum(items), 0)::BIGINT AS items
    FROM (
        SELECT *, unnest((SELECT list(DISTINCT run_id) FROM pages)) AS run_id
        FROM search_terms) terms
    LEFT JOIN landed USING (run_id, term_pos) GROUP BY ALL)
SELECT s.run_id, s.term_pos, s.role, stop_page,
    CASE WHEN p.items = 0 THEN 'complete' ELSE 'failed' END AS outcome, s.items
FROM searches s
LEFT JOIN pages p ON p.run_id = s.run_id AND p.term_pos = s.term_pos AND p.page = stop_page
"""


def flatten_search_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten result pages into one staged row per posting, quarantining malformed pages."""
    pages = Tables(spark, data_dir).read("search_pages").dropDuplicates(list(PAGE_KEY))
    with Store.temporary(spark, "staging").update() as txn:
        return staging.stage_pages(txn, pages).drop("fetched_at", PAY_PERIOD_COLUMN)


STAGED_PAGES_SQL = f"""
WITH lists AS (
    SELECT *, json_extract(try_cast(body AS JSON), '$.SearchResult.SearchResultItems[*]') AS items
    FROM (SELECT DISTINCT * FROM search_pages)),
descriptors AS (
    SELECT run_id, term_pos, page, (generate_subscripts(items, 1) - 1)::INT AS item_pos, role,
        json_extract(unnest(items), '$.MatchedObjectDescriptor') AS d
    FROM lists)
SELECT {sql.POSITION_COLUMNS}, role,
    d ->> 'PositionTitle' AS title,
    d ->> 'PositionLocationDisplay' AS location,
    CASE WHEN json_exists(d, '$.UserArea.Details.JobSummary')
        THEN d ->> '$.UserArea.Details.JobSummary' ELSE '' END AS description,
    d ->> 'PublicationStartDate' AS posted_date,
    d ->> 'ApplicationCloseDate' AS close_date,
    nullif(json_extract(d, '$.JobGrade')::VARCHAR, 'null') AS job_grade,
    d ->> '$.PositionRemuneration[0].MinimumRange' AS salary_min,
    d ->> '$.PositionRemuneration[0].MaximumRange' AS salary_max,
    d ->> '$.PositionRemuneration[0].RateIntervalCode' AS pay_period,
    nullif(CASE json_type(d, '$.PositionSchedule')
        WHEN 'ARRAY' THEN json_extract(d, '$.PositionSchedule[0]')
        ELSE json_extract(d, '$.PositionSchedule') END::VARCHAR, 'null') AS employment_type,
    coalesce(lower(d ->> 'RemoteIndicator') = 'true', false) AS is_remote
FROM descriptors WHERE json_type(d) = 'OBJECT'
"""
FLATTEN_SEARCH_PAGES_SQL = f"SELECT * EXCLUDE (pay_period) FROM ({STAGED_PAGES_SQL})"


def decode_posting_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the job grade, employment type and dates of each staged record."""
    fields = ["job_grade", "employment_type", "posted_date", "close_date"]
    staged = Tables(spark, data_dir).read("raw_postings").select(*POSITION, *fields)
    return cleaning.decode_fields(staged.distinct())


DECODE_POSTING_FIELDS_SQL = f"""
SELECT DISTINCT {sql.POSITION_COLUMNS}, {sql.DECODED_FIELDS} FROM raw_postings
"""


def recover_posting_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse staged dates as ISO, falling back to MM/DD/YYYY, and flag unparseable values."""
    return audits.audit_date_parsing(
        Tables(spark, data_dir).read("raw_postings"), [ISO, US]
    )


def _parse_date_sql(kind: str) -> str:
    raw_col = f"raw.{kind}_date"
    us_date = rf"""CASE WHEN regexp_full_match({raw_col}, '\d\d/\d\d/\d\d\d\d')
        THEN try_strptime({raw_col}, '%m/%d/%Y')::DATE END"""
    return f"""coalesce({sql.parse_iso_date(raw_col)}, {us_date}) AS {kind}_date,
        CASE WHEN {sql.parse_iso_date(raw_col)} IS NOT NULL THEN 'iso' WHEN {us_date} IS NOT NULL THEN 'us'
            WHEN {raw_col} <> '' THEN 'unreadable' ELSE 'missing' END AS {kind}_layout"""


RECOVER_POSTING_DATES_SQL = f"""
SELECT DISTINCT {sql.POSITION_COLUMNS}, {_parse_date_sql("posted")}, {_parse_date_sql("close")}
FROM raw_postings raw
"""


def normalize_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each staged record's city and state, and flag whether it passes the state filter."""
    tables = Tables(spark, data_dir)
    with_location = cleaning.with_city_and_state(tables.read("raw_postings"))
    is_valid_state = cleaning.is_located_in(tables.states()).alias("kept")
    return with_location.select(*POSITION, "city", "state", is_valid_state).distinct()


NORMALIZE_LOCATIONS_SQL = f"""
SELECT *, state IN (SELECT state FROM us_states) AS kept
FROM (SELECT DISTINCT {sql.POSITION_COLUMNS}, {sql.CITY_AND_STATE} FROM raw_postings)
"""


def clean_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and deduplicate each run's staged records, keeping only US postings."""
    tables = Tables(spark, data_dir)
    return cleaning.clean(tables.read("raw_postings"), tables.states())


CLEAN_POSTINGS_SQL = sql.clean_staged("raw_postings")


def export_clean_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the cleaned postings through CSV to verify that no text is corrupted."""
    export_path = f"{create_scratch_dir(spark, 'export')}/postings"
    write_csv(clean_postings(spark, data_dir).select(*POSTING_COLUMNS), export_path)
    return read_export(spark, export_path, POSTINGS)


EXPORT_CLEAN_CSV_SQL = f"""
SELECT nullif(role, '') AS role, nullif(title, '') AS title, nullif(city, '') AS city, state,
    nullif(description, '') AS description, posted_date, close_date,
    nullif(job_grade, '') AS job_grade, nullif(salary_min, '') AS salary_min,
    nullif(salary_max, '') AS salary_max, nullif(employment_type, '') AS employment_type, is_remote
FROM ({CLEAN_POSTINGS_SQL})
"""
