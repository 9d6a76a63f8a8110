"""Data quality queries: profiling, validation and row count reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirescope.etl import audits
from hirescope.plans import sql_terms as sql
from hirescope.plans.extraction import CLEAN_POSTINGS_SQL
from hirescope.sources.store import Store
from hirescope.sources.tables import Tables


def profile_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the staged columns before and after deduplication."""
    return audits.extract_profile(Tables(spark, data_dir).read("raw_postings"))


PROFILE_EXTRACT_SQL = f"""
WITH stages AS (
    SELECT 'raw' AS stage, count(*) AS row_count,
        count(COLUMNS(* EXCLUDE ({sql.POSITION_COLUMNS}, fetched_at)))
    FROM raw_postings
    UNION ALL
    SELECT 'deduplicated', count(*), count(COLUMNS(* EXCLUDE ({sql.POSITION_COLUMNS}, fetched_at)))
    FROM ({sql.deduplicate_staged("raw_postings")}))
SELECT stage, column_name, if(column_name = 'is_remote', 'boolean', 'string') AS data_type,
    row_count, 11 AS column_count, non_null, 1 - non_null / nullif(row_count, 0) AS null_ratio
FROM (UNPIVOT stages ON COLUMNS(* EXCLUDE (stage, row_count)) INTO NAME column_name VALUE non_null)
"""


def extract_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag runs where a column's missing-value rate differs significantly from the other runs."""
    return audits.missing_value_drift(Tables(spark, data_dir).read("raw_postings"))


EXTRACT_DRIFT_SQL = f"""
WITH runs AS (
    SELECT run_id, count(*) AS n,
        count(nullif(COLUMNS(* EXCLUDE ({sql.POSITION_COLUMNS}, fetched_at, role, is_remote)), ''))
    FROM (SELECT DISTINCT * FROM raw_postings) GROUP BY run_id),
cells AS (
    SELECT *, n - filled AS gaps, sum(n) OVER everywhere AS all_n,
        sum(n - filled) OVER everywhere AS all_gaps
    FROM (UNPIVOT runs ON COLUMNS(* EXCLUDE (run_id, n)) INTO NAME column_name VALUE filled)
    WINDOW everywhere AS (PARTITION BY column_name))
SELECT run_id, column_name, gaps / n AS null_ratio,
    (all_gaps - gaps) / nullif(all_n - n, 0) AS usual_ratio,
    (null_ratio - usual_ratio) / nullif(sqrt(all_gaps / all_n * (1 - all_gaps / all_n)
        * (1 / n + 1 / nullif(all_n - n, 0))), 0) AS z_score,
    coalesce(abs(z_score) > 4, false) AS unusual
FROM cells
"""


def preview_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five results of each run as a preview."""
    return audits.preview_results(Tables(spark, data_dir).read("raw_postings"))


PREVIEW_EXTRACTS_SQL = """
SELECT run_id,
    row_number() OVER (PARTITION BY run_id ORDER BY term_pos, page, item_pos)::INT AS row_no,
    role, title, location, posted_date
FROM (SELECT DISTINCT * FROM raw_postings) QUALIFY row_no <= 5
"""


def validate_stored_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the stored postings and write one row per failed check.

    Checks cover the merge key, required fields, dates, state, employment type and salary.
    """
    tables = Tables(spark, data_dir)
    # Infer the schema from the Parquet files: an explicit schema would mask a missing column.
    stored_df = spark.read.parquet(tables.path("stored_postings"))
    with Store.temporary(spark, "validation").update() as txn:
        return txn.replace(
            "posting_problems", audits.validate_postings(stored_df, tables.states())
        )


VALIDATE_STORED_POSTINGS_SQL = f"""
WITH checked AS (
    SELECT stored_id,
        stored_id < max(stored_id) OVER (PARTITION BY {sql.MERGE_KEY}) AS repeated_key,
        coalesce(title, '') = '' AS no_title,
        coalesce(description, '') = '' AS no_description,
        posted_date IS NULL AS no_posted_date,
        close_date < posted_date AS closes_before_posted,
        state NOT IN (SELECT state FROM us_states) AS unknown_state,
        employment_type NOT IN ('Full-Time', 'Part-Time', 'Shift Work', 'Intermittent',
            'Job Share', 'On-Call') AS unknown_employment_type,
        salary_min IS NOT NULL AND ({sql.parse_amount("salary_min")}) IS NULL
            OR salary_max IS NOT NULL AND ({sql.parse_amount("salary_max")}) IS NULL AS bad_salary,
        ({sql.parse_amount("salary_min")}) > ({sql.parse_amount("salary_max")}) AS reversed_salary
    FROM stored_postings)
SELECT stored_id, problem
FROM (UNPIVOT checked ON COLUMNS(* EXCLUDE (stored_id)) INTO NAME problem VALUE failed) WHERE failed
"""


def load_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's rows at every load stage, from raw input to newly inserted merge keys."""
    tables = Tables(spark, data_dir)
    staged_df = tables.read("raw_postings")
    stored_df = tables.read("stored_postings")
    return audits.row_count_funnel(staged_df, stored_df, tables.states())


LOAD_FUNNEL_SQL = f"""
WITH clean AS ({CLEAN_POSTINGS_SQL}),
delivery AS (
    SELECT run_id, count(*) AS delivered, count(DISTINCT row({sql.POSITION_COLUMNS})) AS distinct_rows,
        count(DISTINCT row({sql.RAW_DEDUP_KEY})) AS deduplicated
    FROM raw_postings GROUP BY run_id),
kept AS (
    SELECT run_id, count(*) AS n, count(DISTINCT row({sql.MERGE_KEY})) AS keys
    FROM clean GROUP BY run_id),
added AS (
    SELECT run_id, count(*) AS n FROM (
        SELECT min(run_id) AS run_id
        FROM (SELECT * FROM clean UNION ALL BY NAME SELECT * FROM stored_postings)
        GROUP BY {sql.MERGE_KEY} HAVING count(stored_id) = 0)
    GROUP BY run_id)
SELECT delivery.*, coalesce(kept.n, 0) AS cleaned, coalesce(keys, 0) AS merge_keys,
    coalesce(added.n, 0) AS new_keys
FROM delivery LEFT JOIN kept USING (run_id) LEFT JOIN added USING (run_id)
"""


def rejected_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the locations rejected by the state filter, with the reason and result count."""
    tables = Tables(spark, data_dir)
    return audits.location_rejects(tables.read("raw_postings"), tables.states())


REJECTED_LOCATIONS_SQL = f"""
SELECT location,
    CASE WHEN coalesce({sql.strip_whitespace("location")}, '') = '' THEN 'missing'
        WHEN location NOT LIKE '%,%' THEN 'no_comma'
        WHEN location LIKE '%,%,%' THEN 'extra_comma'
        WHEN lower(written) IN (SELECT lower(state) FROM us_states) THEN 'state_case'
        ELSE 'unknown_state' END AS reason,
    results, runs
FROM (
    SELECT location, {sql.RAW_STATE} AS written, count(*) AS results,
        count(DISTINCT run_id) AS runs
    FROM (SELECT DISTINCT * FROM raw_postings) GROUP BY location)
ANTI JOIN us_states ON written = state
"""


def search_term_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the results shared by each pair of search terms.

    During a load, deduplication attributes a shared result to the earlier term only.
    """
    return audits.term_overlap(Tables(spark, data_dir).read("raw_postings"))


SEARCH_TERM_OVERLAP_SQL = f"""
WITH finds AS (
    SELECT *, count(*) OVER (PARTITION BY role) AS found
    FROM (SELECT DISTINCT role, dense_rank() OVER (ORDER BY run_id, {sql.RAW_DEDUP_KEY}) AS result
        FROM raw_postings))
SELECT a.role, b.role AS other_role, count(*) AS shared_results, count(*) / min(a.found) AS share
FROM finds a JOIN finds b ON a.result = b.result AND a.role <> b.role GROUP BY ALL
"""


def posting_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of close date, salary and remote flag, which merges overwrite."""
    return audits.version_history(Tables(spark, data_dir).read("raw_postings"))


POSTING_VERSION_HISTORY_SQL = f"""
WITH marked AS (
    SELECT *, row(close_date, salary_min, salary_max, is_remote) AS tracked,
        tracked IS DISTINCT FROM lag(tracked) OVER (
            PARTITION BY {sql.RAW_DEDUP_KEY} ORDER BY run_id) AS starts
    FROM ({sql.deduplicate_staged("raw_postings")})),
numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY {sql.RAW_DEDUP_KEY} ORDER BY run_id)::INT AS version
    FROM marked)
SELECT {sql.RAW_DEDUP_KEY}, version, close_date, salary_min, salary_max, is_remote,
    min(run_id) AS from_run_id,
    lead(min(run_id)) OVER (PARTITION BY {sql.RAW_DEDUP_KEY} ORDER BY version) AS to_run_id,
    count(*) AS sightings
FROM numbered GROUP BY {sql.RAW_DEDUP_KEY}, version, close_date, salary_min, salary_max, is_remote
"""


def reconcile_postings_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find job board posting ids with no listing, or with missing, empty or conflicting skills."""
    tables = Tables(spark, data_dir)
    return audits.listing_mismatches(
        tables.read("job_postings"), tables.read_spread("job_skills")
    )


RECONCILE_POSTINGS_SKILLS_SQL = f"""
WITH listed AS (SELECT posting_id, count(*) AS n FROM job_postings GROUP BY ALL),
skilled AS (
    SELECT posting_id, count(*) AS n, max(len(items)) AS longest, count(DISTINCT items) AS variants
    FROM (SELECT posting_id, list_sort(list_distinct({sql.SKILL_ITEMS})) AS items FROM job_skills)
    GROUP BY ALL)
SELECT posting_id,
    CASE WHEN listed.n IS NULL THEN 'no_listing' WHEN skilled.n IS NULL THEN 'no_skill_row'
        WHEN longest = 0 THEN 'empty_list'
        WHEN variants > 1 THEN 'conflicting_lists' END AS problem,
    coalesce(listed.n, 0) AS posting_rows, coalesce(skilled.n, 0) AS skill_rows
FROM listed FULL JOIN skilled USING (posting_id) WHERE problem IS NOT NULL
"""
