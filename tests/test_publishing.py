"""Tests for publishing the analysis tables, warehouse and dashboard layer."""

from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from hirescope.etl import analysis_tables, dashboard, warehouse
from hirescope.operators.skill_lists import ColumnNameConflictError
from hirescope.plans.market import ROLE_SHARE_SQL
from hirescope.plans.skills import SKILLS_BY_ROLE_SQL
from hirescope.schemas import JOB_POSTINGS, JOB_SKILLS, SchemaMismatchError
from hirescope.sources.tables import Tables
from tests.rows import make_listing
from tests.support import assert_matches_sql, assert_rows, inject_failure, make_df


@pytest.fixture
def listing_rows(spark):
    timestamps = ["2024-01-11 23:30:00-05:00", None, "pending"]
    rows = [
        make_listing(posting_id, last_processed_time=ts)
        for posting_id, ts in enumerate(timestamps)
    ]
    return make_df(spark, rows, JOB_POSTINGS).repartition(2)


@pytest.fixture
def skill_rows(spark):
    rows = [(0, "Power BI, node.js, power bi"), (1, "NoSQL, node.js, Power BI")]
    return make_df(spark, rows, JOB_SKILLS).repartition(2)


def test_invalid_timestamps_are_quarantined_with_raw_value(store, listing_rows):
    with store.update() as txn:
        jobs_df = analysis_tables.write_jobs(txn, listing_rows)
    assert_rows(
        jobs_df.select("posting_id", jobs_df.columns[-1]),
        [(0, date(2024, 1, 11)), (1, None)],
    )
    quarantined_df = store.read(analysis_tables.INVALID_TIMES_TABLE)
    assert_rows(quarantined_df.select("posting_id", "invalid_time"), [(2, "pending")])


def test_strict_mode_fails_and_publishes_nothing(store, listing_rows):
    with pytest.raises(
        Exception, match="Not a valid date or time"
    ), store.update() as txn:
        analysis_tables.write_jobs(txn, listing_rows, strict=True)
    assert analysis_tables.JOBS_TABLE not in store.latest()


def test_flag_columns_are_named_after_skills_in_rank_order(store, skill_rows):
    with store.update() as txn:
        analysis_tables.write_skills(txn, skill_rows)
    assert store.read(analysis_tables.SKILLS_TABLE).dtypes[2:] == [
        ("job_skills_list", "array<string>"),
        ("power bi", "int"),
        ("node.js", "int"),
        ("nosql", "int"),
    ]


def test_write_skills_raises_on_column_name_conflict(spark, store):
    with pytest.raises(ColumnNameConflictError), store.update() as txn:
        analysis_tables.write_skills(
            txn, make_df(spark, [(1, "Posting_ID")], JOB_SKILLS)
        )


def test_republishing_overwrites_both_tables(store, tmp_path):
    for name in ("postings", "skills"):
        (tmp_path / name).mkdir()
    for title, skill in [("Data Analyst", "sql"), ("Data Engineer", "spark")]:
        (tmp_path / "postings" / "all.csv").write_text(
            f"posting_id,job_title\n1,{title}\n"
        )
        (tmp_path / "skills" / "all.csv").write_text(
            f"posting_id,job_skills\n1,{skill}\n"
        )
        published = analysis_tables.publish_tables(
            f"{tmp_path}/postings", f"{tmp_path}/skills", store
        )
        expected = [("jobs", title, 1, 1), ("skills", skill, 1, 1)]
        assert_rows(analysis_tables.summary(published), expected)


def test_bulk_load_is_idempotent_and_atomic(store, listing_rows, skill_rows):
    def get_row_counts() -> tuple[int, int]:
        return (
            store.read(warehouse.LISTINGS_TABLE).count(),
            store.read(warehouse.SKILLS).count(),
        )

    assert warehouse.bulk_load(store, "monday", listing_rows, skill_rows)
    assert not warehouse.bulk_load(store, "monday", listing_rows, skill_rows)
    extra_column_df = skill_rows.withColumn("surprise", lit(1))
    with pytest.raises(SchemaMismatchError, match="surprise is not expected"):
        warehouse.bulk_load(store, "tuesday", listing_rows, extra_column_df)
    failing_df = inject_failure(skill_rows, "job_skills", col("posting_id") == 1)
    with pytest.raises(Exception, match="disk on fire"):
        warehouse.bulk_load(store, "tuesday", listing_rows, failing_df)
    assert get_row_counts() == (3, 2)

    assert warehouse.bulk_load(store, "tuesday", listing_rows, skill_rows)
    assert get_row_counts() == (6, 4)


def test_dashboard_summaries_match_reports(spark, store, awkward_dir):
    reader = Tables(spark, awkward_dir)
    published = dashboard.refresh(
        reader.read("job_postings"), reader.read("job_skills"), store
    )
    assert_matches_sql(
        published.read(dashboard.ROLE_SHARE_TABLE), ROLE_SHARE_SQL, awkward_dir
    )
    unranked_sql = f"SELECT * EXCLUDE (skill_rank) FROM ({SKILLS_BY_ROLE_SQL})"
    assert_matches_sql(
        published.read(dashboard.ROLE_SKILLS_TABLE), unranked_sql, awkward_dir
    )
    regions_sql = "SELECT region, count(DISTINCT posting_id) AS postings FROM job_postings GROUP BY ALL"
    assert_matches_sql(
        published.read(dashboard.REGIONS_TABLE), regions_sql, awkward_dir
    )


def test_failed_refresh_leaves_dashboard_unchanged(store, listing_rows, skill_rows):
    dashboard.refresh(listing_rows, skill_rows, store)
    failing_df = inject_failure(listing_rows, "region", col("posting_id") == 1)
    with pytest.raises(Exception, match="disk on fire"):
        dashboard.refresh(failing_df, skill_rows.limit(0), store)
    assert store.read(dashboard.FACTS_TABLE).count() == 3
    assert store.read(dashboard.LISTING_SKILLS_TABLE).count() == 5
