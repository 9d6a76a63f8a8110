"""Tests for loading the postings table: ID assignment, schema validation and drift detection."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, when

from hirescope.etl import audits
from hirescope.plans import text
from hirescope.schemas import (
    RAW_POSTINGS,
    SEARCH_PAGES,
    STORED_POSTINGS,
    SchemaMismatchError,
)
from hirescope.sources.csv_files import read_export
from tests.rows import (
    make_response_body,
    make_descriptor,
    make_page,
    staged,
    make_stored_posting,
)
from tests.support import assert_matches_sql, assert_rows, make_df, read_rows, to_tuples


def test_loaded_postings_match_reference_sql_and_new_ids_are_unique(spark, data_dir):
    loaded_df = text.load_postings_with_keywords(spark, data_dir)
    masked_df = loaded_df.withColumn(
        "stored_id", when(col("origin") != "new", col("stored_id"))
    )
    assert_matches_sql(masked_df, text.LOADED_POSTINGS_SQL, data_dir)
    new_ids = [row.stored_id for row in loaded_df.where("origin = 'new'").collect()]
    existing_ids = {row["stored_id"] for row in read_rows(data_dir, "stored_postings")}
    assert len(set(new_ids) - existing_ids - {None}) == len(new_ids)


def test_schema_validation_reports_missing_columns_and_type_mismatches(spark):
    postings_df = make_df(spark, [make_stored_posting(1)], STORED_POSTINGS)
    with pytest.raises(
        SchemaMismatchError, match="city is missing; is_remote is int, not boolean"
    ):
        audits.validate_postings(
            postings_df.drop("city").withColumn("is_remote", lit(1))
        )


def test_missing_value_drift_flags_run_with_all_null_column(spark):
    rows = [
        staged(
            run_id,
            item_pos=item_pos,
            salary_min=None if run_id == 7 or item_pos == 0 else "1",
        )
        for run_id in range(10)
        for item_pos in range(20)
    ]
    drift_df = audits.missing_value_drift(make_df(spark, rows, RAW_POSTINGS)).where(
        "unusual"
    )
    assert_rows(drift_df.drop("z_score", "unusual"), [(7, "salary_min", 1.0, 0.05)])
