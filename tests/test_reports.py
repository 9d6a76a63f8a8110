"""Tests for non-default report options that the named queries do not exercise."""

from datetime import date

import pytest

from hirescope.reports import roles, skill_demand
from hirescope.schemas import JOB_SKILLS
from hirescope.settings import SEARCH_TERMS, SKILL_DICTIONARY, TITLE_RULES, US_STATES
from hirescope.sources import tables
from tests.support import assert_rows, make_df


@pytest.fixture
def listings(spark):
    rows = [
        (1, "A", date(2024, 3, 19)),
        (2, "A", date(2024, 4, 2)),
        (3, "A", date(2024, 4, 7)),
    ]
    return make_df(spark, rows, "posting_id long, job_group string, first_seen date")


@pytest.fixture
def skill_rows(spark):
    return make_df(spark, [(1, "sql, python, aws"), (2, "SQL"), (9, "aws")], JOB_SKILLS)


@pytest.mark.parametrize(
    ("period", "expected"),
    [
        ("week", [((3, 18), 1, None), ((3, 25), 0, -1), ((4, 1), 2, 2)]),
        ("quarter", [((1, 1), 1, None), ((4, 1), 2, 1)]),
        ("year", [((1, 1), 3, None)]),
    ],
)
def test_trend_supports_non_default_periods(listings, period, expected):
    trend_df = roles.compute_trend(listings, period).select(
        period, "postings", "change"
    )
    assert_rows(
        trend_df, [(date(2024, *month_day), *counts) for month_day, *counts in expected]
    )


def test_forecast_is_flat_with_one_month_of_history(listings):
    forecast_df = roles.forecast_demand(
        listings.where("posting_id > 1"), months_ahead=2
    )
    assert_rows(
        forecast_df, [("A", date(2024, 5, 1), 2.0), ("A", date(2024, 6, 1), 2.0)]
    )


def test_rank_skills_by_role_returns_top_k(listings, skill_rows):
    top_skills_df = skill_demand.rank_skills_by_role(listings, skill_rows, k=2)
    assert_rows(top_skills_df, [("A", "sql", 2, 2 / 3, 1), ("A", "aws", 1, 1 / 3, 2)])


def test_cube_with_custom_dimension_counts_distinct_listings(listings, skill_rows):
    cube_df = skill_demand.build_listing_cube(
        listings, skill_rows, SKILL_DICTIONARY, ["job_group"]
    )
    clusters = [("programming", 2), ("cloud / engineering", 1), (None, 1)]
    cluster_rows = [
        (grouping_id, group, *row)
        for grouping_id, group in [(0, "A"), (2, None)]
        for row in clusters
    ]
    assert_rows(cube_df, [*cluster_rows, (1, "A", None, 3), (3, None, None, 3)])


def test_default_settings_match_sample_tables(spark, sample_dir):
    reader = tables.Tables(spark, sample_dir)
    assert tuple(reader.search_terms().values()) == SEARCH_TERMS
    assert tuple(reader.states()) == US_STATES
    assert tuple(reader.title_rules()) == TITLE_RULES
    assert tuple(reader.skill_dictionary()) == SKILL_DICTIONARY


def test_settings_table_over_row_limit_raises(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(tables, "MAX_SETTING_ROWS", 10)
    with pytest.raises(ValueError, match="more than 10 rows"):
        tables.Tables(spark, sample_dir).states()
