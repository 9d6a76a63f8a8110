"""Tests for physical plan properties that determine query performance at scale."""

import re

import pytest

from hirescope.etl.staging import flatten_pages
from hirescope.operators.joins import left_join_with_indicator, with_group_total
from hirescope.operators.partitioning import join_aggregate
from hirescope.plans import extraction, market, quality, text
from hirescope.sources import tables
from tests.support import get_physical_plan


@pytest.fixture(autouse=True)
def as_if_large(many_partitions, monkeypatch):
    """Disable scan repartitioning to simulate a large table, which already has enough splits."""
    monkeypatch.setattr(tables, "spread", lambda df: df)


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"(?<!Broadcast)Exchange ", plan))


@pytest.mark.parametrize(
    "query",
    [
        text.description_term_counts,
        text.tfidf_weights,
        text.extract_top_keywords,
        text.match_dictionary_skills,
        text.description_skill_flags,
    ],
)
def test_description_scoring_does_not_shuffle(spark, sample_dir, query):
    assert count_shuffles(get_physical_plan(query(spark, sample_dir))) == 0


def test_clean_postings_shuffles_once_after_filter_and_partial_aggregation(
    spark, sample_dir
):
    plan = get_physical_plan(extraction.clean_postings(spark, sample_dir))
    assert count_shuffles(plan) == 1
    assert plan.index("Exchange") < plan.index("partial_min_by") < plan.index("Filter")


def test_each_page_is_parsed_once(spark, sample_dir):
    plan = get_physical_plan(
        flatten_pages(tables.Tables(spark, sample_dir).read("search_pages"))
    )
    assert plan.count("parseJson") == 1 and count_shuffles(plan) == 0


def test_unused_columns_are_pruned(spark, sample_dir):
    plan = get_physical_plan(market.role_share(spark, sample_dir), "formatted")
    assert "ReadSchema: struct<posting_id:bigint,job_title:string>" in plan


def test_filters_are_pushed_down_to_scan(spark, sample_dir):
    plan = get_physical_plan(market.reposted_jobs(spark, sample_dir), "formatted")
    assert "PushedFilters: [IsNotNull(posted_date)]" in plan


@pytest.mark.parametrize(
    "query", [market.top_employers_by_role, quality.preview_extracts]
)
def test_top_n_applies_window_group_limit_before_shuffle(spark, sample_dir, query):
    assert re.search(
        "WindowGroupLimit .* Partial", get_physical_plan(query(spark, sample_dir))
    )


@pytest.mark.parametrize(
    "join",
    [
        lambda skewed_df, uniform_df: left_join_with_indicator(
            skewed_df, uniform_df, "key", "matched"
        ),
        lambda skewed_df, uniform_df: left_join_with_indicator(
            uniform_df, skewed_df, "key", "matched"
        ),
        lambda skewed_df, _: join_aggregate(
            skewed_df, skewed_df.groupBy("key").count(), "key"
        ),
        lambda skewed_df, _: with_group_total(skewed_df, "id", ["key"], "total"),
    ],
    ids=["heavy left", "heavy right", "join back", "totals"],
)
def test_skewed_join_key_triggers_aqe_skew_join(spark, configure, join):
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "2")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    ids_df = spark.range(0, 60_000, 1, 8)
    joined_df = join(
        ids_df.selectExpr("id", "if(id % 3 = 0, 0, id) AS key"), ids_df.toDF("key")
    )
    joined_df.collect()
    assert "skew=true" in get_physical_plan(joined_df)
