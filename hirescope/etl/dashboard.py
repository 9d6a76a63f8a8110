"""Build the detail and summary tables for the dashboard."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count, trunc

from hirescope.functions.skills import flag_column_name
from hirescope.operators.skill_lists import SkillSets
from hirescope.operators.titles import classified_listings
from hirescope.reports.roles import compute_market_share
from hirescope.reports.skill_demand import compute_group_shares
from hirescope.session import run_concurrently
from hirescope.settings import HEADLINE_SKILLS, TITLE_RULES, TitleRule
from hirescope.sources.store import Store, Version

FACTS_TABLE = "listing_facts"
LISTING_SKILLS_TABLE = "listing_skills"
ROLE_SHARE_TABLE = "role_share"
REGIONS_TABLE = "listings_by_region"
ROLE_SKILLS_TABLE = "skills_by_role"


def refresh(
    listings_df: DataFrame,
    skills_df: DataFrame,
    store: Store,
    rules: Sequence[TitleRule] = TITLE_RULES,
    flagged_skills: Sequence[str] = HEADLINE_SKILLS,
) -> Version:
    """Rebuild all five tables and publish them atomically.

    The summaries are computed from the two materialized detail tables to keep them consistent.
    """
    classified_df = classified_listings(
        listings_df.withColumn("month", trunc("first_seen", "month")),
        rules,
        "seniority",
        "region",
        "month",
    )
    measures = {
        "skill_count": count("*"),
        **{
            flag_column_name(skill): bool_or(col("skill") == skill)
            for skill in flagged_skills
        },
    }
    with store.update() as txn:
        skill_sets = SkillSets.of(skills_df).join(
            classified_df.select("posting_id", "job_group")
        )
        listing_skills = txn.replace(LISTING_SKILLS_TABLE, skill_sets.pairs())
        listing_measures = listing_skills.groupBy("posting_id").agg(
            *(measure.cast("int").alias(name) for name, measure in measures.items())
        )
        facts = txn.replace(
            FACTS_TABLE,
            classified_df.join(listing_measures, "posting_id", "left").fillna(
                0, list(measures)
            ),
        )
        region_counts = facts.groupBy("region").agg(count("*").alias("postings"))
        run_concurrently(
            store.spark,
            lambda: txn.replace(ROLE_SHARE_TABLE, compute_market_share(facts)),
            lambda: txn.replace(REGIONS_TABLE, region_counts),
            lambda: txn.replace(
                ROLE_SKILLS_TABLE, compute_group_shares(facts, listing_skills)
            ),
        )
    return store.latest()
