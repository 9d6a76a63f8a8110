"""Skill co-occurrence reports. A listing here is any `posting_id` that has a skill row."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_distinct,
    desc,
    explode,
    lit,
    size,
    try_divide,
)

from hirescope.operators.cooccurrence import frequent_pairs, neighbour_counts
from hirescope.operators.frames import literal_df
from hirescope.operators.graph import connected_components, cooccurrence_pagerank
from hirescope.operators.itemsets import find_frequent_itemsets
from hirescope.operators.partitioning import join_aggregate
from hirescope.operators.skill_lists import SkillSets
from hirescope.scratch import freeze
from hirescope.session import run_concurrently


def compute_pair_lift(skill_rows: DataFrame, min_together: int = 5) -> DataFrame:
    """Return co-occurring skill pairs with their `lift`, the ratio of observed to expected count."""
    pairs = frequent_pairs(SkillSets.of(skill_rows).frozen(), min_together)
    num_listings = skill_rows.agg(count_distinct("posting_id")).scalar()
    expected_count = col("postings_a") / num_listings * col("postings_b")
    return pairs.withColumn("lift", col("together") / expected_count)


def find_frequent_skill_sets(
    skill_rows: DataFrame, min_postings: int = 5, min_percent: float = 1
) -> DataFrame:
    """Return all itemsets of two or more skills that meet both support thresholds."""
    num_listings = _count_listings(skill_rows)
    min_support = max(min_postings, math.ceil(num_listings * min_percent / 100))
    return find_frequent_itemsets(
        SkillSets.of(skill_rows).frozen(), min_support
    ).select(
        concat_ws(",", "items").alias("skills"),
        size("items").alias("set_size"),
        col("baskets").alias("postings"),
        try_divide("baskets", lit(num_listings)).alias("share"),
    )


def cluster_skills(
    skill_rows: DataFrame, min_together: int = 3, min_overlap: float = 0.25
) -> DataFrame:
    """Cluster frequently co-occurring skills into connected components named by their first skill."""
    edges = freeze(
        frequent_pairs(SkillSets.of(skill_rows).frozen(), min_together, min_overlap)
    )
    components = connected_components(edges, "skill_a", "skill_b").toDF(
        "skill", "cluster"
    )
    cluster_sizes = components.groupBy("cluster").agg(count("*").alias("cluster_size"))
    degrees = (
        edges.select(explode(array("skill_a", "skill_b")).alias("skill"))
        .groupBy("skill")
        .agg(count("*").alias("links"))
    )
    enriched_df = join_aggregate(
        components.join(degrees, "skill"), cluster_sizes, "cluster"
    )
    return enriched_df.select("skill", "cluster", "cluster_size", "links")


def compute_centrality(skill_rows: DataFrame) -> DataFrame:
    """Return the degree (`neighbours`) and PageRank `score` of each skill with at least one edge."""
    skill_sets = SkillSets.of(skill_rows).frozen()
    degrees, scores = run_concurrently(
        skill_rows.sparkSession,
        lambda: freeze(neighbour_counts(skill_sets)),
        lambda: cooccurrence_pagerank(skill_sets),
    )
    return degrees.join(scores, "skill")


def suggest_learning_order(skill_rows: DataFrame, steps: int = 10) -> DataFrame:
    """Order skills by greedy set cover: each step picks the skill in the most uncovered listings."""
    num_listings = _count_listings(skill_rows)
    skill_sets = SkillSets.of(skill_rows).frozen()
    selected: list[str] = []
    rows = []
    num_covered = 0
    num_materialized = num_listings
    for step in range(1, steps + 1):
        gains = (
            skill_sets.lacking(selected)
            .pairs()
            .groupBy("skill")
            .agg(count("*").alias("gained"))
        )
        best = gains.orderBy(desc("gained"), "skill").first()
        if best is None:
            break
        selected.append(best.skill)
        num_covered += best.gained
        rows.append(
            (step, best.skill, best.gained, num_covered, num_covered / num_listings)
        )
        if 4 * (num_listings - num_covered) < num_materialized:
            # Most of the materialized sets are now covered; prune them so later steps scan less.
            skill_sets = skill_sets.lacking(selected).frozen()
            num_materialized = num_listings - num_covered
    schema = "step int, skill string, gained bigint, reached bigint, share double"
    return literal_df(skill_rows.sparkSession, rows, schema)


def _count_listings(skill_rows: DataFrame) -> int:
    return skill_rows.select("posting_id").distinct().count()
