"""Reports on employer demand for skills.

`listings` has one row per `posting_id`. Shares are relative to all listings, with or without
skills, and skill rows with no matching listing are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_contains,
    broadcast,
    col,
    count,
    count_if,
    desc,
    explode,
    explode_outer,
    grouping_id,
    isnotnull,
    lag,
    lit,
    map_from_arrays,
    trunc,
    when,
)

from hirescope.functions.expressions import array_literal, rounded_sort_key
from hirescope.functions.skills import match_skills
from hirescope.operators.joins import with_group_total
from hirescope.operators.profiling import count_by_condition
from hirescope.operators.ranking import top_k, value_counts, with_row_index
from hirescope.operators.skill_lists import SkillSets, count_mentions, with_skill_labels
from hirescope.settings import SKILL_DICTIONARY, Skill


def rank_by_mentions(skill_rows: DataFrame) -> DataFrame:
    """Return every skill with its `mentions` count and overall `skill_rank`."""
    return with_row_index(
        count_mentions(skill_rows), [desc("mentions"), "skill"], "skill_rank"
    )


def compute_prevalence(
    listings: DataFrame,
    skill_rows: DataFrame,
    skills: Sequence[str] = ("sql", "python"),
) -> DataFrame:
    """Count the listings that require each of `skills`, `any` of them and `all` of them."""
    labeled_df = with_skill_labels(
        listings, skill_rows, {skill: skill for skill in skills}
    )
    conditions = {
        **{skill: array_contains("labels", skill) for skill in skills},
        "any": F.size("labels") > 0,
        "all": F.size("labels") == len(set(skills)),
    }
    return count_by_condition(labeled_df, conditions).toDF(
        "measure", "postings", "share"
    )


def compute_group_shares(listings: DataFrame, listing_skills: DataFrame) -> DataFrame:
    """Count `postings` per `job_group` and `skill`, with their `share` of the group's listings."""
    counts = listing_skills.groupBy("job_group", "skill").agg(
        count("*").alias("postings")
    )
    # Small enough to broadcast: one row per job group.
    group_sizes = broadcast(listings.groupBy("job_group").agg(count("*").alias("size")))
    return counts.join(group_sizes, "job_group").select(
        *counts.columns, (col("postings") / col("size")).alias("share")
    )


def rank_skills_by_role(
    listings: DataFrame, skill_rows: DataFrame, k: int | None = None
) -> DataFrame:
    """Rank skills within each job group as `skill_rank`, keeping only the top `k` if given."""
    shares = compute_group_shares(
        listings, SkillSets.of(skill_rows).join(listings).pairs()
    )
    order_by = [desc("postings"), "skill"]
    if k is None:
        return with_row_index(shares, order_by, "skill_rank", by=["job_group"])
    return top_k(shares, order_by, k, "skill_rank", by=["job_group"])


def compute_role_skill_gaps(
    listings: DataFrame, skill_rows: DataFrame, k: int = 10
) -> DataFrame:
    """Return the `k` skills with the largest share increase for each ordered pair of job groups."""
    group_sizes = dict(listings.groupBy("job_group").count().collect())
    # Pivot each skill's shares into a single row, with one entry per job group.
    shares = array(
        *(
            count_if(col("job_group") == group) / size
            for group, size in group_sizes.items()
        )
    )
    share_by_group = map_from_arrays(
        array_literal(group_sizes), shares.cast("array<double>")
    )
    listing_skills = SkillSets.of(skill_rows).join(listings).pairs()
    gaps = (
        listing_skills.groupBy("skill")
        .agg(share_by_group.alias("shares"))
        .select("*", explode("shares").alias("to_group", "to_share"))
        .where(col("to_share") > 0)
        .select("*", explode("shares").alias("from_group", "from_share"))
        .withColumn("gap", rounded_sort_key(col("to_share") - col("from_share")))
        .where(col("gap") > 0)
    )
    top_gaps = top_k(
        gaps, [desc("gap"), "skill"], k, "gap_rank", by=["from_group", "to_group"]
    )
    return top_gaps.select(
        "from_group", "to_group", "gap_rank", "skill", "from_share", "to_share"
    )


def find_distinctive_skills(
    listings: DataFrame, skill_rows: DataFrame, by: str, k: int = 10
) -> DataFrame:
    """Return the `k` skills whose `share` most exceeds their `overall_share`, per value of `by`.

    Listings where `by` is null are excluded from both shares.
    """
    non_null_df = listings.where(isnotnull(by))
    group_sizes = with_group_total(
        value_counts(non_null_df, by, "size"), "size", [], "total"
    )
    listing_skills = SkillSets.of(skill_rows).join(non_null_df).pairs()
    counts = listing_skills.groupBy(by, "skill").agg(count("*").alias("postings"))
    shares = (
        with_group_total(counts, "postings", ["skill"], "everywhere")
        .join(group_sizes, by)
        .select(
            *counts.columns,
            (col("postings") / col("size")).alias("share"),
            (col("everywhere") / col("total")).alias("overall_share"),
        )
    )
    share_diff = rounded_sort_key(col("share") - col("overall_share"))
    return top_k(
        shares.where(share_diff > 0),
        [share_diff.desc(), "skill"],
        k,
        "skill_rank",
        by=[by],
    )


def compute_quarterly_trend(listings: DataFrame, skill_rows: DataFrame) -> DataFrame:
    """Return each skill's `share` of listings per `first_seen` quarter and in the previous quarter."""
    dated_df = listings.where(isnotnull("first_seen")).select(
        "posting_id", trunc("first_seen", "quarter").alias("quarter")
    )
    previous_quarter = add_months("quarter", -3)
    # The unpartitioned window is safe: there is only one row per calendar quarter.
    has_previous_quarter = (
        lag("quarter").over(Window.orderBy("quarter")) == previous_quarter
    )
    quarter_sizes = dated_df.groupBy("quarter").agg(count("*").alias("size"))
    quarters = broadcast(quarter_sizes.withColumn("comparable", has_previous_quarter))
    listing_skills = SkillSets.of(skill_rows).join(dated_df).pairs()
    shares = (
        listing_skills.groupBy("skill", "quarter")
        .agg(count("*").alias("postings"))
        .join(quarters, "quarter")
        .withColumn("share", col("postings") / col("size"))
    )
    skill_window = Window.partitionBy("skill").orderBy("quarter")
    previous_share = when(
        lag("quarter").over(skill_window) == previous_quarter,
        lag("share").over(skill_window),
    ).when(col("comparable"), 0.0)
    return shares.select(
        "skill", "quarter", "postings", "share", previous_share.alias("previous_share")
    )


def compare_demand_by_source(
    stored_postings: DataFrame,
    listings: DataFrame,
    skill_rows: DataFrame,
    skills: Sequence[str],
) -> DataFrame:
    """Compare demand for each of `skills` between search descriptions and job board skill lists."""
    conditions = {skill: array_contains("labels", skill) for skill in skills}
    search_df = stored_postings.select(
        match_skills(col("description"), skills).alias("labels")
    )
    board_df = with_skill_labels(
        listings, skill_rows, {skill: skill for skill in skills}
    )
    search_counts = count_by_condition(search_df, conditions).toDF(
        "skill", "search_postings", "search_share"
    )
    board_counts = count_by_condition(board_df, conditions).toDF(
        "skill", "board_postings", "board_share"
    )
    return search_counts.join(board_counts, "skill")


def build_listing_cube(
    listings: DataFrame,
    skill_rows: DataFrame,
    dictionary: Sequence[Skill] = SKILL_DICTIONARY,
    dimensions: Sequence[str] = ("seniority", "region"),
) -> DataFrame:
    """Count distinct listings for every subset of `dimensions` and `skill_cluster`.

    `rolled_up` is a bitmask of the rolled-up columns, with `skill_cluster` as the lowest bit. A
    listing can belong to several clusters, so it is counted once per cluster and once more for the
    all-clusters total. Each grouping set can then use a sum instead of a distinct count.
    """
    cluster_by_skill = {skill.name: skill.cluster for skill in dictionary}
    label_counts = (
        with_skill_labels(listings, skill_rows, cluster_by_skill)
        .groupBy(*dimensions, "labels")
        .agg(count("*").alias("postings"))
    )
    expanded_df = label_counts.withColumn("any_cluster", explode(array(lit(0), lit(1))))
    cluster = explode_outer(when(col("any_cluster") == 0, col("labels")))
    cluster_cols = ["any_cluster", "skill_cluster"]
    grouping_sets = [[*subset, *cluster_cols] for subset in _powerset(dimensions)]
    return (
        expanded_df.withColumn("skill_cluster", cluster)
        .groupingSets(grouping_sets, *cluster_cols, *dimensions)
        .agg(F.sum("postings").alias("postings"), grouping_id().alias("left_out"))
        .select(
            (2 * col("left_out") + col("any_cluster")).cast("int").alias("rolled_up"),
            *dimensions,
            "skill_cluster",
            "postings",
        )
    )


def _powerset(names: Sequence[str]) -> list[tuple[str, ...]]:
    return [
        subset for size in range(len(names) + 1) for subset in combinations(names, size)
    ]
