"""Role group and title rule proposals for titles that no existing rule classifies.

Each title is normalised to a core title, so "Sr. BI Developer II (remote)" becomes "bi developer".
Frequent core titles become patterns, and patterns with similar skill profiles form a group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    desc,
    length,
    lower,
    max_by,
    min_by,
    octet_length,
    regexp_replace,
    sort_array,
    struct,
    trim,
    when,
)

from hirescope.functions.expressions import rounded_sort_key
from hirescope.functions.text import collapse_whitespace
from hirescope.operators.graph import connected_components
from hirescope.operators.partitioning import join_aggregate
from hirescope.operators.ranking import top_k, with_row_index
from hirescope.operators.skill_lists import SkillSets
from hirescope.operators.skill_profiles import (
    with_cosine_similarity,
    with_normalized_weights,
)
from hirescope.operators.titles import classified_listings
from hirescope.scratch import freeze
from hirescope.settings import UNCLASSIFIED, TitleRule

# Title prefixes and suffixes that indicate seniority rather than the role.
_RANK_PREFIX_PATTERN = (
    "assistant|associate|chief|director of|entry.level|graduate|head of|jr|junior|lead|principal"
    "|senior|sr|staff|trainee"
)
_RANK_SUFFIX_PATTERN = "i|ii|iii|iv|v|[1-5]|intern|trainee"

_MAX_SKILLS_SHOWN = 3


def propose_rules(
    listing_rows: DataFrame,
    skill_rows: DataFrame,
    rules: Sequence[TitleRule],
    min_listings: int = 3,
    min_similarity: float = 0.9,
) -> DataFrame:
    """Propose new title rules, numbered after `rules` so that existing rules take precedence.

    Every core title with at least `min_listings` unclassified listings gets a rule. Each includes
    its number of `postings`, its group's `typical_skills`, and the existing group with the most
    similar skills, in case that is a better fit. A group is named after its most frequent core title.
    """
    is_unclassified = col("job_group") == UNCLASSIFIED
    listings = classified_listings(listing_rows, rules, "job_title")
    listings = listings.withColumn(
        "core", when(is_unclassified, extract_core_title(col("job_title")))
    )
    listings = freeze(listings.drop("job_title"))
    core_titles = freeze(
        _frequent_core_titles(listings.where(is_unclassified), min_listings)
    )
    pairs = SkillSets.of(skill_rows).join(listings).pairs()
    skill_counts = freeze(
        pairs.groupBy("job_group", lower("core").alias("pattern"), "skill").count()
    )
    base_rates = skill_counts.groupBy("skill").agg(
        (F.sum("count") / listings.count()).alias("usual")
    )

    def build_profiles(patterns: DataFrame) -> DataFrame:
        """Build a skill profile per `owner`, with each skill's `excess` over its base rate."""
        sizes = patterns.groupBy("owner").agg(F.sum("postings").alias("postings"))
        counts = skill_counts.join(
            patterns.select("pattern", "owner"), "pattern"
        ).groupBy("owner", "skill")
        profiles = with_normalized_weights(
            counts.agg(F.sum("count").alias("count"))
        ).join(sizes, "owner")
        excess = rounded_sort_key(col("count") / col("postings") - col("usual"))
        return freeze(
            join_aggregate(profiles, base_rates, "skill").withColumn("excess", excess)
        )

    edges = _link_similar_titles(
        build_profiles(core_titles.withColumn("owner", col("pattern"))), min_similarity
    )
    components = connected_components(edges, "owner", "leader").toDF("pattern", "owner")
    grouped = core_titles.join(components, "pattern", "left")
    grouped = freeze(grouped.withColumn("owner", coalesce("owner", "pattern")))
    group_name = min_by("name", struct(-col("postings"), "pattern")).alias("job_group")
    groups = grouped.groupBy("owner").agg(group_name)
    groups = groups.join(
        _describe_profiles(
            build_profiles(grouped), skill_counts.where(~is_unclassified)
        ),
        "owner",
        "left",
    )

    # Put longer patterns first so that none is shadowed by one of its substrings.
    order = [length("pattern").desc(), "pattern"]
    next_rule_pos = max((rule.rule_pos for rule in rules), default=-1) + 1
    numbered = with_row_index(grouped, order, "rule_pos", next_rule_pos)
    proposals = join_aggregate(numbered, groups, "owner").fillna("", ["typical_skills"])
    return proposals.select(
        *TitleRule._fields, "postings", "typical_skills", "closest_group", "closeness"
    )


def extract_core_title(title: Column) -> Column:
    """Strip seniority prefixes and suffixes, and anything after a comma, dash or bracket."""
    without_prefix = regexp_replace(
        collapse_whitespace(title), rf"(?i)\A(?:(?:{_RANK_PREFIX_PATTERN})[.,]? )++", ""
    )
    main_part = regexp_replace(without_prefix, r"(?:[,;:(\[|]| [-–—/\"]).*", "")
    return regexp_replace(trim(main_part), rf"(?i) (?:{_RANK_SUFFIX_PATTERN})\z", "")


def _frequent_core_titles(unclassified: DataFrame, min_listings: int) -> DataFrame:
    """Return each frequent core title's lowercase `pattern`, most common `name` and `postings`."""
    spellings = unclassified.groupBy("core").count()
    core_titles = spellings.groupBy(lower("core").alias("pattern")).agg(
        min_by("core", struct(-col("count"), "core")).alias("name"),
        F.sum("count").alias("postings"),
    )
    # Very short patterns would match inside unrelated words.
    return core_titles.where(
        (col("postings") >= min_listings) & (octet_length("pattern") > 4)
    )


def _link_similar_titles(profiles: DataFrame, min_similarity: float) -> DataFrame:
    """Link each core title to its most similar `leader`, if it reaches `min_similarity`.

    A skill is a blocking key for a title if its `excess` is at least half the title's maximum, and
    the most frequent title in each block is its leader. Titles are compared only with the leaders
    of their blocks, which avoids an all-pairs comparison.
    """
    max_excess = profiles.groupBy("owner").agg(F.max("excess").alias("peak"))
    key_skills = join_aggregate(profiles, max_excess, "owner").where(
        "excess >= least(peak, peak / 2)"
    )
    leader = min_by("owner", struct(-col("postings"), "owner")).alias("leader")
    candidates = join_aggregate(
        key_skills, key_skills.groupBy("skill").agg(leader), "skill"
    ).where("owner != leader")
    scored = with_cosine_similarity(
        candidates.select("owner", "leader"), "owner", "leader", profiles
    )
    best = max_by("leader", struct(rounded_sort_key(col("cosine")), "leader"))
    return (
        scored.where(col("cosine") >= min_similarity)
        .groupBy("owner")
        .agg(best.alias("leader"))
    )


def _describe_profiles(profiles: DataFrame, classified_counts: DataFrame) -> DataFrame:
    overrepresented = profiles.where(col("excess") > 0)
    top_skills = top_k(
        overrepresented,
        [desc("excess"), "skill"],
        _MAX_SKILLS_SHOWN,
        "place",
        by=["owner"],
    )
    sorted_skills = sort_array(collect_list(struct("place", "skill")))["skill"]
    typical = top_skills.groupBy("owner").agg(
        array_join(sorted_skills, ",").alias("typical_skills")
    )

    existing = classified_counts.groupBy(col("job_group").alias("owner"), "skill")
    existing = with_normalized_weights(
        existing.agg(F.sum("count").alias("count"))
    ).drop("count")
    closest = (
        profiles.join(existing.toDF("closest_group", "skill", "their_weight"), "skill")
        .groupBy("owner", "closest_group")
        .agg(F.sum(col("weight") * col("their_weight")).alias("closeness"))
        .groupBy("owner")
        .agg(F.max(struct("closeness", "closest_group")).alias("best"))
    )
    return typical.join(closest.select("owner", "best.*"), "owner", "full")
