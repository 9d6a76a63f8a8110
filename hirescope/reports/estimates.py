"""Approximate reports built on fixed-size, mergeable sketches, for when exact ones cost too much."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    trunc,
)

from hirescope.functions.expressions import row_hash
from hirescope.functions.text import normalize_name
from hirescope.operators.skill_lists import SkillSets, explode_mentions
from hirescope.reports.pay import QUARTILES, with_pay
from hirescope.schemas import RAW_DEDUP_KEY

# HyperLogLog with 2**14 registers has a standard error of 0.8%.
_HLL_PRECISION = 14


def estimate_pay_quartiles(postings: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate pay quartiles per role and state, per role and overall, to within `rank_error`."""
    approx_quartiles = percentile_approx(
        "pay", list(QUARTILES.values()), math.ceil(1 / rank_error)
    )
    rollup_df = (
        with_pay(postings)
        .rollup("role", "state")
        .agg(count("*").alias("with_pay"), approx_quartiles.alias("quartiles"))
    )
    quartile_cols = (
        col("quartiles")[index].alias(name) for index, name in enumerate(QUARTILES)
    )
    return rollup_df.select("role", "state", "with_pay", *quartile_cols)


def estimate_employers_per_skill(
    listings: DataFrame, skill_rows: DataFrame
) -> DataFrame:
    """Return the exact listing count and approximate distinct employer count per skill."""
    employers = listings.select(
        "posting_id", normalize_name(col("company")).alias("employer")
    )
    listing_skills = SkillSets.of(skill_rows).join(employers).pairs()
    return listing_skills.groupBy("skill").agg(
        count("*").alias("postings"),
        hll_sketch_estimate(hll_sketch_agg("employer", _HLL_PRECISION)).alias(
            "employers"
        ),
    )


def build_daily_posting_sketches(staged_postings: DataFrame) -> DataFrame:
    """Return the `results` count and a HyperLogLog `sketch` of postings per role and fetch date."""
    return staged_postings.groupBy(
        "role", col("fetched_at").cast("date").alias("day")
    ).agg(
        count("*").alias("results"),
        hll_sketch_agg(row_hash(*RAW_DEDUP_KEY), _HLL_PRECISION).alias("sketch"),
    )


def estimate_distinct_postings(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches per role and month. Subtotal rows have null grouping keys."""
    monthly = sketches.withColumn("month", trunc("day", "month"))
    return monthly.cube("role", "month").agg(
        F.sum("results").alias("results"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("postings"),
    )


def estimate_frequent_skills(
    skill_rows: DataFrame, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Return every skill with at least `min_share` of all mentions, using a frequent-items sketch.

    The count error is less than `tolerance` times the total mentions, so skills up to
    2 * `tolerance` below `min_share` may also be returned.
    """
    threshold = min_share - tolerance
    # The sketch error is at most 3.5 / num_counters of the total, and at most 1 / threshold skills
    # can meet the threshold.
    num_counters = math.ceil(4 / tolerance)
    top_skills = call_function(
        "approx_top_k",
        col("skill"),
        lit(math.ceil(1 / (threshold - tolerance))),
        lit(num_counters),
    )
    return (
        explode_mentions(skill_rows)
        .agg(top_skills.alias("leaders"), count("*").alias("total_mentions"))
        .select(inline("leaders").alias("skill", "mentions"), "total_mentions")
        .where(col("mentions") >= threshold * col("total_mentions"))
    )
