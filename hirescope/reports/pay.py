"""Pay reports on stored postings. Pay is the salary range midpoint, and all quantiles are exact."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    quarter,
    trunc,
    try_divide,
    when,
    year,
)

from hirescope.functions.expressions import array_literal, lookup
from hirescope.functions.pay import salary_midpoint, annualized_pay
from hirescope.functions.skills import match_skills
from hirescope.operators.frames import literal_df
from hirescope.operators.joins import null_safe_join
from hirescope.operators.partitioning import prepare_lookup
from hirescope.operators.quantiles import cumulative_counts, describe_by_group
from hirescope.schemas import PAY_PERIOD_COLUMN
from hirescope.settings import SKILL_NAMES

QUARTILES = {"q1_pay": 0.25, "median_pay": 0.5, "q3_pay": 0.75}


def with_pay(postings: DataFrame) -> DataFrame:
    """Add a `pay` column and drop postings without a valid salary range."""
    return postings.withColumn("pay", salary_midpoint()).where(isnotnull("pay"))


def summarize_pay(postings: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return posting counts (total and with pay) and the pay range, quartiles and mean per group."""
    return _aggregate_pay_stats(postings.withColumn("pay", salary_midpoint()), by)


def summarize_annual_pay(postings: DataFrame, by: Sequence[str]) -> DataFrame:
    """Like `summarize_pay`, for annualized pay, with added `hourly` and `unknown_period` counts."""
    pay_df = postings.withColumn("pay", annualized_pay())
    period_counts = pay_df.groupBy(*by).agg(
        count_if(isnotnull("pay") & (col(PAY_PERIOD_COLUMN) == "PH")).alias("hourly"),
        count_if(isnull("pay") & salary_midpoint().isNotNull()).alias("unknown_period"),
    )
    count_cols = ["postings", "with_pay", "hourly", "unknown_period"]
    pay_cols = ["min_pay", *QUARTILES, "max_pay", "mean_pay"]
    return null_safe_join(_aggregate_pay_stats(pay_df, by), period_counts, by).select(
        *by, *count_cols, *pay_cols
    )


def summarize_pay_by_skill(
    postings: DataFrame, skills: Sequence[str] = SKILL_NAMES
) -> DataFrame:
    """Like `summarize_pay`, grouped by mentioned skill. Skills with no postings are included."""
    mentions = postings.withColumn("pay", salary_midpoint()).select(
        "pay", explode(match_skills(col("description"), skills)).alias("skill")
    )
    all_skills = literal_df(postings.sparkSession, zip(skills), "skill string")
    summaries = null_safe_join(
        all_skills, _aggregate_pay_stats(mentions, ["skill"]), ["skill"], "left"
    )
    return summaries.fillna(0, ["postings", "with_pay"])


def compute_skill_premium(
    postings: DataFrame, skills: Sequence[str] = SKILL_NAMES
) -> DataFrame:
    """Compare the median pay of postings that do and do not mention a skill, per role and skill."""
    flagged_df = (
        with_pay(postings)
        .select("role", "pay", match_skills(col("description"), skills).alias("named"))
        .withColumn("skill", explode(array_literal(skills)))
        .withColumn("has_skill", array_contains("named", col("skill")))
    )
    medians = describe_by_group(
        flagged_df, ["role", "skill", "has_skill"], "pay", {"median": 0.5}
    )
    has_skill = col("has_skill")
    comparison_df = medians.groupBy("role", "skill").agg(
        F.sum(when(has_skill, col("rows")).otherwise(0)).alias("with_skill"),
        F.sum(when(~has_skill, col("rows")).otherwise(0)).alias("without_skill"),
        F.max(when(has_skill, col("median"))).alias("median_with"),
        F.max(when(~has_skill, col("median"))).alias("median_without"),
    )
    return comparison_df.withColumn(
        "pay_ratio", try_divide("median_with", "median_without")
    )


def compute_quarterly_trend(
    postings: DataFrame, regions: Mapping[str, str]
) -> DataFrame:
    """Return the median pay and its year-over-year ratio per role, region and quarter."""
    dated_df = (
        with_pay(postings)
        .where(isnotnull("posted_date"))
        .withColumn("region", lookup(col("state"), regions))
        .withColumn("quarter", trunc("posted_date", "quarter"))
    )
    medians = describe_by_group(
        dated_df, ["role", "region", "quarter"], "pay", {"median_pay": 0.5}
    )
    same_quarter_window = Window.partitionBy("role", "region", quarter("quarter"))
    prior_year_window = same_quarter_window.orderBy(year("quarter")).rangeBetween(
        -1, -1
    )
    return medians.select(
        "role",
        "region",
        "quarter",
        col("rows").alias("postings"),
        "median_pay",
        try_divide("median_pay", F.max("median_pay").over(prior_year_window)).alias(
            "year_ratio"
        ),
    )


def compute_percentile_ranks(postings: DataFrame) -> DataFrame:
    """Return the percentile rank of each posting with pay within its role, overall and by state.

    The rank is the fraction of postings with equal or lower pay. It is computed per distinct pay
    value and joined back, so the postings are not shuffled as long as the lookup table is small
    enough to broadcast.
    """
    pay_df = with_pay(postings).select("stored_id", "role", "state", "pay")
    cume_dist = col("rows_upto") / col("group_rows")
    counts = pay_df.groupBy("role", "state", "pay").agg(count("*").alias("postings"))
    role_ranks = cumulative_counts(counts, ["role"], "pay", "postings").select(
        "role", "pay", cume_dist.alias("role_fraction")
    )
    state_ranks = cumulative_counts(
        counts, ["role", "state"], "pay", "postings"
    ).select("role", "state", "pay", cume_dist.alias("state_fraction"))
    rank_lookup = prepare_lookup(
        null_safe_join(state_ranks, role_ranks, ["role", "pay"])
    )
    return null_safe_join(pay_df, rank_lookup, ["role", "state", "pay"]).select(
        *pay_df.columns, "role_fraction", "state_fraction"
    )


def _aggregate_pay_stats(pay_df: DataFrame, by: Sequence[str]) -> DataFrame:
    return describe_by_group(pay_df, by, "pay", QUARTILES).select(
        *by,
        col("rows").alias("postings"),
        col("valued_rows").alias("with_pay"),
        col("minimum").alias("min_pay"),
        *QUARTILES,
        col("maximum").alias("max_pay"),
        col("mean").alias("mean_pay"),
    )
