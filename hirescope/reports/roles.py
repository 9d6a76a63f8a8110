"""Reports on the roles advertised on the job board and on how well the title rules classify them.

`listings` has one row per listing with its `job_group`, as returned by `classified_listings`.
`listing_rows` is the raw export, including duplicates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    explode_outer,
    expr,
    get,
    greatest,
    isnotnull,
    isnull,
    lag,
    lit,
    lower,
    map_from_entries,
    posexplode,
    regr_slope,
    sequence,
    struct,
    trunc,
    try_divide,
    try_element_at,
    when,
)

from hirescope.functions.expressions import lookup
from hirescope.functions.text import normalize_name, collapse_whitespace
from hirescope.operators.frames import literal_df
from hirescope.operators.ranking import top_k, value_counts
from hirescope.operators.titles import (
    classified_listings,
    with_job_group,
    with_matching_rules,
)
from hirescope.settings import UNCLASSIFIED, TitleRule

PERIODS = {
    "week": "7 DAYS",
    "month": "1 MONTH",
    "quarter": "3 MONTHS",
    "year": "1 YEAR",
}


def get_top_titles(listing_rows: DataFrame, k: int = 20) -> DataFrame:
    """Return the top `k` titles by row count, without normalizing them."""
    counts = value_counts(listing_rows, "job_title")
    top_titles = top_k(counts, [desc("row_count"), "job_title"], k, "title_rank")
    return top_titles.select("title_rank", "job_title", "row_count")


def compute_market_share(listings: DataFrame) -> DataFrame:
    """Return each job group's `postings` count and `share` of the total."""
    counts = listings.groupBy("job_group").agg(count("*").alias("postings"))
    # The unpartitioned window is safe: one row per job group, bounded by the number of rules.
    total = F.sum("postings").over(Window.partitionBy())
    return counts.withColumn("share", col("postings") / total)


def count_postings_per_period(listings: DataFrame, period: str = "month") -> DataFrame:
    """Count `postings` per job group and period over the full date range, filling gaps with 0.

    `period` is a key of `PERIODS` and also the name of the period start date column. `period_no`
    is the zero-based period index.
    """
    counts = (
        listings.where(isnotnull("first_seen"))
        .groupBy("job_group", trunc("first_seen", period).alias(period))
        .agg(count("*").alias("postings"))
    )
    # From here on, the data size is bounded by the number of rules and periods.
    time_series = counts.groupBy("job_group").agg(
        map_from_entries(collect_list(struct(period, "postings"))).alias("series"),
        F.min(period).alias("first"),
        F.max(period).alias("last"),
    )
    global_window = Window.partitionBy()
    step = expr(f"INTERVAL {PERIODS[period]}")
    date_spine = sequence(
        F.min("first").over(global_window), F.max("last").over(global_window), step
    )
    posting_count = coalesce(try_element_at("series", col(period)), lit(0))
    return (
        time_series.withColumn("calendar", date_spine)
        .select(
            "job_group", "series", posexplode("calendar").alias("period_no", period)
        )
        .select("job_group", "period_no", period, posting_count.alias("postings"))
    )


def compute_trend(listings: DataFrame, period: str = "month") -> DataFrame:
    """Count postings per job group and period, with `share` of the period and `change` from the last."""
    posting_count = col("postings")
    previous_count = lag(posting_count).over(
        Window.partitionBy("job_group").orderBy(period)
    )
    return count_postings_per_period(listings, period).select(
        "job_group",
        period,
        "postings",
        try_divide(
            posting_count, F.sum(posting_count).over(Window.partitionBy(period))
        ).alias("share"),
        (posting_count - previous_count).alias("change"),
    )


def forecast_demand(listings: DataFrame, months_ahead: int = 3) -> DataFrame:
    """Forecast monthly postings per job group by least-squares linear regression, floored at 0."""
    trend_lines = (
        count_postings_per_period(listings, "month")
        .groupBy("job_group")
        .agg(
            coalesce(regr_slope("postings", "period_no"), lit(0.0)).alias("slope"),
            avg("postings").alias("mean"),
            (F.max("period_no") - avg("period_no")).alias("since_middle"),
            F.max("month").alias("last"),
        )
        .withColumn("ahead", explode(sequence(lit(1), lit(months_ahead))))
    )
    prediction = col("mean") + col("slope") * (col("since_middle") + col("ahead"))
    return trend_lines.select(
        "job_group",
        add_months("last", col("ahead")).alias("month"),
        greatest(prediction, lit(0.0)).alias("forecast"),
    )


def get_top_employers(listings: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` employers by listing count in each job group, with their `share` of it."""
    counts = listings.groupBy(
        "job_group", normalize_name(col("company")).alias("employer")
    ).agg(count("*").alias("postings"))
    group_sizes = counts.groupBy("job_group").agg(F.sum("postings").alias("size"))
    # Rank null employers last instead of filtering them first, so both branches can reuse `counts`.
    order_by = [isnull("employer"), desc("postings"), "employer"]
    top_employers = top_k(counts, order_by, k, "employer_rank", by=["job_group"]).where(
        isnotnull("employer")
    )
    share = col("postings") / col("size")
    return top_employers.join(broadcast(group_sizes), "job_group").select(
        "job_group", "employer_rank", "employer", "postings", share.alias("share")
    )


def compute_hiring_concentration(
    listings: DataFrame, by: Sequence[str] = ("job_group", "region")
) -> DataFrame:
    """Return the employer count, largest employer's share and Herfindahl index per market.

    The index is the sum of the squared shares: 1 for a single employer, 1/n for n equal ones.
    Listings without a company are excluded.
    """
    employer_counts = (
        listings.groupBy(*by, normalize_name(col("company")).alias("employer"))
        .agg(count("*").alias("size"))
        .where(isnotnull("employer"))
    )
    return employer_counts.groupBy(*by).agg(
        F.sum("size").alias("postings"),
        count("*").alias("employers"),
        (F.max("size") / F.sum("size")).alias("largest_share"),
        (F.sum(F.pow("size", 2)) / F.pow(F.sum("size"), 2)).alias("herfindahl"),
    )


def compute_rule_coverage(
    listing_rows: DataFrame, rules: Sequence[TitleRule]
) -> DataFrame:
    """Count the listings each rule matches, matches first, and matches but loses to another group."""
    match_counts = (
        with_matching_rules(listing_rows, "job_title", rules)
        .groupBy("matching_rules")
        .agg(count_distinct("posting_id").alias("listings"))
    )
    group_by_rule = {str(rule.rule_pos): rule.job_group for rule in rules}
    rule_pos = col("rule_pos")
    first_match = get("matching_rules", 0)
    is_overridden = lookup(rule_pos.cast("string"), group_by_rule) != lookup(
        first_match.cast("string"), group_by_rule
    )
    rule_counts = (
        match_counts.withColumn("rule_pos", explode_outer("matching_rules"))
        .groupBy("rule_pos")
        .agg(
            F.sum("listings").alias("matched"),
            F.sum(when(rule_pos == first_match, col("listings"))).alias("decided"),
            F.sum(when(is_overridden, col("listings"))).alias("lost_to_other_group"),
        )
    )
    all_rules = literal_df(
        listing_rows.sparkSession,
        rules,
        "rule_pos bigint, pattern string, job_group string",
    )
    return all_rules.join(rule_counts, "rule_pos", "left").fillna(0)


def compute_group_transitions(
    listing_rows: DataFrame,
    current_rules: Sequence[TitleRule],
    proposed_rules: Sequence[TitleRule],
) -> DataFrame:
    """Count how each job group's listings would be reclassified under the proposed rules."""
    current_df = with_job_group(listing_rows, rules=current_rules).withColumnRenamed(
        "job_group", "from_group"
    )
    transitions = (
        classified_listings(current_df, proposed_rules, "from_group")
        .groupBy("from_group", col("job_group").alias("to_group"))
        .agg(count("*").alias("postings"))
    )
    is_reclassified = col("from_group") != col("to_group")
    share = col("postings") / F.sum("postings").over(Window.partitionBy("from_group"))
    return transitions.select(
        "from_group",
        "to_group",
        is_reclassified.alias("moved"),
        "postings",
        share.alias("share"),
    )


def get_unmatched_titles(
    listing_rows: DataFrame, rules: Sequence[TitleRule], k: int = 20
) -> DataFrame:
    """Return the `k` most common titles that match no rule, ignoring case and whitespace."""
    raw_title_counts = (
        classified_listings(listing_rows, rules, "job_title")
        .groupBy("job_title")
        .agg(count_if(col("job_group") == UNCLASSIFIED).alias("postings"))
        .where(col("postings") > 0)
    )
    title_counts = raw_title_counts.groupBy(
        collapse_whitespace(lower("job_title")).alias("title")
    ).agg(F.sum("postings").alias("postings"), count("*").alias("spellings"))
    top_titles = top_k(
        title_counts.where(col("title") != ""),
        [desc("postings"), "title"],
        k,
        "title_rank",
    )
    return top_titles.select("title_rank", "title", "postings", "spellings")
