"""Reports on the location, timing and employment terms of stored postings."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    avg,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    get,
    isnotnull,
    lead,
    least,
    lit,
    posexplode,
    replace,
    sequence,
    size,
    sort_array,
    to_json,
    transform,
    when,
)

from hirescope.functions.expressions import lookup
from hirescope.functions.text import digest
from hirescope.operators.dedup import group_by_wide_key
from hirescope.operators.frames import union_by_name
from hirescope.operators.graph import connected_components
from hirescope.operators.joins import with_group_share
from hirescope.operators.partitioning import join_aggregate
from hirescope.operators.titles import with_job_group
from hirescope.settings import TITLE_RULES, TitleRule

_CITY_PLACEHOLDER = "\x01"


def count_by_location(postings: DataFrame) -> DataFrame:
    """Count postings per state (with its share of the total) and city (with its share of the state)."""
    city_counts = postings.groupBy("state", "city").agg(count("*").alias("postings"))
    state_counts = city_counts.groupBy("state").agg(F.sum("postings").alias("postings"))
    return union_by_name(
        with_group_share(city_counts, "postings", ["state"]).withColumn(
            "level", lit("city")
        ),
        with_group_share(state_counts, "postings", []).withColumn(
            "level", lit("state")
        ),
    ).select("level", "state", "city", "postings", "share")


def count_by_job_group(
    postings: DataFrame, group_col: str, rules: Sequence[TitleRule] = TITLE_RULES
) -> DataFrame:
    """Return each job group's posting count and share within each value of `group_col`."""
    counts = (
        with_job_group(postings, "title", rules)
        .groupBy(group_col, "job_group")
        .agg(count("*").alias("postings"))
    )
    # Each window partition is small: one row per job group.
    total = F.sum("postings").over(Window.partitionBy(group_col))
    return counts.withColumn("share", col("postings") / total)


def compute_role_concentration(
    postings: DataFrame, rules: Sequence[TitleRule] = TITLE_RULES
) -> DataFrame:
    """Return each job group's share of a state's postings and its ratio to the national share."""
    state_shares = count_by_job_group(postings, "state", rules).withColumnRenamed(
        "share", "state_share"
    )
    group_sizes = state_shares.groupBy("job_group").agg(F.sum("postings").alias("size"))
    # The unpartitioned window is safe: there is only one row per job group.
    national_total = F.sum("size").over(Window.partitionBy())
    national_shares = group_sizes.withColumn("national", col("size") / national_total)
    return state_shares.join(broadcast(national_shares), "job_group").select(
        *state_shares.columns,
        (col("state_share") / col("national")).alias("concentration"),
    )


def summarize_work_terms(postings: DataFrame, regions: Mapping[str, str]) -> DataFrame:
    """Return the share, remote share and mean days open of each employment type per region and role."""
    days_open = datediff("close_date", "posted_date")
    market_cols = ["region", "role"]
    type_stats = (
        postings.withColumn("region", lookup(col("state"), regions))
        .groupBy(*market_cols, "employment_type")
        .agg(
            count("*").alias("postings"),
            (count_if("is_remote") / count("*")).alias("remote_share"),
            avg(when(days_open >= 0, days_open)).alias("mean_days_open"),
        )
    )
    return with_group_share(type_stats, "postings", market_cols, "type_share").select(
        *market_cols,
        "employment_type",
        "postings",
        "type_share",
        "remote_share",
        "mean_days_open",
    )


def count_open_by_day(postings: DataFrame) -> DataFrame:
    """Count open, opened and closing postings per role and day, up to the latest posted date.

    Postings are never exploded into one row per day. Each contributes +1 on its posted date and -1
    after its close date, and the running sum is taken over at most one row per role and day.
    """
    intervals = postings.where(col("close_date") >= col("posted_date"))
    endpoints = posexplode(array("posted_date", "close_date")).alias("end", "day")
    events = (
        intervals.select("role", endpoints)
        .groupBy("role", "day")
        .agg(
            count_if(col("end") == 0).alias("opened"),
            count_if(col("end") == 1).alias("closing"),
        )
    )
    role_window = Window.partitionBy("role").orderBy("day")
    max_posted_date = intervals.agg(F.max("posted_date")).scalar()
    running_totals = events.withColumns(
        {
            "still_open": F.sum(col("opened") - col("closing")).over(role_window),
            "next_event": lead("day").over(role_window),
        }
    ).withColumn(
        "quiet_days", datediff(least(date_sub("next_event", 1), max_posted_date), "day")
    )
    days_to_fill = when(col("still_open") > 0, col("quiet_days")).otherwise(0)
    daily_df = running_totals.where(col("quiet_days") >= 0).withColumn(
        "later", explode(sequence(lit(0), days_to_fill))
    )
    is_event_day = (col("later") == 0).cast("long")
    return daily_df.select(
        "role",
        date_add("day", col("later")).alias("day"),
        (col("still_open") + is_event_day * col("closing")).alias("open_postings"),
        (is_event_day * col("opened")).alias("opened"),
        (is_event_day * col("closing")).alias("closing"),
    )


def find_reposts(postings: DataFrame) -> DataFrame:
    """Find jobs posted on more than one day with the same title, location and description."""
    dated_df = postings.where(isnotnull("posted_date"))
    # The collected set is bounded by the number of calendar days, however many rows a job has.
    jobs = group_by_wide_key(
        dated_df.withColumn("description", digest(col("description"))),
        ["title", "city", "state", "description"],
    ).agg(
        F.min("stored_id").alias("first_stored_id"),
        sort_array(collect_set("posted_date")).alias("days"),
    )
    gaps = transform("days", lambda day, index: datediff(day, get("days", index - 1)))
    return jobs.where(size("days") > 1).select(
        "first_stored_id",
        "title",
        "city",
        "state",
        size("days").cast("long").alias("times_posted"),
        array_min("days").alias("first_posted"),
        array_max("days").alias("last_posted"),
        array_max(gaps).alias("longest_gap_days"),
    )


def find_cross_posts(postings: DataFrame) -> DataFrame:
    """Find jobs advertised in more than one city with the same title and description.

    Descriptions match if they are identical or differ only in each posting's own city name.
    """

    def hash_with_title(text: Column) -> Column:
        return digest(to_json(array("title", text)))

    job_key = ["title", "job"]
    description = col("description")
    hashed_df = postings.where(description != "").withColumn(
        "node", hash_with_title(description)
    )
    city_mentions = hashed_df.where(
        (col("city") != "") & description.contains(col("city"))
    )
    template_hash = hash_with_title(
        replace(description, "city", lit(_CITY_PLACEHOLDER))
    ).alias("template")
    components = connected_components(
        city_mentions.select("node", template_hash).distinct(), "node", "template"
    )
    state_counts = (
        join_aggregate(hashed_df, components, "node", "left")
        .withColumn("job", coalesce("component", "node"))
        .groupBy(*job_key, "state")
        .agg(
            F.min("stored_id").alias("first_stored_id"),
            count("*").alias("postings"),
            count_distinct("city").alias("cities"),
        )
    )
    jobs = state_counts.groupBy(*job_key).agg(
        F.min("first_stored_id").alias("first_stored_id"),
        F.sum("postings").alias("postings"),
        F.sum("cities").alias("cities"),
        count("*").alias("states"),
    )
    multi_city_jobs = jobs.where(col("cities") > 1)
    return multi_city_jobs.select(
        "first_stored_id", "title", "postings", "cities", "states"
    )


def union_sources(
    stored_postings: DataFrame,
    listing_rows: DataFrame,
    rules: Sequence[TitleRule] = TITLE_RULES,
) -> DataFrame:
    """Union search postings with job board listings and classify both with the same title rules."""
    search_df = stored_postings.withColumnRenamed("stored_id", "source_id")
    column_mapping = {
        "posting_id": "source_id",
        "job_title": "title",
        "job_location": "city",
        "first_seen": "posted_date",
    }
    board_df = listing_rows.select(*column_mapping, "company", "seniority").distinct()
    combined_df = union_by_name(
        search_df.withColumn("source", lit("search")),
        board_df.withColumnsRenamed(column_mapping).withColumn("source", lit("board")),
    )
    return with_job_group(combined_df, "title", rules).select(
        "source",
        "source_id",
        "title",
        "job_group",
        "company",
        "seniority",
        "city",
        "state",
        "posted_date",
        "employment_type",
    )
