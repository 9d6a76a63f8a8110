"""Data quality checks and row count reconciliation for each step of a load.

Descriptions that are only compared, not returned, are hashed to reduce shuffle size.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    lower,
    row_number,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from hirescope.etl.cleaning import first_sightings, with_city_and_state
from hirescope.functions.dates import (
    ISO_ONLY,
    DateLayout,
    detect_layout,
    to_date_or_null,
)
from hirescope.functions.locations import written_state
from hirescope.functions.pay import cents
from hirescope.functions.skills import parse_skill_list
from hirescope.functions.text import digest, strip
from hirescope.operators.dedup import group_by_wide_key
from hirescope.operators.frames import union_by_name
from hirescope.operators.profiling import profile_columns
from hirescope.operators.ranking import top_k
from hirescope.schemas import (
    MERGE_KEY,
    POSITION,
    RUN_POSITION_COLUMNS,
    RAW_DEDUP_KEY,
    STORED_POSTINGS,
    require_columns,
)
from hirescope.settings import EMPLOYMENT_TYPES, US_STATES

# Posting columns whose changes between runs are recorded in the version history.
TRACKED_COLUMNS = ("close_date", "salary_min", "salary_max", "is_remote")

_REQUIRED_COLUMNS = (*POSITION, "fetched_at", "role", "is_remote")


def extract_profile(staged_df: DataFrame) -> DataFrame:
    """Profile the columns of the staged results for each `stage`: raw and deduplicated."""

    def profile_stage(stage: str, df: DataFrame) -> DataFrame:
        payload_df = df.drop(*POSITION, "fetched_at")
        return profile_columns(payload_df).select(lit(stage).alias("stage"), "*")

    deduplicated_df = first_sightings(_hash_description(staged_df))
    return profile_stage("raw", staged_df).union(
        profile_stage("deduplicated", deduplicated_df)
    )


def missing_value_drift(staged_df: DataFrame, z_threshold: float = 4.0) -> DataFrame:
    """Compare each run's missing-value ratio per column with that of all other runs.

    `z_score` is the two-proportion test statistic, or null if undefined. A run is `unusual` if the
    absolute score exceeds `z_threshold`, as happens when the service renames or drops a field.
    Empty strings count as missing, because absent descriptions are staged that way. Duplicate rows
    are counted once.
    """
    columns = [name for name in staged_df.columns if name not in _REQUIRED_COLUMNS]
    missing_flags = ((isnull(name) | (col(name) == "")).alias(name) for name in columns)
    missing_counts = (count_if(name).alias(name) for name in columns)
    run_counts = (
        staged_df.select(*POSITION, *missing_flags)
        .distinct()
        .groupBy("run_id")
        .agg(count("*").alias("rows"), *missing_counts)
        .unpivot(["run_id", "rows"], columns, "column_name", "nulls")
    )
    totals = run_counts.groupBy("column_name").agg(
        F.sum("rows").alias("all_rows"), F.sum("nulls").alias("all_nulls")
    )
    run_rows = col("rows")
    other_rows = col("all_rows") - col("rows")
    null_ratio = col("nulls") / run_rows
    baseline_ratio = try_divide(col("all_nulls") - col("nulls"), other_rows)
    pooled_ratio = col("all_nulls") / col("all_rows")
    variance = (
        pooled_ratio
        * (1 - pooled_ratio)
        * (1 / run_rows + try_divide(lit(1), other_rows))
    )
    z_score = try_divide(null_ratio - baseline_ratio, sqrt(variance))
    # `totals` has one row per column, so it is small enough to broadcast.
    return run_counts.join(broadcast(totals), "column_name").select(
        "run_id",
        "column_name",
        null_ratio.alias("null_ratio"),
        baseline_ratio.alias("usual_ratio"),
        z_score.alias("z_score"),
        coalesce(F.abs(z_score) > z_threshold, lit(False)).alias("unusual"),
    )


def audit_date_parsing(
    staged_df: DataFrame, layouts: Sequence[DateLayout] = ISO_ONLY
) -> DataFrame:
    """Parse each result's posted and close dates as cleaning does, and report the layout used."""
    parsed_cols = []
    for prefix in ("posted", "close"):
        raw_date = col(f"{prefix}_date")
        parsed_cols.append(to_date_or_null(raw_date, layouts).alias(f"{prefix}_date"))
        parsed_cols.append(detect_layout(raw_date, layouts).alias(f"{prefix}_layout"))
    return staged_df.select(*POSITION, *parsed_cols).distinct()


def preview_results(staged_df: DataFrame, n: int = 5) -> DataFrame:
    """Return the first `n` results of each run."""
    preview_cols = ["role", "title", "location", "posted_date"]
    results = staged_df.select(*POSITION, *preview_cols).distinct()
    top_results = top_k(results, RUN_POSITION_COLUMNS, n, "row_no", by=["run_id"])
    return top_results.select("run_id", "row_no", *preview_cols)


def validate_postings(
    stored_df: DataFrame, states: Collection[str] = US_STATES
) -> DataFrame:
    """Return a (`stored_id`, `problem`) row for every check that a stored posting fails."""
    require_columns(stored_df.schema, STORED_POSTINGS, "Stored postings")
    min_cents = col("low_cents")
    max_cents = col("high_cents")
    checks = {
        "no_title": isnull("title") | (col("title") == ""),
        "no_description": isnull("description") | (col("description") == ""),
        "no_posted_date": isnull("posted_date"),
        "closes_before_posted": col("close_date") < col("posted_date"),
        "unknown_state": ~coalesce(col("state").isin(list(states)), lit(False)),
        "unknown_employment_type": ~col("employment_type").isin(
            *EMPLOYMENT_TYPES.values()
        ),
        "bad_salary": (isnotnull("salary_min") & min_cents.isNull())
        | (isnotnull("salary_max") & max_cents.isNull()),
        "reversed_salary": min_cents > max_cents,
    }
    failed_checks = array(
        *(when(condition, problem) for problem, condition in checks.items())
    )
    violations = (
        stored_df.withColumn("low_cents", cents(col("salary_min")))
        .withColumn("high_cents", cents(col("salary_max")))
        .select("stored_id", explode(failed_checks).alias("problem"))
        .where(isnotnull("problem"))
    )
    # Join on the unique ID rather than the merge key to avoid skew from heavily duplicated keys.
    latest = (
        _hash_description(stored_df)
        .groupBy(*MERGE_KEY)
        .agg(F.max("stored_id").alias("stored_id"))
    )
    duplicates = stored_df.select("stored_id").join(
        latest.select("stored_id"), "stored_id", "left_anti"
    )
    return violations.unionByName(duplicates.withColumn("problem", lit("repeated_key")))


def row_count_funnel(
    staged_df: DataFrame, stored_df: DataFrame, states: Collection[str] = US_STATES
) -> DataFrame:
    """Count each run's rows after every step, ending with the merge keys first seen in that run."""
    raw_counts = staged_df.groupBy("run_id").agg(
        count("*").alias("delivered"),
        count_distinct(*RUN_POSITION_COLUMNS).alias("distinct_rows"),
    )
    deduplicated_df = (
        _hash_description(staged_df).select("run_id", *RAW_DEDUP_KEY).distinct()
    )
    key_counts = (
        with_city_and_state(deduplicated_df)
        .withColumn("posted_date", to_date_or_null(col("posted_date")))
        .groupBy("run_id", *MERGE_KEY)
        .agg(count("*").alias("results"))
    )
    is_valid_state = col("state").isin(list(states))
    cleaning_counts = key_counts.groupBy("run_id").agg(
        F.sum("results").alias("deduplicated"),
        F.sum(when(is_valid_state, col("results")).otherwise(0)).alias("cleaned"),
        count_if(is_valid_state).alias("merge_keys"),
    )
    new_key_counts = (
        union_by_name(key_counts, _hash_description(stored_df).select(*MERGE_KEY))
        .groupBy(*MERGE_KEY)
        .agg(F.min("run_id").alias("run_id"), bool_or(isnull("run_id")).alias("stored"))
        .groupBy("run_id")
        .agg(count_if(is_valid_state & ~col("stored")).alias("new_keys"))
    )
    # Joins would push different filters into the two uses of `key_counts`, computing it twice.
    step_counts = union_by_name(raw_counts, cleaning_counts, new_key_counts).fillna(
        0, ["new_keys"]
    )
    totals = step_counts.groupBy("run_id").agg(
        *(F.sum(name).alias(name) for name in step_counts.columns[1:])
    )
    return totals.where(isnotnull("delivered"))


def location_rejects(
    staged_df: DataFrame, states: Collection[str] = US_STATES
) -> DataFrame:
    """Return each location the state filter rejects, with the reason and result and run counts."""
    location = col("location")
    state = written_state(location)
    reason = (
        when(location.isNull() | (strip(location) == ""), "missing")
        .when(state.isNull(), "no_comma")
        .when(state.contains(","), "extra_comma")
        .when(lower(state).isin([name.lower() for name in states]), "state_case")
        .otherwise("unknown_state")
    )
    return (
        staged_df.where(~state.isin(list(states)).eqNullSafe(True))
        .groupBy("location", "run_id")
        .agg(count_distinct(*RUN_POSITION_COLUMNS).alias("results"))
        .groupBy("location")
        .agg(F.sum("results").alias("results"), count("*").alias("runs"))
        .select("location", reason.alias("reason"), "results", "runs")
    )


def term_overlap(staged_df: DataFrame) -> DataFrame:
    """For each pair of search terms, count the results that both return in the same run.

    Results are pre-aggregated by the set of terms that returned them. Only those sets are
    exploded, and their size is bounded by the number of search terms.
    """
    term_set_counts = (
        group_by_wide_key(_hash_description(staged_df), ["run_id", *RAW_DEDUP_KEY])
        .agg(sort_array(collect_set("role")).alias("roles"))
        .groupBy("roles")
        .agg(count("*").alias("results"))
    )
    pair_counts = (
        term_set_counts.withColumn("role", explode("roles"))
        .withColumn("other_role", explode("roles"))
        .groupBy("role", "other_role")
        .agg(F.sum("results").alias("shared_results"))
    )
    # A term's largest overlap is with itself, so the maximum is its total result count.
    term_total = F.max("shared_results").over(Window.partitionBy("role"))
    return pair_counts.withColumn("share", col("shared_results") / term_total).where(
        "role != other_role"
    )


def version_history(staged_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per range of runs with unchanged `TRACKED_COLUMNS`.

    Rows are deduplicated per posting and run before the window is applied, so the size of each
    window partition is bounded by the number of runs.
    """
    deduplicated_df = first_sightings(
        staged_df.select(*POSITION, *RAW_DEDUP_KEY, *TRACKED_COLUMNS)
    )
    posting_window = Window.partitionBy("key_hash", *RAW_DEDUP_KEY).orderBy("run_id")
    unbounded_window = posting_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    tracked_values = struct(*TRACKED_COLUMNS)
    changes = (
        deduplicated_df.withColumn("key_hash", xxhash64(*RAW_DEDUP_KEY))
        .withColumns(
            {
                "changed": ~tracked_values.eqNullSafe(
                    lag(tracked_values).over(posting_window)
                ),
                "sighting": row_number().over(posting_window),
                "past_the_last": count("*").over(unbounded_window) + 1,
            }
        )
        .where("changed")
    )
    next_change = coalesce(lead("sighting").over(posting_window), "past_the_last")
    return changes.select(
        *RAW_DEDUP_KEY,
        row_number().over(posting_window).alias("version"),
        *TRACKED_COLUMNS,
        col("run_id").alias("from_run_id"),
        lead("run_id").over(posting_window).alias("to_run_id"),
        (next_change - col("sighting")).alias("sightings"),
    )


def listing_mismatches(listings_df: DataFrame, skills_df: DataFrame) -> DataFrame:
    """Reconcile listings with skills and return mismatched IDs with `problem` and row counts."""
    skill_list = parse_skill_list(col("job_skills"))
    skill_set = concat_ws(",", sort_array(array_distinct(skill_list)))
    combined_df = union_by_name(
        listings_df.select("posting_id"),
        skills_df.select("posting_id", skill_set.alias("set")),
    )
    # An ID's skill sets are all identical if and only if their min equals their max.
    posting_stats = combined_df.groupBy("posting_id").agg(
        count_if(isnull("set")).alias("posting_rows"),
        count("set").alias("skill_rows"),
        F.min("set").alias("lowest"),
        F.max("set").alias("highest"),
    )
    problem = (
        when(col("posting_rows") == 0, "no_listing")
        .when(col("skill_rows") == 0, "no_skill_row")
        .when(col("highest") == "", "empty_list")
        .when(col("lowest") != col("highest"), "conflicting_lists")
    )
    checked_df = posting_stats.select(
        "posting_id", problem.alias("problem"), "posting_rows", "skill_rows"
    )
    return checked_df.where(isnotnull("problem"))


def _hash_description(postings_df: DataFrame) -> DataFrame:
    return postings_df.withColumn("description", digest(col("description")))
