"""Approximate queries that use sketches to bound memory usage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirescope.reports import estimates
from hirescope.sources.store import Store
from hirescope.sources.tables import Tables


def approx_salary_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate pay quartiles by role and state, by role and overall, in a single pass."""
    return estimates.estimate_pay_quartiles(
        Tables(spark, data_dir).read("stored_postings")
    )


def approx_employers_per_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct employers per skill to separate broad demand from single-employer volume."""
    tables = Tables(spark, data_dir)
    return estimates.estimate_employers_per_skill(
        tables.listings("company"), tables.read("job_skills")
    )


def approx_distinct_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one sketch per role and day, then estimate distinct postings from the sketches."""
    sketches_df = estimates.build_daily_posting_sketches(
        Tables(spark, data_dir).read("raw_postings")
    )
    with Store.temporary(spark, "sketches").update() as txn:
        return estimates.estimate_distinct_postings(
            txn.replace("daily_posting_sketches", sketches_df)
        )


def approx_frequent_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter skills (at least 0.5% of all mentions) without counting the long tail."""
    return estimates.estimate_frequent_skills(
        Tables(spark, data_dir).read_spread("job_skills")
    )
