"""Sorting job titles into role groups by substring rules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    isnotnull,
    lit,
    lower,
    when,
)

from hirescope.settings import TITLE_RULES, UNCLASSIFIED, TitleRule


def with_job_group(
    df: DataFrame, title: str = "job_title", rules: Sequence[TitleRule] = TITLE_RULES
) -> DataFrame:
    """Add `job_group`: the group of the earliest rule found in the title, or else `Other`."""
    lowered = col("_lowered")
    tries = [
        when(lowered.contains(rule.pattern), rule.job_group)
        for rule in _drop_shadowed_rules(rules)
    ]
    return (
        df.withColumn("_lowered", lower(title))
        .withColumn("job_group", coalesce(*tries, lit(UNCLASSIFIED)))
        .drop("_lowered")
    )


def with_matching_rules(
    df: DataFrame, title: str, rules: Sequence[TitleRule]
) -> DataFrame:
    """Add `matching_rules`: the positions of all rules found in the title, lowest first."""
    tries = (
        when(col("_lowered").contains(rule.pattern), rule.rule_pos)
        for rule in sorted(rules)
    )
    return (
        df.withColumn("_lowered", lower(title))
        .withColumn(
            "matching_rules", array_compact(array(*tries).cast("array<bigint>"))
        )
        .drop("_lowered")
    )


def deduplicate_listings(listing_rows: DataFrame, *columns: str) -> DataFrame:
    """Each listing once, as `posting_id` and the given columns. Rows with one id are copies."""
    # Joins add this filter anyway. Having it everywhere lets all uses in a plan share one shuffle.
    return (
        listing_rows.where(isnotnull("posting_id"))
        .select("posting_id", *columns)
        .distinct()
    )


def classified_listings(
    listing_rows: DataFrame, rules: Sequence[TitleRule], *columns: str
) -> DataFrame:
    """Each listing once, as `posting_id`, `job_group` and the given columns.

    Titles are classified first so that the shuffle which removes repeated rows carries no text.
    """
    classified = with_job_group(listing_rows, "job_title", rules)
    return deduplicate_listings(classified, "job_group", *columns)


def _drop_shadowed_rules(rules: Sequence[TitleRule]) -> list[TitleRule]:
    """The rules in order, without those that contain an earlier pattern and so never decide."""
    kept: list[TitleRule] = []
    for rule in sorted(rules):
        if not any(earlier.pattern in rule.pattern for earlier in kept):
            kept.append(rule)
    return kept
