"""Incrementally update the dashboard's headline metrics from new warehouse rows.

Each update appends per-listing facts derived from the new rows. For the affected listings only, it
retracts the old facts from the totals and adds the updated ones, so cost scales with batch size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, isnotnull, lit, struct, when

from hirescope.etl import warehouse
from hirescope.functions.skills import parse_skill_list
from hirescope.functions.text import natural_sort_key
from hirescope.operators.frames import create_empty_df, union_by_name
from hirescope.operators.joins import with_group_share
from hirescope.operators.partitioning import (
    range_partition_and_sort,
    build_range_filter,
)
from hirescope.operators.titles import with_job_group
from hirescope.settings import HEADLINE_SKILLS, TITLE_RULES, TitleRule
from hirescope.sources.store import Transaction

FIGURES_TABLE = "dashboard_figures"

_FACTS_TABLE = "dashboard_facts"
_PROCESSED_PARTS_KEY = "dashboard_counted_parts"
_DIMENSION_COLUMNS = ("job_group", "seniority", "region")
_SKILL_FLAGS = {"with_" + skill.replace(" ", "_"): skill for skill in HEADLINE_SKILLS}


def catch_up(draft: Transaction, rules: Sequence[TitleRule] = TITLE_RULES) -> None:
    """Incrementally sync `FIGURES_TABLE` with the warehouse tables in the same store.

    The table holds listing counts, shares and headline skill counts per role group, seniority and
    region. The latest row for each listing is used: bulk-loaded rows sort first, then files in
    natural path order, regardless of arrival time. Use the same rules for every update to a store.
    """
    new_facts = _merge_facts(_read_new_facts(draft, rules))
    existing_facts = (
        draft.read(_FACTS_TABLE)
        if _FACTS_TABLE in draft
        else create_empty_df(draft.spark, new_facts.schema)
    )
    new_facts = draft.append(
        _FACTS_TABLE, range_partition_and_sort(new_facts, "posting_id")
    )
    candidate_facts = existing_facts.where(build_range_filter(new_facts, "posting_id"))
    old_facts = _merge_facts(candidate_facts.join(new_facts, "posting_id", "semi"))

    deltas = [
        _signed_counts(_merge_facts(old_facts.union(new_facts)), 1),
        _signed_counts(old_facts, -1),
    ]
    combined_df = union_by_name(
        *deltas, *([draft.read(FIGURES_TABLE)] if FIGURES_TABLE in draft else [])
    )
    totals = combined_df.groupBy(*_DIMENSION_COLUMNS).agg(
        *(F.sum(c).alias(c) for c in ("postings", *_SKILL_FLAGS))
    )
    metrics = with_group_share(totals.where(col("postings") > 0), "postings", [])
    draft.replace(
        FIGURES_TABLE,
        metrics.select(*_DIMENSION_COLUMNS, "postings", "share", *_SKILL_FLAGS),
    )


def _read_new_facts(draft: Transaction, rules: Sequence[TitleRule]) -> DataFrame:
    """Read facts from unprocessed warehouse parts and mark those parts as processed.

    Reprocessing a row is idempotent, so tables can be compacted between updates.
    """
    processed_parts = draft.notes.setdefault(_PROCESSED_PARTS_KEY, {})
    new_rows = {}
    for table in (warehouse.LISTINGS_TABLE, warehouse.SKILLS):
        parts = set(draft.folders(table))
        new_rows[table] = warehouse.read_table(
            draft, table, parts - set(processed_parts.get(table, ()))
        )
        processed_parts[table] = sorted(parts)

    ordering_struct = struct(
        natural_sort_key(col("source_file")).alias("file"),
        "record_no",
        *_DIMENSION_COLUMNS,
    )
    listings_df = with_job_group(new_rows[warehouse.LISTINGS_TABLE], "job_title", rules)
    skills_df = new_rows[warehouse.SKILLS].withColumn(
        "items", parse_skill_list(col("job_skills"))
    )
    flags = (
        array_contains("items", skill).alias(name)
        for name, skill in _SKILL_FLAGS.items()
    )
    return union_by_name(
        listings_df.select("posting_id", ordering_struct.alias("latest")),
        skills_df.select("posting_id", *flags),
    )


def _merge_facts(facts: DataFrame) -> DataFrame:
    return facts.groupBy("posting_id").agg(
        *(F.max(c).alias(c) for c in ("latest", *_SKILL_FLAGS))
    )


def _signed_counts(facts: DataFrame, sign: int) -> DataFrame:
    return facts.where(isnotnull("latest")).select(
        *(col("latest")[name].alias(name) for name in _DIMENSION_COLUMNS),
        lit(sign).alias("postings"),
        *(when(col(name), sign).otherwise(0).alias(name) for name in _SKILL_FLAGS),
    )
