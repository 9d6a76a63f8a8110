"""Streaming queries over search results. See `start_foreach_batch` for `interval` and restarts."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_set,
    flatten,
    isnull,
    lit,
    size,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from hirescope.etl import postings_table
from hirescope.etl.cleaning import clean
from hirescope.etl.staging import append_staged_pages, with_item_count
from hirescope.operators.dedup import group_by_wide_key
from hirescope.operators.partitioning import spread
from hirescope.schemas import PAGE_KEY, POSITION, RAW_DEDUP_KEY
from hirescope.settings import US_STATES
from hirescope.sources.store import Transaction, Store
from hirescope.streaming.upkeep import (
    update_running_totals,
    deduplicate_stream,
    start_foreach_batch,
)

FETCH_HEALTH = "fetch_health"
SIGHTINGS = "sightings"


def ingest_pages(
    pages: DataFrame,
    store: Store,
    states: Collection[str] = US_STATES,
    interval: str | None = None,
) -> StreamingQuery:
    """Stage, clean and merge pages into the postings table as they arrive.

    Runs may arrive out of order, more than once, or split across batches. Deduplication is per run,
    so each batch is cleaned together with the rows previously staged for the same runs.
    """

    def merge_batch(txn: Transaction, batch_df: DataFrame) -> None:
        postings_table.merge(
            txn, clean(append_staged_pages(txn, spread(batch_df)), states)
        )

    return start_foreach_batch(pages, store, "ingest", merge_batch, interval)


def monitor_fetch_health(
    pages: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Maintain `FETCH_HEALTH`: page, failure, empty-page and item counts per day and search term."""
    item_counts = with_item_count(pages).select(
        *PAGE_KEY, col("fetched_at").cast("date").alias("day"), "role", "items"
    )

    def update_counts(txn: Transaction, new_pages: DataFrame) -> None:
        increments = new_pages.select(
            "day",
            "role",
            lit(1).alias("pages"),
            isnull("items").cast("int").alias("failed_pages"),
            col("items").eqNullSafe(0).cast("int").alias("empty_pages"),
            coalesce("items", lit(0)).alias("items"),
        )
        update_running_totals(txn, FETCH_HEALTH, increments, ["day", "role"])

    return start_foreach_batch(
        deduplicate_stream(item_counts), store, FETCH_HEALTH, update_counts, interval
    )


def track_sightings(
    staged_df: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Maintain the `SIGHTINGS` table that `read_sightings` queries.

    Each batch appends one partial aggregate per posting, and these are merged on read. The query is
    therefore stateless and never reads or rewrites existing data.
    """
    fetch_date = col("fetched_at").cast("date")

    def append_summaries(txn: Transaction, batch_df: DataFrame) -> None:
        summaries = group_by_wide_key(batch_df, RAW_DEDUP_KEY).agg(
            F.min(fetch_date).alias("first_seen"),
            F.max(fetch_date).alias("last_seen"),
            collect_set("run_id").alias("run_ids"),
            F.min(struct(*POSITION, "role")).alias("first"),
        )
        txn.append(SIGHTINGS, summaries.drop("_hash"))

    return start_foreach_batch(staged_df, store, SIGHTINGS, append_summaries, interval)


def read_sightings(store: Store) -> DataFrame:
    """Return each posting's first and last fetch dates, run count and first search role."""
    return _merge_summaries(store.read(SIGHTINGS)).select(
        *RAW_DEDUP_KEY,
        "first_seen",
        "last_seen",
        size("run_ids").cast("long").alias("runs"),
        col("first.role").alias("first_role"),
    )


def compact_sightings(store: Store) -> None:
    """Compact `SIGHTINGS` to one row per posting, making reads cheaper without changing results."""
    with store.update() as txn:
        txn.replace(SIGHTINGS, _merge_summaries(txn.read(SIGHTINGS)))


def _merge_summaries(summaries: DataFrame) -> DataFrame:
    merged = group_by_wide_key(summaries, RAW_DEDUP_KEY).agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        array_distinct(flatten(collect_set("run_ids"))).alias("run_ids"),
        F.min("first").alias("first"),
    )
    return merged.drop("_hash")
