"""Streaming queries over job board files. See `start_foreach_batch` for `interval` and restarts."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    desc,
    explode,
    isnotnull,
    lit,
    sequence,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from hirescope.etl import live_figures, warehouse
from hirescope.etl.deliveries import (
    QUARANTINE_COLUMNS,
    destination_table,
    parse_records,
)
from hirescope.functions.expressions import lookup
from hirescope.operators.frames import create_empty_df, union_by_name
from hirescope.operators.partitioning import (
    range_partition_and_sort,
    build_range_filter,
)
from hirescope.operators.ranking import top_k
from hirescope.operators.skill_lists import count_mentions, explode_mentions
from hirescope.operators.titles import with_job_group
from hirescope.session import run_concurrently
from hirescope.settings import TITLE_RULES, TitleRule
from hirescope.sources.csv_records import read_lines, assemble_records
from hirescope.sources.files import build_stream_reader
from hirescope.sources.store import Transaction, Store
from hirescope.streaming.upkeep import (
    update_running_totals,
    deduplicate_stream,
    start_foreach_batch,
)

LOAD_LOG = "load_log"
QUARANTINE = "quarantine"
TOP_SKILLS = "top_skills"
WEEKLY_ROLE_SHARE = "weekly_role_share"
ROLE_SKILLS = "role_skills"

_WAREHOUSE_TABLES = {"postings": warehouse.LISTINGS_TABLE, "skills": warehouse.SKILLS}
_FILE_HEADERS = "file_headers"
_DAILY_LISTINGS = "daily_listings"
_SEEN_LISTINGS = "seen_listings"
_SEEN_SKILLS = "seen_skills"


def load_deliveries(
    landing_dirs: Mapping[str, str],
    store: Store,
    interval: str | None = None,
    before_commit: Callable[[Transaction], None] = lambda txn: None,
) -> StreamingQuery:
    """Append the records of each new CSV file to its warehouse table or to `QUARANTINE`.

    `landing_dirs` maps `postings` and `skills` to their landing directories. A file's rows and its
    `LOAD_LOG` entry are committed atomically, and the logged counts come from the written rows.
    """
    lines = union_by_name(
        *(
            read_lines(build_stream_reader(store.spark), path).withColumn(
                "dataset", lit(dataset)
            )
            for dataset, path in sorted(landing_dirs.items())
        )
    )
    columns_by_table = {
        **{
            table: warehouse.SCHEMAS[table].names
            for table in map(_WAREHOUSE_TABLES.get, landing_dirs)
        },
        QUARANTINE: ["dataset", *QUARANTINE_COLUMNS],
        _FILE_HEADERS: ["dataset", "source_file", "record"],
    }

    def load_batch(txn: Transaction, batch_df: DataFrame) -> None:
        raw_df = assemble_records(batch_df)
        records = union_by_name(
            *(
                parse_records(
                    raw_df.where(col("dataset") == dataset), dataset
                ).withColumn("dataset", lit(dataset))
                for dataset in landing_dirs
            )
        )
        table_col = destination_table(
            lookup(col("dataset"), _WAREHOUSE_TABLES), QUARANTINE, _FILE_HEADERS
        )
        written_df = union_by_name(
            *txn.route(records, table_col, columns_by_table, append=True).values()
        )
        log_df = written_df.groupBy("source_file").agg(
            F.max("dataset").alias("dataset"),
            count("posting_id").alias("loaded"),
            count("reason").alias("rejected"),
        )
        txn.append(LOAD_LOG, log_df)
        before_commit(txn)

    return start_foreach_batch(lines, store, "deliveries", load_batch, interval)


def maintain_dashboard(
    landing_dirs: Mapping[str, str],
    store: Store,
    rules: Sequence[TitleRule] = TITLE_RULES,
    interval: str | None = None,
) -> StreamingQuery:
    """Refresh the dashboard metrics, then run `load_deliveries` and update them with each batch."""
    with store.update() as txn:
        live_figures.catch_up(txn, rules)
    return load_deliveries(
        landing_dirs, store, interval, partial(live_figures.catch_up, rules=rules)
    )


def read_load_log(store: Store) -> DataFrame:
    """Return one row per file ingested by `load_deliveries`; empty until the first file arrives."""
    snapshot = store.latest()
    if LOAD_LOG in snapshot:
        return snapshot.read(LOAD_LOG)
    schema_ddl = "source_file string, dataset string, loaded bigint, rejected bigint"
    return create_empty_df(store.spark, StructType.fromDDL(schema_ddl))


def maintain_top_skills(
    skills_stream: DataFrame, store: Store, k: int = 10, interval: str | None = None
) -> StreamingQuery:
    """Maintain `TOP_SKILLS`: the `k` most mentioned skills so far.

    Per-skill totals are held in streaming state. Totals never decrease, so the only candidates for
    the new top `k` are the previous top `k` and the skills mentioned in the current batch.
    """

    def update_top_skills(txn: Transaction, totals: DataFrame) -> None:
        if TOP_SKILLS in txn:
            candidates = union_by_name(totals, txn.read(TOP_SKILLS))
            totals = candidates.groupBy("skill").agg(
                F.max("mentions").alias("mentions")
            )
        top_skills = top_k(totals, [desc("mentions"), "skill"], k, "skill_rank")
        txn.replace(TOP_SKILLS, top_skills.select("skill_rank", "skill", "mentions"))

    return start_foreach_batch(
        count_mentions(skills_stream), store, TOP_SKILLS, update_top_skills, interval
    )


def maintain_role_share(
    listings_stream: DataFrame,
    store: Store,
    rules: Sequence[TitleRule] = TITLE_RULES,
    window_days: int = 7,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain `WEEKLY_ROLE_SHARE`: each job group's listing count and share per sliding window.

    Each window covers the `window_days` ending on a date. Listings are deduplicated and
    pre-aggregated by day, so the overlapping windows only sum a small table of daily counts.
    """
    dated_listings = with_job_group(
        listings_stream.where(isnotnull("first_seen")), "job_title", rules
    )

    def update_role_share(txn: Transaction, new_listings: DataFrame) -> None:
        increments = new_listings.select(
            "first_seen", "job_group", lit(1).alias("postings")
        )
        daily_counts = update_running_totals(
            txn, _DAILY_LISTINGS, increments, ["first_seen", "job_group"]
        )
        window_counts = (
            daily_counts.withColumn(
                "later", explode(sequence(lit(0), lit(window_days - 1)))
            )
            .groupBy(
                date_add("first_seen", col("later")).alias("window_end"), "job_group"
            )
            .agg(F.sum("postings").alias("postings"))
        )
        total = F.sum("postings").over(Window.partitionBy("window_end"))
        txn.replace(
            WEEKLY_ROLE_SHARE,
            window_counts.withColumn("share", col("postings") / total),
        )

    listings = deduplicate_stream(
        dated_listings.select("posting_id", "first_seen", "job_group")
    )
    return start_foreach_batch(
        listings, store, WEEKLY_ROLE_SHARE, update_role_share, interval
    )


def maintain_role_skill_counts(
    listings_stream: DataFrame,
    skills_stream: DataFrame,
    store: Store,
    rules: Sequence[TitleRule] = TITLE_RULES,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain `ROLE_SKILLS`: listing counts per job group and skill, from two independent streams.

    Either side of the join can arrive arbitrarily late, so no row can ever be evicted. Both sides
    are therefore stored in append-only tables rather than in join state, where a skewed key could
    not be split. Each batch reads only the id ranges it touches and counts only the new matches.
    """
    listings = with_job_group(listings_stream, "job_title", rules).select(
        "posting_id", "job_group"
    )

    def update_counts(txn: Transaction, batch_df: DataFrame) -> None:
        id_range_filter = (
            build_range_filter(batch_df, "posting_id")
            if _SEEN_LISTINGS in txn
            else None
        )

        def append_new_rows(
            table: str, incoming_df: DataFrame
        ) -> tuple[DataFrame, DataFrame]:
            """Append unseen rows. Return the existing rows in the id ranges and the new rows."""
            existing_df = create_empty_df(txn.spark, incoming_df.schema)
            if table in txn:
                existing_df = txn.read(table).where(id_range_filter)
            new_df = incoming_df.distinct().join(
                existing_df, incoming_df.columns, "left_anti"
            )
            return existing_df, txn.append(
                table, range_partition_and_sort(new_df, "posting_id")
            )

        incoming_listings = batch_df.where(isnotnull("job_group")).select(
            *listings.columns
        )
        (old_listings, new_listings), (old_skills, new_skills) = run_concurrently(
            txn.spark,
            lambda: append_new_rows(_SEEN_LISTINGS, incoming_listings),
            lambda: append_new_rows(_SEEN_SKILLS, explode_mentions(batch_df)),
        )
        matches = union_by_name(
            new_skills.join(old_listings.union(new_listings), "posting_id"),
            old_skills.join(new_listings, "posting_id"),
        )
        increments = matches.select("job_group", "skill", lit(1).alias("postings"))
        update_running_totals(txn, ROLE_SKILLS, increments, ["job_group", "skill"])

    return start_foreach_batch(
        union_by_name(listings, skills_stream),
        store,
        ROLE_SKILLS,
        update_counts,
        interval,
    )
