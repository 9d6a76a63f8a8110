"""Tests for streaming jobs with incremental input, restarts and micro-batch replay.

After each step, the output table must match the batch result over all input received so far.
"""

from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple

import pytest

from hirescope.etl import live_figures, staging, warehouse
from hirescope.operators.partitioning import build_range_filter
from hirescope.plans import streams
from hirescope.plans.publishing import BUILD_DASHBOARD_LAYER_SQL
from hirescope.schemas import JOB_POSTINGS, JOB_SKILLS, RAW_POSTINGS, SEARCH_PAGES
from hirescope.sources.files import write_to_landing, read_landing_stream
from hirescope.sources.store import Store, UnreadableStoreError
from hirescope.streaming import board_feed, search_feed
from tests.rows import (
    SETTINGS,
    make_response_body,
    make_descriptor,
    make_listing,
    make_page,
    staged,
)
from tests.support import (
    assert_matches_sql,
    assert_rows,
    make_df,
    get_physical_plan,
    read_rows,
    to_tuples,
    write_tables,
)
from tests.test_csv_files import read_csv_drops, parse_records

STATES = [state for state, _ in SETTINGS["us_states"]]


class Job(NamedTuple):
    inputs: list[str]
    start: Callable
    read: Callable
    statement: str


def get_micro_batch_rows(table: str, rows: list, step: int) -> list:
    """Return a third of the rows. For search_pages, step 0 also includes the entire latest run."""
    latest_run_rows = [
        row for row in rows if table == "search_pages" and row["run_id"] == 8
    ]
    return rows[step::3] + (latest_run_rows if step == 0 else [])


def simulate_crash_before_checkpoint(store: Store) -> None:
    """Delete the last checkpoint commit to simulate a crash just after the tables were committed."""
    (commits_dir,) = Path(str(store.root)).glob("streams/*/commits")
    last_batch_id = max(
        int(entry.name) for entry in commits_dir.iterdir() if entry.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def test_csv_files_are_loaded_exactly_once(store, tmp_path):
    input_dirs = {name: str(tmp_path / name) for name in ("postings", "skills")}
    for input_dir in input_dirs.values():
        Path(input_dir).mkdir()
    Path(input_dirs["postings"], "a.csv").write_text("posting_id\n1\n1\nx\n")
    board_feed.load_deliveries(input_dirs, store).awaitTermination()
    simulate_crash_before_checkpoint(store)
    Path(input_dirs["skills"], "b.csv").write_text("job_skills,posting_id\nsql,1\n")
    board_feed.load_deliveries(input_dirs, store).awaitTermination()

    load_log_df = store.read(board_feed.LOAD_LOG).drop("source_file")
    assert_rows(load_log_df, [("postings", 2, 1), ("skills", 1, 0)])
    assert_rows(store.read(warehouse.LISTINGS_TABLE).select("posting_id"), zip([1, 1]))
    assert_rows(store.read(warehouse.SKILLS).select("job_skills"), [("sql",)])
    assert_rows(store.read(board_feed.QUARANTINE).select("record"), [("x",)])


def test_streaming_dashboard_matches_batch_over_latest_listing_records(
    spark, data_dir, tmp_path
):
    def read_in_load_order(table: str, dataset: str) -> list[dict]:
        files = sorted(
            read_csv_drops(data_dir, dataset), key=lambda file: file["file_id"]
        )
        return read_rows(data_dir, table) + [
            row for file in files for row in parse_records(file)[0]
        ]

    latest_by_id = {
        row["posting_id"]: row for row in read_in_load_order("job_postings", "postings")
    }
    combined_dir = write_tables(
        tmp_path,
        job_postings=latest_by_id.values(),
        job_skills=read_in_load_order("job_skills", "skills"),
        title_rules=read_rows(data_dir, "title_rules"),
    )
    metrics_sql = rf"""
        SELECT job_group, seniority, region, count(*) AS postings,
            count(*) / sum(count(*)) OVER () AS share, sum(COLUMNS('has_(.*)'))::BIGINT AS "with_\1"
        FROM ({BUILD_DASHBOARD_LAYER_SQL}) GROUP BY job_group, seniority, region"""
    assert_matches_sql(
        streams.stream_warehouse_dashboard(spark, data_dir), metrics_sql, combined_dir
    )


def test_csv_files_update_metrics_of_bulk_loaded_warehouse(spark, store, tmp_path):
    input_dirs = {name: str(tmp_path / name) for name in ("postings", "skills")}
    for input_dir in input_dirs.values():
        Path(input_dir).mkdir()
    listings_df = make_df(spark, [make_listing(1), make_listing(2)], JOB_POSTINGS)
    warehouse.bulk_load(
        store, "export", listings_df, make_df(spark, [(3, "SQL")], JOB_SKILLS)
    )

    def ingest_and_read_metrics(files: dict[str, str]):
        for name, content in files.items():
            (tmp_path / name).write_text(content)
        board_feed.maintain_dashboard(input_dirs, store).awaitTermination()
        return store.read(live_figures.FIGURES_TABLE).select(
            "region", "postings", "share", "with_sql"
        )

    assert_rows(ingest_and_read_metrics({}), [("Europe", 2, 1.0, 0)])
    updated_df = ingest_and_read_metrics(
        {"postings/10.csv": "posting_id,region\n1,x\n1,Asia\n2,\n3,Asia\n4,Asia"}
    )
    assert_rows(updated_df, [("Asia", 3, 0.75, 1), (None, 1, 0.25, 0)])
    simulate_crash_before_checkpoint(store)
    store.compact(warehouse.LISTINGS_TABLE)
    late_files = {
        "postings/9.csv": "posting_id\n1\n",
        "skills/1.csv": "posting_id,job_skills\n2,sql\n",
    }
    assert_rows(
        ingest_and_read_metrics(late_files), [("Asia", 3, 0.75, 1), (None, 1, 0.25, 1)]
    )
    assert store.read(warehouse.LISTINGS_TABLE).count() == 8


def test_range_filter_skips_ids_between_late_row_and_rest_of_batch(spark, store):
    with store.update() as txn:
        history_df = txn.append("seen", spark.range(100_000))
    batch_df = spark.range(99_900, 100_100).union(spark.range(5, 6))
    filtered_df = history_df.where(build_range_filter(batch_df, "id"))
    assert filtered_df.count() == 101
    assert "PushedFilters: [Or(" in get_physical_plan(filtered_df, "formatted")


def test_sightings_batch_writes_only_affected_postings(spark, store, tmp_path):
    landing_dir = str(tmp_path / "staged")
    dirs_by_version = []
    for rows in [staged(5, 0, n, title=str(n)) for n in range(50)], [
        staged(2, title="7")
    ]:
        write_to_landing(make_df(spark, rows, RAW_POSTINGS), landing_dir)
        stream_df = read_landing_stream(spark, landing_dir, RAW_POSTINGS)
        search_feed.track_sightings(stream_df, store).awaitTermination()
        dirs_by_version.append(set(store.latest().folders(search_feed.SIGHTINGS)))
    assert dirs_by_version[0] < dirs_by_version[1]
    assert (
        store.latest()
        .read(search_feed.SIGHTINGS, dirs_by_version[1] - dirs_by_version[0])
        .count()
        == 1
    )

    rows_before_compaction = to_tuples(search_feed.read_sightings(store))
    search_feed.compact_sightings(store)
    assert store.read(search_feed.SIGHTINGS).count() == 50
    assert_rows(search_feed.read_sightings(store), rows_before_compaction)


def test_batch_with_only_malformed_pages_is_reported(spark, store, tmp_path):
    landing_dir = str(tmp_path / "pages")
    write_to_landing(
        make_df(spark, [make_page(1, 0, 1, "<html>")], SEARCH_PAGES), landing_dir
    )
    search_feed.ingest_pages(
        read_landing_stream(spark, landing_dir, SEARCH_PAGES), store
    ).awaitTermination()
    assert_rows(
        store.read(staging.PAGE_PROBLEMS_TABLE).select("problem"),
        [("unreadable_page",)],
    )


def test_stream_raises_when_checkpoint_is_missing_for_committed_batches(
    spark, store, tmp_path
):
    with store.update() as txn:
        txn.notes[f"{board_feed.TOP_SKILLS}_last_batch"] = 3
    with pytest.raises(UnreadableStoreError, match="is gone"):
        board_feed.maintain_top_skills(
            read_landing_stream(spark, str(tmp_path), JOB_SKILLS), store
        )


def test_top_skills_are_ranked_by_cumulative_count_across_batches(
    spark, store, tmp_path
):
    landing_dir = str(tmp_path / "skills")
    write_to_landing(
        make_df(spark, [(1, "a,a,a,steady,steady")], JOB_SKILLS), landing_dir
    )
    stream_df = read_landing_stream(spark, landing_dir, JOB_SKILLS)
    query = board_feed.maintain_top_skills(
        stream_df, store, k=1, interval="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert_rows(store.read(board_feed.TOP_SKILLS), [(1, "a", 3)])
        write_to_landing(
            make_df(spark, [(2, "b,b,b,steady,steady")], JOB_SKILLS), landing_dir
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(store.read(board_feed.TOP_SKILLS), [(1, "steady", 4)])
