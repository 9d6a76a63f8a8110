"""End-to-end CLI tests, from argument parsing to output tables."""

from datetime import date
from pathlib import Path

import pytest

from hirescope.cli import main
from hirescope.plans import catalog
from hirescope.schemas import (
    JOB_POSTINGS,
    JOB_SKILLS,
    RAW_POSTINGS,
    SEARCH_PAGES,
    STORED_POSTINGS,
)
from hirescope.sources import search_service
from hirescope.sources.csv_files import read_csv
from hirescope.sources.files import write_to_landing
from tests.rows import (
    make_response_body,
    make_descriptor,
    make_listing,
    make_page,
    staged,
    make_stored_posting,
)
from tests.support import assert_rows, make_df


def test_list_prints_every_query_with_description(capsys):
    assert main(["list"]) == 0
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(catalog.get_all_queries())


def test_query_rejects_unknown_name(spark, sample_dir):
    with pytest.raises(SystemExit, match="no query nonsense"):
        main(["query", "nonsense", sample_dir])


def test_query_writes_result_to_parquet(spark, sample_dir, tmp_path):
    assert (
        main(["query", "top_titles", sample_dir, "--parquet", f"{tmp_path}/titles"])
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/titles").count() == 20


def test_adopt_load_stream_and_export_end_to_end(spark, tmp_path):
    history_dir, pages_dir, store_dir, output_dir = (
        f"{tmp_path}/{name}" for name in ("old", "pages", "store", "out")
    )
    make_df(
        spark, [make_stored_posting(1, title="Old")], STORED_POSTINGS
    ).write.parquet(history_dir)
    write_to_landing(
        make_df(
            spark,
            [make_page(1, 0, 1, make_response_body(make_descriptor("New")))],
            SEARCH_PAGES,
        ),
        pages_dir,
    )
    main(["adopt", history_dir, store_dir])
    main(["load", pages_dir, f"{tmp_path}/extract", store_dir])
    write_to_landing(
        make_df(
            spark,
            [make_page(2, 0, 1, make_response_body(make_descriptor("Newer")))],
            SEARCH_PAGES,
        ),
        pages_dir,
    )
    main(["stream-pages", pages_dir, store_dir])
    main(["export", store_dir, "postings", "--csv", output_dir])
    exported_df = read_csv(spark, output_dir).select("title", "run_id")
    assert_rows(exported_df, [("Old", None), ("New", 1), ("Newer", 2)])


def test_convert_infers_csv_column_types(spark, tmp_path):
    (tmp_path / "in.csv").write_text("title,pay\nClerk,NA\nChef,7.5\n")
    main(["convert", f"{tmp_path}/in.csv", "--parquet", f"{tmp_path}/out"])
    assert_rows(spark.read.parquet(f"{tmp_path}/out"), [("Clerk", None), ("Chef", 7.5)])


def test_analyze_handles_extra_columns_us_dates_and_missing_ids(store, tmp_path):
    postings_path = tmp_path / "postings.csv"
    skills_path = tmp_path / "skills.csv"
    postings_path.write_text(
        "Job_Title,Day,pay.eur,record_no,last_processed_time\n"
        "Data Analyst,Mon,007,x,03/04/2025\n"
        "Data Analyst,Tue,,,13/04/2025\n"
        "too,many,fields,in,this,one\n"
    )
    skills_path.write_text('link,job_skills\nabc,"SQL, Node.js"\n')
    main(
        [
            "analyze",
            str(postings_path),
            str(skills_path),
            str(store.root),
            "--date-layouts",
            "iso",
            "us",
        ]
    )

    jobs_df, skills_df = (
        store.read(name).drop("source_file") for name in ("jobs", "skills")
    )
    assert jobs_df.columns[:5] == [
        "record_no",
        "job_title",
        "day",
        "pay.eur",
        "record_no_in_file",
    ]
    assert_rows(
        jobs_df,
        [(1, "Data Analyst", "Mon", "007", "x", "Data Analyst", date(2025, 3, 4))],
    )
    assert skills_df.columns[-2:] == ["skill_node.js", "skill_sql"]
    assert_rows(skills_df, [(1, "abc", "SQL, Node.js", ["sql", "node.js"], 1, 1)])
    assert_rows(store.read("jobs_invalid_times").select("record_no"), [(2,)])
    assert_rows(store.read("jobs_quarantine").select("reason"), [("too_many_fields",)])


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory) -> Path:
    """Create a directory with a one-row dataset for each type of job input."""
    input_dir = tmp_path_factory.mktemp("inputs")
    write_to_landing(
        make_df(spark, [make_page(1, 0, 1, make_response_body())], SEARCH_PAGES),
        f"{input_dir}/pages",
    )
    write_to_landing(make_df(spark, [staged()], RAW_POSTINGS), f"{input_dir}/staged")
    make_df(spark, [make_listing(1)], JOB_POSTINGS).write.parquet(
        f"{input_dir}/listings"
    )
    make_df(spark, [(1, "sql")], JOB_SKILLS).write.parquet(f"{input_dir}/skills")
    for name in ("postings_csv", "skills_csv"):
        (input_dir / name).mkdir()
        (input_dir / name / "1.csv").write_text("posting_id\n1\n")
    return input_dir


@pytest.mark.parametrize(
    ("command", "table", "rows"),
    [
        ("backfill staged", "postings", 1),
        ("publish --strict postings_csv skills_csv", "jobs", 1),
        ("load-warehouse monday listings skills", "JOB_SKILLS", 1),
        ("refresh-dashboard listings skills", "skills_by_role", 1),
        ("stream-health pages", "fetch_health", 1),
        ("stream-sightings staged", "sightings", 1),
        ("stream-deliveries postings_csv skills_csv", "load_log", 2),
        ("stream-dashboard postings_csv skills_csv", "dashboard_figures", 1),
        ("stream-top-skills skills", "top_skills", 1),
        ("stream-role-share listings", "weekly_role_share", 7),
        ("stream-role-skills listings skills", "role_skills", 1),
    ],
)
def test_each_job_populates_its_output_table(store, inputs, command, table, rows):
    args = [
        str(inputs / arg) if (inputs / arg).exists() else arg for arg in command.split()
    ]
    assert main([*args, str(store.root)]) == 0
    assert store.read(table).count() == rows


@pytest.mark.parametrize(("answered_terms", "status"), [(3, 0), (2, 1)])
def test_fetch_exit_status_reflects_failed_searches(
    spark, empty_dir, tmp_path, monkeypatch, answered_terms, status
):
    pages = [
        make_page(4, term, 1, make_response_body()) for term in range(answered_terms)
    ]
    recorded_service = search_service.RecordedService(
        make_df(spark, pages, SEARCH_PAGES)
    )
    monkeypatch.setenv(search_service.URL_VARIABLE, "https://search.example/api")
    monkeypatch.setattr(search_service, "LiveService", lambda url: recorded_service)
    assert main(["fetch", "4", str(tmp_path), "--settings", empty_dir]) == status
