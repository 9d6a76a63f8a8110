"""Tests for CSV reading and writing, using Python's csv module as the reference."""

import csv
import io
import random
import re
from collections import Counter
from datetime import date
from itertools import product
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hirescope.etl import deliveries
from hirescope.plans import publishing, streams
from hirescope.schemas import JOB_POSTINGS
from hirescope.sources import csv_files, csv_records
from hirescope.sources.tables import Tables
from tests.support import (
    assert_rows,
    make_df,
    read_rows,
    run_sql,
    to_tuples,
    write_tables,
)

SPECIAL_CHARS = 'ab ,"\\\r\n\t\x00\ufeff#é\U0001f600'
CELL_STRATEGY = st.text(SPECIAL_CHARS, max_size=8)


def parse_csv_lines(csv_drop: dict) -> list[list[str]]:
    lines = csv.reader(
        io.StringIO(csv_drop["content"].removeprefix("\ufeff"), newline="")
    )
    return [line for line in lines if line] or [[]]


def map_cells_to_columns(header: list[str], cells: list[str]) -> dict[str, str]:
    named_cells = zip((name.strip().lower() for name in header), cells)
    return {
        name: cell for name, cell in named_cells if cell not in csv_files.NULL_TOKENS
    }


def parse_skills(row: dict) -> list[str]:
    return [
        skill.strip().lower()
        for skill in row.get("job_skills", "").split(",")
        if skill.strip()
    ]


def get_top_ten_skills(skill_lists) -> list[str]:
    mention_counts = Counter(
        skill for skill_list in skill_lists for skill in skill_list
    )
    return sorted(mention_counts, key=lambda skill: (-mention_counts[skill], skill))[
        :10
    ]


def parse_records(csv_drop: dict) -> tuple[list[dict], int]:
    """Return the valid records in a delivered file and the number of rejected records."""
    header, *records = parse_csv_lines(csv_drop)
    valid_records = []
    for cells in records:
        row = map_cells_to_columns(header, cells)
        if len(cells) <= len(header) and re.fullmatch(
            "[0-9]{1,18}", row.get("posting_id", "")
        ):
            first_seen = parse_iso_date(row.get("first_seen", ""))
            valid_records.append(
                {**row, "posting_id": int(row["posting_id"]), "first_seen": first_seen}
            )
    return valid_records, len(records) - len(valid_records)


def parse_iso_date(text: str) -> date | None:
    try:
        return (
            date.fromisoformat(text) if re.fullmatch(r"\d{4}-\d\d-\d\d", text) else None
        )
    except ValueError:
        return None


def read_csv_drops(data_dir: str, *datasets: str) -> list[dict]:
    return [
        csv_drop
        for csv_drop in read_rows(data_dir, "csv_drops")
        if csv_drop["dataset"] in datasets
    ]


def test_read_postings_csv_matches_python_csv_reader(spark, data_dir):
    expected = [
        (csv_drop["file_id"], *map(record.get, JOB_POSTINGS.names))
        for csv_drop in read_csv_drops(data_dir, "postings")
        for record in parse_records(csv_drop)[0]
    ]
    assert_rows(publishing.read_postings_csv(spark, data_dir), expected)


def test_load_log_counts_valid_and_rejected_records(spark, data_dir):
    expected = []
    for csv_drop in read_csv_drops(data_dir, "postings", "skills"):
        valid_records, rejected_count = parse_records(csv_drop)
        expected.append(
            (
                csv_drop["file_id"],
                csv_drop["dataset"],
                len(valid_records),
                rejected_count,
            )
        )
    assert_rows(streams.stream_csv_deliveries(spark, data_dir), expected)


def test_published_tables_match_valid_records(spark, data_dir, tmp_path):
    def get_valid_records(dataset: str) -> list[dict]:
        return [
            row
            for csv_drop in read_csv_drops(data_dir, dataset)
            for row in parse_records(csv_drop)[0]
        ]

    rules = read_rows(data_dir, "title_rules")
    parsed_dir = write_tables(
        tmp_path, job_postings=get_valid_records("postings"), title_rules=rules
    )
    job_groups = run_sql(publishing.BUILD_JOBS_TABLE_SQL, parsed_dir)[
        "job_group"
    ].to_pylist()
    skill_lists = [parse_skills(row) for row in get_valid_records("skills")]
    top_skills = get_top_ten_skills(skill_lists)
    assert_rows(
        publishing.publish_analysis_tables(spark, data_dir),
        [
            ("jobs", group, count, len(job_groups))
            for group, count in Counter(job_groups).items()
        ]
        + [
            (
                "skills",
                skill,
                sum(skill in skills for skills in skill_lists),
                len(skill_lists),
            )
            for skill in top_skills
        ],
    )


def test_rejected_records_are_quarantined_with_reason(spark, store, tmp_path):
    input_dir = tmp_path / "skills"
    input_dir.mkdir()
    (input_dir / "monday.csv").write_text(
        'posting_id,job_skills\n1,sql\n2,a,b\nx,"c\nd"\n'
    )
    with store.update() as transaction:
        deliveries.load_folder(transaction, str(input_dir), "skills")
    quarantine_df = store.read("skills_quarantine")
    assert all(
        row.source_file.endswith("/monday.csv") for row in quarantine_df.collect()
    )
    assert_rows(
        quarantine_df.drop("source_file"),
        [(2, "too_many_fields", "2,a,b"), (3, "bad_posting_id", 'x,"c\nd"')],
    )


def read_cells_with_spark(
    spark, path: Path, content: str, columns: list[str]
) -> list[tuple]:
    path.write_bytes(content.encode())
    records_df = csv_records.assemble_records(
        csv_records.read_lines(spark.read, str(path))
    )
    fields_df = csv_records.extract_fields(records_df, columns).where("record_no > 0")
    return sorted(to_tuples(fields_df.select("record_no", "cells")))


@settings(max_examples=4, deadline=None, database=None)
@given(st.lists(st.tuples(CELL_STRATEGY, CELL_STRATEGY), min_size=40, max_size=60))
def test_cells_round_trip_through_record_parser(spark, tmp_path_factory, rows):
    buffer = io.StringIO(newline="")
    csv.writer(buffer).writerows([("B", "a"), *rows])
    path = tmp_path_factory.mktemp("csv") / "file.csv"
    expected = [
        (record_no, [a or None, b or None]) for record_no, (b, a) in enumerate(rows, 1)
    ]
    assert read_cells_with_spark(spark, path, buffer.getvalue(), ["a", "b"]) == expected


def test_file_is_read_in_parallel_when_records_span_partitions(
    spark, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", "300")
    rng = random.Random(1)
    buffer = io.StringIO(newline="")
    rows = [
        ["x" + "".join(rng.choices(SPECIAL_CHARS, k=size))]
        for size in [3, 20, 700] * 20
    ]
    csv.writer(buffer).writerows([["a"], *rows])
    path = tmp_path / "large.csv"
    assert read_cells_with_spark(spark, path, buffer.getvalue(), ["a"]) == list(
        enumerate(rows, 1)
    )
    assert (
        csv_records.read_lines(spark.read, str(path)).select("block").distinct().count()
        > 40
    )


def test_quote_inside_unquoted_cell_is_literal(spark, tmp_path):
    content = 'a,b\n27" screen,x\n5","two\nlines"\nlast,y\n'
    expected = [['27" screen', "x"], ['5"', "two\nlines"], ["last", "y"]]
    actual = read_cells_with_spark(spark, tmp_path / "file.csv", content, ["a", "b"])
    assert actual == list(enumerate(expected, 1))


def test_many_escaped_quotes_do_not_cause_stack_overflow(spark, tmp_path):
    content = 'a\n"' + 'x""' * 200_000 + '"\n'
    assert read_cells_with_spark(spark, tmp_path / "file.csv", content, ["a"]) == [
        (1, ['x"' * 200_000])
    ]


def test_dataset_files_are_written_to_one_directory(spark, awkward_dir):
    file_drops = deliveries.FileDrops(Tables(spark, awkward_dir).read("csv_drops"))
    paths = spark.read.text(
        file_drops.folders["postings"], recursiveFileLookup=True
    ).inputFiles()
    assert len(paths) == 6 and len({path.rpartition("/")[0] for path in paths}) == 1


def test_analyze_plain_csv_matches_python_csv_reader(spark, data_dir, tmp_path):
    def read_keyed_records(dataset: str) -> dict[tuple, dict]:
        rows = {}
        for csv_drop in read_csv_drops(data_dir, dataset):
            header, *records = parse_csv_lines(csv_drop)
            for record_no, cells in enumerate(records, 1):
                if len(cells) <= len(header):
                    rows[csv_drop["file_id"], record_no] = map_cells_to_columns(
                        header, cells
                    )
        return rows

    jobs = read_keyed_records("postings")
    skills = read_keyed_records("skills")
    listings = [
        {**row, "posting_id": n, "first_seen": None}
        for n, row in enumerate(jobs.values())
    ]
    rules = read_rows(data_dir, "title_rules")
    job_keys = list(jobs)
    output_rows = []
    parsed_dir = write_tables(tmp_path, job_postings=listings, title_rules=rules)
    for job_row in run_sql(publishing.BUILD_JOBS_TABLE_SQL, parsed_dir).to_pylist():
        key = job_keys[job_row["posting_id"]]
        derived_columns = {
            name: job_row[name] for name in ("job_group", "last_processed_time")
        }
        output_rows.append(("jobs", key, jobs[key] | derived_columns))

    skill_lists = {key: parse_skills(row) for key, row in skills.items()}
    top_skills = get_top_ten_skills(skill_lists.values())
    for key, skill_list in skill_lists.items():
        flags = {f"skill_{skill}": int(skill in skill_list) for skill in top_skills}
        derived_columns = {"job_skills_list": ",".join(skill_list), **flags}
        output_rows.append(("skills", key, skills[key] | derived_columns))
    expected = [
        (table, *key, name, str(value))
        for table, key, row in output_rows
        for name, value in row.items()
        if value is not None
    ]
    assert_rows(publishing.analyze_plain_csv(spark, data_dir), expected)


def test_exported_special_characters_round_trip_in_spark_and_python(spark, tmp_path):
    texts = [
        "".join(chars)
        for length in range(5)
        for chars in product(SPECIAL_CHARS, repeat=length)
    ]
    rows = [*zip(texts, texts), ("N/A", None), ("", None)]
    export_dir = tmp_path / "export"
    df = make_df(spark, rows, "a string, b string")
    csv_files.write_csv(df, str(export_dir))
    round_trip_df = csv_files.read_export(spark, str(export_dir), df.schema)
    assert_rows(round_trip_df, [(a or None, b or None) for a, b in rows])

    python_rows = []
    for part_file in export_dir.glob("part-*.csv"):
        with part_file.open(newline="", encoding="utf-8") as csv_file:
            python_rows += [(row["a"], row["b"]) for row in csv.DictReader(csv_file)]
    assert_rows(python_rows, [(a, b or "") for a, b in rows])


def test_write_csv_overwrites_only_previous_exports(spark, tmp_path):
    export_dir = str(tmp_path / "export")
    csv_files.write_csv(spark.range(5), export_dir)
    csv_files.write_csv(make_df(spark, [([1, 2],)], "`a.b` array<int>"), export_dir)
    assert to_tuples(csv_files.read_csv(spark, export_dir)) == [("[1,2]",)]

    (tmp_path / "export" / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        csv_files.write_csv(spark.range(1), export_dir)


def test_schema_inference_ignores_null_tokens(spark, tmp_path):
    (tmp_path / "in.csv").write_text('n,x,text,none\n1,N/A,"a\nb",\nNA,2.5,null,\n')
    df = csv_files.read_csv(spark, str(tmp_path / "in.csv"))
    assert [dtype for _, dtype in df.dtypes] == ["bigint", "double", "string", "string"]
    assert to_tuples(df) == [(1, None, "a\nb", None), (None, 2.5, None, None)]
