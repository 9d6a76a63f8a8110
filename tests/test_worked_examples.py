"""Test reports on small synthetic datasets against hand-calculated results."""

import json
from datetime import date

import pytest

from hirescope.etl import audits, staging
from hirescope.functions.dates import US, DateLayout, to_date_or_null
from hirescope.plans import extraction, market, quality, salaries, skills
from hirescope.schemas import RAW_POSTINGS, SEARCH_PAGES
from tests.rows import (
    SETTINGS,
    make_response_body,
    make_descriptor,
    make_listing,
    make_page,
    staged,
    make_stored_posting,
)
from tests.support import assert_rows, evaluate_column_function, make_df, write_tables


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query on the settings tables and the given input tables."""
    return lambda query, **tables: query(
        spark, write_tables(tmp_path, **(SETTINGS | tables))
    )


def test_missing_value_drift_flags_run_with_renamed_summary_field(spark):
    def make_run_response(run_id):
        details = {"Summary" if run_id == 7 else "JobSummary": "Some text."}
        return make_response_body(
            *[make_descriptor(UserArea={"Details": details})] * 20
        )

    pages_df = make_df(
        spark,
        [make_page(n, 0, 1, make_run_response(n)) for n in range(10)],
        SEARCH_PAGES,
    )
    drift_df = audits.missing_value_drift(
        staging.flatten_pages(pages_df).select(*RAW_POSTINGS.names)
    )
    assert_rows(
        drift_df.where("unusual"), [(7, "description", 1.0, 0.0, 200**0.5, True)]
    )


def test_extract_drift_ignores_duplicate_rows(run):
    rows = [
        staged(n, 0, k, salary_min="1" if k else None)
        for n in range(10)
        for k in range(20)
    ]
    drift_df = run(quality.extract_drift, raw_postings=rows + rows[:1] * 10)
    expected = [(run_id, "salary_min", 0.05, 0.05, 0.0, False) for run_id in range(10)]
    assert_rows(drift_df.where("column_name = 'salary_min'"), expected)


def test_cross_posted_jobs_match_on_exact_or_city_masked_description(run):
    postings = [
        ("A", "Austin", "Texas", "Join our Austin team."),
        ("A", "Dallas", "Texas", "Join our Austin team."),
        ("B", "Austin", "Texas", "Join our Austin team."),
        ("B", "Dallas", "Texas", "Join our Austin team."),
        ("B", "Dayton", "Ohio", "Join our Dayton team."),
        ("B", "Albany", "New York", "Join our  team."),
        ("C", "Austin", "Texas", "Twice in one city."),
        ("C", "Austin", "Texas", "Twice in one city."),
    ]
    fields = ("title", "city", "state", "description")
    rows = [
        make_stored_posting(n, **dict(zip(fields, posting)))
        for n, posting in enumerate(postings)
    ]
    jobs_df = run(market.cross_posted_jobs, stored_postings=rows)
    assert_rows(jobs_df, [(0, "A", 2, 2, 1), (2, "B", 3, 3, 2)])


def test_employer_concentration(run):
    rows = [
        make_listing(n, company=name)
        for n, name in enumerate(["Ax", " AX", "ax", "By", None])
    ]
    result_df = run(market.employer_concentration, job_postings=rows + rows[3:])
    assert_rows(result_df, [("Data Analyst", "Europe", 4, 2, 0.75, 0.75**2 + 0.25**2)])


def test_skills_by_seniority(run):
    levels = ["Entry", "Entry", "Entry", "Director", None]
    result_df = run(
        skills.skills_by_seniority,
        job_postings=[
            make_listing(n, seniority=level) for n, level in enumerate(levels)
        ],
        job_skills=list(
            enumerate(["sql, excel", "SQL, Excel", "sql", "sql, budgets", "budgets"])
        ),
    )
    expected = [
        ("Entry", "excel", 2, 2 / 3, 0.5, 1),
        ("Director", "budgets", 1, 1.0, 0.25, 1),
    ]
    assert_rows(result_df, expected)


def test_role_skill_gaps(run):
    titles = ["Data Analyst", "Data Analyst", "Data Engineer"]
    result_df = run(
        skills.role_skill_gaps,
        job_postings=[make_listing(n, title) for n, title in enumerate(titles)],
        job_skills=[(0, "sql, excel"), (2, "sql, spark")],
    )
    expected = [
        ("Data Analyst", "Data Engineer", 1, "spark", 0.0, 1.0),
        ("Data Analyst", "Data Engineer", 2, "sql", 0.5, 1.0),
        ("Data Engineer", "Data Analyst", 1, "excel", 0.0, 0.5),
    ]
    assert_rows(result_df, expected)


def test_skill_trend(run):
    result_df = run(
        skills.skill_trend,
        job_postings=[
            make_listing(n, first_seen=date(2024, n, 9)) for n in (1, 3, 4, 12)
        ],
        job_skills=[(1, "sql"), (4, "sql, r"), (12, "r")],
    )
    expected = [
        ("sql", date(2024, 1, 1), 1, 0.5, None),
        ("sql", date(2024, 4, 1), 1, 1.0, 0.5),
        ("r", date(2024, 4, 1), 1, 1.0, 0.0),
        ("r", date(2024, 10, 1), 1, 1.0, None),
    ]
    assert_rows(result_df, expected)


def test_load_funnel(run):
    first_run_rows = [
        staged(),
        staged(),
        staged(item_pos=1),
        staged(item_pos=2, location="Paris, France"),
        staged(item_pos=3, location="Austin,Texas"),
        staged(item_pos=4, title="New"),
    ]
    rows = [*first_run_rows, staged(2, title="New")]
    result_df = run(
        quality.load_funnel, raw_postings=rows, stored_postings=[make_stored_posting(1)]
    )
    assert_rows(result_df, [(1, 6, 5, 4, 3, 2, 1), (2, 1, 1, 1, 1, 1, 0)])


def test_posting_version_history(run):
    rows = [
        staged(run_id, salary_min=salary_min)
        for run_id, salary_min in zip((1, 2, 4, 7), "1121")
    ]
    rows.append(staged(2, term_pos=1, salary_min="not the run's first sighting"))
    result_df = run(quality.posting_version_history, raw_postings=rows)
    assert_rows(
        result_df.select(
            "version", "salary_min", "from_run_id", "to_run_id", "sightings"
        ),
        [(1, "1", 1, 4, 2), (2, "2", 4, 7, 1), (3, "1", 7, None, 1)],
    )


def test_open_postings_daily(run):
    rows = [
        make_stored_posting(
            n, posted_date=date(2024, 3, open_day), close_date=date(2024, 3, close_day)
        )
        for n, (open_day, close_day) in enumerate([(1, 2), (2, 3), (5, 9), (8, 7)])
    ]
    daily_counts = [(1, 1, 1, 0), (2, 2, 1, 1), (3, 1, 0, 1), (5, 1, 1, 0)]
    expected = [
        ("data analyst", date(2024, 3, day), *counts) for day, *counts in daily_counts
    ]
    assert_rows(run(market.open_postings_daily, stored_postings=rows), expected)


def test_yearly_pay_annualizes_hourly_rates_and_excludes_unrecognized_pay(run):
    def make_offer(amount, period):
        pay = {
            "MinimumRange": amount,
            "MaximumRange": amount,
            "RateIntervalCode": period,
        }
        return make_descriptor(f"{amount} {period}", PositionRemuneration=[pay])

    offers = [
        ("50", "PH"),
        ("96000", "PA"),
        ("96000", "pa"),
        ("96000", None),
        ("open", "PH"),
    ]
    pages = [
        make_page(
            1, 0, 1, make_response_body(*(make_offer(*offer) for offer in offers))
        )
    ] * 2
    expected_pay_stats = (
        96_000.0,
        98_000.0,
        100_000.0,
        102_000.0,
        104_000.0,
        100_000.0,
    )
    result_df = run(salaries.yearly_pay_by_role, search_pages=pages)
    assert_rows(result_df, [("data analyst", 5, 2, 1, 2, *expected_pay_stats)])


def test_reclassify_after_rule_change(run):
    titles = ["Data Analyst", "Senior Data Analyst", "Data Engineer", None]
    result_df = run(
        market.reclassify_after_rule_change,
        job_postings=[make_listing(n, title) for n, title in enumerate(titles)] * 2,
        proposed_title_rules=[(1, "analyst", "Data Analyst"), (0, "senior", "Senior")],
    )
    expected = [
        ("Data Analyst", "Data Analyst", False, 1, 0.5),
        ("Data Analyst", "Senior", True, 1, 0.5),
        ("Data Engineer", "Other", True, 1, 1.0),
        ("Other", "Other", False, 1, 1.0),
    ]
    assert_rows(result_df, expected)


def test_recover_posting_dates(run):
    cases = [
        ("2025-03-04T23:30:00-05:00", date(2025, 3, 4), "iso"),
        ("03/04/2025", date(2025, 3, 4), "us"),
        *(
            (text, None, "unreadable")
            for text in ("13/04/2025", "02/30/2025", "3/4/2025")
        ),
        *(
            (text, None, "unreadable")
            for text in (" 03/04/2025", "03/04/2025\n", "03/04/0000")
        ),
        *((text, None, "missing") for text in ("", None)),
    ]
    rows = [staged(item_pos=n, posted_date=case[0]) for n, case in enumerate(cases)]
    result_df = run(extraction.recover_posting_dates, raw_postings=rows * 2)
    expected = [(n, *case[1:]) for n, case in enumerate(cases)]
    assert_rows(result_df.select("item_pos", "posted_date", "posted_layout"), expected)


def test_to_date_or_null_uses_first_layout_that_parses_a_valid_date(spark):
    layouts = [US, *map(DateLayout.named, ["DD/MM/YYYY", "D.M.YYYY hh:mm"])]
    date_strings = [
        "03/04/2025",
        "13/04/2025",
        "1.2.2025 23:59",
        "1.2.2025 24:00",
        "1x2x2025 10:00",
    ]
    expected = [date(2025, 3, 4), date(2025, 4, 13), date(2025, 2, 1), None, None]
    assert (
        evaluate_column_function(
            spark, lambda col: to_date_or_null(col, layouts), date_strings
        )
        == expected
    )


def test_flatten_search_pages_drops_page_with_trailing_text_after_json(run):
    malformed_body = (
        f"{make_response_body(make_descriptor())},{json.dumps('end of document')}] junk"
    )
    assert run(
        extraction.flatten_search_pages,
        search_pages=[make_page(1, 0, 1, malformed_body)],
    ).isEmpty()
