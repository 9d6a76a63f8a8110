"""Builders for test input rows. All postings, companies and responses are synthetic."""

from __future__ import annotations

import json
from datetime import date, datetime

from hirescope.settings import SEARCH_TERMS, SKILL_DICTIONARY, TITLE_RULES

SETTINGS = {
    "search_terms": list(enumerate(SEARCH_TERMS[:3])),
    "us_states": [("Texas", "South"), ("Ohio", "Midwest"), ("New York", "Northeast")],
    "title_rules": TITLE_RULES[::-1],
    "proposed_title_rules": [
        (2, "data analyst", "Data Analyst"),
        (1, "engineer", "Engineer"),
        (0, "lead", "Other"),
        (3, '"données"', "Data Analyst"),
    ],
    "skill_dictionary": [
        (skill.name, position, skill.cluster, skill.boosted)
        for position, skill in enumerate(SKILL_DICTIONARY)
    ],
    "stop_words": [(word,) for word in "a and in is of on or the with".split()],
}


def make_descriptor(title: str = "Data Analyst", **overrides) -> dict:
    return {
        "PositionTitle": title,
        "PositionLocationDisplay": "Austin, Texas",
        "UserArea": {"Details": {"JobSummary": "Python and SQL required."}},
        "PublicationStartDate": "2024-03-01T00:00:00.0000",
        "ApplicationCloseDate": "2024-03-15T23:59:59.9970",
        "JobGrade": [{"Code": "GA"}],
        "PositionRemuneration": [{"MaximumRange": "90000", "MinimumRange": "70000"}],
        "PositionSchedule": [{"Code": "1"}],
        "RemoteIndicator": False,
        **overrides,
    }


def make_response_body(*descriptors) -> str:
    items = [{"MatchedObjectDescriptor": descriptor} for descriptor in descriptors]
    return json.dumps({"SearchResult": {"SearchResultItems": items}})


def make_page(
    run_id: int,
    term_pos: int,
    page_number: int,
    body: str | None,
    status: int | None = 200,
) -> dict:
    return {
        "run_id": run_id,
        "term_pos": term_pos,
        "page": page_number,
        "role": SEARCH_TERMS[term_pos],
        "fetched_at": datetime(2025, 1 + run_id % 2, 1 + run_id % 28, 23, 30),
        "status": status,
        "body": body,
    }


def staged(run_id: int = 1, term_pos: int = 0, item_pos: int = 0, **overrides) -> dict:
    return {
        **make_page(run_id, term_pos, 1, None),
        "item_pos": item_pos,
        "title": "Data Analyst",
        "location": "Austin, Texas",
        "description": "Python and SQL required.",
        "posted_date": "2024-03-01T00:00:00.0000",
        "close_date": "2024-03-15",
        "job_grade": '[{"Code":"GA"}]',
        "salary_min": "70000",
        "salary_max": "90000",
        "employment_type": '{"Code":"1"}',
        "is_remote": False,
        **overrides,
    }


def make_stored_posting(stored_id: int, **overrides) -> dict:
    return {
        "stored_id": stored_id,
        "role": "data analyst",
        "title": "Data Analyst",
        "city": "Austin",
        "state": "Texas",
        "description": "Python and SQL required.",
        "posted_date": date(2024, 3, 1),
        "close_date": date(2024, 3, 15),
        "job_grade": "GA",
        "salary_min": "70000",
        "salary_max": "90000",
        "employment_type": "Full-Time",
        "is_remote": False,
        **overrides,
    }


def make_listing(
    posting_id: int, job_title: str | None = "Data Analyst", **overrides
) -> dict:
    return {
        "posting_id": posting_id,
        "job_title": job_title,
        "company": "Example Works",
        "job_location": "Sampleton",
        "region": "Europe",
        "seniority": "Entry",
        "job_type": "Onsite",
        "first_seen": date(2024, 1, 10),
        "last_processed_time": "2024-01-11 08:08:48.031964+00",
        **overrides,
    }
