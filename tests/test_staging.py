"""Tests for page-flattening edge cases that the reference SQL comparison cannot cover."""

import pytest

from hirescope.etl.staging import flatten_pages, with_item_count
from hirescope.schemas import SEARCH_PAGES
from tests.rows import make_response_body, make_descriptor, make_page
from tests.support import make_df, to_tuples


@pytest.fixture
def flatten(spark):
    def flatten_and_select(body: str, *columns: str) -> list[tuple]:
        flattened_df = flatten_pages(
            make_df(spark, [make_page(1, 0, 1, body)], SEARCH_PAGES)
        )
        return to_tuples(flattened_df.where("problem IS NULL").select(*columns))

    return flatten_and_select


def test_nested_values_are_serialized_as_compact_json_with_sorted_keys(flatten):
    posting = make_descriptor(
        JobGrade=[{"Name": "é", "Code": "GA"}],
        PositionSchedule=[{"Name": "", "Code": "1"}, "2"],
    )
    assert flatten(make_response_body(posting), "job_grade", "employment_type") == [
        ('[{"Code":"GA","Name":"é"}]', '{"Code":"1","Name":""}')
    ]


def test_missing_summary_defaults_to_empty_and_null_is_preserved(flatten):
    missing_summary = make_descriptor(UserArea=None)
    null_summary = make_descriptor(UserArea={"Details": {"JobSummary": None}})
    assert flatten(
        make_response_body(missing_summary, None, null_summary),
        "item_pos",
        "description",
    ) == [(0, ""), (2, None)]


def test_json_keys_are_case_sensitive_and_duplicates_keep_last_value(flatten):
    fields = (
        '{"PositionTitle": "First", "PositionTitle": "Last", "positiontitle": "Other"}'
    )
    assert flatten(
        make_response_body("FIELDS").replace('"FIELDS"', fields), "title"
    ) == [("Last",)]


def test_item_count_is_null_unless_body_is_a_single_json_value(spark):
    valid_body = make_response_body(make_descriptor(), None)
    expected = {
        valid_body: 2,
        f"\n{valid_body} ": 2,
        "[]": 0,
        f"{valid_body}]": None,
        f"{valid_body},{valid_body}": None,
    }
    pages_df = make_df(
        spark, [make_page(1, 0, 1, body) for body in expected], SEARCH_PAGES
    )
    assert (
        dict(to_tuples(with_item_count(pages_df).select("body", "items"))) == expected
    )
