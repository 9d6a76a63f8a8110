"""Tests for column expressions, using fixed cases and comparisons with plain Python on random text."""

from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import struct

from hirescope.functions import dates, pay, skills, text
from tests.support import evaluate_column_function


def assert_function_results(spark, function, cases: dict) -> None:
    assert dict(zip(cases, evaluate_column_function(spark, function, cases))) == cases


def test_to_date_or_null_ignores_time_zone_and_returns_null_for_invalid_input(spark):
    expected_date = date(2025, 3, 1)
    valid = ["2025-03-01", "2025-03-01T23:59:59.9970", "2025-03-01 23:30:00-05:00"]
    invalid = [
        "2025-02-29",
        "0000-01-01",
        "2025-3-1",
        "2025-03-01 junk",
        "2025-03-01\n",
        "",
        None,
    ]
    cases = {**dict.fromkeys(valid, expected_date), **dict.fromkeys(invalid)}
    assert_function_results(spark, dates.to_date_or_null, cases)


def test_to_date_strict_raises_on_invalid_input_but_allows_null(spark):
    assert_function_results(
        spark,
        dates.to_date_strict,
        {"2024-01-21 08:08:48+00": date(2024, 1, 21), None: None},
    )
    with pytest.raises(PySparkException, match="Not a valid date or time: junk"):
        evaluate_column_function(spark, dates.to_date_strict, ["junk"])


def test_is_true_text_matches_only_true_case_insensitively(spark):
    cases = {
        "true": True,
        "TRUE": True,
        " true": False,
        "1": False,
        "yes": False,
        None: False,
    }
    assert_function_results(spark, text.is_true_text, cases)


def test_amounts_convert_to_cents_without_precision_loss(spark):
    cases = {
        "0.29": 29,
        "35.5": 3550,
        "999999999999.99": 99999999999999,
        "1e3": None,
        "-1": None,
    }
    assert_function_results(spark, pay.cents, cases)


def test_skills_match_as_whole_words_in_dictionary_order(spark):
    cases = {
        "SQL, sql and Python.": ["python", "sql"],
        "R&D in PL/SQL with C++": ["r", "sql", "c++"],
        "Excellent NoSQL, Python3 and a résumé": [],
        "power-bi, power\nbi": [],
        "\U0001d400sql": [],
        "nosql or Power BI or sql": ["sql", "power bi"],
        None: [],
    }
    dictionary = ["python", "r", "sql", "excel", "power bi", "c++"]
    assert_function_results(
        spark, lambda col: skills.match_skills(col, dictionary), cases
    )

    large_dictionary = [
        *dictionary,
        ".net",
        "++",
        *(f"power tool {i}" for i in range(100)),
    ]
    cases["Power tool 7, .NET ++ asp.net"] = [".net", "++", "power tool 7"]
    assert_function_results(
        spark, lambda col: skills.match_skills(col, large_dictionary), cases
    )


def test_tokenize_preserves_accents_and_drops_single_characters(spark):
    cases = {"PL/SQL or R, Résumé_2 x": ["pl", "sql", "or", "résumé_2"], None: []}
    assert_function_results(spark, text.tokenize, cases)


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.text("aBÉΣİ.,,\u200b" + text.WHITESPACE), min_size=50, max_size=80))
def test_whitespace_and_case_normalization_match_python(spark, texts):
    def apply_normalizers(col):
        return struct(
            text.strip(col), text.collapse_whitespace(col), skills.parse_skill_list(col)
        )

    for input_text, actual in zip(
        texts, evaluate_column_function(spark, apply_normalizers, texts)
    ):
        items = [item.strip().lower() for item in input_text.split(",")]
        expected = (
            input_text.strip(),
            " ".join(input_text.split()),
            list(filter(None, items)),
        )
        assert tuple(actual) == expected
