"""Tests for join-based dictionary matching, using per-row matching as the reference."""

import random

from hirescope.functions.skills import match_skills
from hirescope.operators.dictionary import collect_matched_skills
from hirescope.plans.text import match_dictionary_skills
from hirescope.sources.tables import MAX_SETTING_ROWS
from tests.support import assert_rows, evaluate_column_function, make_df, write_tables


def test_dictionary_join_agrees_with_per_row_matching(spark):
    skills = [
        "r",
        "c++",
        "c",
        ".net",
        "power bi",
        "bi",
        "a.b.c",
        "++",
        "é",
        "𐐨",
        "?",
        "😀 r",
    ]
    fragments = [*skills, "R", "_", "7", " ", " ", " ", "-", "\n", "😀"]
    rng = random.Random(0)
    texts = [None, "", *("".join(rng.choices(fragments, k=7)) for _ in range(500))]
    texts_df = make_df(spark, enumerate(texts), "id long, text string")
    dictionary_df = make_df(spark, enumerate(skills), "skill_pos long, skill string")

    expected = evaluate_column_function(
        spark, lambda text: match_skills(text, skills), texts
    )
    assert {skill for matches in expected for skill in matches} == set(skills)
    matched_df = collect_matched_skills(texts_df, "id", "text", dictionary_df)
    assert dict(matched_df.collect()) == dict(enumerate(expected))
    unmatched_df = collect_matched_skills(
        texts_df, "id", "text", dictionary_df.limit(0)
    )
    assert [row.skills_found for row in unmatched_df.collect()] == [[]] * len(texts)


def test_dictionary_can_exceed_max_setting_rows(spark, tmp_path):
    skill_names = [f"tool {i}" for i in range(2 * MAX_SETTING_ROWS)]
    descriptions = ["Tool 19999, tool 7 and TOOL 7.", "tool 20000 or tool-7", None]
    input_dir = write_tables(
        tmp_path,
        skill_dictionary=[
            (name, position, "tools", False)
            for position, name in enumerate(skill_names)
        ],
        stored_postings=[
            {"stored_id": n, "description": d} for n, d in enumerate(descriptions)
        ],
    )
    expected = [(0, "tool 7,tool 19999", 2), (1, "", 0), (2, "", 0)]
    assert_rows(match_dictionary_skills(spark, input_dir), expected)
