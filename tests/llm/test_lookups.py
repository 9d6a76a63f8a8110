"""Test that joining findings to documents gives the same result with or without a broadcast."""

import random

import pytest

from hirescope.llm import lookups
from hirescope.llm.jaccard_join import drop_near_duplicates
from hirescope.operators import partitioning
from tests.llm.corpora import documents, random_text, with_extra_columns
from tests.llm.test_jaccard_join import make_near_duplicate_clusters, brute_force_join
from tests.llm.test_substring_dedup import assert_matches_reference
from tests.support import assert_rows, make_df, get_physical_plan


@pytest.fixture
def too_large(many_partitions, monkeypatch):
    monkeypatch.setattr(partitioning, "MAX_BROADCAST_BYTES", 0)


@pytest.mark.parametrize(
    ("max_bytes", "words"),
    [(2**20, 64), (0, 64), (0, 1)],
    ids=["small", "large", "full filter"],
)
def test_all_join_types_return_exact_results(
    spark, many_partitions, monkeypatch, max_bytes, words
):
    monkeypatch.setattr(partitioning, "MAX_BROADCAST_BYTES", max_bytes)
    monkeypatch.setattr(lookups, "_WORDS", words)
    matched = [(None, "a"), (-(2**63), None), *((n, "a") for n in range(0, 300, 2))]
    unmatched = [
        (None, "b"),
        (0, "b"),
        (2, None),
        *((n, "a") for n in range(1, 300, 2)),
    ]
    colliding_columns = (
        "row",
        "passes",
        "word",
        "bits",
        "doc",
        "finding",
        "text_hash",
        "note",
    )
    docs = with_extra_columns(
        documents(spark, matched * 2 + unmatched), *colliding_columns
    )
    findings = documents(spark, matched).selectExpr(
        "doc_id", "xxhash64(text) text_hash", "7 note"
    )

    def make_rows(pairs, note):
        return [(*pair, "text_hash", note) for pair in pairs]

    for how, expected in {
        "inner": make_rows(matched * 2, 7),
        "left": make_rows(matched * 2, 7) + make_rows(unmatched, None),
        "semi": make_rows(matched * 2, "note"),
        "anti": make_rows(unmatched, "note"),
    }.items():
        joined = lookups.join_findings(docs, findings, how)
        assert sorted(joined.columns) == sorted(docs.columns)
        assert_rows(joined.select("doc_id", "text", "text_hash", "note"), expected)


def test_ids_match_across_integer_types(spark, too_large):
    findings = make_df(spark, [(1,), (-2,)], "doc_id int")
    docs = documents(spark, [(1, "a"), (-2, "b"), (3, "c")])
    assert_rows(lookups.join_findings(docs, findings, "anti"), [(3, "c")])


def test_most_unmatched_documents_skip_the_shuffle(spark, too_large, monkeypatch):
    monkeypatch.setattr(lookups, "_WORDS", 256)
    original_join, join_calls = lookups._join, []

    def spy_join(docs, findings, how):
        joined = original_join(docs, findings, how)
        join_calls.append(
            (docs.count(), "Exchange hashpartitioning" in get_physical_plan(joined))
        )
        return joined

    monkeypatch.setattr(lookups, "_join", spy_join)
    docs = spark.range(50_000).selectExpr("id AS doc_id", "string(id) AS text")
    findings = spark.range(0, 50_000, 50).selectExpr("id AS doc_id", "1 AS note")
    assert lookups.join_findings(docs, findings, "left").count() == 50_000
    assert 1_000 <= sum(count for count, shuffled in join_calls if shuffled) < 1_600


def test_drops_near_duplicates_when_ids_exceed_broadcast_limit(spark, too_large):
    rows = make_near_duplicate_clusters(5)
    canonical_ids = {component for _, _, component, _ in brute_force_join(rows, 5, 0.8)}
    deduplicated = drop_near_duplicates(
        documents(spark, [*rows, *rows[:20], (None, "no id")])
    )
    assert_rows(
        deduplicated,
        [(None, "no id"), *(row for row in rows if row[0] in canonical_ids)],
    )


def test_removes_duplicate_passages_when_spans_exceed_broadcast_limit(spark, too_large):
    rng = random.Random(1)
    passages = [random_text(rng, 60), "", "", random_text(rng, 55), ""]
    texts = [
        f"{random_text(rng, 40)} {passages[n % 5 * (n < 20)]} {random_text(rng, 9)}"
        for n in range(100)
    ]
    assert_matches_reference(
        spark, [*enumerate(texts), (None, texts[0]), (100, None)], 50
    )
