import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hirescope.llm import substring_dedup
from hirescope.llm.substring_dedup import remove_duplicate_passages
from hirescope.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    documents,
    apply_random_edits,
    random_text,
    with_extra_columns,
    words,
)
from tests.support import assert_rows


def reference_substring_dedup(rows, window):
    """Yield (doc_id, retained words, removed word count) per row, using an index of all windows."""
    tokenized = [(doc_id, words(text)) for doc_id, text in rows]
    first_doc_by_window = {}
    for doc_id, tokens in sorted(row for row in tokenized if row[0] is not None):
        for i in range(len(tokens) - window + 1):
            first_doc_by_window.setdefault(tuple(tokens[i : i + window]), doc_id)
    for doc_id, tokens in tokenized:
        removed_positions = set()
        for i in range(len(tokens) - window + 1):
            if (
                doc_id is not None
                and first_doc_by_window[tuple(tokens[i : i + window])] < doc_id
            ):
                removed_positions.update(range(i, i + window))
        yield doc_id, [
            word for i, word in enumerate(tokens) if i not in removed_positions
        ], len(removed_positions)


def assert_matches_reference(spark, rows, window, **options):
    result = remove_duplicate_passages(
        documents(spark, rows), window, **options
    ).collect()
    actual = [(row.doc_id, words(row.text), row.n_removed) for row in result]
    assert_rows(actual, reference_substring_dedup(rows, window))


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("ab", max_size=12), max_size=5), st.text("abc"), st.integers(0, 5)
)
def test_matching_statistics_return_longest_matches_in_earlier_documents(
    texts, query, doc_id
):
    automaton = SuffixAutomaton()
    for i, text in enumerate(texts):
        automaton.add(text, i)
    earlier_text = "|".join(texts[:doc_id])
    expected = [
        max(end - start for start in range(end + 1) if query[start:end] in earlier_text)
        for end in range(1, len(query) + 1)
    ]
    assert automaton.matching_statistics(query, doc_id) == expected


@pytest.mark.parametrize(
    ("window", "options"),
    [
        (50, {}),
        (7, {"crowd": 1}),
        (7, {"crowd": 10**6}),
        (8, {"crowd": 5, "max_broadcast_bytes": 0}),
        (1, {"crowd": 20}),
    ],
)
def test_all_matching_strategies_agree_with_reference(
    spark, monkeypatch, many_partitions, window, options
):
    monkeypatch.setattr(substring_dedup, "_AUTOMATON_BYTES", 8_000)
    monkeypatch.setattr(substring_dedup, "_SHARD_WORDS", 64)
    monkeypatch.setattr(substring_dedup, "_PASSAGES_PER_REPLICA", 10)
    rng = random.Random(window)
    boilerplate = random_text(rng, 70)
    texts = [random_text(rng, 200, size) for size in (2, 3, 50, 5_000)]
    for _ in range(200):
        excerpt = " ".join(words(rng.choice(texts))[rng.randrange(40) :][:220])
        parts = [
            apply_random_edits(rng, excerpt + " end", 2, 4),
            random_text(rng, 30),
            boilerplate * rng.randrange(2),
        ]
        texts.append(" ".join(rng.sample(parts, 3)))
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    assert_matches_reference(spark, rows, window, **options)


def test_removes_maximal_spans_and_preserves_remaining_whitespace(spark):
    texts = ["a b c", "c d e", "x\n\ta  b\nc d e y\n\nz a b", "q r s q r s", "A b c"]
    docs = with_extra_columns(
        make_corpus(spark, texts), "start", "text_hash", "matched", "n_removed"
    )
    result = remove_duplicate_passages(docs, window=3)
    expected = [(doc_id, text, [], "matched") for doc_id, text in enumerate(texts)]
    expected[2] = (2, "x\n\ty\n\nz a b", [{"start": 1, "stop": 6}], "matched")
    assert_rows(result.select("doc_id", "text", "removed_spans", "matched"), expected)
    assert sorted(result.columns) == sorted([*docs.columns, "removed_spans"])


def test_handles_edge_case_and_duplicate_rows(spark):
    text_a, text_b = (random_text(random.Random(seed), 60) for seed in (1, 2))
    rows = [
        *enumerate(EDGE_CASE_TEXTS * 2),
        (None, text_a),
        (30, text_a),
        (30, text_a),
        (31, text_a),
        (31, text_b),
    ]
    assert_matches_reference(spark, [*rows, (32, text_b), (32, text_b)], 50)
    assert remove_duplicate_passages(make_corpus(spark, [])).collect() == []
