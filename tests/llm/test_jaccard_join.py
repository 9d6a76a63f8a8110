import itertools
import random
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import count, zeroifnull

from hirescope.llm import signature_tree, tiles
from hirescope.llm.jaccard_join import drop_near_duplicates, jaccard_join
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


def meets_jaccard_threshold(left, right, threshold):
    return bool(left) and len(left & right) >= Fraction(str(threshold)) * len(
        left | right
    )


def brute_force_join(rows, shingle_size, threshold):
    """Return (doc_id, shingle count, component ID, link count) rows by comparing all pairs."""
    shingles = {}
    for doc_id, text in rows:
        tokens = [word.encode().lower() for word in words(text)]
        starts = range(max(len(tokens) - shingle_size + 1, 1) if tokens else 0)
        shingles[doc_id] = {tuple(tokens[i : i + shingle_size]) for i in starts}
    components = {doc_id: {doc_id} for doc_id in shingles}
    link_counts = dict.fromkeys(shingles, 0)
    for left_id, right_id in itertools.combinations(shingles, 2):
        if not shingles[left_id].isdisjoint(
            shingles[right_id]
        ) and meets_jaccard_threshold(shingles[left_id], shingles[right_id], threshold):
            link_counts[left_id] += 1
            link_counts[right_id] += 1
            merged = components[left_id] | components[right_id]
            components.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingles[doc_id]), min(components[doc_id]), link_counts[doc_id])
        for doc_id in shingles
    ]


def make_near_duplicate_clusters(seed):
    """Generate chains and dense clusters near the threshold, plus texts sharing only boilerplate."""
    rng = random.Random(seed)
    boilerplate, texts = random_text(rng, 25), [
        random_text(rng, length) for length in (2, 9, 30, 60, 120, 400)
    ]
    texts += [apply_random_edits(rng, texts[4], rng.randrange(9), 3) for _ in range(90)]
    for _ in range(120):
        texts.append(
            apply_random_edits(
                rng, rng.choice(texts[:6] + texts[96:]) + " more", rng.randrange(4), 3
            )
        )
    texts += [f"{boilerplate} {random_text(rng, rng.randrange(12))}" for _ in range(60)]
    return list(zip(rng.sample(range(-999, 999), len(texts)), texts))


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.sets(st.integers(0, 9), min_size=1), min_size=1, max_size=40),
    st.sampled_from([0.3, 0.5, 0.85, 1]),
    st.none() | st.integers(0, 40),
)
def test_signature_tree_matches_brute_force(sets, threshold, split_index):
    indices = np.arange(len(sets))
    left, right = (
        (indices, None)
        if split_index is None
        else (indices[:split_index], indices[split_index:])
    )
    pairs = (
        itertools.combinations(left, 2)
        if split_index is None
        else itertools.product(left, right)
    )
    expected = [
        [i, j] for i, j in pairs if meets_jaccard_threshold(sets[i], sets[j], threshold)
    ]
    arrays = [np.array(list(tokens)) for tokens in sets]
    actual = signature_tree.similar_pairs(arrays, left, right, Fraction(str(threshold)))
    assert sorted(map(sorted, zip(*actual))) == expected


def test_tree_traversal_prunes_most_dissimilar_pairs(monkeypatch):
    comparison_counts = []
    original_common_bits = signature_tree.common_bits

    def spy_common_bits(left, right, i, j):
        comparison_counts.append(len(i))
        return original_common_bits(left, right, i, j)

    monkeypatch.setattr(signature_tree, "common_bits", spy_common_bits)
    sets = [np.r_[:20, 100 * (n // 2 + 1) : 100 * (n // 2 + 2)] for n in range(1_000)]
    matches, _ = signature_tree.similar_pairs(
        sets, np.arange(1_000), None, Fraction(4, 5)
    )
    assert len(matches) == 500 and sum(comparison_counts) < 5_000


@pytest.mark.parametrize(
    ("size", "threshold", "chunk_size"), [(4, 0.85, 512), (2, 0.8, 12)]
)
def test_components_and_links_match_brute_force(
    spark, many_partitions, size, threshold, chunk_size
):
    rows = make_near_duplicate_clusters(size)
    result = jaccard_join(documents(spark, rows), size, threshold, chunk_size)
    assert_rows(result, brute_force_join(rows, size, threshold))


@pytest.mark.parametrize("chunk_size", [512, 12])
def test_keeps_lowest_id_per_component(spark, chunk_size):
    rows = make_near_duplicate_clusters(7)
    canonical_ids = {component for _, _, component, _ in brute_force_join(rows, 5, 0.8)}
    deduplicated = drop_near_duplicates(documents(spark, rows), chunk_size=chunk_size)
    assert_rows(deduplicated, [row for row in rows if row[0] in canonical_ids])


def test_large_cluster_is_connected_without_all_pairs_comparison(spark, monkeypatch):
    # A copy with two words changed matches the original; one with three matches nothing.
    original = words(random_text(random.Random(1), 103))
    texts = []
    for doc_id in range(1_800):
        edit_positions = random.Random(doc_id).sample(range(3, 100, 4), 2 + doc_id % 2)
        texts.append(
            " ".join(
                f"x{doc_id}" if k in edit_positions else w
                for k, w in enumerate(original)
            )
        )
    join_findings = tiles.join_findings
    assignment_stats = []

    def spy_join_findings(texts, assignments):
        assignment_stats.append(
            assignments.agg(count("*"), zeroifnull(F.sum("partners"))).first()
        )
        return join_findings(texts, assignments)

    monkeypatch.setattr(tiles, "join_findings", spy_join_findings)
    docs = make_corpus(spark, [*texts, " ".join(original)])
    result = jaccard_join(docs, 4, 0.85, chunk_size=32, count_links=False)
    assert_rows(result, [(doc_id, 100, doc_id % 2 * doc_id) for doc_id in range(1_801)])
    (member_count, _), (_, hub_partners), (_, remaining_partners) = assignment_stats
    assert hub_partners + remaining_partners < member_count


def test_threshold_is_inclusive_and_only_ascii_case_is_ignored(spark):
    tokens = [f"w{n}" for n in range(23)]
    texts = [" ".join(tokens), " ".join(tokens[:20]), " ".join(tokens[4:])]
    texts += [
        "A b\nC",
        "a B c",
        "a b b c",
        "É",
        "é",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    expected = brute_force_join(enumerate(texts), 4, 0.85)
    assert [row[2] for row in expected[:8]] == [0, 0, 2, 3, 3, 5, 6, 7]
    assert_rows(jaccard_join(make_corpus(spark, texts), 4, 0.85), expected)


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark):
    retained_rows = [
        (1, "a b"),
        (3, None),
        (4, None),
        (5, " "),
        (None, "a b"),
        (None, "a b"),
    ]
    docs = documents(spark, [*retained_rows, (1, "a b"), (2, "a b"), (2, "A B")])
    docs = with_extra_columns(docs, "text_hash", "digest", "block", "leads")
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_rows(deduplicated.select("doc_id", "text"), retained_rows)
    expected = [(1, 1, 1, 1), (2, 1, 1, 1), (3, 0, 3, 0), (4, 0, 4, 0), (5, 0, 5, 0)]
    assert_rows(jaccard_join(docs), expected)


def test_exact_duplicates_are_removed_before_tiling(spark, monkeypatch):
    text = random_text(random.Random(2), 100)
    join_findings = tiles.join_findings
    tiled_ids = []

    def spy_join_findings(texts, assignments):
        tiled_ids.extend(row.doc_id for row in texts.collect())
        return join_findings(texts, assignments)

    monkeypatch.setattr(tiles, "join_findings", spy_join_findings)
    docs = documents(spark, [(1, text)] * 2_000 + [(2, f"{text} more"), (3, text)])
    assert_rows(jaccard_join(docs), [(1, 96, 1, 2), (2, 97, 1, 2), (3, 96, 1, 2)])
    assert sorted(tiled_ids) == [1, 2]


def test_empty_corpus_has_no_components(spark):
    assert jaccard_join(make_corpus(spark, [])).collect() == []
    assert drop_near_duplicates(make_corpus(spark, [])).collect() == []
