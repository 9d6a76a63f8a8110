"""Check co-occurrence, itemset and graph algorithms against brute-force implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations, permutations

import pytest

from hirescope.kernels import stripes
from hirescope.operators import cooccurrence, graph, itemsets, partitioning
from hirescope.operators.skill_lists import MAX_COLLECTED_ROWS, SkillSets
from hirescope.plans import skills
from hirescope.schemas import JOB_SKILLS
from tests.support import assert_rows, make_df, read_rows


def build_skill_sets(skill_rows: list[dict]) -> list[set[str]]:
    skills_by_posting = defaultdict(set)
    for row in skill_rows:
        items = (item.strip().lower() for item in (row["job_skills"] or "").split(","))
        skills_by_posting[row["posting_id"]].update(filter(None, items))
    return list(skills_by_posting.values())


def build_cooccurrence_graph(skill_sets: list[set[str]]) -> dict[str, Counter]:
    adjacency = defaultdict(Counter)
    for skill_set in skill_sets:
        for src, dst in permutations(skill_set, 2):
            adjacency[src][dst] += 1
    return adjacency


def pagerank(adjacency: dict[str, Counter], steps: int) -> dict[str, float]:
    scores = {skill: 1 / len(adjacency) for skill in adjacency}
    for _ in range(steps):
        contributions = {
            skill: scores[skill] / adjacency[skill].total() for skill in adjacency
        }
        scores = {
            skill: 0.15 / len(adjacency)
            + 0.85 * sum(contributions[src] * n for src, n in weights.items())
            for skill, weights in adjacency.items()
        }
    return scores


@pytest.fixture(scope="module")
def lopsided() -> list[dict]:
    """Return skewed rows: many short skill lists, seven long ones, and one hot posting_id."""
    rng = random.Random(3)
    skill_names = [f"s{i:02}" for i in range(60)]
    lengths = [rng.randint(0, 5) for _ in range(150)] + [12, 14, 16, 20, 25, 30, 40]
    rows = [
        (posting_id, rng.sample(skill_names, length))
        for posting_id, length in enumerate(lengths)
    ]
    rows += [
        (999, rng.sample(skill_names[10:], 2)) for _ in range(MAX_COLLECTED_ROWS + 1)
    ]
    return [
        {"posting_id": posting_id, "job_skills": ",".join(items)}
        for posting_id, items in rows
    ]


@pytest.fixture(scope="module")
def lopsided_sets(spark, lopsided) -> SkillSets:
    skill_sets = SkillSets.of(make_df(spark, lopsided, JOB_SKILLS)).frozen()
    assert skill_sets.scattered is not None
    return skill_sets


@pytest.fixture
def tiny_batches(configure, monkeypatch):
    """Reduce batch sizes so that each skill's co-occurrence stripes span multiple batches."""
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    monkeypatch.setattr(stripes, "_PRODUCTS_AT_ONCE", 50)


@pytest.mark.parametrize(
    ("min_together", "min_overlap", "tile_size"),
    [(1, 0, 6), (3, 0.25, 6), (5, 0, 6), (4, 0, 28)],
)
def test_frequent_pairs_are_exact_with_unexpanded_and_tiled_sets(
    lopsided, lopsided_sets, tiny_batches, min_together, min_overlap, tile_size
):
    skill_sets = build_skill_sets(lopsided)
    skill_counts = Counter(skill for skill_set in skill_sets for skill in skill_set)
    pair_counts = Counter(
        pair for skill_set in skill_sets for pair in combinations(sorted(skill_set), 2)
    )
    expected = [
        (a, b, n, skill_counts[a], skill_counts[b])
        for (a, b), n in pair_counts.items()
        if n >= min_together
        and n >= min_overlap * (skill_counts[a] + skill_counts[b] - n)
    ]
    assert expected
    pairs_df = cooccurrence.frequent_pairs(
        lopsided_sets, min_together, min_overlap, tile_size
    )
    assert_rows(pairs_df, expected)


def test_neighbour_counts_are_exact_without_expanding_largest_set(
    lopsided, lopsided_sets, tiny_batches
):
    expected = [
        (skill, len(neighbours))
        for skill, neighbours in build_cooccurrence_graph(
            build_skill_sets(lopsided)
        ).items()
    ]
    assert_rows(cooccurrence.neighbour_counts(lopsided_sets, tile_size=6), expected)


def test_pagerank_matches_reference_when_scores_exceed_broadcast_limit(
    lopsided, lopsided_sets, many_partitions, monkeypatch
):
    monkeypatch.setattr(partitioning, "MAX_BROADCAST_BYTES", 0)
    expected = pagerank(build_cooccurrence_graph(build_skill_sets(lopsided)), steps=3)
    assert_rows(graph.cooccurrence_pagerank(lopsided_sets, steps=3), expected.items())


@pytest.mark.parametrize("max_candidates", [itemsets.MAX_CANDIDATES, 10])
def test_both_mining_strategies_find_all_frequent_itemsets(
    lopsided, lopsided_sets, max_candidates
):
    skill_sets = build_skill_sets(lopsided)
    all_skills = sorted(set().union(*skill_sets))
    expected, level = [], [[skill] for skill in all_skills]
    while level:
        candidates = (
            [*items, skill]
            for items in level
            for skill in all_skills
            if skill > items[-1]
        )
        supports = [
            (items, sum(skill_set.issuperset(items) for skill_set in skill_sets))
            for items in candidates
        ]
        frequent = [(items, count) for items, count in supports if count >= 5]
        expected += frequent
        level = [items for items, _ in frequent]
    assert max(len(items) for items, _ in expected) > 2
    assert_rows(
        itemsets.find_frequent_itemsets(lopsided_sets, 5, max_candidates), expected
    )


def test_connected_components_handle_long_chains_and_hubs_across_partitions(
    spark, many_partitions
):
    chain = random.Random(5).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(200, 300)),
        (7, 7),
        (900, 900),
    ]
    expected = [(node, 0) for node in chain] + [
        (node, 200) for node in [500, *range(200, 300)]
    ]
    assert_rows(
        graph.connected_components(make_df(spark, edges, "a int, b int"), "a", "b"),
        expected,
    )


def test_skill_centrality_matches_reference_pagerank(spark, data_dir):
    adjacency = build_cooccurrence_graph(
        build_skill_sets(read_rows(data_dir, "job_skills"))
    )
    expected = [
        (skill, len(adjacency[skill]), score)
        for skill, score in pagerank(adjacency, 20).items()
    ]
    assert_rows(skills.skill_centrality(spark, data_dir), expected)


def test_learning_order_matches_greedy_max_coverage(spark, data_dir):
    skill_sets = build_skill_sets(read_rows(data_dir, "job_skills"))
    uncovered, expected = skill_sets, []
    while len(expected) < 10 and any(uncovered):
        gains = Counter(skill for skill_set in uncovered for skill in skill_set)
        best_skill = min(gains, key=lambda skill: (-gains[skill], skill))
        uncovered = [
            skill_set for skill_set in uncovered if best_skill not in skill_set
        ]
        num_covered = len(skill_sets) - len(uncovered)
        expected.append(
            (
                len(expected) + 1,
                best_skill,
                gains[best_skill],
                num_covered,
                num_covered / len(skill_sets),
            )
        )
    assert_rows(skills.skill_learning_order(spark, data_dir), expected)
