import math
import random
from collections import Counter

import numpy as np
import pytest

from hirescope.llm.arrays import count_pairs
from hirescope.llm.decontamination import (
    to_completion_tasks,
    bm25_postings,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from hirescope.llm.wand import BlockMaxIndex
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    documents,
    apply_random_edits,
    random_text,
    with_extra_columns,
    words,
)
from tests.support import assert_rows, make_df

ITEMS_SCHEMA = "item_id long, question string, answer string"


@pytest.mark.parametrize("threshold", [0.3, 1.5, 2.5, 4.0])
def test_wand_matches_exhaustive_scoring(threshold):
    rng = np.random.default_rng(1)
    popularity = 1 / np.arange(1, 301)
    weights = rng.random((203, 300)) * (rng.random((203, 300)) < 2 * popularity)
    query_mask = rng.random((900, 300)) < 5 * popularity
    entry_ids, term_ids = np.nonzero(weights)
    index = BlockMaxIndex(
        term_ids.astype(np.uint64), entry_ids, weights[entry_ids, term_ids]
    )
    queries = count_pairs(
        *np.nonzero(query_mask[:, np.unique(term_ids)]), len(query_mask)
    )

    actual = [
        hit
        for hits in index.search(queries, threshold)
        for hit in zip(*map(list, hits))
    ]
    scores = query_mask @ weights.T
    expected = [(*pair, scores[pair]) for pair in zip(*np.nonzero(scores >= threshold))]
    assert expected
    assert_rows(actual, expected)


def test_weights_are_normalized_bm25_scores(spark):
    items = [[1, 1, 2], [2, 3, 4, 5, 5, 5], [2]]
    expected = []
    for key, terms in enumerate(items):
        length_norm = 1.2 * (0.25 + 0.75 * len(terms) / (10 / 3))
        scores = {}
        for term, tf in Counter(terms).items():
            doc_freq = sum(term in item for item in items)
            scores[term] = (
                math.log(1 + (3.5 - doc_freq) / (doc_freq + 0.5))
                * tf
                * 2.2
                / (tf + length_norm)
            )
        expected += [
            (key, 0, term, score / sum(scores.values()))
            for term, score in scores.items()
        ]
    items_df = make_df(spark, enumerate(items), "key long, terms array<long>")
    assert_rows(bm25_postings(items_df), expected)


@pytest.mark.parametrize("shard_terms", [10**6, 1_500])
def test_finds_copied_items_at_any_offset(spark, shard_terms):
    rng = random.Random(2)
    items = [
        (n, random_text(rng, size), random_text(rng, n % 9))
        for n, size in enumerate([3, 60, 300] * 9)
    ]
    texts = [
        f"{random_text(rng, 17 * n)} {question} {answer} {random_text(rng, n % 3 * 900)}"
        for n, question, answer in items
    ]
    docs = make_corpus(spark, texts + [random_text(rng, 3_000) for _ in range(30)])
    leaks = find_leaks(
        docs, make_df(spark, items, ITEMS_SCHEMA), shard_terms=shard_terms
    )
    expected = [(n, n, 1.0, 1.0, 1.0 if answer else None) for n, _, answer in items]
    assert_rows(leaks.drop("text_hash"), expected)


def test_verification_distinguishes_copies_from_vocabulary_overlap(spark):
    rng = random.Random(3)
    question = random_text(rng, 40)
    answer = "yes indeed"
    contaminated = [
        f"{question.upper().replace(' ', ', ')}? “Yes—indeed!”",
        apply_random_edits(rng, question, 2),
    ]
    contaminated.append(" ".join(words(question)[10:32]))
    clean = [" ".join(rng.sample(words(question), 40)), answer, question[:60]]
    docs = make_corpus(spark, contaminated + clean)
    leaks = find_leaks(docs, make_df(spark, [(7, question, answer)], ITEMS_SCHEMA))
    assert_rows(
        leaks.select("doc_id", "answer_overlap"), [(0, 1.0), (1, 0.0), (2, 0.0)]
    )


def test_edge_case_rows_and_items_are_evaluated_independently(spark):
    item = random_text(random.Random(4), 30)
    benchmark = [(1, item), (1, item), (None, item), (2, None), (3, ""), (4, "?!")]
    items = to_completion_tasks(make_df(spark, benchmark, "item_id long, text string"))
    clean = [*enumerate(EDGE_CASE_TEXTS), (None, "fine")]
    contaminated = [(3, item), (3, item), (None, item)]
    docs = with_extra_columns(
        documents(spark, clean + contaminated), "text_hash", "n_items", "score"
    )
    leaks = find_leaks(docs, items)

    flagged_df = flag_contaminated(docs, leaks)
    expected = [
        (*row, "text_hash", row in contaminated, 2 * (row in contaminated))
        for row in clean + contaminated
    ]
    assert_rows(
        flagged_df.select("doc_id", "text", "text_hash", "contaminated", "n_items"),
        expected,
    )
    decontaminated_df = drop_contaminated(docs, leaks)
    assert decontaminated_df.columns == docs.columns
    assert_rows(decontaminated_df.select("doc_id", "text"), clean)

    assert find_leaks(docs, items.limit(0)).collect() == []
    assert find_leaks(docs.limit(0), items).collect() == []
