"""Tests for the NumPy kernels, compared with reference implementations on random input."""

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from hirescope.kernels import bitmaps, stripes, vectors

BASKETS_STRATEGY = st.lists(st.sets(st.integers(0, 9)), min_size=1, max_size=70)


@settings(deadline=None, database=None)
@given(
    BASKETS_STRATEGY, st.integers(1, 3), st.sampled_from([0.0, 0.5]), st.integers(1, 9)
)
def test_stripes_sum_to_cooccurrence_counts(
    baskets, min_pair_count, min_ratio, batch_size
):
    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    expected = {
        (a, b): count
        for (a, b), count in pair_counts.items()
        if count >= min_pair_count
        and min(item_counts[a], item_counts[b])
        >= min_ratio * max(item_counts[a], item_counts[b])
    }

    shift = stripes.SPARED_BITS
    basket_items = pa.array(
        [
            [(item << shift, item_counts[item]) for item in basket]
            for basket in baskets
            if basket
        ],
        pa.list_(pa.struct({"id": pa.int64(), "postings": pa.int64()})),
    )
    input_batches = pa.table({"left": basket_items, "right": basket_items}).to_batches(
        batch_size
    )
    partial_stripes = [
        batch
        for batch in stripes.multiply(iter(input_batches), min_ratio)
        if batch.num_rows
    ]
    sorted_batches = (
        pa.Table.from_batches(partial_stripes).sort_by("id").to_batches(batch_size)
        if partial_stripes
        else []
    )
    actual = [
        (tuple(sorted((edge["a"] >> shift, edge["b"] >> shift))), edge["together"])
        for batch in stripes.strong_links(iter(sorted_batches), min_pair_count)
        for edge in batch.to_pylist()
    ]
    assert sorted(actual) == sorted(expected.items())


@settings(deadline=None, database=None)
@given(BASKETS_STRATEGY)
def test_bitmaps_count_itemset_support(baskets):
    item_names = pa.array(
        [list(map(str, basket)) for basket in baskets], pa.list_(pa.string())
    )
    bitmap_batches = bitmaps.to_bitmaps(
        iter(pa.table({"items": item_names}).to_batches(65)), list("01234")
    )
    candidates = list(combinations(range(5), 3))
    (support_counts,) = bitmaps.count_candidates(
        bitmap_batches, 5, np.array(candidates)
    )
    actual = {
        candidates[row["candidate"]]: row["baskets"]
        for row in support_counts.to_pylist()
    }
    assert actual == Counter(
        itemset
        for basket in baskets
        for itemset in candidates
        if basket >= set(itemset)
    )


def test_minhash_collision_rate_matches_weighted_overlap():
    batch = pa.record_batch(
        {"term_ids": [[0], [0, 1], [2]], "weights": [[1.0], [0.8, 0.6], [1.0]]}
    )
    (keyed_batch,) = vectors.add_band_keys(
        iter([batch]), dimensions=3, bands=4000, band_length=1
    )
    base_keys, overlapping_keys, disjoint_keys = np.array(
        keyed_batch["band_keys"].to_pylist()
    )
    assert abs((base_keys == overlapping_keys).mean() - 0.64) < 0.03
    assert not (base_keys == disjoint_keys).any()


def test_multi_block_tile_search_matches_brute_force(monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK_SIZE", 16)
    rng = np.random.default_rng(0)
    dense = rng.random((600, 40)) * (rng.random((600, 40)) < np.linspace(0.05, 0.3, 40))
    dense[:, 0] = 0.5
    dense /= np.linalg.norm(dense, axis=1, keepdims=True)
    is_query, is_candidate = rng.random((2, 600)) < 0.7
    sparse = {
        "term_ids": list(map(np.flatnonzero, dense)),
        "weights": [v[v > 0] for v in dense],
    }
    tile = pa.table(
        {"id": np.arange(600), **sparse, "seeks": is_query, "offered": is_candidate}
    )
    similarities = (dense @ dense.T - np.eye(600)) * np.outer(is_query, is_candidate)

    ids, neighbor_ids, cosines = map(np.array, vectors.find_partners(tile, 0.8).columns)
    assert sorted(ids) == np.flatnonzero(similarities.max(axis=1) >= 0.8).tolist()
    assert len(ids) > 20 and cosines.min() >= 0.8
    assert np.allclose(cosines, similarities[ids, neighbor_ids])
