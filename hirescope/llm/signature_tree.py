"""Exact similarity join of two bounded lists of sets using dual traversal of signature trees.

Each leaf stores the bitmap and size of one set. Each internal node stores the bitwise OR of its
descendants' bitmaps and the range of their sizes, which together bound the overlap between its sets
and those of another node. Node pairs that cannot reach the threshold are pruned.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from hirescope.llm.arrays import parent_indices, run_starts

FANOUT = 4

# Maximum number of 64-bit bitmap words to intersect per batch.
_WORK = 2**18


class TreeLevel(NamedTuple):
    """One level of a signature tree. `most_bits` is the maximum popcount among a node's leaves."""

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray
    most_bits: np.ndarray

    def parents(self) -> TreeLevel:
        group_starts = np.arange(0, len(self.bitmaps), FANOUT)
        reducers = np.bitwise_or, np.minimum, np.maximum, np.maximum
        return TreeLevel(
            *(
                ufunc.reduceat(values, group_starts)
                for ufunc, values in zip(reducers, self)
            )
        )


def build_bitmaps(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Build one bitmap per set, with a dedicated bit for each token found in at least two sets."""
    tokens = np.concatenate(sets)
    order = np.argsort(tokens)
    counts = np.diff(run_starts(tokens[order]), append=len(tokens))
    is_shared = counts > 1
    row_indices = parent_indices([len(token_set) for token_set in sets])[
        order[np.repeat(is_shared, counts)]
    ]
    bit_indices = parent_indices(counts[is_shared]).astype(np.uint64)
    bitmaps = np.zeros((len(sets), int(is_shared.sum()) // 64 + 1), np.uint64)
    word_indices = row_indices * bitmaps.shape[1] + (bit_indices >> 6).astype(np.int64)
    np.add.at(bitmaps.reshape(-1), word_indices, 1 << (bit_indices & 63))
    return bitmaps


def common_bits(
    ones: np.ndarray, others: np.ndarray, i: np.ndarray, j: np.ndarray
) -> np.ndarray:
    """Return the popcount of `ones[i] & others[j]` for each index pair."""
    counts = np.empty(len(i), np.int64)
    batch_size = max(_WORK // ones.shape[1], 1)
    for start in range(0, len(i), batch_size):
        batch = slice(start, start + batch_size)
        counts[batch] = np.bitwise_count(ones[i[batch]] & others[j[batch]]).sum(axis=1)
    return counts


def similar_pairs(
    sets: Sequence[np.ndarray],
    left: np.ndarray,
    right: np.ndarray | None,
    threshold: Fraction,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs from `left` and `right` whose Jaccard similarity is at least `threshold`.

    `left` and `right` are indices into `sets`. If `right` is None, `left` is self-joined and each
    pair of distinct indices is returned once.
    """
    bitmaps = build_bitmaps(sets)
    sizes = np.array([len(token_set) for token_set in sets])
    popcounts = np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)
    sides = [left] if right is None else [left, right]
    # Sort by size, then popcount, so that siblings are alike and node bounds stay tight.
    sides = [side[np.lexsort((popcounts[side], sizes[side]))] for side in sides]
    levels = [
        [
            TreeLevel(bitmaps[side], sizes[side], sizes[side], popcounts[side])
            for side in sides
        ]
    ]
    while any(len(nodes.bitmaps) > FANOUT for nodes in levels[-1]):
        levels.append([nodes.parents() for nodes in levels[-1]])

    left_offsets, right_offsets = np.divmod(np.arange(FANOUT**2), FANOUT)
    i = j = np.zeros(1, np.int64)
    for level in reversed(levels):
        left_nodes, right_nodes = level[0], level[-1]
        i = (i[:, None] * FANOUT + left_offsets).ravel()
        j = (j[:, None] * FANOUT + right_offsets).ravel()
        is_valid = (i < len(left_nodes.bitmaps)) & (j < len(right_nodes.bitmaps))
        if right is None:
            is_valid &= i < j if level is levels[0] else i <= j
        i, j = _filter_candidate_pairs(
            left_nodes, right_nodes, i[is_valid], j[is_valid], threshold
        )
    return sides[0][i], sides[-1][j]


def _filter_candidate_pairs(
    ones: TreeLevel,
    others: TreeLevel,
    i: np.ndarray,
    j: np.ndarray,
    threshold: Fraction,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the node pairs that may contain similar sets. The test is exact for two leaves."""
    numerator, denominator = threshold.as_integer_ratio()
    smaller_size = np.minimum(ones.largest[i], others.largest[j])
    larger_size = np.maximum(ones.smallest[i], others.smallest[j])
    passes_size_filter = denominator * smaller_size >= numerator * larger_size
    i = i[passes_size_filter]
    j = j[passes_size_filter]

    max_overlap = np.minimum(ones.most_bits[i], others.most_bits[j])
    max_overlap = np.minimum(
        max_overlap, common_bits(ones.bitmaps, others.bitmaps, i, j)
    )
    is_candidate = denominator * max_overlap >= numerator * (
        ones.smallest[i] + others.smallest[j] - max_overlap
    )
    return i[is_candidate], j[is_candidate]
