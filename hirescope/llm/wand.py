"""Block-max WAND retrieval of all entries that reach a score threshold, vectorised over queries.

See Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes" (2011). As in
Dimopoulos et al. (2013), all posting lists are split at the same entry ids, so a query can skip a
block in all of its lists at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd

from hirescope.llm.arrays import (
    SparseRows,
    parent_indices,
    slice_by_budget,
    concat_ranges,
    run_starts,
)

ENTRIES_PER_BLOCK = 8

# Maximum number of score upper bounds summed per batch of queries.
_WORK_BUDGET = 2**19

Hits = tuple[np.ndarray, np.ndarray, np.ndarray]


class BlockMaxIndex:
    """An inverted index of (term hash, entry id, weight) postings."""

    def __init__(self, hashes: np.ndarray, entries: np.ndarray, weights: np.ndarray):
        vocabulary, terms = np.unique(hashes, return_inverse=True)
        order = np.lexsort((entries, terms))
        terms = terms[order]
        self.entries = entries[order]
        self.weights = weights[order]
        self.vocabulary = pd.Index(vocabulary)
        self.keys = terms << 32 | self.entries

        # A segment is the part of a term's posting list that falls within one block.
        segment_starts = run_starts(terms, self.entries // ENTRIES_PER_BLOCK)
        self.segment_offsets = np.append(segment_starts, len(terms))
        self.segment_blocks = self.entries[segment_starts] // ENTRIES_PER_BLOCK
        self.segment_maxima = np.maximum.reduceat(self.weights, segment_starts)
        self.first_segments = run_starts(terms[segment_starts])
        self.segment_counts = np.diff(self.first_segments, append=len(segment_starts))
        self.blocks = int(self.segment_blocks.max(initial=0)) + 1

    def search(self, queries: SparseRows, threshold: float) -> Iterator[Hits]:
        """Yield (query, entry, score) arrays. Query columns are indices into `vocabulary`."""
        sizes = np.diff(queries.offsets)
        query_costs = np.bincount(
            parent_indices(sizes), self.segment_counts[queries.columns], len(sizes)
        )
        for batch in slice_by_budget(
            query_costs.astype(np.int64) + self.blocks, _WORK_BUDGET
        ):
            terms = queries.columns[
                queries.offsets[batch.start] : queries.offsets[batch.stop]
            ]
            counts = self.segment_counts[terms]
            segment = concat_ranges(self.first_segments[terms], counts)
            # A lane is a (query, block) pair. Prune lanes whose upper bound is below the threshold.
            lane = np.repeat(parent_indices(sizes[batch]) * self.blocks, counts)
            lane += self.segment_blocks[segment]
            is_candidate = (
                np.bincount(lane, self.segment_maxima[segment]) >= threshold - 1e-9
            )[lane]
            for lanes, entries, scores in self._pivot(
                lane[is_candidate], segment[is_candidate], threshold
            ):
                yield batch.start + lanes // self.blocks, entries, scores

    def _pivot(
        self, lane: np.ndarray, segment: np.ndarray, threshold: float
    ) -> Iterator[Hits]:
        """Advance one cursor per segment, scoring only entries that can reach the threshold.

        With a lane's cursors sorted by entry, the pivot is the first entry at which the cumulative
        upper bound reaches the threshold. The pivot is scored if no cursor is behind it; otherwise
        the lagging cursors skip to it.
        """
        cursor = self.segment_offsets[segment]
        while len(cursor):
            order = np.argsort(lane << 32 | self.entries[cursor], kind="stable")
            lane = lane[order]
            segment = segment[order]
            cursor = cursor[order]
            entry = self.entries[cursor]
            maxima = self.segment_maxima[segment]
            lane_starts = run_starts(lane)
            lane_index = parent_indices(np.diff(lane_starts, append=len(cursor)))
            prefix_sums = np.cumsum(maxima)
            reaches_threshold = (
                prefix_sums - (prefix_sums - maxima)[lane_starts][lane_index]
                >= threshold - 1e-6
            )
            sentinel = self.blocks * ENTRIES_PER_BLOCK
            pivots = np.minimum.reduceat(
                np.where(reaches_threshold, entry, sentinel), lane_starts
            )

            is_aligned = entry[lane_starts] == pivots
            scores = np.add.reduceat(
                np.where(entry == pivots[lane_index], self.weights[cursor], 0),
                lane_starts,
            )
            is_hit = is_aligned & (scores >= threshold)
            yield lane[lane_starts[is_hit]], pivots[is_hit], scores[is_hit]

            target = (pivots + is_aligned)[lane_index]
            lagging = np.flatnonzero((entry < target) & (target < sentinel))
            seek_keys = self.keys[cursor[lagging]] + target[lagging] - entry[lagging]
            cursor[lagging] = np.searchsorted(self.keys, seek_keys)
            is_active = (target < sentinel) & (
                cursor < self.segment_offsets[segment + 1]
            )
            lane = lane[is_active]
            segment = segment[is_active]
            cursor = cursor[is_active]
