"""NumPy helpers for ragged arrays: many short lists stored in one flat array."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np


class SparseRows(NamedTuple):
    """A CSR matrix: row i spans `offsets[i]:offsets[i + 1]` of `columns` and `values`."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def rows(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for start, stop in zip(self.offsets[:-1].tolist(), self.offsets[1:].tolist()):
            yield self.columns[start:stop], self.values[start:stop]

    def dot(self, weights: np.ndarray) -> np.ndarray:
        non_empty = np.diff(self.offsets) > 0
        products = weights[self.columns] * self.values
        sums = np.zeros(len(non_empty))
        sums[non_empty] = np.add.reduceat(products, self.offsets[:-1][non_empty])
        return sums


def count_pairs(rows: np.ndarray, columns: np.ndarray, n_rows: int) -> SparseRows:
    """Count the occurrences of each (row, column) pair. Column indices must fit in 32 bits."""
    keys = np.sort(rows.astype(np.int64) << 32 | columns.astype(np.int64))
    starts = run_starts(keys)
    counts = np.diff(starts, append=len(keys))
    keys = keys[starts]
    offsets = np.searchsorted(keys, np.arange(n_rows + 1) << 32)
    return SparseRows(offsets, keys & 0xFFFFFFFF, counts)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the list that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run, where a change in any key begins a new run."""
    changed = np.zeros(len(keys[0]), bool)
    changed[:1] = True
    for key in keys:
        changed[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(changed)


def true_runs(flags: np.ndarray) -> np.ndarray:
    """Return one `[start, stop)` row for each run of true flags."""
    padded = np.concatenate([[False], flags, [False]])
    return np.flatnonzero(padded[1:] != padded[:-1]).reshape(-1, 2)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. For hashes this is much faster than `np.unique`."""
    sorted_values = np.sort(values)
    return sorted_values[run_starts(sorted_values)]


def slice_by_budget(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Split a sequence into slices whose cost exceeds `budget` by at most their last element."""
    starts = run_starts(lengths_to_offsets(costs)[:-1] // budget).tolist()
    return map(slice, starts, [*starts[1:], len(costs)])


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)
