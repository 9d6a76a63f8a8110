"""Count skill co-occurrences using the stripes pattern.

A *stripe* is a partial row of the co-occurrence matrix: a skill's `id`, the `partners` it co-occurs
with and their `counts`. The low `SPARED_BITS` bits of an id are a bitmask over the sets excluded
from the outer product, marking those that contain the skill.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPARED_BITS = 8

_SPARED_MASK = (1 << SPARED_BITS) - 1
_PRODUCTS_AT_ONCE = 2_000_000

_Batches = Iterator[pa.RecordBatch]


def multiply(batches: _Batches, min_ratio: float) -> _Batches:
    """Sum the outer products of each row's `left` and `right` skills, and yield them as stripes.

    A stripe lists only more frequent partners, and omits those for which the ratio of the skill's
    `postings` to the partner's is below `min_ratio`. The most frequent skills therefore have the
    shortest stripes.
    """
    for batch in batches:
        pair_counts = _list_lengths(batch["left"]) * _list_lengths(batch["right"])
        starts = _run_starts(pair_counts.cumsum() // _PRODUCTS_AT_ONCE)
        for start, stop in zip(starts, [*starts[1:], batch.num_rows]):
            yield _build_stripes(batch.slice(start, stop - start), min_ratio)


def strong_links(stripes: _Batches, min_together: int) -> _Batches:
    """Yield skill pairs `a`, `b` with `together >= min_together`. Stripes must be sorted by id."""
    for a, b, counts in _merge_stripes(stripes):
        totals = counts + np.bitwise_count(a & b & _SPARED_MASK)
        is_frequent = totals >= min_together
        yield pa.record_batch(
            {"a": a[is_frequent], "b": b[is_frequent], "together": totals[is_frequent]}
        )


def link_counts(stripes: _Batches) -> _Batches:
    """Yield each skill's partial degree (`links`), skipping pairs that share an excluded set.

    Stripes must be sorted by id.
    """
    for a, b, _ in _merge_stripes(stripes):
        is_disjoint = a & b & _SPARED_MASK == 0
        ids, degrees = np.unique([a[is_disjoint], b[is_disjoint]], return_counts=True)
        yield pa.record_batch({"id": ids, "links": degrees})


def _build_stripes(blocks: pa.RecordBatch, min_ratio: float) -> pa.RecordBatch:
    left = pc.list_flatten(blocks["left"])
    right = pc.list_flatten(blocks["right"])
    skills = pa.concat_arrays([left, right])
    ids, first_indices, codes = np.unique(
        skills.field("id"), return_index=True, return_inverse=True
    )
    postings = skills.field("postings").to_numpy()[first_indices]

    # Index this chunk's skills by ascending frequency, so a skill's partners form a contiguous range.
    order = np.argsort(postings, kind="stable")
    ids = ids[order]
    postings = postings[order]
    codes = np.argsort(order)[codes]
    upper_bounds = np.searchsorted(min_ratio * postings, postings, side="right")

    widths = _list_lengths(blocks["right"])
    heights = _list_lengths(blocks["left"])
    spans = widths.repeat(heights)
    ends = len(left) + widths.cumsum().repeat(heights)
    rows = codes[: len(left)].repeat(spans)
    columns = codes[np.arange(len(rows)) + (ends - spans.cumsum()).repeat(spans)]
    in_range = (rows < columns) & (columns < upper_bounds[rows])
    cells, counts = np.unique((rows * len(ids) + columns)[in_range], return_counts=True)

    rows, columns = np.divmod(cells, len(ids))
    starts = _run_starts(rows)
    offsets = np.append(starts, len(rows)).astype(np.int32)
    return pa.record_batch(
        {
            "id": ids[rows[starts]],
            "partners": pa.ListArray.from_arrays(offsets, ids[columns]),
            "counts": pa.ListArray.from_arrays(offsets, counts.astype(np.int32)),
        }
    )


def _merge_stripes(stripes: _Batches) -> Iterator[np.ndarray]:
    """Yield skills, partners and total counts, buffering a skill until all its stripes are read."""
    pending = np.empty((3, 0), np.int64)
    for batch in stripes:
        skills = batch["id"].to_numpy().repeat(_list_lengths(batch["partners"]))
        incoming = [
            skills,
            pc.list_flatten(batch["partners"]),
            pc.list_flatten(batch["counts"]),
        ]
        cells = np.hstack([pending, np.stack(incoming)])
        a, b, counts = cells[:, np.lexsort((cells[1], cells[0]))]
        starts = _run_starts(a, b)
        totals = np.stack([a[starts], b[starts], np.add.reduceat(counts, starts)])
        finished, pending = np.hsplit(totals, [np.searchsorted(totals[0], skills[-1])])
        yield finished
    yield pending


def _list_lengths(lists: pa.Array) -> np.ndarray:
    return pc.list_value_length(lists).to_numpy().astype(np.int64)


def _run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the indices where any key changes, including index 0. Keys must be non-negative."""
    return np.flatnonzero(np.diff(keys, prepend=-1).any(axis=0))
