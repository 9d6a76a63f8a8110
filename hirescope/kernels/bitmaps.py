"""Count itemset support over baskets encoded as bitmaps."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_CANDIDATE_BATCH_SIZE = 4_096


def to_bitmaps(
    batches: Iterator[pa.RecordBatch], items: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Pack each batch of baskets into one binary value: a bitmap per item, a bit per basket."""
    vocabulary = pa.array(items, pa.string())
    for batch in batches:
        baskets = batch.column(0)
        item_indices = (
            pc.index_in(pc.list_flatten(baskets), vocabulary).fill_null(-1).to_numpy()
        )
        basket_indices = pc.list_parent_indices(baskets).to_numpy()
        membership = np.zeros((len(items), (batch.num_rows // 64 + 1) * 64), bool)
        membership[
            item_indices[item_indices >= 0], basket_indices[item_indices >= 0]
        ] = True
        yield pa.record_batch({"bitmaps": [np.packbits(membership).tobytes()]})


def count_candidates(
    batches: Iterator[pa.RecordBatch], item_count: int, candidates: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """For each row of `candidates`, count this partition's baskets that contain all its items."""
    counts = np.zeros(len(candidates), np.int64)
    for batch in batches:
        for packed in batch.column(0):
            bitmaps = np.frombuffer(packed.as_py(), np.uint64).reshape(item_count, -1)
            for start in range(0, len(candidates), _CANDIDATE_BATCH_SIZE):
                chunk = slice(start, start + _CANDIDATE_BATCH_SIZE)
                intersection = np.bitwise_and.reduce(bitmaps[candidates[chunk]], axis=1)
                counts[chunk] += np.bitwise_count(intersection).sum(
                    axis=1, dtype=np.int64
                )
    nonzero_indices = np.flatnonzero(counts)
    yield pa.record_batch(
        {"candidate": nonzero_indices, "baskets": counts[nonzero_indices]}
    )
