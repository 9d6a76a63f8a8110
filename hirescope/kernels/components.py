"""Compute connected components over the edges of a single partition."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def label_components(src: np.ndarray, dst: np.ndarray, num_nodes: int) -> np.ndarray:
    """Label each node, indexed from 0, with the smallest node in its connected component."""
    roots = np.arange(num_nodes)
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def as_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the `high` to `low` edges with one star graph per connected component."""
    if not (edge_batches := list(batches)):
        return
    edges = pa.concat_batches(edge_batches)
    nodes = pa.concat_arrays(edges.columns).unique().sort()
    high, low = (
        pc.index_in(endpoints, nodes).to_numpy() for endpoints in edges.columns
    )
    roots = label_components(high, low, len(nodes))
    leaves = np.flatnonzero(roots != np.arange(len(nodes)))
    yield pa.record_batch(
        {"high": nodes.take(leaves), "low": nodes.take(roots[leaves])}
    )
