"""Locality-sensitive hashing and similarity search for sparse unit vectors.

Each batch has the columns `id`, `term_ids` and `weights`, and must not contain empty vectors.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Maximum number of vectors on each side of a block multiplication.
BLOCK_SIZE = 2_048

_MIXER = np.uint64(0x9E3779B97F4A7C15)
# Tolerance that stops rounding errors in a bound from pruning a pair exactly at the threshold.
_SLACK = 1e-6


def add_band_keys(
    batches: Iterator[pa.RecordBatch], dimensions: int, bands: int, band_length: int
) -> Iterator[pa.RecordBatch]:
    """Replace each vector with `band_keys`: a hash per band of `band_length` weighted MinHashes.

    Each MinHash value is the term with the smallest exponential sample, using its squared weight as
    the rate (Moulton and Jiang, "Maximally Consistent Sampling", 2018).
    """
    samples = np.random.default_rng(0).exponential(
        size=(bands, band_length, dimensions)
    )
    for batch in batches:
        rows, terms, weights = _nonzero_entries(batch)
        starts = np.searchsorted(rows, np.arange(batch.num_rows))
        scales = weights**-2
        keys = np.zeros((bands, batch.num_rows), np.uint64)
        for band, hash_index in np.ndindex(bands, band_length):
            # Positive floats sort like their bit patterns, so the low 32 bits can store the term id.
            sample_bits = (
                (samples[band, hash_index][terms] * scales)
                .astype(np.float32)
                .view(np.uint32)
            )
            packed = sample_bits.astype(np.uint64) << np.uint64(32) | terms.astype(
                np.uint64
            )
            minhashes = np.minimum.reduceat(packed, starts) & np.uint64(0xFFFFFFFF)
            keys[band] = (keys[band] + minhashes) * _MIXER
        offsets = np.arange(batch.num_rows + 1, dtype=np.int32) * bands
        band_keys = pa.ListArray.from_arrays(offsets, keys.T.ravel().view(np.int64))
        yield batch.append_column("band_keys", band_keys).drop_columns(
            ["term_ids", "weights"]
        )


def find_partners(
    tile: pa.Table, threshold: float, idf: Sequence[float] | None = None
) -> pa.Table:
    """Match each query row (`seeks`) to another candidate row (`offered`) that meets `threshold`.

    For tiles of up to `BLOCK_SIZE` rows, the match is the nearest neighbour. In larger tiles, the
    search for a row stops at its first match. If `idf` is given, the tile must have `term_counts`
    instead of `weights`.
    """
    if idf is not None:
        tile = _apply_tfidf(tile, np.array(idf))
    if tile.num_rows <= BLOCK_SIZE:
        return find_nearest_neighbours(tile, threshold)

    vectors = tile.select(["id", "term_ids", "weights"]).combine_chunks()
    ids, is_query, is_candidate = (
        np.array(tile[name]) for name in ("id", "seeks", "offered")
    )
    matches = [pa.table({"id": ids[:0], "partner": ids[:0], "similarity": np.zeros(0)})]
    for group, suffix_norms in _prefix_groups(vectors, threshold):
        for start in range(0, len(group), BLOCK_SIZE):
            candidate_rows = group[start : start + BLOCK_SIZE]
            eligible = group[
                is_query[group]
                & (suffix_norms * suffix_norms[start] >= threshold - _SLACK)
            ]
            for query_start in range(0, len(eligible), BLOCK_SIZE):
                query_rows = eligible[query_start : query_start + BLOCK_SIZE]
                rows = np.union1d(query_rows, candidate_rows)
                block = vectors.take(rows).append_column(
                    "seeks", [np.isin(rows, query_rows)]
                )
                block = block.append_column("offered", [is_candidate[rows]])
                matches.append(find_nearest_neighbours(block, threshold))
                is_query[query_rows[np.isin(ids[query_rows], matches[-1]["id"])]] = (
                    False
                )
    return pa.concat_tables(matches)


def find_nearest_neighbours(tile: pa.Table, threshold: float) -> pa.Table:
    """Match each `seeks` row to the most similar other `offered` row, if it meets `threshold`."""
    rows, terms, weights = _nonzero_entries(tile)
    # Terms that occur in only one row contribute nothing to any dot product, so drop their columns.
    is_shared = np.bincount(terms) > 1
    entry_mask = is_shared[terms]
    vectors = np.zeros((tile.num_rows, is_shared.sum()))
    vectors[rows[entry_mask], is_shared.cumsum()[terms[entry_mask]] - 1] = weights[
        entry_mask
    ]
    ids, is_query, is_candidate = (
        tile[name].to_numpy() for name in ("id", "seeks", "offered")
    )

    scores = vectors[is_query] @ vectors.T
    scores[(ids[is_query, None] == ids) | ~is_candidate] = -1
    nearest = scores.argmax(axis=1)
    similarity = scores[np.arange(len(nearest)), nearest]
    is_match = similarity >= threshold
    return pa.table(
        {
            "id": ids[is_query][is_match],
            "partner": ids[nearest][is_match],
            "similarity": similarity[is_match],
        }
    )


def _apply_tfidf(tile: pa.Table, idf: np.ndarray) -> pa.Table:
    """Replace `term_counts` with L2-normalized TF-IDF `weights`."""
    rows, terms, counts = _nonzero_entries(
        tile.rename_columns({"term_counts": "weights"})
    )
    tfidf = counts * idf[terms]
    norms = np.sqrt(np.bincount(rows, tfidf * tfidf))
    offsets = np.searchsorted(rows, np.arange(tile.num_rows + 1))
    weights = pa.LargeListArray.from_arrays(offsets, tfidf / norms[rows])
    return tile.drop_columns("term_counts").append_column("weights", weights)


def _prefix_groups(
    tile: pa.Table, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Prefix filter: per term, yield the rows for which it can be the rarest term in a match.

    Rows are yielded with their suffix norms, in descending order of norm. The suffix runs from that
    term to the most frequent one. A dot product is bounded by the product of the two suffix norms
    (Anastasiu and Karypis, "L2AP", 2014).
    """
    rows, terms, weights = _nonzero_entries(tile)
    order = np.lexsort((terms, -np.bincount(terms)[terms], rows))
    terms = terms[order]
    cum_squares = np.concatenate([[0], np.cumsum(weights[order] ** 2)])
    suffix_norms = np.sqrt(cum_squares[1:] - cum_squares[np.searchsorted(rows, rows)])
    prefix = np.flatnonzero(suffix_norms >= threshold - _SLACK)
    prefix = prefix[np.lexsort((-suffix_norms[prefix], terms[prefix]))]
    for group in np.split(prefix, np.flatnonzero(np.diff(terms[prefix])) + 1):
        if len(group) > 1:
            yield rows[group], suffix_norms[group]


def _nonzero_entries(
    batch: pa.Table | pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, term id and weight of every non-zero entry (COO format)."""
    terms = batch["term_ids"]
    weights = batch["weights"]
    rows = np.repeat(np.arange(batch.num_rows), pc.list_value_length(terms).to_numpy())
    return rows, pc.list_flatten(terms).to_numpy(), pc.list_flatten(weights).to_numpy()
