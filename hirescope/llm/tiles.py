"""Similarity self-join within blocks, using signature trees on tiles of bounded size.

Each block is split into chunks, and a tile is one chunk or a pair of chunks. Similar pairs are
never shuffled: each task emits only one link and one count per document in a tile.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from hirescope.kernels.components import label_components
from hirescope.llm.lookups import join_findings
from hirescope.llm.shingles import ShingleConfig
from hirescope.llm.signature_tree import build_bitmaps, common_bits, similar_pairs
from hirescope.llm.tasks import rows_to_batches, slice_batches
from hirescope.operators.partitioning import join_aggregate
from hirescope.scratch import freeze
from hirescope.session import get_shuffle_partitions

_LINKS = pa.schema({"doc_id": pa.int64(), "lowest": pa.int64(), "links": pa.int64()})


def join_blocks(
    members: DataFrame,
    texts: DataFrame,
    shingling: ShingleConfig,
    chunk_size: int,
    settled: Column | bool = False,
    across_chunks: bool = True,
) -> DataFrame:
    """Return the `lowest` connected id and the number of `links` per tile for each linked member.

    `members` has one row per `doc_id` and `block`, with the document's `earlier` blocks, its number
    of `copies` and its weight towards `chunk_size` (`places`). Members that are `settled` go into
    separate chunks, which are not joined to each other. `texts` has one row per `doc_id`.
    """

    def count_chunks(condition: Column) -> Column:
        return ceil(F.sum(when(condition, col("places")).otherwise(0)) / chunk_size)

    settled = coalesce(lit(settled), lit(False))
    blocks = members.groupBy("block").agg(
        count("*").alias("size"),
        count_chunks(~settled).alias("open"),
        count_chunks(settled).alias("shut"),
    )
    member_hash = xxhash64("doc_id", "block")
    active_chunks = col("open")
    settled_chunks = col("shut")
    chunk = when(settled, active_chunks + pmod(member_hash, settled_chunks)).otherwise(
        pmod(member_hash, active_chunks)
    )
    assignments = join_aggregate(
        members, blocks.where("size > 1 AND open > 0"), "block"
    ).select(
        "doc_id",
        "copies",
        "block",
        "earlier",
        chunk.alias("chunk"),
        when(settled, active_chunks)
        .otherwise(active_chunks + settled_chunks)
        .alias("partners"),
    )
    partner_chunks = (
        sequence(lit(0), col("partners") - 1) if across_chunks else array("chunk")
    )
    tile_keys = {"low": least("chunk", "other"), "high": greatest("chunk", "other")}
    tiles = (
        join_findings(texts, assignments)
        .withColumn("other", explode(partner_chunks))
        .withColumns(tile_keys)
        .drop("other", "partners")
        .repartition(get_shuffle_partitions(members.sparkSession), "block", *tile_keys)
        .sortWithinPartitions("block", *tile_keys)
    )

    def join_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return rows_to_batches(_find_links_in_batches(batches, shingling), _LINKS)

    return freeze(tiles.mapInArrow(join_tiles, from_arrow_schema(_LINKS)))


def _find_links_in_batches(
    batches: Iterator[pa.RecordBatch], shingling: ShingleConfig
) -> Iterator[tuple]:
    rows = (
        row | {"set": shingles}
        for batch in slice_batches(batches)
        for row, shingles in zip(
            batch.drop_columns("text").to_pylist(), shingling.sets(batch["text"])
        )
    )
    for _, tile in groupby(rows, itemgetter("block", "low", "high")):
        yield from _find_links_in_tile(
            sorted(tile, key=itemgetter("doc_id")), shingling.threshold
        )


def _find_links_in_tile(rows: list[dict], threshold: Fraction) -> Iterator[tuple]:
    ids, copies, chunks = np.array(
        [(r["doc_id"], r["copies"], r["chunk"]) for r in rows]
    ).T
    low, high = rows[0]["low"], rows[0]["high"]
    right = None if low == high else np.flatnonzero(chunks == high)
    shingle_sets = [row["set"] for row in rows]
    i, j = similar_pairs(shingle_sets, np.flatnonzero(chunks == low), right, threshold)
    if not len(i):
        return

    # Two documents can share several blocks, so count their link only in the first one.
    earlier_blocks = build_bitmaps([np.array(row["earlier"], np.int64) for row in rows])
    is_first_block = np.tile(common_bits(earlier_blocks, earlier_blocks, i, j) == 0, 2)
    src = np.concatenate([i, j])
    dst = np.concatenate([j, i])
    link_counts = np.bincount(src, copies[dst] * is_first_block, len(rows)).astype(
        np.int64
    )
    linked = np.flatnonzero(np.bincount(src))
    components = label_components(i, j, len(rows))
    yield from zip(
        ids[linked].tolist(),
        ids[components[linked]].tolist(),
        link_counts[linked].tolist(),
    )
