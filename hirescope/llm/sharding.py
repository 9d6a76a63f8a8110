"""Deterministic shuffling of a corpus into shards using a Feistel permutation of row indices.

The construction follows Black and Rogaway, "Ciphers with Arbitrary Finite Domains" (2002). For a
given shard count, a row's shard and slot depend only on its index, the row count and the seed.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    col,
    lit,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from hirescope.functions.expressions import let
from hirescope.operators.ranking import with_row_index

_DOUBLE_ROUNDS = 4


def assign_shards(docs: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Add a zero-based `shard` and a zero-based, contiguous `slot` within the shard to each row.

    Rows are indexed in `doc_id` order, permuted and assigned round-robin, so shard row counts
    differ by at most one. Every row gets a unique position regardless of its text, so duplicates
    are shuffled like any other row. Null ids sort first, and ties on id are broken by a content
    hash. An empty input returns no rows.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    rows_df = docs.select("doc_id", struct("*").alias("row"))
    rows_df = rows_df.withColumn("content", xxhash64(to_json("row")))
    indexed_df = with_row_index(rows_df, ["doc_id", "content"], "number", start=0)
    permuted_df = indexed_df.withColumn(
        "place", permute(col("number"), docs.count(), seed)
    )
    return permuted_df.select(
        *(col("row")[name].alias(name) for name in docs.drop("shard", "slot").columns),
        (col("place") % num_shards).cast("int").alias("shard"),
        _int_div(col("place"), num_shards).alias("slot"),
    )


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write the output of `assign_shards` to a new directory as Parquet, partitioned by shard.

    A large shard is split across tasks. Reading its files in name order yields its slots in order.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)


def permute(index: Column, count: int, seed: int) -> Column:
    """Map `index` through a seeded permutation of the range [0, `count`).

    The Feistel network permutes a near-square grid with fewer than sqrt(count) extra cells.
    Out-of-range results are resolved by cycle walking, which takes at most one step per extra cell.
    """
    height = math.isqrt(max(count - 1, 0)) + 1
    width = max(-(-count // height), 1)

    def walk_step(cell: Column, _: Column) -> Column:
        return when(cell < count, cell).otherwise(_feistel(cell, height, width, seed))

    def cycle_walk(cell: Column) -> Column:
        steps = sequence(lit(0), lit(height * width - count))
        return when(cell < count, cell).otherwise(aggregate(steps, cell, walk_step))

    return let(_feistel(index.cast("long"), height, width, seed), cycle_walk)


def _feistel(cell: Column, height: int, width: int, seed: int) -> Column:
    """Apply Feistel rounds that alternately shift a cell's row and column by a hash of the other."""

    def apply_round(
        half: Column, other_half: Column, round_key: Column, modulus: int
    ) -> Column:
        return (
            half + pmod(xxhash64(lit(seed), round_key, other_half), lit(modulus))
        ) % modulus

    def apply_double_round(halves: Column, round_num: Column) -> Column:
        row = apply_round(halves[0], halves[1], 2 * round_num, height)
        return array(row, apply_round(halves[1], row, 2 * round_num + 1, width))

    rounds = sequence(lit(1), lit(_DOUBLE_ROUNDS))
    initial = array(_int_div(cell, width), cell % width)
    return aggregate(
        rounds,
        initial,
        apply_double_round,
        lambda halves: halves[0] * width + halves[1],
    )


def _int_div(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))
