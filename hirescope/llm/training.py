"""Deterministic sampling of labelled rows for classifier training."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, octet_length, xxhash64

from hirescope.functions.expressions import lookup
from hirescope.scratch import freeze


def bounded_sample(
    examples: DataFrame, max_rows: int, max_bytes: int, balanced: bool = False
) -> DataFrame:
    """Sample distinct (`text`, `label`) pairs, returning each with its sampling hash, `draw`.

    Takes at most `max_rows` untruncated texts totalling at most `max_bytes`, lowest hash first, so
    the sample is independent of row order and partitioning. If `balanced`, both limits are split
    equally among labels. Rows with a null and texts that alone exceed the byte limit are skipped.
    """
    hashed = examples.select("text", "label").dropna().withColumn("draw", xxhash64("*"))
    stratum = col("label").cast("string") if balanced else lit("all")
    candidates = freeze(
        hashed.select(
            "draw", stratum.alias("pool"), octet_length("text").alias("bytes")
        ).distinct()
    )
    stratum_sizes = dict(candidates.groupBy("pool").count().take(max_rows + 1))
    if len(stratum_sizes) > max_rows:
        raise ValueError(f"A sample of {max_rows} rows cannot hold every label")
    row_limit, byte_limit = (
        limit // max(len(stratum_sizes), 1) for limit in (max_rows, max_bytes)
    )

    # Hashes are uniformly distributed, so only the low end of their range needs to be collected.
    estimated_rank = (col("draw") / 2.0**64 + 0.5) * lookup(
        col("pool"), stratum_sizes, "bigint"
    )
    shortlist = candidates.where(
        (estimated_rank <= 2 * row_limit + 20) & (col("bytes") <= byte_limit)
    )
    row_counts = Counter()
    byte_counts = Counter()
    hash_cutoffs = {}
    for row_hash, stratum_key, num_bytes in sorted(shortlist.collect()):
        row_counts[stratum_key] += 1
        byte_counts[stratum_key] += num_bytes
        if (
            row_counts[stratum_key] <= row_limit
            and byte_counts[stratum_key] <= byte_limit
        ):
            hash_cutoffs[stratum_key] = row_hash
    is_sampled = col("draw") <= lookup(stratum, hash_cutoffs, "bigint")
    return hashed.where(is_sampled & (octet_length("text") <= byte_limit)).distinct()
