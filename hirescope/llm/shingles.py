"""Word shingling and prefix-filter blocking for an exact Jaccard similarity join.

Under any global shingle ordering, two similar sets must share a shingle in their prefixes
(Chaudhuri et al., "A Primitive Operator for Similarity Joins in Data Cleaning", 2006). The ordering
and frequency estimates used here only keep the blocks small; they never cause a missed pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    count,
    greatest,
    lit,
    log2,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from hirescope.llm.arrays import distinct, concat_ranges, run_starts
from hirescope.llm.tasks import map_texts, broadcast_model, slice_batches
from hirescope.llm.words import ASCII_LOWERCASE_TABLE, ngram_hashes, split_words
from hirescope.operators.partitioning import join_aggregate

_SKETCH_CELLS = 2**20
# Each task emits shingles seen at least `_FREQUENT` times in a buffer of about `_AMONG` shingles.
_FREQUENT, _AMONG = 4, 2**21

_PREFIXES_SCHEMA = pa.schema(
    {"shingle": pa.int64(), "doc_id": pa.int64(), "place": pa.int64()}
)


class ShingleConfig(NamedTuple):
    """The shingle length in `words` and the minimum Jaccard similarity for two sets to match."""

    words: int
    threshold: Fraction

    def sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's distinct 64-bit shingle hashes. A too-short text is a single shingle."""
        tokens = split_words(texts, ASCII_LOWERCASE_TABLE)
        hashes = tokens.hashes()
        offsets = tokens.offsets.tolist()
        shingles = ngram_hashes(hashes, self.words)
        for start, stop in zip(offsets, offsets[1:]):
            if stop - start >= self.words:
                yield distinct(shingles[start : stop - self.words + 1])
            else:
                yield ngram_hashes(hashes[start:stop], stop - start)

    def spare(self, size: int) -> int:
        """Return how many prefix shingles a set can skip without missing a match."""
        return max(min(2 + size // 40, self._least_overlap(size) - 1), 0)

    def prefix(self, size: int) -> int:
        """Return a prefix length at which matching sets share more shingles than either can skip."""
        max_match_size = size * self.threshold.denominator // self.threshold.numerator
        return size - self._least_overlap(size) + 1 + self.spare(max_match_size)

    def _least_overlap(self, size: int) -> int:
        return -(-size * self.threshold.numerator // self.threshold.denominator)


def summarize_shingle_set(text: Column, shingling: ShingleConfig) -> Column:
    """Return a struct of `n_shingles`, the skippable count `spare` and a 128-bit set `digest`."""

    def summarize_batch(texts: pa.Array) -> pa.Array:
        rows = [
            (
                len(shingles),
                shingling.spare(len(shingles)),
                xxhash.xxh3_128_digest(shingles),
            )
            for shingles in shingling.sets(texts)
        ]
        fields = {"n_shingles": pa.int64(), "spare": pa.int32(), "digest": pa.binary()}
        return pa.array(rows, pa.struct(fields))

    return map_texts(
        summarize_batch, text, "n_shingles bigint, spare int, digest binary"
    )


def candidate_blocks(
    texts: DataFrame, sets_df: DataFrame, shingling: ShingleConfig, sketch: np.ndarray
) -> DataFrame:
    """Return the rows of `sets_df` that may have a match, with their blocking keys in `blocks`.

    A prefix shingle's blocking key is the smallest `doc_id` with that shingle in its prefix, so
    near-duplicates fall into few blocks even though they share many shingles. Each document skips
    its `spare` most frequent shingles, so boilerplate does not group unrelated documents.

    Shingles ordered before the first one found in another document's prefix cannot occur in any
    match. `most_shared` counts the remaining shingles, an upper bound on the overlap.
    """
    prefixes_df = _prefix_shingles(texts, shingling, sketch)
    shared_shingles_df = (
        prefixes_df.groupBy("shingle")
        .agg(count("*").alias("holders"), F.min("doc_id").alias("block"))
        .where("holders > 1")
    )
    blocks_by_frequency = sort_array(
        collect_set(struct("holders", "shingle", "block"))
    )["block"]
    blocks_df = join_aggregate(prefixes_df, shared_shingles_df, "shingle")
    blocks_df = blocks_df.groupBy("doc_id").agg(
        blocks_by_frequency.alias("blocks"), F.min("place").alias("place")
    )
    required_blocks = F.slice(
        "blocks", 1, greatest(F.size("blocks") - col("spare"), lit(0))
    )
    candidates_df = sets_df.join(blocks_df, "doc_id").withColumn(
        "blocks", array_distinct(required_blocks)
    )
    return candidates_df.withColumn(
        "most_shared", col("n_shingles") - col("place")
    ).drop("place")


def frequency_sketch(texts: DataFrame, shingling: ShingleConfig) -> np.ndarray:
    """Build a fixed-size sketch of the approximate log frequency of shingles per hash bucket."""

    def count_frequent(shingle_arrays: list[np.ndarray]) -> pa.RecordBatch:
        shingles = np.concatenate(shingle_arrays)
        shingles.sort()
        # Keep one copy of a shingle per occurrence after its first `_FREQUENT - 1`.
        repeats = shingles[_FREQUENT - 1 :]
        repeats = repeats[repeats == shingles[: len(repeats)]]
        starts = run_starts(repeats)
        buckets = (repeats[starts] % _SKETCH_CELLS).astype(np.int32)
        return pa.record_batch(
            {"cell": buckets, "repeats": np.diff(starts, append=len(repeats))}
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_size = [], 0
        for batch in slice_batches(batches):
            buffer.append(np.concatenate(list(shingling.sets(batch["text"]))))
            buffer_size += len(buffer[-1])
            if buffer_size >= _AMONG:
                yield count_frequent(buffer)
                buffer, buffer_size = [], 0
        if buffer:
            yield count_frequent(buffer)

    partial_counts_df = texts.mapInArrow(count_partition, "cell int, repeats bigint")
    log_count = (1 + log2(F.sum("repeats"))).cast("byte").alias("level")
    log_counts = partial_counts_df.groupBy("cell").agg(log_count).toArrow()
    sketch = np.zeros(_SKETCH_CELLS, np.int8)
    sketch[log_counts["cell"].to_numpy()] = log_counts["level"].to_numpy()
    return sketch


def _prefix_shingles(
    texts: DataFrame, shingling: ShingleConfig, sketch: np.ndarray
) -> DataFrame:
    sketch_broadcast = broadcast_model(texts.sparkSession, sketch)

    def extract_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            prefixes = []
            for shingles in shingling.sets(batch["text"]):
                order = np.argsort(
                    sketch_broadcast.value[shingles % _SKETCH_CELLS], kind="stable"
                )
                prefixes.append(
                    shingles[order[: shingling.prefix(len(shingles))]].view(np.int64)
                )
            lengths = np.array([len(prefix) for prefix in prefixes])
            doc_ids = np.repeat(batch["doc_id"].to_numpy(), lengths)
            positions = concat_ranges(0, lengths)
            yield pa.record_batch(
                [np.concatenate(prefixes), doc_ids, positions], _PREFIXES_SCHEMA
            )

    return texts.mapInArrow(extract_prefixes, from_arrow_schema(_PREFIXES_SCHEMA))
