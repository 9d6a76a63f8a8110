"""Exact substring deduplication: remove long passages that occur in an earlier document.

Documents are streamed through suffix automata built from reference shards, and the matching
statistics give the maximal spans to remove. The reference is the corpus itself, which is too large
to broadcast, so it is first reduced without losing any matches:

1. Each window of words gets an anchor (minimizer), the minimum hash of its half-length n-grams.
   Equal windows have equal anchors, so a window whose anchor is in no other document is skipped.
2. For hot anchors, such as those in boilerplate or mass copies, the reference is the first
   occurrence of each repeated window. Its automata are broadcast to avoid shuffling the documents.
3. Every other anchor occurs in only a few documents. Their passages form a small reference shard,
   whose automaton is local to the task that builds it.

Hashes only route passages to automata. Matching compares the actual words.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    col,
    collect_set,
    explode,
    floor,
    get,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from hirescope.llm.arrays import (
    parent_indices,
    slice_by_budget,
    concat_ranges,
    run_starts,
    true_runs,
)
from hirescope.llm.lookups import join_findings
from hirescope.llm.suffix_automaton import SuffixAutomaton
from hirescope.llm.tasks import (
    rows_to_batches,
    iter_rows,
    broadcast_model,
    slice_batches,
    with_struct_fields,
)
from hirescope.llm.words import WORD_PATTERN, ngram_hashes, split_words
from hirescope.operators.partitioning import (
    join_aggregate,
    prepare_lookup,
    estimate_size_bytes,
)
from hirescope.scratch import freeze, materialize_as_table
from hirescope.session import get_shuffle_partitions

# Long documents are split across reference shards in chunks of this many words.
_SHARD_WORDS = 4_096
# Bytes of text per broadcast automaton. The automaton needs about 100 times as much memory.
_AUTOMATON_BYTES = 2**20
_PASSAGES_PER_REPLICA = 500

# Windows are indexed by their first word; window ranges are half-open, [`start`, `stop`).
_LONG = pa.int64()
_ANCHORS = pa.schema({"anchor": _LONG, "doc_id": _LONG, "start": _LONG, "stop": _LONG})
_MATCHES = pa.schema(
    {"doc_id": _LONG, "text_hash": _LONG, "start": _LONG, "stop": _LONG}
)
_PASSAGES = pa.schema(
    {
        "shard": _LONG,
        "doc_id": _LONG,
        "text_hash": _LONG,
        "start": _LONG,
        "text": pa.string(),
    }
)
_SPANS = pa.list_(pa.struct({"start": _LONG, "stop": _LONG}))
_REMOVAL = pa.struct({"text": pa.string(), "removed_spans": _SPANS, "n_removed": _LONG})


def remove_duplicate_passages(
    docs: DataFrame,
    window: int = 50,
    crowd: int = 64,
    max_broadcast_bytes: int = 8 * 2**20,
) -> DataFrame:
    """Remove from `text` every run of `window` words that also occurs in a document with a lower id.

    Matching uses the original input, and whitespace in the remaining text is preserved.
    `removed_spans` lists the maximal spans as zero-based word indices with an exclusive stop, and
    `n_removed` counts their words. Null and short texts are unchanged. Rows with the same id are
    not deduplicated against each other, and rows with a null id are excluded from matching.

    An anchor is hot if it occurs more than `crowd` times. If the reference for hot anchors exceeds
    `max_broadcast_bytes`, each of its shards is replicated only to the tasks that need it. Neither
    setting changes the result.
    """
    if window < 1:
        raise ValueError("A window has at least one word")
    corpus = docs.where(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long"),
        xxhash64("text").alias("text_hash"),
        lit(0).cast("long").alias("start"),
        "text",
    )
    passages = materialize_as_table(
        _extract_routed_passages(corpus, _route_windows(corpus, window, crowd), window),
        "passages",
    )
    is_hot = col("shard").isNull()
    matches = _match_within_shards(passages.where(~is_hot), window).union(
        _match_hot_anchors(passages.where(is_hot), window, max_broadcast_bytes)
    )
    return _remove_matches(docs, matches, window)


def _route_windows(corpus: DataFrame, window: int, crowd: int) -> DataFrame:
    """Assign a shard (null if hot) to each window range whose anchor occurs in another document.

    The shard key is derived from the first document with the anchor, which co-locates copied text.
    """
    anchors = _compute_minimizers(corpus, window, (window + 1) // 2)
    shard_key = xxhash64(F.min("doc_id"), floor(F.max("start") / _SHARD_WORDS))
    shards = anchors.groupBy("anchor").agg(
        (F.min("doc_id") < F.max("doc_id")).alias("shared"),
        when(F.count("*") <= crowd, shard_key).alias("shard"),
    )
    return join_aggregate(anchors, shards.where("shared").drop("shared"), "anchor")


def _match_hot_anchors(
    hot_passages: DataFrame, window: int, max_broadcast_bytes: int
) -> DataFrame:
    windows = _compute_minimizers(hot_passages, window, window)
    first = F.min(struct("doc_id", "start", "stop")).alias("first")
    first_occurrences = freeze(
        windows.groupBy("anchor")
        .agg(first, F.max("doc_id").alias("last_doc"))
        .where("first.doc_id < last_doc")
        .select("anchor", "first.*")
        .withColumn("shard", xxhash64("doc_id", floor(col("start") / _SHARD_WORDS)))
    )
    reference = freeze(
        _extract_routed_passages(hot_passages, first_occurrences, window).distinct()
    )
    if estimate_size_bytes(reference) <= max_broadcast_bytes:
        return _match_by_broadcast(hot_passages, reference, window)
    routes = join_aggregate(
        windows, first_occurrences.select("anchor", "shard"), "anchor"
    )
    return _match_by_replicas(
        freeze(_extract_routed_passages(hot_passages, routes, window)),
        reference,
        window,
    )


def _match_by_broadcast(
    passages: DataFrame, reference: DataFrame, window: int
) -> DataFrame:
    spark = passages.sparkSession
    schema = from_arrow_schema(_MATCHES)
    texts = sorted((row.doc_id, row.text.encode()) for row in reference.collect())
    matches = [spark.createDataFrame(_MATCHES.empty_table(), schema)]
    for shard in slice_by_budget([len(text) for _, text in texts], _AUTOMATON_BYTES):
        automaton = SuffixAutomaton()
        for doc_id, text in texts[shard]:
            automaton.add(text.split(), doc_id)
        match_partition = partial(
            _match_batches, broadcast_model(spark, automaton), window
        )
        matches.append(passages.mapInArrow(match_partition, schema))
    return reduce(DataFrame.union, matches)


def _match_by_replicas(
    passages: DataFrame, reference: DataFrame, window: int
) -> DataFrame:
    """Salt a shard's passages across replicas of its reference; they need not be co-located."""
    replica_count = ceil(F.count("*") / _PASSAGES_PER_REPLICA).alias("replicas")
    replicas = prepare_lookup(passages.groupBy("shard").agg(replica_count))
    salt = pmod(xxhash64("doc_id", "start"), "replicas")
    all_salts = explode(sequence(lit(0), col("replicas") - 1))
    salted = passages.join(replicas, "shard").withColumn("replica", salt)
    salted = salted.union(
        reference.join(replicas, "shard").withColumn("replica", all_salts)
    )
    salted = salted.withColumn("shard", xxhash64("shard", "replica"))
    return _match_within_shards(salted.select(*_PASSAGES.names), window)


def _match_within_shards(passages: DataFrame, window: int) -> DataFrame:
    """Match each passage against its shard's automaton, then add its unmatched windows to it."""

    def iter_matches(rows: Iterable[dict]) -> Iterator[tuple]:
        for _, shard in groupby(rows, itemgetter("shard")):
            automaton, pending = SuffixAutomaton(), []
            for passage in shard:
                for words, doc_id in pending:
                    automaton.add(words, doc_id)
                words, doc_id = passage["text"].encode().split(), passage["doc_id"]
                is_match = _known_windows(automaton, words, doc_id, window)
                pending = [
                    (words[a : b + window - 1], doc_id) for a, b in true_runs(~is_match)
                ]
                yield from _match_rows(passage, is_match)

    def match_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return rows_to_batches(iter_matches(iter_rows(batches)), _MATCHES)

    partitioned = passages.repartition(
        get_shuffle_partitions(passages.sparkSession), "shard"
    )
    ordered = partitioned.sortWithinPartitions("shard", "doc_id")
    return ordered.mapInArrow(match_shards, from_arrow_schema(_MATCHES))


def _match_batches(
    shared: Broadcast, window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_matches() -> Iterator[tuple]:
        for passage in iter_rows(batches):
            words = passage["text"].encode().split()
            doc_id = passage["doc_id"]
            yield from _match_rows(
                passage, _known_windows(shared.value, words, doc_id, window)
            )

    return rows_to_batches(iter_matches(), _MATCHES)


def _known_windows(
    automaton: SuffixAutomaton, words: list, doc_id: int, window: int
) -> np.ndarray:
    return (
        np.array(automaton.matching_statistics(words, doc_id)[window - 1 :]) >= window
    )


def _match_rows(passage: dict, is_match: np.ndarray) -> Iterator[tuple]:
    for start, stop in (passage["start"] + true_runs(is_match)).tolist():
        yield passage["doc_id"], passage["text_hash"], start, stop


def _compute_minimizers(
    passages: DataFrame, window: int, anchor_words: int
) -> DataFrame:
    """Return ranges of consecutive windows with the same minimum `anchor_words`-gram hash."""

    def winnow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = split_words(batch["text"])
            minima = ngram_hashes(words.hashes(), anchor_words)
            covered = anchor_words
            while covered < window:
                step = min(covered - anchor_words + 1, window - covered)
                minima = np.minimum(minima[:-step], minima[step:])
                covered = covered + step

            window_counts = np.maximum(words.counts - window + 1, 0)
            row = parent_indices(window_counts)
            position = concat_ranges(words.offsets[:-1], window_counts)
            range_starts = run_starts(row, minima[position])
            sizes = np.diff(range_starts, append=len(row))
            row = row[range_starts]
            position = position[range_starts]
            start = batch["start"].to_numpy()[row] + position - words.offsets[row]
            columns = [
                minima[position].view(np.int64),
                batch["doc_id"].take(row),
                start,
                start + sizes,
            ]
            yield pa.record_batch(columns, _ANCHORS)

    texts = passages.select("doc_id", "start", "text")
    return texts.mapInArrow(winnow, from_arrow_schema(_ANCHORS))


def _extract_routed_passages(
    passages: DataFrame, routes: DataFrame, window: int
) -> DataFrame:
    """Extract the text of the routed windows, one passage per contiguous range within a shard."""

    def iter_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in slice_batches(batches):
            words = split_words(batch["text"])
            sources = batch.drop_columns("text").to_pylist()
            for source, offset, count in zip(sources, words.offsets, words.counts):
                for route in source["routes"]:
                    first = max(route["start"] - source["start"], 0)
                    end = min(route["stop"] - source["start"] + window - 1, count)
                    if end - first >= window:
                        span = slice(
                            words.starts[offset + first], words.stops[offset + end - 1]
                        )
                        location = (
                            source["doc_id"],
                            source["text_hash"],
                            source["start"] + first,
                        )
                        yield route["shard"], *location, words.data[span]

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return rows_to_batches(iter_passages(batches), _PASSAGES)

    sorted_routes = sort_array(collect_set(struct("start", "stop", "shard"))).alias(
        "routes"
    )
    routes_by_doc = (
        routes.groupBy("doc_id")
        .agg(sorted_routes)
        .withColumn("routes", _merge_adjacent_ranges(col("routes")))
    )
    routed = join_findings(passages.drop("shard"), routes_by_doc)
    return routed.mapInArrow(extract_passages, from_arrow_schema(_PASSAGES))


def _merge_adjacent_ranges(routes: Column) -> Column:
    """Merge adjacent ranges that belong to the same shard."""

    def is_boundary(index: Column) -> Column:
        previous = get(routes, index - 1)
        current = get(routes, index)
        is_adjacent = previous["stop"].eqNullSafe(current["start"])
        return ~(is_adjacent & previous["shard"].eqNullSafe(current["shard"]))

    first_ranges = F.filter(routes, lambda _, index: is_boundary(index))
    last_ranges = F.filter(routes, lambda _, index: is_boundary(index + 1))
    return zip_with(
        first_ranges,
        last_ranges,
        lambda first, last: first.withField("stop", last["stop"]),
    )


def _remove_matches(docs: DataFrame, matches: DataFrame, window: int) -> DataFrame:
    @arrow_udf(from_arrow_type(_REMOVAL))
    def remove_spans(texts: pa.Array, matched_ranges: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), matched_ranges.to_pylist())
        return pa.array(
            [_remove_windows(text, ranges or [], window) for text, ranges in rows],
            _REMOVAL,
        )

    # Make the temporary column name longer than any in `docs` to avoid a collision.
    matched_col = "matched" + "_" * max(map(len, docs.columns))
    sorted_ranges = sort_array(collect_set(array("start", "stop"))).alias(matched_col)
    joined = join_findings(
        docs, matches.groupBy("doc_id", "text_hash").agg(sorted_ranges), "left"
    )
    return with_struct_fields(joined, remove_spans("text", matched_col)).drop(
        matched_col
    )


def _remove_windows(
    text: str | None, matched_ranges: list[list[int]], window: int
) -> tuple:
    """Return the text without the matched windows, the removed spans and their word count."""
    spans = []
    for start, stop in matched_ranges:
        if spans and start <= spans[-1][1]:
            spans[-1] = spans[-1][0], max(spans[-1][1], stop + window - 1)
        else:
            spans.append((start, stop + window - 1))
    if spans:
        # Whitespace and words alternate, so word k is at index 2k + 1.
        parts = re.split(f"({WORD_PATTERN})", text)
        for start, stop in reversed(spans):
            del parts[2 * start + 1 : 2 * stop + 1]
        text = "".join(parts)
    return text, spans, sum(stop - start for start, stop in spans)
