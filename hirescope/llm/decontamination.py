"""Benchmark decontamination: detect training documents that leak a benchmark's test items.

Spark computes BM25 weights for the item terms and broadcasts the index to the executors, where
every passage of every document is run as a query. Each candidate is then verified by measuring how
much of its question and answer appears verbatim in the document, ignoring case and punctuation.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    ceil,
    coalesce,
    col,
    concat,
    count_distinct,
    floor,
    lit,
    log1p,
    pmod,
    posexplode,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from hirescope.llm.arrays import (
    count_pairs,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_starts,
)
from hirescope.llm.lookups import join_findings
from hirescope.llm.tasks import broadcast_model, slice_batches
from hirescope.llm.wand import BlockMaxIndex
from hirescope.llm.words import ngram_hashes, split_terms, extract_words
from hirescope.operators.partitioning import join_aggregate
from hirescope.scratch import freeze

# Items are indexed in pieces of at most this many terms. Passages are sliding windows of twice this
# length with this stride, so a copied piece is always fully contained in one passage.
TERMS_PER_PIECE = 64

_K1, _B = 1.2, 0.75
_LEAKS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text_hash": pa.int64(),
        "item_id": pa.int64(),
        "score": pa.float64(),
        "question_overlap": pa.float64(),
        "answer_overlap": pa.float64(),
    }
)


class LeakCriteria(NamedTuple):
    """Thresholds for classifying a benchmark item as leaked.

    A passage retrieves an item if it reaches `min_score` times the BM25 self-score of one of the
    item's pieces. The overlap of a question or answer is the fraction of its terms covered by
    n-grams of length `run_terms` that also occur near that passage. Either part must reach
    `min_part_overlap`, or both combined must reach `min_item_overlap`. In addition, at least
    `min_terms` terms or the whole item must match, because a short answer alone is not evidence of
    a leak.
    """

    min_score: float = 0.4
    run_terms: int = 4
    min_part_overlap: float = 0.7
    min_item_overlap: float = 0.5
    min_terms: int = 8


def to_completion_tasks(benchmark: DataFrame) -> DataFrame:
    """Convert items with a single `text` to completion tasks, with the last third as the answer."""
    words = extract_words(col("text"))
    question_length = F.size(words) - floor(F.size(words) / 3).cast("int")
    return benchmark.select(
        "item_id",
        array_join(F.slice(words, 1, question_length), " ").alias("question"),
        array_join(F.slice(words, question_length + 1, F.size(words)), " ").alias(
            "answer"
        ),
    )


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    criteria: LeakCriteria = LeakCriteria(),
    shard_terms: int = 10**6,
) -> DataFrame:
    """Return one row per document and leaked item, with its `score` and both overlaps.

    `items` has an integer `item_id`, a `question` and an `answer`. A part that is null or has no
    terms has a null overlap, and an item or a document without terms matches nothing. Items are
    deduplicated. `text_hash` distinguishes documents with duplicate or null ids. If either input is
    empty, the result is empty.

    The index is broadcast in shards of about `shard_terms` terms, each of which requires one scan
    of the corpus. Weights are computed over all items, so sharding does not affect the result.
    """
    part_hashes = {name: _term_hashes(name) for name in ("question", "answer")}
    items = items.select(col("item_id").cast("long"), *part_hashes).distinct()
    items = items.withColumn("key", xxhash64(to_json(struct("*")))).withColumns(
        part_hashes
    )
    items = freeze(items.withColumn("terms", concat(*part_hashes)))
    postings = freeze(bm25_postings(items))

    num_shards = math.ceil(
        (items.agg(F.sum(F.size("terms"))).first()[0] or 1) / shard_terms
    )
    corpus = docs.select(col("doc_id").cast("long"), "text")
    corpus = corpus.withColumn("text_hash", xxhash64("text"))
    shard_leaks = []
    for shard in range(num_shards):
        in_shard = pmod("key", lit(num_shards)) == shard
        index = _ItemIndex(
            items.where(in_shard).drop("terms").toArrow(),
            postings.where(in_shard).toArrow(),
        )
        search = partial(
            _search_batches, broadcast_model(docs.sparkSession, index), criteria
        )
        shard_leaks.append(corpus.mapInArrow(search, from_arrow_schema(_LEAKS_SCHEMA)))
    return reduce(DataFrame.union, shard_leaks)


def flag_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Add a `contaminated` flag, the leaked item count `n_items` and the maximum overlaps.

    `leaks` is the output of `find_leaks`. Every row of `docs` is returned exactly once, with zeros
    for uncontaminated documents.
    """
    overlap_cols = ("question_overlap", "answer_overlap")
    leak_stats = leaks.groupBy("doc_id", "text_hash").agg(
        count_distinct(struct("item_id")).alias("n_items"),
        *(F.max(name).alias(name) for name in overlap_cols),
    )
    joined = join_findings(docs, leak_stats, "left")
    zero_filled = {name: coalesce(name, lit(0)) for name in ("n_items", *overlap_cols)}
    return joined.withColumns(zero_filled).withColumn(
        "contaminated", col("n_items") > 0
    )


def drop_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return the rows of `docs` that have no match in `leaks`, unchanged."""
    return join_findings(docs, leaks.select("doc_id", "text_hash").distinct(), "anti")


def bm25_postings(items: DataFrame) -> DataFrame:
    """Compute the BM25 `weight` of each `term` per item `piece`, normalized to sum to 1 per piece."""
    size = F.size("terms")
    exploded = items.select(
        "key", size.alias("size"), posexplode("terms").alias("place", "term")
    )
    piece = floor(col("place") * ceil(col("size") / TERMS_PER_PIECE) / col("size"))
    term_freqs = exploded.groupBy("key", piece.alias("piece"), "term").agg(
        F.count("*").alias("tf")
    )
    num_pieces, num_terms = items.agg(
        F.sum(ceil(size / TERMS_PER_PIECE)), F.sum(size)
    ).first()
    doc_freqs = term_freqs.groupBy("term").agg(F.count("*").alias("df"))

    piece_window = Window.partitionBy("key", "piece")
    tf = col("tf")
    df = col("df")
    relative_length = F.sum(tf).over(piece_window) * lit(num_pieces) / (num_terms or 1)
    idf = log1p((lit(num_pieces) - df + 0.5) / (df + 0.5))
    bm25 = idf * tf * (_K1 + 1) / (tf + _K1 * (1 - _B + _B * relative_length))
    weighted = join_aggregate(term_freqs, doc_freqs, "term").withColumn("bm25", bm25)
    weight = col("bm25") / F.sum("bm25").over(piece_window)
    return weighted.select("key", "piece", "term", weight.alias("weight"))


class _ItemIndex:
    """One shard of benchmark items, with an inverted index over their pieces."""

    def __init__(self, items: pa.Table, postings: pa.Table):
        self.items = items.sort_by("key").combine_chunks()
        postings = postings.sort_by([("key", "ascending"), ("piece", "ascending")])
        key, piece, term, weight = (column.to_numpy() for column in postings.columns)
        piece_starts = run_starts(key, piece)
        self.item_of = np.searchsorted(self.items["key"].to_numpy(), key[piece_starts])
        piece_ids = parent_indices(np.diff(piece_starts, append=len(key)))
        self.index = BlockMaxIndex(term.view(np.uint64), piece_ids, weight)

    def retrieve(
        self, hashes: np.ndarray, counts: np.ndarray, min_score: float
    ) -> dict:
        """Map each (text, item) pair to the start offsets and scores of its matching passages."""
        passage_counts = np.maximum(-(-counts // TERMS_PER_PIECE) - 1, 1)
        term_ids = self.index.vocabulary.get_indexer(hashes)
        in_vocab = np.flatnonzero(term_ids >= 0)
        text_idx = parent_indices(counts)[in_vocab]
        stride_idx = concat_ranges(0, counts)[in_vocab] // TERMS_PER_PIECE
        # Passages overlap: a term is in the second half of one and the first half of the next.
        passage_ids = np.stack(
            [
                np.maximum(stride_idx - 1, 0),
                np.minimum(stride_idx, passage_counts[text_idx] - 1),
            ]
        )
        passage_ids += lengths_to_offsets(passage_counts)[text_idx]
        queries = count_pairs(
            passage_ids.ravel(), np.tile(term_ids[in_vocab], 2), passage_counts.sum()
        )

        text_ids = parent_indices(passage_counts)
        starts = concat_ranges(0, passage_counts) * TERMS_PER_PIECE
        hits = {}
        for query_ids, piece_ids, scores in self.index.search(queries, min_score):
            pairs = zip(text_ids[query_ids].tolist(), self.item_of[piece_ids].tolist())
            for pair, start, score in zip(
                pairs, starts[query_ids].tolist(), scores.tolist()
            ):
                hits.setdefault(pair, []).append((start, score))
        return hits

    def verify(
        self, item_idx: int, hashes: np.ndarray, start: int, criteria: LeakCriteria
    ) -> list | None:
        """Return the question and answer overlaps near a passage, or None if it is not a leak."""
        parts = [
            self.items[name][item_idx].values.to_numpy()
            for name in ("question", "answer")
        ]
        item_length = sum(map(len, parts))
        context = hashes[
            max(start - item_length, 0) : start + 2 * TERMS_PER_PIECE + item_length
        ]
        match_counts = [
            _count_overlapping_terms(part.view(np.uint64), context, criteria.run_terms)
            for part in parts
        ]
        overlaps = [
            count / len(part) if len(part) else None
            for count, part in zip(match_counts, parts)
        ]
        is_leak = sum(match_counts) >= min(criteria.min_terms, item_length) and (
            max(filter(None, overlaps), default=0) >= criteria.min_part_overlap
            or sum(match_counts) >= criteria.min_item_overlap * item_length
        )
        return overlaps if is_leak else None


def _search_batches(
    shared: Broadcast, criteria: LeakCriteria, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    index = shared.value
    for batch in slice_batches(batches):
        terms, leaks = split_terms(batch["text"]), []
        hashes = terms.hashes()
        for (row, item_idx), hits in index.retrieve(
            hashes, terms.counts, criteria.min_score
        ).items():
            doc_hashes = hashes[terms.offsets[row] : terms.offsets[row + 1]]
            starts, scores = zip(*hits)
            passage_overlaps = (
                index.verify(item_idx, doc_hashes, start, criteria)
                for start in set(starts)
            )
            if overlaps := max(filter(None, passage_overlaps), default=None):
                ids = (
                    batch["doc_id"][row],
                    batch["text_hash"][row],
                    index.items["item_id"][item_idx],
                )
                leaks.append(
                    [*(value.as_py() for value in ids), max(scores), *overlaps]
                )
        if leaks:
            yield pa.record_batch(list(zip(*leaks)), _LEAKS_SCHEMA)


def _count_overlapping_terms(
    part: np.ndarray, context: np.ndarray, ngram_size: int
) -> int:
    if not len(part):
        return 0
    n = min(ngram_size, len(part))
    context_ngrams = set(ngram_hashes(context, n).tolist())
    is_match = [ngram in context_ngrams for ngram in ngram_hashes(part, n).tolist()]
    return np.count_nonzero(np.convolve(is_match, np.ones(n)))


def _term_hashes(col_name: str) -> Column:
    # Spark evaluates plain (non-iterator) UDFs like this one together in a single Python worker.
    @arrow_udf("array<bigint>")
    def hash_terms(texts: pa.Array) -> pa.Array:
        terms = split_terms(texts)
        offsets = terms.offsets.astype(np.int32)
        return pa.ListArray.from_arrays(offsets, terms.hashes().view(np.int64))

    return hash_terms(col_name)
