"""Join per-document findings to the corpus without shuffling the texts of unmatched documents.

Findings are broadcast if their measured size is small. Otherwise a fixed-size Bloom filter is
broadcast, and only the documents that pass it go through the exact shuffle join. It is a blocked
Bloom filter, with all bits of an id in one word (Putze et al., "Cache-, Hash- and Space-Efficient
Bloom Filters", 2007). It saturates beyond a few hundred million ids, which does not affect results.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from hirescope.operators.partitioning import MAX_BROADCAST_BYTES, choose_join_hint
from hirescope.scratch import freeze

# Each Bloom filter word is stored as a row of two longs (16 bytes).
_WORDS = MAX_BROADCAST_BYTES // 16
_BITS_PER_ID = 3


def join_findings(
    docs: DataFrame, findings: DataFrame, how: str = "inner"
) -> DataFrame:
    """Perform a null-safe "inner", "left", "semi" or "anti" join on `doc_id`.

    If `findings` has a `text_hash` column, it must also match the hash of the document's `text`.
    Inner and left joins add the other columns of `findings`, replacing any columns of `docs` with
    the same name.
    """
    findings = freeze(findings)
    hint = choose_join_hint(findings)
    if hint == "broadcast":
        return _join(docs, findings.hint(hint), how)
    probed = _probe_bloom_filter(docs, _build_bloom_filter(findings))
    joined = _join(probed.where("passes").select("row.*"), findings.hint(hint), how)
    if how in ("inner", "semi"):
        return joined
    return joined.union(
        _join(probed.where("NOT passes").select("row.*"), findings.limit(0), how)
    )


def _join(docs: DataFrame, findings: DataFrame, how: str) -> DataFrame:
    join_condition = col("doc.doc_id").eqNullSafe(col("finding.doc_id"))
    if "text_hash" in findings.columns:
        join_condition &= xxhash64("doc.text") == col("finding.text_hash")
    joined = docs.alias("doc").join(findings.alias("finding"), join_condition, how)
    if how in ("semi", "anti"):
        return joined
    finding_cols = findings.drop("doc_id", "text_hash").columns
    doc_cols = [
        struct("doc.*")[name].alias(name) for name in docs.drop(*finding_cols).columns
    ]
    return joined.select(*doc_cols, *(f"finding.{name}" for name in finding_cols))


def _build_bloom_filter(findings: DataFrame) -> DataFrame:
    word_idx, bitmask = _place(col("doc_id"))
    return freeze(
        findings.groupBy(word_idx.alias("word")).agg(bit_or(bitmask).alias("bits"))
    )


def _probe_bloom_filter(docs: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Return each document as a `row` struct, with a `passes` flag for possible matches."""
    word_idx, bitmask = _place(col("doc_id"))
    rows = docs.select("doc_id", struct("*").alias("row"))
    probed = rows.join(broadcast(bloom_filter), word_idx == col("word"), "left")
    return probed.select(
        "row", col("bits").bitwiseAND(bitmask).eqNullSafe(bitmask).alias("passes")
    )


def _place(doc_id: Column) -> tuple[Column, Column]:
    """Return the Bloom filter word index and bitmask for an id."""
    id_hash = xxhash64(doc_id.cast("long"))
    bit_positions = [
        shiftrightunsigned(id_hash, 58 - 6 * k) % 64 for k in range(_BITS_PER_ID)
    ]
    masks = [
        call_function("shiftleft", lit(1).cast("long"), pos.cast("int"))
        for pos in bit_positions
    ]
    return pmod(id_hash, lit(_WORDS)), reduce(
        lambda acc, mask: acc.bitwiseOR(mask), masks
    )
