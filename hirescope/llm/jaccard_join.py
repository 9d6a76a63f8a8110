"""Exact Jaccard similarity self-join on word shingles, for near-duplicate detection.

Documents with identical shingle sets are represented by the one with the lowest id. Spark groups
the representatives into blocks so that every linked pair shares a block (`shingles`), splits large
blocks into tiles (`tiles`), and joins each tile by a dual traversal of signature trees
(`signature_tree`).
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    isnotnull,
    isnull,
    least,
    lit,
    min_by,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from hirescope.llm.lookups import join_findings
from hirescope.llm.shingles import (
    ShingleConfig,
    candidate_blocks,
    summarize_shingle_set,
    frequency_sketch,
)
from hirescope.llm.tasks import with_struct_fields
from hirescope.llm.tiles import join_blocks
from hirescope.operators.graph import connected_components
from hirescope.operators.partitioning import join_aggregate
from hirescope.operators.ranking import top_k
from hirescope.scratch import freeze, materialize_as_table

# A document occupies one position in a chunk per this many shingles.
_SHINGLES_PER_POSITION = 500
# Number of hubs per large block, as a fraction of the chunk size.
_HUB_FRACTION = 1 / 4


def jaccard_join(
    docs: DataFrame,
    words: int = 5,
    threshold: float = 0.8,
    chunk_size: int = 512,
    count_links: bool = True,
) -> DataFrame:
    """Return one row per `doc_id`, with `n_shingles`, `component_id` and the link count `n_links`.

    A document's shingles are its distinct n-grams of `words` words, with A-Z lowercased. A shorter
    text is a single shingle; a null or blank text has no shingles and no links. A component's id is
    its lowest `doc_id`. Rows with the same id are treated as one document, and one of their texts
    is chosen deterministically. Rows with a null id and all other columns are ignored, and an empty
    corpus returns no rows.

    Each task joins two chunks of about `chunk_size` documents at a time. The number of links is
    quadratic in the size of a near-duplicate cluster. If `count_links` is False, `n_links` is
    omitted and the same components are found without comparing documents that are already known to
    be connected.
    """
    corpus = _Corpus(docs, words, threshold, chunk_size)
    columns = ["doc_id", "n_shingles", "component_id"]
    if not count_links:
        return corpus.classified(corpus.spanning_links()).select(*columns)
    return corpus.classified(corpus.join(corpus.members)).select(*columns, "n_links")


def drop_near_duplicates(
    docs: DataFrame, words: int = 5, threshold: float = 0.8, chunk_size: int = 512
) -> DataFrame:
    """Keep one row, the one with the lowest id, per component that `jaccard_join` would find.

    Rows with no words or a null id are always kept.
    """
    corpus = _Corpus(docs, words, threshold, chunk_size)
    assignments = corpus.classified(corpus.spanning_links())
    return _select_representatives(docs, assignments, "component_id")


class _Corpus:
    """Prepared `join` inputs: the `documents`, their distinct shingle `sets` and block `members`."""

    def __init__(self, docs: DataFrame, words: int, threshold: float, chunk_size: int):
        if words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "Shingles need a word, and the threshold must be above 0, up to 1"
            )
        self.threshold = Fraction(str(threshold))
        self.chunk_size = chunk_size
        shingle_config = ShingleConfig(words, self.threshold)
        valid_docs = docs.select(col("doc_id").cast("long"), "text").where(
            "doc_id IS NOT NULL"
        )
        summarized = with_struct_fields(
            valid_docs, summarize_shingle_set(col("text"), shingle_config)
        )
        summary = struct(
            xxhash64("text").alias("text_hash"), "digest", "n_shingles", "spare"
        )
        self.documents = freeze(
            summarized.select("doc_id", summary.alias("facts"))
            .groupBy("doc_id")
            .agg(F.min("facts").alias("facts"), count("*").alias("rows"))
            .select("doc_id", "facts.*", "rows")
        )
        self.sets = freeze(
            self.documents.groupBy("digest", "n_shingles", "spare").agg(
                F.min("doc_id").alias("doc_id"),
                *(min_by(name, "doc_id").alias(name) for name in ("text_hash", "rows")),
                count("*").alias("copies"),
            )
        )

        sketch = frequency_sketch(valid_docs, shingle_config)
        min_ids = self.sets.select("digest", col("doc_id").alias("first"))
        representatives = _select_representatives(
            valid_docs, join_aggregate(self.documents, min_ids, "digest"), "first"
        )
        with_blocks = candidate_blocks(
            representatives, self.sets, shingle_config, sketch
        )
        num_positions = ceil(col("n_shingles") / _SHINGLES_PER_POSITION)
        self.members = freeze(
            with_blocks.withColumn("block", explode("blocks"))
            .withColumn(
                "earlier", F.filter("blocks", lambda block: block < col("block"))
            )
            .withColumn("places", least(num_positions, lit(chunk_size)))
            .drop("blocks", "digest", "spare")
        )
        candidates = self.members.where(size("earlier") == 0)
        unique_id_docs = _semi_join_docs(valid_docs, candidates.where("rows = 1"))
        texts = _union_deduplicated(
            unique_id_docs, valid_docs, candidates.where("rows > 1")
        )
        texts = materialize_as_table(texts, "candidates")
        self.join = partial(
            join_blocks, texts=texts, shingling=shingle_config, chunk_size=chunk_size
        )

    def classified(self, links: DataFrame) -> DataFrame:
        """Return `documents` with the `component_id` and `n_links` derived from `links`."""
        link_counts = links.groupBy("doc_id").agg(F.sum("links").alias("links"))
        set_stats = _with_component(self.sets, links).join(
            link_counts, "doc_id", "left"
        )
        set_stats = set_stats.select(
            "digest",
            coalesce("component", "doc_id").alias("component"),
            (col("copies") - 1 + zeroifnull("links")).alias("links"),
        )
        # Documents without shingles share a digest, but each forms its own component.
        has_shingles = col("n_shingles") > 0
        return join_aggregate(self.documents, set_stats, "digest").select(
            *self.documents.columns,
            when(has_shingles, col("component"))
            .otherwise(col("doc_id"))
            .alias("component_id"),
            when(has_shingles, col("links")).otherwise(0).alias("n_links"),
        )

    def spanning_links(self) -> DataFrame:
        """Return a subset of links that is sufficient to connect every component.

        Each chunk is first self-joined, which completes all but the large blocks. In those, every
        member is then compared with the highest-degree members (hubs), which connects a cluster of
        near-duplicates in linear time. Only members outside the block's largest component still
        need to be compared with all other members.
        """
        links = self.join(self.members, across_chunks=False)
        members = freeze(self._members_of_large_blocks())
        if members.isEmpty():
            return links

        degrees = links.groupBy("doc_id").agg(F.sum("links").alias("degree"))
        hub_order = [
            desc("degree"),
            desc(col("most_shared") / col("n_shingles")),
            "doc_id",
        ]
        num_hubs = max(int(self.chunk_size * _HUB_FRACTION), 1)
        hubs = top_k(
            members.join(degrees, "doc_id", "left"),
            hub_order,
            num_hubs,
            "hub",
            by=["block"],
        )
        annotated = members.join(
            hubs.select("doc_id", "block", "hub"), ["doc_id", "block"], "left"
        )
        links = links.union(self.join(freeze(annotated), settled=isnull("hub")))

        members = freeze(_with_component(members, links))
        component_sizes = (
            members.where(isnotnull("component")).groupBy("block", "component").count()
        )
        largest_component = F.max(struct("count", "component"))["component"].alias(
            "main"
        )
        annotated = join_aggregate(
            members,
            component_sizes.groupBy("block").agg(largest_component),
            "block",
            "left",
        )
        return links.union(
            self.join(freeze(annotated), settled=col("component") == col("main"))
        )

    def _members_of_large_blocks(self) -> DataFrame:
        """Return the members of blocks that exceed one chunk.

        Members with too many unique shingles to match even the block's smallest set are pruned.
        """
        block_stats = self.members.groupBy("block").agg(
            F.sum("places").alias("taken"), F.min("n_shingles").alias("smallest")
        )
        members = join_aggregate(
            self.members, block_stats.where(col("taken") > self.chunk_size), "block"
        )
        numerator, denominator = self.threshold.as_integer_ratio()
        min_union_size = col("n_shingles") + col("smallest") - col("most_shared")
        return members.where(
            denominator * col("most_shared") >= numerator * min_union_size
        )


def _with_component(df: DataFrame, links: DataFrame) -> DataFrame:
    """Add the connected `component` of each `doc_id`, or null if it has no links."""
    components = connected_components(
        links.where("doc_id != lowest"), "doc_id", "lowest"
    )
    return df.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")


def _select_representatives(
    docs: DataFrame, assignments: DataFrame, representative_col: str
) -> DataFrame:
    """Return one row for each document whose id equals its `representative_col`.

    Most documents are their own representative, so only the exceptions are joined to `docs`.
    """
    assignments = assignments.withColumn(
        "leads", col("doc_id") == col(representative_col)
    )
    duplicates = freeze(
        assignments.where("NOT leads OR rows > 1").select(
            "doc_id", "text_hash", "leads"
        )
    )
    unique_docs = join_findings(docs, duplicates.select("doc_id"), "anti")
    return _union_deduplicated(unique_docs, docs, duplicates.where("leads"))


def _union_deduplicated(
    unique_docs: DataFrame, docs: DataFrame, duplicate_keys: DataFrame
) -> DataFrame:
    """Union `unique_docs` with one row of `docs` per document in `duplicate_keys`.

    Each task emits at most one row per duplicated document.
    """
    if duplicate_keys.isEmpty():
        return unique_docs
    return unique_docs.union(
        _semi_join_docs(docs, duplicate_keys).dropDuplicates(["doc_id"])
    )


def _semi_join_docs(docs: DataFrame, keys: DataFrame) -> DataFrame:
    return join_findings(docs, keys.select("doc_id", "text_hash"), "semi")
