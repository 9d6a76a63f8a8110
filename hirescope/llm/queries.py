"""Named queries that run the corpus operators on a directory of tables, with reference SQL.

The directory contains `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality,
toxic) for a subset of the documents, and `benchmark` (item_id, text).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from hirescope.llm import bpe
from hirescope.llm.decontamination import (
    to_completion_tasks,
    find_leaks,
    flag_contaminated,
)
from hirescope.llm.jaccard_join import jaccard_join
from hirescope.llm.language_id import fit_language_model, identify_languages
from hirescope.llm.lookups import join_findings
from hirescope.llm.quality_classifier import fit_grade_model, grade_quality
from hirescope.llm.quality_rules import apply_quality_rules
from hirescope.llm.secret_scan import KNOWN_PATTERNS, RANDOM_PATTERN, find_secrets
from hirescope.llm.sharding import assign_shards
from hirescope.llm.substring_dedup import remove_duplicate_passages
from hirescope.llm.words import WORD_PATTERN, extract_words
from hirescope.operators.partitioning import spread
from hirescope.sources.tables import Tables

NUM_SHARDS = 24

# Ordinal grades derived from the `quality` and `toxic` labels, from worst to best.
TOXIC, JUNK, CLEAN = range(3)


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(Tables(spark, sf_dir).path(name))


def is_held_out() -> Column:
    """Flag the 20% of documents held out from language identification training."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def shard_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shuffle the documents into 24 shards of equal row count, with their sizes and checksums."""
    text_bytes = coalesce("text", lit("")).cast("binary")
    manifest_df = read_table(spark, sf_dir, "documents").select(
        "doc_id",
        (octet_length(text_bytes).cast("long") + 8).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
    )
    return assign_shards(manifest_df, NUM_SHARDS).select(
        *manifest_df.columns,
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check every document for benchmark contamination."""
    docs = _read_texts(spark, sf_dir)
    leaks_df = find_leaks(
        docs, to_completion_tasks(read_table(spark, sf_dir, "benchmark"))
    )
    return flag_contaminated(docs, leaks_df).select(
        "doc_id", "contaminated", "n_items", "question_overlap", "answer_overlap"
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply quality rules calibrated to reject at most 5% of each language's good documents."""
    labels_df = read_table(spark, sf_dir, "labels")
    holdout = labels_df.select("doc_id", (col("quality") == 1).alias("good"))
    return apply_quality_rules(
        read_table(spark, sf_dir, "documents"), holdout, "lang"
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
        "risk_bound",
    )


QUALITY_COUNTS_SQL = f"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '{WORD_PATTERN}') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '{WORD_PATTERN}')]
            AS lines
    FROM documents
), placed AS (
    SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS one,
        unnest(words[2:]) AS two, unnest(words[3:]) AS three
    FROM split
), triples AS (
    SELECT doc_id, place, count(three) OVER (PARTITION BY doc_id, one, two, three) AS times
    FROM placed
), repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS covered
    FROM triples, unnest([0, 1, 2]) AS steps(step) WHERE times > 1 GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
    length(coalesce(array_to_string(words, ''), '')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(covered, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN repeats USING (doc_id)
"""


def deduplicated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 50-word passages that appear in an earlier document and hash the remaining words."""
    deduped_df = remove_duplicate_passages(_read_texts(spark, sf_dir), window=50)
    return deduped_df.withColumn("words", extract_words(col("text"))).select(
        "doc_id",
        (size("words") + col("n_removed")).alias("n_words"),
        "n_removed",
        sha2(array_join("words", " "), 256).alias("kept_sha256"),
    )


DEDUPLICATED_PASSAGES_SQL = f"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '{WORD_PATTERN}') AS words FROM documents
), placed AS (
    SELECT doc_id, place, words[place] AS word,
        CASE WHEN place + 49 <= len(words) THEN array_to_string(words[place:place + 49], ' ') END
            AS passage
    FROM split, unnest(range(1, len(words) + 1)) AS places(place)
), judged AS (
    SELECT doc_id, place, word,
        passage IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS repeated
    FROM placed
), covered AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS gone
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""


def quality_grades(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Grade documents as toxic (0), junk (1) or clean (2), marking likely clean ones as `kept`."""
    quality, toxic = col("quality"), col("toxic")
    is_clean = (quality == 1) & (toxic == 0)
    grade = when(toxic == 1, TOXIC).when(quality == 0, JUNK).when(is_clean, CLEAN)
    grades_df = read_table(spark, sf_dir, "labels").select(
        "doc_id", grade.alias("grade")
    )
    docs = _read_texts(spark, sf_dir)
    model = fit_grade_model(join_findings(docs, grades_df.dropna()))
    return grade_quality(docs, model, min_grade=CLEAN).drop("text")


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List each document's secret spans, with counts and a hash of those matching known patterns.

    Each span covers the full regex match, so an assignment starts at its keyword.
    """
    known_kinds = [pattern.kind for pattern in KNOWN_PATTERNS]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def to_sort_key(span: Column) -> Column:
        rank = array_position(lit([*known_kinds, RANDOM_PATTERN.kind]), span["kind"])
        entry = concat_ws(":", span["kind"], span["match_start"], span["end"])
        return struct(span["match_start"], rank, entry.alias("entry"))

    def format_spans(spans: Column) -> Column:
        return array_join(sort_array(transform(spans, to_sort_key))["entry"], ",")

    return find_secrets(_read_texts(spark, sf_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in known_kinds
        ),
        sha2(format_spans(filter_by_kind(*known_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict every document's language, holding out 20% from training to measure accuracy."""
    model = fit_language_model(
        read_table(spark, sf_dir, "documents").where(~is_held_out())
    )
    return identify_languages(_read_texts(spark, sf_dir), model).select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "rejected"
    )


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find connected components of documents with Jaccard similarity >= 0.85 on 4-word shingles.

    The join is exact: every similar pair is found and counted in `n_links` of both documents.
    """
    return jaccard_join(_read_texts(spark, sf_dir), words=4, threshold=0.85)


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode every document, and hash both its token ids and the decoded text."""
    token_ids = col("token_ids")
    return bpe.round_trip(_read_texts(spark, sf_dir)).select(
        "doc_id",
        size(token_ids).cast("long").alias("n_tokens"),
        sha2(array_join(token_ids.cast("array<string>"), ","), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def _read_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spread(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
