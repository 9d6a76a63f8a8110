"""Skill phrase extraction from posting descriptions.

Keyword ranking finds rare words, most of which are not skills, and dictionary matching finds only
known skills. This module instead scores phrases on three context features: the preceding words
("experience with"), the following words ("and" plus another skill) and the word shape ("NoSQL").
Feature scores are learned from known skills: the dictionary and the skills the job board lists.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    explode,
    flatten,
    get,
    lit,
    lower,
    monotonically_increasing_id,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    sort_array,
    split,
    transform,
    when,
)

from hirescope.functions.text import WORD_CHARS
from hirescope.operators.frames import literal_df
from hirescope.operators.partitioning import broadcast_if_small, prepare_lookup
from hirescope.operators.skill_lists import count_mentions
from hirescope.scratch import freeze
from hirescope.sources.csv_files import NULL_TOKENS

_CONTEXT_FEATURES = ("before", "after", "shape")

# Words include forms like node.js, PL/SQL and C++. Punctuation ends a phrase, and list separators
# join list items.
_WORD_PATTERN = f"[{WORD_CHARS}]++(?:[./&'-][{WORD_CHARS}]++)*+[+#]*+"
_PUNCTUATION = ".,;:!?()<>"
_LIST_SEPARATORS = (",", "and", "or")

# Additive smoothing: a feature seen this many times scores half its observed rate.
_SMOOTHING = 5


def discover_skills(
    postings: DataFrame,
    skill_rows: DataFrame,
    dictionary: Sequence[str],
    stop_words: Collection[str],
    min_mentions: int = 3,
    min_score: float = 0.4,
) -> DataFrame:
    """Return the phrases that descriptions use as skills, whether or not they are `in_dictionary`.

    A feature's score is the fraction of its occurrences with *other* phrases that are known skills,
    so a phrase's own label does not leak into it. `score` is a phrase's second-highest feature
    score, so two features must agree. One is enough if the job board also lists the phrase
    (`board_mentions`).
    """
    placeholders = [token.lower() for token in NULL_TOKENS]
    board_counts = freeze(
        count_mentions(skill_rows).where(~col("skill").isin(placeholders))
    )
    board_skills = board_counts.where(col("mentions") >= min_mentions).select("skill")
    known_skills = literal_df(
        postings.sparkSession, zip(dictionary), "phrase string"
    ).union(board_skills)
    known_skills = freeze(
        known_skills.where(~col("phrase").isin(list(stop_words))).distinct()
    )

    phrases = (
        _score_phrases(
            _extract_candidates(postings, known_skills, stop_words), known_skills
        )
        .where(col("mentions") >= min_mentions)
        .join(board_counts.toDF("phrase", "board_mentions"), "phrase", "left")
        .fillna(0, ["board_mentions"])
    )
    best_score = col("worths")[0]
    second_score = col("worths")[1]
    effective_score = when(col("board_mentions") >= min_mentions, best_score).otherwise(
        second_score
    )
    return phrases.where(effective_score >= min_score).select(
        "phrase",
        "mentions",
        second_score.alias("score"),
        col("phrase").isin(list(dictionary)).alias("in_dictionary"),
        "board_mentions",
    )


def _score_phrases(candidates: DataFrame, known_skills: DataFrame) -> DataFrame:
    """Return each `phrase`, its `mentions` and its mean score per feature type (`worths`, descending)."""
    mentions = col("mentions")
    occurrences = freeze(
        candidates.select(
            "phrase",
            "copies",
            posexplode(array(*_CONTEXT_FEATURES)).alias("kind", "clue"),
        )
        .groupBy("phrase", "kind", "clue")
        .agg(F.sum("copies").alias("mentions"))
        .join(
            broadcast_if_small(known_skills.withColumn("known", lit(True))),
            "phrase",
            "left",
        )
        .withColumn("known", when(col("known"), mentions).otherwise(0))
    )
    feature_totals = occurrences.groupBy("kind", "clue").agg(
        F.sum("mentions").alias("all_mentions"), F.sum("known").alias("all_known")
    )
    score = (col("all_known") - col("known")) / (
        col("all_mentions") - mentions + _SMOOTHING
    )
    return (
        occurrences.join(
            prepare_lookup(feature_totals.where("all_known > 0")),
            ["kind", "clue"],
            "left",
        )
        .groupBy("phrase", "kind")
        .agg(
            F.sum(mentions * score).alias("points"), F.sum("mentions").alias("mentions")
        )
        .fillna(0, ["points"])
        .groupBy("phrase", "mentions")
        .agg(
            sort_array(collect_list(col("points") / mentions), asc=False).alias(
                "worths"
            )
        )
    )


def _extract_candidates(
    postings: DataFrame, known_skills: DataFrame, stop_words: Collection[str]
) -> DataFrame:
    """Return the suffixes of every run of content words, with their three context features.

    Suffixes are no longer than the longest known skill. Sentences are deduplicated so that
    boilerplate is processed once, and `copies` holds their occurrence count.
    """
    sentences = freeze(
        postings.select(
            explode(split("description", r"(?<=[.!?])\s+|\n")).alias("sentence")
        )
        .groupBy("sentence")
        .agg(count("*").alias("copies"))
        .withColumn(
            "tokens",
            regexp_extract_all("sentence", lit(f"{_WORD_PATTERN}|[{_PUNCTUATION}]"), 0),
        )
        .withColumn("sentence", monotonically_increasing_id())
    ).where(F.size("tokens") > 0)
    token_rows = _tag_known_skills(sentences, known_skills).select(
        "*", posexplode_outer("tokens").alias("end", "last")
    )
    max_words = known_skills.agg(F.max(F.size(split("phrase", " ")))).first()[0] or 1

    def get_token(pos: Column) -> Column:
        return get("tokens", pos)

    def is_boundary(word: Column) -> Column:
        return word.isNull() | lower(word).isin([*stop_words, *_PUNCTUATION])

    def build_context(first_pos: Column) -> Column:
        masked = (
            when(get("is_example", pos), "SKILL")
            .when(lower(get_token(pos)).isin(*_LIST_SEPARATORS), "AND")
            .otherwise(lower(get_token(pos)))
            for pos in (first_pos, first_pos + 1)
        )
        return concat_ws(" ", *masked)

    end = col("end")
    last_token = col("last")
    raw_phrase = col("written")
    is_run_end = ~is_boundary(last_token) & (
        is_boundary(get_token(end + 1)) | (last_token != lower(last_token))
    )
    boundary_offsets = F.filter(
        sequence(lit(1), lit(max_words)), lambda n: is_boundary(get_token(end - n))
    )
    run_length = coalesce(get(boundary_offsets, 0), lit(max_words))
    start = end - col("length") + 1
    return (
        token_rows.where(is_run_end)
        .withColumn("length", explode(sequence(lit(1), run_length)))
        .withColumn("written", concat_ws(" ", F.slice("tokens", start + 1, "length")))
        .select(
            "copies",
            lower(raw_phrase).alias("phrase"),
            build_context(start - 2).alias("before"),
            build_context(end + 1).alias("after"),
            _word_shape(raw_phrase).alias("shape"),
        )
    )


def _tag_known_skills(sentences: DataFrame, known_skills: DataFrame) -> DataFrame:
    """Merge each known skill into one flagged token, so its words are not mistaken for skills."""
    words = split("phrase", " ")
    pos = col("at")
    size = col("size")
    first_words = known_skills.select(
        words[0].alias("word"), F.size(words).alias("size")
    ).distinct()
    lowercase_tokens = posexplode(transform("tokens", lambda word: lower(word))).alias(
        "at", "word"
    )
    inner_positions = F.slice(sequence(pos, pos + size), 2, size - 1)
    matches = (
        sentences.select("sentence", "tokens", lowercase_tokens)
        .join(prepare_lookup(first_words), "word")
        .withColumn("phrase", lower(concat_ws(" ", F.slice("tokens", pos + 1, size))))
        .join(broadcast_if_small(known_skills), "phrase")
        .groupBy("sentence")
        .agg(
            collect_set(pos).alias("opening"),
            flatten(collect_list(inner_positions)).alias("inner"),
        )
    )

    def merge_tokens(start: Column, index: Column) -> Column:
        stop = coalesce(get("starts", index + 1), F.size("tokens"))
        return concat_ws(" ", F.slice("tokens", start + 1, stop - start))

    all_positions = sequence(lit(0), F.size("tokens") - 1)
    tagged = sentences.join(matches, "sentence", "left")
    return tagged.withColumn(
        "starts", coalesce(array_except(all_positions, "inner"), all_positions)
    ).select(
        "copies",
        transform("starts", merge_tokens).alias("tokens"),
        transform("starts", lambda start: array_contains("opening", start)).alias(
            "is_example"
        ),
    )


def _word_shape(phrase: Column) -> Column:
    return (
        when(phrase == lower(phrase), "lower")
        .when(phrase.contains(" "), "several words")
        .when(phrase.rlike(r"\A\p{L}[^']*[\p{Lu}\p{N}+#.]"), "technical")
        .otherwise("capitalised")
    )
