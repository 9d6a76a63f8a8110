"""Match text against a skill dictionary that is too large to embed in the query plan."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    sort_array,
    struct,
)

from hirescope.functions.skills import phrase_length, extract_phrases
from hirescope.operators.partitioning import prepare_lookup


def explode_matched_skills(
    texts: DataFrame, text_col: str, dictionary: DataFrame
) -> DataFrame:
    """Replace `text_col` with one row per `dictionary` entry whose `skill` matches as whole words.

    Each text is split into n-grams of the lengths found in the dictionary, which are then joined to
    it. The cost scales with the number of distinct lengths rather than the number of skills.
    """
    ngram_sizes = dictionary.agg(collect_set(phrase_length(col("skill")))).first()[0]
    ngrams = texts.withColumn(
        "skill", explode(extract_phrases(col(text_col), ngram_sizes))
    ).drop(text_col)
    return ngrams.join(prepare_lookup(dictionary), "skill")


def collect_matched_skills(
    texts: DataFrame, key: str, text_col: str, dictionary: DataFrame
) -> DataFrame:
    """Return each unique `key` with its matched skills in `skills_found`, ordered by `skill_pos`."""
    matches = explode_matched_skills(
        texts.select(key, text_col), text_col, dictionary.select("skill", "skill_pos")
    )
    sorted_skills = sort_array(collect_list(struct("skill_pos", "skill")))["skill"]
    joined = texts.select(key).join(
        matches.groupBy(key).agg(sorted_skills.alias("found")), key, "left"
    )
    return joined.select(key, coalesce("found", array()).alias("skills_found"))
