"""Keyword reports on job descriptions, using TF-IDF and skill dictionary matching."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    col,
    count_if,
    explode,
    inline,
    lit,
    size,
    try_divide,
)

from hirescope.functions.expressions import rounded_sort_key
from hirescope.functions.skills import flag_column_name, match_skills
from hirescope.operators.frames import literal_df
from hirescope.operators.joins import null_safe_join
from hirescope.operators.ranking import top_k
from hirescope.operators.tfidf import TfidfModel, remove_stop_words
from hirescope.settings import HEADLINE_SKILLS, SKILL_NAMES

_TEXT_COLUMN = "description"


def with_keywords(postings: DataFrame, model: TfidfModel, top_n: int = 10) -> DataFrame:
    """Add a `top_keywords` array column."""
    weighted_df = model.weigh(postings, _TEXT_COLUMN)
    return weighted_df.select(
        *postings.columns, model.keywords(top_n).alias("top_keywords")
    )


def with_keywords_and_drift(
    postings: DataFrame, model: TfidfModel, stop_words: Collection[str], top_n: int = 10
) -> DataFrame:
    """Add `top_keywords` and `unknown_tokens`, the number of out-of-vocabulary tokens."""
    known_count = aggregate("term_counts", lit(0.0), lambda total, count: total + count)
    unknown_count = size(
        remove_stop_words(col("tokens"), stop_words)
    ) - known_count.cast("long")
    return model.weigh(postings, _TEXT_COLUMN).select(
        *postings.columns,
        model.keywords(top_n).alias("top_keywords"),
        unknown_count.alias("unknown_tokens"),
    )


def compute_term_weights(
    postings: DataFrame, model: TfidfModel, *keep_cols: str
) -> DataFrame:
    """Return `keep_cols`, `term`, `weight` and `boosted_weight` per vocabulary term in a posting."""
    return model.weigh(postings, _TEXT_COLUMN).select(
        *keep_cols, inline(model.entries())
    )


def top_keywords_by_role(
    postings: DataFrame, model: TfidfModel, k: int = 10
) -> DataFrame:
    """Return the `k` terms with the highest mean boosted weight for each searched role."""
    term_totals = (
        compute_term_weights(postings, model, "role")
        .groupBy("role", "term")
        .agg(F.sum("boosted_weight").alias("weight"), F.count("*").alias("postings"))
    )
    role_sizes = postings.groupBy("role").agg(F.count("*").alias("size"))
    mean_weights = null_safe_join(term_totals, role_sizes, ["role"]).withColumn(
        "mean_weight", col("weight") / col("size")
    )
    order_by = [rounded_sort_key(col("mean_weight")).desc(), "term"]
    top_terms = top_k(mean_weights, order_by, k, "term_rank", by=["role"])
    return top_terms.select("role", "term_rank", "term", "mean_weight", "postings")


def with_skills_found(
    postings: DataFrame, skills: Sequence[str] = SKILL_NAMES
) -> DataFrame:
    """Add a `skills_found` array column with the `skills` mentioned in the description."""
    return postings.withColumn("skills_found", match_skills(col(_TEXT_COLUMN), skills))


def with_skill_flags(
    postings: DataFrame, skills: Sequence[str] = HEADLINE_SKILLS
) -> DataFrame:
    """Add a 0/1 column for each of `skills`, indicating whether the description mentions it."""
    flags = {
        flag_column_name(name): array_contains("skills_found", name).cast("int")
        for name in skills
    }
    return with_skills_found(postings, skills).withColumns(flags).drop("skills_found")


def compute_skill_agreement(
    postings: DataFrame, model: TfidfModel, skills: Sequence[str]
) -> DataFrame:
    """Count, per skill, the descriptions that mention it and those that have it as a top keyword."""
    # Keywords are whole words from the text, so only the mentioned skills need to be checked.
    mentions = with_keywords(postings, model).select(
        "top_keywords", explode(match_skills(col(_TEXT_COLUMN), skills)).alias("skill")
    )
    counts = mentions.groupBy("skill").agg(
        F.count("*").alias("named"),
        count_if(array_contains("top_keywords", col("skill"))).alias("as_keyword"),
    )
    all_skills = literal_df(postings.sparkSession, zip(skills), "skill string")
    filled_counts = all_skills.join(counts, "skill", "left").fillna(0)
    return filled_counts.withColumn("recall", try_divide("as_keyword", "named"))
