"""TF-IDF weighting and keyword extraction.

Fitting is a single aggregation over the tokens. The resulting vocabulary is bounded in size and
embedded in the query plan, so weighting and ranking are computed per row, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.ml.feature import CountVectorizerModel, StopWordsRemover
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat,
    count_if,
    desc,
    get,
    inline,
    lit,
    ln,
    posexplode,
    row_number,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    unwrap_udt,
    when,
    zip_with,
)

from hirescope.functions.expressions import array_literal, rounded_sort_key, let
from hirescope.functions.text import tokenize

MAX_TERMS = 1_000
BOOST_FACTOR = 3.0


def get_english_stop_words() -> list[str]:
    """Return Spark's built-in English stop words, the default when no list is provided."""
    return StopWordsRemover.loadDefaultStopWords("english")


def remove_stop_words(tokens: Column, stop_words: Collection[str]) -> Column:
    """Filter stop words out of a token array, preserving duplicate tokens."""
    return F.filter(tokens, lambda token: ~token.isin(list(stop_words)))


def count_terms(
    documents: DataFrame, text_col: str, stop_words: Collection[str]
) -> DataFrame:
    """Explode `text_col` into one row per distinct `term`, with its `occurrences`.

    Sorting each row's tokens makes equal terms adjacent, so run lengths give the counts without
    a shuffle.
    """
    tokens = col("_tokens")
    run_ends = col("_ends")
    run_end_or_null = transform(
        tokens, lambda token, i: when(~token.eqNullSafe(get(tokens, i + 1)), i)
    )
    term_counts = transform(
        run_ends,
        lambda end, i: struct(
            get(tokens, end).alias("term"),
            (end - coalesce(get(run_ends, i - 1), lit(-1)))
            .cast("long")
            .alias("occurrences"),
        ),
    )
    filtered_tokens = remove_stop_words(tokenize(col(text_col)), stop_words)
    return (
        documents.withColumn("_tokens", sort_array(filtered_tokens))
        .withColumn("_ends", array_compact(run_end_or_null))
        .select(
            *(name for name in documents.columns if name != text_col),
            inline(term_counts),
        )
    )


def build_vocabulary(
    documents: DataFrame,
    text_col: str,
    stop_words: Collection[str],
    max_terms: int = MAX_TERMS,
) -> DataFrame:
    """Return the top terms: `term`, alphabetical `term_index`, `occurrences`, `documents`, `idf`.

    The IDF is smoothed as if one extra document contained every term, and offset by one so that
    terms in every document keep a nonzero weight. Documents without text count toward the total.
    """
    # Prepend each document's distinct terms to get document and term frequencies in one pass.
    tokenized = documents.select(tokenize(col(text_col)).alias("tokens"))
    tokenized = tokenized.withColumn("distinct", array_distinct("tokens"))
    exploded = tokenized.withColumn("kinds", size("distinct")).select(
        "kinds", posexplode(concat("distinct", "tokens")).alias("place", "term")
    )
    is_token = col("place") >= col("kinds")
    top_terms = (
        exploded.where(~col("term").isin(list(stop_words)))
        .groupBy("term")
        .agg(
            count_if(is_token).alias("occurrences"),
            count_if(~is_token).alias("documents"),
        )
        .orderBy(desc("occurrences"), "term")
        .limit(max_terms)
    )
    num_docs = documents.agg(F.count("*")).scalar()
    return top_terms.select(
        "term",
        (row_number().over(Window.orderBy("term")) - 1).alias("term_index"),
        "occurrences",
        "documents",
        (ln((num_docs + 1) / (col("documents") + 1)) + 1).alias("idf"),
    )


@dataclass(frozen=True)
class TfidfModel:
    """A fitted TF-IDF model. Keyword ranking scales `boosted` terms by `BOOST_FACTOR`."""

    terms: tuple[str, ...]
    idf: tuple[float, ...]
    boosted: frozenset[str] = frozenset()

    @classmethod
    def from_vocabulary(
        cls, vocabulary: DataFrame, boosted: Collection[str] = ()
    ) -> TfidfModel:
        """Create a model from the output of `build_vocabulary`, newly computed or persisted."""
        rows = sorted(vocabulary.select("term", "idf").collect())
        terms = tuple(row.term for row in rows)
        idf = tuple(row.idf for row in rows)
        return cls(terms, idf, frozenset(boosted))

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        text_col: str,
        stop_words: Collection[str],
        boosted: Collection[str] = (),
    ) -> TfidfModel:
        return cls.from_vocabulary(
            build_vocabulary(documents, text_col, stop_words), boosted
        )

    def count(self, documents: DataFrame, text_col: str) -> DataFrame:
        """Add `tokens` and `counts`, a sparse ML vector of term counts, to each document."""
        # CountVectorizerModel rejects an empty vocabulary, so fall back to "", which never matches.
        model = CountVectorizerModel.from_vocabulary(
            list(self.terms) or [""], "tokens", "counts"
        )
        return model.transform(documents.withColumn("tokens", tokenize(col(text_col))))

    def weigh(self, documents: DataFrame, text_col: str) -> DataFrame:
        """Add `tokens` and the parallel arrays `term_ids`, `term_counts` and `weights`.

        Weights are L2-normalized per document and are not boosted.
        """
        vectorized = self.count(documents, text_col).withColumn(
            "counts", unwrap_udt("counts")
        )
        idf = array_literal(self.idf, "double")
        tfidf = zip_with(
            "term_ids", "term_counts", lambda term_id, tf: tf * get(idf, term_id)
        )
        return (
            vectorized.withColumns(
                {"term_ids": col("counts.indices"), "term_counts": col("counts.values")}
            )
            .withColumn("weights", let(tfidf, _l2_normalize))
            .drop("counts")
        )

    def entries(self) -> Column:
        """Return an array of (`term`, `weight`, `boosted_weight`) structs from `weigh` output."""
        return zip_with(
            "term_ids",
            "weights",
            lambda term_id, weight: struct(
                self._term(term_id).alias("term"),
                weight.alias("weight"),
                (weight * self._boost(term_id)).alias("boosted_weight"),
            ),
        )

    def keywords(self, top_n: int = 10) -> Column:
        """Return the top terms in `weigh` output by boosted weight, with alphabetical tie-break."""
        scored = zip_with(
            "term_ids",
            "weights",
            lambda idx, weight: struct(
                (-rounded_sort_key(weight * self._boost(idx))).alias("score"),
                idx.alias("term"),
            ),
        )
        top_entries = F.slice(sort_array(scored), 1, top_n)
        return transform(top_entries, lambda entry: self._term(entry["term"]))

    def _term(self, term_id: Column) -> Column:
        return get(array_literal(self.terms), term_id)

    def _boost(self, term_id: Column) -> Column:
        factors = (BOOST_FACTOR if term in self.boosted else 1.0 for term in self.terms)
        return get(array_literal(factors, "double"), term_id)


def _l2_normalize(weights: Column) -> Column:
    l2_norm = sqrt(
        aggregate(weights, lit(0.0), lambda acc, weight: acc + weight * weight)
    )
    return let(l2_norm, lambda norm: transform(weights, lambda weight: weight / norm))
