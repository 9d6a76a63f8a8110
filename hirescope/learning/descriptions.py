"""Clustering and similarity search over the TF-IDF vectors of posting descriptions."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import ElementwiseProduct, Normalizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    count,
    desc,
    get,
    inline,
    isnotnull,
    lit,
    size,
    sort_array,
    struct,
    unwrap_udt,
    when,
)

from hirescope.functions.expressions import array_literal, rounded_sort_key
from hirescope.functions.text import digest
from hirescope.operators.dedup import keep_first
from hirescope.operators.partitioning import prepare_lookup
from hirescope.operators.ranking import top_k
from hirescope.operators.similarity import find_similar_pairs
from hirescope.operators.tfidf import TfidfModel
from hirescope.scratch import freeze

_TEXT_COLUMN = "description"

_MAX_FIT_ATTEMPTS = 4
# A segment smaller than this fraction of the average size triggers a refit.
_MIN_SEGMENT_FRACTION = 0.03


def find_similar_postings(
    postings: DataFrame, model: TfidfModel, threshold: float = 0.8
) -> DataFrame:
    """Return a `similar_id` with different text and its cosine `similarity` per matched posting.

    Texts are deduplicated before the search, and each is represented by its lowest id.
    """
    keyed = postings.select(
        "stored_id", _TEXT_COLUMN, digest(col(_TEXT_COLUMN)).alias("text_key")
    )
    distinct_texts = keep_first(keyed, ["text_key"], ["stored_id"])
    vectors = freeze(
        model.weigh(distinct_texts, _TEXT_COLUMN).select(
            col("stored_id").alias("id"),
            "text_key",
            "term_ids",
            "term_counts",
            "weights",
        )
    ).where(size("term_ids") > 0)
    similar_pairs = find_similar_pairs(
        vectors, len(model.terms), threshold, idf=model.idf
    )
    matches = prepare_lookup(similar_pairs.join(vectors.select("id", "text_key"), "id"))
    return keyed.join(matches, "text_key").select(
        "stored_id", col("partner").alias("similar_id"), "similarity"
    )


def segment(
    postings: DataFrame, model: TfidfModel, segments: int = 10, seed: int = 0
) -> DataFrame:
    """Return `stored_id`, `features` and the k-means `segment` (null if no vocabulary term occurs)."""
    term_counts = model.count(postings, _TEXT_COLUMN)
    idf_scaler = ElementwiseProduct(
        scalingVec=model.idf or [1.0], inputCol="counts", outputCol="raw"
    )
    normalized = Normalizer(inputCol="raw", outputCol="features").transform(
        idf_scaler.transform(term_counts)
    )
    vectors = freeze(normalized.select("stored_id", "features"))

    has_terms = size(unwrap_udt("features")["indices"]) > 0
    if vectors.where(has_terms).isEmpty():
        return vectors.withColumn("segment", lit(None).cast("int"))
    kmeans_model = _fit_k_means(vectors.where(has_terms), segments, seed)
    return kmeans_model.transform(vectors).select(
        "stored_id", "features", when(has_terms, col("prediction")).alias("segment")
    )


def describe_segments(
    segmented: DataFrame, model: TfidfModel, k: int = 10
) -> DataFrame:
    """Return each segment's number of `postings` and its top `k` `terms` by total weight."""
    members = segmented.where(isnotnull("segment")).withColumn(
        "vector", unwrap_udt("features")
    )
    vector = col("vector")
    entries = arrays_zip(
        vector["indices"].alias("term"), vector["values"].alias("weight")
    )
    weights = (
        members.select("segment", inline(entries))
        .groupBy("segment", "term")
        .agg(rounded_sort_key(F.sum("weight")).alias("weight"))
    )
    top_terms = top_k(weights, [desc("weight"), "term"], k, "place", by=["segment"])
    ranked_term = struct(
        "place", get(array_literal(model.terms), col("term")).alias("name")
    )
    sorted_terms = sort_array(collect_list(ranked_term))["name"]
    terms = top_terms.groupBy("segment").agg(sorted_terms.alias("terms"))
    return (
        members.groupBy("segment")
        .agg(count("*").alias("postings"))
        .join(terms, "segment")
    )


def _fit_k_means(vectors: DataFrame, segments: int, seed: int) -> KMeansModel:
    """Fit k-means, retrying on a tiny cluster since a centroid initialised on an outlier stays there."""
    models = []
    for attempt in range(_MAX_FIT_ATTEMPTS):
        models.append(
            KMeans(k=segments, seed=seed + attempt, maxIter=40, tol=0.01).fit(vectors)
        )
        sizes = models[-1].summary.clusterSizes
        if min(sizes) >= _MIN_SEGMENT_FRACTION * sum(sizes) / segments:
            break
    return min(models, key=lambda model: model.summary.trainingCost)
