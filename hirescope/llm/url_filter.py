"""URL filtering with allow/block rules, falling back to logistic regression when none matches.

The features are hashed character n-grams of the host and path. Gradients are computed as Spark
aggregations, and inference is a per-row expression that needs no shuffle.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    exp,
    explode_outer,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_extract_all,
    transform,
    translate,
    when,
)

from hirescope.functions.expressions import array_literal, let
from hirescope.llm.training import bounded_sample
from hirescope.scratch import freeze

NUM_BUCKETS = 2**14
NGRAM_SIZES = (3, 4, 5)

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_INTERCEPT_INDEX = NUM_BUCKETS
_LEARNING_RATE = 0.1
_L2_PENALTY = 1e-4
_ADAGRAD_EPSILON = 1e-2
_EXAMPLES_PER_TASK = 5_000


class UrlRule(NamedTuple):
    """Matches URLs on `host` or any of its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def fit_url_model(
    labelled: DataFrame,
    max_examples: int = 4_000,
    max_bytes: int = 2**20,
    steps: int = 20,
) -> list[float]:
    """Fit one weight per hash bucket, plus an intercept, on a DataFrame of `url` and `blocked`.

    AdaGrad runs on at most `max_examples` distinct URLs totalling at most `max_bytes`, with both
    limits split equally between the classes. Rows with a null are dropped. With no examples, all
    weights are zero and the model blocks nothing.
    """
    pairs = labelled.select(
        col("url").alias("text"), col("blocked").cast("int").alias("label")
    )
    sample = bounded_sample(pairs, max_examples, max_bytes, balanced=True)
    features = _url_features(extract_host(col("text")), extract_path(col("text")))
    num_partitions = math.ceil(max_examples / _EXAMPLES_PER_TASK)
    examples = freeze(
        sample.repartition(num_partitions).select("label", features.alias("features"))
    )
    num_examples = examples.count()

    weights = [0.0] * (NUM_BUCKETS + 1)
    grad_sq_sums = [0.0] * (NUM_BUCKETS + 1)
    for _ in range(steps if num_examples else 0):
        for feature, error_sum in _gradient(
            examples.coalesce(num_partitions), weights
        ).collect():
            grad = error_sum / num_examples + _L2_PENALTY * weights[feature]
            grad_sq_sums[feature] += grad**2
            weights[feature] -= (
                _LEARNING_RATE
                * grad
                / (math.sqrt(grad_sq_sums[feature]) + _ADAGRAD_EPSILON)
            )
    return weights


def classify_urls(
    pages: DataFrame,
    weights: Sequence[float],
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add `host`, `path`, `rule`, `block_score` and `verdict` columns for each `url`.

    The longest matching rule takes precedence, with ties going to the earlier rule. If none
    matches, `rule` is null and the URL is blocked when its score exceeds `threshold`. A null URL,
    or one without "://", has an empty host and path. Rows are classified independently.
    """
    host = col("host")
    path = col("path")
    score = col("block_score")
    longest_first = sorted(rules, key=lambda rule: -len(rule.name))
    rule_names = [when(rule.fits(host, path), rule.name) for rule in longest_first]
    rule_verdicts = [
        when(col("rule") == rule.name, rule.verdict) for rule in longest_first
    ]
    model_verdict = when(score > threshold, "block").otherwise("allow")
    return (
        pages.withColumns(
            {"host": extract_host(col("url")), "path": extract_path(col("url"))}
        )
        .withColumn("rule", coalesce(*rule_names, lit(None).cast("string")))
        .withColumn(
            "block_score", _predict_probability(_url_features(host, path), weights)
        )
        .withColumn("verdict", coalesce(*rule_verdicts, model_verdict))
    )


def extract_host(url: Column) -> Column:
    """Extract the text between the first "://" and the path, query or fragment, lowercasing A-Z."""
    host = regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the text between the host and the query or fragment."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 2)


def _url_features(host: Column, path: Column) -> Column:
    def hash_ngrams(field: str, value: Column) -> Column:
        padded = concat(lit("^"), value, lit("$"))
        ngrams = [
            regexp_extract_all(padded, lit(f"(?s)(?=(.{{{n}}}))")) for n in NGRAM_SIZES
        ]
        return transform(
            concat(*ngrams),
            lambda ngram: pmod(F.hash(lit(field), ngram), lit(NUM_BUCKETS)),
        )

    return concat(
        lit([_INTERCEPT_INDEX]),
        hash_ngrams("host", host),
        hash_ngrams("path", lower(path)),
    )


def _predict_probability(features: Column, weights: Sequence[float]) -> Column:
    def compute_margin(weight_array: Column) -> Column:
        return aggregate(
            features, lit(0.0), lambda acc, feature: acc + weight_array[feature]
        )

    weight_array = array_literal((round(weight, 6) for weight in weights), "double")
    return 1 / (1 + exp(-let(weight_array, compute_margin)))


def _gradient(examples: DataFrame, weights: Sequence[float]) -> DataFrame:
    error = _predict_probability(col("features"), weights) - col("label")
    errors = examples.select("features", error.alias("error"))
    feature_errors = errors.select(explode_outer("features").alias("feature"), "error")
    return feature_errors.groupBy("feature").agg(F.sum("error"))
