"""Document quality classification by ordinal regression with a cumulative logit link.

A single weight vector over hashed text features scores each document. The probability of exceeding
the k-th grade is sigmoid(score - threshold k), where the thresholds increase with k (McCullagh,
"Regression Models for Ordinal Data", 1980).
"""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from hirescope.llm.arrays import (
    SparseRows,
    count_pairs,
    splitmix64,
    lengths_to_offsets,
    parent_indices,
)
from hirescope.llm.tasks import map_texts, broadcast_model, with_struct_fields
from hirescope.llm.training import bounded_sample
from hirescope.llm.words import Words, ngram_hashes, split_terms, split_words

_BUCKET_BITS = 18
_TRAINING_STEPS = 150
_WEIGHT_LEARNING_RATE = 2.0
_THRESHOLD_LEARNING_RATE = 0.1
_L1_PENALTY = 0.02
_ADAM_EPSILON = 1e-4
# Standard deviations by which a feature's G statistic must exceed its mean under independence.
_MIN_G_STATISTIC = 5

# Word shapes map lowercase letters and non-ASCII bytes to "a", uppercase to "A" and digits to "0".
_SHAPE_TRANSLATION = bytes.maketrans(
    (string.ascii_lowercase + string.ascii_uppercase + string.digits).encode()
    + bytes(range(128, 256)),
    b"a" * 26 + b"A" * 26 + b"0" * 10 + b"a" * 128,
)


class GradeModel(NamedTuple):
    grades: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def chances(self, texts: pa.Array) -> np.ndarray:
        """Return the predicted probability of each grade for each text."""
        return -np.diff(
            _tail_probabilities(text_features(texts).dot(self.weights), self.thresholds)
        )


def fit_grade_model(
    labeled_df: DataFrame, max_examples: int = 20_000, max_bytes: int = 32 * 2**20
) -> GradeModel:
    """Fit a model on the `text` and numeric `grade` of a uniform sample of labeled documents.

    The sample holds at most `max_examples` untruncated texts and `max_bytes` in total. Rows with
    nulls are dropped, and duplicates with the same grade count once. A grade that a single word can
    trigger should be the lowest: a middle grade is a bounded score interval, so several such words
    would push the score past it.
    """
    examples_df = labeled_df.select("text", col("grade").cast("double").alias("label"))
    feature_schema = "columns array<int>, values array<float>"
    sample_df = bounded_sample(examples_df, max_examples, max_bytes)
    sample_df = with_struct_fields(
        sample_df, map_texts(_feature_lists, col("text"), feature_schema)
    )
    table = sample_df.drop("text").toArrow().sort_by("draw")

    grades, labels = np.unique(table["label"].to_numpy(), return_inverse=True)
    if len(grades) < 2:
        return GradeModel(grades, np.zeros(2**_BUCKET_BITS), np.zeros(0))
    columns, values = (table[name].combine_chunks() for name in ("columns", "values"))
    features = SparseRows(
        lengths_to_offsets(columns.value_lengths().to_numpy()),
        columns.flatten().to_numpy().astype(np.intp),
        values.flatten().to_numpy(),
    )
    return GradeModel(
        grades, *_fit_ordinal_regression(_select_features(features, labels), labels)
    )


def grade_quality(
    docs: DataFrame, model: GradeModel, min_grade: float, min_probability: float = 0.5
) -> DataFrame:
    """Add `expected_grade`, `tail_probability` (of `min_grade` or higher) and `kept` columns.

    A document is kept if its tail probability is at least `min_probability`. Each row is scored
    independently on its full text. Texts that are null or have no words get a null grade and are
    not kept. A model fitted on no examples returns null grades and keeps every text that has words.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)

    def predict_batch(texts: pa.Array) -> pa.Array:
        grades = model_broadcast.value.grades
        probs = model_broadcast.value.chances(texts)[:, : len(grades)]
        tail_probs = np.minimum(probs @ (grades >= min_grade), 1.0)
        is_empty = split_words(texts).counts == 0
        is_ungraded = is_empty | (len(grades) == 0)
        columns = {
            "expected_grade": pa.array(probs @ grades, mask=is_ungraded),
            "tail_probability": pa.array(tail_probs, mask=is_ungraded),
            "kept": ~is_empty & (is_ungraded | (tail_probs >= min_probability)),
        }
        return pa.StructArray.from_arrays(columns.values(), list(columns))

    output_schema = "expected_grade double, tail_probability double, kept boolean"
    return with_struct_fields(
        docs, map_texts(predict_batch, col("text"), output_schema)
    )


def text_features(texts: pa.Array) -> SparseRows:
    """Return hashed term, word shape and repetition features as square roots of per-word rates."""
    words = split_words(texts)
    terms = split_terms(texts)
    text_indices = parent_indices(words.counts)
    rows = np.concatenate([parent_indices(terms.counts), text_indices, text_indices])
    hashes = np.concatenate(
        [
            terms.hashes(),
            _word_shapes(words),
            _repetition_buckets(words, text_indices)[text_indices],
        ]
    )
    counts = count_pairs(rows, splitmix64(hashes) >> (64 - _BUCKET_BITS), len(texts))
    rates = counts.values / np.repeat(words.counts, np.diff(counts.offsets))
    return counts._replace(values=np.sqrt(rates).astype(np.float32))


def _word_shapes(words: Words) -> np.ndarray:
    """Encode each word's first and last character class and its log2 length bucket."""
    char_classes = np.frombuffer(words.data.translate(_SHAPE_TRANSLATION), np.uint8)
    first, last = (
        char_classes[idx].astype(np.uint64) for idx in (words.starts, words.stops - 1)
    )
    return (
        np.log2(words.stops - words.starts).astype(np.uint64) << 24
        | first << 16
        | last << 8
    )


def _repetition_buckets(words: Words, text_indices: np.ndarray) -> np.ndarray:
    """Bucket each text by its fraction of duplicate bigrams, in steps of 20%."""
    same_text = text_indices[1:] == text_indices[:-1]
    bigrams = ngram_hashes(words.hashes(), 2)[same_text] >> 32
    n_distinct = np.diff(
        count_pairs(text_indices[1:][same_text], bigrams, len(words.counts)).offsets
    )
    n_bigrams = np.maximum(words.counts - 1, 0)
    return (5 * (n_bigrams - n_distinct) // np.maximum(n_bigrams, 1)).astype(np.uint64)


def _feature_lists(texts: pa.Array) -> pa.StructArray:
    offsets, columns, values = text_features(texts)
    flat_arrays = [columns.astype(np.int32), values]
    list_arrays = [
        pa.ListArray.from_arrays(offsets.astype(np.int32), arr) for arr in flat_arrays
    ]
    return pa.StructArray.from_arrays(list_arrays, ["columns", "values"])


def _select_features(features: SparseRows, labels: np.ndarray) -> SparseRows:
    """Drop features whose presence is independent of the label according to a G-test.

    Such features only cause overfitting. Features present in most texts are retained, since their
    frequencies may still be informative.
    """
    row_indices = parent_indices(np.diff(features.offsets))
    priors = np.bincount(labels) / len(labels)
    doc_freq = np.bincount(features.columns, minlength=2**_BUCKET_BITS)
    observed = count_pairs(features.columns, labels[row_indices], len(doc_freq))
    feature_indices = parent_indices(np.diff(observed.offsets))
    log_ratio = np.log(
        observed.values / (doc_freq[feature_indices] * priors[observed.columns])
    )
    g_statistic = 2 * np.bincount(
        feature_indices, observed.values * log_ratio, len(doc_freq)
    )
    dof = len(priors) - 1
    is_significant = g_statistic > dof + _MIN_G_STATISTIC * np.sqrt(2 * dof)
    mask = (is_significant | (2 * doc_freq > len(labels)))[features.columns]
    row_lengths = np.bincount(row_indices[mask], minlength=len(labels))
    return SparseRows(
        lengths_to_offsets(row_lengths), features.columns[mask], features.values[mask]
    )


def _tail_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return P(label >= k) in column k. The first column is always 1 and the last is always 0."""
    margins = scores[:, None] - np.concatenate([[-np.inf], thresholds, [np.inf]])
    return (1 + np.tanh(margins / 2)) / 2


def _fit_ordinal_regression(
    features: SparseRows, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds with Adam, using an L1 penalty to zero out noisy features.

    Thresholds are parameterized as the first threshold and the log gaps, which keeps them ordered.
    """
    cum_priors = np.cumsum(np.bincount(labels))[:-1] / len(labels)
    initial_thresholds = np.log(cum_priors / (1 - cum_priors))
    threshold_params = np.concatenate(
        [initial_thresholds[:1], np.log(np.diff(initial_thresholds))]
    )
    weights = np.zeros(2**_BUCKET_BITS)
    row_indices = np.arange(len(labels))
    row_lengths = np.diff(features.offsets)
    weight_moments = np.zeros((2, len(weights)))
    threshold_moments = np.zeros((2, len(threshold_params)))

    def compute_thresholds() -> np.ndarray:
        return np.cumsum(
            np.concatenate([threshold_params[:1], np.exp(threshold_params[1:])])
        )

    for lr_decay in np.linspace(1, 0, _TRAINING_STEPS, endpoint=False):
        tail_probs = _tail_probabilities(features.dot(weights), compute_thresholds())
        p_at_least = tail_probs[row_indices, labels]
        p_above = tail_probs[row_indices, labels + 1]
        score_grad = (p_at_least + p_above - 1) / len(labels)
        weight_grad = np.bincount(
            features.columns,
            np.repeat(score_grad, row_lengths) * features.values,
            len(weights),
        )
        # Increasing a gap shifts all later thresholds and widens that label's own score interval.
        gaps = np.exp(threshold_params[1:])
        label_grad = np.bincount(labels, score_grad)
        threshold_grad = -np.cumsum(label_grad[::-1])[::-1][1:]
        threshold_grad[0] -= label_grad[0]
        width_term = np.bincount(labels, p_above)[1:-1] + np.bincount(labels)[
            1:-1
        ] / np.expm1(gaps)
        threshold_grad[1:] = gaps * (threshold_grad[1:] - width_term / len(labels))

        grad_mean, grad_rms = _update_adam_moments(weight_moments, weight_grad)
        step_size = lr_decay * _WEIGHT_LEARNING_RATE / grad_rms
        weights -= step_size * grad_mean
        shrinkage = step_size * _L1_PENALTY / len(labels)
        weights -= np.clip(weights, -shrinkage, shrinkage)
        grad_mean, grad_rms = _update_adam_moments(threshold_moments, threshold_grad)
        threshold_params -= lr_decay * _THRESHOLD_LEARNING_RATE * grad_mean / grad_rms
    return weights, compute_thresholds()


def _update_adam_moments(
    moments: np.ndarray, gradient: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Update the first and second moments in place; return the mean and the RMS plus epsilon."""
    moments[0] += 0.1 * (gradient - moments[0])
    moments[1] += 0.01 * (gradient**2 - moments[1])
    return moments[0], np.sqrt(moments[1]) + _ADAM_EPSILON
