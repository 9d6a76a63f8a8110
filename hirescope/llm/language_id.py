"""Language identification with a linear softmax classifier over averaged hashed subword embeddings.

The model follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (2017).
Held-out documents are used to calibrate its probabilities and set a minimum subword coverage.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from hirescope.llm.arrays import SparseRows, count_pairs, parent_indices
from hirescope.llm.tasks import (
    map_texts,
    broadcast_model,
    text_slices,
    with_struct_fields,
)
from hirescope.llm.training import bounded_sample

UNDETERMINED = "und"

_BUCKET_BITS = 18
_MAX_SUBWORD_LENGTH = 4
_EMBEDDING_DIM = 16
_LEARNING_RATE = 1.0
_MIN_UPDATES = 30_000
_CALIBRATION_STRIDE = 5
_SLICE_BYTES = 2**16
_WORD_BOUNDARY = ord(" ")


class LanguageModel:
    def __init__(self, languages: Sequence[str], rng: np.random.Generator):
        self.languages = list(languages) or [UNDETERMINED]
        self.embeddings = np.zeros((2**_BUCKET_BITS, _EMBEDDING_DIM), np.float32)
        self.output = rng.normal(size=(_EMBEDDING_DIM, len(self.languages))).astype(
            np.float32
        )
        self.seen = np.zeros(2**_BUCKET_BITS, np.float32)
        self.temperature = 1.0
        self.min_familiarity = 0.0

    def learn(
        self,
        buckets: np.ndarray,
        frequencies: np.ndarray,
        label: int,
        learning_rate: float,
    ) -> None:
        """Take one SGD step on the cross-entropy loss of a single example."""
        embeddings = self.embeddings.take(buckets, axis=0)
        mean_embedding = frequencies @ embeddings
        logit_grad = _softmax(mean_embedding @ self.output)
        logit_grad[label] -= 1
        self.embeddings[buckets] = embeddings - np.outer(
            frequencies, learning_rate * (self.output @ logit_grad)
        )
        self.output -= np.outer(mean_embedding, learning_rate * logit_grad)
        self.seen[buckets] = 1

    def read(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's logits and coverage (the fraction of its subwords seen in training)."""
        mean_embeddings = np.zeros((len(texts), _EMBEDDING_DIM))
        coverage = np.zeros(len(texts))
        for row, (buckets, frequencies) in enumerate(_subword_frequencies(texts)):
            mean_embeddings[row] = frequencies @ self.embeddings.take(buckets, axis=0)
            coverage[row] = frequencies @ self.seen[buckets]
        return mean_embeddings @ self.output, coverage

    def calibrate(self, texts: pa.Array, labels: np.ndarray) -> None:
        """Fit the temperature and the coverage threshold `min_familiarity` on held-out texts."""
        logits, coverage = self.read(texts)
        # Smooth labels as in Platt scaling: n correct predictions justify a confidence of at most
        # about 1 - 1/n.
        smoothing = 1 / (len(texts) + 2)
        targets = np.full(logits.shape, smoothing / len(self.languages))
        targets[np.arange(len(texts)), labels] += 1 - smoothing

        def loss(temperature: float) -> float:
            return -(targets * np.log(_softmax(logits / temperature) + 1e-300)).sum()

        self.temperature = min(np.geomspace(0.05, 20, 80), key=loss)
        self.min_familiarity = np.quantile(coverage, 0.05) / 2

    def predict(self, texts: pa.Array, min_score: float) -> pa.StructArray:
        logits, coverage = self.read(texts)
        probabilities = _softmax(logits / self.temperature)
        predictions = np.array(self.languages, object)[probabilities.argmax(axis=1)]
        predictions[[not any(map(str.isalpha, text)) for text in texts.to_pylist()]] = (
            UNDETERMINED
        )
        scores = np.where(predictions == UNDETERMINED, 0.0, probabilities.max(axis=1))
        rejected = (scores < min_score) | (coverage <= self.min_familiarity)
        columns = [pa.array(predictions, pa.string()), scores, rejected]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "rejected"])


def fit_language_model(
    labelled: DataFrame,
    max_examples: int = 20_000,
    max_bytes: int = 8 * 2**20,
    seed: int = 0,
) -> LanguageModel:
    """Train on the `text` and `lang` of up to `max_examples` documents and `max_bytes` in total.

    Both limits are split evenly across languages, and every fifth document of each language is held
    out for calibration. Rows with a null or no letters are dropped, and duplicates count once.
    Texts are split into chunks of 1 to 128 words so that the model also learns to classify short
    inputs.
    """
    examples = labelled.select("text", col("lang").alias("label"))
    examples = examples.where(col("text").rlike(r"\p{L}"))
    texts_by_language = {}
    sample = bounded_sample(examples, max_examples, max_bytes, balanced=True).collect()
    for row in sorted(sample, key=lambda row: (row.label, row.draw)):
        texts_by_language.setdefault(row.label, []).append(row.text)

    rng = np.random.default_rng(seed)
    model = LanguageModel(list(texts_by_language), rng)
    train_examples = []
    held_out = []
    for label, texts in enumerate(texts_by_language.values()):
        for position, text in enumerate(texts, 1):
            if position % _CALIBRATION_STRIDE:
                train_examples += [
                    (chunk, label) for chunk in _random_chunks(text, rng)
                ]
            else:
                held_out.append((text, label))
    if train_examples:
        _train_sgd(model, *_examples_to_arrays(train_examples), rng)
    if held_out:
        model.calibrate(*_examples_to_arrays(held_out))
    return model


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.6
) -> DataFrame:
    """Add the predicted language `lang_pred`, its calibrated probability `score` and `rejected`.

    Predictions use the full text and no other columns. A text is rejected if its score is below
    `min_score`, or if its subword coverage is far lower than that of the calibration documents, as
    with an unseen script. Null texts, texts without letters and all texts under an untrained model
    are labelled "und", score 0 and are rejected. Ties between languages are broken alphabetically.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)

    def predict_batch(texts: pa.Array) -> pa.Array:
        return model_broadcast.value.predict(texts, min_score)

    schema = "lang_pred string, score double, rejected boolean"
    return with_struct_fields(docs, map_texts(predict_batch, col("text"), schema))


def _train_sgd(
    model: LanguageModel, texts: pa.Array, labels: np.ndarray, rng: np.random.Generator
) -> None:
    """Run shuffled epochs with a learning rate decaying to zero; small datasets get more epochs."""
    num_epochs = min(-(-_MIN_UPDATES // len(texts)), 100)
    order = np.concatenate([rng.permutation(len(texts)) for _ in range(num_epochs)])
    learning_rates = np.linspace(_LEARNING_RATE, 0, len(order), endpoint=False).tolist()
    for epoch_steps in np.split(np.arange(len(order)), num_epochs):
        for step, features in zip(
            epoch_steps, _subword_frequencies(texts.take(order[epoch_steps]))
        ):
            model.learn(*features, labels[order[step]], learning_rates[step])


def _random_chunks(text: str, rng: np.random.Generator) -> Iterator[str]:
    words, start = text.split(), 0
    while start < len(words):
        stop = start + 2 ** int(rng.integers(8))
        yield " ".join(words[start:stop])
        start = stop


def _examples_to_arrays(examples: list[tuple[str, int]]) -> tuple[pa.Array, np.ndarray]:
    texts, labels = zip(*examples)
    return pa.array(texts, pa.string()), np.array(labels)


def _subword_frequencies(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's subword hash buckets and their relative frequencies."""
    for row_slice in text_slices(texts, _SLICE_BYTES):
        for buckets, counts in _count_subwords(texts[row_slice].to_pylist()).rows():
            yield buckets, (counts / max(counts.sum(), 1)).astype(np.float32)


def _count_subwords(texts: list[str]) -> SparseRows:
    """Count each text's hashed subwords: lowercased letter n-grams with word boundary markers."""
    code_points = np.frombuffer(
        " ".join(["", *texts, ""]).encode("utf-32-le"), np.uint32
    )
    alphabet = np.flatnonzero(np.bincount(code_points))
    normalization_table = np.zeros(alphabet[-1] + 1, np.uint32)
    normalization_table[alphabet] = [
        _normalize_character(chr(code_point)) for code_point in alphabet.tolist()
    ]
    code_points = normalization_table[code_points]
    text_idx = parent_indices([*(len(text) + 1 for text in texts), 1])
    is_letter = code_points != _WORD_BOUNDARY

    rows, buckets = [], []
    hashes = np.zeros(len(code_points), np.uint32)
    within_word = np.ones(len(code_points), bool)
    for offset in range(min(_MAX_SUBWORD_LENGTH, len(code_points))):
        num_ngrams = len(code_points) - offset
        hashes = (
            hashes[:num_ngrams] ^ (hashes[:num_ngrams] >> 15) ^ code_points[offset:]
        ) * 0x9E3779B1
        if offset >= 2:
            within_word = within_word[:num_ngrams] & is_letter[offset - 1 : -1]
        valid = np.flatnonzero(
            within_word if offset >= 2 else is_letter[:num_ngrams] | is_letter[offset:]
        )
        rows.append(text_idx[valid])
        buckets.append(hashes[valid] >> (32 - _BUCKET_BITS))
    return count_pairs(np.concatenate(rows), np.concatenate(buckets), len(texts))


def _normalize_character(character: str) -> int:
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LM"
        else _WORD_BOUNDARY
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
