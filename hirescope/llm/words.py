"""Word tokenization as a column expression, and batch tokenization and hashing on executors."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_extract_all

from hirescope.llm.arrays import (
    splitmix64,
    lengths_to_offsets,
    concat_ranges,
    true_runs,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Byte translation tables that map word separators to spaces.
CASE_PRESERVING_TABLE = bytes.maketrans(
    string.whitespace.encode(), b" " * len(string.whitespace)
)
ASCII_LOWERCASE_TABLE = CASE_PRESERVING_TABLE.lower()
_ALPHANUMERIC_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
)

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def extract_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace. Null text gives an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0)


class Words(NamedTuple):
    """Word k is `data[starts[k]:stops[k]]`; text i has words `offsets[i]` to `offsets[i + 1]`."""

    data: bytes
    starts: np.ndarray
    stops: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, reading eight bytes at a time."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = self.stops - self.starts
        hashes = splitmix64(
            uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )

        long_words = np.flatnonzero(lengths > 8)
        extra_chunks = (lengths[long_words] - 1) // 8
        word_index = np.repeat(long_words, extra_chunks)
        byte_offset = 8 * concat_ranges(1, extra_chunks)
        chunks = (
            uint64_view[self.starts[word_index] + byte_offset]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_index] - byte_offset, 8)]
        )
        chunk_hashes = splitmix64(splitmix64(chunks) + byte_offset.astype(np.uint64))
        hashes[long_words] += np.add.reduceat(
            chunk_hashes, lengths_to_offsets(extra_chunks)[:-1]
        )
        return hashes + lengths.astype(np.uint64) * _HASH_MULTIPLIER


def split_words(texts: pa.Array, translation: bytes = CASE_PRESERVING_TABLE) -> Words:
    """Apply a byte translation table to the texts, then split them as `extract_words` does."""
    encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    data = b" ".join([*encoded, b" " * 8]).translate(translation)
    starts, stops = np.ascontiguousarray(
        true_runs(np.frombuffer(data, np.uint8) != 32).T
    )
    text_starts = lengths_to_offsets([len(text) + 1 for text in encoded])
    return Words(data, starts, stops, np.searchsorted(starts, text_starts))


def split_terms(texts: pa.Array) -> Words:
    """Split texts into lowercase runs of Unicode letters and digits."""
    cleaned = pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pM\pN]", " ")
    return split_words(pc.utf8_lower(cleaned), _ALPHANUMERIC_TABLE)


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash the word n-gram starting at each position by repeatedly doubling the length covered."""
    covered = 1
    while covered < n:
        step = min(covered, n - covered)
        covered += step
        hashes = splitmix64(hashes[:-step] * _HASH_MULTIPLIER + hashes[step:] + covered)
    return hashes
