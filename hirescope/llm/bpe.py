"""Byte-level BPE encoding and decoding."""

from __future__ import annotations

import json
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from hirescope.llm.arrays import lengths_to_offsets, slice_by_budget, concat_ranges
from hirescope.llm.merges import Merges
from hirescope.llm.pieces import PreTokenizer, character_classes
from hirescope.llm.tasks import (
    map_texts,
    broadcast_model,
    tokenizer_path,
    with_struct_fields,
)

_SLICE_TOKENS = 2**18


class Tokenizer:
    """A byte-level BPE tokenizer, loaded from a Hugging Face `tokenizers` JSON file."""

    def __init__(self, path: str | None = None):
        spec = json.loads(
            Path(path or tokenizer_path("byte_bpe_50k.json")).read_bytes()
        )
        _check_supported(spec)
        vocab = spec["model"]["vocab"]
        char_to_byte = _byte_alphabet()
        token_bytes = {
            token_id: bytes(map(char_to_byte.get, token))
            for token, token_id in vocab.items()
        }
        pairs = (
            p.split(" ") if isinstance(p, str) else p for p in spec["model"]["merges"]
        )
        self.merges = Merges(token_bytes, [(vocab[a], vocab[b]) for a, b in pairs])

        self.added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.splitter = PreTokenizer(self.added, character_classes())

        token_bytes |= {
            token_id: content.encode() for content, token_id in self.added.items()
        }
        # Include an extra, empty sentinel entry that unknown ids decode to.
        decode_table = [
            token_bytes.get(token_id, b"") for token_id in range(max(token_bytes) + 2)
        ]
        self.bytes = np.frombuffer(b"".join(decode_table), np.uint8)
        self.lengths = np.array([len(entry) for entry in decode_table])
        self.starts = lengths_to_offsets(self.lengths)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        pieces, ends = self.splitter.split(texts.to_pylist())
        # Dictionary-encode so each distinct piece is tokenized once. Added tokens get the first indices.
        added = pa.array(list(self.added), pieces.type)
        dict_array = pa.concat_arrays([added, pieces]).dictionary_encode()
        piece_indices = dict_array.indices.to_numpy()[len(self.added) :]
        tokens = self.merges.encode(
            dict_array.dictionary[len(self.added) :].to_numpy(False)
        )
        ids = np.concatenate([list(self.added.values()), tokens.ids]).astype(np.int32)
        counts = np.concatenate(
            [np.ones(len(self.added), int), np.bincount(tokens.word)]
        )

        flat_ids = ids[
            concat_ranges(
                lengths_to_offsets(counts)[piece_indices], counts[piece_indices]
            )
        ]
        return pa.ListArray.from_arrays(
            lengths_to_offsets(counts[piece_indices])[ends].astype(np.int32), flat_ids
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(self.lengths)), ids, len(self.lengths) - 1
        )
        lengths = self.lengths[ids]
        data = self.bytes[concat_ranges(self.starts[ids], lengths)].tobytes()
        offsets = lengths_to_offsets(lengths)[
            lengths_to_offsets(_list_lengths(id_lists))
        ].tolist()
        texts = [
            data[start:end].decode(errors="replace")
            for start, end in zip(offsets, offsets[1:])
        ]
        return pa.array(texts, pa.string())


def encode(docs: DataFrame, tokenizer: Tokenizer | None = None) -> DataFrame:
    """Add `token_ids`, matching the `tokenizers` library's output without adding special tokens.

    A special token that appears in a text gets its own id. A null or empty text has no tokens.
    Each row is encoded independently, without truncation or padding.
    """
    broadcast_tokenizer = broadcast_model(docs.sparkSession, tokenizer or Tokenizer())

    def encode_batch(texts: pa.Array) -> pa.Array:
        return broadcast_tokenizer.value.encode(texts)

    return docs.withColumn(
        "token_ids", map_texts(encode_batch, col("text"), "array<int>")
    )


def decode(encoded: DataFrame, tokenizer: Tokenizer | None = None) -> DataFrame:
    """Add `decoded`, the text decoded from `token_ids`, including special tokens.

    Null and unknown ids are skipped, a null list decodes to an empty string, and invalid UTF-8 is
    replaced with U+FFFD.
    """
    broadcast_tokenizer = broadcast_model(
        encoded.sparkSession, tokenizer or Tokenizer()
    )

    @arrow_udf("string")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            for row_slice in slice_by_budget(
                _list_lengths(id_lists) + 1, _SLICE_TOKENS
            ):
                yield broadcast_tokenizer.value.decode(id_lists[row_slice])

    return encoded.withColumn("decoded", decode_batches("token_ids"))


def round_trip(docs: DataFrame, tokenizer: Tokenizer | None = None) -> DataFrame:
    """Encode and decode in a single UDF, so that each task needs one Python worker instead of two."""
    broadcast_tokenizer = broadcast_model(docs.sparkSession, tokenizer or Tokenizer())

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = broadcast_tokenizer.value.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, broadcast_tokenizer.value.decode(ids)], ["token_ids", "decoded"]
        )

    schema = "token_ids array<int>, decoded string"
    return with_struct_fields(docs, map_texts(encode_and_decode, col("text"), schema))


def _list_lengths(lists: pa.ListArray) -> np.ndarray:
    return lists.value_lengths().fill_null(0).to_numpy()


def _byte_alphabet() -> dict[str, int]:
    """Map vocab characters to bytes. Printable bytes are unchanged; the rest follow U+00FF in order."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    non_printable = [byte for byte in range(256) if byte not in printable]
    return {chr(b): b for b in printable} | {
        chr(256 + k): b for k, b in enumerate(non_printable)
    }


def _check_supported(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or spec["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, model_options))
        or any(
            token[option] for token in spec["added_tokens"] for option in token_options
        )
    ):
        raise ValueError("Only plain byte-level BPE tokenizers are supported")
