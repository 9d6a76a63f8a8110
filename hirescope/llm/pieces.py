"""Pre-tokenization for byte-level BPE: split texts into pieces that tokens cannot span."""

from __future__ import annotations

import re
import sys
from collections.abc import Iterable
from itertools import chain

import numpy as np
import pyarrow as pa
import tokenizers

from hirescope.llm.arrays import lengths_to_offsets, concat_ranges

# Reference pattern. `PreTokenizer` gives the same splits per batch, with no regex match per piece.
PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_LETTER, _NUMBER, _WHITE = 1, 2, 3


class PreTokenizer:
    """Splits texts like `PRETOKENIZE_PATTERN`, but keeps each of the `added_tokens` intact."""

    def __init__(self, added_tokens: Iterable[str], char_classes: np.ndarray):
        longest_first = sorted(added_tokens, key=len, reverse=True)
        self.added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self.kinds = char_classes

    def split(self, texts: list[str]) -> tuple[pa.Array, np.ndarray]:
        """Return all pieces as a flat binary array, and each text's offset into that array."""
        segments = [self.added.split(text) for text in texts]
        segment_counts = np.array(
            [len(text_segments) for text_segments in segments], int
        )
        lengths = np.array(
            [len(segment) for segment in chain.from_iterable(segments)], int
        )
        joined = "".join(texts)
        boundaries = lengths_to_offsets(lengths)
        is_start = self._piece_starts(joined, boundaries)
        is_added = concat_ranges(0, segment_counts) % 2 == 1
        is_start[
            concat_ranges(boundaries[:-1][is_added] + 1, lengths[is_added] - 1)
        ] = False

        data = joined.encode() + b" "
        starts = np.flatnonzero(is_start)
        byte_starts = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)[
            starts
        ]
        buffers = [None, pa.py_buffer(byte_starts), pa.py_buffer(data)]
        pieces = pa.Array.from_buffers(pa.large_binary(), len(starts) - 1, buffers)
        return pieces, np.searchsorted(
            starts, boundaries[lengths_to_offsets(segment_counts)]
        )

    def _piece_starts(self, joined: str, boundaries: np.ndarray) -> np.ndarray:
        """Return a mask of the code points that start a piece, plus the end position.

        No splitting rule looks across a segment boundary.
        """
        size = len(joined)
        code_points = np.frombuffer((joined + "  ").encode("utf-32-le"), np.uint32)
        char_classes = self.kinds[code_points[:size]]
        is_boundary = np.zeros(size + 2, bool)
        is_boundary[boundaries] = True
        is_start = is_boundary.copy()
        is_start[1:size] |= char_classes[1:] != char_classes[:-1]

        # Split off the last character of a whitespace run; if it is a space, it prefixes the next piece.
        last_whitespace = np.flatnonzero(
            (char_classes == _WHITE) & (is_start & ~is_boundary)[1:-1]
        )
        is_start[last_whitespace] = True
        is_start[last_whitespace[code_points[last_whitespace] == ord(" ")] + 1] = False

        apostrophes = np.flatnonzero(is_start & (code_points == ord("'")))
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[
                    (code_points[matches + offset] == ord(letter))
                    & ~is_boundary[matches + offset]
                ]
            is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
        return is_start


def character_classes() -> np.ndarray:
    """Return a lookup table classifying each code point as letter, number, whitespace or other.

    The classes come from the tokenizers library, because regex engines follow different Unicode
    versions and would split recently added characters differently.
    """
    all_chars = "".join(
        map(chr, chain(range(0xD800), range(0xE000, sys.maxunicode + 1)))
    )
    char_classes = np.zeros(sys.maxunicode + 1, np.uint8)
    for char_class, pattern in {
        _LETTER: r"\p{L}",
        _NUMBER: r"\p{N}",
        _WHITE: r"\s",
    }.items():
        class_filter = tokenizers.normalizers.Replace(
            tokenizers.Regex(f"[^{pattern}]+"), ""
        )
        char_classes[list(map(ord, class_filter.normalize_str(all_chars)))] = char_class
    return char_classes
