"""Secret detection using known regex patterns and a token efficiency heuristic.

A vocabulary trained on real text encodes words and code in few tokens, but needs almost one token
per character for a random string. A low characters-per-token ratio thus detects keys of any format.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from hirescope.llm.pieces import PRETOKENIZE_PATTERN
from hirescope.llm.tasks import map_texts, broadcast_model, tokenizer_path


class SecretPattern(NamedTuple):
    """A regex `pattern` whose capture `group` is a secret if at least `shortest` characters long."""

    kind: str
    pattern: str
    group: int
    shortest: int


KNOWN_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]+", 0, 18),
    SecretPattern("hex", r"[0-9a-f]{16,}", 0, 16),
)
RANDOM_PATTERN = SecretPattern("random", r"[A-Za-z0-9+/_-]{16,}={0,2}", 0, 16)

# Strings that look random but are public: checksums, UUIDs, ULIDs and content addresses.
_DIGEST_PATTERN = re.compile(
    r"(?i:(0x)?([0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128}))"
    r"|(?i:[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12})"
    r"|(md5|sha1|sha256|sha384|sha512)-.+"
    r"|[0-7][0-9A-HJKMNP-TV-Z]{25}"
    r"|Qm[1-9A-HJ-NP-Za-km-z]{44}"
)
# One segment of an identifier or path: a word, a camel case name or a number.
_IDENTIFIER_PART_PATTERN = re.compile(r"([A-Z]+|[a-z]*([A-Z][a-z]{2,})*)[0-9]*")
_SEPARATORS = re.compile(r"[+/_=-]+")

_SPANS_TYPE = (
    "array<struct<kind: string, start: bigint, end: bigint, match_start: bigint>>"
)
_ARROW_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "match_start": pa.int64(),
        }
    )
)


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    match_start: int


class SecretScanner:
    """Scans texts for known secret patterns and random-looking strings.

    A string looks random if it averages fewer than `min_chars_per_token` characters per token when
    encoded with the tiktoken ranks in `path`.
    """

    def __init__(self, path: str | None = None, min_chars_per_token: float = 2.0):
        lines = (
            Path(path or tokenizer_path("byte_bpe_50k.tiktoken"))
            .read_bytes()
            .splitlines()
        )
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, lines)
        }
        self.encoding = tiktoken.Encoding(
            "secret-scan",
            pat_str=PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        self.min_chars_per_token = min_chars_per_token

    def scan(self, texts: pa.Array) -> list[list[Span]]:
        spans_by_row = [[] for _ in range(len(texts))]
        for rule in (*KNOWN_PATTERNS, RANDOM_PATTERN):
            # Prefilter with Arrow's regex matcher, which is much faster but returns no offsets.
            candidate_rows = pc.indices_nonzero(
                pc.match_substring_regex(texts, rule.pattern)
            )
            for row in candidate_rows.to_pylist():
                spans_by_row[row] += self._spans(texts[row].as_py(), rule)
        return [sorted(spans, key=lambda span: span.start) for spans in spans_by_row]

    def looks_random(self, candidate: str) -> bool:
        is_identifier = all(
            map(_IDENTIFIER_PART_PATTERN.fullmatch, _SEPARATORS.split(candidate))
        )
        if is_identifier or _DIGEST_PATTERN.fullmatch(candidate):
            return False
        # BPE merging is quadratic in the piece length, so tokenize long strings in chunks.
        chunks = (
            candidate[start : start + 256] for start in range(0, len(candidate), 256)
        )
        n_tokens = sum(len(self.encoding.encode_ordinary(chunk)) for chunk in chunks)
        return len(candidate) < self.min_chars_per_token * n_tokens

    def _spans(self, text: str, rule: SecretPattern) -> Iterator[Span]:
        for match in re.finditer(rule.pattern, text, re.ASCII):
            secret = match[rule.group]
            if len(secret) >= rule.shortest and (
                rule != RANDOM_PATTERN or self.looks_random(secret)
            ):
                yield Span(rule.kind, *match.span(rule.group), match.start())


def find_secrets(docs: DataFrame, scanner: SecretScanner | None = None) -> DataFrame:
    """Add a `secrets` array of spans with `kind`, `start` and exclusive `end` in code points.

    Spans are sorted by start, then in `KNOWN_PATTERNS` order, with "random" last. Spans of
    different kinds may overlap. Null or empty texts have no spans. Rows are scanned independently.

    A span covers only the secret. `match_start` is the offset of the full match, which for an
    assignment includes the leading keyword.
    """
    scanner_broadcast = broadcast_model(docs.sparkSession, scanner or SecretScanner())

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(scanner_broadcast.value.scan(texts), _ARROW_SPANS_TYPE)

    return docs.withColumn("secrets", map_texts(scan_batch, col("text"), _SPANS_TYPE))


def redact_secrets(
    docs: DataFrame, scanner: SecretScanner | None = None, mask: str = "[REDACTED]"
) -> DataFrame:
    """Replace the spans from `find_secrets` with `mask`, merging overlaps. Null texts stay null."""
    scanner_broadcast = broadcast_model(docs.sparkSession, scanner or SecretScanner())

    def redact_batch(texts: pa.Array) -> pa.Array:
        text_spans = zip(texts, scanner_broadcast.value.scan(texts))
        redacted = [
            _mask_spans(text.as_py(), spans, mask) if spans else None
            for text, spans in text_spans
        ]
        return pa.array(redacted, pa.string())

    return docs.withColumn(
        "text", coalesce(map_texts(redact_batch, col("text"), "string"), "text")
    )


def _mask_spans(text: str, spans: list[Span], mask: str) -> str:
    segments, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            segments.append(text[cursor : span.start])
        cursor = max(cursor, span.end)
    return mask.join([*segments, text[cursor:]])
