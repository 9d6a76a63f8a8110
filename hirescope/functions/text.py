"""Unicode-aware text trimming, normalization and tokenization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    sha2,
    trim,
)

# Unicode whitespace and the four ASCII separator control characters; none is above U+3000.
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

# Regex character classes, without the enclosing brackets.
SPACE_CHARS = r"\p{IsWhite_Space}\x1c-\x1f"
WORD_CHARS = r"\p{L}\p{N}_"


def strip(text: Column) -> Column:
    """Remove all leading and trailing whitespace; Spark's `trim` removes only spaces."""
    return btrim(text, lit(WHITESPACE))


def collapse_whitespace(text: Column) -> Column:
    """Trim the text and collapse each run of internal whitespace to a single space."""
    return trim(regexp_replace(text, f"[{SPACE_CHARS}]+", " "))


def normalize_text(text: Column) -> Column:
    """Lowercase the text; null becomes the empty string."""
    return lower(coalesce(text, lit("")))


def normalize_name(name: Column) -> Column:
    """Trim and lowercase a name for comparison; null if the result is empty."""
    return nullif(lower(strip(name)), lit(""))


def is_true_text(text: Column) -> Column:
    """Check whether the text equals `true`, ignoring case. Null, `1` and `yes` are false."""
    return lower(text).eqNullSafe("true")


def tokenize(text: Column) -> Column:
    """Extract lowercase words of two or more characters, preserving order and duplicates."""
    return regexp_extract_all(normalize_text(text), lit(f"[{WORD_CHARS}]{{2,}}"), 0)


def natural_sort_key(name: Column) -> Column:
    """Return a key that sorts embedded numbers numerically, so `day9` comes before `day10`."""
    padded = regexp_replace(name, "[0-9]+", "0" * 20 + "$0")
    return regexp_replace(padded, "0*([0-9]{20,})", "$1")


def digest(text: Column) -> Column:
    """Return the SHA-256 hash of long text that is only used for comparison. Null stays null."""
    return sha2(text, 256)
