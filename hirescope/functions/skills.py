"""Extract skills from comma-separated lists and free text."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_union,
    concat,
    flatten,
    lit,
    regexp_count,
    regexp_extract_all,
    rlike,
    sort_array,
    transform,
    when,
)

from hirescope.functions.expressions import array_literal, let, lookup
from hirescope.functions.text import SPACE_CHARS, WORD_CHARS, normalize_text

_LIST_ITEM_PATTERN = f"[^,{SPACE_CHARS}](?:[^,]*[^,{SPACE_CHARS}])?"

# Java lookbehind works on whole code points only if the pattern itself contains one above U+FFFF.
_WORD_CHAR = f"[{WORD_CHARS}\U00010400]"
_TOKEN_PATTERN = f"(?:[{WORD_CHARS}]++|[^{WORD_CHARS}])"

# Up to this many skills, scanning the text for each one is faster than a word index lookup.
_MAX_LINEAR_SCAN_SKILLS = 64


def parse_skill_list(text: Column) -> Column:
    """Split a list into trimmed, lowercase, non-empty items, preserving order and duplicates."""
    return regexp_extract_all(normalize_text(text), lit(_LIST_ITEM_PATTERN), 0)


def match_skills(text: Column, skills: Sequence[str]) -> Column:
    """Return the `skills` that appear in the text as whole words, in the order given."""

    def scan_skills(normalized: Column) -> Column:
        return array(
            *(when(_mentions_skill(normalized, skill), skill) for skill in skills)
        )

    if len(skills) > _MAX_LINEAR_SCAN_SKILLS:
        return let(
            normalize_text(text),
            lambda normalized: _match_by_first_word(normalized, skills),
        )
    return array_compact(let(normalize_text(text), scan_skills).cast("array<string>"))


def phrase_length(phrase: Column) -> Column:
    """Count the tokens in a phrase, where each word and each non-word character is one token."""
    return regexp_count(phrase, lit(_TOKEN_PATTERN))


def extract_phrases(text: Column, lengths: Sequence[int]) -> Column:
    """Extract the distinct phrases (n-grams) whose `phrase_length` is in `lengths`."""
    # After a zero-width match, Java may resume in the middle of a surrogate pair.
    left_boundary = rf"(?<!{_WORD_CHAR})(?!\p{{Cs}})"
    patterns = [
        f"{left_boundary}(?=({_TOKEN_PATTERN}{{{n}}})(?!{_WORD_CHAR}))" for n in lengths
    ]

    def extract_ngrams(normalized: Column) -> Column:
        matches = (regexp_extract_all(normalized, lit(pattern)) for pattern in patterns)
        return array_distinct(concat(array_literal([]), *matches))

    return let(normalize_text(text), extract_ngrams)


def flag_column_name(skill: str) -> str:
    """Return the name of a skill's 0/1 flag column, such as `has_machine_learning`."""
    return "has_" + skill.replace(" ", "_")


def _mentions_skill(normalized: Column, skill: str) -> Column:
    # The cheap substring check filters out most rows before the regex runs.
    return normalized.contains(skill) & normalized.rlike(_whole_word_pattern(skill))


def _match_by_first_word(normalized: Column, skills: Sequence[str]) -> Column:
    """Test only the skills whose first word appears in the text, plus those with no words."""
    word_index = {}
    for pos, skill in enumerate(skills):
        runs = groupby(
            skill, lambda char: char == "_" or unicodedata.category(char)[0] in "LN"
        )
        first_word = next(("".join(run) for is_word, run in runs if is_word), "")
        word_index.setdefault(first_word, []).append(pos)
    words = array_union(
        regexp_extract_all(normalized, lit(f"[{WORD_CHARS}]+"), 0), lit([""])
    )
    indexed_words = F.filter(words, lambda word: word.isin(list(word_index)))
    candidates = flatten(
        transform(indexed_words, lambda word: lookup(word, word_index, "array<int>"))
    )
    patterns = array_literal(map(_whole_word_pattern, skills))
    matches = F.filter(
        sort_array(candidates), lambda pos: rlike(normalized, patterns[pos])
    )
    return transform(matches, lambda pos: array_literal(skills)[pos])


def _whole_word_pattern(skill: str) -> str:
    # With the literal first, the regex engine skips ahead and checks word boundaries only there.
    literal = re.escape(skill)
    return f"{literal}(?!{_WORD_CHAR})(?<!{_WORD_CHAR}{literal})"
