"""Canonicalisation of skill spelling variants.

A skill is merged into a more common one for one of three reasons:

* `formatting`: they differ only in spacing, punctuation or accents (`powerbi`, `node js`).
* `typo`: it is far rarer, and differs by at most about one typing error per eight letters
  (`pyhton`).
* `abbreviation`: one is the initials of the other (`ml`).

The last two are string-based candidates only, so they are validated against the listings: both
spellings must co-occur with the same other skills, but rarely with each other.
Candidates are generated with blocking keys, using only each key's most common spelling as a target.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    bround,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    explode,
    explode_outer,
    greatest,
    isnotnull,
    least,
    left,
    length,
    levenshtein,
    lit,
    min_by,
    nullif,
    overlay,
    regexp_extract_all,
    regexp_replace,
    right,
    sequence,
    struct,
    transform,
    translate,
    when,
    zeroifnull,
)

from hirescope.functions.skills import parse_skill_list
from hirescope.operators.frames import union_by_name
from hirescope.operators.partitioning import join_aggregate, prepare_lookup
from hirescope.operators.skill_lists import SkillSets
from hirescope.operators.skill_profiles import (
    with_cosine_similarity,
    with_normalized_weights,
)
from hirescope.scratch import freeze

# Maps Latin letters with diacritics to their base letters.
_UNACCENTED_LETTERS = {
    letter: unicodedata.normalize("NFD", letter)[0]
    for letter in map(chr, range(0xC0, 0x250))
    if letter.islower() and len(unicodedata.normalize("NFD", letter)) > 1
}

_LETTERS_PER_EDIT = 8
_BLOCKING_KEY_LENGTH = 12
_TYPO_FREQUENCY_RATIO = 10
_MIN_CONTEXT_SIMILARITY = 0.7
_MAX_COOCCURRENCE_RATE = 0.05


def canonical_skills(skill_rows: DataFrame) -> DataFrame:
    """Map every `skill` to its `canonical` spelling, with a `reason` that is null if unchanged.

    `postings` counts the listings with this spelling and `merged_postings` those with any variant.
    """
    pairs = SkillSets.of(skill_rows).frozen().pairs()
    skills = freeze(
        pairs.groupBy("skill")
        .agg(count("*").alias("postings"))
        .withColumn("letters", _normalize_spelling(col("skill")))
    )
    forms = freeze(
        skills.groupBy("letters").agg(
            _most_common("skill").alias("skill"), F.sum("postings").alias("postings")
        )
    )
    candidates = freeze(
        union_by_name(_typo_candidates(forms), _abbreviation_candidates(forms))
    )
    merges = (
        candidates
        if candidates.isEmpty()
        else _confirm_candidates(candidates, skill_rows)
    )

    formatting_reason = when(col("form") != col("skill"), "formatting")
    mapping = freeze(
        skills.join(forms.select("letters", col("skill").alias("form")), "letters")
        .join(merges.withColumnRenamed("variant", "form"), "form", "left")
        .select(
            "skill",
            coalesce("target", "form").alias("canonical"),
            coalesce("reason", formatting_reason).alias("reason"),
            "postings",
        )
    )
    merge_targets = mapping.where(isnotnull("reason")).select("canonical").distinct()
    totals = (
        pairs.join(mapping.join(merge_targets, "canonical"), "skill")
        .groupBy("canonical")
        .agg(count_distinct("posting_id").alias("merged"))
    )
    return mapping.join(totals, "canonical", "left").select(
        *mapping.columns, coalesce("merged", "postings").alias("merged_postings")
    )


def _normalize_spelling(skill: Column) -> Column:
    """Strip separators and accents, preserving the symbols in `c++`, `c#`, `.net` and `3.1`."""
    unaccented = translate(
        skill, "".join(_UNACCENTED_LETTERS), "".join(_UNACCENTED_LETTERS.values())
    )
    separators = r"[^\p{L}\p{M}\p{N}+#.]|[\u0300-\u036f]|(?<=\p{L})\."
    return coalesce(nullif(regexp_replace(unaccented, separators, ""), lit("")), skill)


def _most_common(value: Column | str) -> Column:
    return min_by(value, struct(-col("postings"), "skill"))


def _typo_candidates(forms: DataFrame) -> DataFrame:
    letters = col("letters")
    max_typos = bround(length(letters) / _LETTERS_PER_EDIT)

    def generate_deletions(affix: Column) -> Column:
        positions = sequence(lit(1), length(affix) + 1)
        return transform(positions, lambda pos: overlay(affix, lit(""), pos, 1))

    # Two words share a blocking key if their prefixes or suffixes match after deleting at most one
    # letter from each.
    blocking_keys = (
        generate_deletions(side(letters, lit(_BLOCKING_KEY_LENGTH)))
        for side in (left, right)
    )
    keyed = forms.where(max_typos > 0).withColumn(
        "key", explode(array_union(*blocking_keys))
    )
    targets = (
        keyed.where(col("postings") >= _TYPO_FREQUENCY_RATIO)
        .groupBy("key")
        .agg(_most_common(struct("skill", "postings", "letters")).alias("leader"))
    )
    return (
        join_aggregate(keyed.where(~letters.rlike("[0-9+#]")), targets, "key")
        .where(col("leader.postings") >= _TYPO_FREQUENCY_RATIO * col("postings"))
        # A transposition is one typo but two Levenshtein edits.
        .where(levenshtein(letters, "leader.letters") <= max_typos + 1)
        .select(*_candidate_columns(col("skill"), col("leader.skill"), "typo"))
        .distinct()
    )


def _abbreviation_candidates(forms: DataFrame) -> DataFrame:
    initials = concat_ws("", regexp_extract_all("skill", lit(r"(?<![^ -])\p{L}"), 0))
    long_forms = (
        forms.withColumn("letters", initials)
        .where(length("letters") > 1)
        .groupBy("letters")
        .agg(_most_common(struct("postings", "skill")).alias("long"))
    )
    form_pair = (struct("postings", "skill"), col("long"))
    return forms.join(long_forms, "letters").select(
        *_candidate_columns(
            least(*form_pair)["skill"], greatest(*form_pair)["skill"], "abbreviation"
        )
    )


def _candidate_columns(variant: Column, target: Column, reason: str) -> list[Column]:
    return [
        variant.alias("variant"),
        target.alias("target"),
        lit(reason).alias("reason"),
    ]


def _confirm_candidates(candidates: DataFrame, skill_rows: DataFrame) -> DataFrame:
    """Return each variant's best confirmed candidate, unless its target is itself a variant."""
    candidate_skills = candidates.select(
        explode(array("variant", "target")).alias("owner")
    ).distinct()
    items = array_distinct(parse_skill_list(col("job_skills")))
    cooccurrences = freeze(
        skill_rows.distinct()
        .select(items.alias("items"))
        .withColumn("owner", explode_outer("items"))
        .join(prepare_lookup(candidate_skills), "owner")
        .select("owner", explode("items").alias("skill"))
        .groupBy("owner", "skill")
        .count()
    )
    list_counts = (
        cooccurrences.where("owner = skill").drop("skill").toDF("variant", "lists")
    )
    profiles = freeze(with_normalized_weights(cooccurrences.where("owner != skill")))
    confirmed = freeze(
        with_cosine_similarity(candidates, "variant", "target", profiles)
        .where(col("cosine") >= _MIN_CONTEXT_SIMILARITY)
        .join(list_counts, "variant")
        .join(
            cooccurrences.toDF("variant", "target", "together"),
            ["variant", "target"],
            "left",
        )
        .where(zeroifnull("together") <= _MAX_COOCCURRENCE_RATE * col("lists"))
        .groupBy("variant")
        .agg(F.max(struct("cosine", "target", "reason")).alias("best"))
        .select("variant", "best.target", "best.reason")
    )
    return confirmed.join(
        confirmed.select(col("variant").alias("target")), "target", "left_anti"
    )
