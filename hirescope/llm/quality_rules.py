"""Heuristic quality filters with cutoffs calibrated to bound the false rejection rate.

The rules define a sequence of increasingly strict cutoff levels, fixed before any label is seen.
For each stratum, the levels are tested in order on labeled holdout documents with an exact binomial
test, and the last level that passes is used. Fixed-sequence testing corrects for multiple levels,
and a Bonferroni correction for multiple strata (Angelopoulos et al., "Learn then Test", 2021).
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    count_if,
    element_at,
    exp,
    get,
    greatest,
    least,
    lit,
    log,
    log1p,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from hirescope.llm.words import WORD_PATTERN, extract_words
from hirescope.operators.joins import null_safe_join
from hirescope.operators.partitioning import prepare_lookup
from hirescope.scratch import freeze

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
CUTOFF_STEPS = 20

_BISECTION_STEPS = 30


class QualityRule(NamedTuple):
    """A rule that rejects documents whose ratio of `count` to `total` exceeds the cutoff."""

    name: str
    count: str
    total: str
    loosest: float
    strictest: float

    def cutoff(self, level: Column) -> Column:
        """Interpolate the cutoff geometrically from `loosest` (level 1) to `strictest`."""
        return self.loosest * F.pow(
            self.strictest / self.loosest, (level - 1) / (CUTOFF_STEPS - 1)
        )

    def rejects(self, level: Column) -> Column:
        return col(self.count) > self.cutoff(level) * col(self.total)


QUALITY_RULES = (
    QualityRule("symbols", "n_symbols", "n_words", 2.0, 0.1),
    QualityRule("capitals", "n_capitals", "word_chars", 0.7, 0.2),
    QualityRule("duplicate_lines", "n_dup_lines", "n_lines", 0.8, 0.3),
    QualityRule("repeated_words", "n_repeat_words", "n_words", 0.5, 0.35),
)


def apply_quality_rules(
    docs: DataFrame,
    holdout: DataFrame,
    stratum_col: str,
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
    rules: Sequence[QualityRule] = QUALITY_RULES,
) -> DataFrame:
    """Return the `compute_text_stats` columns plus `kept`, `failed_rules` and `risk_bound`.

    A document is kept unless it fails the base check or a rule at the cutoffs that `calibrate`
    selects for its stratum. If no level is certified (e.g. too few labels), only the base check
    applies and `risk_bound` is null. Duplicate rows get the same result; other columns are ignored.
    """
    stats_df = freeze(compute_text_stats(docs, stratum_col))
    calibration_df = calibrate(
        stats_df, holdout, max_false_rejection, confidence, rules
    )
    levels_df = prepare_lookup(calibration_df.select("stratum", "rung", "risk_bound"))
    failed_rules = array(
        *(when(rule.rejects(col("rung")), rule.name) for rule in rules)
    )
    return (
        null_safe_join(stats_df, levels_df, ["stratum"], "left")
        .withColumn("failed_rules", array_compact(failed_rules))
        .withColumn("kept", ~col("base_failed") & (size("failed_rules") == 0))
        .select(*stats_df.columns, "kept", "failed_rules", "risk_bound")
    )


def compute_text_stats(docs: DataFrame, stratum_col: str) -> DataFrame:
    """Compute the per-row counts used by the quality rules. All counts are 0 for a null text.

    `n_dup_lines` counts lines that contain a word and duplicate an earlier line. `n_repeat_words`
    counts words covered by a trigram that occurs more than once. `base_failed` flags texts that are
    too short or mostly repeated, which are rejected regardless of calibration.
    """
    text = coalesce("text", lit(""))
    tokenized_df = docs.select(
        "doc_id",
        col(stratum_col).alias("stratum"),
        text.alias("text"),
        extract_words(text).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
    )
    tokenized_df = tokenized_df.withColumn("triples", _sorted_trigrams(col("words")))
    stats_df = tokenized_df.withColumn(
        "repeats", _repeated_trigram_positions(col("triples"))
    ).select(
        "doc_id",
        "stratum",
        xxhash64("text").alias("text_hash"),
        *(
            count.cast("long").alias(name)
            for name, count in {
                "n_words": size("words"),
                "word_chars": F.length(array_join("words", "")),
                "n_symbols": regexp_count("text", lit("[#*$%&|<>]")),
                "n_capitals": regexp_count("text", lit(r"\p{Lu}")),
                "n_lines": size("lines"),
                "n_dup_lines": size("lines") - size(array_distinct("lines")),
                "n_repeat_words": _count_covered_words(col("repeats")),
            }.items()
        ),
    )
    n_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    return stats_df.withColumn("base_failed", (n_words < MIN_WORDS) | is_repetitive)


def calibrate(
    stats_df: DataFrame,
    holdout: DataFrame,
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
    rules: Sequence[QualityRule] = QUALITY_RULES,
) -> DataFrame:
    """Return the strictest certified level (`rung`) and its `cutoffs` per stratum, if there is one.

    With the given confidence, simultaneously across all strata, the combined rules reject at most
    `max_false_rejection` of the good documents that pass the base check. `risk_bound` is the
    Clopper-Pearson upper bound on that rate, from the stratum's `rejected` and `good` counts.

    `holdout` has `doc_id` and `good` columns; a document is good if any of its rows is labeled
    good. Duplicate texts are not independent samples and count once. Null is its own stratum.
    """
    good_df = stats_df.where(~col("base_failed")).join(
        holdout.where("good"), "doc_id", "semi"
    )
    rejection_counts = [
        count_if(
            array_contains(array(*(rule.rejects(lit(level)) for rule in rules)), True)
        )
        for level in range(1, CUTOFF_STEPS + 1)
    ]
    strata_df = freeze(
        good_df.drop("doc_id")
        .distinct()
        .groupBy("stratum")
        .agg(F.count("*").alias("good"), array(*rejection_counts).alias("rejections"))
    )
    alpha = (1 - confidence) / max(strata_df.count(), 1)

    def passes_test(n_rejected: Column) -> Column:
        p_value = binomial_cdf(n_rejected, col("good"), lit(max_false_rejection))
        return when(n_rejected < max_false_rejection * col("good"), p_value <= alpha)

    # Rejection counts never decrease with the level, so the passing levels form a prefix.
    certified_df = strata_df.withColumn(
        "rung", size(F.filter("rejections", passes_test))
    ).where("rung > 0")
    cutoffs = struct(*(rule.cutoff(col("rung")).alias(rule.name) for rule in rules))
    return certified_df.withColumn(
        "rejected", element_at("rejections", col("rung"))
    ).select(
        "stratum",
        "good",
        "rejected",
        "rung",
        cutoffs.alias("cutoffs"),
        _upper_confidence_bound(col("rejected"), col("good"), alpha).alias(
            "risk_bound"
        ),
    )


def binomial_cdf(successes: Column, trials: Column, rate: Column) -> Column:
    """Return the exact binomial P(X <= `successes`), summed in log space to avoid underflow."""

    def add_term(acc: Column, k: Column) -> Column:
        log_pmf = acc[0] + log((trials - k + 1) / k * rate / (1 - rate))
        return array(
            log_pmf, greatest(log_pmf, acc[1]) + log1p(exp(-F.abs(log_pmf - acc[1])))
        )

    log_pmf_zero = trials * log1p(-rate)
    log_probs = aggregate(
        sequence(lit(1), successes), array(log_pmf_zero, log_pmf_zero), add_term
    )
    return exp(when(successes > 0, log_probs[1]).otherwise(log_pmf_zero))


def _upper_confidence_bound(successes: Column, trials: Column, alpha: float) -> Column:
    """Find the Clopper-Pearson upper bound at significance level `alpha` by bisection."""

    def bisect_step(bounds: Column, _: Column) -> Column:
        mid = (bounds[0] + bounds[1]) / 2
        is_too_high = binomial_cdf(successes, trials, mid) <= alpha
        return when(is_too_high, array(bounds[0], mid)).otherwise(array(mid, bounds[1]))

    return aggregate(
        array_repeat(lit(0), _BISECTION_STEPS), lit([0.0, 1.0]), bisect_step
    )[1]


def _sorted_trigrams(words: Column) -> Column:
    """Return each trigram (`words`) and its position (`place`), sorted so duplicates are adjacent."""
    n_trigrams = greatest(size(words) - 2, lit(0))
    trigrams = arrays_zip(*(F.slice(words, start, n_trigrams) for start in (1, 2, 3)))
    positions = F.slice(sequence(lit(0), n_trigrams), 1, n_trigrams)
    return sort_array(arrays_zip(trigrams.alias("words"), positions.alias("place")))


def _repeated_trigram_positions(trigrams: Column) -> Column:
    def is_duplicate(trigram: Column, idx: Column) -> Column:
        prev_words, next_words = (
            get(trigrams, idx + offset)["words"] for offset in (-1, 1)
        )
        return (trigram["words"] == prev_words) | (trigram["words"] == next_words)

    return sort_array(F.filter(trigrams, is_duplicate)["place"])


def _count_covered_words(positions: Column) -> Column:
    """Count the words covered by trigrams at the sorted `positions`, counting overlaps once."""
    lengths = transform(
        positions, lambda pos, idx: least(get(positions, idx + 1) - pos, lit(3))
    )
    return aggregate(lengths, lit(0), lambda acc, length: acc + length)
