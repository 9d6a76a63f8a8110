import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, pmod, xxhash64

from hirescope.llm.quality_rules import (
    QualityRule,
    binomial_cdf,
    calibrate,
    apply_quality_rules,
    compute_text_stats,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    random_text,
    with_extra_columns,
    words,
)
from tests.support import assert_rows, make_df

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
DOCS_SCHEMA = "doc_id long, text string, lang string"
HOLDOUT_SCHEMA = "doc_id long, good boolean"


def reference_counts(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def reference_binomial_cdf(successes, trials, rate):
    return sum(
        math.comb(trials, k) * rate**k * (1 - rate) ** (trials - k)
        for k in range(successes + 1)
    )


def test_text_stats_match_reference(spark):
    rng = random.Random(1)
    fragments = ["a", "b", "ab", "#", " ", " ", " ", "\n", "\t", "é"]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=size)) for size in range(150)
    ]
    docs = with_extra_columns(
        make_corpus(spark, texts), "lang", "words", "triples", "stratum"
    )
    expected = [(doc_id, *reference_counts(text)) for doc_id, text in enumerate(texts)]
    assert_rows(
        compute_text_stats(docs, "lang").select("doc_id", *COUNT_COLUMNS), expected
    )


def test_binomial_cdf_matches_reference(spark):
    cases = [(0, 1, 0.5), (0, 60, 0.05), (1, 60, 0.05), (17, 400, 0.05), (90, 900, 0.3)]
    cdf = binomial_cdf(col("hits"), col("trials"), col("rate"))
    df = make_df(spark, cases, "hits long, trials long, rate double")
    assert_rows(
        df.select("*", cdf), [(*case, reference_binomial_cdf(*case)) for case in cases]
    )
    large_sample_cdf = (
        make_df(spark, [(50_000, 1_000_000, 0.05)], df.schema).select(cdf).first()[0]
    )
    assert large_sample_cdf == pytest.approx(0.5, abs=0.01)


def test_false_rejection_rate_is_within_bound_in_every_stratum(spark):
    # Symbols per word is uniform on [0, 1), so a cutoff c has a true rejection rate of 1 - c.
    text_stats = spark.range(40 * 500).select(
        col("id").alias("doc_id"),
        col("id").alias("text_hash"),
        (col("id") % 40).alias("stratum"),
        pmod(xxhash64("id"), lit(10_000)).alias("n_symbols"),
        lit(10_000).alias("n_words"),
        lit(False).alias("base_failed"),
    )
    holdout = text_stats.select("doc_id", lit(True).alias("good"))
    rule = QualityRule("symbols", "n_symbols", "n_words", 1.0, 0.8)
    calibrations = calibrate(text_stats, holdout, 0.1, 0.95, [rule]).collect()
    assert len(calibrations) == 40
    for row in calibrations:
        assert 0.02 < 1 - row.cutoffs.symbols <= row.risk_bound <= 0.1
        assert reference_binomial_cdf(
            row.rejected, 500, row.risk_bound
        ) == pytest.approx(0.05 / 40, rel=1e-4)


def test_cutoffs_are_calibrated_per_stratum(spark):
    rng = random.Random(2)

    def make_symbol_heavy_text():
        return random_text(rng, 60).replace(" ", " * ")

    good_examples = [
        (random_text(rng, 60), lang) for lang in ("prose", None) for _ in range(120)
    ]
    good_examples += [(make_symbol_heavy_text(), "formulas") for _ in range(120)]
    good_examples += [(random_text(rng, 60), "few labels") for _ in range(10)]
    good_examples += [(random_text(rng, 60), "one text")] * 300
    strata = ["prose", None, "formulas", "few labels", "one text", "no labels"]
    rows = [(doc_id, *row) for doc_id, row in enumerate(good_examples)]
    rows += [(None, make_symbol_heavy_text(), lang) for lang in strata]
    holdout = make_df(
        spark,
        [(n, True) for n in range(len(good_examples))] * 2 + [(0, None)],
        HOLDOUT_SCHEMA,
    )

    results = apply_quality_rules(
        make_df(spark, rows, DOCS_SCHEMA), holdout, "lang"
    ).collect()
    assert len(results) == len(rows)
    assert Counter(
        (row.stratum, *row.failed_rules) for row in results if not row.kept
    ) == {
        ("prose", "symbols"): 1,
        (None, "symbols"): 1,
    }
    assert {row.stratum for row in results if row.risk_bound} == {
        "prose",
        None,
        "formulas",
    }


def test_only_base_check_applies_without_labels(spark):
    rng = random.Random(3)
    half_repeated = random_text(rng, 50) + " go" * 50
    texts = [
        random_text(rng, 50),
        half_repeated,
        random_text(rng, 49),
        half_repeated + " go",
        *EDGE_CASE_TEXTS,
    ]
    docs = make_corpus(spark, texts).withColumn("lang", lit("en"))
    results = apply_quality_rules(docs, make_df(spark, [], HOLDOUT_SCHEMA), "lang")
    assert_rows(
        results.select("doc_id", "kept"), [(n, n < 2) for n in range(len(texts))]
    )
    assert (
        apply_quality_rules(
            docs.limit(0), make_df(spark, [], HOLDOUT_SCHEMA), "lang"
        ).collect()
        == []
    )
