import random

import numpy as np
import pytest

from hirescope.llm.quality_classifier import fit_grade_model, grade_quality
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    documents,
    random_text,
    with_extra_columns,
    words,
)
from tests.support import make_df

RATED_SCHEMA = "text string, grade int"


def make_rated_texts(rng, count):
    """Yield synthetic texts with a noisy grade from 1 to 5 that rises with one word's frequency."""
    for _ in range(count):
        quality = rng.randrange(21)
        text = f"{random_text(rng, 30, 200)}{' proof' * quality}{' click' * (20 - quality)}"
        yield text, 1 + sum(
            quality + rng.gauss(0, 1.5) > cutoff for cutoff in (4, 8, 12, 16)
        )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *make_rated_texts(random.Random(1), 3_000),
        (None, 3),
        ("", 1),
        ("unrated", None),
    ]
    return fit_grade_model(make_df(spark, rows, RATED_SCHEMA))


def test_grades_and_tail_probabilities_generalize_to_held_out_texts(spark, model):
    rows = grade_quality(
        make_df(spark, make_rated_texts(random.Random(2), 1_000), RATED_SCHEMA),
        model,
        4,
    ).toPandas()
    assert (
        model.grades.tolist() == [1, 2, 3, 4, 5]
        and (np.diff(model.thresholds) > 0).all()
    )
    assert (rows.expected_grade - rows.grade).abs().mean() < 0.45
    assert rows.tail_probability.mean() == pytest.approx(
        (rows.grade >= 4).mean(), abs=0.03
    )
    assert (rows.kept == (rows.grade >= 4)).mean() > 0.9


def test_tail_probabilities_are_monotonic_in_cutoff_and_expected_grade(spark, model):
    docs = make_corpus(
        spark, [text for text, _ in make_rated_texts(random.Random(3), 50)]
    )
    tail_probs = [
        grade_quality(docs, model, grade)
        .orderBy("expected_grade")
        .toPandas()
        .tail_probability
        for grade in (1, 3, 5, 6)
    ]
    assert np.allclose(tail_probs[0], 1) and np.allclose(tail_probs[-1], 0)
    assert (np.diff(tail_probs, axis=0) <= 1e-12).all() and (
        np.diff(tail_probs, axis=1) >= -1e-12
    ).all()


def test_every_text_with_words_gets_a_grade(spark, model):
    docs = documents(
        spark, [*enumerate(EDGE_CASE_TEXTS), (None, "proof"), (None, "proof")]
    )
    rows = grade_quality(with_extra_columns(docs, "kept", "grade"), model, 4).collect()
    assert len(rows) == docs.count() and len(rows[0]) == 7
    for row in rows:
        if words(row.text):
            assert 1 <= row.expected_grade <= 5 and row.kept == (
                row.tail_probability >= 0.5
            )
        else:
            assert (row.expected_grade, row.tail_probability, row.kept) == (
                None,
                None,
                False,
            )
    assert grade_quality(docs.limit(0), model, 4).collect() == []


@pytest.mark.parametrize(
    ("rows", "expected"),
    [([], (None, None, True)), ([("a", 2), ("b", 2)], (2.0, 0.0, False))],
)
def test_fewer_than_two_grades_give_a_constant_model(spark, rows, expected):
    constant_model = fit_grade_model(make_df(spark, rows, RATED_SCHEMA))
    assert (
        grade_quality(make_corpus(spark, ["any text"]), constant_model, 3).first()[2:]
        == expected
    )


def test_predictive_word_outweighs_many_noise_words(spark):
    def make_examples(rng, count):
        for i in range(count):
            grade = min(i % 8, 2)
            marker = [
                f" rude{rng.randrange(5)}" * rng.choice([1, 1, 6]),
                " $$$" * 40,
                "",
            ][grade]
            yield random_text(rng, 150, 50_000) + marker, grade

    model = fit_grade_model(
        make_df(spark, make_examples(random.Random(4), 800), RATED_SCHEMA)
    )
    rows = grade_quality(
        make_df(spark, make_examples(random.Random(5), 800), RATED_SCHEMA), model, 2
    ).toPandas()
    toxic_keep_rate, spam_keep_rate, clean_keep_rate = rows.groupby("grade").kept.mean()
    assert toxic_keep_rate < 0.05 and spam_keep_rate < 0.05 and clean_keep_rate > 0.98


def test_blank_training_texts_fall_back_to_class_priors(spark):
    prior_model = fit_grade_model(make_df(spark, [("", 1), (" ", 2)], RATED_SCHEMA))
    graded = grade_quality(make_corpus(spark, ["any text"]), prior_model, 2).first()
    assert graded.expected_grade == pytest.approx(1.5, abs=0.01)
