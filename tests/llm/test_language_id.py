import random

import pytest

from hirescope.llm.language_id import fit_language_model, identify_languages
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    documents,
    with_extra_columns,
)
from tests.support import make_df

LABELLED_SCHEMA = "text string, lang string"

# Three synthetic languages with partially overlapping syllables.
SYLLABLES = {
    "north": "sk or ul fj en ar ta mi".split(),
    "south": "la ci ón ez en ar ta mi".split(),
    "west": "th wh ea ou en ar ta mi".split(),
}


def random_language_text(rng, language, length):
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=2)) for _ in range(length)
    )


def make_labelled_examples(rng, count):
    languages = rng.choices(list(SYLLABLES), k=count)
    return [
        (random_language_text(rng, lang, rng.choice([2, 3, 4, 30])), lang)
        for lang in languages
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = make_labelled_examples(random.Random(1), 3_000) + [
        (None, "north"),
        ("text", None),
        ("123", "digits"),
    ]
    return fit_language_model(make_df(spark, rows, LABELLED_SCHEMA))


def test_scores_are_calibrated_on_held_out_texts(spark, model):
    rows = identify_languages(
        make_df(
            spark, make_labelled_examples(random.Random(2), 3_000), LABELLED_SCHEMA
        ),
        model,
    )
    rows = rows.collect()

    def accuracy(predictions):
        return sum(row.lang == row.lang_pred for row in predictions) / len(predictions)

    assert model.languages == list(SYLLABLES)
    assert accuracy(rows) == pytest.approx(
        sum(row.score for row in rows) / len(rows), abs=0.015
    )
    assert accuracy([row for row in rows if not row.rejected]) > 0.99
    assert accuracy([row for row in rows if row.rejected]) < 0.6


def test_unknown_script_is_rejected_but_still_gets_a_prediction(spark, model):
    row = identify_languages(make_corpus(spark, ["это другой язык"]), model).first()
    assert row.rejected and row.lang_pred in SYLLABLES


def test_prediction_uses_full_text_and_ignores_case(spark, model):
    rng = random.Random(3)
    text = f"{random_language_text(rng, 'north', 10_000)} {random_language_text(rng, 'south', 40_000)}"
    rows = identify_languages(make_corpus(spark, [text, text.upper()]), model).collect()
    assert [row.lang_pred for row in rows] == ["south"] * 2 and rows[0].score == rows[
        1
    ].score


def test_only_texts_without_letters_are_undetermined(spark, model):
    docs = documents(
        spark,
        [*enumerate(EDGE_CASE_TEXTS), (None, "skor"), (None, "skor"), (20, "\u0301")],
    )
    rows = identify_languages(
        with_extra_columns(docs, "SCORE", "lang"), model
    ).collect()
    assert len(rows) == docs.count() and len(rows[0]) == 7
    for row in rows:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in SYLLABLES and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.rejected) == ("und", 0, True)


def test_untrained_model_predicts_undetermined(spark):
    untrained_model = fit_language_model(make_df(spark, [], LABELLED_SCHEMA))
    assert identify_languages(make_corpus(spark, ["skor"]), untrained_model).first()[
        2:
    ] == ("und", 0, True)
    assert identify_languages(make_corpus(spark, []), untrained_model).collect() == []
