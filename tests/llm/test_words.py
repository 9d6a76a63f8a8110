import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from hirescope.llm.words import ngram_hashes, split_terms, split_words
from tests.llm.corpora import words

FRAGMENTS = [*"ab \t\n\x00\x1cé\u00a0", "12345678", "87654321"]
TEXTS = st.lists(st.none() | st.lists(st.sampled_from(FRAGMENTS)).map("".join))


def words_per_text(tokenized):
    tokens = [
        tokenized.data[start:stop].decode()
        for start, stop in zip(tokenized.starts, tokenized.stops)
    ]
    return [
        tokens[start:stop]
        for start, stop in zip(tokenized.offsets, tokenized.offsets[1:])
    ]


@settings(deadline=None)
@given(TEXTS, st.integers(1, 7))
def test_ngram_hashes_are_equal_iff_ngrams_are_equal(texts, n):
    tokenized = split_words(pa.array(texts, pa.string()))
    assert words_per_text(tokenized) == [words(text) for text in texts]

    tokens = [word for text in texts for word in words(text)]
    ngrams = [tuple(tokens[i : i + n]) for i in range(len(tokens) - n + 1)]
    hashes = ngram_hashes(tokenized.hashes(), n).tolist()
    assert (
        len(set(zip(ngrams, hashes, strict=True)))
        == len(set(ngrams))
        == len(set(hashes))
    )


def test_terms_ignore_case_and_punctuation_in_any_script():
    terms = split_terms(pa.array(["“Größe”—ÉTÉ,2x\u00a0¿Да?", None]))
    assert words_per_text(terms) == [["größe", "été", "2x", "да"], []]
