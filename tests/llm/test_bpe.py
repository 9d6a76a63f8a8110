import itertools
import random
import string

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from hirescope.llm import bpe
from hirescope.llm.merges import Merges
from hirescope.llm.tasks import tokenizer_path
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, with_extra_columns
from tests.support import assert_rows, make_df

FRAGMENTS = [*"aabdelrs0  \n\t'-=.é漢😀\u00a0\x1c", "'s", "'ll", "ing", "the"]
FRAGMENTS += ["<|endoftext|>", "<|"]


@pytest.fixture(scope="module")
def tokenizer():
    return bpe.Tokenizer()


@pytest.fixture(scope="module")
def library():
    return tokenizers.Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))


def assert_encodings_match(tokenizer, library, texts):
    expected = library.encode_batch_fast(texts, add_special_tokens=False)
    ids = tokenizer.encode(pa.array(texts, pa.string()))
    assert [
        t
        for t, actual, reference in zip(texts, ids.to_pylist(), expected)
        if actual != reference.ids
    ] == []
    assert tokenizer.decode(ids).to_pylist() == texts


@settings(deadline=None, max_examples=150)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join))
)
def test_encode_matches_reference_on_arbitrary_text(tokenizer, library, texts):
    assert_encodings_match(tokenizer, library, texts)


def test_character_classes_match_reference(tokenizer, library):
    block_starts = [*range(0, 0xD800, 64), *range(0xE000, 0x34000, 64)]
    # The apostrophe starts a new pre-token only after a letter, a number or whitespace.
    texts = [
        "".join(f"{chr(start + k)}'s" for k in range(64)) for start in block_starts
    ]
    assert_encodings_match(tokenizer, library, texts)


def test_encode_matches_reference_on_long_words(tokenizer, library):
    random_word = "".join(random.Random(1).choices(string.ascii_letters, k=20_000))
    runs = [
        pattern * length
        for pattern in ("a", "-", " ", "0", "ab")
        for length in (63, 64, 65, 9_999)
    ]
    assert_encodings_match(tokenizer, library, [random_word, *runs])


@pytest.mark.parametrize("seed", range(20))
def test_pair_is_compatible_iff_its_bytes_encode_to_same_pair(seed):
    rng = random.Random(seed)
    vocab = {byte: bytes([byte]) for byte in range(256)}
    pairs = []
    token_ids = [*b"ab"]
    while len(pairs) < 14:
        pair = rng.choice(token_ids), rng.choice(token_ids)
        if (merged_bytes := vocab[pair[0]] + vocab[pair[1]]) not in vocab.values():
            pairs.append(pair)
            token_ids.append(len(vocab))
            vocab[token_ids[-1]] = merged_bytes

    def naive_encode(data):
        ids = list(data)
        while candidates := set(pairs) & set(adjacent := list(itertools.pairwise(ids))):
            best = min(candidates, key=pairs.index)
            ids[adjacent.index(best) : adjacent.index(best) + 2] = [
                256 + pairs.index(best)
            ]
        return ids

    merges = Merges(vocab, pairs)
    reachable_tokens = [
        token for token in token_ids if naive_encode(vocab[token]) == [token]
    ]
    token_pairs = list(itertools.product(reachable_tokens, repeat=2))
    expected = [naive_encode(vocab[a] + vocab[b]) == [a, b] for a, b in token_pairs]
    assert merges.compatible(*np.array(token_pairs).T).tolist() == expected
    samples = [bytes(rng.choices(b"ab", k=length)) for length in range(1, 40)]
    assert merges.encode(samples).ids.tolist() == [
        t for word in samples for t in naive_encode(word)
    ]


def test_merge_runs_only_for_words_with_incompatible_pair(monkeypatch):
    vocab = {byte: bytes([byte]) for byte in range(256)} | {256: b"bc", 257: b"ab"}
    merges = Merges(vocab, [(*b"bc",), (*b"ab",)])
    calls = []

    def spy_merge(data, word):
        calls.append(data.tobytes())
        return Merges.merge(merges, data, word)

    monkeypatch.setattr(merges, "merge", spy_merge)
    assert merges.encode([b"abab", b"abc", b"bc"]).ids.tolist() == [
        257,
        257,
        ord("a"),
        256,
        256,
    ]
    assert calls == [b"abc"]


def test_round_trip_handles_edge_case_and_duplicate_rows(spark, tokenizer, library):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "one<|endoftext|>two"), (3, "x")]
    docs = with_extra_columns(documents(spark, rows), "token_ids", "decoded")
    texts = [(doc_id, text or "") for doc_id, text in rows]
    expected = [
        (n, library.encode(text, add_special_tokens=False).ids, text)
        for n, text in texts
    ]
    decoded_df = bpe.decode(bpe.encode(docs, tokenizer), tokenizer)
    for result in decoded_df, bpe.round_trip(docs, tokenizer):
        assert_rows(result.select("doc_id", "token_ids", "decoded"), expected)
    assert bpe.decode(bpe.encode(docs.limit(0), tokenizer), tokenizer).collect() == []


def test_decode_matches_reference_on_arbitrary_ids(spark, tokenizer, library):
    rng = random.Random(2)
    id_lists = [
        [rng.randrange(limit) for _ in range(12)]
        for limit in [256, 50_257, 60_000] * 60
    ]
    cases = [(ids, library.decode(ids, skip_special_tokens=False)) for ids in id_lists]
    cases += [(None, ""), ([None, -1, 64], "a")]
    encoded_df = make_df(spark, [case[:1] for case in cases], "token_ids array<int>")
    assert_rows(bpe.decode(encoded_df, tokenizer), cases)


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Tokenizer(tokenizer_path("word_bpe_49k.json"))
