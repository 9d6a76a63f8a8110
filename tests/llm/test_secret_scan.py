"""Tests for secret detection and redaction. All keys, passwords and digests here are fake."""

import hashlib
import random
import string

import pytest

from hirescope.llm.secret_scan import SecretScanner, find_secrets, redact_secrets
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    documents,
    with_extra_columns,
)
from tests.support import assert_rows

FAKE_KEY = "q7ZkX2vJ9wRb4NfT8yLp3GhD"


@pytest.fixture(scope="module")
def scanner():
    return SecretScanner()


def scan_for_secrets(spark, scanner, texts):
    rows = sorted(find_secrets(make_corpus(spark, texts), scanner).collect())
    return [[(s.kind, row.text[s.start : s.end]) for s in row.secrets] for row in rows]


def test_detects_known_patterns_with_code_point_offsets(spark, scanner):
    cases = {
        "😀é \"Api_Key\" : 'correct.horse-battery'": [
            ("assign", "correct.horse-battery")
        ],
        "password=abcdefabcdefabcdef": [
            ("assign", "abcdefabcdefabcdef"),
            ("hex", "abcdefabcdefabcdef"),
        ],
        "token=elevenchars": [],
        "token=secret: longenoughvalue": [],
        "ſecret=longenoughvalue token\t=longenoughvalue": [],
        "AKIAEXAMPLEEXAMPLE AKIAEXAMPLEEXAMPL": [("access", "AKIAEXAMPLEEXAMPLE")],
        "0123456789012345 012345678901234": [("hex", "0123456789012345")],
    }
    assert scan_for_secrets(spark, scanner, cases) == list(cases.values())


def test_detects_random_strings_without_keywords(spark, scanner):
    rng = random.Random(1)
    alphabet = string.ascii_letters + string.digits
    keys = [
        "".join(rng.choices(alphabet + extra_chars, k=32))
        for extra_chars in ["", "+/", "-_"] * 100
    ]
    detections = scan_for_secrets(spark, scanner, [f"use ({key}) here" for key in keys])
    assert sum(("random", key) in spans for key, spans in zip(keys, detections)) >= 295


@pytest.mark.parametrize(
    "harmless",
    [
        hashlib.sha1(b"x").hexdigest(),
        hashlib.sha256(b"x").hexdigest().upper(),
        "3f2b8c1e-9d47-4a6b-b0c5-7e1f2a9d8c34",
        f"sha384-{FAKE_KEY}{FAKE_KEY}",
        "01HZX3Q7K9W2V5B8N4M6T1R0YJ",
        "getElementsByTagName",
        "XMLHttpRequestUploadHandler",
        "MAX_RX_BUF_SZ_QX_64",
        "usr/lib/x86_64/gcc/v12",
        "Donaudampfschifffahrtsgesellschaft",
        "2024-01-15-0930-17",
    ],
)
def test_digests_and_identifiers_are_not_flagged_as_random(scanner, harmless):
    assert not scanner.looks_random(harmless)


def test_edge_case_texts_flag_only_long_hex_runs_and_keys(spark, scanner):
    expected = [
        [("hex", text)] if text == "a" * 70_000 else [] for text in EDGE_CASE_TEXTS
    ]
    assert scan_for_secrets(spark, scanner, EDGE_CASE_TEXTS) == expected
    assert scan_for_secrets(spark, scanner, ["word " * 200_000 + FAKE_KEY]) == [
        [("random", FAKE_KEY)]
    ]
    assert scan_for_secrets(spark, scanner, []) == []


def test_redaction_masks_overlapping_spans_once_and_keeps_all_rows(spark, scanner):
    raw_text = f"é secret={FAKE_KEY}0123456789abcdef00, then {FAKE_KEY}"
    redacted_text = "é secret=[REDACTED], then [REDACTED]"
    rows = [(1, raw_text), (1, raw_text), (None, "plain"), (2, None), (3, "")]
    docs = with_extra_columns(documents(spark, rows), "secrets")
    expected = [
        (n, redacted_text if t == raw_text else t, "secrets", "odd.`name")
        for n, t in rows
    ]
    assert_rows(redact_secrets(docs, scanner), expected)
    assert (
        find_secrets(redact_secrets(docs, scanner), scanner)
        .where("size(secrets) > 0")
        .isEmpty()
    )
