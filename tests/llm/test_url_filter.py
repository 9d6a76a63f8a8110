import random

import pytest

from hirescope.llm.url_filter import UrlRule, fit_url_model, classify_urls
from tests.llm.corpora import with_extra_columns
from tests.support import assert_rows, make_df, get_physical_plan

LABELLED_SCHEMA = "url string, blocked boolean"
RULES = [
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "com", "/de/"),
]


def make_labelled_urls(rng, count):
    """Yield synthetic URLs, labelled as blocked when the host or path contains a spam keyword."""
    for _ in range(count):
        name, page = ("".join(rng.choices("bdeglmnoru", k=6)) for _ in range(2))
        host, path = rng.choice(
            [("casino", "news"), ("daily", "pills"), *[("daily", "news")] * 4]
        )
        url = f"https://{name}-{host}.example/{path}/{page}"
        yield url, (host, path) != ("daily", "news")


@pytest.fixture(scope="module")
def untrained(spark):
    return fit_url_model(
        make_df(spark, [(None, True), ("http://a.example/", None)], LABELLED_SCHEMA)
    )


def test_longest_matching_rule_takes_precedence(spark, untrained):
    long_path = "/" + "é/" * 50_000
    cases = [
        (
            "https://Example.ORG/es/1?x=/y#z",
            "example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        (
            "http://a.b.example.org/es/",
            "a.b.example.org",
            "/es/",
            "example.org/es/",
            "block",
        ),
        ("http://myexample.org/es/1", "myexample.org", "/es/1", "org/", "allow"),
        ("http://example.org/ES/1", "example.org", "/ES/1", "org/", "allow"),
        ("http://example.org?/es/", "example.org", "", None, "allow"),
        ("http://com/de/", "com", "/de/", "com/de/", "block"),
        ("http://com/de/", "com", "/de/", "com/de/", "block"),
        ("http://Ä.com:80/de/", "Ä.com:80", "/de/", None, "allow"),
        ("x://a#b://c.org/", "a", "", None, "allow"),
        (f"ftp://h{long_path}", "h", long_path, None, "allow"),
        ("example.org/es/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages = make_df(spark, [case[:1] for case in cases], "url string")
    classified = classify_urls(
        with_extra_columns(pages, "host", "rule", "features"), untrained, RULES
    )
    assert_rows(classified.select("url", "host", "path", "rule", "verdict"), cases)
    assert classified.first().features == "features"
    assert classify_urls(pages.limit(0), untrained).collect() == []


def test_model_classifies_unseen_urls_and_rules_override_it(spark):
    rng = random.Random(1)
    weights = fit_url_model(
        make_df(spark, make_labelled_urls(rng, 2_000), LABELLED_SCHEMA),
        max_examples=300,
    )
    classified = classify_urls(
        make_df(spark, make_labelled_urls(rng, 500), LABELLED_SCHEMA), weights
    )
    assert classified.where("blocked = (verdict = 'block')").count() >= 495
    assert "Exchange" not in get_physical_plan(classified)

    allowed = classify_urls(classified, weights, [UrlRule("allow", "example", "/")])
    assert allowed.where("verdict = 'block'").count() == 0
