"""Tests for pagination against the live and recorded search services."""

import io
import json
from dataclasses import dataclass
from pathlib import Path
from urllib.error import HTTPError
from urllib.parse import parse_qsl, urlsplit

import pytest

from hirescope.etl import paging
from hirescope.schemas import SEARCH_PAGES
from hirescope.sources.files import read_landing
from hirescope.sources.search_service import (
    CREDENTIAL_VARIABLES,
    LiveService,
    RecordedService,
    http_get,
)
from tests.rows import make_response_body, make_descriptor, make_page
from tests.support import assert_rows, make_df, get_physical_plan

# Dummy credentials for testing; they grant no access.
CREDENTIALS = {"User-Agent": "tester@example.org", "Authorization-Key": "made-up-key"}

FILLED = (200, make_response_body(make_descriptor(), make_descriptor()))
EMPTY = (200, make_response_body())
TIMEOUT = None


@dataclass
class ScriptedTransport:
    """Fake transport that replays responses per (term, page) and logs requests to a file per term."""

    folder: Path
    answers: dict

    def __call__(self, url, headers, timeout):
        query = dict(parse_qsl(urlsplit(url).query))
        term = query["PositionTitle"]
        page_number = int(query["Page"])
        responses = self.answers[term, page_number]
        response = responses[
            min(self.pages_asked(term).count(page_number), len(responses) - 1)
        ]
        with (self.folder / term).open("a") as log_file:
            print(json.dumps({**query, **headers, "timeout": timeout}), file=log_file)
        if response is TIMEOUT:
            raise TimeoutError
        return response

    def requests(self, term: str) -> list[dict]:
        log_path = self.folder / term
        return (
            list(map(json.loads, log_path.read_text().splitlines()))
            if log_path.exists()
            else []
        )

    def pages_asked(self, term: str) -> list[int]:
        return [int(request["Page"]) for request in self.requests(term)]


@pytest.fixture
def fetch(spark, tmp_path, monkeypatch):
    """Return a function that lands run 1 for the given terms using LiveService and a transport."""
    for header, env_var in CREDENTIAL_VARIABLES.items():
        monkeypatch.setitem(
            spark.sparkContext.environment, env_var, CREDENTIALS[header]
        )

    def fetch_pages(transport, *terms):
        url = "https://search.example/api"
        service = LiveService(url, attempts=3, first_pause=0, transport=transport)
        searches = paging.plan_searches(
            make_df(spark, [(1,)], "run_id long"), dict(enumerate(terms))
        )
        report_df = paging.land_pages(searches, service, str(tmp_path / "landing"))
        return report_df.drop("run_id", "term_pos")

    return fetch_pages


def test_requests_include_all_parameters_and_do_not_leak_credentials(
    spark, fetch, tmp_path
):
    transport = ScriptedTransport(tmp_path, {("a b", 1): [FILLED], ("a b", 2): [EMPTY]})
    report_df = fetch(transport, "a b")
    assert_rows(report_df, [("a b", 2, "complete", 2)])
    params = {
        "PositionTitle": "a b",
        "ResultsPerPage": "100",
        "Fields": "full",
        "timeout": 30.0,
    }
    expected = [{**params, **CREDENTIALS, "Page": page_number} for page_number in "12"]
    assert transport.requests("a b") == expected
    landed_rows = read_landing(spark, str(tmp_path / "landing"), SEARCH_PAGES).collect()
    assert "made-up-key" not in get_physical_plan(report_df, "extended") + repr(
        landed_rows
    )


def test_transient_errors_are_retried_up_to_max_attempts(fetch, tmp_path):
    responses = {
        ("recovers", 1): [TIMEOUT, (200, FILLED[1][:20]), FILLED],
        ("recovers", 2): [(200, "{}")],
        ("down", 1): [(503, "later"), TIMEOUT],
        ("forbidden", 1): [(401, "{}")],
    }
    transport = ScriptedTransport(tmp_path, responses)
    assert_rows(
        fetch(transport, "recovers", "down", "forbidden"),
        [
            ("recovers", 2, "complete", 2),
            ("down", 1, "failed", 0),
            ("forbidden", 1, "failed", 0),
        ],
    )
    assert (transport.pages_asked("down"), transport.pages_asked("forbidden")) == (
        [1, 1, 1],
        [1],
    )


def test_restart_skips_already_landed_pages(spark, fetch, tmp_path):
    responses = {("x", 1): [FILLED], ("x", 2): [(403, ""), FILLED], ("x", 3): [EMPTY]}
    transport = ScriptedTransport(tmp_path, responses)
    assert_rows(fetch(transport, "x"), [("x", 2, "failed", 2)])
    assert_rows(fetch(transport, "x"), [("x", 3, "complete", 4)])
    assert transport.pages_asked("x") == [1, 2, 2, 3]
    landed_df = read_landing(spark, str(tmp_path / "landing"), SEARCH_PAGES)
    assert_rows(landed_df.select("page"), zip([1, 2]))


def test_pagination_continues_across_page_batches(spark, tmp_path):
    pages = [make_page(1, 0, page, FILLED[1]) for page in range(1, 7)] + [
        make_page(1, 0, 7, make_response_body())
    ]
    pages += [make_page(1, 1, page, FILLED[1]) for page in (1, 2, 4)]
    recorded_df = make_df(spark, pages * 2, SEARCH_PAGES)
    searches = paging.plan_searches(recorded_df, {0: "long", 1: "gap"})
    report_df = paging.land_pages(
        searches, RecordedService(recorded_df), str(tmp_path), pages_per_wave=2
    )
    assert_rows(
        report_df, [(1, 0, "long", 7, "complete", 12), (1, 1, "gap", 3, "failed", 4)]
    )
    assert read_landing(spark, str(tmp_path), SEARCH_PAGES).count() == 8


def test_http_get_returns_error_responses_and_omits_credentials_on_redirect(
    monkeypatch,
):
    def fake_urlopen(request, timeout):
        assert (
            not request.headers and "made-up-key" in request.unredirected_hdrs.values()
        )
        raise HTTPError(
            request.full_url, 429, "Too Many Requests", {}, io.BytesIO(b"slow down")
        )

    monkeypatch.setattr("urllib.request.urlopen", fake_urlopen)
    assert http_get("https://search.example/api", CREDENTIALS, 1.0) == (
        429,
        "slow down",
    )
