"""Clients for the paginated job search API, either live or replaying recorded responses."""

from __future__ import annotations

import json
import os
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from datetime import datetime, timezone
from http.client import HTTPException
from typing import Protocol

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from hirescope.schemas import PAGE_KEY, SEARCH_KEY, SEARCH_PAGES

URL_VARIABLE = "HIRESCOPE_SEARCH_URL"

# Authentication headers, mapped to the environment variables that executors read them from.
CREDENTIAL_VARIABLES = {
    "User-Agent": "HIRESCOPE_SEARCH_USER",
    "Authorization-Key": "HIRESCOPE_SEARCH_KEY",
}

# Takes a URL, headers and a timeout in seconds; returns the status and the body.
Transport = Callable[[str, Mapping[str, str], float], tuple[int, str]]


class SearchService(Protocol):
    def fetch(self, requests_df: DataFrame) -> DataFrame:
        """Fetch pages for requests with `run_id`, `term_pos`, `role`, `first_page`, `last_page`.

        The result has the `SEARCH_PAGES` schema and at most one row per page. Pages after an empty
        or failed page may be omitted.
        """


@dataclass(frozen=True)
class RecordedService:
    """Replays responses from a table of recorded pages."""

    pages: DataFrame

    def fetch(self, requests_df: DataFrame) -> DataFrame:
        responses_df = self.pages.drop("role").dropDuplicates(list(PAGE_KEY))
        return (
            responses_df.join(requests_df, list(SEARCH_KEY))
            .where(col("page").between(col("first_page"), col("last_page")))
            .select(*SEARCH_PAGES.names)
        )


def http_get(url: str, headers: Mapping[str, str], timeout: float) -> tuple[int, str]:
    """Send a single GET request. Headers are not forwarded on redirects."""
    request = urllib.request.Request(url)
    for name, value in headers.items():
        request.add_unredirected_header(name, value)
    try:
        response = urllib.request.urlopen(request, timeout=timeout)
    except urllib.error.HTTPError as http_error:
        response = http_error
    with response:
        return response.status, response.read().decode("utf-8-sig", errors="replace")


@dataclass(frozen=True)
class LiveService:
    """Calls the API from the executors, running up to `connections` searches concurrently.

    Credentials are read from the executor environment, so they never appear in query plans or logs.
    """

    url: str
    page_size: int = 100
    timeout: float = 30.0
    attempts: int = 4
    first_pause: float = 1.0
    connections: int = 12
    transport: Transport = http_get

    def fetch(self, requests_df: DataFrame) -> DataFrame:
        return requests_df.repartition(self.connections).mapInPandas(
            self._answer, SEARCH_PAGES
        )

    def _answer(self, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for search in batch.itertuples():
                for page in range(search.first_page, search.last_page + 1):
                    status, body, item_count = self._request(search.role, page)
                    now = datetime.now(timezone.utc).replace(tzinfo=None)
                    row = (
                        search.run_id,
                        search.term_pos,
                        page,
                        search.role,
                        now,
                        status,
                        body,
                    )
                    yield pd.DataFrame([row], columns=SEARCH_PAGES.names)
                    if not item_count:
                        break

    def _request(
        self, term: str, page: int
    ) -> tuple[int | None, str | None, int | None]:
        """Return the status, body and item count of the first valid response or final attempt."""
        query = {
            "PositionTitle": term,
            "ResultsPerPage": self.page_size,
            "Page": page,
            "Fields": "full",
        }
        url = f"{self.url}?{urllib.parse.urlencode(query)}"
        headers = {
            name: os.environ[env_var].strip()
            for name, env_var in CREDENTIAL_VARIABLES.items()
        }
        status = body = item_count = None
        for attempt in range(self.attempts):
            if attempt:
                time.sleep(self.first_pause * 2 ** (attempt - 1))
            try:
                status, body = self.transport(url, headers, self.timeout)
            except (OSError, HTTPException):
                status = body = None
            item_count = _count_items(body) if status == 200 else None
            if item_count is not None or not _is_retryable(status):
                break
        return status, body, item_count


def _is_retryable(status: int | None) -> bool:
    """Return whether a failure is transient: a timeout, truncated body, rate limit or outage."""
    return status in (None, 200, 408, 429) or status >= 500


def _count_items(body: str) -> int | None:
    try:
        items = json.loads(body)["SearchResult"]["SearchResultItems"]
    except ValueError:
        return None
    except (KeyError, TypeError):
        return 0
    return len(items) if isinstance(items, list) else 0
