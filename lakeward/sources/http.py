"""Fetch one JSON document per URL from the executors, tolerant of retries.

The URLs are de-duplicated, spread over tasks, and each task calls a
transport for its URLs, retrying throttled (429) and server (5xx) answers
with exponential backoff.  The result must be materialised once (for
example with ``checkpoint()``) before it is used twice, so a re-executed
task never re-fetches into an already used result.
"""

from __future__ import annotations

import datetime as dt
import http.client
import time
import urllib.error
import urllib.request
from typing import Protocol

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward._executor import ship_module

ship_module(__name__)

RESULT_SCHEMA = ("url string, http_status int, content_type string, body string, "
                 "attempts int, fetched_at timestamp")
# URLs whose answers a task holds at once.
_AT_ONCE = 500
RETRY_STATUSES = frozenset({429, 500, 502, 503, 504})


class Transport(Protocol):
    """Performs GET requests; ``fetch_many`` returns the responses of one
    attempt per URL, as (status, content_type, body) tuples."""

    def fetch_many(self, urls: list, attempt: int) -> list: ...


class UrllibTransport:
    """Plain HTTP(S) GET with the standard library."""

    def __init__(self, timeout: float = 30.0, headers: dict | None = None):
        self.timeout = timeout
        self.headers = headers or {"Accept": "application/json"}

    def fetch_many(self, urls: list, attempt: int) -> list:
        out = []
        for url in urls:
            try:
                request = urllib.request.Request(url, headers=self.headers)
                with urllib.request.urlopen(request, timeout=self.timeout) as resp:
                    out.append((resp.status, resp.headers.get("Content-Type"),
                                resp.read().decode("utf-8", errors="replace")))
            except urllib.error.HTTPError as err:
                out.append((err.code, err.headers.get("Content-Type") if err.headers else None,
                            err.read().decode("utf-8", errors="replace")))
            except (OSError, ValueError, http.client.HTTPException):  # no answer, or no URL that can be asked
                out.append((None, None, None))
        return out


def _fetcher(transport_factory, max_attempts: int, backoff: float):
    def fetch_partition(batches):
        transport = transport_factory()
        for urls in (list(batch["url"][start:start + _AT_ONCE]) for batch in batches for start in range(0, len(batch), _AT_ONCE)):
            final = {u: None for u in urls}
            attempts = {u: 0 for u in urls}
            pending = urls
            for attempt in range(1, max_attempts + 1):
                if not pending:
                    break
                answers = transport.fetch_many(pending, attempt)
                retry = []
                for url, answer in zip(pending, answers):
                    attempts[url] = attempt
                    final[url] = answer
                    status = answer[0]
                    if status is None or status in RETRY_STATUSES:
                        retry.append(url)
                pending = retry
                if pending and attempt < max_attempts and backoff > 0:
                    time.sleep(backoff * (2 ** (attempt - 1)))
            now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
            rows = [(u, final[u][0], final[u][1], final[u][2], attempts[u], now) for u in urls]
            yield pd.DataFrame(rows, columns=["url", "http_status", "content_type", "body",
                                              "attempts", "fetched_at"]
                               ).astype({"http_status": "Int64"})
    return fetch_partition


def fetch_http_json(urls: DataFrame, transport_factory=UrllibTransport, max_attempts: int = 4,
                    backoff: float = 0.5, partitions: int | None = None) -> DataFrame:
    """One final response per distinct URL of ``urls.url``.

    ``transport_factory`` builds a ``Transport`` inside each task, so it can
    hold connections; ``partitions`` bounds the number of concurrent tasks
    (and so the request rate against the service).
    """
    distinct = urls.select("url").filter(F.col("url").isNotNull()).distinct()
    if partitions:
        distinct = distinct.repartition(partitions, "url")
    return distinct.mapInPandas(_fetcher(transport_factory, max_attempts, backoff),
                                RESULT_SCHEMA)
