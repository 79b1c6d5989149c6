"""Live lookups against the weather service, run on executors.

``fetch_replies`` turns a request table into a reply log with one row per
attempt, the same shape the rest of the package consumes
(:func:`meteolake.operators.lookup.lookup_outcomes`). Requests are spread over
``parallelism`` partitions, which also caps the number of concurrent calls;
each partition opens one HTTP session through ``transport_factory`` and
sends its requests with a timeout and a bounded number of retries. A failing
request is recorded and never stops the batch.

The access key is read in the worker from ``key_provider`` and appended to
the URL only at call time; it never appears in a column, and every error
text is scrubbed of it. Because task retries repeat calls, callers should
land the reply log once (as the jobs do) before deriving anything from it.
"""

from __future__ import annotations

import datetime as dt
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame

from meteolake.operators.lookup import build_request_urls
from meteolake.session import share_package_path

REPLY_LOG_SCHEMA = (
    "request_id bigint, attempt int, status int, body string, error string, received_at timestamp"
)
RETRY_STATUSES = frozenset({429, 500, 502, 503})

# A transport sends one URL and returns (status, body); it raises on
# transport failures such as timeouts or reset connections.
Transport = Callable[[str, float], tuple[int, str]]


def urllib_transport() -> Transport:
    """HTTP GET with the standard library; one opener per partition."""
    opener = urllib.request.build_opener()

    def send(url: str, timeout: float) -> tuple[int, str]:
        try:
            with opener.open(url, timeout=timeout) as resp:
                return resp.status, resp.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", errors="replace")

    return send


def _scrub(text: str, secret: str | None) -> str:
    return text.replace(secret, "***") if secret else text


def _fetch_partition(batches: Iterator[pd.DataFrame], base_url: str, key_provider, transport_factory,
                     timeout: float, max_attempts: int, backoff: float) -> Iterator[pd.DataFrame]:
    transport = transport_factory()
    key = key_provider() if key_provider else None
    for batch in batches:
        out = []
        for request_id, query in zip(batch["request_id"], batch["query"]):
            if query is None:
                out.append((request_id, 1, None, None, "no query", dt.datetime.now(dt.timezone.utc)))
                continue
            url = f"{base_url}?{query}" + (f"&appid={key}" if key else "")
            for attempt in range(1, max_attempts + 1):
                status, body, error = None, None, None
                try:
                    status, body = transport(url, timeout)
                except Exception as exc:
                    error = _scrub(f"{type(exc).__name__}: {exc}", key)
                if body is not None:
                    body = _scrub(body, key)
                out.append((request_id, attempt, status, body, error, dt.datetime.now(dt.timezone.utc)))
                if status is not None and status not in RETRY_STATUSES:
                    break
                if attempt < max_attempts and backoff:
                    time.sleep(backoff * attempt)
        yield pd.DataFrame(out, columns=["request_id", "attempt", "status", "body", "error", "received_at"])


def fetch_replies(requests: DataFrame, base_url: str, key_provider: Callable[[], str] | None = None,
                  transport_factory: Callable[[], Transport] = urllib_transport,
                  parallelism: int = 8, timeout: float = 10.0, max_attempts: int = 3,
                  backoff: float = 0.5) -> DataFrame:
    """Send every usable request and return the reply log (one row per attempt)."""
    share_package_path(requests.sparkSession)
    queries = build_request_urls(requests).select("request_id", "query").repartition(parallelism)

    def run(batches):
        return _fetch_partition(batches, base_url, key_provider, transport_factory,
                                timeout, max_attempts, backoff)

    return queries.mapInPandas(run, schema=REPLY_LOG_SCHEMA)
