"""Fetching pages from a table of URLs.

URLs are spread over many tasks, whatever files they came from. Each task keeps
a few requests open at a time, with a timeout each, and returns one row per URL: the page text, the HTTP status, or the
error that stopped the fetch. A failed fetch is a row, not a failed job, so
one bad URL cannot stop the others. Spark may run a task twice, so store the
result before parsing it rather than fetching again per action.

The transport is a plain function ``(url, timeout_s, options) -> (status,
text)`` that raises on network errors. ``options`` maps the other columns of
the URL's row (request headers, a cached copy, ...) to their values, so a
transport can vary per URL without any lookup table on the driver.
"""

from __future__ import annotations

import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import DataFrame

FETCH_SCHEMA = ("url_id bigint, url string, status_code int, html string, error string, "
                "fetched_at timestamp")

Transport = Callable[[str, float, Mapping[str, object]], tuple[int, str]]


def http_get(url: str, timeout_s: float, options: Mapping[str, object] | None = None
             ) -> tuple[int, str]:
    """GET ``url``; HTTP errors come back as their status and body.

    A string-valued ``headers`` option is sent as ``Name: value`` lines.
    """
    request = urllib.request.Request(url)
    for line in str((options or {}).get("headers") or "").splitlines():
        name, _, value = line.partition(":")
        if name.strip():
            request.add_header(name.strip(), value.strip())
    try:
        with urllib.request.urlopen(request, timeout=timeout_s) as resp:
            charset = resp.headers.get_content_charset() or "utf-8"
            return resp.status, resp.read().decode(charset, errors="replace")
    except urllib.error.HTTPError as err:
        body = err.read().decode("utf-8", errors="replace") if err.fp else ""
        return err.code, body


def fetch_pages(urls: DataFrame, timeout_s: float = 60.0, transport: Transport | None = None,
                tasks: int = 64, connections: int = 8) -> DataFrame:
    """Fetch every ``url`` of ``urls`` (columns ``url_id``, ``url`` and any
    request options the transport reads).

    ``tasks`` is how many tasks share the URLs and ``connections`` how many
    requests each keeps open, so at most their product run at once. A task
    holds the pages of ``connections`` requests and hands them on before it
    sends the next ones.

    Returns ``url_id, url, status_code, html, error, fetched_at``: html and
    status for a response (an HTTP error status keeps its body in html and
    its reason in error), null html and status with the error text when the
    request failed or timed out.
    """
    get = transport or http_get

    extra = [c for c in urls.columns if c not in ("url_id", "url")]

    def fetch_one(row: dict) -> tuple:
        url_id, url = row.pop("url_id"), row.pop("url")
        at = pd.Timestamp.now(tz="UTC")
        try:
            status, text = get(url, timeout_s, row)
            return url_id, url, status, text, None if status < 400 else f"HTTP {status}", at
        except Exception as exc:
            return url_id, url, None, None, f"{type(exc).__name__}: {exc}", at

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with ThreadPoolExecutor(connections) as pool:
            for batch in batches:
                for start in range(0, len(batch), connections):
                    rows = batch.iloc[start:start + connections].to_dict("records")
                    yield pd.DataFrame(list(pool.map(fetch_one, rows)), columns=[
                        "url_id", "url", "status_code", "html", "error", "fetched_at",
                    ]).astype({"status_code": "Int32"})

    return (urls.select("url_id", "url", *extra).repartition(tasks)
            .mapInPandas(fetch, FETCH_SCHEMA))
