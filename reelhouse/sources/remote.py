"""Distributed lookups against the remote title service.

Requests are spread over partitions; each task opens one session, sends its
requests one at a time with retries on throttling and server errors, and
returns the raw replies. The replies are written once and read back before
any use, so a recomputed plan never sends a request twice. The API key is a
request parameter only: it never appears in a column, a cache key or an
error text.
"""

from __future__ import annotations

import json
import sys
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RETRY_STATUSES = (429, 500, 502, 503, 504)
REPLY_DDL = "kind string, q_title string, q_year string, http_status int, body string, fetched_at timestamp"

# A transport sends one GET and returns (status, body); status is None when no reply came.
Transport = Callable[[dict], tuple]


def query_params(kind: str, q_title: str, q_year: str | None) -> dict:
    """Parameters of one lookup: title and year, title alone, or a search."""
    if kind == "exact":
        p = {"t": q_title}
        if q_year is not None:
            p["y"] = q_year
        return p
    if kind == "title":
        return {"t": q_title}
    return {"s": q_title}


def http_transport(endpoint: str, api_key: str, timeout_s: float = 6.0) -> Callable[[], Transport]:
    """A factory of plain HTTP GET transports, one per task."""

    def make() -> Transport:
        def send(params: dict) -> tuple:
            url = f"{endpoint}?{urllib.parse.urlencode({**params, 'apikey': api_key})}"
            try:
                with urllib.request.urlopen(url, timeout=timeout_s) as r:
                    return r.status, r.read().decode("utf-8", "replace")
            except urllib.error.HTTPError as e:
                return e.code, e.read().decode("utf-8", "replace")
            except (urllib.error.URLError, OSError):
                return None, None

        return send

    return make


def _fetcher(make_transport: Callable[[], Transport], retries: int, backoff_s: float, pause_s: float):
    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        send = make_transport()
        for pdf in batches:
            out = []
            for kind, q_title, q_year in zip(pdf["kind"], pdf["q_title"], pdf["q_year"]):
                q_year = None if pd.isna(q_year) else q_year
                params = query_params(kind, q_title, q_year)
                status, body = None, None
                for attempt in range(retries + 1):
                    status, body = send(params)
                    if status not in RETRY_STATUSES or attempt == retries:
                        break
                    time.sleep(backoff_s * (2**attempt))
                out.append((kind, q_title, q_year, status, body, pd.Timestamp.now(tz="UTC")))
                time.sleep(pause_s)
            yield pd.DataFrame(out, columns=["kind", "q_title", "q_year", "http_status", "body", "fetched_at"]).astype(
                {"http_status": "Int32"}
            )

    return fetch


def fetch_replies(
    requests: DataFrame,
    make_transport: Callable[[], Transport],
    parallelism: int,
    retries: int = 5,
    backoff_s: float = 1.0,
    pause_s: float = 0.05,
) -> DataFrame:
    """Send each distinct request once; ``parallelism`` tasks bound the load on the service."""
    keys = requests.select("kind", "q_title", "q_year").distinct().repartition(parallelism)
    return keys.mapInPandas(_fetcher(make_transport, retries, backoff_s, pause_s), REPLY_DDL)


def append_replies(replies: DataFrame, lookup_log: DataFrame, staging_path: str) -> DataFrame:
    """Stage the replies once, then number them above the log's largest request id."""
    from reelhouse.operators.loading import assign_sequential_ids, max_id

    replies.write.mode("errorifexists").parquet(staging_path)
    staged = replies.sparkSession.read.parquet(staging_path)
    start = max_id(lookup_log, "request_id")
    ided = assign_sequential_ids(staged, ["fetched_at", "kind", "q_title", "q_year"], "request_id", start)
    return ided.select("request_id", "kind", "q_title", "q_year", "http_status", "body", "fetched_at")


def error_text(status, body) -> str:
    """A short description of a failed reply, without request parameters."""
    try:
        return str(json.loads(body).get("Error", status))
    except (TypeError, ValueError, AttributeError):
        return str(status)


# Ship this module's code with each task, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
