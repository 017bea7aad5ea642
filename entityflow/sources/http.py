"""Fetching API documents from Spark executors.

:func:`fetch_urls` spreads urls over partitions and fetches each partition
with a small thread pool inside ``mapInPandas``, so the number of requests in
flight is at most ``partitions x concurrency``, a knob for how hard the API
is hit. Every url gives one row ``url, status, body, error, fetched_at``:
an HTTP error keeps its status, a network failure or timeout leaves the
status null and sets ``error``. Nothing is retried; failures are data.

Fetching is a side effect, so callers land the result (see
:func:`entityflow.plans.live.crawl_live`) before anything reads it twice.
"""

from __future__ import annotations

import datetime as dt
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A fetcher takes a url and returns (status, body, error).
Fetcher = Callable[[str], tuple]

# A requester takes distinct urls (column ``url``) and returns one row for each:
# ``url, status, body, error, fetched_at, fetch_id``.
Requester = Callable[[DataFrame], DataFrame]

RESPONSE_SCHEMA = "url string, status int, body string, error string, fetched_at timestamp"


def http_get(url: str, timeout: float = 10.0) -> tuple:
    """One GET with the standard library; never raises."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8", errors="replace"), None
    except urllib.error.HTTPError as exc:
        body = exc.read().decode("utf-8", errors="replace") if exc.fp is not None else None
        return exc.code, body, None
    except Exception as exc:
        return None, None, f"{type(exc).__name__}: {exc}"


def _fetch_partition(fetcher: Fetcher, concurrency: int, batch_size: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with ThreadPoolExecutor(max_workers=concurrency) as pool:
            for batch in batches:
                for start in range(0, len(batch), batch_size):
                    yield _fetch_slice(pool, fetcher, batch["url"].iloc[start : start + batch_size].tolist())

    return run


def _fetch_slice(pool: ThreadPoolExecutor, fetcher: Fetcher, urls: list) -> pd.DataFrame:
    results = list(pool.map(_guarded(fetcher), urls))
    return pd.DataFrame(
        {
            "url": urls,
            "status": pd.array([r[0] for r in results], dtype="Int32"),
            "body": [r[1] for r in results],
            "error": [r[2] for r in results],
            "fetched_at": [r[3] for r in results],
        }
    )


def _guarded(fetcher: Fetcher):
    def call(url: str) -> tuple:
        at = dt.datetime.now(dt.timezone.utc)
        try:
            status, body, error = fetcher(url)
        except Exception as exc:
            status, body, error = None, None, f"{type(exc).__name__}: {exc}"
        return status, body, error, at

    return call


def fetch_urls(
    urls: DataFrame,
    fetcher: Fetcher = http_get,
    partitions: int = 8,
    concurrency: int = 4,
    batch_size: int = 64,
) -> DataFrame:
    """Fetch every row of ``urls`` (column ``url``) on the executors.

    Urls are hash partitioned, so the same url always lands in the same task
    and the load spreads evenly; ``batch_size`` bounds how many responses a
    Python worker holds before handing them back to Spark.
    """
    spread = urls.select("url").repartition(partitions, "url")
    fetched = spread.mapInPandas(_fetch_partition(fetcher, concurrency, batch_size), RESPONSE_SCHEMA)
    return fetched.withColumn("status", F.col("status").cast("int"))


def http_api(fetcher: Fetcher = http_get, partitions: int = 8, concurrency: int = 4) -> Requester:
    """The network as the API: every requested url is fetched once from the executors."""

    def request(urls: DataFrame) -> DataFrame:
        fetched = fetch_urls(urls, fetcher, partitions=partitions, concurrency=concurrency)
        return fetched.withColumn("fetch_id", F.xxhash64("url", "fetched_at"))

    return request


def landed_api(latest: DataFrame) -> Requester:
    """Landed responses as the API: a crawl can be run again, or tried out, without the network.

    ``latest`` has one row per url (see :func:`entityflow.operators.crawl.latest_bodies`),
    which answers with the times and numbers of its own fetch. Any other url
    answers with status 404.
    """

    def request(urls: DataFrame) -> DataFrame:
        known = latest.select("url", "status", "body", "error", "fetched_at", "fetch_id", F.lit(True).alias("_known"))
        found = urls.join(known, "url", "left")
        return found.select(
            "url",
            F.when(F.col("_known"), F.col("status")).otherwise(404).alias("status"),
            "body",
            "error",
            F.coalesce("fetched_at", F.current_timestamp()).alias("fetched_at"),
            F.coalesce("fetch_id", F.xxhash64("url")).alias("fetch_id"),
        )

    return request
