"""The catalog API source: fetch JSON endpoints on executors, one body per URL.

The URLs are spread over the cluster's tasks. Each task keeps a few requests in flight and hands on
the answers in groups of bounded size, so that it never holds more than one group and the requests
that are under way. Any URL that cannot be read, or that answers with an HTTP error status, fails
the whole read.
"""

from __future__ import annotations

import urllib.request
from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from pricegap._workers import ship_code

BODY_SCHEMA = "url string, body string"
DEFAULT_TIMEOUT = 30.0
# Characters of the bodies that a task hands on at once.
GROUP_CHARS = 16 << 20


def fetch(url: str, timeout: float = DEFAULT_TIMEOUT) -> str:
    """GET ``url`` and return its body as UTF-8 text, raising on any error status."""
    with urllib.request.urlopen(url, timeout=timeout) as resp:
        status = getattr(resp, "status", None)
        if status is not None and status >= 400:
            raise OSError(f"{url} answered HTTP {status}")
        return resp.read().decode("utf-8")


def fetch_in_groups(
    urls: Iterable[str], timeout: float = DEFAULT_TIMEOUT, concurrency: int = 8, group_chars: int = GROUP_CHARS
) -> Iterator[pd.DataFrame]:
    """``url, body`` frames in the order of ``urls``, each cut as soon as its bodies reach ``group_chars``."""
    group: list[tuple[str, str]] = []
    size = 0
    with ThreadPoolExecutor(max_workers=concurrency) as pool:
        waiting: deque = deque()
        urls = iter(urls)
        while True:
            while len(waiting) < concurrency and (url := next(urls, None)) is not None:
                waiting.append((url, pool.submit(fetch, url, timeout)))
            if not waiting:
                break
            url, answer = waiting.popleft()
            group.append((url, answer.result()))
            size += len(group[-1][1])
            if size >= group_chars:
                yield pd.DataFrame(group, columns=["url", "body"])
                group, size = [], 0
    if group:
        yield pd.DataFrame(group, columns=["url", "body"])


def api_source(
    spark: SparkSession,
    urls: Sequence[str] | DataFrame,
    timeout: float = DEFAULT_TIMEOUT,
    concurrency: int = 8,
    partitions: int | None = None,
) -> DataFrame:
    """One row per URL (a URL listed twice gives two rows): ``url`` as given, ``body`` as served.

    ``urls`` is a list or a DataFrame with a ``url`` column; see :func:`fetch_bodies`.
    """
    if not isinstance(urls, DataFrame):
        urls = spark.createDataFrame([(u,) for u in urls], "url string")
    return fetch_bodies(urls, timeout=timeout, concurrency=concurrency, partitions=partitions)


def fetch_bodies(
    urls: DataFrame,
    url_col: str = "url",
    timeout: float = DEFAULT_TIMEOUT,
    partitions: int | None = None,
    concurrency: int = 8,
) -> DataFrame:
    """Fetch every URL of a DataFrame on the executors; one output row per input row.

    The URLs are first spread evenly over ``partitions`` tasks (default: two per core of the
    cluster), so a URL table stored in a few files is still fetched by many executors. Within a task
    ``concurrency`` requests are in flight at once, each bounded by ``timeout`` seconds.
    """
    ship_code()
    n = partitions or 2 * urls.sparkSession.sparkContext.defaultParallelism

    def fetch_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from fetch_in_groups((url for batch in batches for url in batch["url"]), timeout, concurrency)

    return urls.select(urls[url_col].alias("url")).repartition(n).mapInPandas(fetch_batches, BODY_SCHEMA)
