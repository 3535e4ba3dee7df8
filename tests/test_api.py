"""The API source, against local file URLs (no network or server is needed)."""

import io
import os
import urllib.request

import pytest

from pricegap.sources import api_source
from pricegap.sources.api import fetch, fetch_in_groups

# Made-up response bodies for the test.
BODIES = [
    '{"data": [{"id": 1, "name": "Amber Golem"}]}',
    '{\n  "data": [],\n  "paging": {"count": 0}\n}',
    '{"data": [{"id": 2, "name": "Élan Ram", "desc": "café"}]}',
]


@pytest.fixture()
def endpoints(workdir):
    urls = []
    for i, body in enumerate(BODIES):
        path = os.path.join(workdir, f"page{i}.json")
        with open(path, "wb") as fh:
            fh.write(body.encode("utf-8"))
        urls.append("file://" + path)
    return urls


def test_one_body_per_url(spark, endpoints):
    df = api_source(spark, endpoints)
    got = {r.url: r.body for r in df.collect()}
    assert got == dict(zip(endpoints, BODIES))


def test_url_listed_twice_gives_two_rows(spark, endpoints):
    df = api_source(spark, endpoints + endpoints[:1], partitions=2)
    assert sorted(r.url for r in df.collect()) == sorted(endpoints + endpoints[:1])


def test_unreadable_url_fails_the_whole_read(spark, endpoints, workdir):
    missing = "file://" + os.path.join(workdir, "missing.json")
    with pytest.raises(Exception):
        api_source(spark, endpoints + [missing]).collect()


def test_dataframe_of_urls_is_fetched_on_executors(spark, endpoints):
    urls = spark.createDataFrame([(u,) for u in endpoints], "url string").repartition(2)
    got = {r.url: r.body for r in api_source(spark, urls).collect()}
    assert got == dict(zip(endpoints, BODIES))


class _Answer(io.BytesIO):
    def __init__(self, status):
        super().__init__(b"{}")
        self.status = status


def test_error_status_raises(monkeypatch):
    monkeypatch.setattr(urllib.request, "urlopen", lambda url, timeout: _Answer(503))
    with pytest.raises(OSError, match="503"):
        fetch("http://catalog.invalid/page", timeout=1)
    monkeypatch.setattr(urllib.request, "urlopen", lambda url, timeout: _Answer(200))
    assert fetch("http://catalog.invalid/page", timeout=1) == "{}"


def test_bodies_are_handed_on_in_small_groups(endpoints):
    urls = endpoints * 30
    asked = []
    groups = fetch_in_groups((asked.append(u) or u for u in urls), concurrency=4, group_chars=200)
    first = next(groups)
    # Only this group, and the few requests under way, have been asked for.
    assert first["body"].str.len().sum() < 200 + max(map(len, BODIES)) and len(asked) <= len(first) + 4
    rest = list(groups)
    assert len(rest) > 10
    got = [tuple(r) for g in [first, *rest] for r in g.itertuples(index=False)]
    assert got == list(zip(urls, BODIES * 30))
    assert list(fetch_in_groups([])) == []


def test_many_urls_are_sliced_and_fetched_concurrently(spark, endpoints):
    urls = endpoints * 20
    df = api_source(spark, urls, concurrency=4)
    assert 1 < df.rdd.getNumPartitions() <= 2 * spark.sparkContext.defaultParallelism
    got = [(r.url, r.body) for r in df.collect()]
    assert sorted(got) == sorted(zip(urls, BODIES * 20))


def test_unreadable_url_in_a_url_table_fails_the_read(spark, endpoints, workdir):
    from pricegap.sources import fetch_bodies

    missing = "file://" + os.path.join(workdir, "missing.json")
    urls = spark.createDataFrame([(u,) for u in endpoints + [missing]], "url string")
    with pytest.raises(Exception):
        fetch_bodies(urls, partitions=2, concurrency=2).collect()
