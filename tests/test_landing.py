"""Fetching once, and overwrites that must not lose rows. URLs and bodies are made up for the tests."""

import json

import pytest

from pricegap.plans import Lakehouse, bronze_job, land_responses
from pricegap.sources import api, api_source, scan_table


def good(n):
    return json.dumps({"data": [{"id": n, "name": f"Card {n}"}]})


def answers_once(spark, folder, bodies):
    """Endpoints that serve a body at the first fetch and an error page afterwards."""

    def fetch(batches):
        import os

        for batch in batches:
            served = []
            for k in batch["id"]:
                mark = os.path.join(folder, f"fetched-{k}")
                served.append("<html>try later</html>" if os.path.exists(mark) else bodies[k])
                with open(mark, "a") as f:
                    f.write("x")
            yield batch.assign(url="u", body=served)[["url", "body"]]

    return spark.range(len(bodies)).mapInPandas(fetch, "url string, body string")


def test_each_url_is_fetched_once(spark, workdir, tmp_path_factory):
    marks = tmp_path_factory.mktemp("marks")
    lake = Lakehouse(workdir)
    assert bronze_job(spark, answers_once(spark, str(marks), [good(1), good(2)]), lake) == 2
    assert [len(m.read_text()) for m in marks.iterdir()] == [1, 1]
    assert {r.id for r in scan_table(spark, lake.bronze).collect()} == {1, 2}


def test_a_bad_answer_leaves_landed_responses_and_bronze(spark, workdir, tmp_path_factory):
    lake = Lakehouse(workdir)
    first = answers_once(spark, str(tmp_path_factory.mktemp("a")), [good(1), good(2)])
    assert land_responses(spark, first, lake) == 2
    bronze_job(spark, scan_table(spark, lake.responses), lake)
    bad = answers_once(spark, str(tmp_path_factory.mktemp("b")), [good(3), '{"error": "x"}'])
    with pytest.raises(Exception, match="data list"):
        land_responses(spark, bad, lake)
    with pytest.raises(Exception, match="data list"):
        bronze_job(spark, bad, lake)
    assert scan_table(spark, lake.responses).select("response_id").distinct().count() == 2
    assert scan_table(spark, lake.bronze).count() == 2


def served(folder, bodies):
    """File URLs of the bodies."""
    folder.mkdir(exist_ok=True)
    for i, body in enumerate(bodies):
        (folder / f"{i}.json").write_text(body, encoding="utf-8")
    return [f"file://{folder}/{i}.json" for i in range(len(bodies))]


def test_a_stored_table_of_urls_is_fetched_once(spark, workdir, tmp_path, monkeypatch):
    """Its rows come from files, but the answers to its URLs do not."""
    lake = Lakehouse(f"{workdir}/my lake")
    marks = tmp_path / "marks"
    marks.mkdir()

    def counted(url, timeout=0, fetch=api.fetch):
        with open(f"{marks}/{url.rpartition('/')[2]}", "a") as f:
            f.write("x")
        return fetch(url)

    monkeypatch.setattr(api, "fetch", counted)
    spark.createDataFrame([(u,) for u in served(tmp_path / "a", [good(1), good(2)])], "url string").write.parquet(f"{workdir}/urls")
    urls = spark.read.parquet(f"{workdir}/urls")
    assert land_responses(spark, api_source(spark, urls), lake) == 2
    assert [len(m.read_text()) for m in marks.iterdir()] == [1, 1]
    assert bronze_job(spark, api_source(spark, urls), lake) == 2
    assert [len(m.read_text()) for m in marks.iterdir()] == [2, 2]

    served(tmp_path / "a", [good(3), "<html>try later</html>"])
    for job in (land_responses, bronze_job):
        with pytest.raises(Exception, match="data list"):
            job(spark, api_source(spark, urls), lake)
    assert {r.id for r in scan_table(spark, lake.bronze).collect()} == {1, 2}
    assert {r.body for r in scan_table(spark, lake.responses).collect()} == {good(1), good(2)}


def test_bronze_needs_no_second_check_of_landed_answers(spark, workdir, tmp_path, monkeypatch):
    lake = Lakehouse(workdir)
    rare = '{"data": [{"id": 3, "name": "Card 3", "rarity": "common"}]}'
    urls = served(tmp_path / "a", [good(1), rare, '{"data": []}'])
    # A URL listed twice is two answers.
    assert land_responses(spark, api_source(spark, [*urls, urls[1]]), lake, return_fields=True) == (4, ["id", "name", "rarity"])
    bronze_job(spark, lake.responses, lake, at="2026-04-01 00:00:00")
    found = sorted(map(repr, scan_table(spark, lake.bronze).collect()))
    assert len(found) == 3
    monkeypatch.setattr("pricegap.plans.jobs.check_bodies", None)
    bronze_job(spark, lake.responses, lake, at="2026-04-01 00:00:00", fields=["id", "name", "rarity"])
    assert sorted(map(repr, scan_table(spark, lake.bronze).collect())) == found


def test_answers_are_written_only_where_they_stay(spark, workdir, tmp_path, monkeypatch):
    lake = Lakehouse(workdir)
    monkeypatch.setattr("pricegap.plans.jobs.stored", None)
    assert land_responses(spark, api_source(spark, served(tmp_path / "a", [good(1)])), lake) == 1
    assert land_responses(spark, api_source(spark, []), lake, return_fields=True) == (0, [])
    landed = scan_table(spark, lake.responses, require_complete=True)
    assert landed.columns == ["response_id", "url", "fetched_at", "body"] and landed.count() == 0


# Made-up records with names that differ in case alone, ids that are no integer, and price numbers.
ODD_RECORDS = """{"data": [
  {"id": 7, "name": "Plain", "Name": "Other", "NAME": "Third", "type": "t", "desc": "d",
   "card_prices": [{"cardmarket_price": 1.50, "tcgplayer_price": 1e2, "ebay_price": "1"}]},
  {"id": 99999999999999999999, "name": "Twin"}, {"id": 1.5, "name": "Twin"}, {"id": "8", "name": "Text"}, {"name": "None"}]}"""
