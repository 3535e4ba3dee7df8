"""The layer jobs: failure before replacing bronze, stop at the first failed stage, repeatable
refreshes, quarantine, and gold stored in gap order."""

import glob
import json
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pricegap.plans import (
    EmptyFeedError,
    Lakehouse,
    bronze_job,
    full_refresh,
    gold_job,
    silver_job,
    validated_bronze_job,
    validated_full_refresh,
)
from pricegap.sources import scan_table, table_versions

from .conftest import data_folder

STAMP = "2026-04-01 00:00:00"


def feed(spark, folder="sf0.001"):
    return spark.read.parquet(data_folder(folder) + "/feed_responses.parquet")


def made_up_feed(spark, *bodies):
    # Made-up responses for the test.
    rows = [(i, f"file:///made-up/{i}", b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "response_id bigint, url string, body string")


def rows_of(spark, path):
    return sorted((tuple(r) for r in scan_table(spark, path).collect()), key=repr)


def test_bronze_lands_every_record_of_distinct_responses(spark, workdir):
    lake = Lakehouse(workdir)
    responses = feed(spark)
    n = bronze_job(spark, responses, lake, at=STAMP)
    expected = sum(
        len(json.loads(r.body)["data"]) for r in responses.dropDuplicates(["response_id"]).collect()
    )
    bronze = scan_table(spark, lake.bronze, require_complete=True)
    assert n == expected == bronze.count()
    assert [r[0] for r in bronze.select("ingested_at").distinct().collect()] == [STAMP]


def test_bad_or_empty_feed_fails_before_replacing_bronze(spark, workdir):
    lake = Lakehouse(workdir)
    bronze_job(spark, made_up_feed(spark, '{"data": [{"id": 1, "name": "A"}]}'), lake, at=STAMP)
    before = rows_of(spark, lake.bronze)
    with pytest.raises(Exception, match="data list"):
        bronze_job(spark, made_up_feed(spark, '{"data": [{"id": 2}]}', '{"error": "x"}'), lake, at=STAMP)
    with pytest.raises(EmptyFeedError):
        bronze_job(spark, made_up_feed(spark, '{"data": []}', '{"data": []}'), lake, at=STAMP)
    assert rows_of(spark, lake.bronze) == before


def test_refresh_twice_gives_identical_tables(spark, workdir):
    first, second = Lakehouse(os.path.join(workdir, "a")), Lakehouse(os.path.join(workdir, "b"))
    counts = full_refresh(spark, feed(spark), first, at=STAMP)
    full_refresh(spark, feed(spark).repartition(3), second, at=STAMP)
    for layer in ("bronze", "silver", "gold"):
        assert rows_of(spark, getattr(first, layer)) == rows_of(spark, getattr(second, layer))
        assert counts[layer] == len(rows_of(spark, getattr(first, layer)))


def test_refresh_stops_at_first_failed_stage(spark, workdir):
    lake = Lakehouse(workdir)
    full_refresh(spark, feed(spark), lake, at=STAMP)
    old_gold = rows_of(spark, lake.gold)
    # A made-up record whose id does not fit 32 bits fails the silver stage.
    bad = made_up_feed(spark, '{"data": [{"id": 2147483648, "name": "Overflow", "card_prices": []}]}')
    with pytest.raises(Exception, match="32-bit"):
        full_refresh(spark, bad, lake, at=STAMP)
    assert scan_table(spark, lake.bronze).count() == 1
    assert rows_of(spark, lake.gold) == old_gold
    full_refresh(spark, feed(spark), lake, at=STAMP)
    assert rows_of(spark, lake.gold) == old_gold


def test_silver_has_one_row_per_key(spark, workdir):
    lake = Lakehouse(workdir)
    bronze = data_folder("odd") + "/card_records.parquet"
    n = silver_job(spark, bronze, lake.silver)
    records = spark.read.parquet(bronze)
    silver = scan_table(spark, lake.silver)
    assert n == silver.count() == records.select("id", "name").distinct().count()
    assert silver.select("id", "name").distinct().count() == n
    assert "desc" not in silver.columns and "power" not in silver.columns


def test_gold_is_stored_in_gap_order(spark, workdir):
    lake = Lakehouse(workdir)
    silver = data_folder("sf0.01") + "/card_silver.parquet"
    n = gold_job(spark, silver, lake.gold)
    diffs = []
    (folder,) = table_versions(spark, lake.gold)[-1].locations
    for part in sorted(glob.glob(os.path.join(folder, "part-*.parquet"))):
        diffs += pq.read_table(part, columns=["price_diff"]).column(0).to_pylist()
    assert len(diffs) == n > 0
    assert diffs == sorted(diffs, reverse=True)


def test_validated_bronze_quarantines_bad_records(spark, workdir):
    lake = Lakehouse(workdir)
    responses = feed(spark, "sf0.01")
    n_ok, n_bad = validated_bronze_job(spark, responses, lake, at=STAMP)
    quarantine = scan_table(spark, lake.quarantine)
    assert quarantine.count() == n_bad > 0
    assert quarantine.filter(F.size("errors") == 0).count() == 0
    total = bronze_job(spark, responses, Lakehouse(os.path.join(workdir, "all")), at=STAMP)
    assert n_ok + n_bad == total
    assert scan_table(spark, lake.bronze).count() == n_ok
    counts = validated_full_refresh(spark, responses, Lakehouse(os.path.join(workdir, "v")), at=STAMP)
    assert counts["bronze"] == n_ok and counts["quarantine"] == n_bad


def test_validated_bronze_fails_when_nothing_is_valid(spark, workdir):
    lake = Lakehouse(workdir)
    with pytest.raises(EmptyFeedError):
        validated_bronze_job(spark, made_up_feed(spark, '{"data": [{"id": "x"}]}'), lake, at=STAMP)


def test_failed_fetch_fails_bronze_before_replacing_it(spark, workdir):
    from pricegap.sources import api_source

    lake = Lakehouse(os.path.join(workdir, "lake"))
    page = os.path.join(workdir, "page.json")
    with open(page, "w", encoding="utf-8") as fh:
        fh.write('{"data": [{"id": 1, "name": "Amber Golem"}]}')
    bronze_job(spark, api_source(spark, ["file://" + page]), lake, at=STAMP)
    before = rows_of(spark, lake.bronze)
    missing = "file://" + os.path.join(workdir, "missing.json")
    with pytest.raises(Exception):
        bronze_job(spark, api_source(spark, ["file://" + page, missing]), lake, at=STAMP)
    assert rows_of(spark, lake.bronze) == before


def test_silver_keeps_the_latest_run_of_each_key(spark, workdir):
    lake = Lakehouse(workdir)
    bronze = data_folder("odd") + "/card_records.parquet"
    silver_job(spark, bronze, lake.silver)
    from pricegap.operators import flatten_catalog

    latest = {}
    for r in flatten_catalog(spark.read.parquet(bronze)).collect():
        key = (r.id, r.name)
        if r.ingested_at is not None and (key not in latest or r.ingested_at > latest[key]):
            latest[key] = r.ingested_at
    got = {(r.id, r.name): r.ingested_at for r in scan_table(spark, lake.silver).collect()}
    assert set(latest) <= set(got)
    assert all(got[k] == v for k, v in latest.items())


def test_bronze_with_known_fields_skips_discovery(spark, workdir):
    responses = feed(spark)
    found = Lakehouse(os.path.join(workdir, "found"))
    given = Lakehouse(os.path.join(workdir, "given"))
    bronze_job(spark, responses, found, at=STAMP)
    extras = [c for c in scan_table(spark, found.bronze).columns if c not in (
        "id", "name", "type", "desc", "race", "archetype", "card_prices", "power", "guard", "element", "ingested_at")]
    bronze_job(spark, responses, given, at=STAMP, fields=extras)
    assert rows_of(spark, found.bronze) == rows_of(spark, given.bronze)
    with pytest.raises(EmptyFeedError):
        bronze_job(spark, made_up_feed(spark, '{"data": []}'), given, at=STAMP, fields=[])


def test_known_fields_still_fail_on_a_bad_body(spark, workdir):
    lake = Lakehouse(workdir)
    bronze_job(spark, made_up_feed(spark, '{"data": [{"id": 1, "name": "A"}]}'), lake, at=STAMP, fields=[])
    before = rows_of(spark, lake.bronze)
    with pytest.raises(Exception, match="data list"):
        bronze_job(spark, made_up_feed(spark, '{"data": [{"id": 2}]}', "[1, 2]"), lake, at=STAMP, fields=[])
    assert rows_of(spark, lake.bronze) == before
