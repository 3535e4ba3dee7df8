"""Stamping and key deduplication."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pricegap.operators import dedup_by_key, stamp_ingestion

from .conftest import data_folder

QUOTE = "struct<cardmarket_price:string,tcgplayer_price:string,ebay_price:string>"


def sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_stamp_replaces_ingested_at_with_one_value(spark):
    df = spark.read.parquet(data_folder("odd") + "/card_records.parquet").repartition(7)
    out = stamp_ingestion(df, "2026-04-01 00:00:00")
    assert out.columns == df.columns
    assert [r[0] for r in out.select("ingested_at").distinct().collect()] == ["2026-04-01 00:00:00"]
    assert out.count() == df.count()
    with pytest.raises(ValueError):
        stamp_ingestion(df, "April 1st")


def test_dedup_keys_match_exactly_and_null_matches_null(spark):
    rows = [
        (1, "Amber Golem", "a"),
        (1, "Amber Golem", "b"),
        (1, "amber golem", "c"),
        (1, "Amber Golem ", "d"),
        (1, None, "e"),
        (1, None, "f"),
        (2, "Amber Golem", "g"),
    ]
    df = spark.createDataFrame(rows, "id bigint, name string, v string")
    out = dedup_by_key(df, ("id", "name"))
    got = sorted_rows(out)
    assert len(got) == 5
    assert (1, "Amber Golem", "a") in got and (1, None, "e") in got
    assert out.columns == df.columns


def test_dedup_keeps_whole_rows_and_ignores_partitioning(spark):
    df = spark.read.parquet(data_folder("odd") + "/card_records.parquet")
    base = sorted_rows(dedup_by_key(df))
    for n in (1, 5, 13):
        shuffled = df.repartition(n, F.rand(seed=n))
        assert sorted_rows(dedup_by_key(shuffled)) == base
    # Every survivor is one of its key's input rows, and a second pass changes nothing.
    inputs = {repr(tuple(r)) for r in df.collect()}
    assert all(repr(r) in inputs for r in base)
    once = dedup_by_key(df)
    assert sorted_rows(dedup_by_key(once)) == base
    assert len(base) == df.select("id", "name").distinct().count()


def test_dedup_over_map_columns_and_custom_order(spark):
    rows = [(1, "x", [{"cardmarket_price": "2.00"}], 5), (1, "x", [{"cardmarket_price": "1.00"}], 9)]
    df = spark.createDataFrame(rows, "id bigint, name string, card_prices array<map<string,string>>, n int")
    out = dedup_by_key(df).collect()
    assert len(out) == 1 and out[0].card_prices == [{"cardmarket_price": "1.00"}]
    latest = dedup_by_key(df, order_by=[-F.col("n")]).collect()
    assert latest[0].n == 9


names = st.sampled_from(["Amber Golem", "amber golem", "Amber Golem ", "Ämber Golem", None])
prices = st.one_of(st.none(), st.decimals(min_value=-5, max_value=5, places=2))
rows = st.lists(st.tuples(st.integers(1, 4), names, prices, st.sampled_from(["a", "b", None])), max_size=60)


@settings(max_examples=5, deadline=None)
@given(rows)
def test_dedup_properties_on_generated_rows(spark, data):
    df = spark.createDataFrame(data, "id bigint, name string, price decimal(10,2), v string")
    once = dedup_by_key(df)
    got = sorted_rows(once)
    keys = {(r[0], r[1]) for r in data}
    assert len(got) == len(keys) and {(r[0], r[1]) for r in got} == keys
    assert all(r in set(map(tuple, data)) for r in got)
    assert sorted_rows(dedup_by_key(once)) == got
    assert sorted_rows(dedup_by_key(df.repartition(3))) == got
