"""Physical plans: filters reach the scan, no Python runs in the price path, and the silver and
gold jobs shuffle once each, deduplication combining map-side first."""

from pricegap.operators import dedup_by_key, flatten_catalog, gold_rows, sort_by_gap

from .conftest import data_folder


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_gold_pushes_the_price_floor_and_prunes_columns(spark):
    silver = spark.read.parquet(data_folder("sf0.01") + "/card_silver.parquet")
    p = plan(sort_by_gap(gold_rows(silver)))
    assert "GreaterThan(price_cm,1.00)" in p
    assert "ingested_at" not in p.split("ReadSchema:")[1].split("\n")[0]
    assert p.count("Exchange") == 1
    assert "EvalPython" not in p and "ArrowEvalPython" not in p


def test_silver_combines_duplicates_before_its_one_shuffle(spark):
    records = spark.read.parquet(data_folder("sf0.01") + "/card_records.parquet")
    p = plan(dedup_by_key(flatten_catalog(records)))
    assert p.count("Exchange") == 1
    assert "partial_min" in p
    assert p.index("Exchange") < p.rindex("partial_min")
    assert "EvalPython" not in p
    read_schema = p.split("ReadSchema:")[1].split("\n")[0]
    assert "desc" not in read_schema and "ebay_price" not in read_schema


def test_price_moves_pre_aggregates_per_run_then_per_card(spark):
    from pricegap.operators import flatten_catalog, price_moves

    records = spark.read.parquet(data_folder("sf0.01") + "/card_records.parquet")
    p = plan(price_moves(flatten_catalog(records)))
    assert p.count("Exchange") == 2
    assert p.rindex("partial_min") > p.rindex("Exchange")
