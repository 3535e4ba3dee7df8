"""Queries without reference SQL, checked against plain-Python readings of the same tables."""

import json
from decimal import ROUND_HALF_UP, Decimal

import pytest

from pricegap import entrypoints as E

from .conftest import data_folder

FOLDERS = ["sf0.01", "odd"]


def distinct_bodies(spark, folder):
    rows = spark.read.parquet(data_folder(folder) + "/feed_responses.parquet").collect()
    return {r.response_id: r.body for r in rows}


def as_text(v):
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v) if isinstance(v, (dict, list)) else str(v).lower() if isinstance(v, bool) else str(v)


def as_int(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v
    if isinstance(v, str) and v.strip().lstrip("+-").isdigit():
        return int(v)
    return None


def python_bronze_row(rec):
    prices = rec.get("card_prices")
    if isinstance(prices, list) and all(isinstance(q, dict) for q in prices):
        prices = [{k: as_text(v) for k, v in q.items()} for q in prices]
    else:
        prices = None
    return (
        as_int(rec.get("id")), as_text(rec.get("name")), as_text(rec.get("type")), as_text(rec.get("desc")),
        as_text(rec.get("race")), as_text(rec.get("archetype")),
        None if prices is None else tuple(tuple(sorted(q.items())) for q in prices),
        as_int(rec.get("power")), as_int(rec.get("guard")), as_text(rec.get("element")),
    )


@pytest.mark.parametrize("folder", FOLDERS)
def test_records_table_matches_python_json(spark, folder):
    want = sorted(
        (python_bronze_row(rec) for body in distinct_bodies(spark, folder).values() for rec in json.loads(body)["data"]),
        key=repr,
    )
    table = E.responses_to_table(spark, data_folder(folder))
    got = sorted(
        (
            (r.id, r.name, r.type, r.desc, r.race, r.archetype,
             None if r.card_prices is None else tuple(tuple(sorted(q.items())) for q in r.card_prices),
             r.power, r.guard, r.element)
            for r in table.collect()
        ),
        key=repr,
    )
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_unnested_records_equal_their_elements(spark, folder):
    bodies = distinct_bodies(spark, folder)
    got = {(r.response_id, r.position): json.loads(r.record) for r in E.unnest_responses(spark, data_folder(folder)).collect()}
    want = {(rid, i): rec for rid, body in bodies.items() for i, rec in enumerate(json.loads(body)["data"])}
    assert got == want


def _round(x, places):
    return x.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)


def python_gold(silver_rows):
    out = []
    for r in silver_rows:
        cm, tcg = r.price_cm, r.price_tcg
        if cm is None or tcg is None or not cm > 1:
            continue
        diff = abs(tcg - cm)
        if not diff * 5 > cm:
            continue
        out.append((r.name, r.type, r.archetype, cm, tcg, _round(diff, 2), _round(diff * 100 / cm, 1)))
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_top_gaps_are_the_largest_gold_gaps(spark, folder):
    silver = spark.read.parquet(data_folder(folder) + "/card_silver.parquet").collect()
    gold = python_gold(silver)
    top = E.top_silver_gaps(spark, data_folder(folder)).collect()
    assert [r.price_diff for r in top] == sorted((g[5] for g in gold), reverse=True)[:20]
    assert all(tuple(r) in set(gold) for r in top)


@pytest.mark.parametrize("folder", FOLDERS)
def test_silver_gold_refresh_follows_its_silver(spark, folder):
    from pricegap.operators import flatten_catalog

    gold = E.run_silver_gold_refresh(spark, data_folder(folder))
    records = spark.read.parquet(data_folder(folder) + "/card_records.parquet")
    converted = {}
    for r in flatten_catalog(records).collect():
        converted.setdefault((r.id, r.name), set()).add(tuple(r))
    rows = gold.collect()
    diffs = [r.price_diff for r in rows]
    assert diffs == sorted(diffs, reverse=True)
    # Every gold row is the gold rule applied to one converted record of its key.
    candidates = {}
    for key, versions in converted.items():
        for v in versions:
            row = type("R", (), dict(zip(["id", "name", "type", "race", "archetype", "price_cm", "price_tcg", "ingested_at"], v)))
            for g in python_gold([row]):
                candidates.setdefault(g, 0)
                candidates[g] += 1
    assert all(tuple(r) in candidates for r in rows)
    assert len(rows) <= len(converted)
