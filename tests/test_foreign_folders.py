"""Ready-made runs over tables that are folders without Spark's commit marker, as other tools write them."""

import os
from datetime import datetime, timezone
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pricegap import entrypoints as E

# Made-up cards for the test: id, name, cardmarket price, tcgplayer price.
CARDS = [(1, "Amber Golem", "2.00", "30.00"), (2, "Brass Wyrm", "10.00", "12.50"), (3, "Cinder Imp", "1.00", "9.00")]
MONEY = pa.decimal128(10, 2)


@pytest.fixture()
def foreign(workdir):
    """The cards as silver and as bronze, each a folder with a file for every card."""
    for table in ("card_silver", "card_records"):
        os.mkdir(os.path.join(workdir, f"{table}.parquet"))
    for i, name, cm, tcg in CARDS:
        texts = {c: pa.array([v]) for c, v in (("name", name), ("type", "Monster"), ("race", "Rock"), ("archetype", "Elder"))}
        silver = {"id": pa.array([i], pa.int32()), **texts}
        silver |= {"price_cm": pa.array([Decimal(cm)], MONEY), "price_tcg": pa.array([Decimal(tcg)], MONEY)}
        silver["ingested_at"] = pa.array([datetime(2026, 4, 1, tzinfo=timezone.utc)], pa.timestamp("us", "UTC"))
        bronze = {"id": pa.array([i], pa.int64()), **texts}
        bronze["card_prices"] = pa.array([[{"cardmarket_price": cm, "tcgplayer_price": tcg}]])
        bronze["ingested_at"] = pa.array(["2026-04-01 00:00:00"])
        for table, columns in (("card_silver", silver), ("card_records", bronze)):
            pq.write_table(pa.table(columns), os.path.join(workdir, f"{table}.parquet", f"part-{i}.parquet"))
    return workdir


@pytest.mark.parametrize(
    "run, names",
    [
        (E.run_gold_job, ["Amber Golem", "Brass Wyrm"]),
        (E.screen_written_gold, ["Amber Golem"]),
        (E.run_silver_gold_refresh, ["Amber Golem", "Brass Wyrm"]),
        (E.run_silver_job, ["Amber Golem", "Brass Wyrm", "Cinder Imp"]),
    ],
)
def test_folders_of_other_tools_are_read_whole(spark, foreign, run, names):
    got = run(spark, foreign).select("name", "price_cm", "price_tcg").collect()
    want = [(name, Decimal(cm), Decimal(tcg)) for _, name, cm, tcg in CARDS if name in names]
    assert sorted(map(tuple, got)) == want
