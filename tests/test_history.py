"""Per-card price moves across ingestion runs."""

import datetime as dt
from decimal import Decimal as D

from pricegap.operators import opportunity_periods, price_moves, price_outliers

from .test_plans import plan


def test_first_and_last_run_with_ties_and_missing_stamps(spark):
    t1, t2, t3 = (dt.datetime(2026, 1, d) for d in (5, 12, 19))
    rows = [
        (1, "A", D("1.00"), D("2.00"), t2),
        (1, "a", D("0.90"), D("2.50"), t1),
        (1, "A", D("1.10"), None, t1),
        (1, "A", D("3.00"), D("4.00"), t3),
        (1, "A ", D("2.00"), D("1.00"), t3),
        (1, "A", D("9.99"), D("9.99"), None),
        (2, "B", None, D("5.00"), t2),
        (2, "B", None, D("7.00"), t2),
    ]
    df = spark.createDataFrame(
        rows, "id int, name string, price_cm decimal(10,2), price_tcg decimal(10,2), ingested_at timestamp"
    )
    got = {r.id: r for r in price_moves(df).collect()}
    one = got[1]
    assert (one.n_runs, one.first_run, one.last_run) == (3, t1, t3)
    # The lowest price of each market counts in either run.
    assert (one.first_cm, one.first_tcg) == (D("0.90"), D("2.50"))
    assert (one.last_cm, one.last_tcg) == (D("2.00"), D("1.00"))
    assert (one.cm_change, one.tcg_change) == (D("1.10"), D("-1.50"))
    two = got[2]
    assert two.n_runs == 1 and two.first_cm is None and two.cm_change is None and two.tcg_change == D("0.00")


def test_opportunity_periods_open_and_close(spark):
    runs = [dt.datetime(2026, 1, d) for d in (5, 12, 19, 26)]
    prices = {"pass": (D("10.00"), D("15.00")), "more": (D("10.00"), D("3.00")), "fail": (D("10.00"), D("11.00")), "null": (None, D("9.00"))}
    cards = {1: ["pass", "more", "fail", "pass"], 2: ["null", None, "pass", None], 3: ["fail"] * 4, 4: ["pass", None, "pass", "null"]}
    rows = [(c, 10 * c + k, runs[k], *prices[p]) for c, ps in cards.items() for k, p in enumerate(ps) if p]
    # An older record of the same run must not count, and copies are one record.
    rows += [(3, 1, runs[0], *prices["pass"]), rows[0], rows[0]]
    df = spark.createDataFrame(rows, "id long, landing_id long, run_at timestamp, price_cm decimal(10,2), price_tcg decimal(10,2)")
    got = sorted((r.id, r.opened_at, r.closed_at, r.max_price_diff) for r in opportunity_periods(df).collect())
    assert got == [
        (1, runs[0], runs[2], D("7.00")),
        (1, runs[3], None, D("5.00")),
        (2, runs[2], None, D("5.00")),
        (4, runs[0], runs[3], D("5.00")),
    ]


LANDED = "landing_id long, id long, run_at timestamp, price_cm decimal(10,2), price_tcg decimal(10,2)"


def test_outliers_of_odd_records(spark):
    t = dt.datetime(2026, 1, 5)
    far = (7, 1, t, D("99.00"), D("-0.01"))
    rows = [
        (1, 1, t, D("1.00"), None), (2, 1, t, D("2.01"), D("0.00")), (3, 1, t, D("0.00"), D("5.00")), far, far, far,
        (4, 1, t, D("1.00"), D("5.00")),
        # Median 1.505 on one market; exactly ten times and a tenth of 5.00 are not out of line.
        (5, 1, t, None, D("50.00")), (6, 1, t, None, D("0.50")),
        # Never above 0 there, so nothing is usual.
        (8, 2, t, D("-3.00"), D("0.00")), (9, 2, t, None, None),
        # Cards without an id are no card.
        (10, None, t, D("1.00"), D("1.00")), (11, None, t, D("1.00"), D("1.00")), (12, None, t, D("50.00"), D("1.00")),
        # All records without a landing_id are one.
        *[(None, 3, t, D("0.01"), D("0.01"))] * 3, (13, 3, t, D("4.00"), None), (14, 3, t, D("4.00"), None),
    ]
    got = sorted(map(tuple, price_outliers(spark.createDataFrame(rows, LANDED)).collect()), key=repr)
    assert got == [
        (7, "cardmarket", 1, t, D("99.00"), D("1.505")),
        (7, "tcgplayer", 1, t, D("-0.01"), D("5.000")),
        (None, "cardmarket", 3, t, D("0.01"), D("4.000")),
    ]
    assert price_outliers(spark.createDataFrame([], LANDED)).collect() == []


def test_outliers_read_and_shuffle_the_records_once_for_both_uses(spark, workdir):
    t = dt.datetime(2026, 1, 5)
    spark.createDataFrame([(k, k % 5, t, D(k), D(k)) for k in range(1, 50)], LANDED).write.parquet(workdir + "/landed")
    found = price_outliers(spark.read.parquet(workdir + "/landed"))
    found.collect()
    final = plan(found).split("Initial Plan")[0]
    assert final.count("FileScan") == 1 and "ReusedExchange" in final
    # Prices are counted by the market's number, so that its name is not sent and sorted with each.
    assert "posexplode(" in final
