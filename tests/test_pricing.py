"""Gap metrics, the opportunity filter, the gold report and the screen, on planted price cases
and against Python's decimal arithmetic."""

import random
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pricegap.operators import (
    filter_opportunities,
    flatten_catalog,
    gold_rows,
    price_diff,
    price_gap_pct,
    report_columns,
    screen_opportunities,
    sort_by_gap,
    top_gaps,
    with_gap_metrics,
)

D = Decimal
# (case, cm text, tcg text, price_cm, price_tcg, price_diff, price_gap_pct, in gold, in screen)
PRICE_CASES = [
    ("E1", "10.00", "15.00", D("10.00"), D("15.00"), D("5.00"), D("50.0"), True, False),
    ("E2", "10.00", "5.00", D("10.00"), D("5.00"), D("5.00"), D("50.0"), True, False),
    ("E3", "1.00", "9.00", D("1.00"), D("9.00"), D("8.00"), D("800.0"), False, False),
    ("E4", "1.01", "9.00", D("1.01"), D("9.00"), D("7.99"), D("791.1"), True, False),
    ("E5", "1.40", "1.68", D("1.40"), D("1.68"), D("0.28"), D("20.0"), False, False),
    ("E6", "100.00", "120.01", D("100.00"), D("120.01"), D("20.01"), D("20.0"), True, True),
    ("E7", "0.00", "5.00", D("0.00"), D("5.00"), D("5.00"), None, False, False),
    ("E8", "40.00", "0.00", D("40.00"), D("0.00"), D("40.00"), D("100.0"), True, False),
    ("E9", "n/a", "5.00", None, D("5.00"), None, None, False, False),
    ("E10", "1.005", "2.00", D("1.01"), D("2.00"), D("0.99"), D("98.0"), True, False),
    ("E11", "1.12", "1.47", D("1.12"), D("1.47"), D("0.35"), D("31.3"), True, False),
    ("E12", "100000000", "5.00", None, D("5.00"), None, None, False, False),
    ("E13", "10.00", "25.00", D("10.00"), D("25.00"), D("15.00"), D("150.0"), True, False),
    ("E14", "10.00", "25.01", D("10.00"), D("25.01"), D("15.01"), D("150.1"), True, True),
    ("E15", "12.50", "10.00", D("12.50"), D("10.00"), D("2.50"), D("20.0"), False, False),
    ("E16", "10.00", "12.50", D("10.00"), D("12.50"), D("2.50"), D("25.0"), True, False),
    ("E17", "5.00", None, D("5.00"), None, None, None, False, False),
    ("E18", "5.00", "-20.00", D("5.00"), D("-20.00"), D("25.00"), D("500.0"), True, True),
    ("E19", "1.01", "99999999.99", D("1.01"), D("99999999.99"), D("99999998.98"), D("9900989998.0"), True, True),
]

QUOTE = "struct<cardmarket_price:string,tcgplayer_price:string,ebay_price:string>"
BRONZE = f"id bigint, name string, type string, race string, archetype string, card_prices array<{QUOTE}>, ingested_at string"


def case_silver(spark):
    rows = [
        (i, case, "Effect Creature", None, None, [(cm, tcg, "9.99"), ("777.77", "777.77", "777.77")], "2026-04-01 00:00:00")
        for i, (case, cm, tcg, *_rest) in enumerate(PRICE_CASES)
    ]
    return flatten_catalog(spark.createDataFrame(rows, BRONZE))


def test_flatten_reads_first_quote_prices(spark):
    got = {r.name: (r.price_cm, r.price_tcg) for r in case_silver(spark).collect()}
    assert got == {c[0]: (c[3], c[4]) for c in PRICE_CASES}


def test_report_metrics_on_planted_cases(spark):
    rep = report_columns(with_gap_metrics(case_silver(spark)))
    got = {r.name: (r.price_diff, r.price_gap_pct) for r in rep.collect()}
    assert got == {c[0]: (c[5], c[6]) for c in PRICE_CASES}
    assert [f.dataType.simpleString() for f in rep.schema.fields[-2:]] == ["decimal(12,2)", "decimal(17,1)"]


def test_gold_and_screen_on_planted_cases(spark):
    gold = gold_rows(case_silver(spark))
    assert {r.name for r in gold.collect()} == {c[0] for c in PRICE_CASES if c[7]}
    screen = screen_opportunities(gold, min_diff=15)
    assert {r.name for r in screen.collect()} == {c[0] for c in PRICE_CASES if c[8]}
    bounded = screen_opportunities(gold, min_diff=15, max_diff=25.00)
    assert {r.name for r in bounded.collect()} == {"E6", "E14"}


def test_gold_is_sorted_by_absolute_gap(spark):
    gold = sort_by_gap(gold_rows(case_silver(spark))).collect()
    diffs = [r.price_diff for r in gold]
    assert diffs == sorted(diffs, reverse=True)
    # The two directions of one gap tie, and ties are broken the same way every time.
    assert [r.name for r in gold if r.price_diff == D("5.00")] == ["E1", "E2"]
    top = top_gaps(gold_rows(case_silver(spark)), k=3).collect()
    assert [r.name for r in top] == ["E19", "E8", "E18"]


def test_gap_pct_is_relative_to_cardmarket_price(spark):
    pct = price_gap_pct(price_diff(case_silver(spark))).select("name", "price_gap_pct")
    got = dict(pct.collect())
    assert got["E15"] == D("20") and got["E16"] == D("25")
    assert got["E7"] is None
    assert pct.schema["price_gap_pct"].dataType.simpleString() == "decimal(28,13)"


def _round(x: Decimal, places: int) -> Decimal:
    return x.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)


cents = st.integers(min_value=-9_999_999_999, max_value=9_999_999_999)
small_cents = st.integers(min_value=-20_000, max_value=20_000)


@settings(max_examples=6, deadline=None)
@given(st.lists(st.tuples(st.one_of(cents, small_cents), st.one_of(cents, small_cents)), min_size=1, max_size=300))
def test_metrics_equal_python_decimals(spark, pairs):
    from decimal import localcontext

    rows = [(i, D(a).scaleb(-2), D(b).scaleb(-2)) for i, (a, b) in enumerate(pairs)]
    df = spark.createDataFrame(rows, "id int, price_cm decimal(10,2), price_tcg decimal(10,2)")
    out = report_columns(with_gap_metrics(df.withColumn("name", F.col("id").cast("string"))
                                          .withColumn("type", F.lit(None).cast("string"))
                                          .withColumn("archetype", F.lit(None).cast("string"))))
    kept = {r.id for r in filter_opportunities(df).collect()}
    got = {int(r.name): (r.price_diff, r.price_gap_pct) for r in out.collect()}
    for i, cm, tcg in rows:
        diff = abs(tcg - cm)
        with localcontext() as ctx:
            ctx.prec = 80
            exact = None if cm == 0 else diff / cm * 100
        want_pct = None if exact is None else _round(exact, 1)
        assert got[i] == (_round(diff, 2), want_pct), (cm, tcg)
        assert (i in kept) == (cm > 1 and exact is not None and exact > 20), (cm, tcg)


def test_raising_thresholds_never_adds_rows(spark):
    rnd = random.Random(7)
    rows = [(i, D(rnd.randint(0, 5000)).scaleb(-2), D(rnd.randint(0, 5000)).scaleb(-2)) for i in range(2000)]
    df = spark.createDataFrame(rows, "id int, price_cm decimal(10,2), price_tcg decimal(10,2)")
    prev = None
    for min_price, min_gap in [(0, 0), (1, 20), (1, 25), (2, 25), (5, 100)]:
        ids = {r.id for r in filter_opportunities(df, min_price, min_gap).collect()}
        if prev is not None:
            assert ids <= prev
        prev = ids


def test_extreme_prices_fit_without_overflow(spark):
    rows = [(1, D("0.00"), D("99999999.99")), (2, D("-99999999.99"), D("99999999.99")), (3, D("-5.00"), D("5.00"))]
    df = spark.createDataFrame(rows, "id int, price_cm decimal(10,2), price_tcg decimal(10,2)")
    got = {r.id: (r.price_diff, r.price_gap_pct) for r in price_gap_pct(price_diff(df)).collect()}
    assert got[1] == (D("99999999.99"), None)
    assert got[2][0] == D("199999999.98") and got[2][1] == D("-200")
    assert got[3] == (D("10.00"), D("-200"))


def test_raising_the_screen_floor_never_adds_rows(spark):
    gold = gold_rows(case_silver(spark))
    sizes = [screen_opportunities(gold, min_diff=m).count() for m in (0, 5, 15, 15.01, 100, 10**9)]
    assert sizes == sorted(sizes, reverse=True)
