"""Column helpers: bad input gives NULL (never an error) whatever the ANSI setting, except an
identifier beyond 32 bits, which always fails."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType, StructField, StructType

from pricegap.functions import (
    abs_diff,
    first_quote,
    in_open_range,
    percent_of,
    quote_field,
    round_half_up,
    to_money,
)

MONEY_CASES = [
    (" 2.50 ", Decimal("2.50")),
    ("+4", Decimal("4.00")),
    (".5", Decimal("0.50")),
    ("1e2", Decimal("100.00")),
    ("1.005", Decimal("1.01")),
    ("-20.00", Decimal("-20.00")),
    ("99999999.99", Decimal("99999999.99")),
    ("99999999.995", None),
    ("100000000", None),
    ("1,50", None),
    ("$3", None),
    ("n/a", None),
    ("", None),
    ("NaN", None),
    ("0.00", Decimal("0.00")),
    (None, None),
]


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def ansi(spark, request):
    old = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield request.param
    spark.conf.set("spark.sql.ansi.enabled", old)


def test_to_money_parses_like_a_decimal_cast(spark, ansi):
    df = spark.createDataFrame([(raw,) for raw, _ in MONEY_CASES], "raw string")
    got = dict(df.select("raw", to_money("raw").alias("v")).collect())
    assert got == dict(MONEY_CASES)
    assert df.select(to_money("raw")).schema[0].dataType.simpleString() == "decimal(10,2)"


def test_first_quote_of_empty_or_null_list_is_null(spark, ansi):
    quote = "struct<cardmarket_price:string,tcgplayer_price:string,ebay_price:string>"
    df = spark.createDataFrame(
        [([("1.00", "2.00", "3.00"), ("777.77", "777.77", "777.77")],), ([],), (None,)],
        f"card_prices array<{quote}>",
    )
    got = [r[0] for r in df.select(first_quote("card_prices").getField("cardmarket_price")).collect()]
    assert got == ["1.00", None, None]


def test_quote_field_on_maps_and_structs(spark, ansi):
    maps = spark.createDataFrame([({"cardmarket_price": "1.00"},), ({},)], "q map<string,string>")
    assert [r[0] for r in maps.select(quote_field(F.col("q"), "cardmarket_price")).collect()] == ["1.00", None]
    assert [r[0] for r in maps.select(quote_field(F.col("q"), "ebay_price")).collect()] == [None, None]
    st = StructType([StructField("cardmarket_price", StringType())])
    structs = spark.createDataFrame([(("1.00",),)], StructType([StructField("q", st)]))
    assert structs.select(quote_field(F.col("q"), "cardmarket_price", st)).first()[0] == "1.00"
    assert structs.select(quote_field(F.col("q"), "ebay_price", st)).first()[0] is None
    with pytest.raises(TypeError):
        quote_field(F.col("q"), "x", StringType())
    assert isinstance(maps.schema["q"].dataType, MapType)


def test_arithmetic_helpers(spark, ansi):
    df = spark.createDataFrame(
        [(Decimal("10.00"), Decimal("5.00")), (Decimal("0.00"), Decimal("5.00")), (Decimal("1.12"), Decimal("1.47"))],
        "a decimal(10,2), b decimal(10,2)",
    )
    out = df.select(
        abs_diff("a", "b").alias("d"),
        percent_of(abs_diff("a", "b"), "a").alias("p"),
        round_half_up(percent_of(abs_diff("a", "b"), "a"), 1).alias("r"),
        in_open_range(abs_diff("a", "b"), 4, 5.01).alias("in"),
    ).collect()
    assert [r.d for r in out] == [Decimal("5.00"), Decimal("5.00"), Decimal("0.35")]
    assert out[1].p is None and out[1].r is None
    assert [r.r for r in out] == [Decimal("50.0"), None, Decimal("31.3")]
    assert [r["in"] for r in out] == [True, True, False]


def _python_money(text: str):
    """The decimal(10,2) value of a price text by Python's decimal rules, or None."""
    from decimal import ROUND_HALF_UP, InvalidOperation

    try:
        value = Decimal(text.strip())
    except InvalidOperation:
        return None
    if not value.is_finite():
        return None
    rounded = value.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return rounded if abs(rounded) < Decimal("1e8") else None


def test_to_money_matches_python_decimals_on_generated_texts(spark):
    import random

    rnd = random.Random(11)
    texts = set()
    for _ in range(3000):
        digits = str(rnd.randint(0, 10 ** rnd.randint(0, 10)))
        frac = "".join(rnd.choice("0123456789") for _ in range(rnd.randint(0, 4)))
        sign = rnd.choice(["", "", "-", "+"])
        text = sign + digits + ("." + frac if frac or rnd.random() < 0.2 else "")
        if rnd.random() < 0.1:
            text = f"{text}e{rnd.randint(-3, 3)}"
        if rnd.random() < 0.1:
            text = f"  {text} "
        texts.add(text)
    df = spark.createDataFrame([(t,) for t in sorted(texts)], "raw string")
    got = dict(df.select("raw", to_money("raw")).collect())
    assert got == {t: _python_money(t) for t in texts}
