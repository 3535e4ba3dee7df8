"""Price-gap metrics, the opportunity filter and the gold report."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricegap.functions import abs_diff, in_open_range, percent_of, round_half_up

# The seven columns of the gold report, in order.
GOLD_COLUMNS = ("name", "type", "archetype", "price_cm", "price_tcg", "price_diff", "price_gap_pct")


def _threshold(value) -> Column:
    """A literal for a comparison with a decimal column.

    Integers and decimals become exact decimal literals of their own scale, so the comparison
    needs no cast on the column and Spark can push it into the Parquet scan.
    """
    if isinstance(value, bool):
        raise TypeError("a threshold must be a number")
    if isinstance(value, float):
        value = Decimal(repr(value))
    if isinstance(value, int):
        value = Decimal(value)
    return F.lit(value)


def price_diff(df: DataFrame, base: str = "price_cm", other: str = "price_tcg", name: str = "price_diff") -> DataFrame:
    """Add ``|other - base|``, exact, NULL when a price is NULL."""
    return df.withColumn(name, abs_diff(base, other))


def price_gap_pct(
    df: DataFrame,
    base: str = "price_cm",
    other: str = "price_tcg",
    diff: str = "price_diff",
    name: str = "price_gap_pct",
) -> DataFrame:
    """Add the gap as a percentage of ``base``, unrounded (``decimal(28,13)`` for money inputs).

    Uses ``diff`` when the frame has it, else computes the gap from the two prices. A zero base
    gives NULL rather than an error, so the metric can be computed before any filter.
    """
    gap = F.col(diff) if diff in df.columns else abs_diff(base, other)
    return df.withColumn(name, percent_of(gap, base))


def with_gap_metrics(df: DataFrame, base: str = "price_cm", other: str = "price_tcg") -> DataFrame:
    """Add ``price_diff`` and ``price_gap_pct``."""
    return price_gap_pct(price_diff(df, base, other), base, other)


def filter_opportunities(
    df: DataFrame,
    min_price=1,
    min_gap_pct=20,
    base: str = "price_cm",
    other: str = "price_tcg",
) -> DataFrame:
    """Keep rows with ``base > min_price`` and a gap above ``min_gap_pct`` percent of ``base``.

    Both tests are strict and use the exact, unrounded values; a NULL price or a zero base drops
    the row. The price floor is a plain comparison on a stored column, so it reaches the scan.
    """
    gap = F.col("price_gap_pct") if "price_gap_pct" in df.columns else percent_of(abs_diff(base, other), base)
    return df.filter((F.col(base) > _threshold(min_price)) & (gap > _threshold(min_gap_pct)))


def report_columns(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The gold report: name, type, archetype, both prices and the two metrics rounded half up.

    Columns in ``keep`` come before them.

    ``price_diff`` is rounded to 2 places and ``price_gap_pct`` to 1, each from its exact value.
    """
    if "price_gap_pct" not in df.columns:
        df = with_gap_metrics(df)
    return df.select(
        *keep,
        "name",
        "type",
        "archetype",
        "price_cm",
        "price_tcg",
        round_half_up("price_diff", 2).alias("price_diff"),
        round_half_up("price_gap_pct", 1).alias("price_gap_pct"),
    )


def sort_by_gap(df: DataFrame, by: str = "price_diff") -> DataFrame:
    """Sort by the absolute gap, largest first, NULL gaps last.

    Ties are broken on the remaining columns so that a limit over the sort, or a table written
    from it, is the same on every run.
    """
    rest = [F.col(c).asc_nulls_last() for c in df.columns if c != by]
    return df.orderBy(F.col(by).desc_nulls_last(), *rest)


def gold_rows(silver: DataFrame, min_price=1, min_gap_pct=20, keep: Sequence[str] = ()) -> DataFrame:
    """Gold report rows of a silver frame, unsorted, after the columns in ``keep``."""
    return report_columns(filter_opportunities(with_gap_metrics(silver), min_price, min_gap_pct), keep)


def top_gaps(gold: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` rows with the largest ``price_diff``, largest first (a top-k, not a full sort)."""
    return sort_by_gap(gold).limit(k)


def gap_summary(gold: DataFrame, by: Sequence[str] = ("archetype",)) -> DataFrame:
    """Per group of gold rows: how many opportunities, in which direction, and how large.

    ``n_tcg_cheaper`` counts rows where tcgplayer is the cheaper market and ``n_cm_cheaper``
    where cardmarket is, restoring the direction the absolute gap drops; ``total_gap`` and
    ``max_gap`` sum and maximise ``price_diff``. Every measure combines map-side, so a group
    holding most of the rows is pre-aggregated in each task before the shuffle.
    """
    return gold.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_opportunities"),
        F.count(F.when(F.col("price_tcg") < F.col("price_cm"), F.lit(1))).alias("n_tcg_cheaper"),
        F.count(F.when(F.col("price_tcg") > F.col("price_cm"), F.lit(1))).alias("n_cm_cheaper"),
        F.sum("price_diff").alias("total_gap"),
        F.max("price_diff").alias("max_gap"),
    )


def screen_opportunities(gold: DataFrame, min_diff=15, max_diff=None) -> DataFrame:
    """Keep gold rows with ``min_diff < price_diff < max_diff`` and a nonzero tcgplayer price.

    ``max_diff`` is optional. The tests are strict and read gold's rounded ``price_diff``.
    """
    lo = None if min_diff is None else _threshold(min_diff)
    hi = None if max_diff is None else _threshold(max_diff)
    return gold.filter(in_open_range("price_diff", lo, hi) & (F.col("price_tcg") != F.lit(0)))
