"""How each card's marketplace prices moved across ingestion runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricegap.functions import abs_diff, percent_of
from pricegap.operators.refine import SILVER_MARKETS, dedup_by_key


def price_moves(typed: DataFrame, key: str = "id") -> DataFrame:
    """Per card, its prices at the first and the last ingestion run it appears in.

    ``typed`` holds records converted to silver's columns (``price_cm``, ``price_tcg``,
    ``ingested_at`` as a timestamp), every run kept. Rows without a valid run stamp are left
    out. A run's price in a market is the card's lowest there, so a card that was seen in one run
    only never moves, and row order does not matter. Changes are ``last - first``, exact, NULL
    when either price is NULL.

    Both groupings combine map-side: a card that holds a third of all records leaves each task as
    one row per run.
    """
    stamped = typed.where(F.col("ingested_at").isNotNull())
    per_run = stamped.groupBy(key, "ingested_at").agg(
        F.min("price_cm").alias("price_cm"), F.min("price_tcg").alias("price_tcg")
    )
    run = F.struct("ingested_at", "price_cm", "price_tcg")
    per_card = per_run.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.min(run).alias("_first"),
        F.max(run).alias("_last"),
    )
    return per_card.select(
        key,
        "n_runs",
        F.col("_first.ingested_at").alias("first_run"),
        F.col("_last.ingested_at").alias("last_run"),
        F.col("_first.price_cm").alias("first_cm"),
        F.col("_last.price_cm").alias("last_cm"),
        (F.col("_last.price_cm") - F.col("_first.price_cm")).alias("cm_change"),
        F.col("_first.price_tcg").alias("first_tcg"),
        F.col("_last.price_tcg").alias("last_tcg"),
        (F.col("_last.price_tcg") - F.col("_first.price_tcg")).alias("tcg_change"),
    )


def opportunity_periods(typed: DataFrame, min_price=1, min_gap_pct=20) -> DataFrame:
    """``id, opened_at, closed_at, max_price_diff`` of each unbroken time a card was an opportunity.

    ``typed`` holds landed records with silver's prices, ``landing_id`` and ``run_at``; rows that
    share a landing_id are one record. A card's prices in a run are those of its latest record
    there. A period opens with the first run whose prices pass the gold filter and closes with the
    card's next run whose prices don't; ``closed_at`` is NULL while there is none.

    The latest record is a max per card and run, combined map-side, so the windows see at most one
    row per card and run.
    """
    latest = F.max_by(F.struct("price_cm", "price_tcg"), "landing_id")
    runs = typed.groupBy("id", "run_at").agg(latest.alias("p")).select("id", "run_at", "p.*")
    gap = abs_diff("price_cm", "price_tcg")
    passes = (F.col("price_cm") > F.lit(min_price)) & (percent_of(gap, "price_cm") > F.lit(min_gap_pct))
    runs = runs.select("id", "run_at", gap.alias("gap"), F.coalesce(passes, F.lit(False)).alias("passes"))
    by_run = Window.partitionBy("id").orderBy("run_at")
    fails_at = F.when(~F.col("passes"), F.col("run_at"))
    placed = runs.withColumn("n_failed", F.count(fails_at).over(by_run)).withColumn(
        "closed_at", F.min(fails_at).over(by_run.rowsBetween(1, Window.unboundedFollowing))
    )
    return placed.where("passes").groupBy("id", "n_failed", "closed_at").agg(
        F.min("run_at").alias("opened_at"), F.max("gap").alias("max_price_diff")
    ).select("id", "opened_at", "closed_at", "max_price_diff")


def price_outliers(typed: DataFrame, factor: int = 10) -> DataFrame:
    """Prices more than ``factor`` times, or less than one ``factor``-th of, what the card usually costs.

    ``typed`` holds landed records with silver's prices, ``landing_id`` and ``run_at``; rows that share
    a landing_id are one record. A card's ``usual_price`` on a market is the exact median of its prices
    above 0 there, over all runs and names; where it has none, no price stands out. Zeros mean no offer
    and never stand out, negative prices always do. Returns a row for each record and market:
    ``landing_id, market, id, run_at, price, usual_price``.

    Equal prices of a card are counted before anything is put in order, so the windows see a row for
    each different price, however many records a card has.
    """
    columns = [c for c, _ in SILVER_MARKETS]
    names = [k.removesuffix("_price") for _, k in SILVER_MARKETS]
    # Copies give way to a whole row, so the counts and the comparison below share one shuffle of the records.
    records = dedup_by_key(typed.select("landing_id", "id", "run_at", *columns), ["landing_id"])
    prices = records.select("id", F.posexplode(F.array(*columns)).alias("market", "price")).where("price > 0")
    counts = prices.groupBy("id", "market", "price").count()
    card = Window.partitionBy("id", "market")
    placed = counts.withColumn("upto", F.sum("count").over(card.orderBy("price"))).withColumn("n", F.sum("count").over(card))

    def usual_price(market: int) -> Column:
        # The middle record, or the two of them: those at (n + 1) div 2 and n div 2 + 1.
        own = F.col("market") == market
        low = F.min(F.when(own & F.expr("upto >= (n + 1) div 2"), F.col("price")))
        high = F.min(F.when(own & F.expr("upto >= n div 2 + 1"), F.col("price")))
        return ((low + high) * F.lit("0.5").cast("decimal(2,1)")).cast("decimal(11,3)").alias(f"usual_{names[market]}")

    # A record meets its card once, with both markets, and is split by market afterwards.
    usual = placed.groupBy("id").agg(*[usual_price(k) for k in range(len(names))])
    pairs = [
        F.struct(F.lit(n).alias("market"), F.col(c).alias("price"), F.col(f"usual_{n}").alias("usual_price"))
        for n, c in zip(names, columns)
    ]
    priced = records.join(usual, "id").select("landing_id", "id", "run_at", F.inline(F.array(*pairs))).where("price != 0")
    far = (F.col("price") > factor * F.col("usual_price")) | (factor * F.col("price") < F.col("usual_price"))
    return priced.where(far).select("landing_id", "market", "id", "run_at", "price", "usual_price")
